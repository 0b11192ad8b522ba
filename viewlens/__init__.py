"""viewlens: trending-video analytics and digit classification on Spark.

Two families of batch and streaming jobs, each written as plain functions
from DataFrames to DataFrames so Catalyst plans them end to end:

* trending logs (``viewlens.sources.trending``, ``viewlens.operators.overlap``,
  ``viewlens.operators.growth``, ``viewlens.operators.trendlog``): ingest and
  repair raw CSV lines, category overlap between countries, view growth
  between first appearances, curation and data checks;
* labelled images (``viewlens.sources.images``, ``viewlens.operators.knn``,
  ``viewlens.operators.features``, ``viewlens.operators.classify``,
  ``viewlens.operators.evaluation``): validation, PCA, exact and approximate
  k-nearest-neighbour search, Spark ML classifiers, confusion matrices and
  per-class metrics.

``viewlens.plans`` holds the runnable jobs that read a folder of tables and
``viewlens.streaming`` the restartable Structured Streaming jobs.
"""

__version__ = "0.1.0"
