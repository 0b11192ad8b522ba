"""Restartable Structured Streaming jobs over landing folders of Parquet files.

Each job reads new files as they land (``readStream`` with a declared
schema), processes micro-batches, and writes through ``foreachBatch`` into
a batch-keyed table: batch ``n`` always goes to ``<root>/batch=<n>`` with an
overwrite. Spark records a batch's input offsets before running it and
replays the same input after a failure, so a replayed batch rewrites the
same folder and every input row is reflected exactly once. Results are read
back with reductions that are idempotent (max, latest-per-key, first-two).
"""
