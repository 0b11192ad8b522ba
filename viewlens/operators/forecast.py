"""Forecast of a listed video's views at its next appearance.

Spark ML fits how strongly views grow from one appearance to the next, on a
logarithmic scale and with a loss that sudden surges can't dominate. Only what
is known on a row's own day enters its forecast.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ["size", "last_growth", "days_since", "days_listed", "liked", "discussed"]
FORECAST_COLUMNS = "country string, video_id string, trending_date date, views bigint, forecast double, next_views bigint"
# A forecast multiplies or divides the views by e^10 at most, whatever the fitted line says.
MAX_LOG_GROWTH = 10.0


def appearance_features(curated: DataFrame) -> DataFrame:
    """Curated rows with views above 0, with ``FEATURES``, ``next_views`` and ``next_date``."""
    by_day = Window.partitionBy("country", "video_id").orderBy("trending_date")
    size = F.log("views")
    share = lambda name: F.log1p(F.greatest(F.coalesce(name, F.lit(0)), F.lit(0))) - size
    return curated.where("views > 0").select(
        "country", "video_id", "trending_date", "views",
        F.lead("views").over(by_day).alias("next_views"), F.lead("trending_date").over(by_day).alias("next_date"),
        size.alias("size"), F.coalesce(size - F.lag(size).over(by_day), F.lit(0.0)).alias("last_growth"),
        F.log1p(F.coalesce(F.datediff("trending_date", F.lag("trending_date").over(by_day)), F.lit(0))).alias("days_since"),
        F.log(F.row_number().over(by_day)).alias("days_listed"),
        share("likes").alias("liked"), share("comment_count").alias("discussed"))


def forecast_views(curated: DataFrame, cut: str) -> DataFrame:
    """(country, video_id, trending_date, views, forecast, next_views) of the rows dated ``cut`` or later.

    The model learns from pairs of successive appearances before ``cut``.
    Without such a pair there are no rows. ``next_views`` is null for a
    video's last appearance.
    """
    rows = appearance_features(curated).checkpoint()
    pairs = rows.where(F.col("next_date") < F.lit(cut).cast("date")).withColumn("growth", F.log("next_views") - F.col("size"))
    if pairs.isEmpty():
        return curated.sparkSession.createDataFrame([], FORECAST_COLUMNS)
    line = LinearRegression(labelCol="growth", loss="huber", regParam=0.001)
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), line]).fit(pairs)
    scored = model.transform(rows.where(F.col("trending_date") >= F.lit(cut).cast("date")))
    # A line fitted to hardly any pairs may be undefined: then views stay as they are.
    growth = F.greatest(F.lit(-MAX_LOG_GROWTH), F.least(F.lit(MAX_LOG_GROWTH), F.nanvl("prediction", F.lit(0.0))))
    return scored.select("country", "video_id", "trending_date", "views",
                         (F.col("views") * F.exp(growth)).alias("forecast"), "next_views")
