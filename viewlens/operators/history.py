"""History of view counts: every value a curated row ever had, with its period of validity.

A version lasts from the delivery that brought its value to the next one with
another value. The table is partitioned by trending day. Merging rewrites only
the days that occur in the new rows, through Spark's dynamic partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.functions.text import duck_trim
from viewlens.operators.trendlog import CURATED_KEY, curated_rows
from viewlens.session import path_exists, work_root

HISTORY_SCHEMA = ("country string, video_id string, views bigint, valid_from timestamp, valid_to timestamp, "
                  "last_seen timestamp, trending_date date")


def view_versions(seen: DataFrame) -> DataFrame:
    """Versions of (country, video_id, trending_date, views, ingested_at) rows, in the columns of the history table.

    Of rows with equal key and time the largest views count, null lowest. Null
    is a value like any other, and a value that returns starts a new version.
    ``last_seen`` is the time of the version's last row.
    """
    once = seen.groupBy(*CURATED_KEY, "ingested_at").agg(F.max("views").alias("views"))
    order = Window.partitionBy(*CURATED_KEY).orderBy("ingested_at")
    starts = F.lag("ingested_at").over(order).isNull() | ~F.col("views").eqNullSafe(F.lag("views").over(order))
    numbered = (once.withColumn("starts", starts.cast("int"))
                .withColumn("version", F.sum("starts").over(order)))
    versions = numbered.groupBy(*CURATED_KEY, "version").agg(
        F.max("views").alias("views"), F.min("ingested_at").alias("valid_from"), F.max("ingested_at").alias("last_seen"))
    following = F.lead("valid_from").over(Window.partitionBy(*CURATED_KEY).orderBy("version"))
    return versions.withColumn("valid_to", following).select(
        "country", "video_id", "views", "valid_from", "valid_to", "last_seen", "trending_date")


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """(country, video_id, trending_date, views, valid_from, valid_to) of every version; the current one has no end."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(root).select(*CURATED_KEY, "views", "valid_from", "valid_to")


def merge_history(spark: SparkSession, root: str, trending: DataFrame) -> DataFrame:
    """Merge trending rows into the history table at ``root`` and return the whole table.

    Rows are expected in order of ingestion, in batches of any size. Merging a
    batch again, also after it was interrupted, changes nothing.
    """
    work_root(spark)
    seen = curated_rows(trending).select(*CURATED_KEY, "views", "ingested_at")
    if path_exists(spark, root):
        # One value per calendar day of the batch.
        days = [row[0] for row in seen.select("trending_date").distinct().collect()]
        old = spark.read.schema(HISTORY_SCHEMA).parquet(root).where(F.col("trending_date").isin(days))
        for time in ("valid_from", "last_seen"):
            seen = seen.unionByName(old.select(*CURATED_KEY, "views", F.col(time).alias("ingested_at")))
    # Saved first, since the days that are read are then overwritten.
    merged = view_versions(seen).hint("rebalance", "trending_date").checkpoint()
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("trending_date").parquet(root))
    return read_history(spark, root)


TREND_LOG_HISTORY_SQL = f"""
WITH once AS (
  SELECT {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id, trending_date, ingested_at,
         max(views) AS views
  FROM trend_log GROUP BY ALL),
marked AS (
  SELECT *, row_number() OVER w = 1 OR views IS DISTINCT FROM lag(views) OVER w AS starts
  FROM once WINDOW w AS (PARTITION BY country, video_id, trending_date ORDER BY ingested_at))
SELECT country, video_id, trending_date, views, ingested_at AS valid_from,
       lead(ingested_at) OVER (PARTITION BY country, video_id, trending_date ORDER BY ingested_at) AS valid_to
FROM marked WHERE starts
"""
