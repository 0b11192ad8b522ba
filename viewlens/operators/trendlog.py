"""Curation and data checks of the typed trending log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.numeric import safe_ratio
from viewlens.functions.text import duck_trim, java_trim

LATE_AFTER_HOURS = 72
_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000

TREND_LOG_COLUMNS = [
    "video_id", "trending_date", "title", "channel_title", "category_id", "category",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count", "thumbnail_link",
    "comments_disabled", "ratings_disabled", "video_error_or_removed", "description",
    "country", "ingested_at",
]
CURATED_KEY = ["country", "video_id", "trending_date"]
CURATED_COLUMNS = CURATED_KEY + ["category", "views", "likes", "dislikes", "comment_count",
                                 "ingested_at"]


def delay_micros(trending_date, ingested_at):
    """ingested_at minus midnight UTC at the start of trending_date, in microseconds."""
    return F.unix_micros(ingested_at) - F.unix_date(trending_date).cast("bigint") * F.lit(_MICROS_PER_DAY)


def is_too_late(trending_date, ingested_at, hours: int = LATE_AFTER_HOURS):
    return delay_micros(trending_date, ingested_at) > F.lit(hours * _MICROS_PER_HOUR)


def trend_log_dedup(trending: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, values compared as stored."""
    return trending.select(*TREND_LOG_COLUMNS).distinct()


def _blank(name: str):
    """True when the column is null or empty after trimming."""
    return F.coalesce(java_trim(name) == "", F.lit(True))


def trend_log_validate(trending: DataFrame) -> DataFrame:
    """Rows the analytics cannot use, each with the first failing check."""
    reason = (F.when(_blank("video_id"), F.lit("video_id_blank"))
              .when(_blank("country"), F.lit("country_blank"))
              .when(F.col("views").isNull(), F.lit("views_null"))
              .when(F.col("views") < 0, F.lit("views_negative"))
              .when(_blank("category"), F.lit("category_null")))
    return (trending.select("video_id", "country", "trending_date", "ingested_at",
                            reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def curated_rows(trending: DataFrame) -> DataFrame:
    """Trending rows in the curated layout, keys trimmed."""
    return trending.select(java_trim("country").alias("country"),
                           java_trim("video_id").alias("video_id"), "trending_date",
                           java_trim("category").alias("category"), "views", "likes",
                           "dislikes", "comment_count", "ingested_at")


def latest_per_key(rows: DataFrame) -> DataFrame:
    """Reduce curated rows to one per key: latest ingested_at, then larger views.

    ``max`` over a struct ordered (ingested_at, views, ...) is an ordinary
    aggregate with partial combining, so the reduction is associative and
    idempotent: reducing again, or in any batch split, gives the same rows.
    Null views sort lowest. Rows still tied are identical in the ordering
    fields; the remaining fields break the tie deterministically.
    """
    rest = [c for c in CURATED_COLUMNS if c not in CURATED_KEY + ["ingested_at", "views"]]
    best = F.max(F.struct("ingested_at", "views", *rest)).alias("_best")
    return (rows.groupBy(*CURATED_KEY).agg(best)
            .select(*CURATED_KEY, *[F.col(f"_best.{c}").alias(c) for c in CURATED_COLUMNS
                                    if c not in CURATED_KEY]))


def without_removed(curated: DataFrame, trending: DataFrame) -> DataFrame:
    """Curated rows of videos that haven't been taken down, over all countries and days.

    A video is taken down when ``video_error_or_removed`` is true in its latest
    row by trending day, then time of ingestion. Of several latest rows one
    true flag is enough; null counts as false.
    """
    flag = F.coalesce("video_error_or_removed", F.lit(False)).alias("flag")
    latest = (trending.groupBy(java_trim("video_id").alias("video_id"))
              .agg(F.max(F.struct("trending_date", "ingested_at", flag)).alias("last")))
    return curated.join(latest.where("last.flag").select("video_id"), "video_id", "left_anti").select(*curated.columns)


def late_arrival_summary(trending: DataFrame, hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per country: rows, rows later than ``hours``, their share and the worst delay."""
    delay = delay_micros(F.col("trending_date"), F.col("ingested_at"))
    rows = trending.select(java_trim("country").alias("country"), delay.alias("_delay"))
    return (rows.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("_delay") > F.lit(hours * _MICROS_PER_HOUR), 1)).alias("n_late"),
                 F.max("_delay").alias("_max"))
            .select("country", "n", "n_late", safe_ratio(F.col("n_late"), F.col("n")).alias("late_share"),
                    (F.col("_max") / F.lit(float(_MICROS_PER_HOUR))).alias("max_delay_hours")))


def _appearance_keys(trending: DataFrame) -> DataFrame:
    return (trending.where(F.col("views").isNotNull())
            .select(java_trim("country").alias("country"), java_trim("video_id").alias("video_id"),
                    "trending_date"))


def trending_days_per_video(trending: DataFrame) -> DataFrame:
    """(country, video_id, n_rows, n_days, first_date, last_date)."""
    keys = _appearance_keys(trending)
    # Rows per day first: count-distinct of days becomes a count of the
    # pre-aggregated (key, day) rows, combined map-side.
    per_day = keys.groupBy("country", "video_id", "trending_date").agg(F.count(F.lit(1)).alias("_n"))
    return (per_day.groupBy("country", "video_id")
            .agg(F.sum("_n").cast("bigint").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_days"),
                 F.min("trending_date").alias("first_date"),
                 F.max("trending_date").alias("last_date")))


def trend_propagation_lag(trending: DataFrame) -> DataFrame:
    """(video_id, country, first_date, lag_days) for videos in two or more countries."""
    firsts = (_appearance_keys(trending).groupBy("video_id", "country")
              .agg(F.min("trending_date").alias("first_date")))
    per_video = Window.partitionBy("video_id")
    return (firsts.withColumn("_n", F.count(F.lit(1)).over(per_video))
            .withColumn("_start", F.min("first_date").over(per_video))
            .where(F.col("_n") >= 2)
            .select("video_id", "country", "first_date",
                    F.datediff("first_date", "_start").alias("lag_days")))


_ALL = ", ".join(TREND_LOG_COLUMNS)

TREND_LOG_DEDUP_SQL = f"SELECT DISTINCT {_ALL} FROM trend_log"

TREND_LOG_VALIDATE_SQL = f"""
SELECT video_id, country, trending_date, ingested_at, reason FROM (
  SELECT video_id, country, trending_date, ingested_at,
    CASE WHEN coalesce({duck_trim('video_id')}, '') = '' THEN 'video_id_blank'
         WHEN coalesce({duck_trim('country')}, '') = '' THEN 'country_blank'
         WHEN views IS NULL THEN 'views_null'
         WHEN views < 0 THEN 'views_negative'
         WHEN coalesce({duck_trim('category')}, '') = '' THEN 'category_null' END AS reason
  FROM trend_log) WHERE reason IS NOT NULL
"""

TREND_LOG_UPSERT_SQL = f"""
SELECT country, video_id, trending_date, category, views, likes, dislikes, comment_count, ingested_at
FROM (
  SELECT {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id, trending_date,
         {duck_trim('category')} AS category, views, likes, dislikes, comment_count, ingested_at,
         row_number() OVER (PARTITION BY {duck_trim('country')}, {duck_trim('video_id')}, trending_date
                            ORDER BY ingested_at DESC, views DESC NULLS LAST,
                                     {duck_trim('category')} DESC NULLS LAST, likes DESC NULLS LAST,
                                     dislikes DESC NULLS LAST, comment_count DESC NULLS LAST) AS rn
  FROM trend_log)
WHERE rn = 1
"""

REMOVED_VIDEO_PURGE_SQL = f"""
WITH ranked AS (
  SELECT {duck_trim('video_id')} AS video_id, coalesce(video_error_or_removed, false) AS flag,
         rank() OVER (PARTITION BY {duck_trim('video_id')} ORDER BY trending_date DESC, ingested_at DESC) AS place
  FROM trend_log)
SELECT * FROM ({TREND_LOG_UPSERT_SQL})
WHERE video_id NOT IN (SELECT video_id FROM ranked WHERE place = 1 AND flag AND video_id IS NOT NULL)
"""

LATE_ARRIVAL_SUMMARY_SQL = f"""
SELECT country, count(*) AS n,
       count(*) FILTER (WHERE delay > 72 * 3600e6) AS n_late,
       count(*) FILTER (WHERE delay > 72 * 3600e6) / count(*) AS late_share,
       max(delay) / 3600e6 AS max_delay_hours
FROM (SELECT {duck_trim('country')} AS country,
             epoch_us(ingested_at) - epoch_us(trending_date::TIMESTAMP) AS delay FROM trend_log)
GROUP BY country
"""

_KEYS = f"""SELECT {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id, trending_date
FROM trend_log WHERE views IS NOT NULL"""

TRENDING_DAYS_PER_VIDEO_SQL = f"""
SELECT country, video_id, count(*) AS n_rows, count(DISTINCT trending_date) AS n_days,
       min(trending_date) AS first_date, max(trending_date) AS last_date
FROM ({_KEYS}) GROUP BY ALL
"""

TREND_PROPAGATION_LAG_SQL = f"""
SELECT video_id, country, first_date,
       (first_date - min(first_date) OVER (PARTITION BY video_id))::INT AS lag_days
FROM (SELECT video_id, country, min(trending_date) AS first_date FROM ({_KEYS}) GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY video_id) >= 2
"""

DAILY_TRENDING_COUNTS_SQL = f"""
SELECT trending_date, country, count(*) AS appearances, count(DISTINCT video_id) AS videos
FROM (SELECT trending_date, {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id
      FROM trend_log
      WHERE epoch_us(ingested_at) - epoch_us(trending_date::TIMESTAMP) <= 72 * 3600e6)
GROUP BY ALL
"""

DAILY_TRENDING_CLOSED_DAYS_SQL = f"""
WITH rows AS (
    SELECT trending_date, {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id,
           epoch_us(ingested_at) - epoch_us(trending_date::TIMESTAMP) <= 72 * 3600e6 AS in_time,
           epoch_us(trending_date::TIMESTAMP) + 72 * 3600e6 < (SELECT max(epoch_us(ingested_at)) FROM trend_log) AS closed
    FROM trend_log)
SELECT trending_date, country, count(*) FILTER (in_time) AS appearances,
       count(DISTINCT video_id) FILTER (in_time) AS videos, count(*) AS all_appearances,
       count(DISTINCT video_id) AS all_videos
FROM rows WHERE closed GROUP BY ALL HAVING count(*) FILTER (in_time) > 0
"""
