"""Streaming jobs over trending rows and raw trending lines.

Sources are landing folders of Parquet files: typed trending rows (the
trend_log layout) or raw line records (source_file, line_no, line,
arrived_at). Files are taken in arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.functions.text import java_trim
from viewlens.operators import growth, overlap, trendlog
from viewlens.sources import trending as lines_reader
from viewlens.sources.sinks import SnapshotTable
from viewlens.streaming.common import (add_to_totals, file_stream, read_batches, read_totals, run_batches,
                                       write_batch)

TREND_LOG_SCHEMA = (
    "video_id string, trending_date date, title string, channel_title string, category_id int, "
    "category string, publish_time timestamp, tags string, views bigint, likes bigint, "
    "dislikes bigint, comment_count bigint, thumbnail_link string, comments_disabled boolean, "
    "ratings_disabled boolean, video_error_or_removed boolean, description string, "
    "country string, ingested_at timestamp")
TREND_LINES_SCHEMA = "source_file string, line_no int, line string, arrived_at timestamp"
RECORD_SCHEMA = ("source_file string, line_no int, video_id string, trending_date date, "
                 "category string, views bigint, country string, arrived_at timestamp")
QUARANTINE_SCHEMA = "source_file string, line_no int, line string, arrived_at timestamp"
OVERLAP_SCHEMA = "category string, total bigint, shared bigint"
FIRST_TWO_SCHEMA = "country string, video_id string, trending_date date, views bigint"
DAILY_SCHEMA = "trending_date date, country string, appearances bigint, videos bigint"


# ---- ingest ----------------------------------------------------------------

def trending_stream_ingest(spark: SparkSession, landing: str, out_root: str,
                           max_files_per_trigger: int | None = None,
                           until_done: bool = True):
    """Parse line files as they land; accepted rows to ``out_root/records``,
    rejected lines to ``out_root/quarantine``. Restartable from ``out_root/_checkpoint``.
    """
    records, quarantine = f"{out_root}/records", f"{out_root}/quarantine"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = lines_reader.classify_lines(batch).persist()
        write_batch(tagged.where(F.col("outcome") != lines_reader.REJECTED)
                    .select(*lines_reader.RECORD_COLUMNS, "arrived_at"), records, batch_id)
        write_batch(tagged.where(F.col("outcome") == lines_reader.REJECTED)
                    .select("source_file", "line_no", "line", "arrived_at"), quarantine, batch_id)
        tagged.unpersist()

    stream = file_stream(spark, landing, TREND_LINES_SCHEMA, max_files_per_trigger)
    return run_batches(stream, handle, f"{out_root}/_checkpoint", until_done, None)


def ingested_records(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/records", RECORD_SCHEMA)


def quarantined_lines(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/quarantine", QUARANTINE_SCHEMA)


# ---- overlap ---------------------------------------------------------------

def trending_stream_overlap(spark: SparkSession, landing: str, out_root: str, a: str, b: str,
                            max_files_per_trigger: int | None = None, until_done: bool = True):
    """Keep the category overlap of A and B up to date; each batch writes the new totals.

    Spark's state store holds, per category and video, when it was first seen
    in A and in B, and its latest time. Times are those of batches, which a
    replayed batch keeps. A batch gets the videos that it touched. One whose first
    time is also its latest is new, so it adds to the totals; repeated rows add
    nothing. The cost of a batch depends on its own rows, not on earlier ones.
    """
    if a == b:
        raise ValueError("countries A and B must differ")

    def handle(touched: DataFrame, batch_id: int) -> None:
        new_in_a = F.coalesce(F.col("in_a") == F.col("latest"), F.lit(False))
        both = F.when(F.col("in_a").isNotNull() & F.col("in_b").isNotNull(), F.greatest("in_a", "in_b"))
        new_in_both = F.coalesce(both == F.col("latest"), F.lit(False))
        changes = touched.groupBy("category").agg(F.sum(new_in_a.cast("long")).alias("total"),
                                                  F.sum(new_in_both.cast("long")).alias("shared"))
        add_to_totals(changes, f"{out_root}/totals", OVERLAP_SCHEMA, "category", batch_id)

    rows = overlap.country_pair_filter(file_stream(spark, landing, TREND_LOG_SCHEMA, max_files_per_trigger), a, b)
    seen = rows.where(F.col("category").isNotNull()).withColumn("now", F.current_timestamp())
    touched = seen.groupBy("category", "video_id").agg(
        F.min(F.when(F.col("country") == a, F.col("now"))).alias("in_a"),
        F.min(F.when(F.col("country") == b, F.col("now"))).alias("in_b"), F.max("now").alias("latest"))
    return run_batches(touched, handle, f"{out_root}/_checkpoint", until_done, output_mode="update")


def overlap_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Category overlap as of the latest batch."""
    return read_totals(spark, f"{out_root}/totals", OVERLAP_SCHEMA).withColumn(
        "pct", overlap.overlap_pct(F.col("total"), F.col("shared")))


# ---- growth ----------------------------------------------------------------

def _first_two_rows(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("country", "video_id").orderBy("trending_date", "views")
    return (rows.withColumn("_rn", F.row_number().over(order))
            .where(F.col("_rn") <= 2).drop("_rn"))


def trending_stream_growth(spark: SparkSession, landing: str, out_root: str,
                           max_files_per_trigger: int | None = None, until_done: bool = True):
    """Keep each batch's first two appearances per (country, video).

    The first two appearances over all rows are always among the union of
    every batch's own first two, so late rows with earlier dates revise the
    result when it is read, and a replayed batch rewrites the same rows.
    """
    kept = f"{out_root}/first_two"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_first_two_rows(growth.appearances(batch)), kept, batch_id)

    stream = file_stream(spark, landing, TREND_LOG_SCHEMA, max_files_per_trigger)
    return run_batches(stream, handle, f"{out_root}/_checkpoint", until_done)


def growth_result(spark: SparkSession, out_root: str,
                  min_pct: float = growth.GROWTH_THRESHOLD) -> DataFrame:
    """Current growth ranking from the kept appearances."""
    rows = _first_two_rows(read_batches(spark, f"{out_root}/first_two", FIRST_TWO_SCHEMA))
    order = Window.partitionBy("country", "video_id").orderBy("trending_date", "views")
    ranked = rows.withColumn("rn", F.row_number().over(order))
    first_two = (ranked.groupBy("country", "video_id")
                 .agg(F.max(F.when(F.col("rn") == 1, F.col("views"))).alias("v1"),
                      F.max(F.when(F.col("rn") == 2, F.col("views"))).alias("v2"),
                      F.max("rn").alias("_n"))
                 .where(F.col("_n") == 2).drop("_n"))
    return growth.growth_ranking(growth.growth_threshold_filter(
        growth.view_growth_pct(first_two), min_pct))


# ---- daily counts ------------------------------------------------------------

PARTIAL_SCHEMA = "country string, video_id string, n bigint, n_all bigint, trending_date date"
MARK_SCHEMA = "max_ingested timestamp"
_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 86_400_000_000


def _daily_from(partials: DataFrame) -> DataFrame:
    """Per day and country, the rows and distinct videos that arrived in time, if there are any."""
    per_video = partials.where("n > 0").groupBy("trending_date", "country", "video_id").agg(F.sum("n").alias("n"))
    return (per_video.groupBy("trending_date", "country")
            .agg(F.sum("n").cast("bigint").alias("appearances"),
                 F.count(F.lit(1)).cast("bigint").alias("videos")))


def daily_trending_counts_stream(spark: SparkSession, landing: str, out_root: str,
                                 max_files_per_trigger: int | None = None,
                                 until_done: bool = True, allowed_hours: int = 72):
    """Per (trending_date, country): rows and distinct videos, each day emitted once closed.

    Rows later than ``allowed_hours`` after the start of their day do not
    count. Each batch appends its per-(day, country, video) counts to a
    log partitioned by day, and its latest ingestion time to a one-row mark.
    A day is closed once the latest ingestion time seen passes the day's
    start plus ``allowed_hours`` (no on-time row can reach it after that, as
    rows arrive in ingestion order); batch ``n`` writes the days it closes to
    ``closed/batch=n``, reading only those days' log partitions, so a batch
    costs what it closes, not the whole history. The log also answers the
    whole-stream result, open days included.
    """
    log_root, closed_root = f"{out_root}/partials", f"{out_root}/closed"
    marks_root = f"{out_root}/marks"

    def handle(batch: DataFrame, batch_id: int) -> None:
        in_time = ~trendlog.is_too_late(F.col("trending_date"), F.col("ingested_at"), allowed_hours)
        partial = (batch.select("trending_date", java_trim_col("country"), java_trim_col("video_id"),
                                in_time.cast("long").alias("in_time"))
                   .groupBy("trending_date", "country", "video_id")
                   .agg(F.sum("in_time").alias("n"), F.count(F.lit(1)).alias("n_all"))).persist()
        # Rows of a day go together, or every task would write a small file for every day.
        write_batch(partial.hint("rebalance", "trending_date"), log_root, batch_id, partition_by=["trending_date"])
        # A late row tells the time as well as any other.
        write_batch(batch.agg(F.max("ingested_at").alias("max_ingested")), marks_root, batch_id)
        partial.unpersist()
        marks = read_batches(spark, marks_root, MARK_SCHEMA, keep_batch=True)
        bounds = marks.agg(
            _last_closed_day(F.max(F.when(F.col("batch") <= batch_id, F.col("max_ingested"))),
                             allowed_hours).alias("now"),
            _last_closed_day(F.max(F.when(F.col("batch") < batch_id, F.col("max_ingested"))),
                             allowed_hours).alias("then")).first()
        now, then = bounds["now"], bounds["then"]
        if now is None or (then is not None and now <= then):
            write_batch(spark.createDataFrame([], DAILY_SCHEMA), closed_root, batch_id)
            return
        history = read_batches(spark, log_root, PARTIAL_SCHEMA, keep_batch=True)
        day = F.unix_date("trending_date")
        wanted = (day <= F.lit(now)) & (F.col("batch") <= batch_id)
        if then is not None:
            wanted = wanted & (day > F.lit(then))
        write_batch(_daily_from(history.where(wanted).drop("batch")), closed_root, batch_id)

    stream = file_stream(spark, landing, TREND_LOG_SCHEMA, max_files_per_trigger)
    return run_batches(stream, handle, f"{out_root}/_checkpoint", until_done)


def _last_closed_day(moment, allowed_hours: int):
    """Unix day number of the latest trending day closed at ``moment``.

    Day D is closed once D's start plus ``allowed_hours`` lies before the
    moment; integer arithmetic on microseconds keeps this free of time zones.
    """
    cutoff = F.unix_micros(moment) - F.lit(allowed_hours * _HOUR_MICROS)
    return (F.ceil(cutoff / F.lit(float(_DAY_MICROS))) - 1).cast("int")


def daily_counts_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Whole-stream daily counts, closed and still open days alike."""
    return _daily_from(read_batches(spark, f"{out_root}/partials", PARTIAL_SCHEMA))


def closed_days(spark: SparkSession, out_root: str) -> DataFrame:
    """The days emitted so far, each written once by the batch that closed it."""
    return read_batches(spark, f"{out_root}/closed", DAILY_SCHEMA)


def closed_days_report(spark: SparkSession, out_root: str) -> DataFrame:
    """Each closed day's counts as emitted, next to those over the whole stream with late rows included.

    (trending_date, country, appearances, videos, all_appearances, all_videos)
    """
    every = (read_batches(spark, f"{out_root}/partials", PARTIAL_SCHEMA)
             .groupBy("trending_date", "country", "video_id").agg(F.sum("n_all").alias("n_all"))
             .groupBy("trending_date", "country").agg(F.sum("n_all").alias("all_appearances"),
                                                      F.count("*").alias("all_videos")))
    return closed_days(spark, out_root).join(every, ["trending_date", "country"])


def java_trim_col(name: str):
    return java_trim(name).alias(name)


# ---- upsert ----------------------------------------------------------------

def trend_log_stream_upsert(spark: SparkSession, landing: str, table_root: str,
                            max_files_per_trigger: int | None = None, until_done: bool = True,
                            compact_every: int = 8):
    """Merge each batch into the curated table by key, latest ingested version winning.

    The table is a compacted snapshot plus a change log. Batch ``n`` writes
    only its own latest-per-key rows to ``changes/batch=n`` (cost grows with
    the batch, not the table); every ``compact_every`` batches the changes
    are folded into snapshot ``n + 1``, computed from the previous snapshot,
    so replaying a batch after a restart rewrites the same folders. The
    latest-per-key reduction is associative and idempotent, so the table
    read at any time equals merging every batch in order.
    """
    changes = f"{table_root}/changes"
    snapshots = SnapshotTable(spark, f"{table_root}/compacted")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(trendlog.latest_per_key(trendlog.curated_rows(batch)), changes, batch_id)
        if (batch_id + 1) % compact_every == 0:
            merged = _merged_view(spark, table_root, upto_batch=batch_id)
            snapshots.commit(merged, batch_id + 1)

    stream = file_stream(spark, landing, TREND_LOG_SCHEMA, max_files_per_trigger)
    return run_batches(stream, handle, f"{table_root}/_checkpoint", until_done)


CURATED_SCHEMA = ("country string, video_id string, trending_date date, category string, "
                  "views bigint, likes bigint, dislikes bigint, comment_count bigint, "
                  "ingested_at timestamp")


def _merged_view(spark: SparkSession, table_root: str, upto_batch: int | None = None) -> DataFrame:
    """Latest per key over the newest snapshot and the changes written after it."""
    snapshots = SnapshotTable(spark, f"{table_root}/compacted")
    limit = upto_batch if upto_batch is not None else None
    version = None
    for v in snapshots.versions():
        if limit is None or v <= limit:
            version = v
    log = read_batches(spark, f"{table_root}/changes", CURATED_SCHEMA, keep_batch=True)
    newer = log.where(F.col("batch") >= (version or 0))
    if limit is not None:
        newer = newer.where(F.col("batch") <= limit)
    rows = newer.drop("batch")
    if version is not None:
        rows = snapshots.read(version).select(*rows.columns).unionByName(rows)
    return trendlog.latest_per_key(rows)


def upsert_result(spark: SparkSession, table_root: str) -> DataFrame:
    """The curated table as of the latest processed batch."""
    return _merged_view(spark, table_root)
