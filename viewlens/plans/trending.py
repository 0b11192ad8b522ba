"""Trending-log jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import forecast, growth, history, overlap, revisions, sketches, tags, trendlog
from viewlens.session import fresh_dir
from viewlens.sources import trending as lines_reader
from viewlens.sources.sinks import SnapshotTable, write_text_lines
from viewlens.sources.files import read_trending_files
from viewlens.sources.multiline import multiline_records
from viewlens.sources.tables import read_spread, read_table

COUNTRY_A, COUNTRY_B = "GB", "US"
# The forecast learns from the days before this one.
FORECAST_CUT = "2026-04-01"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trend_log")


def _lines(spark: SparkSession, folder: str, raw_files: str | None = None) -> DataFrame:
    """Raw line records: the ``trend_lines`` table, or the CSV files under ``raw_files``."""
    if raw_files is not None:
        return read_trending_files(spark, raw_files)
    return read_spread(spark, folder, "trend_lines")


# ---- raw lines -------------------------------------------------------------

def trending_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed 18-field CSV records of the raw trending lines."""
    return lines_reader.csv_records(_lines(spark, folder))


def trending_ragged_recover(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with columns shifted by unquoted commas, re-anchored on ``000Z``."""
    return lines_reader.recovered_records(_lines(spark, folder))


def trending_multiline_recover(spark: SparkSession, folder: str, raw_files: str | None = None) -> DataFrame:
    """Records that line breaks in quoted text have split over several lines."""
    return multiline_records(_lines(spark, folder, raw_files))


def malformed_line_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines neither reader accepts, as stored."""
    return lines_reader.rejected_lines(_lines(spark, folder))


# ---- overlap ---------------------------------------------------------------

def country_pair_filter(spark: SparkSession, folder: str, a: str = COUNTRY_A,
                        b: str = COUNTRY_B) -> DataFrame:
    return overlap.country_pair_filter(_log(spark, folder), a, b)


def distinct_videos_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.distinct_videos_per_category(_log(spark, folder))


def shared_videos(spark: SparkSession, folder: str, a: str = COUNTRY_A,
                  b: str = COUNTRY_B) -> DataFrame:
    return overlap.shared_videos(_log(spark, folder), a, b)


def category_overlap(spark: SparkSession, folder: str, a: str = COUNTRY_A,
                     b: str = COUNTRY_B) -> DataFrame:
    return overlap.category_overlap(_log(spark, folder), a, b)


def overlap_all_country_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return overlap.overlap_all_country_pairs(_log(spark, folder))


def overlap_country_pair_top(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    return overlap.overlap_country_pair_top(_log(spark, folder), top)


def overlap_report_lines(result: DataFrame, b: str) -> DataFrame:
    """'<category>\\t; total: <n> ; <p.p>% in <B>' for each category_overlap row."""
    line = F.format_string(f"%s\t; total: %d ; %.1f%% in {b.replace('%', '%%')}",
                           F.col("category"), F.col("total"), F.col("pct"))
    return result.withColumn("line", line)


def overlap_report(spark: SparkSession, folder: str, a: str = COUNTRY_A, b: str = COUNTRY_B,
                   output: str | None = None) -> DataFrame:
    """(category, line) report of category_overlap, written as text to ``output``.

    Without ``output`` the lines go to a new folder under the shared work root.
    """
    output = output or fresh_dir(spark, "overlap_report")
    report = overlap_report_lines(overlap.category_overlap(_log(spark, folder), a, b), b)
    report = report.select("category", "line").checkpoint()
    write_text_lines(report, output)
    return report


def category_overlap_job(spark: SparkSession, folder: str, output: str | None = None,
                         a: str = COUNTRY_A, b: str = COUNTRY_B,
                         raw_files: str | None = None) -> DataFrame:
    """Raw trending lines to the overlap report, written under ``output``.

    Lines are classified once and checkpointed, so the rejected-line count,
    the report and the returned table all read the same parsed rows. The
    report goes to ``output/report`` and the count to ``output/rejected``.
    With ``raw_files`` the job reads trending CSV files from that folder
    instead of the line table.
    """
    if a == b:
        raise ValueError("countries A and B must differ")
    output = output or fresh_dir(spark, "category_overlap_job")
    classified = (lines_reader.classify_lines(_lines(spark, folder, raw_files))
                  .select("outcome", "video_id", "category", "country")
                  .checkpoint())
    rejected = classified.where(F.col("outcome") == lines_reader.REJECTED).count()
    records = classified.where(F.col("outcome") != lines_reader.REJECTED)
    result = overlap_report_lines(overlap.category_overlap(records, a, b), b).checkpoint()
    write_text_lines(result, f"{output}/report")
    spark.createDataFrame([(rejected,)], "rejected_lines long").coalesce(1) \
        .write.mode("overwrite").json(f"{output}/rejected")
    return result


# ---- growth ----------------------------------------------------------------

def appearance_counts(spark: SparkSession, folder: str) -> DataFrame:
    return growth.appearance_counts(_log(spark, folder))


def repeat_trending_filter(spark: SparkSession, folder: str, min_n: int = 2) -> DataFrame:
    return growth.repeat_trending_filter(growth.appearance_counts(_log(spark, folder)), min_n)


def first_two_views(spark: SparkSession, folder: str) -> DataFrame:
    return growth.first_two_views(_log(spark, folder))


def view_growth_pct(spark: SparkSession, folder: str) -> DataFrame:
    return growth.view_growth_pct(growth.first_two_views(_log(spark, folder)))


def growth_threshold_filter(spark: SparkSession, folder: str,
                            min_pct: float = growth.GROWTH_THRESHOLD) -> DataFrame:
    return growth.growth_threshold_filter(view_growth_pct(spark, folder), min_pct)


def _ranking(trending: DataFrame, min_pct: float) -> DataFrame:
    pct = growth.view_growth_pct(growth.first_two_views(trending))
    return growth.growth_ranking(growth.growth_threshold_filter(pct, min_pct))


def growth_ranking(spark: SparkSession, folder: str,
                   min_pct: float = growth.GROWTH_THRESHOLD) -> DataFrame:
    return _ranking(_log(spark, folder), min_pct)


def top_growth_per_country(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    return growth.top_growth_per_country(view_growth_pct(spark, folder), top)


def growth_report(spark: SparkSession, folder: str, output: str | None = None,
                  min_pct: float = growth.GROWTH_THRESHOLD) -> DataFrame:
    """(line_no, line) bracketed report, written as text to ``output`` in line order.

    Without ``output`` the lines go to a new folder under the shared work root.
    """
    output = output or fresh_dir(spark, "growth_report")
    report = growth.growth_report_lines(_ranking(_log(spark, folder), min_pct))
    report = report.select("line_no", "line").checkpoint()
    write_text_lines(report, output, order_col="line_no")
    return report


def view_growth_job(spark: SparkSession, folder: str, output: str | None = None,
                    min_pct: float = growth.GROWTH_THRESHOLD,
                    raw_files: str | None = None) -> DataFrame:
    """Raw trending lines to the ranked growth report, written under ``output``.

    With ``raw_files`` the job reads trending CSV files from that folder
    instead of the line table.
    """
    output = output or fresh_dir(spark, "view_growth_job")
    classified = (lines_reader.classify_lines(_lines(spark, folder, raw_files))
                  .select("outcome", "video_id", "trending_date", "views", "country")
                  .checkpoint())
    rejected = classified.where(F.col("outcome") == lines_reader.REJECTED).count()
    records = classified.where(F.col("outcome") != lines_reader.REJECTED)
    report = growth.growth_report_lines(_ranking(records, min_pct)).checkpoint()
    write_text_lines(report, f"{output}/report", order_col="line_no")
    spark.createDataFrame([(rejected,)], "rejected_lines long").coalesce(1) \
        .write.mode("overwrite").json(f"{output}/rejected")
    return report.select("line_no", "country", "video_id", "pct", "line")


# ---- curation and checks ---------------------------------------------------

def trend_log_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return trendlog.trend_log_dedup(_log(spark, folder))


def trend_log_validate(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Failing rows with their reason, appended to the ``quarantine`` table.

    Without ``quarantine`` the rows go to a new table under the shared work root.
    """
    quarantine = quarantine or fresh_dir(spark, "trend_log_quarantine")
    bad = trendlog.trend_log_validate(_log(spark, folder)).checkpoint()
    bad.write.mode("append").parquet(quarantine)
    return bad


def merge_latest(spark: SparkSession, table_root: str, rows: DataFrame) -> DataFrame:
    """Merge trending rows into the curated snapshot table at ``table_root``.

    The new snapshot is the latest-per-key reduction of the current snapshot
    plus ``rows``; merging the same rows again yields the same table.
    """
    table = SnapshotTable(spark, table_root)
    current = table.read()
    incoming = trendlog.curated_rows(rows)
    merged_input = incoming if current is None else current.unionByName(incoming)
    version = (table.latest_version() or 0) + 1
    return table.commit(trendlog.latest_per_key(merged_input), version)


def trend_log_upsert(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the trending log into the curated per-(country, video, day) table."""
    table_root = table_root or fresh_dir(spark, "trend_log_upsert")
    return merge_latest(spark, table_root, _log(spark, folder))


def trend_log_history(spark: SparkSession, folder: str, table_root: str | None = None) -> DataFrame:
    """Merge the trending log into the history table of view counts at ``table_root``, by default a new one."""
    return history.merge_history(spark, table_root or fresh_dir(spark, "trend_log_history"), _log(spark, folder))


def removed_video_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Build the curated table anew from the log and delete the videos that have been taken down.

    The purged table is committed first. Then the snapshot before it, which
    this run has written, is emptied, so that no version holds their data.
    """
    root = fresh_dir(spark, "removed_video_purge")
    log = _log(spark, folder)
    curated = merge_latest(spark, root, log)
    table = SnapshotTable(spark, root)
    full = table.latest_version()
    purged = table.commit(trendlog.without_removed(curated, log), full + 1)
    table.commit(spark.createDataFrame([], curated.schema), full)
    return purged


def growth_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    return revisions.growth_report_revisions(_log(spark, folder))


def tag_pair_associations(spark: SparkSession, folder: str, min_percent: int = 1) -> DataFrame:
    return tags.tag_pair_associations(_log(spark, folder), min_percent)


def view_forecast_job(spark: SparkSession, folder: str, cut: str = FORECAST_CUT) -> DataFrame:
    """Forecasts for the curated rows dated ``cut`` or later, learnt from the days before."""
    curated = trendlog.latest_per_key(trendlog.curated_rows(_log(spark, folder)))
    return forecast.forecast_views(curated, cut)


def monthly_view_gain_report(spark: SparkSession, folder: str) -> DataFrame:
    return growth.monthly_view_gain_report(_log(spark, folder))


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    return trendlog.late_arrival_summary(_log(spark, folder))


def trending_days_per_video(spark: SparkSession, folder: str) -> DataFrame:
    return trendlog.trending_days_per_video(_log(spark, folder))


def trend_propagation_lag(spark: SparkSession, folder: str) -> DataFrame:
    return trendlog.trend_propagation_lag(_log(spark, folder))


# ---- approximate ------------------------------------------------------------

def approx_distinct_videos_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_distinct_videos_per_category(_log(spark, folder))


def approx_category_overlap(spark: SparkSession, folder: str, a: str = COUNTRY_A,
                            b: str = COUNTRY_B) -> DataFrame:
    return sketches.approx_category_overlap(_log(spark, folder), a, b)


def views_quantiles_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.views_quantiles_per_category(_log(spark, folder))


def heavy_hitter_videos(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.heavy_hitter_videos(_log(spark, folder))


# Reference SQL (DuckDB) for the report and whole-job queries.
OVERLAP_REPORT_SQL = f"""
SELECT category, category || chr(9) || '; total: ' || total || ' ; ' || printf('%.1f', pct) || '% in US' AS line
FROM ({overlap.CATEGORY_OVERLAP_SQL})
"""

_RECORDS_AS_LOG = f"WITH trend_log AS ({lines_reader.LOADED_RECORDS_SQL}) "

CATEGORY_OVERLAP_JOB_SQL = _RECORDS_AS_LOG + f"""
SELECT category, total, shared, pct,
       category || chr(9) || '; total: ' || total || ' ; ' || printf('%.1f', pct) || '% in US' AS line
FROM ({overlap.CATEGORY_OVERLAP_SQL})
"""

VIEW_GROWTH_JOB_SQL = _RECORDS_AS_LOG + f"""
SELECT row_number() OVER (ORDER BY country DESC, pct DESC, video_id) AS line_no, country, video_id, pct,
       '(' || country || ',' || video_id || ', ' ||
       CASE WHEN pct = 'Infinity'::DOUBLE THEN 'Infinity' ELSE printf('%.1f', round(pct, 1)) END || '%)' AS line
FROM ({growth.GROWTH_THRESHOLD_FILTER_SQL})
"""


def ingest_quality_per_file(spark: SparkSession, folder: str, raw_files: str | None = None) -> DataFrame:
    """Per trending file: lines read, accepted by the CSV reader, recovered, rejected.

    A monitoring view of the ingest: a file whose share of recovered or
    rejected lines jumps points at a changed export or a broken upload.
    """
    tagged = lines_reader.classify_lines(_lines(spark, folder, raw_files))
    return (tagged.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count(F.when(F.col("outcome") == lines_reader.ACCEPTED, 1)).alias("n_csv"),
                 F.count(F.when(F.col("outcome") == lines_reader.RECOVERED, 1)).alias("n_recovered"),
                 F.count(F.when(F.col("outcome") == lines_reader.REJECTED, 1)).alias("n_rejected"))
            .withColumn("rejected_share", F.col("n_rejected") / F.col("n_lines")))


INGEST_QUALITY_PER_FILE_SQL = lines_reader.LINE_OUTCOMES_SQL + """
SELECT source_file, count(*) AS n_lines,
       count(*) FILTER (WHERE outcome = 'csv') AS n_csv,
       count(*) FILTER (WHERE outcome = 'recovered') AS n_recovered,
       count(*) FILTER (WHERE outcome = 'rejected') AS n_rejected,
       count(*) FILTER (WHERE outcome = 'rejected') / count(*) AS rejected_share
FROM tagged GROUP BY source_file
"""
