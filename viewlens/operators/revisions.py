"""Monthly growth reports as they were published, next to what is known today.

A report comes out on the first day of each month and lists the surging videos
of all days before it. Late rows and corrections change such a report
afterwards. The log isn't copied for each report: a video's first two
appearances change in few months only, so each stretch of months with the same
two is computed once, and only surging videos are spread over their reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.text import duck_trim, java_trim
from viewlens.operators.growth import GROWTH_THRESHOLD, growth_pct

_MICROS_PER_DAY = 86_400_000_000


def _next_report(day: Column) -> Column:
    """The first day of a month that comes after ``day``."""
    return F.add_months(F.trunc(day, "month"), 1)


def _monthly_growth(rows: DataFrame, last_report: Column, min_pct: float, name: str) -> DataFrame:
    """(report_date, country, video_id, <name>) of every report, each from the rows ``known`` by then."""
    keys = ["country", "video_id"]
    # Of the rows that become known in one month, later reports need the first two at most.
    order = Window.partitionBy(*keys, "known").orderBy("trending_date", "views")
    first = rows.withColumn("rn", F.row_number().over(order)).where("rn <= 2")
    months = (first.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("trending_date", "views", "known"))).alias("seen"))
              .withColumn("months", F.array_sort(F.array_distinct("seen.known"))))
    stretches = months.select(*keys, "seen", "months", F.posexplode("months").alias("i", "since")).select(
        *keys, "since", F.get("months", F.col("i") + 1).alias("until"),
        F.slice(F.filter("seen", lambda row: row["known"] <= F.col("since")), 1, 2)["views"].alias("views"))
    pct = growth_pct(F.get("views", F.lit(0)), F.get("views", F.lit(1)))
    surging = stretches.where(F.size("views") == 2).withColumn(name, pct).where(F.col(name) >= F.lit(float(min_pct)))
    last = F.least(last_report, F.add_months("until", -1))
    return surging.where(F.col("since") <= last_report).select(
        F.explode(F.sequence("since", last, F.expr("interval 1 month"))).alias("report_date"), *keys, name)


def growth_report_revisions(trending: DataFrame, min_pct: float = GROWTH_THRESHOLD) -> DataFrame:
    """(report_date, country, video_id, pct_published, pct_revised) of each video in either version of a report.

    The published version knows the rows ingested before the report's day
    began (UTC), the revised one all rows. A version that lacks the video has
    null.
    """
    last_day = trending.agg(F.max("trending_date")).first()[0]
    last_report = F.trunc(F.lit(last_day).cast("date"), "month")
    ingested_on = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / _MICROS_PER_DAY).cast("int"))
    rows = trending.where("views is not null").select(
        java_trim("country").alias("country"), java_trim("video_id").alias("video_id"), "trending_date", "views",
        _next_report(F.col("trending_date")).alias("known"), _next_report(ingested_on).alias("delivered"))
    published = rows.withColumn("known", F.greatest("known", "delivered"))
    return _monthly_growth(published, last_report, min_pct, "pct_published").join(
        _monthly_growth(rows, last_report, min_pct, "pct_revised"), ["report_date", "country", "video_id"], "full")


GROWTH_REPORT_REVISIONS_SQL = f"""
WITH reports AS (
  SELECT unnest(generate_series(date_trunc('month', min(trending_date)) + INTERVAL 1 MONTH,
                                max(trending_date)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS report_date FROM trend_log),
known AS (
  SELECT report_date, revised, {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id, trending_date, views
  FROM trend_log JOIN reports ON trending_date < report_date CROSS JOIN (VALUES (true), (false)) v(revised)
  WHERE views IS NOT NULL AND (revised OR epoch_us(ingested_at) < epoch_us(report_date::TIMESTAMP))),
ranked AS (
  SELECT *, lead(views) OVER w AS v2, row_number() OVER w AS rn FROM known
  WINDOW w AS (PARTITION BY report_date, revised, country, video_id ORDER BY trending_date, views)),
growth AS (
  SELECT *, CASE WHEN views <> 0 THEN (v2::DOUBLE - views::DOUBLE) * 100.0 / views::DOUBLE
                 WHEN v2 > 0 THEN 'Infinity'::DOUBLE END AS pct
  FROM ranked WHERE rn = 1 AND v2 IS NOT NULL)
SELECT report_date, country, video_id, max(pct) FILTER (NOT revised) AS pct_published, max(pct) FILTER (revised) AS pct_revised
FROM growth WHERE pct >= 1000 GROUP BY ALL
"""
