"""View growth between a video's first two appearances in a country.

A video's views are cumulative, so the jump between its first and second
trending appearance shows how fast it took off. Appearances are ordered by
trending_date, then views; repeated rows are separate appearances, so an
exact repeat of the first row gives no growth.

Plan shape: ``row_number() <= 2`` over (country, video) lets Spark insert a
partial ``WindowGroupLimit`` before the shuffle, so at most two rows per key
and input partition are exchanged. That is what keeps the hot video (a tenth
of all rows) from landing whole in one task. The conditional ``max`` then
pivots the two rows into v1 and v2.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.numeric import round_half_up
from viewlens.functions.text import duck_trim, java_trim
from viewlens.session import work_root

GROWTH_THRESHOLD = 1000.0


def appearances(trending: DataFrame) -> DataFrame:
    """Rows with views, keys trimmed: (country, video_id, trending_date, views)."""
    return (trending.where(F.col("views").isNotNull())
            .select(java_trim("country").alias("country"),
                    java_trim("video_id").alias("video_id"),
                    "trending_date", "views"))


def appearance_counts(trending: DataFrame) -> DataFrame:
    """(country, video_id, n): rows per country and video, repeats included."""
    return (appearances(trending).groupBy("country", "video_id")
            .agg(F.count(F.lit(1)).alias("n")))


def repeat_trending_filter(counts: DataFrame, min_n: int = 2) -> DataFrame:
    """Keep (country, video_id) pairs that appeared at least ``min_n`` times."""
    return counts.where(F.col("n") >= min_n)


def first_two_views(trending: DataFrame) -> DataFrame:
    """(country, video_id, v1, v2) for keys with at least two appearances."""
    order = Window.partitionBy("country", "video_id").orderBy("trending_date", "views")
    ranked = (appearances(trending)
              .withColumn("rn", F.row_number().over(order))
              .where(F.col("rn") <= 2))
    return (ranked.groupBy("country", "video_id")
            .agg(F.max(F.when(F.col("rn") == 1, F.col("views"))).alias("v1"),
                 F.max(F.when(F.col("rn") == 2, F.col("views"))).alias("v2"),
                 F.max("rn").alias("_n"))
            .where(F.col("_n") == 2)
            .drop("_n"))


def growth_pct(v1, v2):
    """(v2 - v1) * 100 / v1 in double; +Infinity from 0 views, null for 0 to 0."""
    d1, d2 = v1.cast("double"), v2.cast("double")
    return (F.when(v1 != 0, (d2 - d1) * F.lit(100.0) / d1)
            .when(v2 > 0, F.lit(float("inf")))
            .when(v2 < 0, F.lit(float("-inf"))))


def view_growth_pct(first_two: DataFrame) -> DataFrame:
    """Adds pct to first_two_views; negative growth stays negative."""
    return first_two.withColumn("pct", growth_pct(F.col("v1"), F.col("v2")))


def growth_threshold_filter(growth: DataFrame, min_pct: float = GROWTH_THRESHOLD) -> DataFrame:
    """(country, video_id, pct) with pct >= min_pct, compared unrounded."""
    return growth.where(F.col("pct") >= F.lit(float(min_pct))).select("country", "video_id", "pct")


def rank_within(df: DataFrame, group: str, order: list, name: str = "rank") -> DataFrame:
    """1-based row number (bigint) within ``group`` following ``order``, spread over many tasks.

    A window partitioned by ``group`` alone sorts each group in one task, so
    a group holding a third of the rows would stall the job. Here the rows
    are range-partitioned on (group, order) and saved, each partition numbers
    its own stretch of every group, and a small table of per-partition group
    sizes supplies the offset of each stretch.
    """
    spark = df.sparkSession
    work_root(spark)
    n = max(spark.sparkContext.defaultParallelism,
            int(spark.conf.get("spark.sql.shuffle.partitions")))
    placed = (df.repartitionByRange(n, F.col(group), *order)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint())
    local = placed.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid", group).orderBy(*order)))
    sizes = placed.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_pid", group,
        F.coalesce(F.sum("_size").over(Window.partitionBy(group).orderBy("_pid")
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (local.join(offsets, ["_pid", group])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def growth_ranking(kept: DataFrame) -> DataFrame:
    """Rank within country by pct descending, ties by video_id; ordered output.

    Rows come out ordered by country descending, then rank, whatever the
    input partitioning. Ranks come from :func:`rank_within`, so one country
    with most of the surging videos does not land in one task.
    """
    ranked = rank_within(kept, "country", [F.col("pct").desc(), F.col("video_id")])
    return (ranked.orderBy(F.col("country").desc(), F.col("rank"))
            .select("country", "video_id", "pct", F.col("rank").cast("int").alias("rank")))


def top_growth_per_country(growth: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest non-null growth values per country (country, rank, video_id, pct)."""
    order = Window.partitionBy("country").orderBy(F.col("pct").desc(), F.col("video_id"))
    return (growth.where(F.col("pct").isNotNull())
            .withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("country", "rank", "video_id", "pct"))


def growth_report_lines(ranking: DataFrame) -> DataFrame:
    """(line_no, line, country, video_id, pct) from :func:`growth_ranking` output.

    line = '(<country>,<video_id>, <pct>%)' with pct rounded half up to one
    decimal, or 'Infinity'. line_no runs over country descending, then the
    in-country rank. It is the rank plus the number of ranked rows of all
    countries sorting before, taken from a per-country count (one row per
    country), so numbering needs no single-task global window over the rows.
    """
    per_country = ranking.groupBy("country").agg(F.count(F.lit(1)).alias("_size"))
    offsets = per_country.select(
        "country",
        F.coalesce(F.sum("_size").over(Window.orderBy(F.col("country").desc())
                                       .rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    pct_text = F.when(F.col("pct") == float("inf"), F.lit("Infinity")).otherwise(
        F.format_string("%.1f", round_half_up(F.col("pct"), 1)))
    line = F.concat(F.lit("("), F.col("country"), F.lit(","), F.col("video_id"),
                    F.lit(", "), pct_text, F.lit("%)"))
    return (ranking.join(offsets, "country")
            .select((F.col("_offset") + F.col("rank")).cast("bigint").alias("line_no"),
                    "country", "video_id", "pct", line.alias("line"))
            .orderBy("line_no"))


_T = f"""
  SELECT {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id, trending_date, views
  FROM trend_log WHERE views IS NOT NULL
"""

def monthly_view_gain_report(trending: DataFrame) -> DataFrame:
    """(month, country, category, videos, gain) with subtotals, whose left-out column is null.

    Views are cumulative, so a video gains its largest less its smallest views
    within a month, country and category. Country codes are compared in upper
    case. Rows without views or category, and those that a spreadsheet
    error left with the id ``#NAME?``, are ignored.
    """
    rows = trending.select(
        F.trunc("trending_date", "month").alias("month"), F.upper(java_trim("country")).alias("country"),
        java_trim("category").alias("category"), java_trim("video_id").alias("video_id"), "views"
    ).where("views is not null and category is not null and video_id != '#NAME?'")
    gains = (rows.groupBy("month", "country", "category", "video_id")
             .agg((F.max("views") - F.min("views")).alias("gain")))
    month, country, category = F.col("month"), F.col("country"), F.col("category")
    levels = [[month, country, category], [month, country], [month, category], [month]]
    return (gains.groupingSets(levels, month, country, category)
            .agg(F.countDistinct("video_id").alias("videos"), F.sum("gain").alias("gain"))
            .select("month", "country", "category", "videos", "gain"))


MONTHLY_VIEW_GAIN_REPORT_SQL = f"""
WITH gains AS (
  SELECT date_trunc('month', trending_date)::DATE AS month, upper({duck_trim('country')}) AS country,
         {duck_trim('category')} AS category, {duck_trim('video_id')} AS video_id, max(views) - min(views) AS gain
  FROM trend_log WHERE views IS NOT NULL AND category IS NOT NULL AND {duck_trim('video_id')} <> '#NAME?' GROUP BY ALL)
SELECT month, country, category, count(DISTINCT video_id) AS videos, sum(gain)::BIGINT AS gain
FROM gains GROUP BY GROUPING SETS ((month, country, category), (month, country), (month, category), (month))
"""


APPEARANCE_COUNTS_SQL = f"SELECT country, video_id, count(*) AS n FROM ({_T}) GROUP BY ALL"

REPEAT_TRENDING_FILTER_SQL = APPEARANCE_COUNTS_SQL + " HAVING count(*) >= 2"

FIRST_TWO_VIEWS_SQL = f"""
SELECT country, video_id, max(views) FILTER (WHERE rn = 1) AS v1, max(views) FILTER (WHERE rn = 2) AS v2
FROM (SELECT *, row_number() OVER (PARTITION BY country, video_id ORDER BY trending_date, views) AS rn
      FROM ({_T}))
GROUP BY country, video_id HAVING count(*) FILTER (WHERE rn <= 2) = 2
"""

VIEW_GROWTH_PCT_SQL = f"""
SELECT country, video_id, v1, v2,
       CASE WHEN v1 <> 0 THEN (v2::DOUBLE - v1::DOUBLE) * 100.0 / v1::DOUBLE
            WHEN v2 > 0 THEN 'Infinity'::DOUBLE
            WHEN v2 < 0 THEN '-Infinity'::DOUBLE END AS pct
FROM ({FIRST_TWO_VIEWS_SQL})
"""

GROWTH_THRESHOLD_FILTER_SQL = f"SELECT country, video_id, pct FROM ({VIEW_GROWTH_PCT_SQL}) WHERE pct >= 1000.0"

GROWTH_RANKING_SQL = f"""
SELECT country, video_id, pct,
       row_number() OVER (PARTITION BY country ORDER BY pct DESC, video_id) AS rank
FROM ({GROWTH_THRESHOLD_FILTER_SQL})
"""

TOP_GROWTH_PER_COUNTRY_SQL = f"""
SELECT country, rank, video_id, pct FROM (
  SELECT country, video_id, pct,
         row_number() OVER (PARTITION BY country ORDER BY pct DESC, video_id) AS rank
  FROM ({VIEW_GROWTH_PCT_SQL}) WHERE pct IS NOT NULL)
WHERE rank <= 10
"""

GROWTH_REPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY country DESC, pct DESC, video_id) AS line_no,
       '(' || country || ',' || video_id || ', ' ||
       CASE WHEN pct = 'Infinity'::DOUBLE THEN 'Infinity' ELSE printf('%.1f', round(pct, 1)) END || '%)' AS line
FROM ({GROWTH_THRESHOLD_FILTER_SQL})
"""
