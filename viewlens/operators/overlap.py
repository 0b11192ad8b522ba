"""Category overlap between countries' trending videos.

Question answered: per category, how many distinct videos trended in
country A, and what share of them also trended in country B under the same
category? Keys are trimmed of characters up to U+0020 and compared
case-sensitively, so ``' GB'`` is GB while ``'gb'`` is its own country.

Plan shape: the per-(category, video) membership flags are one aggregation
(partial aggregation collapses repeats and the hot video map-side), and the
per-category totals are a second, tiny aggregation. No join is needed, and
categories seen only in B survive with total 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.functions.numeric import round_half_up
from viewlens.functions.text import duck_trim, java_trim


def trimmed_keys(trending: DataFrame) -> DataFrame:
    """category, country, video_id trimmed; category null stays null."""
    return trending.select(java_trim("category").alias("category"),
                           java_trim("country").alias("country"),
                           java_trim("video_id").alias("video_id"))


def country_pair_filter(trending: DataFrame, a: str, b: str) -> DataFrame:
    """Rows whose trimmed country is A or B, projected to category, country, video_id.

    Repeated rows stay repeated. The country test is pushed below the trim as
    far as Catalyst can; the projection prunes the scan to three columns.
    """
    return trimmed_keys(trending).where(F.col("country").isin(a, b))


def distinct_videos_per_category(trending: DataFrame) -> DataFrame:
    """(category, country, n_videos): distinct videos per category and country."""
    keys = trimmed_keys(trending).where(F.col("category").isNotNull())
    # Distinct (category, country, video) first, then a count: two
    # aggregations with partial combining instead of one count-distinct that
    # would hold every video id of a group in one task.
    return (keys.distinct()
            .groupBy("category", "country")
            .agg(F.count(F.lit(1)).alias("n_videos")))


def _membership(trending: DataFrame, a: str, b: str) -> DataFrame:
    if a == b:
        raise ValueError("countries A and B must differ")
    keys = country_pair_filter(trending, a, b).where(F.col("category").isNotNull())
    return (keys.groupBy("category", "video_id")
            .agg(F.max((F.col("country") == a).cast("int")).alias("in_a"),
                 F.max((F.col("country") == b).cast("int")).alias("in_b")))


def shared_videos(trending: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct (category, video_id) seen in both A and B under that category."""
    return (_membership(trending, a, b)
            .where((F.col("in_a") == 1) & (F.col("in_b") == 1))
            .select("category", "video_id"))


def overlap_pct(total, shared):
    """100 * shared / total rounded half up to one decimal; 0.0 when total is 0."""
    return F.when(total == 0, F.lit(0.0)).otherwise(
        round_half_up(F.lit(100.0) * shared / total, 1))


def category_overlap(trending: DataFrame, a: str, b: str) -> DataFrame:
    """(category, total, shared, pct) for countries A and B; not symmetric.

    total = A's distinct videos in the category, shared = those B also has in
    the same category. Categories seen only in B are kept with total 0.
    """
    per_video = _membership(trending, a, b)
    return (per_video.groupBy("category")
            .agg(F.sum("in_a").cast("bigint").alias("total"),
                 F.sum(F.col("in_a") * F.col("in_b")).cast("bigint").alias("shared"))
            .select("category", "total", "shared",
                    overlap_pct(F.col("total"), F.col("shared")).alias("pct")))


def overlap_country_pair_top(trending: DataFrame, top: int = 10) -> DataFrame:
    """(category, rank, country_a, country_b, total, shared, pct): per category the pairs that overlap most.

    Country codes are compared in upper case. Pairs are ordered by the exact
    share of country A's videos that B has too, then by larger total, then by
    code. Pairs without a shared video are left out.
    """
    keys = (trimmed_keys(trending).where(F.col("category").isNotNull())
            .select("category", F.upper("country").alias("country"), "video_id"))
    sets = (keys.groupBy("category", "video_id").agg(F.array_sort(F.collect_set("country")).alias("countries"))
            .groupBy("category", "countries").agg(F.count(F.lit(1)).alias("n")))
    totals = (sets.select("category", "n", F.explode("countries").alias("country_a"))
              .groupBy("category", "country_a").agg(F.sum("n").alias("total")))
    shared = (sets.where(F.size("countries") > 1)
              .select("category", "n", F.explode("countries").alias("country_a"), "countries")
              .select("category", "n", "country_a", F.explode("countries").alias("country_b"))
              .where("country_a != country_b")
              .groupBy("category", "country_a", "country_b").agg(F.sum("n").alias("shared")))
    order = Window.partitionBy("category").orderBy(F.desc(F.col("shared") / F.col("total")), F.desc("total"),
                                                   "country_a", "country_b")
    return (shared.join(totals, ["category", "country_a"]).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= top)
            .select("category", "rank", "country_a", "country_b", "total", "shared",
                    overlap_pct(F.col("total"), F.col("shared")).alias("pct")))


def overlap_all_country_pairs(trending: DataFrame, max_broadcast_countries: int = 10_000) -> DataFrame:
    """category_overlap for every ordered pair of different countries at once.

    Videos are first reduced to their set of countries per category, and
    videos with the same set are counted together, so the pair expansion runs
    over distinct country sets, not over videos. The cross product with the
    country list is what the result is made of (one row per category and
    ordered pair where the category is seen in either country); the country
    list is broadcast only when its counted size is below
    ``max_broadcast_countries``.
    """
    keys = trimmed_keys(trending).where(F.col("category").isNotNull()).distinct()
    sets = (keys.groupBy("category", "video_id")
            .agg(F.array_sort(F.collect_set("country")).alias("countries"))
            .groupBy("category", "countries")
            .agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select("category", "n", F.explode("countries").alias("country_a"), "countries")
             .select("category", "n", "country_a", F.explode("countries").alias("country_b"))
             .groupBy("category", "country_a", "country_b")
             .agg(F.sum("n").cast("bigint").alias("cnt")))
    totals = (pairs.where(F.col("country_a") == F.col("country_b"))
              .select("category", F.col("country_a").alias("country"), F.col("cnt").alias("total")))
    shared = pairs.where(F.col("country_a") != F.col("country_b"))

    countries = keys.select("country").distinct()
    n_countries = countries.count()
    other = countries.withColumnRenamed("country", "other")
    if n_countries <= max_broadcast_countries:
        other = F.broadcast(other)
    present = totals.select("category", "country")
    grid_a = (present.join(other, F.col("country") != F.col("other"))
              .select("category", F.col("country").alias("country_a"), F.col("other").alias("country_b")))
    grid_b = (present.join(other, F.col("country") != F.col("other"))
              .select("category", F.col("other").alias("country_a"), F.col("country").alias("country_b")))
    grid = grid_a.union(grid_b).distinct()
    tot = totals.withColumnRenamed("country", "country_a")
    out = (grid.join(tot, ["category", "country_a"], "left")
           .join(shared.withColumnRenamed("cnt", "shared"), ["category", "country_a", "country_b"], "left")
           .select("country_a", "country_b", "category",
                   F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
                   F.coalesce("shared", F.lit(0)).cast("bigint").alias("shared")))
    return out.withColumn("pct", overlap_pct(F.col("total"), F.col("shared")))


# What category_overlap returns for A = 'GB', B = 'US', stated in SQL over
# the typed trending log (DuckDB dialect).
CATEGORY_OVERLAP_SQL = f"""
WITH t AS (
  SELECT {duck_trim('category')} AS category, {duck_trim('country')} AS country,
         {duck_trim('video_id')} AS video_id
  FROM trend_log
), v AS (
  SELECT category, video_id, max(country = 'GB')::INT AS in_a, max(country = 'US')::INT AS in_b
  FROM t WHERE category IS NOT NULL AND country IN ('GB', 'US')
  GROUP BY category, video_id
)
SELECT category, sum(in_a)::BIGINT AS total, sum(in_a * in_b)::BIGINT AS shared,
       CASE WHEN sum(in_a) = 0 THEN 0.0 ELSE round(100.0 * sum(in_a * in_b) / sum(in_a), 1) END AS pct
FROM v GROUP BY category
"""

COUNTRY_PAIR_FILTER_SQL = f"""
SELECT {duck_trim('category')} AS category, {duck_trim('country')} AS country,
       {duck_trim('video_id')} AS video_id
FROM trend_log WHERE {duck_trim('country')} IN ('GB', 'US')
"""

DISTINCT_VIDEOS_PER_CATEGORY_SQL = f"""
SELECT category, country, count(DISTINCT video_id) AS n_videos FROM (
  SELECT {duck_trim('category')} AS category, {duck_trim('country')} AS country,
         {duck_trim('video_id')} AS video_id FROM trend_log)
WHERE category IS NOT NULL GROUP BY category, country
"""

SHARED_VIDEOS_SQL = f"""
SELECT category, video_id FROM (
  SELECT {duck_trim('category')} AS category, {duck_trim('country')} AS country,
         {duck_trim('video_id')} AS video_id FROM trend_log)
WHERE category IS NOT NULL
GROUP BY category, video_id
HAVING bool_or(country = 'GB') AND bool_or(country = 'US')
"""

OVERLAP_ALL_COUNTRY_PAIRS_SQL = f"""
WITH t AS (
  SELECT DISTINCT {duck_trim('category')} AS category, {duck_trim('country')} AS country,
         {duck_trim('video_id')} AS video_id
  FROM trend_log WHERE {duck_trim('category')} IS NOT NULL
), cc AS (SELECT DISTINCT category, country FROM t),
countries AS (SELECT DISTINCT country FROM t),
grid AS (
  SELECT cc.category, cc.country AS country_a, o.country AS country_b FROM cc JOIN countries o ON o.country <> cc.country
  UNION
  SELECT cc.category, o.country AS country_a, cc.country AS country_b FROM cc JOIN countries o ON o.country <> cc.country
), tot AS (SELECT category, country, count(*) AS total FROM t GROUP BY ALL),
sh AS (
  SELECT x.category, x.country AS country_a, y.country AS country_b, count(*) AS shared
  FROM t x JOIN t y ON x.category = y.category AND x.video_id = y.video_id AND x.country <> y.country
  GROUP BY ALL
)
SELECT g.country_a, g.country_b, g.category, coalesce(tot.total, 0)::BIGINT AS total,
       coalesce(sh.shared, 0)::BIGINT AS shared,
       CASE WHEN coalesce(tot.total, 0) = 0 THEN 0.0
            ELSE round(100.0 * coalesce(sh.shared, 0) / tot.total, 1) END AS pct
FROM grid g
LEFT JOIN tot ON tot.category = g.category AND tot.country = g.country_a
LEFT JOIN sh ON sh.category = g.category AND sh.country_a = g.country_a AND sh.country_b = g.country_b
"""

OVERLAP_COUNTRY_PAIR_TOP_SQL = f"""
WITH t AS (
  SELECT DISTINCT {duck_trim('category')} AS category, upper({duck_trim('country')}) AS country,
         {duck_trim('video_id')} AS video_id
  FROM trend_log WHERE category IS NOT NULL),
tot AS (SELECT category, country, count(*) AS total FROM t GROUP BY ALL),
sh AS (
  SELECT x.category, x.country AS country_a, y.country AS country_b, count(*) AS shared
  FROM t x JOIN t y ON x.category = y.category AND x.video_id = y.video_id AND x.country <> y.country GROUP BY ALL),
ranked AS (
  SELECT sh.*, total, row_number() OVER (PARTITION BY sh.category
                                         ORDER BY shared / total DESC, total DESC, country_a, country_b) AS rank
  FROM sh JOIN tot ON tot.category = sh.category AND tot.country = sh.country_a)
SELECT category, rank, country_a, country_b, total, shared, round(100.0 * shared / total, 1) AS pct
FROM ranked WHERE rank <= 10
"""
