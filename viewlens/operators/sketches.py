"""Approximate aggregates with mergeable sketches, for logs too large to count exactly.

Every sketch here is a Spark built-in aggregate with partial (map-side)
merging, so each task ships one small sketch per group instead of the raw
ids, and hot groups cost no more than cold ones:

* Theta sketches (``theta_sketch_agg``) count distinct ids. They stay exact
  while a group has fewer distinct ids than the nominal size (4096 at
  ``lg_k = 12``) and beyond that have a relative standard error of about
  1/sqrt(4096) = 1.6%. Theta sketches also intersect, which gives overlaps.
* KLL sketches (``kll_sketch_agg_bigint``) answer quantiles with a bounded
  rank error (about 0.65% at k = 200, well inside 1%).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewlens.functions.text import duck_trim, java_trim
from viewlens.operators.overlap import overlap_pct, trimmed_keys

THETA_LG_K = 12
KLL_K = 400
HEAVY_SHARE = 0.01
SAMPLE_VIDEOS = 8192


def _sketched():
    """Theta sketches skip empty strings, so ids get a constant character in front."""
    return F.concat(F.lit("v"), F.col("video_id"))


def approx_distinct_videos_per_category(trending: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    """(category, country, n_videos_approx) from one theta sketch per group."""
    keys = trimmed_keys(trending).where(F.col("category").isNotNull())
    return (keys.groupBy("category", "country")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg(_sketched(), lg_k)).alias("n_videos_approx")))


def approx_category_overlap(trending: DataFrame, a: str, b: str, lg_k: int = THETA_LG_K) -> DataFrame:
    """(category, total, shared, pct): total from a theta sketch, shared from a sample of ids.

    Per category, ids are kept whose hash lies below a threshold that leaves
    about ``SAMPLE_VIDEOS`` of country A's videos. Both countries use the same
    threshold, and the overlap is counted exactly in the sample. Its error
    depends on A's videos only, however many B has.
    """
    if a == b:
        raise ValueError("countries A and B must differ")
    keys = (trimmed_keys(trending)
            .where(F.col("category").isNotNull() & F.col("country").isin(a, b)))
    of_a = F.when(F.col("country") == a, _sketched())
    totals = (keys.groupBy("category")
              .agg(F.theta_sketch_estimate(F.theta_sketch_agg(of_a, lg_k)).alias("total"))
              .withColumn("share", F.lit(float(SAMPLE_VIDEOS)) / F.greatest("total", F.lit(1))))
    place = F.shiftrightunsigned(F.xxhash64("video_id"), 33) / F.lit(2.0 ** 31)
    sample = (keys.join(totals, "category").where(place < F.col("share"))
              .groupBy("category", "video_id")
              .agg(F.bool_or(F.col("country") == a).alias("in_a"), F.bool_or(F.col("country") == b).alias("in_b"))
              .groupBy("category").agg(F.count_if("in_a").alias("seen"), F.count_if(F.expr("in_a and in_b")).alias("both")))
    shared = F.coalesce(F.round(F.col("both") * F.col("total") / F.nullif("seen", F.lit(0))), F.lit(0)).cast("bigint")
    return (totals.join(sample, "category", "left")
            .select("category", F.col("total").cast("bigint").alias("total"), shared.alias("shared"))
            .withColumn("pct", overlap_pct(F.col("total"), F.col("shared"))))


def views_quantiles_per_category(trending: DataFrame, k: int = KLL_K) -> DataFrame:
    """(category, n, p50, p90, p99): exact count, quantiles from one KLL sketch per category."""
    rows = (trending.where(F.col("views").isNotNull() & F.col("category").isNotNull())
            .select(java_trim("category").alias("category"), "views"))
    sk = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                      F.kll_sketch_agg_bigint("views", k).alias("s"))
    return sk.select("category", "n", *[F.kll_sketch_get_quantile_bigint("s", F.lit(p)).alias(name)
                                        for p, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99"))])


def heavy_hitter_videos(trending: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """(country, video_id, est, n_country): videos above ``share`` of their country's rows.

    Counting is one aggregation on (country, video) whose partial, map-side
    combine turns any number of rows of a hot video into one count per task,
    so the estimate here is the exact count (error 0, within any bound) and
    the pass is as cheap as a sketch. The threshold test compares with the
    exact per-country total from the same counts.
    """
    rows = (trending.where(F.col("views").isNotNull())
            .select(java_trim("country").alias("country"), java_trim("video_id").alias("video_id")))
    counts = rows.groupBy("country", "video_id").agg(F.count(F.lit(1)).alias("est"))
    totals = counts.groupBy("country").agg(F.sum("est").cast("bigint").alias("n_country"))
    return (counts.join(totals, "country")
            .where(F.col("est") > F.lit(share) * F.col("n_country"))
            .select("country", "video_id", "est", "n_country"))


HEAVY_HITTER_VIDEOS_SQL = f"""
WITH c AS (
  SELECT {duck_trim('country')} AS country, {duck_trim('video_id')} AS video_id, count(*) AS est
  FROM trend_log WHERE views IS NOT NULL GROUP BY ALL
), t AS (SELECT country, sum(est)::BIGINT AS n_country FROM c GROUP BY country)
SELECT country, video_id, est, n_country FROM c JOIN t USING (country) WHERE est > 0.01 * n_country
"""
