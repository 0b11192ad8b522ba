"""Approximate aggregates stay within their stated error on the test tables."""

import math

from tests.compare import data_dir, duck_rows
from viewlens.operators import overlap
from viewlens.plans import trending


def test_distinct_estimates(spark):
    folder = data_dir("sf0.01")
    got = {(r[0], r[1]): r[2] for r in trending.approx_distinct_videos_per_category(spark, folder).collect()}
    want = {(r[0], r[1]): r[2] for r in duck_rows(folder, overlap.DISTINCT_VIDEOS_PER_CATEGORY_SQL)}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.1 * want[k] for k in want)
    assert all(got[k] == want[k] for k in want if want[k] < 100)


def test_overlap_estimates(spark):
    folder = data_dir("sf0.01")
    got = {r[0]: r for r in trending.approx_category_overlap(spark, folder).collect()}
    want = {r[0]: r for r in duck_rows(folder, overlap.CATEGORY_OVERLAP_SQL)}
    assert set(got) == set(want)
    for cat, (_, total, shared, _pct) in want.items():
        g = got[cat]
        assert abs(g.total - total) <= 0.05 * total and abs(g.shared - shared) <= 0.05 * total
        assert g.shared <= g.total


def test_quantile_rank_error(spark):
    folder = data_dir("sf0.01")
    log = spark.read.parquet(f"{folder}/trend_log.parquet")
    for row in trending.views_quantiles_per_category(spark, folder).collect():
        views = sorted(r.views for r in log.where(log.views.isNotNull() & log.category.isNotNull()).collect()
                       if r.category.strip() == row.category)
        n = len(views)
        assert n == row.n
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = views.index(v) + 1
            hi = n - views[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark):
    folder = data_dir("sf0.01")
    got = {(r.country, r.video_id): (r.est, r.n_country) for r in trending.heavy_hitter_videos(spark, folder).collect()}
    counts = trending.appearance_counts(spark, folder).collect()
    totals = {}
    for r in counts:
        totals[r.country] = totals.get(r.country, 0) + r.n
    for r in counts:
        key = (r.country, r.video_id)
        if r.n > 0.01 * totals[r.country]:
            assert key in got
        if r.n < 0.005 * totals[r.country]:
            assert key not in got
        if key in got:
            assert r.n <= got[key][0] <= r.n + 0.001 * totals[r.country]


def test_overlap_error_does_not_grow_with_the_other_country(spark):
    from pyspark.sql import functions as F

    from viewlens.operators.sketches import approx_category_overlap

    for salt in ("x", "y"):
        rows = (spark.range(20_000).select(F.lit("GB").alias("country"), "id")
                .union(spark.range(10_000, 1_010_000).select(F.lit("US").alias("country"), "id"))
                .select("country", F.lit("Music").alias("category"), F.concat(F.lit(salt), "id").alias("video_id")))
        row = approx_category_overlap(rows, "GB", "US").first()
        assert abs(row.shared - 10_000) < 1000 and abs(row.total - 20_000) < 1000


def test_blank_ids_count(spark):
    from viewlens.operators.sketches import approx_distinct_videos_per_category

    rows = spark.createDataFrame([("GB", "Music", ""), ("GB", "Music", "a"), ("US", "Music", " ")],
                                 "country string, category string, video_id string")
    assert {r.country: r.n_videos_approx for r in approx_distinct_videos_per_category(rows).collect()} == {"GB": 2, "US": 1}
