"""Overlap and growth on a hand-worked log, plus laws that must hold on real tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import data_dir
from viewlens.operators import growth, overlap
from viewlens.plans import trending

SMALL = [
    ("GB", "v1", "Music", "2024-01-01", 100), ("GB", "v1", "Music", "2024-01-02", 1100),
    ("GB", "v1", "Music", "2024-01-03", 999999), ("GB", "v2", "Music", "2024-01-01", 10000),
    ("GB", "v2", "Music", "2024-01-02", 109999), ("GB", "v3", "Music", "2024-01-01", 5),
    ("GB", "v4", "Sports", "2024-01-01", 0), ("GB", "v4", "Sports", "2024-01-02", 0),
    ("US", "v1", "Music", "2024-01-01", 10), ("US", "v1", "Music", "2024-01-02", 500),
    ("US", "v3", "Comedy", "2024-01-01", 0), ("US", "v3", "Comedy", "2024-01-02", 7),
    ("DE", "v2", "Music", "2024-01-01", 16), ("DE", "v2", "Music", "2024-01-02", 177),
]


def small(spark, rows=SMALL):
    data = [(c, v, cat, dt.date.fromisoformat(d), n) for c, v, cat, d, n in rows]
    return spark.createDataFrame(data, "country string, video_id string, category string, "
                                       "trending_date date, views bigint")


def test_category_overlap_small(spark):
    got = sorted(tuple(r) for r in overlap.category_overlap(small(spark), "GB", "US").collect())
    assert got == [("Comedy", 0, 0, 0.0), ("Music", 3, 1, 33.3), ("Sports", 1, 0, 0.0)]


def test_overlap_refuses_same_country(spark):
    with pytest.raises(ValueError):
        overlap.category_overlap(small(spark), "GB", "GB")


def test_growth_report_small_in_order(spark):
    shuffled = small(spark, list(reversed(SMALL))).repartition(5)
    kept = growth.growth_threshold_filter(growth.view_growth_pct(growth.first_two_views(shuffled)))
    lines = [r.line for r in growth.growth_report_lines(growth.growth_ranking(kept)).collect()]
    assert lines == ["(US,v3, Infinity%)", "(US,v1, 4900.0%)", "(GB,v1, 1000.0%)", "(DE,v2, 1006.3%)"]


def test_zero_to_zero_is_null_and_negative_kept(spark):
    rows = [("GB", "z", "M", "2024-01-01", 0), ("GB", "z", "M", "2024-01-02", 0),
            ("GB", "d", "M", "2024-01-01", 10), ("GB", "d", "M", "2024-01-02", 5)]
    pct = {r.video_id: r.pct for r in growth.view_growth_pct(growth.first_two_views(small(spark, rows))).collect()}
    assert pct == {"z": None, "d": -50.0}


def test_exact_repeat_of_first_row_gives_no_growth(spark):
    rows = [("GB", "r", "M", "2024-01-01", 10), ("GB", "r", "M", "2024-01-01", 10),
            ("GB", "r", "M", "2024-01-02", 500)]
    got = growth.first_two_views(small(spark, rows)).collect()
    assert [(r.v1, r.v2) for r in got] == [(10, 10)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_overlap_laws_on_tables(spark, scale):
    folder = data_dir(scale)
    log = spark.read.parquet(f"{folder}/trend_log.parquet")
    result = overlap.category_overlap(log, "GB", "US")
    assert result.where(F.col("shared") > F.col("total")).count() == 0
    doubled = overlap.category_overlap(log.unionByName(log), "GB", "US")
    assert sorted(result.collect()) == sorted(doubled.collect())
    pairs = overlap.overlap_all_country_pairs(log).where(
        (F.col("country_a") == "GB") & (F.col("country_b") == "US")).drop("country_a", "country_b")
    assert sorted(pairs.collect()) == sorted(result.collect())


def test_report_lines_written(spark, data_root, scratch):
    folder = data_dir("sf0.001")
    out = f"{scratch}/report"
    report = trending.overlap_report(spark, folder, output=out)
    written = sorted(r.value for r in spark.read.text(out).collect())
    assert written == sorted(r.line for r in report.collect())
    assert all("\t; total: " in line and line.endswith("% in US") for line in written)
