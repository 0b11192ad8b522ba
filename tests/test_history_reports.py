"""History of view counts, monthly gains and the kNN job's written predictions."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, data_dir
from viewlens.operators import growth, overlap
from viewlens.operators.history import merge_history
from viewlens.plans import trending


def moment(hour):
    return dt.datetime(2026, 1, 5, hour)


def test_versions_by_hand(spark, scratch):
    day, other = dt.date(2026, 1, 1), dt.date(2026, 1, 2)
    rows = [(" GB", "a", day, 5, 1), ("GB", "a", day, 5, 2), ("GB", "a", day, 3, 2), ("GB", "a ", day, None, 3),
            ("GB", "a", day, 5, 4), ("GB", "a", day, 4, 4), ("gb", "a", day, 7, 4), ("GB", "a", other, 9, 5)]
    log = spark.createDataFrame([(*r[:4], "x", 0, 0, 0, moment(r[4])) for r in rows],
                                "country string, video_id string, trending_date date, views bigint, category string, "
                                "likes bigint, dislikes bigint, comment_count bigint, ingested_at timestamp")
    want = [("GB", "a", day, 5, moment(1), moment(3)), ("GB", "a", day, None, moment(3), moment(4)),
            ("GB", "a", day, 5, moment(4), None), ("gb", "a", day, 7, moment(4), None), ("GB", "a", other, 9, moment(5), None)]
    part = lambda *hours: log.where(F.hour("ingested_at").isin(*hours))
    for i, batches in enumerate([[log], [part(1), part(2), part(3), part(4), part(5)], [part(1, 2), part(2, 3, 4, 5), part(2, 3)]]):
        for batch in batches:
            got = merge_history(spark, f"{scratch}/{i}", batch)
        assert_same_rows(got.collect(), want)
    # Rows of one moment may come in several batches.
    for batch in (part(1, 2).where("views = 5"), part(2).where("views = 3"), part(3, 4, 5)):
        got = merge_history(spark, f"{scratch}/split", batch)
    assert_same_rows(got.collect(), want)


def test_any_division_gives_the_same_history_and_leaves_other_days_alone(spark, scratch):
    folder = data_dir("sf0.001")
    log = spark.read.parquet(f"{folder}/trend_log.parquet")
    early = F.col("ingested_at") < "2026-02-01"
    for batch in (log.where(early), log.where(~early)):
        got = merge_history(spark, f"{scratch}/h", batch)
    assert_same_rows(got.collect(), trending.trend_log_history(spark, folder).collect())
    current = got.where("valid_to is null").select("country", "video_id", "trending_date", "views")
    assert_same_rows(current.collect(), trending.trend_log_upsert(spark, folder).select(*current.columns).collect())
    files = lambda: set(glob.glob(f"{scratch}/h/trending_date=*/*.parquet"))
    before, day = files(), log.agg(F.max("trending_date")).first()[0]
    merge_history(spark, f"{scratch}/h", log.where(F.col("trending_date") == day))
    assert {os.path.dirname(f) for f in before ^ files()} == {f"{scratch}/h/trending_date={day}"}


def test_monthly_gains_by_hand(spark):
    rows = [("GB", "Music", "a", "2026-01-01", 10), ("gb ", "Music", "a", "2026-01-31", 25), ("US", "Music", "a", "2026-01-02", 7),
            ("US", "Film", "b", "2026-01-02", 1), ("US", "Film", "b", "2026-01-03", 3), ("US", "Film", "b", "2026-02-03", 9),
            ("US", None, "c", "2026-02-03", 9), ("US", "Film", "#NAME?", "2026-02-03", 9), ("US", "Film", "d", "2026-02-03", None)]
    log = spark.createDataFrame(rows, "country string, category string, video_id string, trending_date string, views bigint")
    log = log.withColumn("trending_date", F.to_date("trending_date"))
    january, february = dt.date(2026, 1, 1), dt.date(2026, 2, 1)
    assert_same_rows(growth.monthly_view_gain_report(log.union(log)).collect(), [
        (january, "GB", "Music", 1, 15), (january, "US", "Music", 1, 0), (january, "US", "Film", 1, 2),
        (january, "GB", None, 1, 15), (january, "US", None, 2, 2), (january, None, "Music", 1, 15), (january, None, "Film", 1, 2),
        (january, None, None, 2, 17), (february, "US", "Film", 1, 0), (february, "US", None, 1, 0),
        (february, None, "Film", 1, 0), (february, None, None, 1, 0)])


def test_top_pairs_by_hand(spark):
    rows = [("GB", "a"), ("gb", "b"), ("US", "a"), ("us ", "a"), ("DE", "b"), ("DE", "c"), ("FR", "z")]
    log = spark.createDataFrame([(c, v, "Music") for c, v in rows], "country string, video_id string, category string")
    assert [tuple(r) for r in overlap.overlap_country_pair_top(log, 3).orderBy("rank").collect()] == [
        ("Music", 1, "US", "GB", 1, 1, 100.0), ("Music", 2, "DE", "GB", 2, 1, 50.0), ("Music", 3, "GB", "DE", 2, 1, 50.0)]
