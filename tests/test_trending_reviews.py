"""Purge of removed videos, revised reports, tag pairs, forecasts and label review, on small hand-worked tables."""

import datetime as dt
import glob
import math
import random

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, data_dir
from viewlens.operators.forecast import forecast_views
from viewlens.operators.label_review import label_review
from viewlens.operators.revisions import growth_report_revisions
from viewlens.operators.tags import tag_pair_associations
from viewlens.operators.trendlog import without_removed
from viewlens.plans import trending
from viewlens.session import work_root

CURATED = ("country string, video_id string, trending_date date, category string, views bigint, likes bigint, "
           "dislikes bigint, comment_count bigint, ingested_at timestamp")


def day(text):
    return dt.date.fromisoformat(f"2026-{text}")


def moment(text, hour=0):
    return dt.datetime.combine(day(text), dt.time(hour))


def test_only_the_latest_flag_removes_a_video(spark):
    rows = [("gone", "01-02", 3, True), (" gone", "01-01", 9, False), ("back", "01-01", 1, True), ("back", "01-02", 1, None),
            ("tie", "01-02", 3, False), ("tie", "01-02", 3, True), ("tie", "01-02", 3, False), ("later", "01-02", 3, True),
            ("later", "01-02", 4, False), ("Gone", "01-02", 3, None)]
    log = spark.createDataFrame([(v, day(d), moment("01-05", h), f) for v, d, h, f in rows],
                                "video_id string, trending_date date, ingested_at timestamp, video_error_or_removed boolean")
    curated = spark.createDataFrame([(c, v) for c in ("GB", "US") for v in ("gone", "back", "tie", "later", "Gone")],
                                    "country string, video_id string")
    purged = without_removed(curated, log)
    assert_same_rows(purged.collect(), [(c, v) for c in ("GB", "US") for v in ("back", "later", "Gone")])
    assert purged.count() == without_removed(purged, log).count()


def test_no_older_version_keeps_removed_videos(spark, scratch):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/trend_log.parquet")
    gone = [row[0] for row in log.select(F.trim("video_id")).distinct().orderBy("trim(video_id)").limit(5).collect()]
    flagged = log.withColumn("video_error_or_removed", F.trim("video_id").isin(gone))
    flagged.write.parquet(f"{scratch}/trend_log.parquet")
    tables = lambda: set(glob.glob(f"{work_root(spark)}/viewlens/removed_video_purge/*"))
    before = tables()
    purged = trending.removed_video_purge(spark, scratch)
    kept = trending.trend_log_upsert(spark, scratch).where(~F.col("video_id").isin(gone))
    assert_same_rows(purged.collect(), [tuple(row) for row in kept.collect()])
    (table,) = tables() - before
    versions = [spark.read.schema(CURATED).parquet(path) for path in sorted(glob.glob(f"{table}/v=*"))]
    assert len(versions) == 2 and all(version.where(F.col("video_id").isin(gone)).isEmpty() for version in versions)


def test_reports_before_and_after_late_rows(spark):
    rows = [("a", "01-10", 1, "01-10"), ("a", "01-11", 20, "01-11"),       # in time
            ("b", "01-10", 1, "01-10"), ("b", "01-12", 50, "02-01"),       # second appearance known a moment too late
            ("c", "01-20", 1, "01-20"), ("c", "01-21", 30, "01-21"), ("c", "01-05", 29, "02-10"),  # a late row undoes it
            ("d", "01-31", 0, "01-31"), ("d", "02-01", 5, "02-01"), ("d", "02-01", None, "02-01"), ("e", "03-01", 1, "03-01")]
    log = spark.createDataFrame([("GB ", v, day(d), n, moment(i)) for v, d, n, i in rows],
                                "country string, video_id string, trending_date date, views bigint, ingested_at timestamp")
    february, march = day("02-01"), day("03-01")
    want = [(february, "GB", "a", 1900.0, 1900.0), (march, "GB", "a", 1900.0, 1900.0), (february, "GB", "b", None, 4900.0),
            (march, "GB", "b", 4900.0, 4900.0), (february, "GB", "c", 2900.0, None), (march, "GB", "d", math.inf, math.inf)]
    assert_same_rows(growth_report_revisions(log).collect(), want)
    assert growth_report_revisions(log.where("false")).count() == 0


def test_tag_pairs_by_hand(spark):
    rows = [("a", "Rock| live |"), ("a ", "LIVE|new"), ("a", "rock|live"), ("b", "rock|live"), ("c", "rock"), ("d", "[none]"),
            ("e", None), ("#NAME?", "rock|live"), ("f", "pop")]
    log = spark.createDataFrame(rows, "video_id string, tags string")
    assert_same_rows(tag_pair_associations(log, min_percent=50).collect(), [("live", "rock", 2, 3, 2, 2 * 4 / (2 * 3))])
    assert tag_pair_associations(log, min_percent=25).count() == 3
    assert tag_pair_associations(log.where("false")).count() == 0


def test_forecast_beats_standing_still_and_ignores_later_rows(spark):
    rng = random.Random(1)
    rows = []
    for video in range(150):
        views = rng.randint(100, 10_000)
        for n in range(4):
            rows.append(("GB", str(video), day("03-28") + dt.timedelta(n * 2), "x", int(views * 1.5 ** n * rng.uniform(0.95, 1.05)),
                         None, 0, 3, moment("04-20")))
    rows.append(("GB", "zero", day("04-02"), "x", 0, 1, 1, 1, moment("04-20")))
    curated = spark.createDataFrame(rows, CURATED)
    got = forecast_views(curated, "2026-04-01").collect()
    assert len(got) == 300 and all(r.forecast >= 0 for r in got)
    errors = sorted(abs(r.forecast - r.next_views) / r.next_views for r in got if r.next_views)
    assert len(errors) == 150 and errors[75] < 0.1
    earlier = forecast_views(curated.where(F.col("trending_date") < day("04-03")), "2026-04-01").collect()
    known = {(r.video_id, r.trending_date): r.forecast for r in got}
    assert len(earlier) == 150 and all(math.isclose(known[r.video_id, r.trending_date], r.forecast) for r in earlier)
    assert forecast_views(curated, "2026-03-29").count() == 0
    few = curated.where("video_id in ('1', 'zero')")
    assert all(math.isfinite(r.forecast) for r in forecast_views(few, "2026-04-01").collect())


def test_label_review_never_asks_the_image_itself(spark):
    # (id, label, first pixel): two groups of similar images and one that cannot be read.
    images = [(1, 3, 0), (2, 3, 1), (3, 8, 2), (4, None, 2), (5, 77, 3), (6, 8, 100), (7, 8, 101), (8, 3, 102), (8, 3, 102), (9, 1, 300)]
    table = spark.createDataFrame(images, "image_id long, label int, px0 int").select(
        "*", *[F.lit(0).alias(f"px{i}") for i in range(1, 784)])
    # One vote means that the two neighbours disagree and the smaller label wins.
    want = [(3, 8, 3, 2), (4, None, 3, 1), (5, 77, 3, 1), (6, 8, 3, 1), (7, 8, 3, 1), (8, 3, 8, 2)]
    assert_same_rows(label_review(table, k=2).collect(), want)
