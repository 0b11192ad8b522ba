"""Streaming jobs and the incremental load: final results, restarts and replays."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from tests.compare import assert_same_rows, data_dir, duck_rows
from viewlens.operators import knn, overlap, trendlog
from viewlens.plans import images, loading, trending
from viewlens.sources import images as image_source
from viewlens.streaming import images as image_stream
from viewlens.streaming import trending as trending_stream

_CLOCK = [1_700_000_000]


def land(df, order_cols, folder, n_files):
    """Write ``df`` as new files in ``folder``, file times following the arrival order."""
    tmp = f"{folder}/_incoming_{_CLOCK[0]}"
    df.repartitionByRange(n_files, *order_cols).write.parquet(tmp)
    names = sorted(n for n in os.listdir(tmp) if n.endswith(".parquet"))
    for name in names:
        _CLOCK[0] += 10
        target = os.path.join(folder, f"{_CLOCK[0]}-{name}")
        os.link(os.path.join(tmp, name), target)
        os.utime(target, (_CLOCK[0], _CLOCK[0]))


def _log(spark):
    return spark.read.parquet(f"{data_dir('sf0.001')}/trend_log.parquet")


def test_overlap_stream_restarts_and_replays(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    log = _log(spark)
    first = log.where(F.col("ingested_at") < F.lit("2026-01-15"))
    second = log.where(F.col("ingested_at") >= F.lit("2026-01-15"))
    land(first, ["ingested_at"], landing, 4)
    trending_stream.trending_stream_overlap(spark, landing, out, "GB", "US", 2)
    # The result is there after every run, and a batch that ran but was not recorded as done runs again.
    so_far = sorted(overlap.category_overlap(first, "GB", "US").collect())
    assert sorted(trending_stream.overlap_result(spark, out).collect()) == so_far
    last = max(int(os.path.basename(path)) for path in glob.glob(f"{out}/_checkpoint/commits/[0-9]*"))
    for name in (f"{last}", f".{last}.crc"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    trending_stream.trending_stream_overlap(spark, landing, out, "GB", "US", 2)
    assert sorted(trending_stream.overlap_result(spark, out).collect()) == so_far
    land(second, ["ingested_at"], landing, 4)
    land(first.limit(50), ["ingested_at"], landing, 1)   # repeated rows in a later batch
    trending_stream.trending_stream_overlap(spark, landing, out, "GB", "US", 2)
    trending_stream.trending_stream_overlap(spark, landing, out, "GB", "US", 2)
    got = trending_stream.overlap_result(spark, out).collect()
    assert_same_rows(got, duck_rows(data_dir("sf0.001"), overlap.CATEGORY_OVERLAP_SQL))


def test_growth_and_upsert_streams(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(_log(spark), ["ingested_at"], landing, 6)
    trending_stream.trending_stream_growth(spark, landing, f"{scratch}/g", 2)
    assert sorted(trending_stream.growth_result(spark, f"{scratch}/g").collect()) == \
        sorted(trending.growth_ranking(spark, data_dir("sf0.001")).collect())
    want = duck_rows(data_dir("sf0.001"), trendlog.TREND_LOG_UPSERT_SQL)
    trending_stream.trend_log_stream_upsert(spark, landing, f"{scratch}/u", 2, compact_every=2)
    assert_same_rows(trending_stream.upsert_result(spark, f"{scratch}/u").collect(), want)
    land(_log(spark).limit(100), ["ingested_at"], landing, 1)    # replayed rows change nothing
    trending_stream.trend_log_stream_upsert(spark, landing, f"{scratch}/u", 2, compact_every=2)
    assert_same_rows(trending_stream.upsert_result(spark, f"{scratch}/u").collect(), want)


def test_daily_counts_stream_closes_days_once(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    land(_log(spark), ["ingested_at"], landing, 6)
    trending_stream.daily_trending_counts_stream(spark, landing, out, 2)
    final = trending_stream.daily_counts_result(spark, out).collect()
    assert_same_rows(final, duck_rows(data_dir("sf0.001"), trendlog.DAILY_TRENDING_COUNTS_SQL))
    closed = trending_stream.closed_days(spark, out).collect()
    keys = [(r.trending_date, r.country) for r in closed]
    assert len(keys) == len(set(keys)) and set(closed) <= set(final)
    last = _log(spark).agg(F.max(F.unix_micros("ingested_at"))).first()[0]
    day_us, hour_us = 86_400_000_000, 3_600_000_000
    epoch = dt.date(1970, 1, 1)
    should_close = {(r.trending_date, r.country) for r in final
                    if (r.trending_date - epoch).days * day_us + 72 * hour_us < last}
    assert set(keys) == should_close


def test_closed_days_do_not_depend_on_the_batches(spark, scratch):
    # Made up for the test: the only row that closes 1 January is itself too late.
    rows = [("a", "2026-01-01", "2026-01-02 00:00:00", " GB"), ("a", "2026-01-01", "2026-01-03 00:00:00", "GB"),
            ("b", "2026-01-01", "2026-01-04 00:00:00", "GB"), ("c", "2025-12-01", "2026-01-04 00:00:01", "US"),
            ("d", "2026-01-01", "2026-01-04 12:00:00", "GB"), ("d", "2026-01-02", "2026-01-04 13:00:00", "GB")]
    log = spark.createDataFrame(rows, "video_id string, trending_date string, ingested_at string, country string").withColumns(
        {"trending_date": F.to_date("trending_date"), "ingested_at": F.to_timestamp("ingested_at")})
    for name, files in (("one", 1), ("many", 6)):
        landing = f"{scratch}/{name}"
        os.makedirs(landing)
        land(log, ["ingested_at"], landing, files)
        for _ in range(2):
            trending_stream.daily_trending_counts_stream(spark, landing, f"{scratch}/out-{name}", 1)
        got = [tuple(r) for r in trending_stream.closed_days_report(spark, f"{scratch}/out-{name}").collect()]
        assert got == [(dt.date(2026, 1, 1), "GB", 3, 2, 4, 3)]


def test_each_batch_writes_a_day_to_one_file(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    os.makedirs(landing)
    land(_log(spark), ["ingested_at"], landing, 2)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # as with many tasks
    try:
        trending_stream.daily_trending_counts_stream(spark, landing, out, 1)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    days = glob.glob(f"{out}/partials/batch=*/trending_date=*")
    assert days and all(len(glob.glob(f"{day}/*.parquet")) == 1 for day in days)


def test_ingest_stream_and_incremental_load_agree(spark, scratch):
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/trend_lines.parquet")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    land(lines, ["arrived_at", "source_file"], landing, 5)
    trending_stream.trending_stream_ingest(spark, landing, f"{scratch}/s", 2)
    trending_stream.trending_stream_ingest(spark, landing, f"{scratch}/s", 2)
    streamed = trending_stream.ingested_records(spark, f"{scratch}/s")
    quarantined = trending_stream.quarantined_lines(spark, f"{scratch}/s")
    assert streamed.count() + quarantined.count() == lines.count()

    root = f"{scratch}/load"
    loading.load_new_files(spark, lines, root, max_files=4)
    # A run that stopped before committing leaves an uncommitted load folder.
    spark.createDataFrame([("x", 1)], "source_file string, line_no int").write.parquet(f"{root}/records/load=2")
    loaded = loading.trending_incremental_load(spark, folder, root, max_files=3)
    again = loading.trending_incremental_load(spark, folder, root)
    assert sorted(loaded.collect()) == sorted(again.collect()) == sorted(streamed.collect())
    assert loading.quarantined_lines(spark, root).count() == quarantined.count()


def test_training_images_are_packed_once_for_all_batches(spark, scratch, monkeypatch):
    rows = lambda first, n: spark.range(first, first + n).selectExpr(
        "id as image_id", "int(id % 10) as label", *(f"int(id * {i + 1} % 251) as px{i}" for i in range(784)))
    valid = lambda df: image_source.valid_pixels(df).withColumnRenamed("pixels", "features")
    landing, packed, pack = f"{scratch}/images", [], knn._packed
    for first in (0, 10, 20):
        rows(first, 10).coalesce(1).write.mode("append").parquet(landing)
    monkeypatch.setattr(knn, "_packed", lambda df, label, n, side: packed.append(side) or pack(df, label, n, side))
    image_stream.knn_stream_scoring(spark, landing, valid(rows(5, 40)), f"{scratch}/knn", max_files_per_trigger=1)
    assert sorted(packed) == ["test"] * 3 + ["train"]
    assert sorted(image_stream.scored_result(spark, f"{scratch}/knn").collect()) == \
        sorted(knn.knn_classify(valid(rows(0, 30)), valid(rows(5, 40))).collect())
