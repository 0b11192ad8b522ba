"""File readers: trending CSV files and headerless labelled CSV round trips."""

import os

from pyspark.sql import functions as F

from tests.compare import data_dir
from viewlens.sources import files, images
from viewlens.sources import trending as reader


def test_trending_files_round_trip(spark, scratch):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/trend_lines.parquet")
    rows = lines.orderBy("source_file", "line_no").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.source_file, []).append(r.line)
    for i, (name, texts) in enumerate(sorted(by_file.items())):
        with open(os.path.join(scratch, f"f{i:04d}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(texts) + "\n")
    read = files.read_trending_files(spark, scratch)
    assert read.count() == lines.count()
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in read.collect())
    want = sorted((f"f{i:04d}.csv", n + 1, t) for i, (_, texts) in enumerate(sorted(by_file.items()))
                  for n, t in enumerate(texts))
    assert got == want
    ours = reader.classify_lines(read).groupBy("outcome").count().collect()
    theirs = reader.classify_lines(lines).groupBy("outcome").count().collect()
    assert sorted(ours) == sorted(theirs)


def test_pieces_of_a_file_are_numbered_like_the_whole(spark, scratch):
    texts = {"long.csv": [f"{n} é" * (n % 7) + "\r" * (n % 2) for n in range(5000)], "short.csv": ["one", "", "two"], "empty.csv": []}
    for name, lines in texts.items():
        with open(f"{scratch}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(lines) + "\n" * (name == "short.csv"))
    size = "spark.sql.files.maxPartitionBytes"
    usual = spark.conf.get(size)
    spark.conf.set(size, "3000b")
    try:
        assert spark.read.text(f"{scratch}/long.csv").rdd.getNumPartitions() > 20
        rows = files.read_trending_files(spark, scratch).collect()
    finally:
        spark.conf.set(size, usual)
    got = sorted((os.path.basename(r.source_file), r.line_no, r.line) for r in rows)
    assert got == sorted((name, n, line) for name, lines in texts.items() for n, line in enumerate(lines, 1))


def test_labelled_csv_gives_the_images_of_the_tables(spark, scratch):
    tables = [spark.read.parquet(f"{data_dir('odd')}/img_{name}.parquet") for name in ("train", "test")]
    for name, table in zip(("train", "test"), tables):
        table.select("label", *images.PIXEL_COLUMNS).write.csv(f"{scratch}/{name}")
    got = files.labelled_csv_ingest(spark, f"{scratch}/train", f"{scratch}/test", f"{scratch}/bad")
    expected = images.labelled_image_ingest(*tables)
    image = F.xxhash64("split", "label", "features")
    assert {r[0] for r in got.select(image).collect()} == {r[0] for r in expected.select(image).collect()}
    assert got.count() == got.select("row_id").distinct().count()
    assert got.count() + spark.read.parquet(f"{scratch}/bad").count() == sum(table.count() for table in tables)


def test_lines_that_are_no_image_are_set_aside(spark, scratch):
    zeros = ",0" * images.N_PIXELS
    bad = {"3" + zeros[2:]: "not_an_image", "3" + zeros + ",0": "not_an_image", "x" + zeros: "not_an_image",
           "3" + zeros[:-1] + "1.5": "not_an_image", "no image": "not_an_image", zeros: "label_null",
           "10" + zeros: "label_range", "3" + zeros[:-1]: "pixel_null", "3" + zeros[:-1] + "256": "pixel_range"}
    with open(f"{scratch}/train.csv", "w") as out:
        out.write("\n".join([*bad, "3" + zeros, "3" + zeros, "", "9" + zeros[:-1] + "255"]))
    with open(f"{scratch}/test.csv", "w") as out:
        out.write("3" + zeros)
    for _ in range(2):  # a second run leaves the same
        rows = files.labelled_csv_ingest(spark, f"{scratch}/train.csv", f"{scratch}/test.csv", f"{scratch}/bad").collect()
        assert sorted((r.split, r.label, r.features[-1]) for r in rows) == [
            ("test", 3, 0.0), ("train", 3, 0.0), ("train", 3, 0.0), ("train", 9, 255.0)]
        assert len({r.row_id for r in rows}) == 4 and all(len(r.features) == images.N_PIXELS for r in rows)
        assert {r.line: r.reason for r in spark.read.parquet(f"{scratch}/bad").collect()} == bad


def test_jobs_read_raw_files(spark, scratch):
    from viewlens.plans import trending
    folder = data_dir("sf0.001")
    lines = spark.read.parquet(f"{folder}/trend_lines.parquet").orderBy("source_file", "line_no").collect()
    by_file = {}
    for r in lines:
        by_file.setdefault(r.source_file, []).append(r.line)
    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    for i, (_, texts) in enumerate(sorted(by_file.items())):
        with open(os.path.join(raw, f"f{i:04d}.csv"), "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(texts) + "\n")
    from_files = trending.category_overlap_job(spark, folder, f"{scratch}/o1", raw_files=raw)
    from_table = trending.category_overlap_job(spark, folder, f"{scratch}/o2")
    assert sorted(from_files.collect()) == sorted(from_table.collect())
    g1 = trending.view_growth_job(spark, folder, f"{scratch}/g1", raw_files=raw)
    g2 = trending.view_growth_job(spark, folder, f"{scratch}/g2")
    assert sorted(g1.collect()) == sorted(g2.collect())
    assert [r.value for r in spark.read.text(f"{scratch}/g1/report").collect()] == \
        [r.line for r in g2.orderBy("line_no").collect()]
