"""Readers for the raw files the jobs start from.

* Trending CSV files become line records (source_file, line_no, line,
  arrived_at), the input of :mod:`viewlens.sources.trending`; arrived_at is
  the file's modification time.
* Headerless labelled-image CSV files (label first, then the pixels) become
  labels and pixel arrays with a declared schema, so no inference pass runs
  over the data. Lines that are no valid image are set aside with a reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.session import work_root
from viewlens.sources.images import N_PIXELS, failed_check, pixel_array


def read_trending_files(spark: SparkSession, path: str) -> DataFrame:
    """Line records of every file under ``path``: (source_file, line_no, line, arrived_at).

    Lines are split on LF; a CR before it stays part of the line, as the
    parsers expect. ``source_file`` is the file's URI. Large files are read in
    pieces by many tasks: a line's number is its place in the piece plus the
    lines of the pieces before. The lines are checkpointed, since another scan
    might cut the files elsewhere.
    """
    work_root(spark)
    piece = ["source_file", "start"]
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"),
                     F.col("_metadata.file_modification_time").alias("arrived_at")).checkpoint())
    pieces = lines.groupBy(*piece).agg(F.count("*").alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    offsets = pieces.select(*piece, (F.coalesce(before, F.lit(0)) + 1 - F.col("first")).alias("offset"))
    return lines.join(offsets, piece).select(
        "source_file", (F.col("place") + F.col("offset")).cast("int").alias("line_no"), "line", "arrived_at")


def read_labelled_csv(spark: SparkSession, files: dict[str, str], n_features: int = N_PIXELS) -> DataFrame:
    """Every line of headerless labelled CSV files: (row_id, split, label, pixels, reason, line).

    ``files`` maps the name of a split to its path. ``reason`` is null for a
    valid image. ``not_an_image`` marks a line with another number of fields
    than label and pixels, or with one that is no whole number; the other
    reasons are those of :func:`~viewlens.sources.images.failed_check`. Such
    lines come with their text. Blank lines are skipped, equal ones stay
    separate. The files carry no id, so each row gets a number that no other
    row of any split has. The table is checkpointed: files are parsed once, and
    every later use sees the same numbers.
    """
    schema = ", ".join(["label int", *(f"px{i} int" for i in range(n_features)), "_line string"])
    read = spark.read.schema(schema).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_line")
    rows = reduce(DataFrame.unionByName, (
        read.csv(path).select(F.lit(split).alias("split"), "label", pixel_array(n=n_features).alias("pixels"), "_line")
        for split, path in files.items()))
    reason = F.when(F.col("_line").isNotNull(), "not_an_image").otherwise(failed_check(F.col("label"), F.col("pixels")))
    fields = F.concat(F.array(F.col("label").cast("string")), F.col("pixels").cast("array<string>"))
    return (rows.withColumn("reason", reason)
            .select(F.monotonically_increasing_id().alias("row_id"), "split", "label", "pixels", "reason",
                    F.when(F.col("reason").isNotNull(), F.coalesce("_line", F.array_join(fields, ",", ""))).alias("line"))
            .checkpoint())


def labelled_csv_ingest(spark: SparkSession, train_file: str, test_file: str, quarantine: str) -> DataFrame:
    """(row_id, split, label, features) of the valid images in two headerless labelled CSV files.

    Writes the other lines to ``quarantine`` as (split, reason, line), replacing what an earlier run left there.
    """
    rows = read_labelled_csv(spark, {"train": train_file, "test": test_file})
    rows.where(F.col("reason").isNotNull()).select("split", "reason", "line").write.mode("overwrite").parquet(quarantine)
    return rows.where(F.col("reason").isNull()).select(
        "row_id", "split", "label", F.col("pixels").cast("array<double>").alias("features"))
