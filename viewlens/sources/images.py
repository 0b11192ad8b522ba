"""Labelled digit images: validation, de-duplication and feature vectors.

The image tables hold one row per image with ``image_id``, ``label`` and 784
pixel columns ``px0 .. px783`` (28 x 28, row-major). An image is valid when
its label is 0-9 and every pixel is present and within 0-255. Rows repeated
with the same ``image_id`` are identical copies and count once.

Wide rows are packed into one array column right after the scan: whole-stage
codegen gives up on very wide schemas, while one array column keeps every
later operator narrow. De-duplication shuffles the packed pixels as
``array<int>`` (4 bytes a value) and casts to double afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

N_PIXELS = 784
PIXEL_COLUMNS = [f"px{i}" for i in range(N_PIXELS)]
N_CLASSES = 10
MAX_PIXEL = 255


def pixel_array(prefix: str = "px", n: int = N_PIXELS) -> Column:
    """The pixel columns packed in order into one array<int>.

    One SQL expression, as 784 separate column calls take seconds to build.
    """
    return F.expr(f"array({', '.join(f'cast({prefix}{i} as int)' for i in range(n))})")


def failed_check(label: Column, pixels: Column) -> Column:
    """The first check that an image fails, or null: label_null, label_range, pixel_null, pixel_range."""
    return (F.when(label.isNull(), F.lit("label_null"))
            .when((label < 0) | (label >= N_CLASSES), F.lit("label_range"))
            .when(F.size(F.array_compact(pixels)) < F.size(pixels), F.lit("pixel_null"))
            .when((F.array_min(pixels) < 0) | (F.array_max(pixels) > MAX_PIXEL), F.lit("pixel_range")))


def checked_images(images: DataFrame) -> DataFrame:
    """(image_id, label, pixels array<int>, reason) with one row per image_id.

    ``reason`` is null for a valid image, else its :func:`failed_check`.
    """
    packed = images.select("image_id", F.col("label").cast("int").alias("label"),
                           pixel_array().alias("pixels"))
    # Copies of an image are identical, so checking before the de-duplicating
    # shuffle gives the same reasons and keeps the work in the scan's tasks.
    checked = packed.withColumn("reason", failed_check(F.col("label"), F.col("pixels")))
    return checked.dropDuplicates(["image_id"])


def valid_images(images: DataFrame, split: str | None = None) -> DataFrame:
    """Distinct valid images: (image_id, label, features array<double>)."""
    ok = checked_images(images).where(F.col("reason").isNull())
    cols = [F.col("image_id"), F.col("label"),
            F.col("pixels").cast("array<double>").alias("features")]
    if split is not None:
        cols.insert(0, F.lit(split).alias("split"))
    return ok.select(*cols)


def valid_pixels(images: DataFrame) -> DataFrame:
    """Distinct valid images keeping integer pixels: (image_id, label, pixels array<int>)."""
    return (checked_images(images).where(F.col("reason").isNull())
            .select("image_id", "label", "pixels"))


def labelled_image_ingest(train: DataFrame, test: DataFrame) -> DataFrame:
    """(split, image_id, label, features) for valid distinct images of both tables."""
    return valid_images(train, "train").unionByName(valid_images(test, "test"))


def image_validation_quarantine(train: DataFrame, test: DataFrame) -> DataFrame:
    """(split, image_id, reason) for every distinct image that fails validation."""
    def bad(df: DataFrame, split: str) -> DataFrame:
        return (checked_images(df).where(F.col("reason").isNotNull())
                .select(F.lit(split).alias("split"), "image_id", "reason"))
    return bad(train, "train").unionByName(bad(test, "test"))


def assemble_features(images: DataFrame) -> DataFrame:
    """(image_id, label, features): every row without a null pixel, unchecked and unscaled.

    Repeated rows stay repeated and labels pass through as stored.
    """
    pixels = F.expr(f"array({', '.join(f'cast({c} as double)' for c in PIXEL_COLUMNS)})")
    return (images.select("image_id", F.col("label").cast("int").alias("label"),
                          pixels.alias("features"))
            .where(F.size(F.array_compact("features")) == F.size("features")))


def label_distribution(train: DataFrame, test: DataFrame) -> DataFrame:
    """(split, label, n, share): distinct images per stored label, nulls included."""
    def dist(df: DataFrame, split: str) -> DataFrame:
        ids = df.select("image_id", F.col("label").cast("int").alias("label")).dropDuplicates(["image_id"])
        counts = ids.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
        total = F.sum("n").over(_whole())
        return counts.select(F.lit(split).alias("split"), "label", "n",
                             (F.col("n") / total).alias("share"))
    return dist(train, "train").unionByName(dist(test, "test"))


def _whole() -> Window:
    # One window over the per-label counts: a handful of rows per split.
    return Window.partitionBy()


def _duck_pixels() -> str:
    return "[" + ", ".join(PIXEL_COLUMNS) + "]"


def duck_checked(table: str) -> str:
    """DuckDB SQL: one row per image_id with its packed pixels and failing reason."""
    px = _duck_pixels()
    return f"""
    SELECT image_id, label, pixels,
      CASE WHEN label IS NULL THEN 'label_null'
           WHEN label < 0 OR label > 9 THEN 'label_range'
           WHEN list_bool_or(list_transform(pixels, lambda p: p IS NULL)) THEN 'pixel_null'
           WHEN list_bool_or(list_transform(pixels, lambda p: p < 0 OR p > 255)) THEN 'pixel_range'
      END AS reason
    FROM (SELECT image_id, any_value(label) AS label, any_value({px}) AS pixels
          FROM {table} GROUP BY image_id)
    """


LABELLED_IMAGE_INGEST_SQL = f"""
SELECT 'train' AS split, image_id, label, pixels::DOUBLE[] AS features FROM ({duck_checked('img_train')}) WHERE reason IS NULL
UNION ALL
SELECT 'test' AS split, image_id, label, pixels::DOUBLE[] AS features FROM ({duck_checked('img_test')}) WHERE reason IS NULL
"""

IMAGE_VALIDATION_QUARANTINE_SQL = f"""
SELECT 'train' AS split, image_id, reason FROM ({duck_checked('img_train')}) WHERE reason IS NOT NULL
UNION ALL
SELECT 'test' AS split, image_id, reason FROM ({duck_checked('img_test')}) WHERE reason IS NOT NULL
"""

ASSEMBLE_FEATURES_SQL = f"""
SELECT image_id, label, {_duck_pixels()}::DOUBLE[] AS features FROM img_train
WHERE NOT list_bool_or(list_transform({_duck_pixels()}, lambda p: p IS NULL))
"""

LABEL_DISTRIBUTION_SQL = """
SELECT split, label, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY split) AS share
FROM (SELECT DISTINCT 'train' AS split, image_id, label FROM img_train
      UNION ALL SELECT DISTINCT 'test' AS split, image_id, label FROM img_test)
GROUP BY split, label
"""
