"""Streaming kNN scoring of test images against a fixed training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import knn
from viewlens.session import work_root
from viewlens.sources import images
from viewlens.streaming.common import file_stream, read_batches, run_batches, write_batch

SCORED_SCHEMA = "image_id bigint, label int, prediction int"


def image_schema() -> str:
    pixels = ", ".join(f"px{i} int" for i in range(images.N_PIXELS))
    return f"image_id bigint, label int, {pixels}"


def knn_stream_scoring(spark: SparkSession, landing: str, train: DataFrame, out_root: str,
                       k: int = 5, max_files_per_trigger: int | None = None,
                       until_done: bool = True):
    """Score valid test images as their files land, by exact kNN on raw pixels.

    ``train`` is the table of valid training images (image_id, label,
    features); it is packed for the search once, and every batch reads the
    saved blocks. Each batch keeps valid images not scored by an earlier batch
    (an anti-join on image_id), so an image arriving twice is scored once; a
    replayed batch rewrites its own folder.
    """
    work_root(spark)
    blocks = knn.pack_training(train.checkpoint())
    scored_root = f"{out_root}/scored"

    def handle(batch: DataFrame, batch_id: int) -> None:
        fresh = (images.valid_pixels(batch).withColumnRenamed("pixels", "features"))
        earlier = (read_batches(spark, scored_root, SCORED_SCHEMA, keep_batch=True)
                   .where(F.col("batch") < batch_id))
        fresh = fresh.join(earlier.select("image_id"), "image_id", "left_anti").checkpoint()
        write_batch(knn.knn_classify(fresh, blocks, k), scored_root, batch_id)

    stream = file_stream(spark, landing, image_schema(), max_files_per_trigger)
    return run_batches(stream, handle, f"{out_root}/_checkpoint", until_done)


def scored_result(spark: SparkSession, out_root: str) -> DataFrame:
    return read_batches(spark, f"{out_root}/scored", SCORED_SCHEMA)
