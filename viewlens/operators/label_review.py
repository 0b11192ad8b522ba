"""Images whose label is missing, impossible or contradicted by the most similar other images."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.operators import knn
from viewlens.session import work_root
from viewlens.sources.images import N_CLASSES, PIXEL_COLUMNS, failed_check, pixel_array


def label_review(images: DataFrame, k: int = 5) -> DataFrame:
    """(image_id, label, suggested, votes) of each image to correct by hand.

    ``suggested`` is the most frequent label among the ``k`` other images that
    are nearest on raw pixels and have a possible label, ties to the smallest;
    ``votes`` of them carry it. An image's own label has no say. Images with
    missing or impossible pixels aren't reviewed.
    """
    work_root(images.sparkSession)
    packed = images.select("image_id", F.col("label").cast("int").alias("label"), pixel_array().alias("features"))
    readable = packed.where(failed_check(F.lit(0), F.col("features")).isNull()).dropDuplicates(["image_id"]).checkpoint()
    labelled = readable.where(F.col("label").between(0, N_CLASSES - 1))
    # One more than needed, as an image with a possible label finds itself too.
    others = knn.knn_neighbours(readable, labelled, k + 1).where(F.col("train_id") != F.col("image_id"))
    nearest = others.withColumn("rank", F.row_number().over(Window.partitionBy("image_id").orderBy("rank")))
    suggested = knn.knn_majority_vote(nearest, k).select("image_id", F.col("prediction").alias("suggested"), "votes")
    return (readable.select("image_id", "label").join(suggested, "image_id")
            .where(~F.col("label").eqNullSafe(F.col("suggested"))))


LABEL_REVIEW_SQL = f"""
WITH readable AS (
  SELECT * FROM (SELECT image_id, any_value(label) AS label, any_value([{', '.join(PIXEL_COLUMNS)}]) AS pixels
                 FROM img_train GROUP BY image_id)
  WHERE NOT list_bool_or(list_transform(pixels, lambda p: p IS NULL OR p < 0 OR p > 255))),
pairs AS (
  SELECT a.image_id, b.label AS other, row_number() OVER (PARTITION BY a.image_id ORDER BY
         list_sum(list_transform(list_zip(a.pixels, b.pixels), lambda x: (x[1] - x[2]) * (x[1] - x[2]))), b.image_id) AS rank
  FROM readable a JOIN readable b ON a.image_id <> b.image_id AND b.label BETWEEN 0 AND 9),
votes AS (SELECT image_id, other, count(*) AS n FROM pairs WHERE rank <= 5 GROUP BY ALL),
best AS (SELECT image_id, arg_min(other, (-n, other)) AS suggested, max(n)::INT AS votes FROM votes GROUP BY image_id)
SELECT image_id, label, suggested, votes FROM readable JOIN best USING (image_id) WHERE label IS DISTINCT FROM suggested
"""
