"""Digit-image jobs over a folder of tables: ingest, PCA, kNN, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.operators import features, knn, label_review, vector_index
from viewlens.session import fresh_dir
from viewlens.sources import images
from viewlens.sources.files import read_labelled_csv
from viewlens.sources.tables import read_table

PCA_DIMS = 50
K = 5


def _train(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "img_train")


def _test(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "img_test")


def valid_split(spark: SparkSession, folder: str, name: str, file: str | None = None) -> DataFrame:
    """Valid distinct images of ``img_<name>`` with integer pixels as ``features``.

    With ``file`` they come from headerless label-first CSV files instead,
    where equal lines are separate images.
    """
    if file:
        return read_labelled_csv(spark, {name: file}).where(F.col("reason").isNull()).select(
            F.col("row_id").alias("image_id"), "label", F.col("pixels").alias("features"))
    return (images.valid_pixels(read_table(spark, folder, f"img_{name}"))
            .withColumnRenamed("pixels", "features"))


def labelled_image_ingest(spark: SparkSession, folder: str) -> DataFrame:
    return images.labelled_image_ingest(_train(spark, folder), _test(spark, folder))


def image_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return images.image_validation_quarantine(_train(spark, folder), _test(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    return images.assemble_features(_train(spark, folder))


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return images.label_distribution(_train(spark, folder), _test(spark, folder))


def train_test_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """(test_id, train_id) pairs whose 784 pixels are all equal.

    The join key is a 64-bit hash of the pixel array plus the arrays
    themselves, so equal images meet in one partition without comparing
    every pair.
    """
    test = valid_split(spark, folder, "test").select(
        F.col("image_id").alias("test_id"), F.col("features").alias("tp"))
    train = valid_split(spark, folder, "train").select(
        F.col("image_id").alias("train_id"), F.col("features").alias("rp"))
    test = test.withColumn("h", F.xxhash64("tp"))
    train = train.withColumn("h", F.xxhash64("rp"))
    return (test.join(train, (test.h == train.h) & (test.tp == train.rp))
            .select("test_id", "train_id"))


def training_label_review(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """Training images whose label the most similar other images contradict, or that have no possible one."""
    return label_review.label_review(_train(spark, folder), k)


# ---- PCA -------------------------------------------------------------------

def pca_project(spark: SparkSession, folder: str, d: int = PCA_DIMS) -> DataFrame:
    """(split, image_id, pca): both splits projected on d components fitted on train."""
    train = valid_split(spark, folder, "train").checkpoint()
    test = valid_split(spark, folder, "test")
    model = features.fit_pca(train, d)
    both = (train.withColumn("split", F.lit("train"))
            .unionByName(test.withColumn("split", F.lit("test"))))
    return features.pca_project(model, both).select("split", "image_id", "pca")


def pca_explained_variance(spark: SparkSession, folder: str, d: int = PCA_DIMS) -> DataFrame:
    train = valid_split(spark, folder, "train").checkpoint()
    return features.explained_variance(train, features.fit_pca(train, d))


# ---- kNN -------------------------------------------------------------------

def _checkpointed(spark: SparkSession, folder: str, train_file: str | None = None,
                  test_file: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Valid test and train images, each computed once and saved to the checkpoint folder.

    The searches read them several times (sizes for block planning, the
    blocked pairs, the labels); a reliable checkpoint also cuts the lineage,
    so a lost executor recomputes from the saved rows, not from the scan.
    """
    return (valid_split(spark, folder, "test", test_file).checkpoint(),
            valid_split(spark, folder, "train", train_file).checkpoint())


def knn_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Full (test, train) squared pixel distance table."""
    test, train = _checkpointed(spark, folder)
    return knn.knn_distances(test, train)


def knn_neighbours(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    test, train = _checkpointed(spark, folder)
    return knn.knn_neighbours(test, train, k)


def knn_majority_vote(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    return knn.knn_majority_vote(knn_neighbours(spark, folder, k))


def knn_classify_raw(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """(image_id, label, prediction): exact kNN on raw pixels."""
    test, train = _checkpointed(spark, folder)
    return knn.knn_classify(test, train, k)


def projected_splits(spark: SparkSession, folder: str, d: int, train_file: str | None = None,
                     test_file: str | None = None) -> tuple[DataFrame, DataFrame, object]:
    """Valid train and test images projected on d components, checkpointed."""
    test, train = _checkpointed(spark, folder, train_file, test_file)
    return project_splits(train, test, d)


def project_splits(train: DataFrame, test: DataFrame, d: int) -> tuple[DataFrame, DataFrame, object]:
    """Both tables projected on d components fitted on ``train``, and the fitted model."""
    model = features.fit_pca(train, d)
    train_p = features.pca_project(model, train, out="features").checkpoint()
    test_p = features.pca_project(model, test, out="features").checkpoint()
    return train_p, test_p, model


def knn_classify(spark: SparkSession, folder: str, d: int = PCA_DIMS, k: int = K) -> DataFrame:
    """(image_id, label, prediction): kNN on d principal components."""
    train_p, test_p, _ = projected_splits(spark, folder, d)
    return knn.knn_classify(test_p, train_p, k, exact=False)


def prediction_label_pairs(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """(image_id, label, prediction) of a scored table, as integers."""
    scored = knn_classify_raw(spark, folder, k)
    return scored.select("image_id", F.col("label").cast("int"), F.col("prediction").cast("int"))


def prediction_lines(scored: DataFrame, *kept: str) -> DataFrame:
    """'prediction: <p>  test label: <t>' (two spaces) per scored image, with the columns ``kept``."""
    line = F.format_string("prediction: %d  test label: %d", F.col("prediction"), F.col("label"))
    return scored.select("image_id", *kept, line.alias("line"))


def prediction_report(spark: SparkSession, folder: str, output: str | None = None,
                      k: int = K) -> DataFrame:
    """(image_id, line) for kNN on raw pixels, written as text to ``output``.

    Without ``output`` the lines go to a new folder under the shared work root.
    """
    output = output or fresh_dir(spark, "prediction_report")
    report = prediction_lines(knn_classify_raw(spark, folder, k)).checkpoint()
    report.select("line").write.mode("overwrite").text(output)
    return report


def knn_k_sweep(spark: SparkSession, folder: str, ks: tuple[int, ...] = (1, 3, 5, 7, 9)) -> DataFrame:
    """(k, n, correct, accuracy) for each k, from one neighbour search with the largest k."""
    test, train = _checkpointed(spark, folder)
    neighbours = knn.knn_neighbours(test, train, max(ks)).checkpoint()
    labels = test.select("image_id", "label")
    sweeps = None
    for k in ks:
        votes = knn.knn_majority_vote(neighbours, k).withColumn("k", F.lit(k))
        sweeps = votes if sweeps is None else sweeps.unionByName(votes)
    scored = labels.join(sweeps, "image_id")
    return (scored.groupBy("k")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(F.col("label") == F.col("prediction"), 1)).alias("correct"))
            .select("k", "n", "correct", (F.col("correct") / F.col("n")).alias("accuracy")))


def pca_dim_knn_sweep(spark: SparkSession, folder: str, dims: tuple[int, ...] = (10, 20, 50),
                      k: int = K) -> DataFrame:
    """(d, n, accuracy) of kNN after projecting on the first d components.

    One PCA with the largest d serves all: the leading d eigenvectors are the
    first d columns of the larger fit.
    """
    train_p, test_p, _ = projected_splits(spark, folder, max(dims))
    results = None
    for d in dims:
        tr = train_p.withColumn("features", F.slice("features", 1, d))
        te = test_p.withColumn("features", F.slice("features", 1, d))
        scored = knn.knn_classify(te, tr, k, exact=False)
        acc = scored.agg(F.count(F.lit(1)).alias("n"),
                         F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
        acc = acc.select(F.lit(d).alias("d"), "n", "accuracy")
        results = acc if results is None else results.unionByName(acc)
    return results


_VALID = {"train": images.duck_checked("img_train"), "test": images.duck_checked("img_test")}

KNN_DISTANCES_SQL = f"""
SELECT t.image_id, r.image_id AS train_id, r.label AS train_label,
       list_sum(list_transform(list_zip(t.pixels, r.pixels), lambda x: (x[1] - x[2]) * (x[1] - x[2])))::BIGINT AS dist2
FROM ({_VALID['test']}) t, ({_VALID['train']}) r
WHERE t.reason IS NULL AND r.reason IS NULL
"""

KNN_NEIGHBOURS_SQL = f"""
SELECT image_id, rank, train_id, train_label, dist2 FROM (
  SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY dist2, train_id) AS rank
  FROM ({KNN_DISTANCES_SQL}))
WHERE rank <= 5
"""

KNN_MAJORITY_VOTE_SQL = f"""
SELECT image_id, arg_min(train_label, (-votes, train_label)) AS prediction, max(votes)::INT AS votes
FROM (SELECT image_id, train_label, count(*) AS votes FROM ({KNN_NEIGHBOURS_SQL}) GROUP BY ALL)
GROUP BY image_id
"""

KNN_CLASSIFY_RAW_SQL = f"""
SELECT t.image_id, t.label, v.prediction
FROM ({_VALID['test']}) t LEFT JOIN ({KNN_MAJORITY_VOTE_SQL}) v USING (image_id)
WHERE t.reason IS NULL
"""

PREDICTION_LABEL_PAIRS_SQL = KNN_CLASSIFY_RAW_SQL

PREDICTION_REPORT_SQL = f"""
SELECT image_id, 'prediction: ' || prediction || '  test label: ' || label AS line
FROM ({KNN_CLASSIFY_RAW_SQL})
"""

TRAIN_TEST_LEAKAGE_SQL = f"""
SELECT t.image_id AS test_id, r.image_id AS train_id
FROM ({_VALID['test']}) t JOIN ({_VALID['train']}) r ON t.pixels = r.pixels
WHERE t.reason IS NULL AND r.reason IS NULL
"""

KNN_K_SWEEP_SQL = f"""
WITH nb AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY dist2, train_id) AS rank
    FROM ({KNN_DISTANCES_SQL}))
  WHERE rank <= 9
), ks AS (SELECT unnest([1, 3, 5, 7, 9]) AS k),
votes AS (
  SELECT k, image_id, train_label, count(*) AS votes FROM nb JOIN ks ON nb.rank <= ks.k GROUP BY ALL
), pred AS (
  SELECT k, image_id, arg_min(train_label, (-votes, train_label)) AS prediction FROM votes GROUP BY ALL
)
SELECT k::INT AS k, count(*) AS n, count(*) FILTER (WHERE t.label = pred.prediction) AS correct,
       count(*) FILTER (WHERE t.label = pred.prediction) / count(*) AS accuracy
FROM pred JOIN ({_VALID['test']}) t USING (image_id)
GROUP BY k
"""


def approx_knn_classify(spark: SparkSession, folder: str, k: int = K) -> DataFrame:
    """(image_id, label, prediction) by kNN over a compressed index of the raw pixels."""
    test, train = _checkpointed(spark, folder)
    return vector_index.approx_knn_classify(test, train, k)
