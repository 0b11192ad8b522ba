"""The compressed index against exact search: agreement, and work that stays flat as training rows grow."""

import numpy as np
from pyspark.sql import functions as F

from tests.compare import data_dir
from viewlens.operators import knn, vector_index
from viewlens.plans import images

SCHEMA = "image_id long, label int, features array<int>"


def clustered(spark, n, first_id, seed):
    """Made-up integer vectors around 40 centres, labelled by their centre."""
    centres = np.random.default_rng(1).integers(0, 255, size=(40, 32))
    rng = np.random.default_rng(seed)
    kind = rng.integers(0, 40, n)
    rows = np.clip(centres[kind] + rng.normal(0, 25, (n, 32)), 0, 255).astype(int)
    return spark.createDataFrame([(first_id + i, int(kind[i]) % 10, rows[i].tolist()) for i in range(n)], SCHEMA)


def test_agrees_with_exact_search_on_digits(spark):
    folder = data_dir("sf0.01")
    approx = {r.image_id: r.prediction for r in images.approx_knn_classify(spark, folder).collect()}
    exact = {r.image_id: (r.label, r.prediction) for r in images.knn_classify_raw(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert np.mean([approx[i] == p for i, (_, p) in exact.items()]) >= 0.95
    assert (np.mean([approx[i] == label for i, (label, _) in exact.items()])
            >= np.mean([p == label for label, p in exact.values()]) - 0.02)


def test_work_per_test_row_stays_flat_and_neighbours_are_found(spark):
    test = clustered(spark, 100, 0, 2)
    for n in (2000, 8000):
        train = clustered(spark, n, 1000, 3)
        index = vector_index.build_index(train, cell_rows=50)
        assert index.codes.count() == n == index.cell_sizes.sum()
        visits = vector_index._visits(index, test, 600).join(index.codes, "cell").groupBy("image_id").count()
        largest = int(index.cell_sizes.max())
        assert visits.agg(F.max("count")).first()[0] < 600 + largest
        assert vector_index.find_candidates(index, test, 600, 40).groupBy("image_id").count().agg(
            F.max("count")).first()[0] == 40
        near = vector_index.approx_knn_neighbours(test, train, 5, index, reach=600, candidates=40)
        exact = knn.knn_neighbours(test, train, 5)
        assert near.join(exact, ["image_id", "train_id"]).count() >= 0.9 * 500


def test_crowded_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(vector_index, "TRAIN_BLOCK_ROWS", 30)
    monkeypatch.setattr(vector_index, "TEST_BLOCK_ROWS", 7)
    same = lambda n, first: spark.range(first, first + n).selectExpr("id as image_id", "1 as label", "array(3, 4, 5) as features")
    got = vector_index.approx_knn_neighbours(same(20, 0), same(200, 100), 3).collect()
    assert sorted((r.image_id, r.rank, r.train_id, r.dist2) for r in got) == [
        (i, rank, 99 + rank, 0.0) for i in range(20) for rank in (1, 2, 3)]


def test_few_training_rows_and_short_vectors(spark):
    train = spark.createDataFrame([(0, 0, [0, 0]), (1, 0, [0, 1]), (2, 1, [4, 0])], SCHEMA)
    test = spark.createDataFrame([(10, 0, [0, 1]), (11, 1, [5, 0])], SCHEMA)
    for narrow in (lambda df: df, lambda df: df.withColumn("features", F.slice("features", 1, 1))):
        approx = {r.image_id: r.prediction for r in vector_index.approx_knn_classify(narrow(test), narrow(train), 1).collect()}
        assert approx == {10: 0, 11: 1}


def test_no_training_rows_give_no_prediction(spark):
    test = spark.createDataFrame([(10, 3, [0, 1])], SCHEMA)
    got = vector_index.approx_knn_classify(test, spark.createDataFrame([], SCHEMA)).collect()
    assert [tuple(r) for r in got] == [(10, 3, None)]


def test_vectors_are_never_broadcast(spark):
    test, train = images._checkpointed(spark, data_dir("sf0.01"))
    near = vector_index.approx_knn_neighbours(test, train)
    plan = near._jdf.queryExecution().executedPlan().toString().split("BroadcastExchange")[1:]
    assert not any("features" in part.split("Exchange")[0].split("Join")[0] for part in plan)
