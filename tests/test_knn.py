"""Exact kNN: hand-worked neighbours and votes, and block layouts against brute force."""

import numpy as np
import pytest

from viewlens.operators import knn

TRAIN = [(0, 0, [0.0, 0.0]), (1, 0, [0.0, 1.0]), (2, 1, [4.0, 0.0]), (3, 1, [4.0, 1.0]),
         (4, 2, [10.0, 10.0])]
TEST = [(10, 0, [0.0, 0.25]), (11, 1, [4.0, 0.25]), (12, 1, [2.0, 0.0]), (13, 2, [9.0, 9.0])]
SCHEMA = "image_id long, label int, features array<double>"


def test_small_vectors_k2(spark):
    train, test = spark.createDataFrame(TRAIN, SCHEMA), spark.createDataFrame(TEST, SCHEMA)
    nb = knn.knn_neighbours(test, train, 2, exact=False)
    got = {}
    for r in nb.collect():
        got.setdefault(r.image_id, []).append((r.rank, r.train_id))
    assert {k: [t for _, t in sorted(v)] for k, v in got.items()} == {
        10: [0, 1], 11: [2, 3], 12: [0, 2], 13: [4, 3]}
    pred = {r.image_id: r.prediction for r in knn.knn_classify(test, train, 2, exact=False).collect()}
    assert pred == {10: 0, 11: 1, 12: 0, 13: 1}


def test_fewer_training_rows_than_k(spark):
    train, test = spark.createDataFrame(TRAIN[:2], SCHEMA), spark.createDataFrame(TEST, SCHEMA)
    nb = knn.knn_neighbours(test, train, 5, exact=False)
    assert nb.count() == 2 * len(TEST)


@pytest.mark.parametrize("blocks", [(1, 1), (3, 4), (5, 2)])
def test_blocked_search_equals_brute_force(spark, blocks):
    rng = np.random.default_rng(7)
    # Small integer vectors with many exact distance ties.
    tr = rng.integers(0, 4, size=(120, 6))
    te = rng.integers(0, 4, size=(40, 6))
    labels = rng.integers(0, 3, size=120)
    train = spark.createDataFrame([(1000 + i, int(labels[i]), [int(x) for x in tr[i]]) for i in range(120)],
                                  "image_id long, label int, features array<int>")
    test = spark.createDataFrame([(i, 0, [int(x) for x in te[i]]) for i in range(40)],
                                 "image_id long, label int, features array<int>")
    k = 5
    got = {}
    for r in knn.knn_neighbours(test, train, k, exact=True, blocks=blocks).collect():
        got.setdefault(r.image_id, []).append((r.rank, r.train_id, r.dist2))
    for i in range(40):
        d2 = ((tr - te[i]) ** 2).sum(axis=1)
        order = sorted(range(120), key=lambda j: (d2[j], 1000 + j))[:k]
        want = [(rank + 1, 1000 + j, int(d2[j])) for rank, j in enumerate(order)]
        assert sorted(got[i]) == want
    dist = knn.knn_distances(test, train, blocks=blocks)
    assert dist.count() == 40 * 120
    votes = {r.image_id: r.prediction for r in knn.knn_classify(test, train, k, blocks=blocks).collect()}
    for i in range(40):
        d2 = ((tr - te[i]) ** 2).sum(axis=1)
        order = sorted(range(120), key=lambda j: (d2[j], j))[:k]
        counts = np.bincount(labels[order], minlength=3)
        assert votes[i] == int(np.argmax(counts))


def test_plan_blocks_fills_parallelism():
    bq, br = knn.plan_blocks(800, 4000, 8)
    assert bq * br >= 8 and bq == 1
    assert knn.plan_blocks(10**7, 10**6, 8)[0] >= 10**7 // knn.TEST_BLOCK_ROWS


def test_blocks_copy_few_rows_and_fill_the_cluster():
    from viewlens.operators.knn import plan_blocks

    bq, br = plan_blocks(10_000, 60_000, 20_000)
    assert bq * br >= 20_000 and 10_000 * br + 60_000 * bq < 7_100_000
    assert plan_blocks(1, 1, 64) == (1, 1)


def test_all_pairs_come_out_in_bounded_pieces(spark, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(knn, "PAIR_BLOCK_ROWS", 100)
    rows = lambda n: spark.range(n).selectExpr("id as image_id", "int(id % 10) as label", "array(id % 7, id % 11) as features")
    pairs = knn.knn_distances(rows(1000), rows(1500))
    pieces = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]  # a task per pair of blocks
    assert sum(pieces) == 1000 * 1500 and max(pieces) < 2.5 * 100 * 100


def test_all_pairs_leave_a_task_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(knn, "PAIR_BATCH_ROWS", 300)
    rows = lambda n: spark.range(n).selectExpr("id as image_id", "int(id % 10) as label", "array(id % 7, id % 11) as features")
    test, train = knn._blocks(rows(30), rows(70), (1, 1))
    batches = list(knn._search_all(np.int64)(test.crossJoin(train).toArrow().to_batches()))
    assert max(batch.num_rows for batch in batches) <= 300
    got = {(i, j): (label, d2) for batch in batches for i, j, label, d2 in zip(*(column.to_pylist() for column in batch.columns))}
    assert got == {(i, j): (j % 10, (i % 7 - j % 7) ** 2 + (i % 11 - j % 11) ** 2) for i in range(30) for j in range(70)}


def test_ruling_out_pairs_keeps_long_vectors_exact(spark, monkeypatch):
    monkeypatch.setattr(knn, "_CHUNK_COLUMNS", 64)
    monkeypatch.setattr(knn, "AXES", 5)
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 250, (6, 90))
    near = lambda n, scale: np.rint((centres[rng.integers(0, 6, n)] + rng.integers(0, 3, (n, 90))) * scale).astype(int)
    for scale in (1, 40):  # values that fit a byte, and larger ones
        tr, te = near(500, scale), near(60, scale)
        tr[100:200] = tr[0]  # a crowd of equal vectors, larger than k
        te[0] = tr[0]
        rows = lambda x, first: spark.createDataFrame([(first + i, i % 10, v.tolist()) for i, v in enumerate(x)],
                                                      "image_id long, label int, features array<int>")
        got = {(r.image_id, r.rank): (r.train_id, r.dist2) for r in
               knn.knn_neighbours(rows(te, 0), rows(tr, 1000), 5, blocks=(2, 2)).collect()}
        for i in range(60):
            d2 = ((tr - te[i]) ** 2).sum(axis=1)
            best = sorted(range(500), key=lambda j: (d2[j], j))[:5]
            assert [got[i, rank + 1] for rank in range(5)] == [(1000 + j, d2[j]) for j in best]


def test_rows_are_not_copied_through_a_shuffle(spark):
    rows = spark.range(50).selectExpr("id as image_id", "int(id % 10) as label", "array(id % 7, id % 11) as features")
    plan = knn.knn_distances(rows, rows, blocks=(4, 6))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_candidates_do_not_grow_with_the_training_blocks(spark, monkeypatch):
    monkeypatch.setattr(knn, "TASKS_PER_CORE", 2 / spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(knn, "BOX_ROWS", 16)
    monkeypatch.setattr(knn, "AXES", 5)
    rng = np.random.default_rng(5)
    tr, te = rng.integers(0, 9, (900, 20)), rng.integers(0, 9, (50, 20))
    rows = lambda x, first: spark.createDataFrame([(first + i, i % 10, v.tolist()) for i, v in enumerate(x)],
                                                  "image_id long, label int, features array<int>")
    test, train = rows(te, 0).checkpoint(), rows(tr, 1000).checkpoint()
    assert knn._candidates(test, train, 3, (1, 12)).count() <= 2 * 3 * 50
    got = {(r.image_id, r.rank): (r.train_id, r.train_label, r.dist2) for r in knn.knn_neighbours(test, train, 3, blocks=(1, 12)).collect()}
    for i in range(50):
        d2 = ((tr - te[i]) ** 2).sum(axis=1)
        best = sorted(range(900), key=lambda j: (d2[j], j))[:3]
        assert [got[i, rank + 1] for rank in range(3)] == [(1000 + j, j % 10, d2[j]) for j in best]
