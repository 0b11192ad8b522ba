import numpy as np
import pytest

from viewlens.llm import top_products as search


def brute(vectors, queries, k):
    out = []
    for q, v in queries:
        scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for i, w in vectors if i != q)
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.0, 0.6, 2.0])
def test_equals_brute_force(spark, monkeypatch, spread):
    monkeypatch.setattr(search, "BUCKET_ROWS", 100)
    monkeypatch.setattr(search, "QUERY_ROWS", 16)
    monkeypatch.setattr(search, "SLICE_ROWS", 7)
    monkeypatch.setattr(search, "SEED_ROWS", 50)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 8))
    rows = centres[rng.integers(0, 20, 900)] + 0.1 * rng.normal(size=(900, 8))
    rows *= np.exp(spread * rng.normal(size=(900, 1)))
    rows[:60] = rows[0]  # one common vector: many ties
    vectors = [(i, [int(x) for x in np.floor(256 * row)]) for i, row in enumerate(rows)]
    vectors += [(1000, []), (1001, [0] * 8), (1002, [5, 3])]
    queries = [v for v in vectors if v[0] % 20 == 0 or v[0] > 999]
    frame = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    got = search.top_products(frame, frame.where("vec_id % 20 = 0 or vec_id > 999"), 5).collect()
    assert sorted(map(tuple, got)) == brute(vectors, queries, 5)


def test_few_rows_huge_values_and_no_rows(spark, scratch):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, -2.0]), (1, [1e6, 1e6]), (2, [inf, 1.0]), (3, None), (50, [nan]), (4, [None, 1.0]), (5, [1e25, 0.0])]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{scratch}/embeddings.parquet")
    got = search.nearest_embeddings(spark, scratch).collect()
    assert [(r.query_id, r.vec_id) for r in sorted(got, key=lambda r: r["rank"])] == [(0, 5), (0, 1)]
    empty = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert search.top_products(empty, empty).collect() == []


def test_vectors_go_only_where_queries_can_reach_them(spark, monkeypatch):
    monkeypatch.setattr(search, "QUERY_ROWS", 100)
    # 1,000 queries; the 50 long vectors give all of them a score that the 5,000 short ones can't reach.
    vectors = spark.range(5050).selectExpr("id as vec_id", "if(id < 50, array(1000L, 1000L), array(3L, id % 5)) as vector")
    queries = spark.range(10_000, 11_000).selectExpr("id as vec_id", "array(5L, 6L) as vector")
    placed, own = [], search._placed
    monkeypatch.setattr(search, "_placed", lambda *frames: placed.append(own(*frames)) or placed[0])
    got = search.top_products(vectors, queries, 3)
    assert {(r.rank, r.vec_id, r.score) for r in got.collect()} == {(n + 1, n, 11_000) for n in range(3)}
    sent, held = placed[0]
    assert (sent.count(), held.count()) == (1000, 50 * 10)
