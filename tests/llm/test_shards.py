from collections import Counter

from pyspark.sql import functions as F

from viewlens.llm.shards import document_shards, jump_shard


def test_only_the_new_shard_takes_rows(spark):
    rows = spark.range(20000).select(jump_shard("id", 16).alias("a"), jump_shard("id", 17).alias("b")).collect()
    moved = [r for r in rows if r.a != r.b]
    assert all(r.b == 16 for r in moved)
    assert 20000 / 17 * 0.85 < len(moved) < 20000 / 17 * 1.15
    sizes = Counter(r.a for r in rows)
    assert sorted(sizes) == list(range(16)) and min(sizes.values()) > 1050 and max(sizes.values()) < 1450


def test_one_shard_and_null_keys(spark):
    rows = spark.createDataFrame([(None,), ("a",)], "k string").select(
        jump_shard("k", 1).alias("one"), jump_shard("k", 5000).alias("many")).collect()
    assert {r.one for r in rows} == {0} and all(0 <= r.many < 5000 for r in rows)


def test_document_slots_have_no_gaps(spark, scratch):
    texts = [(i % 90, None if i % 11 == 0 else "é" * (i % 5), "x") for i in range(100)]
    spark.createDataFrame(texts, "doc_id long, text string, shard string").write.parquet(f"{scratch}/documents.parquet")
    rows = document_shards(spark, scratch, shards=4).collect()
    assert len(rows) == 100
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sum(r["size"] for r in rows) == sum(len((t or "").encode()) + 1 for _, t, _ in texts)


def test_no_documents(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert document_shards(spark, scratch).agg(F.count("*")).first()[0] == 0
