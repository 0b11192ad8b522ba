import numpy as np
from pyspark.sql import functions as F

from viewlens.llm.quality import estimate_detectors, learn_quality, score_quality


def test_rates_of_detectors_are_recovered():
    rng = np.random.default_rng(1)
    bad = rng.random(20000) < 0.25
    hit, false_alarm = np.linspace(0.5, 0.9, 7), np.linspace(0.01, 0.1, 7)
    fired = rng.random((20000, 7)) < np.where(bad[:, None], hit, false_alarm)
    pattern, times = np.unique((fired << np.arange(7)).sum(axis=1), return_counts=True)
    _, got_hit, got_false = estimate_detectors(pattern, np.full(len(pattern), np.nan), times.astype(float))
    assert np.abs(got_hit - hit).max() < 0.03 and np.abs(got_false - false_alarm).max() < 0.02


def test_documents_whose_labels_it_has_not_seen(spark, data_root):
    folder = f"{data_root}/sf0.1"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    # Texts with a held-out label, and copies of them, take no part in learning.
    known = docs.join(labels, "doc_id").withColumn("held", held_out)
    texts = known.where("held").select("text").distinct()
    model = learn_quality(docs.join(texts, "text", "left_anti"), labels.where(~held_out))
    rows = score_quality(known.where("held"), model).groupBy("quality", "toxic", "kept").count().collect()
    count = {(r.quality, r.toxic, r.kept): r["count"] for r in rows}
    clean = count[1, 0, True] / (count[1, 0, True] + count.get((1, 0, False), 0))
    toxic = sum(n for (_, t, kept), n in count.items() if t and not kept) / sum(n for (_, t, _), n in count.items() if t)
    assert sum(count.values()) > 700 and clean > 0.98 and toxic > 0.9, (clean, toxic)


def test_odd_texts_and_no_labels(spark):
    # Made up for the test.
    texts = [None, "", " ", "!" * 90000, "Ein Satz.", "word " * 30000]
    docs = spark.createDataFrame([(i % 4, t, 1.0) for i, t in enumerate(texts)], "doc_id int, text string, score double")
    labels = spark.createDataFrame([], "doc_id int, quality int, toxic int")
    learn_quality(docs.withColumnRenamed("doc_id", "id"), labels.withColumnRenamed("doc_id", "id"), key="id")
    got = score_quality(docs, learn_quality(docs, labels)).collect()
    assert len(got) == len(texts) and all(0 <= r.score <= 1 for r in got)
    assert score_quality(docs.limit(0), learn_quality(docs.limit(0), labels)).collect() == []
