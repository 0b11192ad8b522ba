import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from viewlens.llm.quality_votes import MEASURES, document_votes, estimate_accuracy, judge_quality, measure_texts
from viewlens.llm.texts import joined


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + step for i, w in enumerate(windows) if times[w] > 1 for step in range(3)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated)]


def odd_texts():
    # Made up for the test.
    pick = random.Random(3)
    texts = [None, "", " ", "\n\n", "a", "a a a", "a a a a", "A a A a A a", "x\n x\nx\r\nx\nx", "é日本 <b>|</b>\x1c\x00 &", "w " * 40_000]
    return texts + ["".join(pick.choices(["ab", "Ab", "é", " ", "\n", "\t", "|", "."], k=pick.randint(1, 80))) for _ in range(400)]


def test_measures_equal_brute_force():
    texts = odd_texts()
    got = measure_texts(*joined(pa.array(texts, pa.string())))[:, :5]
    assert got.tolist() == [brute(t) for t in texts]
    assert measure_texts(*joined(pa.array([None, ""], pa.string()))).tolist() == [[0] * len(MEASURES)] * 2


def test_accuracies_of_rules_are_recovered():
    rng = np.random.default_rng(4)
    size, right_bad, right_good = 60_000, np.linspace(0.5, 0.9, 6), np.linspace(0.97, 0.9, 6)
    bad = rng.random(size) < 0.25
    right = rng.random((size, 6)) < np.where(bad[:, None], right_bad, right_good)
    votes = np.where(right != bad[:, None], 1, -1) * (rng.random((size, 6)) < 0.8)
    kinds, times = np.unique(votes, axis=0, return_counts=True)
    found = estimate_accuracy(kinds, times.astype(float))
    assert abs(found.share_bad - 0.25) < 0.02
    assert np.abs(found.bad - right_bad).max() < 0.04 and np.abs(found.good - right_good).max() < 0.02


def test_agrees_with_labels_that_it_never_sees(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = (document_votes(spark, folder).where("not base_failed").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
            .groupBy("quality", "kept").count().collect())
    count = {(r.quality, r.kept): r["count"] for r in rows}
    assert count[1, True] > 0.99 * (count[1, True] + count.get((1, False), 0))
    assert count[0, False] > 0.95 * (count[0, False] + count.get((0, True), 0))


def test_odd_rows(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i % 9 or None, t, "x", 2.0) for i, t in enumerate(texts)],
                                 "doc_id int, text string, kept string, id double")
    got = judge_quality(docs).collect()
    assert len(got) == len(texts) and sorted([*r[1:6]] for r in got) == sorted(map(brute, texts))
    assert all(r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words) for r in got)
    assert not any(r.kept for r in got if r.base_failed)
    assert judge_quality(docs.limit(0)).collect() == []
