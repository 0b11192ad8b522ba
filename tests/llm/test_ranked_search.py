import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from viewlens.llm import ranked_search
from viewlens.llm.ranked_search import BestDocuments, Items, benchmark_ranking, best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def brute(docs, items, top=20):
    held = [(key, terms_of(text)) for key, text in docs]
    held = [(key, terms) for key, terms in held if terms]
    texts, total = len(held), sum(sum(terms.values()) for _, terms in held)
    frequency = Counter(term for _, terms in held for term in terms)
    asked, out = defaultdict(Counter), set()
    for item, text in items:
        asked[item] += terms_of(text)
    for item, wanted in asked.items():
        scores = []
        for key, terms in held:
            m = 100 - 25 + 25 * sum(terms.values()) * texts // total
            score = sum(times * math.floor(1000 * math.log((2 * texts + 2) / (2 * frequency[t] + 1)))
                        * (1_000_000_000 * terms[t] // (1000 * terms[t] + 12 * m)) for t, times in wanted.items() if t in terms)
            if score:
                scores.append((-score, key is None, key))
        out |= {(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scores)[:top], 1)}
    return out


def corpus():
    # Made up for the test.
    pick = random.Random(5)
    words = [a + b for a in ("ka", "Lo", "mi", "9", "é", "日") for b in ("ba", "ne", "", "xu7", "É", "gra")]
    text = lambda n: "".join(w + pick.choice([" ", "-", "\n", "_", "\x7f"]) for w in pick.choices(words, k=n))
    docs = [None, "", " -- ", "ba " * 30_000] + [text(pick.choice([1, 5, 30, 200])) for _ in range(300)]
    docs += docs[10:14] * 12  # ties
    items = [(1, text(5)), (2, text(20)), (2, text(3)), (3, None), (4, "?!"), (5, "unheard"), (None, text(4)),
             (6, " ".join(f"{w}{n}" for w in words for n in ("", 7, 8)) + " " + text(99)), (1, text(1))]
    return [(i * 7 % 9999, t) for i, t in enumerate(docs)] + [(None, text(9))], items


@pytest.mark.parametrize("limits", [{}, {"FILTER_TERMS": 3, "PART_TERMS": 20, "BLOCK_BYTES": 2000, "SCORED_AT_ONCE": 1}])
def test_equals_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(ranked_search, name, value)
    docs, items = corpus()
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, item string, rank int")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, score int")
    assert {tuple(r) for r in best_documents(frame, asked).collect()} == brute(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert best_documents(docs.limit(0), items).collect() == best_documents(docs, items.limit(0)).collect() == []


def test_groups_out_of_reach_are_not_scored():
    items = Items([1], np.array([3, 5]), np.array([0, 1]), np.array([10, 1]), np.array([0, 2]))
    best = BestDocuments(items, 2)
    block = lambda low: best.search(np.arange(low, low + 1000), np.full(1000, 1200), np.arange(1000),
                                    np.where(np.arange(1000) < 10, 3, 5), np.ones(1000, np.int32))
    block(5000)
    assert best.found[0][1].tolist() == [5000, 5001] and best.scored < 100
    block(0)
    assert best.found[0][1].tolist() == [0, 1]


def test_whole_benchmark(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = lambda name, key: [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]
    assert {tuple(r) for r in benchmark_ranking(spark, folder).collect()} == brute(
        rows("documents", "doc_id"), rows("benchmark", "item_id"))
