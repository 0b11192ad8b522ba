import random
from collections import Counter

import pytest

from viewlens.llm import repeated_passages
from viewlens.llm.repeated_passages import maximal_repeats, without_repeats


def brute(texts, length):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(b[n:n + length] for b in data.values() for n in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = [False] * len(b)
        for n in range(len(b) - length + 1):
            if seen[b[n:n + length]] > 1:
                gone[n:n + length] = [True] * length
        cuts = sum(g and not (n and gone[n - 1]) for n, g in enumerate(gone))
        out[i] = bytes(c for c, g in zip(b, gone) if not g), cuts
    return out


def corpus(seed, alphabet, length):
    pick = random.Random(seed)
    letters = lambda n: "".join(pick.choices(alphabet, k=n))
    passages = [letters(pick.choice([length - 1, length, length + 1, 2 * length, 5 * length])) for _ in range(6)]
    texts = [None, "", letters(length), "é" * 3 * length, "ab" * length, "ab" * length + "c"]
    for _ in range(60):
        parts = [letters(pick.randint(0, 2 * length)) for _ in range(3)]
        for _ in range(pick.randint(0, 3)):
            passage = pick.choice(passages)
            start = pick.choice([0, 0, pick.randrange(len(passage))])
            parts.insert(pick.randrange(4), passage[start:start + pick.choice([length, length + 7, 9 * length])])
        texts.append("".join(parts))
    return list(enumerate(texts + texts[-3:]))


@pytest.mark.parametrize("group_rows", [4096, 3])
@pytest.mark.parametrize("length, alphabet", [(400, "abcdefgh é日"), (60, "ab")])
def test_equals_brute_force(spark, monkeypatch, length, alphabet, group_rows):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
    monkeypatch.setattr(repeated_passages, "SLICE_BYTES", 5000)
    texts = corpus(length, alphabet, length)
    docs = spark.createDataFrame([(i, t, "old") for i, t in texts], "doc_id long, text string, kept string")
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in without_repeats(docs, length).collect()}
    assert got == brute(texts, length)


def test_null_and_repeated_keys(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "GROUP_ROWS", 30)
    monkeypatch.setattr(repeated_passages, "SALTS", 5)
    texts = corpus(7, "abcdefgh é日", 60)
    common = "one very common passage of the corpus, which stands in most of its texts"
    texts = [(i, t if i % 3 else f"{t} {i} {common} {i}") for i, t in texts] + [(99 + i, "x" * 61) for i in range(200)]
    docs = spark.createDataFrame([(i % 4 or None, t, i, 0) for i, t in texts], "key int, text string, id int, own int")
    got = {r.id: (bytes(r.kept), r.n_spans) for r in without_repeats(docs, 60, "key").collect()}
    assert got == brute(texts, 60)


def test_characters_cut_in_two(spark):
    texts = ["é" + "a" * 60, "ã" + "a" * 60 + "b", "b" * 50]
    got = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 61).collect()
    assert {r.doc_id: r.kept_text for r in got} == {0: "é" + "a" * 60, 1: texts[1], 2: texts[2]}
    texts = ["\u00e9" + "a" * 60, "\u0129" + "a" * 60]  # end in the same byte
    got = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 61).collect()
    assert [(bytes(r.kept), r.kept_text) for r in got] == [(b"\xc3", ""), (b"\xc4", "")]


def test_all_occurrences_of_maximal_repeats():
    right, left = ["abcx", "abcy", "abd", "q"], ["zz", "zy", "zzz", "zz"]
    found = set(maximal_repeats([t.encode() for t in left], [t.encode() for t in right]))
    assert {(0, 1, 3), (1, 1, 3), (0, 2, 2), (2, 2, 2), (1, 1, 2), (3, 2, 0), (0, 2, 0)} <= found


def test_no_documents(spark):
    assert without_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
