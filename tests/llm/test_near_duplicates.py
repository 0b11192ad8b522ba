import random
import re

from viewlens.llm.components import components
from viewlens.llm.near_duplicates import near_duplicates


def brute(texts, width, percent=80):
    sets = {}
    for i, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[n:n + width]) for n in range(max(len(words) - width + 1, min(len(words), 1)))}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i), find(i) == i) for i in sets}


def test_equals_brute_force(spark):
    pick = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)]
    shared = pick.choices(vocabulary, k=60)
    texts = [None, "", " \t\n", "One", "one ", "one two", "ONE\vtwo", "one two three four", "É é", "é é", "x" * 50000]
    for n in range(60):
        base = pick.choices(vocabulary, k=pick.choice([3, 30, 80, 200])) + (shared if n % 3 == 0 else [])
        texts.append(" ".join(base))
        for _ in range(pick.choice([0, 0, 1, 2, 9])):
            copy = list(base)
            for _ in range(pick.choice([0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
            base = copy if n % 2 else base  # chains of copies of copies
    pick.shuffle(texts)
    rows = [(i, t, "old") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    for width in (4, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs, words=width).collect()}
        assert got == brute([r[:2] for r in rows], width)


def test_pairs_at_the_threshold_are_linked(spark):
    # 10,000 pairs that have 8 of 10 words in common and resemble nothing else; 4 misses are expected.
    rows = [(2 * n + side, " ".join(f"{n}_{word}" for word in [*range(8), 8 + side])) for n in range(10_000) for side in (0, 1)]
    groups = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), words=1).where("kept").count()
    assert groups - 10_000 <= 9


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_path_and_a_hub(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(300)] + [(5000, 5000)]
    got = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(201)}, **{1000 + i: 1000 for i in range(300)}}
