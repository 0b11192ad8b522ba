import re
from itertools import permutations

from pyspark.sql import functions as F

from viewlens.llm.filter_audit import document_filter_audit, filter_audit

LETTERS = "ABCDE"


def fails(docs):
    """The letters that each (id, text) fails, written as plainly as possible."""
    out = []
    for i, (key, text, *_) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out.append({"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                    "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                    "E": any((k, j) < (key, i) and (t or "") == text for j, (k, t, *_) in enumerate(docs))})
    return out


def brute(docs, labels):
    """Runs the filters one after another over every order."""
    failed, rows = fails(docs), set()
    for part in {source or "" for _, _, source in docs}:
        own = [(f, *labels.get(key, (0, 0))) for f, (key, _, source) in zip(failed, docs) if (source or "") == part]
        shapley, found = dict.fromkeys(LETTERS, 0), []
        for order in permutations(LETTERS):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [x for x in left if x[0][letter]]
                left = [x for x in left if not x[0][letter]]
                shapley[letter] += len(gone)
                found.append(("".join(order), step, len(left), len(gone), sum(x[0][letter] for x in own) - len(gone),
                              sum(x[0][letter] and sum(x[0].values()) == 1 for x in own),
                              sum(x[1] == 1 for x in gone), sum(x[2] == 1 for x in gone)))
        rows |= {(part, *row, shapley[row[0][row[1] - 1]]) for row in found}
    return rows


def test_equals_running_the_filters(spark):
    # Made up for the test.
    long = " ".join(f"word{i}" for i in range(60))
    texts = [None, "", long, long, long.upper(), "same " * 70, "same " * 70 + "#", long + " $", "SHORT", "short|",
             "a\x1cb c", long + "\n", " \t\n", "É" * 30, long]
    docs = [(i * 7 % 15, text, [None, "", "web", "books"][i % 4]) for i, text in enumerate(texts)]
    labels = {i: [(1, 0), (0, 1), (1, 1), (None, None)][i % 4] for i in range(0, 12)}
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs],
                                  "doc_id long, text string, source string, failed int, same string")
    known = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit(frame, known).collect()
    assert len(got) == 3 * 600 and {tuple(r) for r in got} == brute(docs, labels)


def test_repeated_rows_and_null_ids(spark):
    docs = [(3, "x", "p"), (3, "x", "p"), (None, "x", "p"), (None, "y", "p")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(3, 1, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    first = filter_audit(frame, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (first.kept, first.removed, first.good_lost, first.toxic_lost) == (2, 2, 1, 1)
    assert filter_audit(frame.limit(0), labels).collect() == []


def test_own_filters(spark):
    frame = spark.createDataFrame([(i, str(i), "p") for i in range(12)], "doc_id long, text string, source string")
    rows = filter_audit(frame, frame.selectExpr("doc_id", "1 quality", "0 toxic"),
                        {"X": F.col("doc_id") % 2 == 0, "Y": F.col("doc_id") % 3 == 0}, copies=None).collect()
    assert {(r.filter_order, r.step, r.removed, r.unique_fails, r.shapley) for r in rows} == {
        ("XY", 1, 6, 4, 10), ("XY", 2, 2, 2, 6), ("YX", 1, 4, 2, 6), ("YX", 2, 4, 4, 10)}


def test_whole_corpus(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    assert {tuple(r) for r in document_filter_audit(spark, folder).collect()} == brute([tuple(d) for d in docs], labels)
