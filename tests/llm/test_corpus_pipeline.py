import random

from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run


def test_each_stage_acts_and_clean_documents_pass(spark, scratch):
    # Made up for the test.
    pick = random.Random(8)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so", "é") for b in ("ba", "ne", "di", "po", "xu", "", "gra")]
    text = lambda n: " ".join(pick.choices(words, k=n)).capitalize() + "."
    item, passage, clean = text(20) + " " + text(8), text(90), [text(100) for _ in range(60)]
    docs = {i: t for i, t in enumerate(clean)}
    docs |= {100: clean[3], 101: clean[4] + " more", 102: "Stupid idiot moron " * 4 + text(30), 103: text(40) + " " + item,
             104: text(60) + " " + passage + " " + text(60), 105: passage + text(70), 106: None, 107: ""}
    rows = [(i, t, "en" if i % 5 else None, "s", len(t or ""), "old", i) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, kept long"
                          ).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (102, 1, 1)], "doc_id long, quality int, toxic int"
                          ).write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in run(spark, scratch).collect()}
    assert set(got) == set(docs) - {100, 101, 102, 103}
    assert all(got[i].text == t for i, t in enumerate(clean))
    assert len(got[104].text) < len(docs[104]) - len(passage) + 3 and passage[:60] not in got[105].text
    assert got[106].n_tokens == got[107].n_tokens == 0


def test_stages_keep_the_columns_of_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    docs = docs.withColumns({"kept": F.col("doc_id") + 1, "score": F.lit("own"), "own": F.lit(1)})
    for _, stage in STAGES[:-1]:
        rows = stage(spark, docs, folder)
        assert rows.dtypes == docs.dtypes
        assert rows.where("kept != doc_id + 1 or score != 'own' or own != 1").count() == 0
