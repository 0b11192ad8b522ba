from pyspark.sql import functions as F

from viewlens.llm.languages import document_languages, identify_languages, learn_languages

# Made up for the test.
SAMPLES = {"en": "The weather is nice and the children are playing with their friends in the garden",
           "de": "Das Wetter ist schön und die Kinder spielen mit ihren Freunden im Garten",
           "fr": "Le temps est beau et les enfants jouent avec leurs amis dans le jardin"}


def test_odd_texts(spark):
    rows = [(t, name) for name, t in SAMPLES.items() for _ in range(3)] + [(None, "en"), ("x", None), ("", "de")]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    asked = [(0, "the children and the garden"), (1, "die Kinder und das Wetter"), (2, "LES ENFANTS, les amis!!"),
             (3, None), (4, ""), (5, "123 ?!"), (6, "日本語"), (7, "the garden " * 20000)]
    docs = spark.createDataFrame([(i, t, "old") for i, t in asked], "doc_id int, text string, score string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[i].lang_pred for i in (0, 1, 2, 3, 4, 5, 7)] == ["en", "de", "fr", "und", "und", "und", "en"]
    assert got[6].lang_pred in SAMPLES and all(0 <= r.score <= 1 for r in got.values())


def test_an_empty_text_teaches_nothing(spark):
    # All in one batch, the empty text first.
    rows = [("", "de")] + [(t, name) for name, t in SAMPLES.items() for _ in range(3)]
    models = [learn_languages(spark.createDataFrame(r, "text string, lang string").coalesce(1)) for r in (rows, rows[1:])]
    docs = spark.createDataFrame([(t,) for t in SAMPLES.values()], "text string")
    with_empty, without = ([tuple(r) for r in identify_languages(docs, m).collect()] for m in models)
    assert with_empty == without


def test_nothing_to_learn(spark):
    model = learn_languages(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([("abc",)], "text string")
    assert [tuple(r) for r in identify_languages(docs, model).collect()] == [("und", 0.0)]


def test_accuracy_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98
