import random

from viewlens.llm import benchmark_leaks
from viewlens.llm.benchmark_leaks import leaked_items, split_item


def test_question_and_answer():
    assert split_item("Who was it? It was Ann.") == ("Who was it?", " It was Ann.")
    assert split_item("a b c d e f") == ("a b c d", "e f")


def test_quotes_are_found_and_clean_texts_left_alone(spark, monkeypatch):
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 30)  # several indexes
    pick = random.Random(6)
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re", "so") for b in ("ba", "ne", "di", "po", "xu", "", "gra", "fen")]

    def sentence(n):
        return " ".join(pick.choices(words, k=n)).capitalize() + "."

    items = [(i, sentence(pick.randint(8, 30)) + " " + sentence(pick.randint(3, 12))) for i in range(70)]
    texts, expected = [], set()
    for doc in range(400):
        text = sentence(pick.choice([1, 40, 400, 3000]))
        if doc % 4 == 0:
            item, quote = pick.choice(items)
            cut = pick.randrange(len(text.split()) + 1)
            text = " ".join(text.split()[:cut] + [quote.upper() if doc % 8 else quote] + text.split()[cut:])
            expected.add((doc, item))
        elif doc % 4 == 1:  # the question without its answer
            text += " " + split_item(pick.choice(items)[1])[0]
        texts.append((doc, text, 0.5))
    texts += [(1000, None, 0.5), (1001, "", 0.5), (1002, " 12 !", 0.5)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, score double")
    bench = spark.createDataFrame([*items, (900, None), (901, "..."), items[0]], "item_id int, text string")
    got = [(r.doc_id, r.item_id) for r in leaked_items(docs, bench).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_scores_do_not_depend_on_the_number_of_indexes(spark, monkeypatch):
    pick = random.Random(8)
    words = [f"{a}{b}" for a in "bcdfgklmnp" for b in ("a", "e", "i", "o", "u", "ar", "el")]
    items = [(i, " ".join(pick.choices(words, range(1, 71), k=pick.randint(9, 40)))) for i in range(40)]
    docs = spark.createDataFrame([(i, f"{text} {pick.choice(words)}") for i, text in items], "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")

    def scores():
        return {(r.doc_id, r.item_id): round(r.score, 4) for r in leaked_items(docs, bench).collect()}

    one = scores()
    monkeypatch.setattr(benchmark_leaks, "INDEX_ITEMS", 10)
    assert len(one) >= 40 and scores() == one


def test_numbers_and_scripts_without_spaces(spark):
    # Made up for the test.
    items = [(1, "世界上最高的山是什么？珠穆朗玛峰是最高的山。"), (2, "ภูเขาที่สูงที่สุดในโลกคือเอเวอเรสต์"), (3, "17 + 25 = 42"),
             (4, "What is 310 plus 205? 515.")]
    texts = [(1, "昨天老师问我们世界上最高的山是什么？珠穆朗玛峰是最高的山。大家都知道。"),
             (2, "ครูบอกว่าภูเขาที่สูงที่สุดในโลกคือเอเวอเรสต์และทุกคนรู้"), (3, "So 17 + 25 = 42, they said."),
             (4, "Asked: what is 310 plus 205? 515."), (5, "昨天大家都去山上看世界。"), (6, "42 of 25 and 17 more.")]
    got = leaked_items(spark.createDataFrame(texts, "doc_id long, text string"),
                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(n, n) for n in range(1, 5)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text here")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "some text here")], "item_id long, text string")
    assert leaked_items(docs, items.limit(0)).collect() == []
    assert leaked_items(docs.limit(0), items).collect() == []
