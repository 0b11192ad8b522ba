"""From raw documents to tokens: the steps that prepare a training corpus.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the other tables. It returns documents with the same columns;
the last one returns tokens. Between stages the documents are written as
Parquet, so that a lost executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.benchmark_leaks import leaked_items
from viewlens.llm.byte_bpe import decode_tokens, encode_texts, ranks_path
from viewlens.llm.near_duplicates import near_duplicates
from viewlens.llm.quality import learn_quality, score_quality
from viewlens.llm.repeated_passages import without_repeats
from viewlens.session import fresh_dir
from viewlens.sources.tables import read_table

# Bytes of a passage that counts as repeated, about 40 words.
REPEAT_BYTES = 240


def _with_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    wanted = ids.select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(wanted, docs["doc_id"].eqNullSafe(wanted["_id"]), how)


def _plain(docs: DataFrame) -> DataFrame:
    """``docs`` with columns numbered, except those that stages use, so that no name clashes with an added one."""
    return docs.toDF(*(c if c in ("doc_id", "text") else f"c{i}" for i, c in enumerate(docs.columns)))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of low quality and toxic ones."""
    model, rows = learn_quality(docs, read_table(spark, folder, "labels")), _plain(docs)
    return score_quality(rows, model).where("kept").select(*rows.columns).toDF(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return _with_ids(docs, near_duplicates(docs).where("kept"), "left_semi")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur elsewhere too; of a character cut in two, nothing stays."""
    rows = _plain(docs)
    columns = {own: F.col(own) for own in rows.columns} | {"text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        own = rows.columns[docs.columns.index("n_chars")]
        size = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        columns[own] = F.when(F.col("n_spans") > 0, size).otherwise(F.col(own))
    return without_repeats(rows, REPEAT_BYTES).select(*(c.alias(own) for own, c in columns.items())).toDF(*docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return _with_ids(docs, leaked_items(docs, read_table(spark, folder, "benchmark")), "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, lang, source, tokens, n_tokens, text): packed token ids, and the text decoded from them."""
    ranks = ranks_path()
    rows = decode_tokens(encode_texts(docs.select("doc_id", "lang", "source", "text"), ranks), ranks)
    return rows.select("doc_id", "lang", "source", "tokens", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                       F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_distinct),
    ("repeated passages", cut_repeats),
    ("benchmark decontamination", drop_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder`` and return the tokens."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
