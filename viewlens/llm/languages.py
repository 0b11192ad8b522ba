"""Language identification with language-bitmask n-gram filters.

The frequent four-byte runs of each language go into a Bloom filter that is
sliced by bit: slot ``s`` holds one bit per language, and the bitwise AND of
an n-gram's slots names all languages that contain it. A text gets a count of
n-grams per language. A filter that is fuller answers "yes" by chance more
often, so each count is corrected for its language's false positive rate. The
language with the highest corrected count wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.texts import joined, sliced
from viewlens.sources.tables import read_table

UNKNOWN = "und"
SLOT_BITS = 20
_FACTORS = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))
_BLANK = np.uint32(0x20202020)
# Everything in ASCII but letters separates words.
_LETTERS = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint8)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


@dataclass(frozen=True)
class LanguageFilter:
    """``masks[slot]`` has bit ``i`` set for ``languages[i]``; ``chance`` is its false positive rate."""

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _spaced(text: str) -> Column:
    return F.concat(F.lit(" "), F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" "))


def _grams(data: np.ndarray) -> np.ndarray:
    letters = np.append(_LETTERS[data], np.full(3, 32, np.uint8)).astype(np.uint32)
    return letters[:-3] | letters[1:-2] << 8 | letters[2:-1] << 16 | letters[3:] << 24


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * factor) >> np.uint32(32 - SLOT_BITS) for factor in _FACTORS]


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    rows_per_language: int = 2000, grams_per_language: int = 8000) -> LanguageFilter:
    """Fit the filters on about ``rows_per_language`` texts of each value of ``lang``.

    A language is known by its ``grams_per_language`` most frequent n-grams,
    which keeps the filters a fixed size. Only the learning sample is bounded. Languages are ordered by their
    number of rows, so that the more common one wins a tie. Rows without
    language or text are left out.
    """
    known = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = known.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()
    languages = [row[0] for row in counts]
    shares = {row[0]: min(1.0, rows_per_language / row[1]) for row in counts}
    width = max(1, -(-len(languages) // 8))
    masks = np.zeros((1 << SLOT_BITS, width), np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            data, offsets = joined(batch.column("text"))
            grams, names = _grams(data), batch.column("lang").to_pylist()
            for name in set(names):
                own = [grams[a:max(a, b - 3)] for a, b, n in zip(offsets, offsets[1:], names) if n == name]
                found, times = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(found), pa.string()), pa.array(found.astype(np.int64)),
                     pa.array(times.astype(np.int64))], ["lang", "gram", "times"])

    if languages:
        sample = known.sampleBy(lang, shares, seed=7).select(F.col(lang).alias("lang"), _spaced(text).alias("text"))
        order = Window.partitionBy("lang").orderBy(F.desc("times"), "gram")
        frequent = (sample.mapInArrow(count, "lang string, gram long, times long")
                    .where(F.col("gram") != int(_BLANK))
                    .groupBy("lang", "gram").agg(F.sum("times").alias("times"))
                    .withColumn("rank", F.row_number().over(order))
                    .where(F.col("rank") <= grams_per_language)).select("lang", "gram").toPandas()
        for i, name in enumerate(languages):
            own = frequent.loc[frequent["lang"] == name, "gram"].to_numpy().astype(np.uint32)
            for slots in _slots(own):
                masks[slots, i // 8] |= np.uint8(1 << i % 8)
    filled = np.unpackbits(masks, axis=1, bitorder="little")[:, :len(languages)].mean(axis=0)
    return LanguageFilter(languages, masks, filled ** len(_FACTORS))


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of ``text``.

    ``score`` is the winner's share of all corrected counts. A text that is
    null or has no letter, or a model without languages, gives ``und`` and 0.
    Columns named like the results are replaced.
    """
    added = ("lang_pred", "score")
    rest = [c for c in docs.columns if c not in (*added, text)]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], object)
        for batch in sliced(batches, "_text"):
            data, offsets = joined(batch.column("_text"))
            slots = _slots(_grams(data))
            inside = np.ones(len(data), bool)
            for back in (1, 2, 3):  # runs that would reach into the next text
                inside[np.maximum(offsets[1:] - back, 0)] = False
            row = np.repeat(np.arange(batch.num_rows), np.diff(offsets))[inside] * 256
            total = np.bincount(row // 256, minlength=batch.num_rows)
            hits = []
            for column in own.masks.T:
                mask = column[slots[0]] & column[slots[1]] & column[slots[2]]
                table = np.bincount(row + mask[inside], minlength=batch.num_rows * 256)
                hits.append(table.reshape(-1, 256) @ _BITS)
            hits = np.concatenate(hits, axis=1)[:, :len(own.languages)]
            exact = np.maximum(hits - total[:, None] * own.chance, 0) / (1 - own.chance)
            exact = np.concatenate([exact, np.zeros((len(exact), 1))], axis=1)
            lettered = batch.column("_lettered").to_numpy(zero_copy_only=False).astype(bool)
            best = np.where(lettered & bool(own.languages), exact.argmax(axis=1), len(own.languages))
            score = exact[np.arange(len(best)), best] / np.maximum(exact.sum(axis=1), 1e-9)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in rest), pa.array(names[best].tolist(), pa.string()),
                 pa.array(np.minimum(score, 1.0))], [*rest, *added])

    schema = docs.select(*rest).schema.add("lang_pred", "string").add("score", "double")
    return docs.select(*rest, _spaced(text).alias("_text"),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("_lettered")
                       ).mapInArrow(identify, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document; a fifth of them is held out from learning.

    (doc_id, held_out, lang_pred, score). The accuracy over rows with
    ``held_out`` is that on unseen texts.
    """
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang",
        (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"))
    model = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), model)
