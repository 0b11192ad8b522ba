"""Ranked lexical search: the best documents for each item, by whole-number BM25 scores.

The corpus is read once. Of each document a row of an index stays: its length
and the number of times it holds each term that some item has. Document
frequencies and the mean length come from the index, over all documents.

Items then search the index in blocks of documents. Within a block, one bit
per term of an item marks the documents that hold it, and documents with equal
marks form a group. A group can score at most the sum of its terms' highest
contributions in the block. Groups are scored in descending order of that
bound, until the next one cannot reach the item's best documents so far. These
carry over from block to block, so later blocks are mostly skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.llm.texts import NOT_LETTERS, joined, sliced, word_hashes
from viewlens.session import work_root
from viewlens.sources.tables import read_table

# Up to so many distinct terms of items, documents are indexed by these only; beyond it by all of their terms.
FILTER_TERMS = 1 << 20
# Terms of the items that one task holds at a time; more items search the index in several parts.
PART_TERMS = 1 << 20
BLOCK_BYTES = 1 << 23
SCORED_AT_ONCE = 64
_BREAKS = NOT_LETTERS.copy()
_BREAKS[ord("0"):ord("9") + 1] = False
_LAST = np.iinfo(np.int64).max


def _packed(values: np.ndarray, first: np.ndarray) -> pa.Array:
    """One binary value per row with the bytes of ``values[first[i]:first[i + 1]]``."""
    offsets = (first * values.itemsize).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(first) - 1,
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def count_terms(data: np.ndarray, offsets: np.ndarray,
                wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(length, terms, counts, first): text ``i`` has the distinct ``terms[first[i]:first[i + 1]]``.

    Terms are 64-bit hashes. ``length`` counts all terms of a text, the others only those in the sorted ``wanted``.
    """
    words, edges = word_hashes(data, offsets, _BREAKS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(edges))
    if wanted is not None:
        known = wanted[np.minimum(np.searchsorted(wanted, words), len(wanted) - 1)] == words if len(wanted) else words < 0
        words, text = words[known], text[known]
    order = np.lexsort((words, text))
    words, text = words[order], text[order]
    new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (text[1:] != text[:-1])])[:len(words)])
    counts = np.diff(np.append(new, len(words))).astype(np.int32)
    return np.diff(edges), words[new].view(np.int64), counts, np.searchsorted(text[new], np.arange(len(offsets)))


@dataclass(frozen=True)
class Items:
    """Item ``i`` adds ``weights[k]`` for term ``terms[places[k]]``, for ``k`` from ``first[i]`` to ``first[i + 1]``."""

    ids: list
    terms: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    first: np.ndarray


class BestDocuments:
    """The ``top`` best documents of each item among the blocks seen so far, equal scores by ascending id."""

    def __init__(self, items: Items, top: int) -> None:
        self.items, self.top, self.scored = items, top, 0
        self.found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(items.ids)

    def least(self, item: int) -> int:
        """A score below this cannot change the item's result."""
        scores = self.found[item][0]
        return int(scores[-1]) if len(scores) == self.top else 1

    def _add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        some = scores > 0
        scores, ids = np.append(self.found[item][0], scores[some]), np.append(self.found[item][1], ids[some])
        order = np.lexsort((ids, -scores))[:self.top]
        self.found[item] = scores[order], ids[order]

    def search(self, ids: np.ndarray, slack: np.ndarray, doc: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> None:
        """Search a block: document ``doc[p]`` holds ``terms[p]`` ``counts[p]`` times; ``slack`` is its length penalty."""
        items, size = self.items, len(ids)
        place = np.minimum(np.searchsorted(items.terms, terms), len(items.terms) - 1)
        known = items.terms[place] == terms
        place, doc, times = place[known], doc[known], counts[known].astype(np.int64)
        gains = 1_000_000_000 * times // (1000 * times + slack[doc])
        keys = place * size + doc
        order = np.argsort(keys)
        keys, doc, gains = keys[order], doc[order], gains[order]
        edges = np.concatenate([[0], np.cumsum(np.bincount(place, minlength=len(items.terms)))])
        held = np.flatnonzero(np.diff(edges))
        most = np.zeros(len(items.terms), np.int64)
        if len(held):
            most[held] = np.maximum.reduceat(gains, edges[held])

        for item in range(len(items.ids)):
            own = slice(items.first[item], items.first[item + 1])
            places, weights = items.places[own], items.weights[own]
            bounds = weights * most[places]
            if bounds.sum() < self.least(item):
                continue
            places, weights, bounds = places[bounds > 0], weights[bounds > 0], bounds[bounds > 0]
            marks = np.zeros((size, -(-len(places) // 64)), np.uint64)
            for bit, at in enumerate(places):
                marks[doc[edges[at]:edges[at + 1]], bit // 64] |= np.uint64(1 << bit % 64)
            for group in self._groups(item, marks, bounds):
                wanted = places[:, None] * size + group
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                self.scored += len(group)
                self._add(item, weights @ np.where(keys[at] == wanted, gains[at], 0), ids[group])

    def _groups(self, item: int, marks: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
        """Documents of the groups that may still matter, best bound first, some groups at a time."""
        rows = np.flatnonzero(marks.any(axis=1))
        marks = marks[rows]
        if marks.shape[1] == 1:
            kinds, kind = np.unique(marks[:, 0], return_inverse=True)
            kinds = kinds[:, None]
        else:
            kinds, kind = np.unique(marks, axis=0, return_inverse=True)
            kind = kind.ravel()
        bit = np.arange(len(bounds))
        highest = (kinds[:, bit // 64] >> (bit % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) @ bounds
        best_first = np.argsort(-highest)
        rank = np.empty_like(best_first)
        rank[best_first] = np.arange(len(kinds))
        rows = rows[np.argsort(rank[kind], kind="stable")]
        highest, ends = highest[best_first], np.cumsum(np.bincount(rank[kind], minlength=len(kinds)))
        done = 0
        while done < len(rows):
            group = int(np.searchsorted(ends, done, side="right"))
            if highest[group] < self.least(item):
                return
            end = int(ends[max(np.searchsorted(ends, done + SCORED_AT_ONCE, side="right") - 1, group)])
            yield rows[done:end]
            done = end


def best_documents(docs: DataFrame, items: DataFrame, top: int = 20, key: str = "doc_id", text: str = "text",
                   item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_key, rank, key, score): each item's ``top`` documents with a score above 0, best first.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. Equal scores are ordered by ``key``, a whole number; null
    comes last. Rows of ``docs`` that share a key are separate documents. Rows
    of ``items`` that share a key are one item with all their terms. Null texts
    have no terms; items without a term, or whose terms no document holds, have
    no rows. Other columns are ignored.
    """
    spark = docs.sparkSession
    work_root(spark)
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    kind = asked.schema["item"].dataType.simpleString()

    def terms_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            _, terms, counts, first = count_terms(*joined(batch.column("text")))
            item = np.repeat(np.arange(batch.num_rows), np.diff(first))
            yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(item)), pa.array(terms),
                                              pa.array(counts.astype(np.int64))], ["item", "term", "times"])

    item_terms = (asked.mapInArrow(terms_of, f"item {kind}, term long, times long")
                  .groupBy("item", "term").agg(F.sum("times").alias("times")).checkpoint())
    distinct = item_terms.select("term").distinct()
    wanted = None
    if distinct.count() <= FILTER_TERMS:
        wanted = spark.sparkContext.broadcast(np.sort(distinct.toPandas()["term"].to_numpy(np.int64).view(np.uint64)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            length, terms, counts, first = count_terms(*joined(batch.column("text")), wanted and wanted.value)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(length, pa.int64()), _packed(terms, first),
                                              _packed(counts, first)], ["id", "length", "terms", "counts"])

    indexed = rows.mapInArrow(index, "id long, length long, terms binary, counts binary").where("length > 0").checkpoint()

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "terms", BLOCK_BYTES):
            terms, texts = np.unique(joined(batch.column("terms"))[0].view(np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(texts)], ["term", "texts"])

    total = indexed.agg(F.count("*").alias("texts"), F.sum("length").alias("terms")).first()
    held = indexed.mapInArrow(frequencies, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * total["texts"] + 2) / (2 * F.col("texts") + 1))).cast("long")
    weighted = (item_terms.join(held, "term").groupBy("item")
                .agg(F.collect_list(F.struct("term", (weight * F.col("times")).alias("weight"))).alias("terms")).checkpoint())
    parts = max(1, -(-(weighted.agg(F.sum(F.size("terms"))).first()[0] or 0) // PART_TERMS))

    def search_part(part: int) -> DataFrame:
        own = weighted.where(F.pmod(F.xxhash64("item"), F.lit(parts)) == part).toArrow()
        lists = own["terms"].combine_chunks()
        terms, places = np.unique(lists.flatten().field("term").to_numpy(False), return_inverse=True)
        first = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(False))]).astype(np.int64)
        shared = spark.sparkContext.broadcast(Items(own["item"].to_pylist(), terms, places.astype(np.int64),
                                                    lists.flatten().field("weight").to_numpy(False), first))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            best = BestDocuments(shared.value, top)
            for batch in sliced(batches, "terms", BLOCK_BYTES):
                data, offsets = joined(batch.column("terms"))
                length = batch.column("length").to_numpy(False)
                penalty = 12 * (75 + 25 * length * total["texts"] // total["terms"])
                best.search(batch.column("id").fill_null(_LAST).to_numpy(False), penalty,
                            np.repeat(np.arange(batch.num_rows), np.diff(offsets) // 8), data.view(np.int64),
                            joined(batch.column("counts"))[0].view(np.int32))
            for item, (scores, ids) in enumerate(best.found):
                if len(ids):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([best.items.ids[item]] * len(ids), own.schema.field("item").type),
                         pa.array(ids, mask=ids == _LAST), pa.array(scores)], ["item", "id", "score"])

        return indexed.mapInArrow(search, f"item {kind}, id long, score long") if len(own) else None

    found = [part for part in map(search_part, range(parts)) if part is not None]
    result = reduce(DataFrame.union, found) if found else spark.createDataFrame([], f"item {kind}, id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (result.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_key), "rank", F.col("id").alias(key), "score"))


def benchmark_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for each benchmark item."""
    return best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
