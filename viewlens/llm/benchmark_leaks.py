"""Benchmark decontamination with a BM25 index of the test items.

The index is built over the benchmark, which is small, and every passage of
the corpus is a query. An item's score is divided by the share of its own full
score that it must reach, so that 1 is the threshold for all items. Items lie
in blocks, and for each word a block keeps its highest impact. As in
block-max WAND, the sum of these maxima bounds every score in the block, and
only blocks whose bound reaches 1 are scored item by item. Retrieved items
count as leaked when both their question and their answer overlap with the
passage.

Passages are pairs of neighbouring stretches, each as long as the longest
item, so an item that a text quotes lies whole in at least one passage.

Words are runs of letters and digits. In scripts written without spaces each
character is a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.texts import NOT_LETTERS, joined, shingle_hashes, sliced, word_hashes
from viewlens.session import work_root
from viewlens.sources.tables import read_table

BLOCK_ITEMS = 16
# Items of one index. A larger benchmark is searched in parts, so that what each task holds stays bounded.
INDEX_ITEMS = 1024
K1, B = 1.2, 0.75
RUN = 3  # words of a run that question and answer are compared by
_BREAKS = NOT_LETTERS.copy()
_BREAKS[ord("0"):ord("9") + 1] = False
# A character of a script without spaces, or punctuation that is used with it.
_UNSPACED = (r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
             r"|[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{30FB}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]")


@dataclass(frozen=True)
class ItemIndex:
    """``impacts[w, i]`` is what word ``words[w]`` adds to item ``i``; ``most[w, b]`` its maximum in block ``b``."""

    ids: np.ndarray
    words: np.ndarray
    impacts: np.ndarray
    most: np.ndarray
    stretch: int
    questions: list[np.ndarray]
    answers: list[np.ndarray]


@dataclass(frozen=True)
class ItemStatistics:
    """Of all items: their number, mean and greatest length, and how many items hold each of the sorted ``words``."""

    items: int
    mean: float
    longest: int
    words: np.ndarray
    texts: np.ndarray


def split_item(text: str) -> tuple[str, str]:
    """(question, answer): the last sentence is the answer, of a single one the last third of its words."""
    parts = [part for part in regex.findall(r"(?:[^.?!。？！\n]|(?<=\p{N})\.(?=\p{N}))++[.?!。？！\n]*", text)
             if regex.search(r"[\p{L}\p{N}]", part)]
    if len(parts) > 1:
        return "".join(parts[:-1]), parts[-1]
    words = _spaced(pa.array([text]))[0].as_py().split()
    cut = len(words) - len(words) // 3
    return " ".join(words[:cut]), " ".join(words[cut:])


def _spaced(texts: pa.Array) -> pa.Array:
    """``texts`` with spaces around the characters that are words."""
    if not (joined(texts)[0] >= 0xE0).any():  # such characters take three bytes or more
        return texts
    return pc.replace_substring_regex(texts, _UNSPACED, r" \1 ")


def _hashed(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*joined(_spaced(pa.array(texts, pa.string()))), _BREAKS)


def _runs(texts: list[str]) -> list[np.ndarray]:
    """Distinct runs of each text; a text of fewer words than a run has none."""
    words, first = _hashed(texts)
    runs, begin = shingle_hashes(words, first, RUN)
    return [np.unique(runs[a:b]) if n >= RUN else runs[:0] for a, b, n in zip(begin, begin[1:], np.diff(first))]


def build_index(items: list[tuple[int, str]], whole: ItemStatistics, least_share: float = 0.6) -> ItemIndex:
    """Index of (id, text) items, a part of those that ``whole`` describes.

    An item must reach ``least_share`` of the score it has for its own text.
    """
    found, first = _hashed([text for _, text in items])
    lengths = np.diff(first)
    order = np.argsort(lengths, kind="stable")  # items of a block have similar lengths, which keeps bounds tight
    words, place = np.unique(found, return_inverse=True)
    counts = np.zeros((len(words), len(items)))
    np.add.at(counts, (place, np.repeat(np.arange(len(items)), lengths)), 1)
    texts = whole.texts[np.searchsorted(whole.words, words)]
    rare = np.log(1 + (whole.items - texts + 0.5) / (texts + 0.5))
    impacts = rare[:, None] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / max(whole.mean, 1)))
    impacts = (impacts / np.maximum(impacts.sum(axis=0) * least_share, 1e-9))[:, order].astype(np.float32)
    starts = np.arange(0, len(items), BLOCK_ITEMS)
    split = [split_item(items[i][1]) for i in order]
    questions, answers = _runs([q for q, _ in split]), _runs([a for _, a in split])
    full = _runs([items[i][1] for i in order])
    questions = [q if len(q) or len(a) else w for q, a, w in zip(questions, answers, full)]
    return ItemIndex(np.array([items[i][0] for i in order]), words, impacts, np.maximum.reduceat(impacts, starts, axis=1),
                     max(whole.longest, 1), questions, answers)


def search_texts(index: ItemIndex, data: np.ndarray, offsets: np.ndarray,
                 least_overlap: float) -> list[tuple[int, int, float, float, float]]:
    """(text, item id, score, question overlap, answer overlap) of every leaked item."""
    found, first = word_hashes(data, offsets, _BREAKS)
    if not len(found):
        return []
    counts = np.diff(first)
    stretches = -(-counts // index.stretch)
    begin = np.concatenate([[0], np.cumsum(stretches)])
    within = np.arange(len(found)) - np.repeat(first[:-1], counts)
    stretch = np.repeat(begin[:-1], counts) + within // index.stretch
    place = np.minimum(np.searchsorted(index.words, found), len(index.words) - 1)
    known = index.words[place] == found
    # Each word counts once per stretch.
    pairs = np.unique(stretch[known] * len(index.words) + place[known])
    stretch, place = pairs // len(index.words), pairs % len(index.words)
    edge = np.searchsorted(stretch, np.arange(begin[-1] + 1))
    bound = np.zeros((begin[-1] + 1, index.most.shape[1]), np.float32)
    some = np.flatnonzero(np.diff(edge))
    if not len(some):
        return []
    bound[some] = np.add.reduceat(index.most[place], edge[some], axis=0)
    text = np.append(np.repeat(np.arange(len(counts)), stretches), -1)
    follows = text[1:] == text[:-1]
    reach = bound[:-1] + np.where(follows[:, None], bound[1:], 0)
    best: dict[tuple[int, int], tuple[float, float, float]] = {}
    for at in np.flatnonzero((reach >= 1).any(axis=1)):
        last = at + 2 if follows[at] else at + 1
        own = np.unique(place[edge[at]:edge[last]])
        runs = None
        for block in np.flatnonzero(reach[at] >= 1):
            low = block * BLOCK_ITEMS
            scores = index.impacts[own, low:low + BLOCK_ITEMS].sum(axis=0)
            for item in np.flatnonzero(scores >= 1) + low:
                if runs is None:
                    start = first[text[at]] + (at - begin[text[at]]) * index.stretch
                    passage = found[start:min(start + 2 * index.stretch, first[text[at] + 1])]
                    runs = shingle_hashes(passage, np.array([0, len(passage)]), RUN)[0]
                overlaps = [np.isin(part, runs).mean() if len(part) else 1.0
                            for part in (index.questions[item], index.answers[item])]
                if min(overlaps) >= least_overlap:
                    key = int(text[at]), int(index.ids[item])
                    best[key] = max(best.get(key, (0.0, 0.0, 0.0)), (float(scores[item - low]), *map(float, overlaps)))
    return [(*key, *value) for key, value in best.items()]


def leaked_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text", least_overlap: float = 0.6) -> DataFrame:
    """(key, item_key, score, question_overlap, answer_overlap): items that a text of ``docs`` quotes.

    An overlap is the share of runs of three words that the passage has too;
    a question or answer of fewer words counts as found. If both have fewer,
    the runs of the whole item count, so that a sum must occur as it stands.
    Items without a letter or digit, and texts that are null, match nothing. Other
    columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("id"), F.lower(F.col(text)).alias("text"))
    wanted = items.select(F.col(item_key).cast("long").alias("item"), F.lower(F.col(item_text)).alias("text")).where(
        F.col("text").rlike(r"[\p{L}\p{N}]")).distinct()
    kinds = rows.schema["id"].dataType.simpleString()
    result = f"id {kinds}, item long, score double, question_overlap double, answer_overlap double"
    names = ["id", "item", "score", "question_overlap", "answer_overlap"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found, first = _hashed(batch.column("text").to_pylist())
            sets = [np.unique(found[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("part"), pa.array(np.diff(first), pa.int64()),
                                              pa.array(sets, pa.list_(pa.int64()))], ["part", "length", "words"])

    def search_part(part: int) -> DataFrame:
        held = wanted.where(F.col("part") == part).select("item", "text").collect()
        counted = frequencies.where(F.col("part") == part).select("word", "texts").collect()
        words, texts = np.array(counted, np.int64).reshape(-1, 2).T
        order = np.argsort(words.astype(np.uint64))
        whole = ItemStatistics(total["items"], total["mean"] or 0, total["longest"] or 0,
                               words.astype(np.uint64)[order], texts[order])
        index = spark.sparkContext.broadcast(build_index([tuple(row) for row in held], whole) if held else None)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in sliced(batches, "text"):
                found = index.value and search_texts(index.value, *joined(_spaced(batch.column("text"))), least_overlap)
                if found:
                    where, *values = zip(*found)
                    yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(where)), *map(pa.array, values)],
                                                     names)

        return rows.mapInArrow(search, result)

    work_root(spark)
    parts = max(1, -(-wanted.count() // INDEX_ITEMS))
    wanted = wanted.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(parts)).cast("int")).checkpoint()
    measured = wanted.select("part", "text").mapInArrow(measure, "part int, length long, words array<long>").checkpoint()
    total = measured.agg(F.count("*").alias("items"), F.avg("length").alias("mean"), F.max("length").alias("longest")).first()
    held_words = measured.select("part", F.explode("words").alias("word"))
    frequencies = held_words.distinct().join(held_words.groupBy("word").agg(F.count("*").alias("texts")), "word").checkpoint()
    return reduce(DataFrame.union, map(search_part, range(parts))).withColumnsRenamed({"id": key, "item": item_key})


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents quote, one row per document and item."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
