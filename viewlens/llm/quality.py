"""Quality classifier from weak labels.

Simple detectors look for signs of a bad text: symbols, shouting, repetition,
insults. The list of insults is extended by words that occur almost only in
texts labelled toxic, so that it follows the corpus's languages. Detectors overlap and err, so expectation-maximisation estimates how often
each one fires on bad and on good texts, over the counts of all combinations
in the whole corpus. Texts with a known label keep it during the estimate. The
resulting probabilities label a bounded sample, on which a linear scorer over
hashed words and measures is trained. The scorer judges every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.texts import NOT_LETTERS, hashes_of, joined, shingle_hashes, sliced, word_hashes
from viewlens.sources.tables import read_table

SLOT_BITS = 18
# Words that insult a person or a thing.
INSULTS = ["bastard", "clown", "disgusting", "idiot", "imbecile", "loser", "moron", "pathetic", "scum", "stupid",
           "trash", "worthless"]
# Detectors in the order of their columns: (measure, threshold above which it fires).
DETECTORS = [("symbols", 0.08), ("marked", 0.3), ("capitals", 0.5), ("repeated", 0.15), ("uniform", 0.9),
             ("insults", 0), ("insults", 1)]
MEASURES = ["symbols", "marked", "capitals", "repeated", "uniform", "insults"]
_BITS = np.arange(len(DETECTORS))
_LETTER = ~NOT_LETTERS
_CAPITAL = np.array([chr(b).isupper() and b < 128 for b in range(256)])
_SYMBOL = np.array([chr(b) in "#$%&*|!@^~=<>{}[]\\/_+" for b in range(256)])


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def measure(data: np.ndarray, offsets: np.ndarray, insults: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """(measures, words): a row of :data:`MEASURES` and the distinct word hashes of each text."""
    words, first = word_hashes(data, offsets, NOT_LETTERS)
    spaced, spaced_first = word_hashes(data, offsets)
    sizes, counts = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)
    symbol = _SYMBOL[data]
    # A run of symbols marks one word.
    runs = symbol & ~np.concatenate([[False], symbol[:-1]])
    same = np.concatenate([[False], words[1:] == words[:-1]]) if len(words) else np.zeros(0, bool)
    distinct = [np.unique(words[a:b]) for a, b in zip(first, first[1:])]
    found = np.isin(words, insults)
    return np.stack([
        _per_text(symbol, offsets) / sizes,
        _per_text(runs, offsets) / np.maximum(np.diff(spaced_first), 1),
        _per_text(_CAPITAL[data], offsets) / np.maximum(_per_text(_LETTER[data], offsets), 1),
        _per_text(same, first) / counts,
        1 - np.array([len(d) for d in distinct]) / counts,
        _per_text(found, first)], axis=1), distinct


def _fired(measures: np.ndarray) -> np.ndarray:
    """Detector results packed into one integer per text."""
    fired = np.stack([measures[:, MEASURES.index(name)] > least for name, least in DETECTORS], axis=1)
    return (fired << _BITS).sum(axis=1)


def _slots(measures: np.ndarray, distinct: list[np.ndarray]) -> list[np.ndarray]:
    """Features of each text: slots of its words, and of each measure's order of magnitude."""
    steps = np.clip(np.ceil(np.log2(np.maximum(measures, 2.0 ** -8))), -8, 3).astype(np.int64) + 8
    extra = (np.arange(len(MEASURES)) * 16 + steps).astype(np.int64)
    return [np.concatenate([(d >> np.uint64(64 - SLOT_BITS)).astype(np.int64) + 256, e])
            for d, e in zip(distinct, extra)]


@dataclass(frozen=True)
class QualityModel:
    """``bad[p]`` is the probability that detector combination ``p`` is bad; ``weights`` scores slots."""

    insults: np.ndarray
    bad: np.ndarray
    hit: np.ndarray
    false_alarm: np.ndarray
    weights: np.ndarray
    offset: float


def estimate_detectors(pattern: np.ndarray, known: np.ndarray, times: np.ndarray,
                       rounds: int = 200) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bad, hit, false_alarm) by expectation-maximisation over counted combinations.

    ``known`` is 1 for bad, 0 for good and NaN where no label exists. Starts
    from detectors that are right more often than not.
    """
    fired = (pattern[:, None] >> _BITS) & 1
    every = (np.arange(1 << len(DETECTORS))[:, None] >> _BITS) & 1
    share, hit, false_alarm = 0.2, np.full(len(_BITS), 0.4), np.full(len(_BITS), 0.02)

    def posterior(votes: np.ndarray) -> np.ndarray:
        odds = np.log(share / (1 - share)) + (
            votes * np.log(hit / false_alarm) + (1 - votes) * np.log((1 - hit) / (1 - false_alarm))).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))

    for _ in range(rounds if len(pattern) else 0):
        bad = np.where(np.isnan(known), posterior(fired), known) * times
        good = times - bad
        share = np.clip(bad.sum() / times.sum(), 0.001, 0.999)
        hit = (fired.T @ bad + 1) / (bad.sum() + 4)
        false_alarm = np.minimum((fired.T @ good + 0.1) / (good.sum() + 4), hit * 0.9)
    return posterior(every), hit, false_alarm


def train_scorer(texts: list[np.ndarray], bad: np.ndarray, rounds: int = 150,
                 decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Logistic regression of ``bad`` on the slots of each text, by Adam on the whole sample."""
    weights, offset = np.zeros((1 << SLOT_BITS) + 256), 0.0
    if not texts:
        return weights, offset
    slots = np.concatenate(texts)
    first = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    used, slots = np.unique(slots, return_inverse=True)
    own = np.zeros(len(used) + 1)
    mean, square = np.zeros_like(own), np.zeros_like(own)
    for step in range(1, rounds + 1):
        scores = np.add.reduceat(own[slots], first[:-1]) + own[-1]
        error = (1 / (1 + np.exp(-np.clip(scores, -50, 50))) - bad) / len(bad)
        slope = np.append(np.bincount(slots, np.repeat(error, np.diff(first)), len(used)), error.sum()) + decay * own
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        own -= 0.05 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    weights[used] = own[:-1]
    return weights, float(own[-1])


def toxic_words(labelled: DataFrame, least: int = 6, share: float = 0.95, most: int = 5000) -> np.ndarray:
    """Hashes of known insults and of words that labelled texts (text, toxic) use almost only when toxic.

    A word counts with ``least`` toxic texts that make up ``share`` of its
    texts; at most ``most`` of them count. Texts that share their least three-word shingle are likely copies
    and count once, or any word of a much copied toxic text would qualify.
    """
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found, first = word_hashes(*joined(batch.column("text")), NOT_LETTERS)
            shingles, begin = shingle_hashes(found, first, 3)
            yield pa.RecordBatch.from_arrays([
                pa.array([int(shingles[a:b].min() >> np.uint64(1)) if b > a else 0 for a, b in zip(begin, begin[1:])]),
                batch.column("toxic"),
                pa.array([np.unique(found[a:b]).view(np.int64) for a, b in zip(first, first[1:])],
                         pa.list_(pa.int64()))], ["copy", "toxic", "words"])

    counts = (labelled.select("text", "toxic").mapInArrow(words, "copy long, toxic int, words array<long>")
              .groupBy("copy").agg(F.max_by("words", "toxic").alias("words"), F.max("toxic").alias("toxic"))
              .select("toxic", F.explode("words").alias("word"))
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")))
    found = (counts.where((F.col("toxic") >= least) & (F.col("toxic") >= share * F.col("texts")))
             .orderBy(F.desc("toxic"), "word").limit(most).toPandas())
    return np.concatenate([hashes_of(INSULTS, NOT_LETTERS), found["word"].to_numpy(np.int64).view(np.uint64)])


def learn_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  labelled_rows: int = 20_000, learning_rows: int = 10_000, insults: int = 5000) -> QualityModel:
    """Fit the detectors' rates on all of ``docs`` and the scorer on about ``learning_rows`` of them.

    Toxic words are learnt from about ``labelled_rows`` texts with a label; the
    ``insults`` words found in most toxic texts count.

    ``labels`` (key, quality, toxic) may cover any part of ``docs``; a text is
    bad when its quality is 0 or it is toxic.
    """
    known = labels.groupBy(F.col(key).alias("labelled")).agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("double")).alias("known"),
        F.max("toxic").cast("int").alias("toxic"))
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    part = known.where(F.col("toxic").isNotNull())
    part = part.sample(min(1.0, labelled_rows / max(part.count(), 1)), seed=5)
    words = toxic_words(rows.join(part, F.col("id") == F.col("labelled")), most=insults)

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            fired = _fired(measure(*joined(batch.column("text")), words)[0])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(fired)], ["id", "pattern"])

    kind = rows.schema["id"].dataType.simpleString()
    fired = rows.mapInArrow(detect, f"id {kind}, pattern long")
    counted = (fired.join(known, F.col("id") == F.col("labelled"), "left").groupBy("pattern", "known")
               .agg(F.count("*").alias("times")).toPandas())
    bad, hit, false_alarm = estimate_detectors(counted["pattern"].to_numpy(np.int64), counted["known"].to_numpy(float),
                                               counted["times"].to_numpy(float))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            measures, distinct = measure(*joined(batch.column("text")), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_slots(measures, distinct), pa.list_(pa.int32())), pa.array(bad[_fired(measures)])],
                ["slots", "bad"])

    share = min(1.0, learning_rows / max(counted["times"].sum(), 1))
    sample = rows.sample(share, seed=11).select("text").mapInArrow(describe, "slots array<int>, bad double").toArrow()
    weights, offset = train_scorer([s.values.to_numpy() for s in sample["slots"]], sample["bad"].to_numpy())
    return QualityModel(words, bad, hit, false_alarm, weights, offset)


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text", reject_above: float = 0.5) -> DataFrame:
    """``docs`` with ``weak_label``, ``score`` and ``kept``; columns of these names are replaced.

    The first two are probabilities of being bad, by the detectors and by the
    scorer. A text whose ``score`` is above ``reject_above`` is not kept. A
    null text is judged as an empty one.
    """
    added = ("weak_label", "score", "kept")
    rest = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in sliced(batches, text):
            measures, distinct = measure(*joined(batch.column(text)), own.insults)
            total = np.array([own.weights[s].sum() for s in _slots(measures, distinct)]) + own.offset
            scores = 1 / (1 + np.exp(-np.clip(total, -50, 50)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(own.bad[_fired(measures)]),
                                              pa.array(scores), pa.array(scores <= reject_above)], [*rest, *added])

    schema = docs.select(*rest).schema
    for name, kind in zip(added, ("double", "double", "boolean")):
        schema = schema.add(name, kind)
    return docs.select(*rest).mapInArrow(score, schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, weak_label, score, kept) of every document; known labels guide the estimate."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, learn_quality(docs, read_table(spark, folder, "labels"))).drop("text")
