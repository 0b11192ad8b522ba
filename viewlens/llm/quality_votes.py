"""Quality rules that vote instead of having to pass one by one.

Where every rule must pass, each one's mistakes cost good texts. Here a rule
calls a text bad, calls it good, or abstains when its measure lies in between
or cannot be taken. Nobody has to say how far a rule can be trusted:
expectation-maximisation estimates from all other documents how often each rule is
right about bad and about good texts, given how it agrees with the others. The
result is a probability of being good for each combination of votes, and a
text is kept when that is at least one half.

Texts that fail the plain limits on length and repetition need no verdict, so
they take no part in the estimate. Texts are read once. Their measures, a few numbers per document, are saved and
serve the estimate, which needs only the counts of vote combinations, as well
as the verdicts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.texts import AS_WRITTEN, BASE, SPACE, joined, mixed, runs, shingle_hashes, sliced, word_hashes
from viewlens.session import work_root
from viewlens.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals",
            "n_sentence_ends"]
WINDOW = 3  # words of a run that counts as repeated
_NEWLINE = np.arange(256) == ord("\n")
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
_LETTER = _CAPITAL | np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyz")) | (np.arange(256) >= 0xC0)
_SENTENCE_END = np.isin(np.arange(256), list(b".?"))
_FOLLOWS = np.arange(256) & 0xC0 == 0x80  # bytes of a character after its first


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive offsets."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[offsets])


def _tagged(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hashes that differ between texts, so that one sort serves all of them."""
    return mixed(hashes + np.repeat(np.arange(1, len(first), dtype=np.uint64), np.diff(first)) * BASE)


def measure_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of :data:`MEASURES` for each text."""
    words, first = word_hashes(data, offsets, fold=AS_WRITTEN)
    _, starts, lines_first = runs(data, offsets, _NEWLINE)
    lines, _ = word_hashes(data, offsets, _NEWLINE, AS_WRITTEN)
    filled = np.add.reduceat(~SPACE[data], starts) > 0 if len(starts) else np.zeros(0, bool)
    distinct = np.zeros(len(lines), bool)
    filled_at = np.flatnonzero(filled)
    distinct[filled_at[np.unique(_tagged(lines, lines_first)[filled_at], return_index=True)[1]]] = True

    shingles, begin = shingle_hashes(words, first, WINDOW)
    _, place, times = np.unique(_tagged(shingles, begin), return_inverse=True, return_counts=True)
    twice = np.flatnonzero(times[place] > 1)
    text = np.searchsorted(begin, twice, side="right") - 1
    repeated = np.zeros(len(words), bool)
    for step in range(WINDOW):
        repeated[first[text] + twice - begin[text] + step] = True

    n_lines = _sums(filled, lines_first)
    return np.stack([
        np.diff(first), _sums(~SPACE[data] & ~_FOLLOWS[data], offsets), _sums(_SYMBOL[data], offsets),
        n_lines - _sums(distinct, lines_first), _sums(repeated, first), n_lines, _sums(_LETTER[data], offsets),
        _sums(_CAPITAL[data], offsets), _sums(_SENTENCE_END[data], offsets)], axis=1)


#: Each rule's vote is bad where the first condition holds, else good where the second does; otherwise it abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "letters": ("n_letters < 0.85 * word_chars", "n_letters > 0.93 * word_chars"),
    "word length": ("word_chars not between 3 * n_words and 12 * n_words",
                    "word_chars between 4 * n_words and 9 * n_words"),
    "repeated words": ("n_repeat_words > 0.3 * n_words", "n_repeat_words < 0.15 * n_words"),
    "repeated lines": ("n_lines > 6 and n_dup_lines > 0.3 * n_lines", "n_lines > 1 and n_dup_lines < 0.1 * n_lines"),
    "capitals": ("n_capitals > 0.2 * n_letters", "n_capitals < 0.08 * n_letters"),
    "sentences": ("n_sentence_ends < 0.01 * n_words", "n_sentence_ends between 0.03 * n_words and 0.3 * n_words"),
}


@dataclass(frozen=True)
class RuleAccuracy:
    """``bad[r]`` and ``good[r]``: how often rule ``r`` is right about bad and good texts when it votes."""

    share_bad: float
    bad: np.ndarray
    good: np.ndarray

    def evidence(self) -> tuple[np.ndarray, np.ndarray, float]:
        """What a rule's vote for bad and for good adds to the log-odds of being good, and the odds without votes."""
        return (np.log((1 - self.good) / self.bad), np.log(self.good / (1 - self.bad)),
                float(np.log(1 / self.share_bad - 1)))


def estimate_accuracy(votes: np.ndarray, times: np.ndarray, rounds: int = 200) -> RuleAccuracy:
    """Expectation-maximisation over counted combinations of votes (-1 bad, 0 abstained, 1 good).

    Starts from rules that miss many bad texts but seldom blame good ones, and
    keeps each rule better than chance.
    """
    found = RuleAccuracy(0.2, np.full(votes.shape[1], 0.4), np.full(votes.shape[1], 0.98))
    for _ in range(rounds if times.sum() else 0):
        for_bad, for_good, start = found.evidence()
        odds = start + (votes < 0) @ for_bad + (votes > 0) @ for_good
        good = times / (1 + np.exp(-np.clip(odds, -50, 50)))
        bad = times - good
        right_bad = (bad @ (votes < 0) + 1) / (bad @ (votes != 0) + 4)
        wrong_good = (good @ (votes < 0) + 0.1) / (good @ (votes != 0) + 4)
        found = RuleAccuracy(float(np.clip(bad.sum() / times.sum(), 0.001, 0.999)), right_bad,
                             1 - np.minimum(wrong_good, right_bad * 0.9))
    return found


def judge_quality(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES, key: str = "doc_id",
                  text: str = "text", least_words: int = 50) -> DataFrame:
    """(key, measures, base_failed, p_good, kept) for every row of ``docs``; other columns are ignored.

    A text of fewer than ``least_words`` words, or with over half of its words
    in repeated runs, fails whatever the votes are. All others are kept when
    the posterior ``p_good`` is at least one half. A null text is empty.
    ``rules`` maps names to conditions on :data:`MEASURES`.
    """
    work_root(docs.sparkSession)
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            found = measure_texts(*joined(batch.column("text")))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, found.T)], ["id", *MEASURES])

    measured = rows.mapInArrow(measure, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES)).checkpoint()
    votes = [F.when(F.expr(bad), -1).when(F.expr(good), 1).otherwise(0) for bad, good in rules.values()]
    failed = F.expr(f"n_words < {int(least_words)} or 100 * n_repeat_words > 50 * n_words")
    open_cases = measured.where(~failed)
    counted = open_cases.groupBy(*(v.alias(f"v{i}") for i, v in enumerate(votes))).agg(F.count("*").alias("times")).toPandas()
    found = estimate_accuracy(counted.iloc[:, :-1].to_numpy(np.int64), counted["times"].to_numpy(float))

    for_bad, for_good, start = found.evidence()
    odds = sum((F.when(vote < 0, float(b)).when(vote > 0, float(g)).otherwise(0.0)
                for vote, b, g in zip(votes, for_bad, for_good)), F.lit(start))
    return (measured.withColumns({"base_failed": failed, "p_good": 1 / (1 + F.exp(-odds))})
            .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= 0.5)).withColumnRenamed("id", key))


def document_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every document, with the measures behind it."""
    return judge_quality(read_table(spark, folder, "documents"))
