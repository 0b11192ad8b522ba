"""How document filters interact: what each one removes alone, in any order, and on average.

Running five filters in 120 orders over a corpus would read it 600 times.
What a filter removes depends only on the combination of conditions that each
document fails, so the corpus is read once and counted by combination. For a
set of filters (a coalition), the documents that it removes are those that
fail at least one of them. These 32 numbers give everything else:

* a step removes what the filters up to it remove, less what those before it do;
* the Hart-Mas-Colell potential of a coalition is what it removes plus the
  potentials of the coalitions with one filter less, divided by its size. A
  filter's Shapley value, its mean share over all orders, is the potential of
  all filters less the potential without that one.

Copies are found by grouping equal texts. All but one row of each group fail,
which two partial aggregations count without bringing a group together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial, lcm

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.sources.tables import read_table

COUNTS = ("rows", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """Conditions under which a text fails a filter, by the filter's letter; a null text is empty."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,  # too short
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),  # repeats its words
        "C": 100 * capitals > 5 * F.length(text),  # shouts
        "D": text.rlike(r"[#$%&*|]"),  # holds markup or symbols
    }


def potentials(removed: np.ndarray) -> np.ndarray:
    """Potentials in units of 1 / lcm(1..filters), so that they are whole; ``removed[s]`` is what coalition ``s`` removes."""
    filters = len(removed).bit_length() - 1
    found = lcm(*range(1, filters + 1)) * removed
    for coalition in range(1, len(removed)):
        members = [bit for bit in range(filters) if coalition >> bit & 1]
        found[coalition] = (found[coalition] + sum(found[coalition ^ 1 << bit] for bit in members)) // len(members)
    return found


def audit_orders(letters: str, counts: np.ndarray) -> list[tuple]:
    """One row per order of the filters and step, in the columns after ``part`` of :func:`filter_audit`.

    ``counts[c, k]`` is the number of rows that fail exactly the filters of combination ``c``, of all rows (``k`` = 0),
    those of good quality (1) and toxic ones (2).
    """
    every = np.arange(1 << len(letters))
    removed = (every[:, None] & every != 0).astype(np.int64) @ counts
    total, last = int(counts[:, 0].sum()), len(every) - 1
    potential = potentials(removed[:, 0].copy())
    unit = factorial(len(letters)) // lcm(*range(1, len(letters) + 1))
    shapley = {f: unit * int(potential[last] - potential[last ^ 1 << i]) for i, f in enumerate(letters)}
    rows = []
    for order in permutations(letters):
        before = 0
        for step, f in enumerate(order, 1):
            bit = 1 << letters.index(f)
            here, good, toxic = (removed[before | bit] - removed[before]).tolist()
            before |= bit
            rows.append(("".join(order), step, total - int(removed[before, 0]), here, int(removed[bit, 0]) - here,
                         int(removed[last, 0] - removed[last ^ bit, 0]), good, toxic, shapley[f]))
    return rows


def failure_counts(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], copies: str | None = "E",
                   key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """(part, failed, rows, good, toxic): documents by the exact set of filters they fail.

    Bit ``i`` of ``failed`` stands for the ``i``-th of ``failures``; the next
    bit for ``copies``, which all but the row of least ``key`` fail in a group of
    equal texts. A null text equals an empty one, a null ``part`` is the empty
    string. ``labels`` (key, quality, toxic) may lack documents; with several
    labels, one that says good (or toxic) is enough.
    """
    failed = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures.values())), F.lit(0))
    rows = docs.select(F.col(key).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                       failed.alias("failed"), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("same"))
    known = labels.groupBy(F.col(key).alias("labelled")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
        F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    rows = rows.join(known, F.col("id") == F.col("labelled"), "left").fillna(0, ["good", "toxic"])
    kind = ["part", "failed", "good", "toxic"]
    if copies:
        groups = rows.groupBy("same", *kind).agg(F.count("*").alias("rows"), F.min("id").alias("id"))
        # A null id comes after all others.
        first = groups.groupBy("same").agg(F.min(F.struct(F.col("id").isNull(), "id", *kind)).alias("first"))
        bit = 1 << len(failures)
        rows = groups.select("part", (F.col("failed") + bit).alias("failed"), "good", "toxic", "rows").union(
            first.select("first.part", F.col("first.failed") + bit, "first.good", "first.toxic", F.lit(-1))).union(
            first.select("first.part", "first.failed", "first.good", "first.toxic", F.lit(1)))
    else:
        rows = rows.withColumn("rows", F.lit(1))
    return rows.groupBy("part", "failed").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.col("good")).alias("good"),
        F.sum(F.col("rows") * F.col("toxic")).alias("toxic"))


def filter_audit(docs: DataFrame, labels: DataFrame, failures: dict[str, Column] | None = None,
                 copies: str | None = "E", key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """One row per part, order of the filters and step, zeros included.

    ``failures`` maps each filter's letter to its condition, by default
    :func:`text_failures`; ``copies`` names the filter for repeated texts.
    ``kept`` and ``removed`` count documents after and at the step,
    ``redundant`` those that fail its filter but were removed before,
    ``unique_fails`` those that fail no other filter, ``good_lost`` and
    ``toxic_lost`` the removed ones with such a label. ``shapley`` is what the
    filter removes, summed over all orders. Missing and repeated values are
    treated as :func:`failure_counts` says; without documents there are no rows.
    """
    failures = failures or text_failures(F.col(text))
    letters = "".join(failures) + (copies or "")
    counted = failure_counts(docs, labels, failures, copies, key, text, part)
    parts = counted.groupBy("part").agg(F.collect_list(F.struct("failed", *COUNTS)).alias("counts"))
    names = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
             "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in names[3:])

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                counts = np.zeros((1 << len(letters), len(COUNTS)), np.int64)
                for found in row["counts"]:
                    counts[found["failed"]] = [found[name] for name in COUNTS]
                columns = [list(column) for column in zip(*audit_orders(letters, counts))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["part"]] * len(columns[0]), pa.string()), pa.array(columns[0]),
                     pa.array(columns[1], pa.int32()), *(pa.array(c, pa.int64()) for c in columns[2:])], names)

    return parts.mapInArrow(expand, schema)


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit of the five text filters over all documents, by source."""
    return filter_audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
