"""Near-duplicate documents by MinHash with tensored banding.

Two documents are linked when the Jaccard similarity of their word shingles
reaches a threshold. Candidates must agree on a table key. Instead of
computing fresh hashes for each of ``SIDE ** 2`` tables, two small collections
of ``SIDE`` half keys are computed, and every pair of a left and a right half
is a key: ``2 * SIDE * WIDTH`` minhashes serve ``SIDE ** 2`` tables. A document
that shares no left half or no right half with another one needs no keys.

Links are confirmed on the full shingle sets. Exact copies are merged first.
Then each document of a table bucket is compared with the bucket's least one,
which joins a large group of copies without pairing its members. Documents
that stay apart although they resemble a common other one form a family. It is
cut into blocks of bounded size, and a matrix product counts what the sets of
two blocks have in common, so that only links come out. What remains are pairs
that share a bucket and nothing else.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.components import components
from viewlens.llm.texts import joined, mixed, powers, shingle_hashes, sliced, word_hashes
from viewlens.session import work_root
from viewlens.sources.tables import read_table

# At a similarity of 0.8 a link is missed with a probability of 0.0004, at 0.9 of 0.0000003.
SIDE, WIDTH = 12, 3
_HASHES = 2 * SIDE * WIDTH
_SEEDS = mixed(powers(_HASHES + 1)[1:])
SKETCH = 64  # minhashes of which two bits are kept to discard dissimilar pairs early
# A block holds shingles up to this number, each document counting for at least DOCUMENT_WEIGHT.
BLOCK_WEIGHT, DOCUMENT_WEIGHT = 1 << 21, 1 << 12
COLUMNS = 4096  # shingles in one matrix product


def _shingles(batch: pa.RecordBatch, words: int) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(*word_hashes(*joined(batch.column("text"))), words)


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """(id, size, digest, halves, low, high) of ``docs`` (id, text).

    ``size`` counts distinct shingles and ``digest`` is equal for equal sets.
    Without words ``digest`` is null and ``size`` 0.
    """
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            shingles, first = _shingles(batch, words)
            some = np.flatnonzero(np.diff(first))
            least = np.zeros((batch.num_rows, _HASHES), np.uint64)
            for i, seed in enumerate(_SEEDS if len(some) else []):
                least[some, i] = np.minimum.reduceat((shingles ^ seed) * (seed | np.uint64(1)), first[some])
            least = mixed(least)
            factors = powers(WIDTH + 1)[1:]
            halves = (least.reshape(batch.num_rows, 2 * SIDE, WIDTH) * factors).sum(axis=2, dtype=np.uint64)
            places = np.uint64(1) << np.arange(SKETCH, dtype=np.uint64)
            low, high = ((((least[:, :SKETCH] >> np.uint64(bit)) & np.uint64(1)) * places).sum(axis=1, dtype=np.uint64)
                         for bit in (0, 1))
            sets = [np.unique(shingles[a:b]) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array(list(mixed(halves).view(np.int64)), pa.list_(pa.int64())),
                pa.array(low.view(np.int64)), pa.array(high.view(np.int64))],
                ["id", "size", "digest", "halves", "low", "high"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(
        sign, f"id {kind}, size long, digest binary, halves array<long>, low long, high long")


def shingle_sets(docs: DataFrame, words: int) -> DataFrame:
    """(id, shingles): the distinct shingle hashes of ``docs`` (id, text)."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text"):
            shingles, first = _shingles(batch, words)
            sets = [np.unique(shingles[a:b]).view(np.int64) for a, b in zip(first, first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sets, pa.list_(pa.int64()))],
                                             ["id", "shingles"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(collect, f"id {kind}, shingles array<long>")


def table_keys(texts: DataFrame) -> DataFrame:
    """(id, key): the table keys of texts (id, halves) of which both halves occur elsewhere."""
    halves = texts.select("id", F.posexplode("halves").alias("slot", "half"))
    shared = (halves.groupBy("slot", "half").agg(F.min("id").alias("least"), F.max("id").alias("most"))
              .where(F.col("least") != F.col("most")).select("slot", "half"))
    own = (halves.join(shared, ["slot", "half"], "left_semi")
           .groupBy("id").agg(F.collect_list(F.struct("slot", "half")).alias("found")))
    left = F.filter("found", lambda h: h["slot"] < SIDE)
    right = F.filter("found", lambda h: h["slot"] >= SIDE)
    keys = F.flatten(F.transform(left, lambda a: F.transform(right, lambda b: F.xxhash64(a, b))))
    return own.select("id", F.explode(keys).alias("key"))


def _alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches allow the similarity; wrong for less than one link in 100,000."""
    differ = F.bit_count(F.col(f"{a}.low").bitwiseXOR(F.col(f"{b}.low")).bitwiseOR(
        F.col(f"{a}.high").bitwiseXOR(F.col(f"{b}.high"))))
    share = 0.75 * (1 - percent / 100)
    most = SKETCH * share + 5 * (SKETCH * share * (1 - share)) ** 0.5
    sizes = F.least(f"{a}.size", f"{b}.size") * 100 >= F.greatest(f"{a}.size", f"{b}.size") * percent
    return sizes & (differ <= most)


def _linked(x: str, y: str, percent: int) -> Column:
    """Whether two full shingle sets reach the similarity."""
    return F.size(F.array_intersect(x, y)) * (100 + percent) >= (F.size(x) + F.size(y)) * percent


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that are links."""
    return (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
            .where(_linked("x", "y", percent)).select("a", "b"))


def _common(one: pa.ListArray, two: pa.ListArray) -> np.ndarray:
    """How many shingles each set of ``one`` has in common with each of ``two``."""
    shared = np.intersect1d(one.flatten().to_numpy(), two.flatten().to_numpy())
    sides = []
    for sets in one, two:
        values, rows = sets.flatten().to_numpy(), np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
        kept = np.isin(values, shared)
        columns = np.searchsorted(shared, values[kept])
        order = np.argsort(columns)
        sides.append((rows[kept][order], columns[order], len(sets)))
    total = np.zeros((len(one), len(two)), np.float32)
    for start in range(0, len(shared), COLUMNS):
        parts = []
        for rows, columns, count in sides:
            a, b = np.searchsorted(columns, [start, start + COLUMNS])
            part = np.zeros((count, COLUMNS), np.float32)
            part[rows[a:b], columns[a:b] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total.astype(np.int64)


def _spanning(linked: np.ndarray) -> list[tuple[int, int]]:
    """Cells of a link matrix that connect all rows and columns which its cells connect."""
    pairs, rows, columns = [], linked.any(axis=1), linked.any(axis=0)
    for start in np.flatnonzero(rows):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            for column in np.flatnonzero(linked[row] & columns):
                columns[column] = False
                more = np.flatnonzero(linked[:, column] & rows)
                rows[more] = False
                waiting.extend(more)
                pairs += [(row, column), *((r, column) for r in more)]
    return pairs


def _family_links(relatives: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the groups of each family of ``relatives`` (family, group, a, size, shingles).

    Documents outside a family's main group meet all of the family, block by
    block. Of the links between two blocks enough come out to connect what
    all of them connect.
    """
    weights = (relatives.groupBy("family", "group").agg(F.sum(F.col("size") + DOCUMENT_WEIGHT).alias("weight"))
               .groupBy("family").agg(F.max(F.struct("weight", "group")).alias("main"), F.sum("weight").alias("weight"))
               .where(F.col("weight") > F.col("main.weight")))
    blocks = weights.select("family", F.col("main.group").alias("main"),
                            F.ceil(F.col("weight") / BLOCK_WEIGHT).cast("int").alias("columns"),
                            F.ceil((F.col("weight") - F.col("main.weight")) / BLOCK_WEIGHT).cast("int").alias("rows"))

    def places(count: str, own: str, left: bool) -> Column:
        mine = F.pmod(F.xxhash64("a"), own).cast("int")
        return F.transform(F.sequence(F.lit(0), F.col(count) - 1), lambda other: F.struct(
            (mine if left else other).alias("row"), (other if left else mine).alias("column"), F.lit(left).alias("left")))

    outside = F.when(F.col("group") != F.col("main"), places("columns", "rows", True)).otherwise(F.array())
    placed = (relatives.join(blocks, "family")
              .select("family", "group", "a", "shingles", F.explode(F.concat(outside, places("rows", "columns", False)))
                      .alias("at")).select("family", "group", "a", "shingles", "at.*"))

    def compare(block: pa.Table) -> pa.Table:
        groups = block["group"].combine_chunks().dictionary_encode().indices.to_numpy()
        left = block["left"].to_numpy()
        one, two = np.flatnonzero(left), np.flatnonzero(~left)
        sets = block["shingles"].combine_chunks()
        sizes = sets.value_lengths().to_numpy().astype(np.int64)
        linked = (_common(sets.take(pa.array(one)), sets.take(pa.array(two))) * (100 + percent)
                  >= (sizes[one][:, None] + sizes[two]) * percent) & (groups[one][:, None] != groups[two])
        pairs = np.array(_spanning(linked), np.int64).reshape(-1, 2)
        return pa.table({"a": block["a"].take(pa.array(one[pairs[:, 0]])), "b": block["a"].take(pa.array(two[pairs[:, 1]]))})

    kind = relatives.schema["a"].dataType.simpleString()
    return placed.groupBy("family", "row", "column").applyInArrow(compare, f"a {kind}, b {kind}")


def _several(rows: DataFrame, key: str) -> DataFrame:
    """Rows of the ``key`` values that hold more than one ``group``."""
    ends = rows.groupBy(key).agg(F.min("group").alias("least"), F.max("group").alias("most"))
    return rows.join(ends.where(F.col("least") != F.col("most")).select(key), key, "left_semi")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    words: int = 5, percent: int = 80) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the least key that links of at least ``percent``
    similarity lead to, and ``kept`` marks the row with that key. A text of
    fewer than ``words`` words is one shingle; one without words, or null, is
    linked with nothing. Rows that share a key count as one document. Other
    columns are ignored.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    signed = signatures(docs, words).checkpoint()
    rest = F.struct("id", "size", "low", "high", "halves")
    texts = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min_by(rest, "id").alias("t"))
    texts = texts.select("digest", "t.*").checkpoint()
    found = table_keys(texts)
    centres = found.groupBy("key").agg(F.min("id").alias("centre"), F.max("id").alias("most")).where(
        F.col("centre") != F.col("most")).select("key", "centre")
    shared = found.join(centres, "key").checkpoint()
    one = texts.select(F.col("id").alias("a"), F.struct("size", "low", "high").alias("one"))
    two = one.select(F.col("a").alias("b"), F.col("one").alias("two"))
    near = (shared.where(F.col("id") != F.col("centre")).select(F.col("id").alias("a"), F.col("centre").alias("b"))
            .distinct().join(one, "a").join(two, "b").where(_alike("one", "two", percent)).select("a", "b").checkpoint())
    members = shared.select("id").distinct()
    sets = shingle_sets(docs.join(members, "id", "left_semi"), words).dropDuplicates(["id"]).checkpoint()
    links = _confirmed(near, sets, percent).checkpoint()
    groups = components(links)

    # Where a document stands: its group by links, and its family, the least document that
    # it resembles directly or through one of its centres.
    centre = near.groupBy("a").agg(F.min("b").alias("least"))
    family = (near.join(centre.select(F.col("a").alias("b"), "least"), "b", "left")
              .groupBy(F.col("a").alias("node")).agg(F.min(F.least("b", "least")).alias("family")))
    places = (members.join(groups, F.col("id") == F.col("node"), "left").drop("node")
              .join(family, F.col("id") == F.col("node"), "left")
              .select(F.col("id").alias("a"), F.coalesce("component", "id").alias("group"),
                      F.coalesce("family", "id").alias("family")).join(one, "a").checkpoint())

    relatives = (_several(places.select("family", "group", "a", "one.size"), "family")
                 .join(sets.select(F.col("id").alias("a"), "shingles"), "a"))
    inside = _family_links(relatives, percent)

    apart = _several(shared.select("key", F.col("id").alias("a")).join(
        places.select("a", "group", "family"), "a"), "key").join(one, "a")
    others = apart.select("key", F.col("a").alias("b"), F.col("family").alias("other"), F.col("one").alias("two"))
    across = (apart.join(others, "key").where((F.col("family") < F.col("other")) & _alike("one", "two", percent))
              .select("a", "b").distinct())
    more = inside.union(_confirmed(across, sets, percent)).checkpoint()
    if not more.isEmpty():
        groups = components(groups.toDF("a", "b").union(more))

    named = (texts.select("digest", "id").join(groups, F.col("id") == F.col("node"), "left")
             .select("digest", F.coalesce("component", "id").alias("component_id")))
    return (signed.select("id", "size", "digest").join(named, "digest", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))))


def document_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), words=4)
