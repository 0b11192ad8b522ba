"""Passages that occur more than once in the corpus, byte for byte.

Every window of ``length`` bytes that also starts elsewhere is found, whatever
documents it lies in. Sorting all suffixes of a large corpus is out of reach,
so suffixes are grouped first by content that equal windows must share: the
least 17-byte run of a window (its anchor) has the same place in every copy.
The windows around an anchor fall into blocks, and all windows of a block
share a core. Cores that occur once are dropped.

For the others, what surrounds the core is sorted like a suffix array, and a
stack scan over the common prefixes gives the tree of intervals: groups of
occurrences that agree so far to the right. Within an interval, occurrences
are sorted by what precedes them. That shows how far each one agrees with
another one to the left, so all occurrences of every maximal repeat come out,
not just neighbours. Copies with the same surroundings are counted, not
compared, and a group that is too large for one task is split by a longer core.

A passage that a large part of the corpus shares must not end up in one task.
At most :data:`FREQUENT` cores can each hold more than that fraction of the
rows. These few are listed, so that their rows are spread over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewlens.llm.texts import BASE, BYTE_CODES, joined, mixed, powers, sliced
from viewlens.session import work_root
from viewlens.sources.tables import read_table

GROUP_ROWS = 4096
FREQUENT = 1000
SALTS = 64
SLICE_BYTES = 1 << 19
_POSITION = np.uint64((1 << 28) - 1)


def block_size(length: int) -> int:
    """Windows per block: the largest power of two up to a third of ``length``."""
    if length < 50:
        raise ValueError("passages need at least 50 bytes")
    return 1 << (length // 3).bit_length() - 1


def find_cores(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """One entry per block of windows: its text, core hash, hash of all its bytes, and positions."""
    block = block_size(length)
    reach = (length - 8) // block * block  # anchors start within so many bytes
    width = length - reach + 1
    size = len(data)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.flatnonzero(ends - np.arange(size) >= length)
    if not len(starts):
        return {name: np.zeros(0, np.int64) for name in ("row", "core", "whole", "at", "low", "high")}
    back = powers(size + 1, np.uint64(pow(int(BASE), -1, 2**64)))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[data] * powers(size), dtype=np.uint64)])

    def hashed(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((sums[end] - sums[begin]) * back[begin])

    runs = mixed((sums[width:] - sums[:-width]) * back[:size - width + 1])
    ranked = np.full(-(-len(runs) // reach) * reach, 2**64 - 1, np.uint64)
    ranked[:len(runs)] = runs & ~_POSITION | np.arange(len(runs), dtype=np.uint64)
    ranked = ranked.reshape(-1, reach)
    before = np.minimum.accumulate(ranked, axis=1).ravel()
    after = np.minimum.accumulate(ranked[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(after[starts], before[starts + reach - 1]) & _POSITION).astype(np.int64)
    part = (anchor - starts) // block
    change = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(part) != 0))
    first, last = np.append(0, change + 1), np.append(change, len(starts) - 1)
    at = anchor[first] - part[first] * block
    low, high = starts[first], starts[last]
    place = mixed((at - low).astype(np.uint64) * BASE + (at - high).astype(np.uint64))
    row = np.searchsorted(offsets, low, side="right") - 1
    return {"row": row, "core": hashed(at, at - block + 1 + length).view(np.int64),
            "whole": (hashed(low, high + length) ^ place).view(np.int64),
            "at": at - offsets[row], "low": low - offsets[row], "high": high - offsets[row]}


def _agree(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def maximal_repeats(left: list[bytes], right: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """(occurrence, bytes to the left, bytes to the right) that it shares with another one.

    ``left`` is reversed, so that it starts at the shared core. A stack scan over the common prefixes of the sorted
    right sides closes an interval where the agreement drops.
    """
    order = sorted(range(len(right)), key=right.__getitem__)
    common = [_agree(right[a], right[b]) for a, b in zip(order, order[1:])] + [-1]
    stack: list[tuple[int, int]] = []  # (agreement, first place) of the open intervals
    for place, depth in enumerate(common):
        start = place
        while stack and stack[-1][0] > depth:
            reach, start = stack.pop()
            inside = sorted(order[start:place + 1], key=left.__getitem__)
            shared = [0] + [_agree(left[a], left[b]) for a, b in zip(inside, inside[1:])] + [0]
            for i, occurrence in enumerate(inside):
                yield occurrence, max(shared[i], shared[i + 1]), reach
        if depth >= 0 and (not stack or stack[-1][0] < depth):
            stack.append((depth, start))


def _frequent(counted: DataFrame, column: str, times: str) -> list[int]:
    """The values of ``column`` that hold over 1 / :data:`FREQUENT` of the ``times``, so fewer than that many."""
    total = counted.agg(F.sum(times)).first()[0] or 0
    return [row[0] for row in counted.where(F.col(times) > max(total / FREQUENT, GROUP_ROWS)).select(column).collect()]


def _split_large(groups: DataFrame, block: int) -> DataFrame:
    """Split groups of more than :data:`GROUP_ROWS` by half blocks with longer cores, again and again."""
    done = None
    while True:
        sizes = groups.groupBy("core").agg(F.count("*").alias("rows"))
        groups = groups.join(sizes.where("rows > 1"), "core").checkpoint()
        small = groups.where((F.col("rows") <= GROUP_ROWS) | (F.col("block") == 1)).drop("rows")
        done = small if done is None else done.union(small)
        large = groups.where((F.col("rows") > GROUP_ROWS) & (F.col("block") > 1)).drop("rows")
        if block == 1 or large.isEmpty():
            return done
        block //= 2
        half = F.lit(block)
        # Windows that start closer to the core share more on its right, the others more on its left.
        near = large.where(F.octet_length("right") >= half).select(
            "id", "own", F.xxhash64("core", F.lit(0), F.substring("right", 1, block)).alias("core"), "at", "shift",
            "left", F.expr(f"substring(right, {block + 1})").alias("right"), half.alias("block"))
        far = large.where(F.octet_length("left") >= half).select(
            "id", "own", F.xxhash64("core", F.lit(1), F.substring("left", -block, block)).alias("core"), "at",
            (F.col("shift") + half).alias("shift"),
            F.substring("left", F.lit(1), F.octet_length("left") - half).alias("left"), "right", half.alias("block"))
        groups = near.union(far)


def repeated_spans(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, own, spans): for texts with repeats, the byte ranges covered by windows that start elsewhere too.

    Ranges may overlap. Texts are compared as UTF-8 bytes. ``own`` is Spark's
    ``hash`` of the text and tells rows apart that share a key, or have none.
    """
    work_root(docs.sparkSession)
    block = block_size(length)
    rows = docs.select(F.col(key).alias("id"), F.hash(text).alias("own"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    names = ["core", "whole", "at", "low", "high"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, "text", SLICE_BYTES):
            found = find_cores(*joined(batch.column("text")), length)
            if len(found["row"]):
                row = pa.array(found["row"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("own").take(row), pa.array(found["core"]),
                     pa.array(found["whole"]), *(pa.array(found[n].astype(np.int32)) for n in names[2:])],
                    ["id", "own", *names])

    cores = rows.mapInArrow(scan, f"id {kind}, own int, core long, whole long, at int, low int, high int")
    several = cores.groupBy("core").agg(F.count("*").alias("rows")).where("rows > 1").checkpoint()
    common = F.col("core").isin(_frequent(several, "core", "rows"))
    every = F.sequence(F.lit(0), F.when(common, SALTS - 1).otherwise(0))
    shared = (cores.withColumn("salt", F.when(common, F.pmod(F.hash("id", "own", "at"), F.lit(SALTS))).otherwise(0))
              .join(several.select("core", F.explode(every).alias("salt")), ["core", "salt"], "left_semi")
              .drop("salt").checkpoint())

    # Equal surroundings: every window of the block is repeated.
    kinds = shared.groupBy("core", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "own", "at")).alias("one"))
    twice = kinds.where("copies > 1").select("core", "whole", "copies").checkpoint()
    common = F.col("whole").isin(_frequent(twice, "whole", "copies"))
    copied = (shared.where(common).union(shared.where(~common).join(twice, ["core", "whole"], "left_semi").select(shared.columns))
              .select("id", "own", F.struct(F.col("low").alias("start"), (F.col("high") + length).alias("end")).alias("span")))

    # Different surroundings of the same core: compare one occurrence of each.
    varied = shared.groupBy("core").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a != b").select("core")
    points = (kinds.join(varied, "core").select("one.id", "one.own", F.struct("core", "one.at").alias("point"))
              .groupBy("id", "own").agg(F.collect_list("point").alias("points")))
    data = F.col("text").cast("binary")

    def around(point):
        start, end = point["at"], point["at"] - (block - 1) + length
        begin = F.greatest(start - (block - 1), F.lit(0))
        return F.struct(point["core"].alias("core"), point["at"].alias("at"), F.lit(0).alias("shift"),
                        F.substring(data, begin + 1, start - begin).alias("left"),
                        F.substring(data, end + 1, F.lit(block - 1)).alias("right"), F.lit(block).alias("block"))

    groups = (_joined(rows, points, "inner").select("id", "own", F.explode(F.transform("points", around)).alias("p"))
              .select("id", "own", "p.*"))

    names = ["id", "own", "start", "end"]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*(c.to_pylist() for c in batch.columns)))
        found = []
        for _, group in groupby(lines, key=lambda line: (line[2], line[7])):
            group = list(group)
            own = group[0][7]
            if own == 1:
                found += [(*line[:2], line[3] - line[4], line[3] - line[4] + length) for line in group]
            else:
                for i, before, after in maximal_repeats([line[5][::-1] for line in group], [line[6] for line in group]):
                    least = max(own - 1 - after, 0)
                    if before >= least:
                        at = group[i][3] - group[i][4]
                        found.append((*group[i][:2], at - min(before, own - 1), at - least + length))
            if len(found) > 10_000:
                yield as_batch(found)
                found = []
        if found:
            yield as_batch(found)

    key_type = rows.limit(0).toArrow().schema.field("id").type

    def as_batch(found: list[tuple]) -> pa.RecordBatch:
        ids, own, start, end = zip(*found)
        return pa.RecordBatch.from_arrays([pa.array(ids, key_type), pa.array(own, pa.int32()), pa.array(start), pa.array(end)], names)

    columns = ["id", "own", "core", "at", "shift", "left", "right", "block"]
    compared = (_split_large(groups, block).select(*columns).repartition("core").sortWithinPartitions("core", "block")
                .mapInArrow(compare, f"id {kind}, own int, start long, end long")
                .select("id", "own", F.struct(F.col("start").cast("int"), F.col("end").cast("int")).alias("span")))
    return copied.union(compared).groupBy("id", "own").agg(F.collect_set("span").alias("spans"))


def _joined(rows: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``rows`` (id, own, ...) with the other columns of ``found``; null ids match each other."""
    found = found.withColumnsRenamed({"id": "_id", "own": "_own"})
    return rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("own") == F.col("_own")), how).drop("_id", "_own")


def cut_spans(text: bytes, spans: list[dict]) -> tuple[bytes, int]:
    """(what is left of ``text``, number of separate ranges cut out)."""
    kept, cuts, end = [], 0, -1
    for span in sorted(spans, key=lambda s: s["start"]):
        if span["start"] > end:
            cuts += 1
            kept.append(text[max(end, 0):span["start"]])
        end = max(end, span["end"])
    kept.append(text[max(end, 0):])
    return b"".join(kept), cuts


def without_repeats(docs: DataFrame, length: int = 400, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (binary), the text's bytes outside repeats, ``kept_text`` and ``n_spans`` cut ranges.

    All occurrences of a repeat go, the first one too. ``kept_text`` leaves out
    what remains of a character that was cut in two. A null text is empty, and
    null in ``kept_text``. Columns of these names are replaced.
    """
    added = ["kept", "kept_text", "n_spans"]
    rest = [c for c in docs.columns if c not in added]
    own = [f"c{i}" for i in range(len(rest))]  # so that no name can clash
    rows = docs.select(*(F.col(c).alias(o) for c, o in zip(rest, own)), F.col(key).alias("id"), F.hash(text).alias("own"))
    rows = _joined(rows, repeated_spans(docs, length, key, text), "left").select(*own, "spans")
    whole = own[rest.index(text)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, whole):
            texts = batch.column(whole).to_pylist()
            done = [cut_spans((t or "").encode(), s or []) for t, s in zip(texts, batch.column("spans").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([k for k, _ in done], pa.binary()),
                 pa.array([k.decode("utf-8", "ignore") if n else t for t, (k, n) in zip(texts, done)], pa.string()),
                 pa.array([n for _, n in done], pa.int64())], [*own, *added])

    schema = rows.select(*own).schema.add("kept", "binary").add("kept_text", "string").add("n_spans", "long")
    return rows.mapInArrow(cut, schema).toDF(*rest, *added)


def document_repeats(spark: SparkSession, folder: str, length: int = 400) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, text) after cutting repeats of ``length`` bytes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return without_repeats(docs, length).select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"), F.col("kept_text").alias("text"))
