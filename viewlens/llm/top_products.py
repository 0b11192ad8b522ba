"""Exact search for the vectors with the largest inner products.

Candidates are grouped into buckets of similar length (Euclidean norm). A
query comes with a score it is sure to reach, its k-th best over the longest
vectors. Divided by the lengths of the query and of a bucket's longest vector,
that score is the cosine a candidate of the bucket needs. Above 1 the query
skips the bucket. A high cosine confines each coordinate of a unit vector to
a narrow interval, so the query's heaviest coordinates select the candidates;
for a low one only the candidates' lengths do. What remains is multiplied out.

Buckets are cut into parts, and the queries that can reach a bucket into
blocks, of a bounded number of rows. Each part meets each block in a group of
its own; a bucket that no query can reach is not sent anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewlens.session import work_root
from viewlens.sources.tables import read_table

BUCKET_ROWS = 8192
QUERY_ROWS = 8192
SLICE_ROWS = 1024  # queries multiplied with a bucket at a time
SEED_ROWS = 1024
LENGTH_STEP = 1.1
COORDINATE_COSINE = 0.8
FOCUS = 3
SLACK = 1e-9
_LONG = 2**63 - 1
RESULT = "query_id long, vec_id long, score long"


def _matrix(column: pa.Array, width: int = 0) -> np.ndarray:
    """Integer vectors as rows; shorter ones are filled with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), max(width, int(lengths.max(initial=0)))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = column.flatten().to_numpy()
    return out


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products; exact, and cut off at the limits of a 64-bit integer."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    top = float(np.abs(left.astype(float)).max(initial=0)) * float(np.abs(right.astype(float)).max(initial=0))
    if top * max(width, 1) < 2**53:
        return left.astype(float) @ right.astype(float).T
    exact = left.astype(object) @ right.astype(object).T
    return np.clip(exact, -_LONG, _LONG)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id."""
    if len(scores) > 8 * k and scores.dtype == float:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[near], -scores[near]))][:k]


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray,
                  bucket: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, int]]:
    """(query id, id, score): up to k best of a bucket per query, those below its floor left out."""
    width = max(queries.shape[1], bucket.shape[1])
    queries = np.pad(queries, ((0, 0), (0, width - queries.shape[1])))
    bucket = np.pad(bucket, ((0, 0), (0, width - bucket.shape[1])))
    lengths = np.sqrt((bucket.astype(float) ** 2).sum(axis=1))
    order = np.argsort(-lengths, kind="stable")
    bucket, ids, lengths = bucket[order], ids[order], lengths[order]
    norms = np.sqrt((queries.astype(float) ** 2).sum(axis=1))
    with np.errstate(divide="ignore", invalid="ignore"):
        cosines = np.where(norms * lengths[0] > 0, floors / (norms * lengths[0]), np.where(floors > 0, 2.0, -1.0))
        needed = np.where(norms > 0, floors / norms, np.where(floors > 0, np.inf, -np.inf))
    found = []

    def keep(query: int, rows: np.ndarray, scores: np.ndarray) -> None:
        fit = (ids[rows] != query_ids[query]) & (scores >= floors[query])
        rows, scores = rows[fit], scores[fit]
        found.extend((int(query_ids[query]), int(ids[rows[i]]), int(scores[i])) for i in _best(scores, ids[rows], k))

    by_length = np.flatnonzero(cosines <= COORDINATE_COSINE)
    if len(by_length):
        reach = np.searchsorted(-lengths, -needed[by_length] * (1 - SLACK) + SLACK, side="right")
        reach = np.where(needed[by_length] <= 0, len(ids), reach)
        scores = _products(queries[by_length], bucket[:reach.max()])
        for i, query in enumerate(by_length):
            keep(query, np.arange(reach[i]), scores[i, :reach[i]])
    by_coordinate = np.flatnonzero((cosines > COORDINATE_COSINE) & (cosines <= 1 + SLACK))
    if len(by_coordinate):
        unit = bucket / np.maximum(lengths, 1e-300)[:, None]
        sorted_by: dict[int, np.ndarray] = {}
        for query in by_coordinate:
            own = queries[query] / norms[query]
            spread = np.arccos(np.clip(cosines[query], -1, 1))
            focus = np.argsort(-np.abs(own))[:FOCUS]
            angles = np.arccos(np.clip(own[focus], -1, 1))
            low = np.cos(np.minimum(angles + spread, np.pi)) - 1e-7
            high = np.cos(np.maximum(angles - spread, 0)) + 1e-7
            first = int(focus[0])
            if first not in sorted_by:
                sorted_by[first] = np.argsort(unit[:, first])
            line = sorted_by[first]
            start, end = np.searchsorted(unit[line, first], [low[0], high[0]])
            rows = np.sort(line[start:end])
            near = unit[rows][:, focus]
            rows = rows[((near >= low) & (near <= high)).all(axis=1)]
            if len(rows):
                keep(query, rows, _products(queries[[query]], bucket[rows])[0])
    return found


def _with_floors(asked: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """``asked`` with ``floor``, the k-th best score over the longest vectors of ``rows``."""
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(SEED_ROWS).toArrow()
    seeds = rows.sparkSession.sparkContext.broadcast((_matrix(longest["vector"]), longest["vec_id"].to_numpy()))

    def floors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seed, seed_ids = seeds.value
        for batch in batches:
            ids = batch.column("vec_id").to_numpy()
            reached = np.full(len(ids), -np.inf)
            for start in range(0, len(ids), SLICE_ROWS):
                part = slice(start, start + SLICE_ROWS)
                scores = _products(_matrix(batch.column("vector")[part]), seed).astype(float)
                scores[ids[part, None] == seed_ids] = -np.inf
                if scores.shape[1] >= k:
                    reached[part] = np.partition(scores, -k, axis=1)[:, -k]
            # Rounding of very large scores must not raise the floor.
            reached -= np.where(np.abs(reached) < 2**53, 0, np.abs(reached) * SLACK)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reached)], [*batch.schema.names, "floor"])

    return asked.mapInArrow(floors, asked.select("*").schema.add("floor", "double"))


def _placed(rows: DataFrame, asked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Queries and candidates with the (step, part, block) of each group in which they meet."""
    # One row for each step of length, whatever the number of vectors.
    steps = rows.groupBy("step").agg(F.ceil(F.count("*") / F.lit(BUCKET_ROWS)).alias("parts"),
                                     F.max("length").alias("longest")).collect()
    # Both sides need keys of one type, or equal ones land in different tasks.
    plan = F.array(*(F.struct(F.lit(row["step"]).cast("long").alias("step"), F.lit(row["parts"]).cast("long").alias("parts"),
                              F.lit(row["longest"]).alias("longest")) for row in steps))
    within = F.filter(plan, lambda b: F.col("length") * b["longest"] * (1 + SLACK) + SLACK >= F.col("floor"))
    wanted = asked.withColumn("bucket", F.explode(within)).select("vec_id", "vector", "floor", "bucket.*")
    blocks = F.broadcast(wanted.groupBy("step", "parts").agg(F.ceil(F.count("*") / F.lit(QUERY_ROWS)).alias("blocks"))
                         .checkpoint())
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    sent = (wanted.join(blocks, ["step", "parts"])
            .select("vec_id", "vector", "floor", "step", own("blocks").alias("block"), every("parts").alias("part")))
    held = (rows.join(blocks, "step")
            .select("vec_id", "vector", "step", own("parts").alias("part"), every("blocks").alias("block")))
    return sent, held


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest integer inner products per query.

    Both inputs have ``vec_id`` (long, no value twice) and ``vector``
    (array<long>). A query's own id is no candidate; ties go to the smaller
    id. Rows without id or vector take no part. Vectors of different lengths
    are compared as if the shorter one ended in zeros.
    """
    work_root(vectors.sparkSession)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double")))
    step = F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(LENGTH_STEP)))).otherwise(-1)
    whole = F.col("vec_id").isNotNull() & F.col("vector").isNotNull()
    rows = vectors.where(whole).select("vec_id", "vector", length.alias("length")).withColumn("step", step.cast("long"))
    asked = queries.where(whole).select("vec_id", "vector", length.alias("length"))
    if rows.isEmpty():
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    sent, held = _placed(rows, _with_floors(asked, rows, k).checkpoint())

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = []
        if asked.num_rows and held.num_rows:
            bucket, ids = _matrix(held["vector"]), held["vec_id"].to_numpy()
            for start in range(0, asked.num_rows, SLICE_ROWS):
                part = asked.slice(start, SLICE_ROWS)
                found += search_bucket(_matrix(part["vector"]), part["vec_id"].to_numpy(), part["floor"].to_numpy(),
                                       bucket, ids, k)
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])

    keys = ("step", "part", "block")
    found = sent.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(search, RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, folder: str, k: int = 5, every: int = 50) -> DataFrame:
    """The k best partners of every ``every``-th embedding among all others.

    Components are turned into ``floor(256 * x)``. Vectors that are null or
    hold a null or non-finite component take no part.
    """
    rows = read_table(spark, folder, "embeddings").select("vec_id", "embedding").where(
        ~F.exists("embedding", lambda x: F.coalesce(F.isnan(x) | (F.abs(x) == float("inf")), F.lit(True))))
    vectors = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % every == 0), k)
