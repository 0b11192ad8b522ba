"""Approximate nearest neighbours from a compressed index of the training vectors.

Each training vector is kept as a short code: it is cut into pieces, and each
piece is replaced by the number of its nearest entry in a codebook (product
quantisation). 784 pixels become 28 bytes. A coarser pair of codebooks, one
for each half of a vector, divides the training rows into cells.

A test row visits the cells nearest to it until they hold ``reach`` training
rows, compares itself with their codes, and computes exact distances only to
the ``candidates`` best. Both numbers are parameters, so the work for a test
row stays the same when the training table grows; what grows is the number of
cells, up to ``MAX_SIDE`` squared.
A cell is always scanned whole, so test rows near a crowd of almost equal
training rows cost more.

Codebooks are learnt from a sample of about ``SAMPLE_ROWS`` training rows, chosen by a
hash of the id. All rows are indexed.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewlens.operators.knn import _matrix, _pair_distances, knn_majority_vote
from viewlens.session import work_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SAMPLE_ROWS = 16384
CELL_ROWS = 512
MAX_SIDE = 512
PIECES = 28
CODEBOOK = 256
REACH = 4096
CANDIDATES = 64
# Rows of either side that are compared at a time within a crowded cell.
TEST_BLOCK_ROWS = 4096
TRAIN_BLOCK_ROWS = 8192
_ROUNDS = 12
_CHUNK_ROWS = 512


@dataclass
class VectorIndex:
    """Codebooks on the driver, and a table (train_id, cell, code) with one row per training row."""
    halves: list[np.ndarray]
    pieces: list[np.ndarray]
    codes: DataFrame
    cell_sizes: np.ndarray


def _distances(x: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all entries, less each row's own squared length."""
    return np.einsum("ij,ij->i", entries, entries)[None, :] - 2 * (x @ entries.T)


def _top_k_rows(d2: np.ndarray, ids: np.ndarray, k: int):
    """Indices (row, col) of the k smallest (distance, id) per row, in rank order."""
    nq, nr = d2.shape
    kk = min(k, nr)
    if nr > kk:
        kth = np.partition(d2, kk - 1, axis=1)[:, kk - 1]
        rows, cols = np.nonzero(d2 <= kth[:, None])
    else:
        rows, cols = np.divmod(np.arange(nq * nr), nr)
    dist = d2[rows, cols]
    order = np.lexsort((ids[cols], dist, rows))
    rows, cols = rows[order], cols[order]
    starts = np.searchsorted(rows, rows, side="left")
    rank = np.arange(len(rows)) - starts
    keep = rank < kk
    return rows[keep], cols[keep], rank[keep]


def _split(x: np.ndarray, books: list[np.ndarray]) -> list[np.ndarray]:
    """Columns of ``x`` that belong to each codebook."""
    return np.split(x, np.cumsum([book.shape[1] for book in books])[:-1], axis=1)


def _k_means(x: np.ndarray, k: int) -> np.ndarray:
    """At most ``k`` centres of the rows, the same for the same rows."""
    distinct = np.unique(x, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:k]]
    for _ in range(_ROUNDS):
        nearest = _distances(x, centres).argmin(axis=1)
        order = np.argsort(nearest, kind="stable")
        used, starts = np.unique(nearest[order], return_index=True)
        centres = centres.copy()
        centres[used] = np.add.reduceat(x[order], starts) / np.diff([*starts, len(x)])[:, None]
    return centres


def _learn_codebooks(train: DataFrame, n_rows: int, side: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """(two codebooks for cells, codebooks for codes), each learnt in a task of its own."""
    width = train.select(F.size("features")).first()[0]
    cuts = [np.linspace(0, width, n + 1).astype(int) for n in (min(2, width), min(PIECES, width))]
    slices = [(int(a), int(b)) for ends in cuts for a, b in zip(ends, ends[1:])]
    n_halves = len(cuts[0]) - 1
    chosen = F.pmod(F.xxhash64("image_id", F.lit("sample")), F.lit(2**31)) < math.ceil(SAMPLE_ROWS / n_rows * 2**31)
    features = F.col("features").cast("array<float>")
    sample = train.where(chosen).select(F.posexplode(F.array(*(F.slice(features, a + 1, b - a) for a, b in slices)))
                                        .alias("part", "features"))

    def learn(key: tuple, rows: pa.Table) -> pa.Table:
        part = key[0].as_py()
        centres = _k_means(_matrix(rows, "features"), side if part < n_halves else CODEBOOK)
        return pa.table({"part": pa.array([part] * len(centres), pa.int32()),
                         "entry": pa.array(centres.tolist(), pa.list_(pa.float32()))})

    learnt = sample.groupBy("part").applyInArrow(learn, "part int, entry array<float>").toArrow()
    part = learnt["part"].to_numpy()
    books = [_matrix(learnt.filter(pa.array(part == p)), "entry").astype(np.float32) for p in range(len(slices))]
    return books[:n_halves], books[n_halves:]


def _cell_of(numbers: list[np.ndarray], halves: list[np.ndarray]) -> np.ndarray:
    return np.ravel_multi_index(numbers, [len(book) for book in halves])


def build_index(train: DataFrame, cell_rows: int = CELL_ROWS) -> VectorIndex:
    """Index ``train`` (image_id, features), with about ``cell_rows`` rows to a cell."""
    work_root(train.sparkSession)
    n_rows = train.count()
    if n_rows == 0:
        raise ValueError("the training table is empty")
    side = min(MAX_SIDE, max(1, round(math.sqrt(n_rows / cell_rows))))
    halves, pieces = _learn_codebooks(train, n_rows, side)

    def encode(batches):
        for batch in batches:
            x = _matrix(pa.Table.from_batches([batch]), "features").astype(np.float32)
            if not len(x):
                continue
            cell = _cell_of([_distances(part, book).argmin(axis=1) for part, book in zip(_split(x, halves), halves)],
                            halves)
            code = np.stack([_distances(part, book).argmin(axis=1) for part, book in zip(_split(x, pieces), pieces)],
                            axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({
                "train_id": batch.column("image_id"), "cell": pa.array(cell, pa.int32()),
                "code": pa.array([row.tobytes() for row in code], pa.binary())})

    codes = (train.select(F.col("image_id").cast("long"), "features")
             .mapInArrow(encode, "train_id long, cell int, code binary").checkpoint())
    sizes = np.zeros(math.prod(len(book) for book in halves), np.int64)
    for cell, n in codes.groupBy("cell").count().collect():  # at most MAX_SIDE squared rows
        sizes[cell] = n
    return VectorIndex(halves, pieces, codes, sizes)


def _visits(index: VectorIndex, test: DataFrame, reach: int) -> DataFrame:
    """(image_id, cell): the nearest cells of each test row that together hold ``reach`` training rows."""
    halves = index.halves
    filled = np.flatnonzero(index.cell_sizes)
    shared = test.sparkSession.sparkContext.broadcast((filled, index.cell_sizes[filled]))

    def visit(batches):
        cells, sizes = shared.value
        for batch in batches:
            x = _matrix(pa.Table.from_batches([batch]), "features").astype(np.float32)
            if not len(x):
                continue
            near = [_distances(part, book) for part, book in zip(_split(x, halves), halves)]
            found = []
            for row in range(len(x)):
                far = near[0][row] if len(near) == 1 else np.add.outer(near[0][row], near[1][row]).ravel()
                far, looked, covered = far[cells], 64, np.zeros(0)
                while not len(covered) or (covered[-1] < reach and len(covered) < len(cells)):
                    looked = min(4 * looked, len(cells))
                    first = np.argpartition(far, looked - 1)[:looked]
                    first = first[np.argsort(far[first], kind="stable")]
                    covered = np.cumsum(sizes[first])
                found.append(cells[first[:np.searchsorted(covered, reach) + 1]])
            yield pa.RecordBatch.from_pydict({
                "image_id": pa.array(np.repeat(batch.column("image_id").to_numpy(), [len(f) for f in found]), pa.int64()),
                "cell": pa.array(np.concatenate(found), pa.int32())})

    return (test.select(F.col("image_id").cast("long"), "features")
            .mapInArrow(visit, "image_id long, cell int").checkpoint())


def find_candidates(index: VectorIndex, test: DataFrame, reach: int = REACH,
                    candidates: int = CANDIDATES, train: DataFrame | None = None) -> DataFrame:
    """(image_id, train_id): up to ``candidates`` training rows per test row, the nearest by their codes.

    With the vectors of ``train`` their exact squared distances come as ``dist2``.
    They are computed where a cell is scanned, so vectors travel once per cell
    and not once per candidate.

    A cell with many rows or many visitors is cut into blocks of bounded size
    on either side, and each pair of blocks is compared on its own.
    """
    visits = _visits(index, test, reach)
    blocks = lambda rows: F.ceil(F.count("*") / F.lit(rows)).cast("int")
    # One row per cell: at most MAX_SIDE squared.
    cells = F.broadcast(visits.groupBy("cell").agg(blocks(TEST_BLOCK_ROWS).alias("test_blocks")).join(
        index.codes.groupBy("cell").agg(blocks(TRAIN_BLOCK_ROWS).alias("train_blocks")), "cell"))
    # Packed vectors are far larger than Spark estimates: without the hint whole tables are broadcast.
    vectors = lambda rows, key: rows.select(F.col("image_id").cast("long").alias(key), "features").hint("merge")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda row, n: F.pmod(F.xxhash64(row), F.col(n)).cast("int")
    keys = ("cell", "test_block", "train_block")
    asked = (visits.join(cells, "cell").withColumn("test_block", own("image_id", "test_blocks"))
             .withColumn("train_block", every("train_blocks")).select(*keys, "image_id")
             .join(vectors(test, "image_id"), "image_id"))
    held = (index.codes.join(cells, "cell").withColumn("train_block", own("train_id", "train_blocks"))
            .withColumn("test_block", every("test_blocks")).select(*keys, "train_id", "code"))
    if train is not None:
        held = held.join(vectors(train, "train_id"), "train_id")
    pieces = index.pieces

    def scan(asked: pa.Table, held: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
        if asked.num_rows and held.num_rows:
            code = np.frombuffer(b"".join(held["code"].to_pylist()), np.uint8).reshape(held.num_rows, -1)
            decoded = np.concatenate([book[code[:, p]] for p, book in enumerate(pieces)], axis=1)
            ids, test_ids = held["train_id"].to_numpy(), asked["image_id"].to_numpy()
            x = _matrix(asked, "features")
            vectors = _matrix(held, "features") if "features" in held.column_names else None
            for start in range(0, len(x), _CHUNK_ROWS):
                part = x[start:start + _CHUNK_ROWS]
                far = _distances(part.astype(np.float32), decoded)
                rows, columns, _ = _top_k_rows(far, ids, candidates)
                exact = np.zeros(len(rows)) if vectors is None else _pair_distances(part, vectors, rows, columns)
                found.append((test_ids[start + rows], ids[columns], far[rows, columns].astype(float), exact))
        return pa.table([np.concatenate(column) for column in zip(*found)], ["image_id", "train_id", "far", "dist2"])

    near = asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(
        scan, "image_id long, train_id long, far double, dist2 double")
    order = Window.partitionBy("image_id").orderBy("far", "train_id")
    return (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= candidates)
            .select("image_id", "train_id", *(["dist2"] if train is not None else [])))


def approx_knn_neighbours(test: DataFrame, train: DataFrame, k: int = 5, index: VectorIndex | None = None,
                          reach: int = REACH, candidates: int = CANDIDATES) -> DataFrame:
    """(image_id, rank, train_id, train_label, dist2): the k nearest of each test row's candidates.

    Distances are exact, ties go to the smaller train_id. Pass an ``index`` of
    ``train`` to use it for several searches. Without training rows there are no neighbours.
    """
    if train.isEmpty():
        return test.sparkSession.createDataFrame(
            [], "image_id long, rank int, train_id long, train_label int, dist2 double")
    index = index or build_index(train)
    order = Window.partitionBy("image_id").orderBy("dist2", "train_id")
    nearest = (find_candidates(index, test, reach, max(k, candidates), train)
               .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    labels = train.select(F.col("image_id").cast("long").alias("train_id"), F.col("label").cast("int").alias("train_label"))
    return nearest.join(labels.hint("merge"), "train_id").select("image_id", "rank", "train_id", "train_label", "dist2")


def approx_knn_classify(test: DataFrame, train: DataFrame, k: int = 5, **options) -> DataFrame:
    """(image_id, label, prediction) by vote among approximate nearest neighbours."""
    votes = knn_majority_vote(approx_knn_neighbours(test, train, k, **options))
    return (test.select(F.col("image_id").cast("long"), F.col("label").cast("int"))
            .join(votes, "image_id", "left")
            .select("image_id", "label", F.col("prediction").cast("int")))
