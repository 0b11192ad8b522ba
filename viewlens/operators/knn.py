"""Exact k-nearest-neighbour search and classification, blocked for scale.

Spark ML has no kNN classifier, and the naive cross join sorts every
(test, train) pair. Here both sides are hashed into blocks, and each block is
packed into one row and saved once. The tasks of a Cartesian product read the
saved rows: each takes one test block through a series of training blocks, one
after the other. So rows are never copied through a shuffle, and memory per
task depends on the block sizes. A second, small step merges the candidates
of the series (``row_number() <= k`` with a partial group limit before the
shuffle) and votes. There are a few series per test block at most, however
many training blocks, so the candidates grow with the test rows alone.

Within a task most pairs are ruled out without their full distance: vectors
are compared on a few directions, plus the length of what these leave out.
That is never more than the true distance, so a training row beyond the k-th
nearest found so far, in any earlier block, can be passed over and the result
stays exact. Whole groups of similar training rows are passed over the same way.

For integer features (raw pixels) every term of a squared distance is an exact
integer below 2^53, so the distances are exact and ties are broken exactly by
the smaller training id; for real-valued features (projections) near-equal
distances may order either way.
"""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewlens.session import work_root

# Ship this module's task functions by value, so Python workers need only
# numpy and pyarrow, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEST_BLOCK_ROWS = 16384
TRAIN_BLOCK_ROWS = 32768
# Rows of either side in a block whose pairs all come out; they leave the task in batches of about PAIR_BATCH_ROWS.
PAIR_BLOCK_ROWS = 4096
PAIR_BATCH_ROWS = 65536
# Directions on which vectors are compared first, learnt from as many rows of a block as AXES_ROWS.
AXES = 64
AXES_ROWS = 4096
TASKS_PER_CORE = 4
# Similar training rows are looked at together, and passed over together by their range on the leading directions.
BOX_ROWS = 512
BOX_AXES = 12
_CHUNK_ROWS = 512
_CHUNK_COLUMNS = 4096
# Rounding error of the first comparison in single precision, as a share of the squared lengths.
_ROUNDING = 2e-5

BLOCK_SCHEMA = "ids array<long>, labels array<int>, width int, features binary, axes binary"
CANDIDATE_SCHEMA = "image_id long, train_id long, train_label int, dist2 double"
PAIR_SCHEMA = "image_id long, train_id long, train_label int, dist2 long"


def _matrix(table: pa.Table, name: str) -> np.ndarray:
    column = table.column(name).combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros((0, 0))
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(flat, dtype=np.float64).reshape(n, -1)


def _main_axes(x: np.ndarray) -> np.ndarray:
    """Orthonormal directions (width x AXES) that carry most of the rows' length; none for short vectors."""
    if x.shape[1] <= AXES:
        return np.zeros((x.shape[1], 0))
    some = x[:AXES_ROWS].astype(np.float64)
    return np.linalg.eigh(some.T @ some)[1][:, -AXES:]


def _pack(batches):
    """All rows of a partition as one row of ``BLOCK_SCHEMA``; whole numbers up to 255 take a byte each."""
    ids, labels, parts = [], [], []
    for batch in batches:
        if not batch.num_rows:
            continue
        x = _matrix(pa.Table.from_batches([batch]), "features")
        small = x.size and x.min() >= 0 and x.max() <= 255 and np.array_equal(x, np.floor(x))
        ids.append(batch.column("id"))
        labels.append(batch.column("label"))
        parts.append(x.astype(np.uint8) if small else x)
    if ids:
        x = np.concatenate(parts)
        whole = lambda arrays: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.concat_arrays(arrays))
        yield pa.RecordBatch.from_pydict({
            "ids": whole(ids), "labels": whole(labels), "width": pa.array([x.shape[1]], pa.int32()),
            "features": pa.array([x.tobytes()], pa.binary()), "axes": pa.array([_main_axes(x).tobytes()], pa.binary())})


def _vectors(block: dict) -> np.ndarray:
    n, width, data = len(block["ids"].values), block["width"].as_py(), block["features"].as_buffer()
    return np.frombuffer(data, np.uint8 if data.size == n * width else np.float64).reshape(n, width)


def _distances(q: np.ndarray, r: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``q`` to all rows of ``r``."""
    q, r = q.astype(np.float64), r.astype(np.float64)
    d2 = np.einsum("ij,ij->i", q, q)[:, None] + np.einsum("ij,ij->i", r, r)[None, :] - 2.0 * (q @ r.T)
    return np.maximum(d2, 0.0, out=d2)


def _pair_distances(q: np.ndarray, r: np.ndarray, rows: np.ndarray, cols: np.ndarray) -> np.ndarray:
    """Squared distances of ``q[rows]`` to ``r[cols]``, pair by pair."""
    d2 = np.empty(len(rows))
    kind = np.int16 if q.dtype == r.dtype == np.uint8 else np.float64
    for start in range(0, len(rows), _CHUNK_ROWS):
        piece = slice(start, start + _CHUNK_ROWS)
        gap = np.subtract(q[rows[piece]], r[cols[piece]], dtype=kind)
        if kind == np.int16:  # up to 255, so single precision holds the differences, and sums of 256 squares, exactly
            gap = gap.astype(np.float32)
            d2[piece] = sum(np.einsum("ij,ij->i", part, part).astype(np.float64)
                            for part in (gap[:, i:i + 256] for i in range(0, gap.shape[1], 256)))
        else:
            d2[piece] = np.einsum("ij,ij->i", gap, gap)
    return d2


def _outline(x: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Each row on the ``axes``, and the length of the rest; distances between outlines are never too large."""
    if not axes.shape[1]:
        return x.astype(np.float64)
    parts = []
    for start in range(0, len(x), _CHUNK_COLUMNS):
        part = x[start:start + _CHUNK_COLUMNS].astype(np.float64)
        on_axes = part @ axes
        rest = np.einsum("ij,ij->i", part, part) - np.einsum("ij,ij->i", on_axes, on_axes)
        parts.append(np.column_stack([on_axes, np.sqrt(np.maximum(rest, 0.0))]))
    return np.concatenate(parts)


def _few_true(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` for flags that are rarely set: eight are looked at together."""
    whole = len(flags) // 8 * 8
    places = (np.flatnonzero(flags[:whole].view(np.uint64) != 0)[:, None] * 8 + np.arange(8)).ravel()
    places = np.concatenate([places, np.arange(whole, len(flags))])
    return places[flags[places]]


def _boxes(x: np.ndarray, rows: np.ndarray, size: int) -> list[np.ndarray]:
    """``rows`` of ``x`` in groups of up to ``size``, halved again and again where they differ most."""
    if len(rows) <= size:
        return [rows]
    half = len(rows) // 2
    rows = rows[np.argpartition(x[rows, np.argmax(x[rows].var(axis=0))], half)]
    return _boxes(x, rows[:half], size) + _boxes(x, rows[half:], size)


class _Nearest:
    """The ``k`` nearest training rows of each row of ``q`` so far, ties by smaller id.

    Training blocks are added one after the other. What the earlier ones have
    shown rules out most rows of the later ones.
    """

    def __init__(self, q: np.ndarray, axes: np.ndarray, k: int):
        self.q, self.axes, self.k, self.seen = q, axes, k, 0
        outline = _outline(q, axes)
        self.q2 = np.einsum("ij,ij->i", outline, outline)
        self.left = np.column_stack([-2.0 * outline, np.ones(len(q))]).astype(np.float32)
        self.d2 = np.full((len(q), k), np.inf)
        self.ids = np.full((len(q), k), np.iinfo(np.int64).max)
        self.at = np.full((len(q), k), -1)  # places among all training rows added

    def add(self, r: np.ndarray, ids: np.ndarray) -> None:
        outline = _outline(r, self.axes)
        r2 = np.einsum("ij,ij->i", outline, outline)
        right = np.column_stack([outline, r2]).astype(np.float32)
        slack = _ROUNDING * (self.q2 + r2.max(initial=0.0))
        boxes = _boxes(right[:, :-1], np.arange(len(r)), max(BOX_ROWS, 4 * self.k))
        home = np.full(len(self.q), -1)
        if not self.seen:  # similar rows first: they give a good limit
            centres = np.stack([right[box].mean(axis=0) for box in boxes])
            centres[:, -1] = np.einsum("ij,ij->i", centres[:, :-1], centres[:, :-1])
            home = np.argmin(self.left @ centres.T, axis=1)
            for number, box in enumerate(boxes):
                self._compare(np.flatnonzero(home == number), box, right, slack, r, ids)
        leading = np.argsort(right[:, :-1].var(axis=0))[-BOX_AXES:]
        lead = -0.5 * self.left[:, leading]
        for number, box in enumerate(boxes):
            sides = right[np.ix_(box, leading)]
            gap = np.maximum(np.maximum(sides.min(axis=0) - lead, lead - sides.max(axis=0)), 0)
            near = (np.einsum("ij,ij->i", gap, gap) <= self.d2[:, -1] + slack) & (home != number)
            self._compare(np.flatnonzero(near), box, right, slack, r, ids)
        self.seen += len(r)

    def _compare(self, tests: np.ndarray, box: np.ndarray, right: np.ndarray, slack: np.ndarray, r: np.ndarray, ids: np.ndarray) -> None:
        """Look for nearer rows of ``tests`` among the training rows ``box``."""
        across = right[box].T
        for start in range(0, len(tests), _CHUNK_ROWS):
            part = tests[start:start + _CHUNK_ROWS]
            low = self.left[part] @ across
            if len(box) > self.k and np.isinf(self.d2[part, -1]).all():
                likely = np.argpartition(low, self.k - 1, axis=1)[:, :self.k]
                np.put_along_axis(low, likely, np.nan, axis=1)
                self._keep(np.repeat(part, self.k), box[likely.ravel()], r, ids)
            limit = (self.d2[part, -1] + slack[part] - self.q2[part]).astype(np.float32)
            rows, cols = np.divmod(_few_true((low <= np.nextafter(limit, np.float32(np.inf))[:, None]).ravel()), len(box))
            self._keep(part[rows], box[cols], r, ids)

    def _keep(self, rows: np.ndarray, cols: np.ndarray, r: np.ndarray, ids: np.ndarray) -> None:
        """Take these pairs among the nearest where they belong there."""
        d2 = _pair_distances(self.q, r, rows, cols)
        near = d2 <= self.d2[rows, -1]
        rows, cols, d2 = rows[near], cols[near], d2[near]
        if not len(rows):
            return
        changed = np.unique(rows)
        rows = np.concatenate([np.repeat(changed, self.k), rows])
        d2, found, at = (np.concatenate([old[changed].ravel(), new]) for old, new in
                         ((self.d2, d2), (self.ids, ids[cols]), (self.at, self.seen + cols)))
        order = np.lexsort((found, d2, rows))
        rows = rows[order]
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.k]
        for old, new in ((self.d2, d2), (self.ids, found), (self.at, at)):
            old[changed] = new[best].reshape(-1, self.k)


def _sides(batches):
    """(test block, training block) for every row of a product of packed blocks."""
    for batch in batches:
        for i in range(batch.num_rows):
            test, train = ({name: batch.column(f"{side}_{name}")[i] for name in ("ids", "labels", "width", "features", "axes")}
                           for side in ("test", "train"))
            if test["width"] != train["width"]:
                raise ValueError("test and training vectors differ in length")
            yield test, train


def _found(test_ids: pa.Array, ids: pa.Array, labels: pa.Array, rows: np.ndarray, cols: np.ndarray, d2: np.ndarray):
    return pa.RecordBatch.from_pydict({"image_id": test_ids.take(pa.array(rows)), "train_id": ids.take(pa.array(cols)),
                                       "train_label": labels.take(pa.array(cols)), "dist2": pa.array(d2)})


def _search_all(kind: type):
    """All pairs of each two blocks, with distances of the given kind of number."""
    def search(batches):
        for test, train in _sides(batches):
            q, r = _vectors(test), _vectors(train)
            step = max(1, PAIR_BATCH_ROWS // len(r))  # test rows in a batch, each with all training rows
            ids, labels = (pa.concat_arrays([train[name].values] * min(step, len(q))) for name in ("ids", "labels"))
            for chunk in range(0, len(q), _CHUNK_ROWS):
                d2 = _distances(q[chunk:chunk + _CHUNK_ROWS], r).astype(kind, copy=False)
                for start in range(0, len(d2), step):
                    part = d2[start:start + step]
                    rows = np.repeat(np.arange(chunk + start, chunk + start + len(part)), len(r))
                    yield pa.RecordBatch.from_pydict({
                        "image_id": test["ids"].values.take(pa.array(rows)), "train_id": ids[:part.size],
                        "train_label": labels[:part.size], "dist2": pa.array(part.ravel())})
    return search


def _search_nearest(k: int):
    """The ``k`` nearest of one test block among all training blocks that the task is given."""
    def search(batches):
        nearest, parts = None, []
        for test, train in _sides(batches):
            r, ids = _vectors(train), train["ids"].values
            if nearest is None:
                # Copies, as a view would keep its whole batch in memory.
                test_ids = _copy(test["ids"].values)
                nearest = _Nearest(_vectors(test).copy(), np.frombuffer(train["axes"].as_buffer()).reshape(r.shape[1], -1).copy(), k)
            nearest.add(r, ids.fill_null(np.iinfo(np.int64).min).to_numpy())
            parts.append((_copy(ids), _copy(train["labels"].values)))
        if nearest is not None:
            ids, labels = (pa.concat_arrays(column) for column in zip(*parts))
            for start in range(0, len(test_ids), _CHUNK_ROWS):
                d2, at = nearest.d2[start:start + _CHUNK_ROWS], nearest.at[start:start + _CHUNK_ROWS]
                rows, ranks = np.nonzero(at >= 0)
                yield _found(test_ids, ids, labels, start + rows, at[rows, ranks], d2[rows, ranks])
    return search


def _copy(values: pa.Array) -> pa.Array:
    return values.take(pa.array(np.arange(len(values))))


def plan_blocks(n_test: int, n_train: int, parallelism: int,
                test_block_rows: int = TEST_BLOCK_ROWS,
                train_block_rows: int = TRAIN_BLOCK_ROWS) -> tuple[int, int]:
    """Block counts (test, train): blocks fit the row limits, pairs fill the cluster.

    Each test block is read once per training block and each training block
    once per test block. For a given number of pairs the least is read when
    the blocks of both sides have about the same number of rows.
    """
    least_q = max(1, math.ceil(n_test / test_block_rows))
    least_r = max(1, math.ceil(n_train / train_block_rows))
    pairs = max(parallelism, least_q * least_r)
    best = math.sqrt(pairs * max(n_train, 1) / max(n_test, 1))

    def layout(br: int) -> tuple[int, int]:
        br = max(least_r, min(br, math.ceil(pairs / least_q), max(n_train, 1)))
        return max(least_q, min(math.ceil(pairs / br), max(n_test, 1))), br

    # Rounding matters for few pairs: try the whole numbers around the optimum.
    tried = {layout(max(1, round(best * share))) for share in (0.5, 0.7, 0.8, 0.9, 1, 1.1, 1.25, 1.5, 2)}
    return min(tried, key=lambda blocks: (n_test * blocks[1] + n_train * blocks[0], blocks))


def _packed(rows: DataFrame, label: Column, n_blocks: int, side: str) -> DataFrame:
    """The rows in ``n_blocks`` packed blocks, each a partition of its own, saved to the checkpoint folder."""
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    packed = (rows.select(F.col("image_id").cast("long").alias("id"), label.cast("int").alias("label"), "features")
              .repartitionById(n_blocks, block).mapInArrow(_pack, BLOCK_SCHEMA))
    return packed.select(*(F.col(name).alias(f"{side}_{name}") for name in packed.columns)).checkpoint()


def _blocks(test: DataFrame, train: DataFrame, blocks: tuple[int, int]) -> tuple[DataFrame, DataFrame]:
    work_root(test.sparkSession)
    return _packed(test, F.lit(None), blocks[0], "test"), _packed(train, F.col("label"), blocks[1], "train")


def knn_distances(test: DataFrame, train: DataFrame, exact: bool = True,
                  blocks: tuple[int, int] | None = None) -> DataFrame:
    """Every (test, training) pair with its squared Euclidean distance.

    Inputs have ``image_id``, ``label`` (training side) and ``features``, a
    numeric array. With ``exact`` (integer features) dist2 is a bigint.
    """
    if blocks is None:
        blocks = plan_blocks(test.count(), train.count(), 2 * test.sparkSession.sparkContext.defaultParallelism,
                             PAIR_BLOCK_ROWS, PAIR_BLOCK_ROWS)
    test_blocks, train_blocks = _blocks(test, train, blocks)
    # Without the hint one side might be broadcast, which takes it through the driver.
    kind, schema = (np.int64, PAIR_SCHEMA) if exact else (np.float64, CANDIDATE_SCHEMA)
    return test_blocks.crossJoin(train_blocks.hint("shuffle_replicate_nl")).mapInArrow(_search_all(kind), schema)


@dataclass
class TrainingBlocks:
    """Training rows packed and saved once, which searches for several test tables can share."""
    packed: DataFrame
    n_blocks: int


def pack_training(train: DataFrame) -> TrainingBlocks:
    """The training rows in enough blocks to keep the cluster busy with a single block of test rows."""
    work_root(train.sparkSession)
    n_blocks = plan_blocks(1, train.count(), 2 * train.sparkSession.sparkContext.defaultParallelism)[1]
    return TrainingBlocks(_packed(train, F.col("label"), n_blocks, "train"), n_blocks)


def _candidates(test: DataFrame, train: DataFrame | TrainingBlocks, k: int, blocks: tuple[int, int] | None) -> DataFrame:
    """The ``k`` nearest of each test row in each series of training blocks."""
    parallelism = test.sparkSession.sparkContext.defaultParallelism
    if isinstance(train, TrainingBlocks):
        n_test = test.count()
        fill = min(n_test, math.ceil(2 * parallelism / train.n_blocks))
        blocks = max(1, math.ceil(n_test / TEST_BLOCK_ROWS), fill), train.n_blocks
        test_blocks, train_blocks = _packed(test, F.lit(None), blocks[0], "test"), train.packed
    else:
        if blocks is None:
            blocks = plan_blocks(test.count(), train.count(), 2 * parallelism)
        test_blocks, train_blocks = _blocks(test, train, blocks)
    # A task takes one test block through a series of training blocks, which are read one by one.
    series = min(blocks[1], math.ceil(TASKS_PER_CORE * parallelism / blocks[0]))
    return (train_blocks.coalesce(series).crossJoin(test_blocks.hint("shuffle_replicate_nl"))
            .mapInArrow(_search_nearest(k), CANDIDATE_SCHEMA))


def knn_neighbours(test: DataFrame, train: DataFrame | TrainingBlocks, k: int, exact: bool = True,
                   blocks: tuple[int, int] | None = None) -> DataFrame:
    """(image_id, rank, train_id, train_label, dist2): the k nearest, ties by smaller train_id.

    ``blocks`` sets the numbers of test and training blocks, unless the training rows are packed already.
    """
    candidates = _candidates(test, train, k, blocks)
    order = Window.partitionBy("image_id").orderBy("dist2", "train_id")
    out = (candidates.withColumn("rank", F.row_number().over(order))
           .where(F.col("rank") <= k)
           .select("image_id", "rank", "train_id", "train_label", "dist2"))
    if exact:
        out = out.withColumn("dist2", F.col("dist2").cast("bigint"))
    return out


def knn_majority_vote(neighbours: DataFrame, k: int | None = None) -> DataFrame:
    """(image_id, prediction, votes): the most frequent neighbour label, ties to the smallest.

    With ``k`` only neighbours of rank <= k vote, so one neighbour table
    serves several k.
    """
    if k is not None:
        neighbours = neighbours.where(F.col("rank") <= k)
    tally = neighbours.groupBy("image_id", "train_label").agg(F.count(F.lit(1)).alias("votes"))
    best = F.min(F.struct((-F.col("votes")).alias("neg"), F.col("train_label").alias("label")))
    return (tally.groupBy("image_id").agg(best.alias("_b"))
            .select("image_id", F.col("_b.label").alias("prediction"),
                    (-F.col("_b.neg")).cast("int").alias("votes")))


def knn_classify(test: DataFrame, train: DataFrame | TrainingBlocks, k: int = 5, exact: bool = True,
                 blocks: tuple[int, int] | None = None) -> DataFrame:
    """(image_id, label, prediction) by unweighted k-nearest-neighbour vote.

    The test label is carried through for evaluation and never used to predict.
    """
    votes = knn_majority_vote(knn_neighbours(test, train, k, exact, blocks))
    return (test.select(F.col("image_id").cast("long"), F.col("label").cast("int"))
            .join(votes, "image_id", "left")
            .select("image_id", "label", F.col("prediction").cast("int")))
