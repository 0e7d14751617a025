"""Hard negatives for contrastive training, by bounds from segment summaries.

A hard negative of an anchor is a vector of another label that scores nearly as
high as one of the anchor's own.  Each vector is cut into segments, and each
segment is summed up by its mean and its deviation.  The product of two means,
plus or minus the product of the deviations, bounds what a segment adds to an
inner product.  Coarse segments rule out most pairs, finer ones more, and only
what is left is scored exactly.

Anchors are sent to the executors in blocks of a bounded size; every task
compares its share of the vectors with a block and passes on its best finds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from deskpulse.session import fresh_path, store

#: Numbers of segments, from coarse to fine.
SEGMENTS = (4, 16)

#: Anchors that are compared at once, and with them the size of a broadcast.
BLOCK_ANCHORS = 8_192

#: Pairs whose bounds a task holds at once.
PAIRS = 1 << 20

#: Vectors that one task compares with a block of anchors.
TASK_VECTORS = 250_000


class Summaries:
    """The segment means and deviations of vectors, for one number of segments."""

    def __init__(self, means: np.ndarray, deviations: np.ndarray) -> None:
        self.means, self.deviations = means, deviations

    def of(self, some: np.ndarray) -> Summaries:
        """The summaries of some of the vectors."""
        return Summaries(self.means[some], self.deviations[some])

    def bounds(self, other: Summaries) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each pair can have."""
        middle = self.means @ other.means.T
        spread = self.deviations @ other.deviations.T
        spread += 1e-9 * (spread + np.abs(self.means) @ np.abs(other.means).T) + 1e-6
        return middle - spread, middle + spread


def summarize(vectors: np.ndarray, segments: int) -> Summaries:
    """Cut each vector into ``segments`` equal parts and sum them up."""
    parts = vectors.reshape(len(vectors), segments, -1)
    mean = parts.mean(axis=2)
    return Summaries(mean * np.sqrt(parts.shape[2]), np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2)))


class Best:
    """The highest scores of each slot, ties by smaller id."""

    def __init__(self, slots: int, most: int) -> None:
        self.most = most
        self.slot, self.score, self.id = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.floor = np.full(slots, np.iinfo(np.int64).min)
        self.floor_id = np.full(slots, np.iinfo(np.int64).max)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(c) for c in ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        last = rank == self.most - 1
        self.floor[slot[last]], self.floor_id[slot[last]] = score[last], ids[last]
        keep = rank < self.most
        self.slot, self.score, self.id = slot[keep], score[keep], ids[keep]


def _exact(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, as whole numbers."""
    largest = max(np.abs(one).max(initial=0), 1) * max(np.abs(other).max(initial=0), 1)
    if one.shape[1] * float(largest) < 2.0**53:
        return (one @ other.T).astype(np.int64)
    return one.astype(np.int64) @ other.astype(np.int64).T


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows of ``dims`` numbers, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), dims))
    rows[np.arange(dims) < lengths[:, None]] = vectors.flatten().to_numpy()
    return rows


def _search(
    batches: Iterator[pa.RecordBatch],
    anchors: dict[str, np.ndarray],
    same_label: bool,
    most: int,
    lowest: np.ndarray,
    highest: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """The ``most`` best vectors for each anchor and each range of scores it has.

    ``lowest`` and ``highest`` have a row per anchor and a column per range.
    """
    levels = [summarize(anchors["vector"], n) for n in SEGMENTS]
    ranges = lowest.shape[1]
    best = Best(lowest.size, most)
    step = 32
    for batch in batches:
        ids, labels = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        vectors = _matrix(batch.column(2), anchors["vector"].shape[1])
        start = 0
        while start < len(ids):
            some = slice(start, start + step)
            start += step
            step = min(2 * step, max(1, PAIRS // len(anchors["id"])))
            floor = np.maximum(best.floor.reshape(lowest.shape), lowest)
            least, greatest = floor.min(axis=1), highest.max(axis=1)
            rows, columns = np.arange(len(ids))[some], np.arange(len(anchors["id"]))
            open_pairs = (labels[rows, None] == anchors["label"]) == same_label
            open_pairs &= ids[rows, None] != anchors["id"]
            for level, segments in zip(levels, SEGMENTS, strict=True):
                if not open_pairs.any():
                    break
                kept, wanted = open_pairs.any(axis=1), open_pairs.any(axis=0)
                rows, columns, open_pairs = rows[kept], columns[wanted], open_pairs[kept][:, wanted]
                low, high = summarize(vectors[rows], segments).bounds(level.of(columns))
                open_pairs &= (high >= least[columns]) & (low <= greatest[columns])
            if not open_pairs.any():
                continue
            scores = _exact(vectors[rows], anchors["vector"][columns])
            for i in range(ranges):
                slots = columns * ranges + i
                worst = best.floor[slots]
                better = (scores > worst) | ((scores == worst) & (ids[rows, None] < best.floor_id[slots]))
                fits = open_pairs & better & (scores >= lowest[columns, i]) & (scores <= highest[columns, i])
                row, column = np.nonzero(fits)
                best.add(slots[column], scores[row, column], ids[rows[row]])
    found = [anchors["id"][best.slot // ranges], best.slot % ranges, best.score, best.id]
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["anchor_id", "range", "score", "id"])


def _best_finds(vectors: DataFrame, search: Callable, most: int) -> DataFrame:
    """The best finds of all tasks, per anchor and range of scores."""
    found = vectors.select("id", "label", "vector").mapInArrow(search, "anchor_id long, range long, score long, id long")
    order = Window.partitionBy("anchor_id", "range").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """One row per id with a label and a vector of finite numbers, scaled and rounded down."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )


def mine_hard_negatives(
    vectors: DataFrame,
    is_anchor: Callable[[Column], Column],
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    positives: int = 5,
    negatives: int = 10,
    band: tuple[int, int] = (30, 90),
    scale: int = 256,
    block_anchors: int = BLOCK_ANCHORS,
) -> DataFrame:
    """Per anchor and positive, the best vectors of other labels within ``band`` per cent of the positive's score.

    Anchors are the rows for whose id ``is_anchor`` holds.  An anchor's
    positives are the ``positives`` other rows of its label that score highest.
    Scores are inner products of the vectors times ``scale``, rounded down to
    whole numbers, so they are exact.  Ties go to the smaller id.  Returns
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without an id or a label take no part, nor do those whose vector is
    NULL, has a NULL or non-finite number, or has one so large that scores
    would not fit 64 bits.  Of rows that repeat an id, the one with the smallest
    label, then vector, stays.  Shorter vectors count as filled up with zeros.
    """
    spark = vectors.sparkSession
    whole = _whole_vectors(vectors, id_col, vector_col, label_col, scale)
    rows, dims = whole.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    dims = -(-max(dims or 0, 1) // SEGMENTS[-1]) * SEGMENTS[-1]
    largest = float(isqrt((1 << 55) // dims))
    tasks = max(spark.sparkContext.defaultParallelism, -(-rows // TASK_VECTORS))
    stored = store(
        whole.where(F.forall("vector", lambda x: F.abs(x) <= largest))
        .repartition(tasks, "id")
        .groupBy("id")
        .agg(F.min(F.struct("label", "vector")).alias("row"))
        .select("id", "row.*"),
        fresh_path(spark, "vectors"),
    )
    chosen = stored.where(is_anchor(F.col("id")))
    blocks = -(-chosen.count() // block_anchors)
    paths = []
    for block in range(blocks):
        table = chosen.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if not table.num_rows:
            continue
        anchors = {"id": table["id"].to_numpy(), "label": table["label"].to_numpy()}
        anchors["vector"] = _matrix(table["vector"].combine_chunks(), dims)
        paths.append(fresh_path(spark, "hard-negatives"))
        store(_of_block(stored, anchors, positives, negatives, band), paths[-1])
    if not paths:
        return spark.createDataFrame([], RESULT)
    return spark.read.schema(RESULT).parquet(*paths)


RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _of_block(
    vectors: DataFrame, anchors: dict[str, np.ndarray], positives: int, negatives: int, band: tuple[int, int]
) -> DataFrame:
    """The hard negatives of one block of anchors."""
    spark = vectors.sparkSession
    sent = spark.sparkContext.broadcast(anchors)
    everything = np.iinfo(np.int64)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (len(sent.value["id"]), 1)
        return _search(batches, sent.value, True, positives, np.full(shape, everything.min), np.full(shape, everything.max))

    own = _best_finds(vectors, nearest, positives).select("anchor_id", F.col("rank").cast("long"), "id", "score").toArrow()
    order = np.argsort(anchors["id"])
    at = order[np.searchsorted(anchors["id"], own["anchor_id"].to_numpy(), sorter=order)]
    rank, score = own["rank"].to_numpy() - 1, own["score"].to_numpy()
    # A range without scores stands for a positive that an anchor lacks.
    lowest = np.full((len(order), positives), everything.max)
    highest = np.full((len(order), positives), everything.min)
    lowest[at, rank], highest[at, rank] = -(-band[0] * score // 100), band[1] * score // 100
    ranges = spark.sparkContext.broadcast((lowest, highest))

    def hard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches, sent.value, False, negatives, *ranges.value)

    own_rows = spark.createDataFrame(own).select(
        "anchor_id", (F.col("rank") - 1).alias("range"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    )
    return (
        _best_finds(vectors, hard, negatives)
        .withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        .join(own_rows, ["anchor_id", "range"])
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
