"""Hard negatives for contrastive training: near rows of another label, per anchor and positive.

An anchor's positives are its best-scoring rows of the same label.  Each positive opens
a window of scores, from a share of its own score up to that score, and the best rows
of other labels inside the window are its hard negatives.

The windows of one anchor overlap, so they are not searched one by one.  The positives'
scores are the upper limits of disjoint slots.  One pass over all rows keeps the best
few rows per slot, in each task first and then over all tasks.  A window is answered by
merging the slots from its own downwards, best first, until it has enough rows.

Anchors meet all rows in blocks.  Rows and anchors are packed into blocks of vectors,
the blocks are dealt to the cells of a grid, and each pair of blocks in a cell is one
NumPy product.  The grid is much wider for rows than for the few anchors, so either
side is copied only a few times.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.common import partitions_of, saved

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this many percent of its positive.
LOWEST_PERCENT = 80
SCALE = 256
#: Vectors of one block: one product of two blocks makes a matrix of 512 by 1,024 scores.
ROW_BLOCK, ANCHOR_BLOCK = 1024, 512
#: Larger scores count as this one, so that 100 times a score fits into 64 bits.
MOST = 2**56
#: Best rows that a task holds before it hands them on.
HELD = 2_000_000
#: Anchors are taken to be about one row in so many when the grid is laid out.
ROWS_PER_ANCHOR = 100

_BLOCK = "cell int, ids binary, labels binary, limits binary, kind string, vectors binary"
_FOUND = "anchor_id long, slot int, vec_id long, score long"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the rows that can be scored, one for each ``vec_id``."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").where(finite)
    one = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    return one.select("vec_id", "row.label", "row.vector")


def _packed(rows: DataFrame, size: int, own: int, copies: int, rows_side: bool, scale: int) -> DataFrame:
    """Blocks of ``size`` vectors: a block has one of ``own`` places and goes to ``copies`` cells."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lists = part.column(2)
                width = np.diff(lists.offsets.to_numpy())
                values = np.floor(lists.flatten().to_numpy(zero_copy_only=False) * scale)
                dims = int(width.max())
                matrix = np.zeros((part.num_rows, dims))
                matrix[np.arange(dims) < width[:, None]] = values
                kind = "<i2" if np.abs(values).max(initial=0) < 2**15 else "<f8"
                limits = part.column(3).flatten().to_numpy(zero_copy_only=False).astype("<f8")
                data = [x.tobytes() for x in (part.column(0).to_numpy(), part.column(1).to_numpy(), limits)]
                mine = place % own
                cells = [mine + own * i if rows_side else i + copies * mine for i in range(copies)]
                place += 1
                yield pa.record_batch(
                    [pa.array(cells, pa.int32()), *(pa.array([x] * copies, pa.binary()) for x in data),
                     pa.array([kind] * copies), pa.array([matrix.astype(kind).tobytes()] * copies, pa.binary())],
                    ["cell", "ids", "labels", "limits", "kind", "vectors"])

    return rows.mapInArrow(run, _BLOCK)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all of ``b``; missing components count as zero."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2**53:
        return np.clip(a @ b.T, -MOST, MOST)
    whole = [[int(x) for x in row] for row in b]
    return np.array([[max(-MOST, min(MOST, sum(int(x) * y for x, y in zip(row, other, strict=True)))) for other in whole]
                     for row in a], np.float64)


class Best:
    """The ``k`` best rows per anchor and slot of one anchor block, ties by smaller id."""

    def __init__(self, anchors: int, slots: int, k: int):
        self.k = k
        self.least = np.full((anchors, slots), -np.inf)
        self.anchor = self.slot = self.score = self.ids = np.empty(0, np.int64)

    def add(self, anchor: np.ndarray, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(anchor):
            return
        new = [np.concatenate(x) for x in (
            (self.anchor, anchor), (self.slot, slot), (self.score, score.astype(np.int64)), (self.ids, ids))]
        order = np.lexsort((new[3], -new[2], new[1], new[0]))
        anchor, slot, score, ids = (x[order] for x in new)
        group = anchor * self.least.shape[1] + slot
        first = np.r_[True, group[1:] != group[:-1]]
        rank = np.arange(len(group)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        kept = rank < self.k
        self.anchor, self.slot, self.score, self.ids = (x[kept] for x in (anchor, slot, score, ids))
        full = rank == self.k - 1
        self.least[anchor[full], slot[full]] = score[full]


def _score(k: int, slots: int, lowest_percent: int):
    """Best rows per anchor and slot from pairs of blocks; without slots, the best rows of the same label."""

    def table(best: dict) -> Iterator[pa.RecordBatch]:
        for key, b in best.items():
            ids = np.frombuffer(key, np.int64)
            yield pa.record_batch([pa.array(ids[b.anchor]), pa.array(b.slot.astype(np.int32)), pa.array(b.ids), pa.array(b.score)],
                                  ["anchor_id", "slot", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[bytes, Best] = {}
        for batch in batches:
            for row in batch.to_pylist():
                a_ids, a_labels, ids, labels = (
                    np.frombuffer(row[x], np.int64) for x in ("a_ids", "a_labels", "ids", "labels"))
                a, b = (np.frombuffer(row[p + "vectors"], row[p + "kind"]).reshape(len(n), -1).astype(np.float64)
                        for p, n in (("a_", a_ids), ("", ids)))
                scores = products(a, b)
                same = a_labels[:, None] == labels
                held = best.setdefault(row["a_ids"], Best(len(a_ids), max(slots, 1), k))
                if not slots:
                    wanted = same & (a_ids[:, None] != ids) & (scores >= held.least)
                    i, j = np.nonzero(wanted)
                    held.add(i, np.zeros_like(i), scores[i, j], ids[j])
                else:
                    upper = np.frombuffer(row["a_limits"], "<f8").reshape(len(a_ids), slots)
                    lowest = np.where(upper >= 0, upper, np.inf).min(1)
                    below = np.where(np.isinf(lowest), lowest, np.ceil(lowest * lowest_percent / 100) - 2)
                    edges = np.c_[np.where(upper >= 0, upper, -np.inf), np.full(len(a_ids), -np.inf)]
                    for s in range(slots):
                        floor = np.maximum(edges[:, s + 1], below)
                        i, j = np.nonzero(~same & (scores <= edges[:, s, None]) & (scores > floor[:, None])
                                          & (scores >= held.least[:, s, None]))
                        held.add(i, np.full_like(i, s), scores[i, j], ids[j])
            if sum(len(b.ids) for b in best.values()) > HELD:
                yield from table(best)
                best.clear()
        yield from table(best)

    return run


def _best(rows: DataFrame, anchors: DataFrame, k: int, slots: int, lowest_percent: int, scale: int) -> DataFrame:
    """(anchor_id, slot, vec_id, score): the ``k`` best rows per anchor and slot over all rows."""
    tasks = partitions_of(rows.sparkSession)
    down = math.ceil(math.sqrt(tasks / ROWS_PER_ANCHOR))
    across = 4 * math.ceil(tasks / down)
    none = F.array().cast("array<double>").alias("limits")
    left = _packed(rows.select("vec_id", "label", "vector", none), ROW_BLOCK, across, down, True, scale)
    right = _packed(anchors.select("vec_id", "label", "vector", "limits" if slots else none), ANCHOR_BLOCK, down, across, False, scale)
    right = right.select("cell", *(F.col(c).alias(f"a_{c}") for c in right.columns if c != "cell"))
    met = left.drop("limits").repartition(tasks, "cell").join(right.repartition(tasks, "cell"), "cell")
    found = met.drop("cell").mapInArrow(_score(k, slots, lowest_percent), _FOUND)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest_percent: int = LOWEST_PERCENT, scale: int = SCALE) -> DataFrame:
    """The hard negatives of each anchor and positive.

    Both inputs have the columns ``vec_id``, ``label`` and ``embedding``; others are
    ignored.  ``anchors`` are the rows to search for, ``vectors`` those to search in.
    Components become ``floor(scale * x)`` and a score is the integer inner product.
    Higher scores come first, ties by smaller ``vec_id``.  A positive is one of the
    first ``positives`` rows of the anchor's label with another id.  Its negatives are
    the first rows of other labels whose score is at most the positive's and at least
    ``lowest_percent`` percent of it; below zero no score is both.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score.  Rows with a null id, label, vector or component, or a component
    that is not finite, take no part.  Of rows that share an id the one with the
    smallest label, then vector, counts.  Missing components of shorter vectors count
    as zero.  Scores beyond 2^56 count as 2^56.  Empty tables give an empty result.
    """
    rows = saved(usable(vectors))
    asked = saved(usable(anchors))
    near = saved(_best(rows, asked, positives, 0, lowest_percent, scale).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # Upper limits of the slots, best first; equal scores share a slot, and unused slots stay empty.
    limits = F.reverse(F.array_sort(F.collect_set(F.col("positive_score").cast("double"))))
    filled = F.slice(F.concat(limits, F.array_repeat(F.lit(-1.0), positives)), 1, positives)
    limited = asked.join(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(filled.alias("limits")), "vec_id")
    slots = _best(rows, limited, negatives, positives, lowest_percent, scale)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("below"), "vec_id", "score")))
    merged = slots.groupBy("anchor_id").agg(ordered.alias("found"))
    inside = F.slice(F.filter("found", lambda x: (x.score <= F.col("positive_score"))
                              & (x.score * 100 >= F.col("positive_score") * lowest_percent)), 1, negatives)
    return (
        near.join(merged, "anchor_id")
        .select("anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "negative"))
        .select("anchor_id", "positive_id", (F.col("place") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"),
                "positive_score", F.col("negative.score").alias("negative_score"))
    )
