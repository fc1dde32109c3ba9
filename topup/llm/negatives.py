"""Hard negatives for contrastive training: close vectors of another label.

The anchors are taken in blocks of bounded size, which every task multiplies with its tiles
of candidates; nothing is shuffled but the few best candidates of each anchor. A product is
computed on whole numbers by Strassen's recursion: seven products of quarters instead of
eight. Its sums and differences may wrap around in between, but an exact final score that
fits 64 bits always comes out right.
"""

from __future__ import annotations

from math import ceil

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.llm.staging import staged
from topup.llm.vectors import fixed_point, matrix

# Anchors sent to every task at a time, and candidates multiplied with them at once.
BLOCK_ANCHORS = 4096
TILE_ROWS = 4096
# Products with a side of at most this many are computed directly.
DIRECT = 16


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= DIRECT:
        return a @ b
    a = np.pad(a, ((0, m % 2), (0, k % 2)))
    b = np.pad(b, ((0, k % 2), (0, n % 2)))
    (top, bottom), (upper, lower) = np.vsplit(a, 2), np.vsplit(b, 2)
    (a11, a12), (a21, a22) = np.hsplit(top, 2), np.hsplit(bottom, 2)
    (b11, b12), (b21, b22) = np.hsplit(upper, 2), np.hsplit(lower, 2)
    p1 = strassen(a11 + a22, b11 + b22)
    p2 = strassen(a21 + a22, b11)
    p3 = strassen(a11, b12 - b22)
    p4 = strassen(a22, b21 - b11)
    p5 = strassen(a11 + a12, b22)
    p6 = strassen(a21 - a11, b11 + b12)
    p7 = strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:m, :n]


class BestFew:
    """The best ``size`` candidates of each slot: the highest scores, ties by smaller id."""

    def __init__(self, size: int):
        self.size = size
        self.slot = self.score = self.id = np.empty(0, np.int64)

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(x) for x in
                            ((self.slot, slot), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        kept = order[place < self.size]
        self.slot, self.score, self.id = slot[place < self.size], score[kept], ids[kept]

    def least(self, slots: int) -> np.ndarray:
        """What a candidate must reach to get into each of ``slots`` slots."""
        floor = np.full(slots, np.iinfo(np.int64).min)
        full = np.flatnonzero(np.bincount(self.slot, minlength=slots) >= self.size)
        floor[full] = self.score[np.searchsorted(self.slot, full, side="right") - 1]
        return floor


def best_of_all(points: DataFrame, size: int, found: callable) -> DataFrame:
    """The best candidates of each slot over all tasks: slot, score, id and rank.

    ``found(best, ids, labels, vectors)`` yields (slot, score, id) arrays of a tile.
    """

    def kept(batches):
        import pyarrow as pa

        best = BestFew(size)
        for whole in batches:
            for start in range(0, whole.num_rows, TILE_ROWS):
                batch = whole.slice(start, TILE_ROWS)
                ids, labels = np.asarray(batch["vec_id"]), np.asarray(batch["label"])
                width = len(batch["vector"].flatten()) // len(ids)
                for rows in found(best, ids, labels, matrix(batch["vector"], width)):
                    best.add(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.slot, best.score, best.id)],
                                         names=["slot", "score", "id"])

    order = Window.partitionBy("slot").orderBy(F.desc("score"), "id")
    return (points.mapInArrow(kept, "slot long, score long, id long")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size))


def mine_block(points: DataFrame, anchors: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Negatives for one block of anchors, small enough to be sent to every task."""
    held = anchors.toArrow().sort_by("vec_id")
    anchor_ids, anchor_labels = np.asarray(held["vec_id"]), np.asarray(held["label"])
    width = len(held["vector"].combine_chunks().flatten()) // len(held)
    anchor_vectors = matrix(held["vector"].combine_chunks(), width)

    def same_label(best, ids, labels, vectors):
        least = best.least(len(anchor_ids))
        for label in np.unique(labels):
            own, others = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
            if len(own):
                scores = strassen(anchor_vectors[own], vectors[others].T)
                good = (scores >= least[own, None]) & (ids[others] != anchor_ids[own, None])
                a, c = np.nonzero(good)
                yield own[a], scores[a, c], ids[others[c]]

    first = best_of_all(points, positives, same_label).toArrow().sort_by([("slot", "ascending"), ("rank", "ascending")])
    anchor, rank = np.asarray(first["slot"]), np.asarray(first["rank"])
    positive_ids, high = np.asarray(first["id"]), np.asarray(first["score"])
    low = -(-least_percent * high // 100)

    def in_window(best, ids, labels, vectors):
        scores = strassen(anchor_vectors, vectors.T)
        scores[anchor_labels[:, None] == labels] = np.iinfo(np.int64).min
        least = np.maximum(best.least(len(anchor)), low)
        for k in range(1, positives + 1):
            slots = np.flatnonzero(rank == k)
            mine = scores[anchor[slots]]
            a, c = np.nonzero((mine >= least[slots, None]) & (mine <= high[slots, None]))
            yield slots[a], mine[a, c], ids[c]

    spark = points.sparkSession
    pairs = spark.createDataFrame([*zip(
        range(len(anchor)), anchor_ids[anchor].tolist(), positive_ids.tolist(), high.tolist())],
        "slot long, anchor_id long, positive_id long, positive_score long")
    return best_of_all(points, negatives, in_window).join(pairs, "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mine_hard_negatives(rows: DataFrame, anchors: str, scale: int = 256, positives: int = 5,
                        negatives: int = 5, least_percent: int = 80) -> DataFrame:
    """For each anchor and each of its closest rows of the same label, the closest rows of
    other labels that score no more than that positive and at least ``least_percent`` of it.

    ``rows`` needs vec_id (unique), label (whole numbers) and embedding, all of one dimension;
    other columns are ignored. ``anchors`` is a condition on these columns that picks the
    anchors. The score is the inner product of the vectors in whole multiples of 1/scale.
    Rows with a null id or label, or a vector that is null or has null or non-finite entries,
    take no part. Ties go to the smaller vec_id. Anchors without a positive, and positives
    without a negative in the window, have no rows; nor has an empty table.
    """
    points = staged(rows.select("vec_id", "label", fixed_point(F.col("embedding"), scale).alias("vector"),
                                F.expr(anchors).alias("anchor"))
                    .where("vec_id is not null and label is not null and size(vector) > 0")
                    .withColumns({"vec_id": F.col("vec_id").cast("long"), "label": F.col("label").cast("long")}),
                    "points")
    picked = points.where("anchor").drop("anchor")
    candidates = points.drop("anchor")
    blocks = ceil(picked.count() / BLOCK_ANCHORS)
    spark = rows.sparkSession
    found = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                      "positive_score long, negative_score long")
    for block in range(blocks):
        part = picked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block)
        if not part.isEmpty():
            found = found.union(staged(mine_block(candidates, part, positives, negatives, least_percent), "negatives"))
    return found
