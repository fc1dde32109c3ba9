"""Bringing the texts of a region together in pieces that one task can hold.

A region of any size is cut into Voronoi cells around a few of its sets, the pivots. The
distance, one minus the Jaccard similarity, is a metric: if two sets are within e, the one
is at most 2 e farther from the other's nearest pivot than from its own. Sets that close to
a border are copied into the cells behind it, so no linked pair is parted. Sets linked to
the same pivot need no comparison with each other; a cell that is still too large is
compared block by block, the other sets with all.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.llm.shingles import shingle_hashes
from topup.llm.staging import staged

PIVOTS = 8
# A task compares about so many sets, or a thousand times as many shingles, at once.
CELL_SETS = 4096
# Longer sets are pivots only where a region has no others.
PIVOT_SHINGLES = 100_000


def within_reach(distances: np.ndarray, percent: int) -> np.ndarray:
    """Which cells (columns) a set (row) with these distances to the pivots belongs to."""
    return distances <= distances.min(axis=1, keepdims=True) + 2 * (100 - percent) / 100 + 1e-9


def assigned(large: DataFrame, size: int, percent: int) -> DataFrame:
    """The sets of large regions with the cells they belong to and the pivots they are linked to."""
    order = Window.partitionBy("region").orderBy(F.col("n") > PIVOT_SHINGLES, F.xxhash64("set_id"), "set_id")
    pivots = staged(large.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PIVOTS)
                    .groupBy("region").agg(F.collect_list(F.struct("set_id", "text")).alias("pivots")), "pivots")

    def placed(batches):
        import pyarrow as pa

        region, held = None, []
        for batch in batches:
            cells, near, core = [], [], []
            for key, text, about in zip(batch["region"].to_pylist(), batch["text"], batch["pivots"]):
                if key != region:
                    region = key
                    held = [(p["set_id"], shingle_hashes(p["text"], size)) for p in about.as_py()]
                    first = linked_pivots(held[0][1], held, percent)[1]
                distances, links = linked_pivots(shingle_hashes(text.as_py(), size), held, percent)
                cells.append(np.flatnonzero(within_reach(distances[None], percent)[0]).tolist())
                near.append([held[i][0] for i in links])
                core.append(bool(set(first) & set(links)))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("region", "set_id", "n", "text")), pa.array(cells, pa.list_(pa.int32())),
                 pa.array(near, pa.list_(pa.int64())), pa.array(core, pa.bool_())],
                names=["region", "set_id", "n", "text", "cells", "near", "core"])

    return large.select("region", "set_id", "n", "text").join(pivots, "region").mapInArrow(
        placed, "region long, set_id long, n long, text string, cells array<int>, near array<long>, core boolean")


def linked_pivots(hashes: np.ndarray, pivots: list, percent: int) -> tuple[np.ndarray, list[int]]:
    """Distances of a set to the pivots, and which of them it is linked to."""
    shared = np.array([len(np.intersect1d(hashes, p, assume_unique=True)) for _, p in pivots])
    union = np.array([len(p) for _, p in pivots]) + len(hashes) - shared
    return 1 - shared / union, np.flatnonzero(100 * shared >= percent * union).tolist()


def bounded_cells(members: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame | None]:
    """``cell``, ``set_id`` and ``text`` of pieces that a task can hold, in which every pair of
    linked sets meets or is joined by the links that come with them (``a``, ``b``).

    ``members`` has region, set_id, n (shingles) and text, and should be a written table.
    """
    weight = F.count("*") + F.sum("n") / 1000
    large = members.groupBy("region").agg(weight.alias("weight")).where(F.col("weight") > CELL_SETS)
    large = staged(large.select("region"), "large-regions")
    small = members.select(F.col("region").alias("cell"), "set_id", "text")
    if large.isEmpty():
        return small, None
    placed = staged(assigned(members.join(large, "region", "left_semi"), size, percent), "placed")
    in_cells = placed.withColumn("part", F.explode("cells"))
    other = F.when(~F.col("core"), F.lit(1))
    blocks = in_cells.groupBy("region", "part").agg(
        weight.alias("all"), (F.count(other) + F.coalesce(F.sum(other * F.col("n")), F.lit(0)) / 1000).alias("others"))
    split = F.col("all") > CELL_SETS
    blocks = blocks.where("others > 0").select(
        "region", "part", F.when(split, F.ceil(2 * F.col("all") / CELL_SETS)).otherwise(1).alias("columns"),
        F.when(split, F.ceil(2 * F.col("others") / CELL_SETS)).otherwise(1).alias("lines"))
    # Blocks of the others lie along the lines of a grid, blocks of all sets along its columns.
    dealt = in_cells.join(blocks, ["region", "part"]).selectExpr(
        "region", "part", "set_id", "text", "core", "lines", "columns",
        "pmod(xxhash64(set_id), lines) as line", "pmod(xxhash64(set_id, 1), columns) as column")
    places = F.expr("""array_distinct(concat(
        transform(sequence(0L, lines - 1), i -> struct(i as i, column as j)),
        if(core, array(), transform(sequence(0L, columns - 1), j -> struct(line as i, j as j)))))""")
    dealt = dealt.withColumn("place", F.explode(places)).select(
        F.xxhash64("region", "part", "place").alias("cell"), "set_id", "text")
    links = placed.select(F.col("set_id").alias("a"), F.explode("near").alias("b")).where("a != b")
    return small.join(large.withColumnRenamed("region", "cell"), "cell", "left_anti").union(dealt), links
