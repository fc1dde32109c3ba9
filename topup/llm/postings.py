"""Regions of sets that may be close, found from marks that close sets have in common.

There are about a hundred marks for each set, so they travel in packets: all marks of a batch of
sets that fall in one bucket, with the places of their sets in the batch. A mark then takes six
bytes, and only those that several sets have are looked up by their set.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.llm.components import connected_components
from topup.llm.staging import staged

# A set has marks of up to two kinds; its place in a batch, times two, is a 16-bit number.
KINDS = 2
BATCH_SETS = 1 << 14
BUCKET_BITS = 10


def packed(posted: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Buckets with marks, where the marks of each begin and end, and the places and marks.

    ``posted`` has marks (64-bit hashes) with the place that they belong to. The first bits of a
    mark are its bucket, and the next 32 stand for it there.
    """
    marks = np.concatenate([m for _, m in posted]).view(np.uint64)
    places = np.repeat(np.array([p for p, _ in posted], np.int16), [len(m) for _, m in posted])
    bucket = (marks >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    buckets, first = np.unique(bucket[order], return_index=True)
    short = (marks[order] >> np.uint64(32 - BUCKET_BITS)).astype(np.uint32).view(np.int32)
    return buckets, np.append(first, len(marks)).astype(np.int32), places[order], short


def regions(packets: DataFrame, owners: DataFrame) -> DataFrame:
    """``set_id`` and ``region`` of all sets that may have a close one, which is in the same region.

    ``packets`` has bucket, batch, places and marks; ``owners`` says which set, kind and need a
    place of a batch stands for. Two close sets have at least ``need`` marks of one kind in
    common, by the need of either. So a set with fewer marks that others have is alone; and when
    its marks are ranked by how many sets have them, the common ones cannot all come after its
    first (marks - need + 1). Only these bring sets together, which keeps out what everybody has.
    """
    # A mark is in one bucket, so the marks are unpacked and counted where their packets arrive.
    posts = packets.select("bucket", "batch", "places", "marks").repartition("bucket").select(
        "bucket", "batch", F.explode(F.arrays_zip("places", "marks")).alias("post")).select(
        "bucket", "batch", F.col("post.places").cast("int").alias("place"),
        F.expr("shiftleft(cast(bucket as long), 32) + post.marks").alias("mark"))
    several = posts.withColumn("n", F.count("*").over(Window.partitionBy("mark", "bucket"))).where("n > 1")
    shared = several.join(owners, ["batch", "place"]).select("set_id", "kind", "mark", "need", "n").distinct()
    own = Window.partitionBy("set_id", "kind")
    first = (staged(shared, "shared-marks")
             .withColumns({"marks": F.count("*").over(own), "rank": F.row_number().over(own.orderBy("n", "mark"))})
             .where("rank <= marks - greatest(need, 1) + 1").select("mark", "set_id"))
    hubs = first.withColumn("hub", F.min("set_id").over(Window.partitionBy("mark"))).where("hub != set_id")
    return connected_components(hubs.select(F.col("hub").alias("a"), F.col("set_id").alias("b")).distinct()) \
        .select(F.col("node").alias("set_id"), F.col("component").alias("region"))
