"""A file format for token ids: byte planes compressed block by block.

Ids are cut into blocks of a fixed size. A block's ids are transposed, so that all their
lowest bytes come first, then all second bytes and so on; each of the four planes is
compressed with zstandard on its own, and the nearly constant high planes shrink to a few
bytes. ``plane_sizes`` is the chunk index: the compressed size of every plane in file
order, by which a reader finds any block without decoding those before it.

The rows of the store are segments. A segment holds whole documents, in ascending order of
doc_id, with the number of ids of each. Segments are written by Spark's own file writer,
so a retried task leaves no half-written segment behind.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from topup.llm.tokens import encoder, slices

BLOCK_IDS = 16_384
SEGMENT_IDS = 1_000_000
PLANES = 4
LEVEL = 1

SEGMENT = """shard int, first_id long, n_ids long, doc_ids array<long>, doc_sizes array<long>,
             plane_sizes array<int>, planes binary"""


def shuffle_planes(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> tuple[list[int], bytes]:
    """Compressed planes of the ids, one after the other, and the size of each."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    parts = []
    for at in range(0, len(ids), block_ids):
        block = np.ascontiguousarray(ids[at:at + block_ids], "<u4")
        parts += [pack(plane.tobytes()) for plane in block.view(np.uint8).reshape(-1, PLANES).T]
    return [len(p) for p in parts], b"".join(parts)


def restore_planes(plane_sizes, planes: bytes) -> np.ndarray:
    """The ids that :func:`shuffle_planes` was given."""
    import zstandard

    unpack, at, blocks = zstandard.ZstdDecompressor().decompress, 0, []
    for k in range(0, len(plane_sizes), PLANES):
        rows = []
        for size in plane_sizes[k:k + PLANES]:
            rows.append(np.frombuffer(unpack(planes[at:at + size]), np.uint8))
            at += size
        blocks.append(np.ascontiguousarray(np.stack(rows, axis=1)).view("<u4").ravel())
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def write_token_ids(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the ids in ascending order of doc_id.

    ``docs`` needs doc_id and text; other columns are ignored. A null or empty text has
    the end id alone. Repeated doc_ids are kept, each with its own ids and in the order of
    their texts; a null doc_id comes first. An empty table gives an empty store.
    """

    def segments(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        shard, encode = TaskContext.get().partitionId(), encoder(tokenizer_file).encode
        first, held, doc_ids, sizes = 0, [], [], []

        def segment():
            ids = np.concatenate(held)
            plane_sizes, planes = shuffle_planes(ids)
            return pa.RecordBatch.from_pydict({
                "shard": pa.array([shard], pa.int32()), "first_id": pa.array([first], pa.int64()),
                "n_ids": pa.array([len(ids)], pa.int64()),
                "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                "doc_sizes": pa.array([sizes], pa.list_(pa.int64())),
                "plane_sizes": pa.array([plane_sizes], pa.list_(pa.int32())),
                "planes": pa.array([planes], pa.binary())}), len(ids)

        for batch in batches:
            keys = batch.column(0).to_pylist()
            for at, texts in slices(batch.column(1)):
                ids, counts = encode(texts)
                ends = np.cumsum(counts)
                held.append(np.insert(ids, ends, end_id))
                doc_ids += keys[at:at + len(texts)]
                sizes += (counts + 1).tolist()
                if sum(map(len, held)) >= SEGMENT_IDS:
                    row, n = segment()
                    yield row
                    first, held, doc_ids, sizes = first + n, [], [], []
        if held:
            yield segment()[0]

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(segments, SEGMENT).write.parquet(path))


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """Per document of a store: doc_id, start (ids of all documents before it), n_tokens
    and ids, the little-endian unsigned 32-bit integers as binary."""
    store = spark.read.schema(SEGMENT).parquet(path)

    def documents(batches):
        import pyarrow as pa

        for batch in batches:
            for row in batch.to_pylist():
                ids = restore_planes(row["plane_sizes"], row["planes"])
                ends = np.cumsum(row["doc_sizes"])
                starts = ends - row["doc_sizes"]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([row["shard"]] * len(ends), pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()),
                    "at": pa.array(starts + row["first_id"], pa.int64()),
                    "n_tokens": pa.array(row["doc_sizes"], pa.int64()),
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)],
                                    pa.binary())})

    # One row for each write task: its place in the order of all ids.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (store.groupBy("shard").agg(F.sum("n_ids").alias("n_ids"))
              .select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("base")))
    return (store.select("shard", "first_id", "doc_ids", "doc_sizes", "plane_sizes", "planes")
            .mapInArrow(documents, "shard int, doc_id long, at long, n_tokens long, ids binary")
            .join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("base") + F.col("at")).alias("start"), "n_tokens", "ids"))
