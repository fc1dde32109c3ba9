"""Groups of documents that links between their shingle sets join, from texts to group ids."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.llm.cells import bounded_cells
from topup.llm.close_sets import CloseSets
from topup.llm.components import connected_components
from topup.llm.postings import BATCH_SETS, KINDS, packed, regions
from topup.llm.shingles import set_digest, shingle_hashes
from topup.llm.staging import staged

PRINT = ("doc_id long, version long, n_shingles long, set_id long, batch long, place int, "
         "need int, next_need int, bucket int, places array<short>, marks array<int>")
NO_PACKET, NO_PRINT = 3, 8  # columns that a print leaves empty, and a packet


def set_prints(docs: DataFrame, size: int, marks_of: Callable) -> DataFrame:
    """Per document the size and digest of its set, its place in a batch and how many marks of
    each kind it needs; and packets with the marks of all sets of a batch.

    Marks are left out where a task has met the set before.
    """

    def prints(batches):
        import pyarrow as pa
        import xxhash

        schema = pa.schema([pa.field(n, t) for n, t in zip(
            [c.split()[0] for c in PRINT.split(", ")],
            [*[pa.int64()] * 5, *[pa.int32()] * 4, pa.list_(pa.int16()), pa.list_(pa.int32())])])
        met = set()
        for batch in (b.slice(at, BATCH_SETS) for b in batches for at in range(0, len(b), BATCH_SETS)):
            sizes, ids, needs, posted = [], [], [], [(0, np.empty(0, np.int64))]
            for row, text in enumerate(batch["text"].to_pylist()):
                hashes = shingle_hashes(text, size)
                set_id = set_digest(hashes)
                found = [] if not len(hashes) or set_id in met else marks_of(hashes)
                met.add(set_id)
                sizes.append(len(hashes))
                ids.append(set_id if len(hashes) else None)
                needs.append([*(need for need, _ in found), None, None][:2])
                posted += [(KINDS * row + kind, marks) for kind, (_, marks) in enumerate(found)]
            # Batches with one number hold the same sets at the same places.
            number = np.uint64(xxhash.xxh3_64_intdigest(np.array([i or 0 for i in ids], np.int64).tobytes()))
            number = int(number.view(np.int64))
            columns = [batch["doc_id"], batch["version"], sizes, ids, [number] * len(ids), range(len(ids)),
                       [n for n, _ in needs], [n for _, n in needs]]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, schema.types)]
                + [pa.nulls(len(ids), t) for t in schema.types[-NO_PACKET:]], schema=schema)
            buckets, ends, places, marks = packed(posted)
            many = len(buckets)
            yield pa.RecordBatch.from_arrays(
                [pa.array([number] * many, t) if n == "batch" else pa.nulls(many, t)
                 for n, t in zip(schema.names[:NO_PRINT], schema.types)]
                + [pa.array(buckets), *(pa.ListArray.from_arrays(ends, v) for v in (places, marks))], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"),
                       "text").mapInArrow(prints, PRINT)


def links_in_cells(cells: DataFrame, size: int, percent: int, join: Callable) -> DataFrame:
    """The links that ``join`` finds among the texts of each cell."""

    def found(table):
        import pyarrow as pa

        texts = dict(zip(table["set_id"].to_pylist(), table["text"]))
        sets = CloseSets(np.fromiter(texts, np.int64, len(texts)),
                         [shingle_hashes(t.as_py(), size) for t in texts.values()], percent)
        join(sets, np.arange(len(texts)))
        a, b = zip(*sets.links) if sets.links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.groupBy("cell").applyInArrow(found, "a long, b long")


def grouped_documents(docs: DataFrame, size: int, percent: int, marks_of: Callable, join: Callable) -> DataFrame:
    """Per row of ``docs``: doc_id, version (a digest of the text), n_shingles, component_id and
    ``first``, the doc_id and version of the first document of its group.

    ``marks_of(hashes)`` gives the marks by which close sets find each other, as (needed,
    marks) for one or two kinds; ``join(sets, members)`` links the sets of a region.
    """
    written = staged(set_prints(docs, size, marks_of), "set-prints")
    prints = written.where("bucket is null")
    owners = prints.selectExpr("batch", "set_id", f"stack({KINDS}, place * {KINDS}, 0, need, place * {KINDS} + 1, 1, "
                               "next_need) as (place, kind, need)").where("need is not null")
    near = staged(regions(written.where("bucket is not null"), owners), "regions")
    holder = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    sets = prints.where("set_id is not null").groupBy("set_id").agg(
        F.min(holder).alias("first"), F.max("n_shingles").alias("n"))
    wanted = near.join(sets, "set_id").select("region", "set_id", "n", "first.doc_id", "first.version")
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest"), "text")
    members = staged(wanted.join(texts, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("version") == F.col("digest")))
                     .select("region", "set_id", "n", "text"), "related-texts")
    cells, links = bounded_cells(members, size, percent)
    found = links_in_cells(cells, size, percent, join)
    groups = staged(connected_components(found if links is None else found.union(links)), "groups")

    grouped = sets.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id")).select("set_id", "component", "first")
    first = grouped.groupBy("component").agg(F.min("first").alias("first"))
    named = grouped.select("set_id", "component").join(first, "component").select("set_id", "first")
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "version")
    return prints.select("doc_id", "version", "n_shingles", "set_id").join(named, "set_id", "left").select(
        "doc_id", "version", "n_shingles", F.coalesce("first", own).alias("first")).withColumn(
        "component_id", F.col("first.doc_id"))


def one_of_each_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """The first document of each group, and all documents without words, with all columns."""
    # One key column of one type, also in what may be null, for both steps, so that the texts are shuffled once.
    kept = groups.where("n_shingles = 0 or (version = first.version and doc_id <=> first.doc_id)") \
        .select(F.struct(F.col("doc_id").alias("id"), F.coalesce("version", F.lit(0)).alias("digest")).alias("key"),
                (F.col("n_shingles") == 0).alias("blank")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("digest")).alias("key"))
    rows = rows.join(kept, "key")
    # Rows without words are all different.
    once = F.when(F.col("blank"), F.monotonically_increasing_id())
    return rows.withColumn("once", once).dropDuplicates(["key", "once"]).select("row.*")
