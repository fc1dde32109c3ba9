"""The topic archive: every landed record once, filed by topic and arrival date, and its ledger.

Which offsets the archive holds is kept as one bitmap for each slice of 32,768 offsets and arrival
date. Bitmaps of a slice merge by a bitwise or, so a batch looks only at the slices that it brings
offsets of, and records that are landed again are recognised without reading the archive. The same
rows carry the counts that the ledger adds up.

A batch first files its new records in folders of its own, notes their name, and then publishes its
slices. Readers take only folders noted last for a batch whose slices are published, so what a
batch filed before it was stopped is never read. One archive is written by one job at a time.

Folders under the job's ``out``: ``archive`` (the records), ``filed`` (each batch's name for its
folders) and ``coverage`` (the slices), both published tables, and ``offsets`` (the offsets that
each batch read).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topup.operators import audits
from topup.schemas import ENVELOPE_SCHEMA
from topup.sinks import store
from topup.sinks.published import PublishedTable
from topup.streaming.jobs import JobSettings, on_persisted, publish_batch, start_query

# Offsets of a slice: the bits of one bitmap, as Spark's bitmap functions have them.
SLICE_BITS = 15
SLICE = 1 << SLICE_BITS

SLICE_KEY = ("topic", "partition", "slice", "arrival_date")

FILED_SCHEMA = T.StructType([
    *ENVELOPE_SCHEMA.fields,
    T.StructField("filed_topic", T.StringType()), T.StructField("arrival_date", T.DateType()),
    T.StructField("attempt", T.StringType())])


def slice_of(offset: str) -> Column:
    return F.shiftright(offset, SLICE_BITS)


def bit_of(offset: str) -> Column:
    return F.col(offset).bitwiseAND(F.lit(SLICE - 1))


def byte_at(bitmap: str, bit: Column) -> Column:
    """The byte of a bitmap that holds ``bit``, as a number."""
    byte = F.substring(F.col(bitmap), F.shiftright(bit, 3).cast("int") + 1, F.lit(1))
    return F.conv(F.hex(byte), 16, 10).cast("int")


def has_bit(bitmap: str, bit: Column) -> Column:
    place = bit.bitwiseAND(F.lit(7)).cast("int")
    return F.coalesce(F.getbit(byte_at(bitmap, bit), place) == 1, F.lit(False))


def bits_up_to(bitmap: str, bit: Column) -> Column:
    """How many bits are set in a bitmap up to and including ``bit``."""
    whole = F.substring(F.col(bitmap), F.lit(1), F.shiftright(bit, 3).cast("int"))
    mask = (F.pow(F.lit(2), bit.bitwiseAND(F.lit(7)) + 1) - 1).cast("int")
    return F.bitmap_count(whole) + F.bit_count(byte_at(bitmap, bit).bitwiseAND(mask))


def coverage_table(spark: SparkSession, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out.rstrip('/')}/coverage", SLICE_KEY)


def filed_table(spark: SparkSession, out: str) -> PublishedTable:
    return PublishedTable(spark, f"{out.rstrip('/')}/filed", ("run", "batch_id"))


def slices_of(records: DataFrame) -> DataFrame:
    """Per slice and arrival date: rows landed, first and last offset, and the bitmap of offsets."""
    return records.groupBy(*SLICE_KEY).agg(
        F.count(F.lit(1)).alias("landed"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.bitmap_construct_agg(bit_of("offset")).alias("offsets"))


def merged_slices(slices: DataFrame) -> DataFrame:
    return slices.groupBy(*SLICE_KEY).agg(
        F.sum("landed").alias("landed"), F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"), F.bitmap_or_agg("offsets").alias("offsets"))


def unseen_records(records: DataFrame, slices: DataFrame) -> DataFrame:
    """The records whose offsets ``slices`` lack, each once.

    Rows are shuffled by slice for the join; copies are then told apart where they lie.
    """
    key = ["topic", "partition", "slice"]
    seen = slices.groupBy(*key).agg(F.bitmap_or_agg("offsets").alias("_seen"))
    return (records.join(seen, key, "left").where(~has_bit("_seen", bit_of("offset"))).drop("_seen")
            .dropDuplicates([*key, "offset"]))


def start_topic_archive(records: DataFrame, settings: JobSettings) -> StreamingQuery:
    """Archive every record of the stream, of any topic, that the archive does not hold yet.

    The stream may deliver copies of a record, also in later batches and runs. Copies are equal in
    all columns and are counted in the ledger only.
    """
    spark = records.sparkSession
    coverage, filed, run = coverage_table(spark, settings.out), filed_table(spark, settings.out), settings.checkpoint
    day = F.date_from_unix_date(F.expr("int(unix_micros(timestamp) div 86400000000)"))
    placed = records.select(*ENVELOPE_SCHEMA.names, slice_of("offset").alias("slice"), day.alias("arrival_date"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        def work(b: DataFrame) -> None:
            store.write_batch(audits.offset_ranges(b), settings.path("offsets"), batch_id, skip_empty=False)
            if coverage.last_batch(run) >= batch_id:
                return
            change = slices_of(b)
            held = change.limit(0)
            if coverage.state()[0]:
                ends = b.agg(F.min("slice").alias("a"), F.max("slice").alias("b")).first()
                held = (coverage.read().where(F.col("slice").between(ends["a"], ends["b"]))
                        .join(change.select("topic", "partition", "slice").distinct(),
                              ["topic", "partition", "slice"], "left_semi").select(change.columns))
            attempt = uuid.uuid4().hex
            (unseen_records(b, held).drop("slice")
             .withColumns({"filed_topic": F.col("topic"), "attempt": F.lit(attempt)})
             .write.mode("append").partitionBy("filed_topic", "arrival_date", "attempt").parquet(settings.path("archive")))
            publish_batch(filed, spark.createDataFrame(
                [(run, batch_id, attempt)], "run string, batch_id long, attempt string"), settings, batch_id)
            publish_batch(coverage, merged_slices(held.unionByName(change)), settings, batch_id)
        on_persisted(batch, work)

    return start_query(placed, "archive", settings, handle, mode="append")


def archived_records(spark: SparkSession, out: str) -> DataFrame:
    """The archived records with their arrival date, each once; filters on ``filed_topic`` and
    ``arrival_date`` read only the folders that they name."""
    runs = [(run, last) for run, (last, _) in coverage_table(spark, out).state()[1]["writers"].items()]
    complete = (filed_table(spark, out).read().join(spark.createDataFrame(runs, "run string, last long"), "run")
                .where("batch_id <= last").select("attempt"))
    filed = spark.read.schema(FILED_SCHEMA).parquet(f"{out.rstrip('/')}/archive")
    return filed.join(complete, "attempt", "left_semi").drop("attempt")


def archive_ledger(spark: SparkSession, out: str) -> DataFrame:
    """Per topic, partition and arrival date what the archive holds and lacks.

    ``missing`` counts the offsets between a date's first and last that no date has. It follows
    from the ranks of those two among all of the partition's offsets, which the slices give.
    """
    part, slices = ["topic", "partition"], coverage_table(spark, out).read()
    dates = slices.groupBy(*part, "arrival_date").agg(
        F.sum("landed").alias("landed"), F.sum(F.bitmap_count("offsets")).alias("records"),
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
    earlier = Window.partitionBy(*part).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.groupBy(*part, "slice").agg(F.sum(F.bitmap_count("offsets")).alias("_n")).select(
        *part, "slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    ends = dates.select(*part, F.explode(F.array("first_offset", "last_offset")).alias("offset")).distinct()
    ranks = (ends.withColumn("slice", slice_of("offset")).join(slices, [*part, "slice"])
             .groupBy(*part, "slice", "offset").agg(F.sum(bits_up_to("offsets", bit_of("offset"))).alias("_within"))
             .join(before, [*part, "slice"]).select(*part, "offset", (F.col("_before") + F.col("_within")).alias("_rank")))
    first = ranks.select(*part, F.col("offset").alias("first_offset"), F.col("_rank").alias("_first"))
    last = ranks.select(*part, F.col("offset").alias("last_offset"), F.col("_rank").alias("_last"))
    missing = (F.col("last_offset") - F.col("first_offset")) - (F.col("_last") - F.col("_first"))
    return dates.join(first, [*part, "first_offset"]).join(last, [*part, "last_offset"]).select(
        *part, "arrival_date", "landed", "records", "first_offset", "last_offset", missing.alias("missing"))
