"""The message topic: the landed archive, live broker subscriptions, and publishing.

The landed archive is a table of envelopes ``(topic, partition, offset, key,
value, timestamp)``. Exact copies of a record may occur in it and are
collapsed by ``(partition, offset)``; a broker subscription cannot deliver
copies and needs no such step.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup.operators.joins import size_checked_broadcast
from topup.schemas import DEFAULT_TOPIC

ENVELOPE = ("topic", "partition", "offset", "key", "value", "timestamp")


def spread_small_input(records: DataFrame) -> DataFrame:
    """Spread a landed topic over the cluster when its scan has too few splits.

    A large archive has far more splits than cores and is returned as is. A
    small or unsplittable one (a single row group, say) would be decoded by
    one task; it is then hash-partitioned by ``(partition, offset)``, which
    also places copies of a record together, so the later copy removal
    needs no shuffle of its own.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    if records.rdd.getNumPartitions() >= cores:
        return records
    return records.repartition(cores, "partition", "offset")


def landed_records(archive: DataFrame, topic: str = DEFAULT_TOPIC,
                   columns=ENVELOPE) -> DataFrame:
    """Each record of one topic once, with its own values unchanged.

    Copies of a record are identical rows, so a hash ``distinct`` over the
    wanted columns (which must include partition and offset) removes them
    without sorting the topic.
    """
    return archive.where(F.col("topic") == F.lit(topic)).select(*columns).distinct()


def records_from_positions(records: DataFrame, positions: DataFrame,
                           topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records at or after their partition's saved position.

    Partitions without a position start at the earliest offset; positions of
    other topics, or of partitions without records, change nothing. The
    positions table has one row per partition, so it is broadcast after a
    size check.
    """
    start = (positions.where(F.col("topic") == F.lit(topic))
             .groupBy("partition").agg(F.max("offset").alias("_start")))
    joined = records.join(size_checked_broadcast(start), "partition", "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop(
        "_start")


def starting_offsets(positions: DataFrame, partitions: list[int],
                     topic: str = DEFAULT_TOPIC) -> str:
    """Broker ``startingOffsets`` JSON that names each of the topic's ``partitions`` once.

    A partition without a saved position starts at the earliest offset (-2); positions of
    partitions that the topic does not have are left out. The positions table has one row
    for each partition, so it is read here.
    """
    saved = {r["partition"]: r["offset"] for r in
             positions.where(F.col("topic") == F.lit(topic))
             .groupBy("partition").agg(F.max("offset").alias("offset")).collect()}
    return json.dumps({topic: {str(p): saved.get(p, -2) for p in sorted(set(partitions))}})


def envelope_from_broker(df: DataFrame) -> DataFrame:
    """Project a broker source's rows (binary key and value) to the envelope."""
    return df.select(
        F.col("topic").cast("string"), F.col("partition").cast("int"),
        F.col("offset").cast("bigint"), F.col("key").cast("string"),
        F.col("value").cast("string"), F.col("timestamp").cast("timestamp"))


def subscribe(spark: SparkSession, brokers: str, topic: str = DEFAULT_TOPIC,
              starting: str = "earliest", max_offsets_per_trigger: int | None = None
              ) -> DataFrame:
    """A streaming subscription to one topic, as envelopes.

    ``starting`` is ``earliest``, ``latest`` or a ``startingOffsets`` JSON
    such as ``starting_offsets`` builds. Needs the Spark Kafka connector on
    the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return envelope_from_broker(reader.load())


def record_lines(records: DataFrame) -> DataFrame:
    """Each record as one JSON text line with all its metadata.

    Nulls are written as JSON null and the timestamp as ISO-8601 UTC with
    milliseconds; the session must run in UTC (see ``topup.session.use_utc``).
    """
    ts = F.date_format(F.col("timestamp"), "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    body = F.to_json(F.struct(
        F.col("topic"), F.col("partition"), F.col("offset"), ts.alias("timestamp"),
        F.col("key"), F.col("value")), {"ignoreNullFields": "false"})
    return records.select("partition", "offset", body.alias("line"))


def publish_rows(rows: DataFrame, id_col: str, topic: str, partitions: int,
                 value_col: str = "value") -> DataFrame:
    """Messages for a table: empty key, partition = id modulo ``partitions``."""
    return rows.select(
        F.lit(topic).alias("topic"),
        F.pmod(F.col(id_col), F.lit(partitions)).cast("int").alias("partition"),
        F.lit("").alias("key"), F.col(value_col).cast("string").alias("value"),
        F.col(id_col).cast("bigint").alias(id_col))


def write_to_broker(messages: DataFrame, brokers: str) -> None:
    """Send messages to the broker, each to its own partition, with their headers if they have any."""
    columns = [c for c in ("topic", "partition", "key", "value", "headers") if c in messages.columns]
    (messages.select(*columns).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).save())


def write_partition_folders(messages: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Land messages as Parquet folders, one per partition (offline form of a topic)."""
    messages.write.mode(mode).partitionBy("partition").parquet(path)
