"""Streaming inputs: the recharge topic and the text line stream.

A live topic comes from the broker (``topup.sources.topic.subscribe``). An
archived topic is a folder of landed Parquet files, read in the order the
files were landed; each landed file is a unit of a micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup.schemas import DEFAULT_TOPIC, ENVELOPE_SCHEMA, LINE_SCHEMA


def land_records(records: DataFrame, path: str, files: int) -> None:
    """Land records as ``files`` files in the order of their offsets, each record once.

    Exact copies go before anything is written, also those of records that are landed under
    ``path`` already, so that a stream of the files needs neither state nor a watermark to
    tell them apart and a record of any age counts.
    """
    spark, key = records.sparkSession, ["topic", "partition", "offset"]
    once = records.select(*ENVELOPE_SCHEMA.names).dropDuplicates(key)
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        ends = records.agg(F.min("offset").alias("a"), F.max("offset").alias("b")).first()
        landed = spark.read.schema(ENVELOPE_SCHEMA).parquet(path).where(
            F.col("offset").between(ends["a"], ends["b"])).select(*key)
        once = once.join(landed, key, "left_anti").select(*ENVELOPE_SCHEMA.names)
    (once.repartitionByRange(files, "offset").sortWithinPartitions("offset")
     .write.mode("append").parquet(path))


def landed_stream(spark: SparkSession, path: str, schema=ENVELOPE_SCHEMA,
                  files_per_trigger: int | None = 1) -> DataFrame:
    """Stream Parquet files landed under ``path`` (a folder or a glob).

    Files are taken oldest first; ``files_per_trigger`` bounds a micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(files_per_trigger))
    return reader.parquet(path)


def topic_records(stream: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic, of any age.

    The stream must deliver each (partition, offset) once, as a broker subscription does and
    as files written by :func:`land_records` do.
    """
    return stream.where(F.col("topic") == F.lit(topic))


def line_files_stream(spark: SparkSession, path: str,
                      files_per_trigger: int | None = 1) -> DataFrame:
    """Stream landed line tables ``(line_id, received_at, value)``."""
    return landed_stream(spark, path, LINE_SCHEMA, files_per_trigger)


def text_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream plain text files, one row per line, as a ``value`` column."""
    return spark.readStream.text(path)


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP socket; not replayable, so use it for previews only."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", str(port)).load())
