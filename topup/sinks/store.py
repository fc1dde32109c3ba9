"""Publishing results so that retries and restarts keep them right.

Streaming jobs keep their running totals in Spark's checkpointed state and
publish *absolute* values, never increments. Each micro-batch writes the
rows it changed to its own folder ``<root>/batch_id=N``, overwriting it, so
a batch that is run again after a failure writes the same folder again and
changes nothing. Readers take the row of the highest batch per key.

A store written this way keeps one folder per batch; ``write_version`` and
``read_current`` give a compacted copy that replaces the old one atomically.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch(df: DataFrame, root: str, batch_id: int, skip_empty: bool = True) -> bool:
    """Overwrite ``<root>/batch_id=N`` with ``df``.

    With ``skip_empty`` an empty frame writes nothing, at the cost of one
    more job; without it an empty frame writes an empty file with the schema.
    """
    if skip_empty and df.isEmpty():
        return False
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={int(batch_id)}")
    return True


def write_counter_batch(entries: DataFrame, root: str, batch_id: int,
                        skip_empty: bool = True) -> bool:
    """Write (key, field, value) entries of a batch as counter-store rows."""
    rows = entries.select("key", "field", F.col("value").cast("string"),
                          F.current_timestamp().alias("written_at"))
    return write_batch(rows, root, batch_id, skip_empty)


def board_entries_as_counters(boards: DataFrame) -> DataFrame:
    """Leaderboard rows (key, member, score) in the counter-store shape."""
    return boards.select("key", F.col("member").alias("field"),
                         F.format_string("%.1f", F.col("score")).alias("value"))


def read_batches(spark: SparkSession, root: str) -> DataFrame:
    """Every published row with its ``batch_id``."""
    df = spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")
    return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def latest_rows(published: DataFrame, key: Iterable[str]) -> DataFrame:
    """The row of the highest batch for every key; null key parts match each other."""
    key = list(key)
    others = [c for c in published.columns if c not in key and c != "batch_id"]
    latest = published.groupBy(*key).agg(
        F.max_by(F.struct(*others), "batch_id").alias("_r"))
    return latest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])


def read_latest(spark: SparkSession, root: str, key: Iterable[str]) -> DataFrame:
    return latest_rows(read_batches(spark, root), key)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def write_version(spark: SparkSession, df: DataFrame, root: str) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    The version is written in full first; then a one-line pointer file is
    replaced by a rename, which is atomic on HDFS and POSIX file systems, so
    readers see either the old version or the new one, never a mix.
    """
    version = f"v-{time.strftime('%Y%m%d%H%M%S')}-{int(time.time() * 1e6) % 1_000_000:06d}"
    path = f"{root.rstrip('/')}/{version}"
    df.write.mode("errorifexists").parquet(path)
    fs, _, jvm = _fs(spark, root)
    hadoop = jvm.org.apache.hadoop.fs
    tmp = hadoop.Path(f"{root.rstrip('/')}/_CURRENT.{version}")
    out = fs.create(tmp, True)
    out.write(bytearray(version.encode("utf-8")))
    out.close()
    target = hadoop.Path(f"{root.rstrip('/')}/_CURRENT")
    context = hadoop.FileContext.getFileContext(spark.sparkContext._jsc.hadoopConfiguration())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    context.rename(tmp, target, options)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    fs, _, jvm = _fs(spark, root)
    pointer = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/_CURRENT")
    if not fs.exists(pointer):
        return None
    stream = fs.open(pointer)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return f"{root.rstrip('/')}/{line.strip()}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no current version under {root}")
    return spark.read.parquet(path)


def publish_to_redis(entries: DataFrame, client_factory: Callable[[], object],
                     batch_size: int = 1000) -> None:
    """Write (key, field, value) entries to Redis hashes with pipelined ``HSET``.

    Each task opens one client from ``client_factory`` and sends its rows in
    pipelines of ``batch_size`` commands. Values are absolute, so a retried
    task writes the same values again.
    """
    def send(rows):
        client = client_factory()
        pipe = client.pipeline(transaction=False)
        n = 0
        for r in rows:
            pipe.hset(r["key"], r["field"], r["value"])
            n += 1
            if n % batch_size == 0:
                pipe.execute()
        pipe.execute()

    entries.select("key", "field", F.col("value").cast("string")).foreachPartition(send)


def publish_boards_to_redis(boards: DataFrame, client_factory: Callable[[], object],
                            batch_size: int = 1000) -> None:
    """Write (key, member, score) rows to Redis sorted sets with pipelined ``ZADD``."""
    def send(rows):
        client = client_factory()
        pipe = client.pipeline(transaction=False)
        n = 0
        for r in rows:
            pipe.zadd(r["key"], {r["member"]: float(r["score"])})
            n += 1
            if n % batch_size == 0:
                pipe.execute()
        pipe.execute()

    boards.select("key", "member", "score").foreachPartition(send)
