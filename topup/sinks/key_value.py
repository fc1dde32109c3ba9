"""Publishing counters and leaderboards to a Redis-like key-value store.

Values are absolute, and every group of fields carries the number of the change that wrote it
last. Both are written in one transaction, and a change with a smaller number is left out: a task
or batch that runs again late cannot put old totals over newer ones.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Groups into which the fields of a key are dealt, so that tasks share a very large one. Part of
# the stored format: a store must always be written with the same number.
GROUPS = 8
CHANGE_MARK = "#change:"


@dataclass(frozen=True)
class KeyValueStore:
    """Where to publish: ``connect`` opens a client in each task. It needs ``transaction``,
    ``scan_iter``, ``type``, ``hgetall`` and ``zrange`` as the client for Redis has them."""

    connect: Callable[[], object]
    commands: int = 1000

    def publish(self, entries: DataFrame, boards: DataFrame, change: int) -> None:
        """Write (key, field, value) entries to hashes and (key, member, score) rows to sorted
        sets as change number ``change``. Doing it again changes nothing."""
        connect, commands = self.connect, self.commands

        def send(rows):
            client = connect()
            for (key, group, ranked), fields in groupby(rows, lambda r: (r["key"], r["group"], r["ranked"])):
                mark = f"{key}{CHANGE_MARK}{group}"
                for part in batched(fields, commands):
                    def write(pipe):
                        last = pipe.get(mark)
                        pipe.multi()
                        if last is None or int(last) <= change:
                            if ranked:
                                pipe.zadd(key, {r["field"]: float(r["value"]) for r in part})
                            else:
                                pipe.hset(key, mapping={r["field"]: r["value"] for r in part})
                            pipe.set(mark, change)

                    client.transaction(write, mark)

        rows = entries.select("key", "field", F.col("value").cast("string"), F.lit(False).alias("ranked")).union(
            boards.select("key", "member", F.col("score").cast("string"), F.lit(True)))
        (rows.withColumn("group", F.pmod(F.crc32(F.col("field").cast("binary")), F.lit(GROUPS)))
         .repartition("key", "group").sortWithinPartitions("key", "group").foreachPartition(send))

    def read(self, spark: SparkSession, prefix: str) -> DataFrame:
        """All that the store holds under keys that begin with ``prefix``: kind ('hash' or
        'sorted_set'), key, field and value as text."""
        connect = self.connect

        def text(x) -> str:
            return x.decode() if isinstance(x, bytes) else str(x)

        def held(batches):
            import pyarrow as pa

            client = connect()
            for batch in batches:
                for key in batch["key"].to_pylist():
                    ranked = text(client.type(key)) == "zset"
                    pairs = client.zrange(key, 0, -1, withscores=True) if ranked else client.hgetall(key).items()
                    fields, values = zip(*((text(f), text(v)) for f, v in pairs))
                    yield pa.RecordBatch.from_pydict({
                        "kind": ["sorted_set" if ranked else "hash"] * len(fields),
                        "key": [key] * len(fields), "field": list(fields), "value": list(values)})

        keys = [(key,) for key in map(text, connect().scan_iter(match=f"{prefix}*")) if CHANGE_MARK not in key]
        return spark.createDataFrame(keys, "key string").mapInArrow(
            held, "kind string, key string, field string, value string")
