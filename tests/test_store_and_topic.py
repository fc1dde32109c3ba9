"""Store reads and writes, and the topic helpers."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fixtures import envelopes, lines
from topup.plans import store as store_plans
from topup.schemas import COUNTER_STORE_SCHEMA, POSITIONS_SCHEMA
from topup.sinks import store
from topup.sources import topic


def counter_rows(spark, rows):
    t0 = dt.datetime(2025, 6, 1)
    return spark.createDataFrame(
        [(k, f, v, b, t0 + dt.timedelta(seconds=s)) for k, f, v, b, s in rows],
        COUNTER_STORE_SCHEMA)


def test_batch_write_is_idempotent(spark, run_dir):
    df = spark.createDataFrame([("k", "f", "1")], "key string, field string, value string")
    store.write_counter_batch(df, f"{run_dir}/c", 0)
    store.write_counter_batch(df, f"{run_dir}/c", 0)
    assert store.read_batches(spark, f"{run_dir}/c").count() == 1
    assert not store.write_batch(df.limit(0), f"{run_dir}/c", 1)


def test_versions_replace_atomically(spark, run_dir):
    root = f"{run_dir}/t"
    store.write_version(spark, spark.range(3), root)
    store.write_version(spark, spark.range(5), root)
    assert store.read_current(spark, root).count() == 5


def test_compaction_plan_over_the_store_table(spark, data_dir):
    folder = f"{data_dir}/odd"
    compacted = store_plans.counter_store_compaction(spark, folder)
    assert compacted.count() == compacted.select("key", "field").distinct().count()


def test_record_lines_round_trip(spark):
    df = envelopes(spark, ['{"a": 1}', None])
    back = topic.record_lines(df).collect()
    parsed = [json.loads(r["line"]) for r in back]
    assert {p["offset"]: p["value"] for p in parsed} == {0: '{"a": 1}', 1: None}
    assert parsed[0]["timestamp"] == "2017-04-14T00:00:00.000Z"
    assert parsed[0]["key"] is None and "key" in parsed[0]


def test_records_from_positions(spark):
    df = envelopes(spark, ["x"] * 5, partition=0).unionByName(
        envelopes(spark, ["y"] * 3, partition=1))
    pos = spark.createDataFrame([("recharge", 0, 3), ("recharge", 9, 0), ("other", 1, 2)],
                                POSITIONS_SCHEMA)
    kept = topic.records_from_positions(df, pos)
    got = sorted((r["partition"], r["offset"]) for r in kept.collect())
    assert got == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2)]
    assert json.loads(topic.starting_offsets(pos, [0, 1])) == {"recharge": {"0": 3, "1": -2}}


def test_publish_rows_partition_is_non_negative_modulo(spark):
    df = lines(spark, ["a", "b", "c", "d"]).withColumn("line_id", F.col("line_id") - 2)
    out = topic.publish_rows(df, "line_id", "lines", 3).collect()
    assert sorted((r["line_id"], r["partition"]) for r in out) == [(-2, 1), (-1, 2), (0, 0), (1, 1)]
    assert {r["key"] for r in out} == {""}


def test_broker_projection(spark):
    raw = spark.createDataFrame(
        [(bytearray(b"k"), bytearray(b"v"), "recharge", 1, 7, dt.datetime(2025, 6, 1), 0)],
        "key binary, value binary, topic string, partition int, offset long, "
        "timestamp timestamp, timestampType int")
    r = topic.envelope_from_broker(raw).first()
    assert (r["key"], r["value"], r["partition"], r["offset"]) == ("k", "v", 1, 7)


def test_redis_writer_pipelines_every_row(spark, run_dir):
    import os
    import uuid
    out = f"{run_dir}/redis"
    os.makedirs(out)

    class FakePipeline:
        """Records commands in a file per task; made up for the test, not a real client."""

        def __init__(self, path):
            self.path, self.commands = path, []

        def hset(self, key, field, value):
            self.commands.append(["hset", key, field, value])

        def execute(self):
            with open(self.path, "a") as f:
                for c in self.commands:
                    f.write(json.dumps(c) + "\n")
            self.commands = []

    class Client:
        def pipeline(self, transaction=False):
            return FakePipeline(f"{out}/{uuid.uuid4().hex}.jsonl")

    entries = spark.createDataFrame([(f"k{i % 3}", f"f{i}", str(i)) for i in range(50)],
                                    "key string, field string, value string").repartition(4)
    store.publish_to_redis(entries, Client, batch_size=7)
    sent = [json.loads(line) for name in os.listdir(out) for line in open(f"{out}/{name}")]
    assert sorted(c[2] for c in sent) == sorted(f"f{i}" for i in range(50))
