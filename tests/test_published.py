"""Published tables under compaction, replays, backfills and repairs, on values made up for the test."""

import functools
import json

import pytest
from pyspark.sql import functions as F

from fixtures import PROVINCE_LINES, edge_messages, envelopes
from topup.operators import kpis
from topup.operators.records import recharge_facts, rejected_messages
from topup.plans.backfill import backfill_kpis, counters_of, repair_counters
from topup.sinks import store
from topup.sinks.folder_client import FolderClient
from topup.sinks.key_value import KeyValueStore
from topup.sinks.published import PublishedTable
from topup.sources.dimensions import dimension_from_lines
from topup.streaming import jobs
from topup.streaming.sources import landed_stream, topic_records

MESSAGES = edge_messages()


def rows(spark, *pairs):
    return spark.createDataFrame(pairs, "k string, v long")


def values(table):
    return {r["k"]: r["v"] for r in table.read().collect()}


def test_readers_see_equal_values_before_during_and_after_compaction(spark, run_dir):
    table = PublishedTable(spark, f"{run_dir}/t", ["k"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.publish(rows(spark, ("a", 1), (None, 5)), "job", 0)
    table.publish(rows(spark, ("a", 2), ("b", 7)), "job", 1)
    before, want = table.read(), {"a": 2, "b": 7, None: 5}

    def meanwhile(current):
        assert values(table) == want
        PublishedTable(spark, f"{run_dir}/t", ["k"]).publish(rows(spark, ("b", 8)), "job", 2)
        return current

    table.rewrite(meanwhile)
    assert values(table) == {**want, "b": 8}
    assert {r["k"]: r["v"] for r in before.collect()} == want
    assert len(table.state()[1]["parts"]) == 2
    table.rewrite()
    assert len(table.state()[1]["parts"]) == 1 and values(table) == {**want, "b": 8}


def test_a_batch_again_changes_nothing_and_an_outdated_one_is_refused(spark, run_dir):
    table = PublishedTable(spark, f"{run_dir}/t", ["k"])
    table.publish(rows(spark, ("a", 1)), "job", 0)
    table.publish(rows(spark, ("a", 2)), "job", 1)
    table.publish(rows(spark, ("a", 2)), "job", 1)
    assert table.publish(rows(spark, ("a", 1)), "job", 0) is None
    assert values(table) == {"a": 2} and len(table.state()[1]["parts"]) == 2
    assert table.publish(rows(spark, ("a", 3)), "another job", 0)
    assert values(table) == {"a": 3}


@pytest.fixture(scope="module")
def dimension(spark):
    # Codes 100 and 999 share a name.
    return dimension_from_lines(spark.createDataFrame(
        [(v,) for v in [*PROVINCE_LINES, "999 " + PROVINCE_LINES[0][4:]]], "value string"))


def land(spark, run_dir, part, first, last):
    envelopes(spark, MESSAGES[first:last], start=first).coalesce(1).write.parquet(f"{run_dir}/in/{part}")


def run(spark, run_dir, dimension, files, checkpoint="ck", **kw):
    s = jobs.JobSettings(out=f"{run_dir}/out", checkpoint=f"{run_dir}/{checkpoint}", trigger="available-now", **kw)
    records = topic_records(landed_stream(spark, f"{run_dir}/in/{files}"))
    jobs.run_until_done([jobs.start_kpis(records, dimension, s)])
    return s.out


def batch_kpis(spark, dimension, messages=MESSAGES):
    return kpis.name_grains(kpis.all_grains(recharge_facts(envelopes(spark, messages))), dimension)


def same(a, b):
    return sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.select(a.columns).collect()), key=str)


def counters(spark, out):
    return jobs.counter_rows(spark, out).select("key", "field", "value")


def test_a_stream_goes_on_after_a_backfill(spark, run_dir, dimension):
    land(spark, run_dir, "a0", 0, 6)
    out = run(spark, run_dir, dimension, "a*")
    # A wrong value gets in; the archive puts it right, and a new run adds what came later.
    wrong = jobs.kpi_rows(spark, out).withColumn("total", F.col("total") + 100)
    jobs.kpi_table(spark, out).publish(wrong, "mistake", 0)
    archive = envelopes(spark, [*MESSAGES[:6], "no json"])
    for _ in range(2):
        backfill_kpis(spark, archive, dimension, out)
        assert same(jobs.kpi_rows(spark, out), batch_kpis(spark, dimension, MESSAGES[:6]))
        assert same(store.read_current(spark, f"{out}/rejected"), rejected_messages(archive))
    for part, first, last in (("b0", 6, 8), ("b1", 8, len(MESSAGES))):
        land(spark, run_dir, part, first, last)
        run(spark, run_dir, dimension, "b*", checkpoint="ck2", continue_published=True)
    assert same(jobs.kpi_rows(spark, out), batch_kpis(spark, dimension))
    assert same(counters(spark, out), counters_of(batch_kpis(spark, dimension)))


def test_repair_reports_and_mends_what_differs(spark, run_dir, dimension):
    archive, table = envelopes(spark, MESSAGES), jobs.counter_table(spark, run_dir)
    right = counters_of(batch_kpis(spark, dimension))
    stored = right.where("field != 'money'").withColumn(
        "value", F.when(F.col("field") == "time", "x").when(F.col("field") == "total", F.concat("value", F.lit(".0")))
        .otherwise(F.col("value")))
    others = [("rc:day:20170412", "gone", "1"), ("rc:day:20200101", "total", "9"), ("other:20170412", "total", "9")]
    stored = stored.union(spark.createDataFrame(others, stored.schema))
    table.publish(stored.withColumns({"batch_id": F.lit(3).cast("long"), "written_at": F.current_timestamp()}), "job", 3)
    found = {(r["key"][-8:], r["field"]): (r["stored"], r["expected"] is None) for r in
             repair_counters(spark, archive, dimension, run_dir).collect()}
    days = ("20170412", "20170413")
    assert found == {**{(d, "time"): ("x", False) for d in days}, **{(d, "money"): (None, False) for d in days},
                     ("20170412", "gone"): ("1", True)}
    kept = {(r["key"], r["field"]): float(r["value"]) for r in counters(spark, run_dir).collect()}
    assert kept == {**{(r["key"], r["field"]): float(r["value"]) for r in right.collect()},
                    ("rc:day:20200101", "total"): 9.0, ("other:20170412", "total"): 9.0}
    assert repair_counters(spark, archive, dimension, run_dir).isEmpty()


def test_the_job_publishes_to_a_key_value_store(spark, run_dir, dimension):
    held = KeyValueStore(functools.partial(FolderClient, f"{run_dir}/held"), commands=2)
    for part, first, last in (("a0", 0, 4), ("a1", 4, 9), ("a2", 9, len(MESSAGES))):
        land(spark, run_dir, part, first, last)
        run(spark, run_dir, dimension, "a*", key_value=held)
        if part == "a0":
            early = counters(spark, f"{run_dir}/out").collect()

    def now():
        return {(r["key"], r["field"]): float(r["value"]) for r in held.read(spark, "rc").collect()}

    want = {(r["key"], r["field"]): float(r["value"]) for r in counters_of(batch_kpis(spark, dimension)).collect()}
    assert now() == want
    # The first batch again, late: its totals are older and stay out.
    old = spark.createDataFrame(early, "key string, field string, value string")
    boards = F.col("key").contains("zsort")
    held.publish(old.where(~boards), old.where(boards).select("key", F.col("field").alias("member"), F.col(
        "value").cast("double").alias("score")), change=1)
    assert now() == want
    assert {r["kind"] for r in held.read(spark, "rc:pro-total-zsort").collect()} == {"sorted_set"}


@pytest.mark.parametrize("value,malformed", [
    ('{"serviceName":"a"},{}] junk', True), ('{"serviceName":"a"} , {"b":[1]} ] ', True), ('{"serviceName":"a"},{}]', True),
    ('{"serviceName":"a","x":[{"b":1},{"c":2}]}', False), (json.dumps({"serviceName": "},{}]"}), False)])
def test_text_after_the_object_is_malformed(spark, value, malformed):
    from topup.operators.records import decode_log
    assert decode_log(envelopes(spark, [value])).first()["malformed"] is malformed
