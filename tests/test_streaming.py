"""Streaming jobs over hand-written batches: stream equals batch, restarts, late events."""

import decimal

import pytest
from pyspark.sql import functions as F

from fixtures import PROVINCE_LINES, edge_messages, envelopes, lines
from topup.operators import kpis
from topup.operators.records import recharge_facts
from topup.sinks import store
from topup.sources.dimensions import dimension_from_lines
from topup.streaming import jobs
from topup.streaming.sources import (land_records, landed_stream,
                                     topic_records)

D = decimal.Decimal
MESSAGES = edge_messages()


def land(df, folder, i):
    df.coalesce(1).write.parquet(f"{folder}/c{i:05d}")


def land_messages(spark, folder, groups, start_chunk=0):
    """Land each group of message indexes as one chunk, offsets following the index."""
    for n, group in enumerate(groups):
        rows = [envelopes(spark, [MESSAGES[i]], start=i) for i in group]
        df = rows[0]
        for r in rows[1:]:
            df = df.unionByName(r)
        land(df, folder, start_chunk + n)


def settings(run_dir, **kw):
    return jobs.JobSettings(out=f"{run_dir}/out", checkpoint=f"{run_dir}/ck",
                            trigger="available-now", **kw)


@pytest.fixture(scope="module")
def dimension(spark):
    return dimension_from_lines(spark.createDataFrame([(v,) for v in PROVINCE_LINES], "value string"))


def daily(spark, out):
    rows = jobs.kpi_rows(spark, out).where("grain = 'day'").collect()
    return {r["day"]: (r["total"], r["success"], r["amount"], r["latency_ms"]) for r in rows}


EXPECTED_DAILY = {"20170412": (8, 7, D("8210.50"), 66927), "20170413": (1, 0, D("0.00"), 0)}


def run_kpis(spark, run_dir, dimension, **kw):
    s = settings(run_dir, **kw)
    records = topic_records(landed_stream(spark, f"{run_dir}/in/c*"))
    jobs.run_until_done(jobs.start_kpi_job(records, dimension, s))
    return s


def test_stream_equals_batch_and_survives_a_restart(spark, run_dir, dimension):
    land_messages(spark, f"{run_dir}/in", [[0, 1, 2], [3, 4, 5]])
    run_kpis(spark, run_dir, dimension)
    land_messages(spark, f"{run_dir}/in", [[6, 7, 8], [9, 10]], start_chunk=2)
    s = run_kpis(spark, run_dir, dimension)
    assert daily(spark, s.out) == EXPECTED_DAILY
    streamed = jobs.kpi_rows(spark, s.out)
    batch = kpis.name_grains(kpis.all_grains(recharge_facts(envelopes(spark, MESSAGES))),
                             dimension)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(
        map(tuple, batch.select(*streamed.columns).collect()), key=str)
    audit = store.read_batches(spark, f"{s.out}/offsets").orderBy("batch_id").collect()
    assert [(r["from_offset"], r["until_offset"]) for r in audit] == [(0, 3), (3, 6), (6, 9),
                                                                     (9, 11)]


def state_partitions(query):
    return {op.numShufflePartitions for p in query.recentProgress for op in p.stateOperators}


def test_totals_lie_in_a_bounded_number_of_partitions(spark, run_dir, dimension):
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    land_messages(spark, f"{run_dir}/in", [list(range(11))])
    records = topic_records(landed_stream(spark, f"{run_dir}/in/c*"))
    s = settings(run_dir)
    spark.conf.set(name, "70")
    try:
        query = jobs.start_kpis(records, dimension, s)
        assert spark.conf.get(name) == "70"
    finally:
        spark.conf.set(name, usual)
    jobs.run_until_done([query])
    assert state_partitions(query) == {64}
    assert daily(spark, s.out) == EXPECTED_DAILY


def test_late_event_updates_its_old_minute(spark, run_dir, dimension):
    land_messages(spark, f"{run_dir}/in", [list(range(10))])
    s = run_kpis(spark, run_dir, dimension)
    key = "grain = 'minute' AND day = '20170412' AND hour = '03' AND minute = '00'"
    assert jobs.kpi_rows(spark, s.out).where(key).first()["success"] == 2
    land_messages(spark, f"{run_dir}/in", [[10]], start_chunk=1)
    run_kpis(spark, run_dir, dimension)
    assert jobs.kpi_rows(spark, s.out).where(key).first()["success"] == 3


def test_empty_batch_writes_nothing_but_is_audited(spark, run_dir, dimension):
    land_messages(spark, f"{run_dir}/in", [[0]])
    s = run_kpis(spark, run_dir, dimension)
    before = daily(spark, s.out)
    land_messages(spark, f"{run_dir}/in", [[8]], start_chunk=1)
    run_kpis(spark, run_dir, dimension)
    assert daily(spark, s.out) == before
    audit = store.read_batches(spark, f"{s.out}/offsets").collect()
    assert sorted(r["from_offset"] for r in audit) == [0, 8]


def test_failure_after_a_write_is_replayed_exactly(spark, run_dir, dimension):
    land_messages(spark, f"{run_dir}/in", [[0, 1], [2, 3, 4], [5, 6, 7], [8, 9, 10]])
    failed = []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("made-up failure for the test")

    with pytest.raises(Exception):
        run_kpis(spark, run_dir, dimension, after_write=fail_once)
    s = run_kpis(spark, run_dir, dimension)
    assert failed == [1]
    assert daily(spark, s.out) == EXPECTED_DAILY


def test_copies_of_landed_records_count_once(spark, run_dir, dimension):
    land_records(envelopes(spark, MESSAGES, copies=(0, 1, 1)), f"{run_dir}/in/c0", 2)
    land_records(envelopes(spark, MESSAGES, copies=(2,)), f"{run_dir}/in/c0", 1)
    s = run_kpis(spark, run_dir, dimension)
    assert daily(spark, s.out) == EXPECTED_DAILY


def test_records_behind_another_partition_count(spark, run_dir, dimension):
    ahead = envelopes(spark, MESSAGES[:1], partition=1).withColumn(
        "timestamp", F.expr("timestamp + interval 20 days"))
    land(ahead, f"{run_dir}/in", 0)
    land(envelopes(spark, MESSAGES), f"{run_dir}/in", 1)
    s = run_kpis(spark, run_dir, dimension)
    total, *_ = daily(spark, s.out)["20170412"]
    assert total == EXPECTED_DAILY["20170412"][0] + 1
    audit = store.read_batches(spark, f"{s.out}/offsets").collect()
    assert sum(r["until_offset"] - r["from_offset"] for r in audit) == len(MESSAGES) + 1
