"""The archive, leaderboard and order status jobs under restarts, repeats and failures, on made-up records."""

import datetime as dt
import functools

import pytest
from pyspark.sql import functions as F

from fixtures import PROVINCE_LINES, edge_messages, envelopes, message
from topup.operators.records import recharge_facts
from topup.schemas import ENVELOPE_SCHEMA
from topup.sinks.published import PublishedTable
from topup.sources.dimensions import dimension_from_lines
from topup.sources.topic import write_partition_folders
from topup.streaming import archive, boards, jobs, orders
from topup.streaming.sources import landed_stream

START = dt.datetime(2017, 4, 12, 22, 0)


def settings(run_dir, checkpoint="ck", **kw):
    return jobs.JobSettings(out=f"{run_dir}/out", checkpoint=f"{run_dir}/{checkpoint}", trigger="available-now", **kw)


def land(spark, run_dir, part, rows):
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{run_dir}/in/{part}")


def tuples(df):
    return sorted(map(tuple, df.collect()), key=str)


# The archive.

def record(offset, topic="recharge", partition=0):
    """Made-up record that arrives ten minutes after the one before; every third value is unreadable."""
    return (topic, partition, offset, None, None if offset % 3 == 0 else f"value {offset}",
            START + dt.timedelta(minutes=10 * (offset % 1000)))


def ledger_of(landed):
    """The ledger by plain Python."""
    out, present = [], {}
    for r in landed:
        present.setdefault(r[:2], set()).add(r[2])
    for topic, partition, date in {(*r[:2], r[5].date()) for r in landed}:
        rows = [r[2] for r in landed if r[:2] == (topic, partition) and r[5].date() == date]
        lo, hi = min(rows), max(rows)
        out.append((topic, partition, date, len(rows), len(set(rows)), lo, hi,
                    sum(o not in present[topic, partition] for o in range(lo, hi))))
    return sorted(out, key=str)


def run_archive(spark, run_dir, files, checkpoint="ck"):
    s = settings(run_dir, checkpoint)
    jobs.run_until_done([archive.start_topic_archive(landed_stream(spark, f"{run_dir}/in/{files}"), s)])
    return s.out


def test_the_archive_holds_each_record_once(spark, run_dir):
    # Offsets on both sides of a slice's end, with gaps, copies, and a second topic.
    a = [record(o) for o in (0, 1, 2, 5, 7, 8, 9, 32766, 32767, 32768, 32770)] + [record(1), record(7)]
    b = [record(o) for o in (3, 9, 20, 32767, 32769, 65536)] + [record(4, "old", 1), record(6, "old", 1)]
    land(spark, run_dir, "a0", a)
    out = run_archive(spark, run_dir, "a*")
    assert tuples(archive.archive_ledger(spark, out)) == ledger_of(a)
    land(spark, run_dir, "a1", b)
    run_archive(spark, run_dir, "a*")
    assert tuples(archive.archive_ledger(spark, out)) == ledger_of(a + b)
    # A later run reads everything again; nothing is archived twice.
    run_archive(spark, run_dir, "a*", checkpoint="later")
    assert tuples(archive.archive_ledger(spark, out)) == ledger_of((a + b) * 2)
    held = archive.archived_records(spark, out)
    assert tuples(held.select(*ENVELOPE_SCHEMA.names)) == sorted(set(a + b), key=str)
    assert held.where("filed_topic = 'old'").count() == 2


def test_a_stop_between_filing_and_publishing_changes_nothing(spark, run_dir, monkeypatch):
    rows = [record(o) for o in range(12)]
    land(spark, run_dir, "a0", rows[:6])
    out = run_archive(spark, run_dir, "a*")
    land(spark, run_dir, "a1", rows[4:])
    publish = PublishedTable.publish

    def stop_at_coverage(table, *args):
        if table.root.endswith("coverage"):
            raise RuntimeError("stopped for the test")
        return publish(table, *args)

    with monkeypatch.context() as patched:
        patched.setattr(PublishedTable, "publish", stop_at_coverage)
        with pytest.raises(Exception):
            run_archive(spark, run_dir, "a*")
    held = functools.partial(archive.archived_records, spark, out)
    assert tuples(held().select(*ENVELOPE_SCHEMA.names)) == sorted(rows[:6], key=str)
    # Another run takes over, then the stopped one goes on.
    run_archive(spark, run_dir, "a1", checkpoint="other")
    assert tuples(held().select(*ENVELOPE_SCHEMA.names)) == sorted(rows, key=str)
    run_archive(spark, run_dir, "a*")
    assert tuples(held().select(*ENVELOPE_SCHEMA.names)) == sorted(rows, key=str)


# Leaderboards.

def orders_at(*arrivals, start):
    """Made-up recharges of 12 April 2017 as (minutes after 22:00, province code)."""
    return [("recharge", 0, start + i, None, message("20170412215900000", "reChargeNotifyReq", "9999", "1", "", code),
             START + dt.timedelta(minutes=m)) for i, (m, code) in enumerate(arrivals)]


def changes_of(rows, names):
    """Rank changes by plain Python: a full ranking of every board."""
    import json
    seen = [(r[5], names[json.loads(r[4])["provinceCode"]]) for r in rows
            if json.loads(r[4])["provinceCode"] in names]
    hours = sorted({t.replace(minute=0, second=0) + dt.timedelta(hours=1) for t, _ in seen})
    out, before = [], {}
    for hour in hours:
        there = [p for t, p in seen if t < hour]
        board = sorted(set(there), key=lambda p: (there.count(p), p.encode()), reverse=True)
        for rank, p in enumerate(board, 1):
            if before.get(p) != rank:
                out.append(("20170412", hour, p, there.count(p), rank, before.get(p)))
        before = {p: r for r, p in enumerate(board, 1)}
    return sorted(out, key=str)


def test_boards_equal_a_full_ranking_after_each_batch(spark, run_dir):
    lines = [*PROVINCE_LINES, "999 " + PROVINCE_LINES[0][4:]]  # two codes of one name
    dimension = dimension_from_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    names = dict(v.split(" ") for v in lines)
    parts = [
        orders_at((60, "100"), (61, "200"), (62, "200"), (200, "210"), start=0),
        # Earlier arrivals read later: they change boards that are published already.
        orders_at((0, "210"), (59, "210"), (61, "999"), (62, "999"), (63, "777"), start=10),
        orders_at((201, "210"), (202, "210"), (203, "200"), (400, "100"), (400, "999"), start=20)]
    rows, failed = [], []

    def fail_once(batch_id):
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped for the test")

    for i, part in enumerate(parts):
        land(spark, run_dir, f"a{i}", part)
        rows += part
        for _ in range(2):
            s = settings(run_dir, after_write=fail_once)
            try:
                jobs.run_until_done([boards.start_live_boards(landed_stream(spark, f"{run_dir}/in/a*"), dimension, s)])
            except Exception:
                assert failed == [1]
        assert tuples(boards.published_rank_changes(spark, s.out)) == changes_of(rows, names)
    assert failed == [1]


# Order states.

def test_a_publish_that_fails_half_way_changes_nothing_for_readers(spark, run_dir):
    messages = edge_messages()
    again = messages[0].replace('"0000"', '"9999"')  # the first request, now reported as failed
    values, topic, failed = [*messages, again, messages[1]], f"{run_dir}/status", []
    table = envelopes(spark, values)
    for part, low, high in (("a0", 0, 6), ("a1", 6, len(values))):
        table.where(F.col("offset").between(low, high - 1)).coalesce(1).write.parquet(f"{run_dir}/in/{part}")

    def send(batch):
        if len(failed) < 2:
            failed.append(batch.count())
            write_partition_folders(batch.where("partition < 1"), topic, mode="append")
            raise RuntimeError("stopped for the test")
        write_partition_folders(batch, topic, mode="append")

    for attempt in range(3):
        job = orders.start_order_status(landed_stream(spark, f"{run_dir}/in/a*"), settings(run_dir), send, partitions=2)
        try:
            jobs.run_until_done([job])
        except Exception:
            assert attempt < 2
    sent = spark.read.parquet(topic)
    assert sent.count() > orders.without_repeats(sent).count()
    assert sent.groupBy("key").agg(F.countDistinct("partition").alias("n")).where("n > 1").isEmpty()
    got = orders.current_states(sent)
    assert tuples(got) == tuples(orders.order_states(table))
    first = {r["requestId"][:17]: r for r in got.collect()}["20170412030008190"]
    assert (first["result_code"], first["success"], first["notifications"]) == ("9999", 0, 2)
    assert got.agg(F.sum("notifications")).first()[0] == recharge_facts(table).count()
