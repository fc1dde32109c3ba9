"""Topic quality reports on hand-written records: quarantine, copies, resends, hourly provinces."""

import collections
import datetime as dt
import math

import pytest

from fixtures import ABSENT, EDGE_ROWS, PROVINCE_LINES, edge_messages, envelopes, message
from topup.operators import audits, rankings
from topup.operators.records import classified_records, recharge_facts
from topup.sources.dimensions import dimension_from_lines


@pytest.fixture(scope="module")
def dimension(spark):
    return dimension_from_lines(spark.createDataFrame([(v,) for v in PROVINCE_LINES], "value string"))


def test_quarantine_summary_days_and_reasons(spark):
    values = [
        "{bad",
        None,
        message(ABSENT, *EDGE_ROWS[0][1:]),
        message("20171312030007090", *EDGE_ROWS[0][1:]),
        message(*EDGE_ROWS[0][:3], "x", *EDGE_ROWS[0][4:]),
        message(*EDGE_ROWS[5][:3], "1,0", *EDGE_ROWS[5][4:]),
        message(*EDGE_ROWS[0][:4], ABSENT, EDGE_ROWS[0][5]),
        message(*EDGE_ROWS[0]),
    ]
    df = envelopes(spark, values, copies=(0, 4))
    got = {(r["day"], r["reason"]): r["rejected"]
           for r in audits.quarantine_summary(classified_records(df)).collect()}
    assert got == {
        (None, "malformed_json"): 2,
        (None, "bad_request_id"): 2,
        ("20170412", "bad_fee"): 2,
        ("20170412", "bad_notify_time"): 1,
    }


def test_copy_report_counts_repeats_per_partition(spark):
    first = envelopes(spark, edge_messages(), partition=0, copies=(0, 0, 4))
    second = envelopes(spark, edge_messages()[:3], partition=1)
    rows = {r["partition"]: r.asDict() for r in audits.copy_report(first.union(second)).collect()}
    assert rows[0] == {"topic": "recharge", "partition": 0, "landed_rows": 14, "records": 11,
                       "copy_rows": 3, "repeated_offsets": 2, "first_repeated_offset": 0,
                       "last_repeated_offset": 4}
    assert rows[1] == {"topic": "recharge", "partition": 1, "landed_rows": 3, "records": 3,
                       "copy_rows": 0, "repeated_offsets": 0, "first_repeated_offset": None,
                       "last_repeated_offset": None}


def test_resend_report_ignores_exact_copies(spark):
    same = message(*EDGE_ROWS[0])
    other = message(*EDGE_ROWS[1])
    # Offsets 0 and 5 carry the same notification; offset 1 is landed twice.
    df = envelopes(spark, [same, other, "{bad", message(*EDGE_ROWS[2]), message(*EDGE_ROWS[3]),
                           same], copies=(1, 1))
    rows = audits.resend_report(classified_records(df)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["records"] == 2
    assert r["first_arrival"] == dt.datetime(2017, 4, 14, 0, 0, 0)
    assert r["last_arrival"] == dt.datetime(2017, 4, 14, 0, 0, 5)
    assert r["resend_delay_ms"] == 5000


def test_province_hourly_matches_brute_force(spark, dimension):
    df = envelopes(spark, edge_messages(), copies=(0, 3))
    facts = recharge_facts(df)
    names = {code: name for code, name in (line.split(" ") for line in PROVINCE_LINES)}
    want = collections.defaultdict(lambda: [0, 0])
    for f in facts.collect():
        cell = want[(f["day"], f["hour"], f["province_code"])]
        cell[0] += 1
        cell[1] += f["success"]
    got = {(r["day"], r["hour"], r["province_code"]): (r["province"], r["total"], r["success"])
           for r in rankings.province_hourly(facts, dimension).collect()}
    assert got == {k: (names.get(k[2]), t, s) for k, (t, s) in want.items()}
    assert got[("20170412", "05", "999")][0] is None


def _brute_gaps(rows):
    by_part = collections.defaultdict(set)
    for topic, part, off in rows:
        by_part[(topic, part)].add(off)
    gaps = set()
    for (topic, part), offs in by_part.items():
        ordered = sorted(offs)
        for a, b in zip(ordered, ordered[1:]):
            if b > a + 1:
                gaps.add((topic, part, a + 1, b))
    return gaps


@pytest.mark.parametrize("bucket", [1, 3, 4, 1 << 20])
def test_offset_gaps_match_brute_force_across_slices(spark, bucket):
    present = {0: [0, 1, 2, 5, 6, 9, 10, 11, 12, 20, 21, 23, 24, 40],
               1: [7, 8, 9],
               2: [3, 100]}
    rows = [("recharge", p, o) for p, offs in present.items() for o in offs]
    rows += [("recharge", 0, 5), ("recharge", 0, 40), ("other", 0, 0), ("other", 0, 9)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint")
    got = {tuple(r) for r in audits.offset_gaps(df, bucket=bucket).collect()}
    assert got == _brute_gaps(rows)


def test_result_code_mix_shares_add_up(spark):
    df = envelopes(spark, edge_messages(), copies=(2,))
    rows = audits.result_code_mix(classified_records(df)).collect()
    got = {(r["day"], r["result_code"]): (r["total"], r["share"]) for r in rows}
    # The copied failure counts once; the upper-case service name is not an exact match.
    assert got[("20170412", "9999")] == (1, 1 / 8)
    assert got[("20170412", "0000")] == (7, 7 / 8)
    assert got[("20170413", "9999")] == (1, 1.0)
    assert len(got) == 3


def test_hourly_latency_quantiles_match_exact_ranks_on_small_groups(spark):
    # Made-up latencies: one hour and province with 25 successes, another with one.
    rows = [("20170412", "03", "100", 1, 10 * i + (i % 3)) for i in range(25)]
    rows += [("20170412", "03", "100", 0, 0), ("20170412", "04", None, 1, 7)]
    facts = spark.createDataFrame(
        rows, "day string, hour string, province_code string, success bigint, latency_ms bigint")
    got = {(r["day"], r["hour"], r["province_code"]): tuple(r)[3:]
           for r in audits.hourly_latency_quantiles(facts).collect()}

    def exact(values, p):
        ordered = sorted(values)
        return ordered[max(math.ceil(p * len(ordered)) - 1, 0)]

    busy = [r[4] for r in rows[:25]]
    assert got[("20170412", "03", "100")] == (25, exact(busy, 0.5), exact(busy, 0.9),
                                              exact(busy, 0.99))
    assert got[("20170412", "04", None)] == (1, 7, 7, 7)
    assert len(got) == 2


def test_offset_gaps_take_one_scan_and_no_job_to_plan(spark, run_dir):
    envelopes(spark, ["a", "b", "c"]).write.parquet(f"{run_dir}/topic")
    records = spark.read.parquet(f"{run_dir}/topic")
    spark.sparkContext.setJobGroup("planning", "offset gaps")
    gaps = audits.offset_gaps(records)
    plan = gaps._jdf.queryExecution().executedPlan().toString()
    jobs_started = list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))
    spark.sparkContext.setJobGroup("", "")
    assert plan.count("FileScan") == 1 and not jobs_started
