"""Decoding, classification and fact semantics on hand-written records."""

import decimal
import json

import pytest
from pyspark.sql import functions as F

from fixtures import ABSENT, EDGE_ROWS, PROVINCE_LINES, edge_messages, envelopes, message
from topup.operators import kpis, rankings
from topup.operators.records import (classified_records, decode_log, facts_of,
                                     recharge_facts, rejected_messages)
from topup.sources.dimensions import dimension_from_lines

D = decimal.Decimal


@pytest.fixture(scope="module")
def edge(spark):
    return envelopes(spark, edge_messages())


@pytest.fixture(scope="module")
def dimension(spark):
    return dimension_from_lines(spark.createDataFrame([(v,) for v in PROVINCE_LINES], "value string"))


def test_daily_totals_and_ratios(edge):
    daily = kpis.with_daily_ratios(kpis.kpi_daily(recharge_facts(edge)))
    got = {r["day"]: tuple(r)[1:] for r in daily.collect()}
    assert got == {
        "20170412": (8, 7, D("8210.50"), 66927, 0.875, 9561.0),
        "20170413": (1, 0, D("0.00"), 0, 0.0, None),
    }


def test_grain_sizes(edge):
    facts = recharge_facts(edge)
    assert kpis.kpi_hourly(facts).count() == 6
    assert kpis.kpi_minute(facts).count() == 7
    assert kpis.minute_successes(facts).count() == 5


@pytest.mark.parametrize("row,latency", [(3, 2000), (4, 2000), (5, 1000), (9, -1000), (0, 22927)])
def test_latency_on_a_24_hour_clock(spark, row, latency):
    facts = recharge_facts(envelopes(spark, [message(*EDGE_ROWS[row])]))
    assert [r["latency_ms"] for r in facts.collect()] == [latency]


def test_event_time_is_utc_wall_clock(spark):
    facts = recharge_facts(envelopes(spark, [message(*EDGE_ROWS[4])]))
    r = facts.select(F.date_format("event_time", "yyyyMMddHHmmssSSS").alias("s")).first()
    assert r["s"] == "20170412125959000"


def test_failure_ignores_fee_and_completion(spark):
    facts = recharge_facts(envelopes(spark, [message(*EDGE_ROWS[6])]))
    r = facts.first()
    assert (r["success"], r["amount"], r["latency_ms"]) == (0, D("0.00"), 0)


def test_service_match_exact_and_ignoring_case(spark):
    values = edge_messages() + [message(*EDGE_ROWS[0][:1], " reChargeNotifyReq",
                                        *EDGE_ROWS[0][2:])]
    df = envelopes(spark, values)
    exact = recharge_facts(df).count()
    nocase = recharge_facts(df, ignore_case=True).count()
    assert (exact, nocase) == (9, 10)


def test_province_daily_and_ranking(edge, dimension):
    named = rankings.named_province_daily(recharge_facts(edge), dimension)
    day = {r["province_code"]: (r["province"], r["total"], r["success"])
           for r in named.where("day = '20170412'").collect()}
    assert day == {"100": ("北岭", 3, 3), "200": ("广泽", 3, 2), "210": ("东坪", 1, 1),
                   "999": (None, 1, 1)}
    ranked = rankings.rank_provinces(named, "total").where("day = '20170412'").orderBy("rank")
    assert [r["province"] for r in ranked.collect()] == ["广泽", "北岭", "东坪"]


def test_province_join_drops_unknown_codes(edge, dimension):
    facts = recharge_facts(edge, ignore_case=True)
    orders = rankings.province_orders(facts, dimension)
    assert {(r["day"], r["province"]): r["total"] for r in orders.collect()} == {
        ("20170412", "北岭"): 4, ("20170412", "广泽"): 3, ("20170412", "东坪"): 1,
        ("20170413", "北岭"): 1}


def test_exact_copies_count_once(spark):
    df = envelopes(spark, edge_messages(), copies=(0, 0, 4))
    assert recharge_facts(df).count() == 9
    assert kpis.kpi_daily(recharge_facts(df)).where("day = '20170412'").first()["total"] == 8


BAD = [
    ("{bad", "malformed_json"),
    ("", "malformed_json"),
    (None, "malformed_json"),
    ("[1, 2]", "malformed_json"),
    (message(EDGE_ROWS[0][0], ABSENT, *EDGE_ROWS[0][2:]), "missing_service"),
    (message(EDGE_ROWS[0][0], EDGE_ROWS[0][1], ABSENT, *EDGE_ROWS[0][3:]), "missing_result"),
    (message(ABSENT, *EDGE_ROWS[0][1:]), "bad_request_id"),
    (message("2017", *EDGE_ROWS[0][1:], suffix=""), "bad_request_id"),
    (message("20171312030007090", *EDGE_ROWS[0][1:]), "bad_request_id"),
    (message("20170230030007090", *EDGE_ROWS[0][1:]), "bad_request_id"),
    (message(*EDGE_ROWS[0][:3], ABSENT, *EDGE_ROWS[0][4:]), "bad_fee"),
    (message(*EDGE_ROWS[0][:3], "x", *EDGE_ROWS[0][4:]), "bad_fee"),
    (message(*EDGE_ROWS[0][:3], "NaN", *EDGE_ROWS[0][4:]), "bad_fee"),
    (message(*EDGE_ROWS[0][:3], "1,000", *EDGE_ROWS[0][4:]), "bad_fee"),
    (message(*EDGE_ROWS[0][:3], "", *EDGE_ROWS[0][4:]), "bad_fee"),
    (message(*EDGE_ROWS[0][:4], ABSENT, EDGE_ROWS[0][5]), "bad_notify_time"),
    (message(*EDGE_ROWS[0][:4], "2017041203003001", EDGE_ROWS[0][5]), "bad_notify_time"),
]


@pytest.mark.parametrize("value,reason", BAD, ids=[b[1] + str(i) for i, b in enumerate(BAD)])
def test_rejection_reasons(spark, value, reason):
    df = envelopes(spark, [value])
    assert [r["reason"] for r in rejected_messages(df).collect()] == [reason]
    assert recharge_facts(df).count() == 0


def test_accepted_variants(spark):
    number_fee = json.loads(message(*EDGE_ROWS[0]))
    number_fee["chargefee"] = 1000
    values = [json.dumps(number_fee), message(*EDGE_ROWS[0], extra="x"),
              message(*EDGE_ROWS[0][:5], ABSENT)]
    facts = recharge_facts(envelopes(spark, values)).orderBy("offset").collect()
    assert [r["amount"] for r in facts] == [D("1000.00")] * 3
    assert facts[2]["province_code"] is None
    assert rejected_messages(envelopes(spark, values)).count() == 0


def test_other_service_is_neither_fact_nor_reject(spark):
    df = envelopes(spark, [message(*EDGE_ROWS[8])])
    statuses = [r["status"] for r in classified_records(df).collect()]
    assert statuses == ["other"]


def test_decode_log_reads_numbers_as_text_and_ignores_case_mismatch(spark):
    df = envelopes(spark, ['{"requestId": 123, "ServiceName": "x", "provinceCode": null}'])
    r = decode_log(df).first()
    assert (r["requestId"], r["serviceName"], r["provinceCode"], r["malformed"]) == (
        "123", None, None, False)


def test_facts_columns(edge):
    assert facts_of(classified_records(edge)).columns == [
        "partition", "offset", "day", "hour", "minute", "province_code", "event_time",
        "success", "amount", "latency_ms"]


def test_only_one_whole_json_object_is_well_formed(spark):
    # Messages corrupted on purpose for the test.
    good = '{"serviceName": "s", "chargefee": %s}'
    cases = {good % "1000.50": "1000.50", good % "12345678.90": "12345678.90", good % '"10.50"': "10.50",
             good % "7": "7", good % "7" + " junk": None, good % "7" + good % "7": None,
             good % "7" + "," + good % "7": None, good % "7" + "]": None, good % "NaN": None,
             "{'chargefee': '7'}": None, "null": None, "[]": None, "": None}
    df = spark.createDataFrame([(v,) for v in cases], "value string")
    got = {r["value"]: r for r in decode_log(df).collect()}
    assert {v: r["chargefee"] for v, r in got.items()} == cases
    assert {v for v, r in got.items() if r["malformed"]} == {v for v, fee in cases.items() if fee is None}


def test_a_province_precisely_at_the_limit_is_no_outlier(spark):
    # Day a: 50 of 100 succeed. With 36 orders the limit is a drop of 3 * 0.5 / 6 = 0.25: 9 successes.
    rows = [("a", "x", None, 36, 9), ("a", None, None, 64, 41), ("b", "x", None, 36, 8), ("b", "y", None, 64, 42),
            ("c", "x", None, 5, 0)]
    daily = spark.createDataFrame(rows, "day string, province_code string, province string, total long, success long")
    found = rankings.province_rate_outliers(daily).collect()
    assert [(r["day"], r["province_code"], r["day_rate"]) for r in found] == [("b", "x", 0.5)]
