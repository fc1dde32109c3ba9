"""Settlement, outages, missing traffic, load and forecasts on small made-up facts, against plain Python."""

import collections
import datetime as dt
import itertools
import random

import pytest

from fixtures import envelopes, message
from topup.operators import audits, capacity, health, settlement
from topup.operators.records import classified_records
from topup.plans import recharge

MIDNIGHT = dt.datetime(2025, 6, 1)


@pytest.fixture(scope="module")
def dimension(spark):
    return spark.createDataFrame([("100", "北岭"), ("200", "广泽")], "province_code string, province string")


def some_facts(seed, n=400):
    """Facts of made-up orders over two days, with many equal times and long runs of failures."""
    rng, success = random.Random(seed), 1
    for offset in range(n):
        success = success if rng.random() < 0.8 else 1 - success
        yield (rng.choice(["100", "100", "200", None]), MIDNIGHT + dt.timedelta(minutes=10 * rng.randrange(288)),
               offset % 3, offset, success)


def plain_outages(rows, least):
    key = lambda r: (r[0] or "", *r[1:4])
    found = set()
    for code, group in itertools.groupby(sorted(rows, key=key), key=lambda r: r[0]):
        run = []
        for row in [*group, None]:
            if row and not row[4]:
                run.append(row)
                continue
            if len(run) >= least:
                found.add((run[0][2], run[0][3], code, len(run), run[0][1], run[-1][1], row and row[1]))
            run = []
    return found


@pytest.mark.parametrize("slice_seconds", [600, 7200, 86_400 * 30])
def test_outages_are_the_same_however_time_is_sliced(spark, dimension, slice_seconds):
    rows = list(some_facts(seed=slice_seconds))
    facts = spark.createDataFrame(
        rows, "province_code string, event_time timestamp, partition int, offset bigint, success bigint")
    got = health.province_outages(facts, dimension, 3, slice_seconds).drop("province").collect()
    want = plain_outages(rows, 3)
    assert len(want) > 5 and len(got) == len(want) and {tuple(r) for r in got} == want


def test_a_request_sent_again_is_charged_once(spark, dimension):
    def paid(n, fee, code):
        return message("20250601120000000", "reChargeNotifyReq", "0000", fee, "20250601120001000", code, suffix=f"{n:015d}")
    # Request 1 is sent three times, with another fee and province; its first record is landed twice.
    records = envelopes(spark, [paid(1, "10", "100"), paid(2, "5", "999"), paid(1, "10", "200"), paid(1, "7.50", "100")], copies=(0,))
    got = {tuple(map(str, r)) for r in settlement.daily_settlement(classified_records(records), dimension).collect()}
    assert got == {("20250601", "100", "北岭", "1", "10.00", "17.50"), ("20250601", "999", "None", "1", "5.00", "0.00")}


def test_silence_is_low_only_beyond_the_limit(spark, dimension):
    # 9 usual orders lack exactly three times their root when none comes; 10 lack more.
    hourly = spark.createDataFrame(
        [(f"2025060{d}", h, "100", n) for d in range(1, 8) for h, n in (("03", 9), ("04", 10))] + [("20250608", "05", None, 1)],
        "day string, hour string, province_code string, total bigint")
    got = {tuple(r) for r in health.missing_traffic(hourly, dimension).collect()}
    assert got == {("20250608", "03", "100", "北岭", 0, 9.0, False), ("20250608", "04", "100", "北岭", 0, 10.0, True)}


@pytest.mark.parametrize("slice_seconds", [1, 600, 86_400])
def test_peak_counts_orders_of_earlier_days(spark, slice_seconds):
    rng = random.Random(7)
    orders = [(str(n), MIDNIGHT + dt.timedelta(minutes=rng.randrange(4320))) for n in range(300)]
    orders = [(rid, start, start + dt.timedelta(minutes=rng.randrange(-5, 900))) for rid, start in orders]
    frame = spark.createDataFrame([("fact", *o) for o in orders + orders[:20]],
                                  "status string, requestId string, event_time timestamp, notify_time timestamp")
    best = collections.defaultdict(lambda: (0, None))
    for moment in sorted({s for _, s, e in orders if e > s}):
        n = sum(s <= moment < e for _, s, e in orders)
        if n > best[f"{moment:%Y%m%d}"][0]:
            best[f"{moment:%Y%m%d}"] = (n, moment)
    got = {r["day"]: (r["peak"], r["peak_at"]) for r in capacity.peak_orders_in_flight(frame, slice_seconds).collect()}
    assert len(got) == 3 and got == dict(best)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_is_no_worse_than_last_week_and_ignores_what_came(spark, data_dir, folder):
    hourly = recharge.province_hourly(spark, f"{data_dir}/{folder}").drop("province").cache()
    counts = {(r["day"], r["hour"], r["province_code"]): r["total"] for r in hourly.collect()}
    rows = capacity.order_forecast(hourly, "20250624").collect()
    codes = {code for day, _, code in counts if day < "20250624"}
    assert len(rows) == len({tuple(r)[:3] for r in rows}) == 7 * 24 * len(codes)
    ours = last_week = 0
    for r in rows:
        before = f"{dt.datetime.strptime(r['day'], '%Y%m%d') - dt.timedelta(days=7):%Y%m%d}"
        assert r["orders"] == counts.get((r["day"], r["hour"], r["province_code"]), 0) and r["forecast"] >= 0
        ours += (r["orders"] - r["forecast"]) ** 2
        last_week += (r["orders"] - counts.get((before, r["hour"], r["province_code"]), 0)) ** 2
    assert ours <= last_week
    past = capacity.order_forecast(hourly.where("day < '20250624'"), "20250624").collect()
    assert {tuple(r)[:3]: pytest.approx(r["forecast"]) for r in past} == {tuple(r)[:3]: r["forecast"] for r in rows}


def test_lag_counts_copies_once_and_reports_lost_records(spark):
    held = envelopes(spark, list("abcdef"), start=32_765, copies=(4, 4, 0)).union(envelopes(spark, ["x"], partition=1))
    positions = spark.createDataFrame([("recharge", 0, 32_760), ("recharge", 7, 1)], "topic string, partition int, offset bigint")
    got = {r["partition"]: tuple(r)[2:6] for r in audits.consumer_lag(held, positions).collect()}
    assert got == {0: (32_760, 32_765, 5, 6), 1: (None, 0, 0, 1)}
    ahead = spark.createDataFrame([("recharge", 0, 32_769)], "topic string, partition int, offset bigint")
    got = {r["partition"]: tuple(r)[2:6] for r in audits.consumer_lag(held, ahead).collect()}
    assert got[0] == (32_769, 32_769, 0, 2)
