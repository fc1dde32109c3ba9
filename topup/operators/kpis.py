"""Keyed sums over the fact table: daily, hourly, per-minute and per-province KPIs.

Every aggregate here is a hash aggregation with a map-side partial step, so a
task ships at most one row per group and the shuffle is tiny whatever the
input size; a hot province or day is absorbed by the partial step. Groups
over all facts keep zero-success groups; groups over successes only do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.operators.joins import size_checked_broadcast
from topup.operators.records import successes
from topup.schemas import GRAIN_COLUMNS, MONEY

GRAINS = ("day", "hour", "minute", "province")

# Bucket columns of each grain, and the measures it reports.
GRAIN_KEYS = {
    "day": ("day",),
    "hour": ("day", "hour"),
    "minute": ("day", "hour", "minute"),
    "province": ("day", "province_code"),
}
GRAIN_MEASURES = {
    "day": ("total", "success", "amount", "latency_ms"),
    "hour": ("total", "success"),
    "minute": ("success", "amount"),
    "province": ("total", "success"),
}


def _measures():
    return {
        "total": F.count(F.lit(1)).alias("total"),
        "success": F.sum("success").cast("bigint").alias("success"),
        "amount": F.sum("amount").cast(MONEY).alias("amount"),
        "latency_ms": F.sum("latency_ms").cast("bigint").alias("latency_ms"),
    }


def kpi_by(facts: DataFrame, grain: str) -> DataFrame:
    """The KPI table of one grain: its bucket columns and measures."""
    m = _measures()
    return facts.groupBy(*GRAIN_KEYS[grain]).agg(*[m[x] for x in GRAIN_MEASURES[grain]])


def kpi_daily(facts: DataFrame) -> DataFrame:
    return kpi_by(facts, "day")


def kpi_hourly(facts: DataFrame) -> DataFrame:
    return kpi_by(facts, "hour")


def kpi_minute(facts: DataFrame) -> DataFrame:
    return kpi_by(facts, "minute")


def kpi_province_codes(facts: DataFrame) -> DataFrame:
    """Orders and successes per day and province code, before naming."""
    return kpi_by(facts, "province")


def all_grains(facts: DataFrame, grains=GRAINS) -> DataFrame:
    """All four grains from one read, as one grouping-sets aggregate.

    ``grouping_id`` tells a rolled-up bucket from a null province code, and
    is turned into the grain name. Measures a grain does not report are null.
    Works on batch and streaming facts alike.
    """
    m = _measures()
    sets = [[F.col(c) for c in GRAIN_KEYS[g]] for g in grains]
    agg = facts.groupingSets(sets, "day", "hour", "minute", "province_code").agg(
        m["total"], m["success"], m["amount"], m["latency_ms"],
        F.grouping_id("day", "hour", "minute", "province_code").alias("_gid"))
    # grouping_id bits, most significant first: day, hour, minute, province_code.
    grain = (F.when(F.col("_gid") == 0b0111, F.lit("day"))
             .when(F.col("_gid") == 0b0011, F.lit("hour"))
             .when(F.col("_gid") == 0b0001, F.lit("minute"))
             .when(F.col("_gid") == 0b0110, F.lit("province")))
    out = agg.withColumn("grain", grain)
    nulls = {
        "total": F.when(F.col("grain") == "minute", F.lit(None)).otherwise(F.col("total")),
        "amount": F.when(F.col("grain").isin("day", "minute"), F.col("amount")),
        "latency_ms": F.when(F.col("grain") == "day", F.col("latency_ms")),
    }
    return out.withColumns(nulls).select(
        "grain", "day", "hour", "minute", "province_code",
        "total", "success", "amount", "latency_ms")


def name_grains(grains: DataFrame, dimension: DataFrame) -> DataFrame:
    """Attach province names to the province grain of an all-grains table."""
    return with_names(grains, size_checked_broadcast(dimension))


def with_names(grains: DataFrame, dimension: DataFrame) -> DataFrame:
    """As ``name_grains``, for a dimension that needs no further size check."""
    return grains.join(dimension, "province_code", "left").withColumn(
        "province", F.when(F.col("grain") == "province", F.col("province"))
    ).select(*GRAIN_COLUMNS)


def daily_orders(facts: DataFrame) -> DataFrame:
    return facts.groupBy("day").agg(F.count(F.lit(1)).alias("total"))


def daily_successes(facts: DataFrame) -> DataFrame:
    return successes(facts).groupBy("day").agg(F.count(F.lit(1)).alias("success"))


def daily_amount(facts: DataFrame) -> DataFrame:
    return successes(facts).groupBy("day").agg(F.sum("amount").cast(MONEY).alias("amount"))


def daily_latency(facts: DataFrame) -> DataFrame:
    return successes(facts).groupBy("day").agg(
        F.sum("latency_ms").cast("bigint").alias("latency_ms"))


def with_daily_ratios(daily: DataFrame) -> DataFrame:
    """Success rate and mean latency from a day's totals.

    The rate is successes over orders; the mean latency is over successes
    only and null for a day without one.
    """
    return daily.withColumns({
        "success_rate": F.try_divide(F.col("success").cast("double"), F.col("total")),
        "avg_latency_ms": F.try_divide(F.col("latency_ms").cast("double"),
                                       F.nullif(F.col("success"), F.lit(0))),
    })


def daily_success_rate(facts: DataFrame) -> DataFrame:
    return with_daily_ratios(kpi_daily(facts)).select("day", "success_rate")


def daily_avg_latency(facts: DataFrame) -> DataFrame:
    return with_daily_ratios(kpi_daily(facts)).select("day", "avg_latency_ms")


def _hour_key():
    return F.concat(F.col("day"), F.col("hour"))


def _minute_key():
    return F.concat(F.col("day"), F.col("hour"), F.col("minute"))


def hourly_orders(facts: DataFrame) -> DataFrame:
    return facts.groupBy(_hour_key().alias("hour_key")).agg(F.count(F.lit(1)).alias("total"))


def hourly_successes(facts: DataFrame) -> DataFrame:
    return successes(facts).groupBy(_hour_key().alias("hour_key")).agg(
        F.count(F.lit(1)).alias("success"))


def hourly_success_rate(facts: DataFrame) -> DataFrame:
    """Successes over orders per hour, both from the hour's current totals."""
    return kpi_hourly(facts).select(
        _hour_key().alias("hour_key"),
        F.try_divide(F.col("success").cast("double"), F.col("total")).alias("success_rate"))


def minute_amount(facts: DataFrame) -> DataFrame:
    return successes(facts).groupBy(_minute_key().alias("minute_key")).agg(
        F.sum("amount").cast(MONEY).alias("amount"))


def minute_successes(facts: DataFrame) -> DataFrame:
    return successes(facts).groupBy(_minute_key().alias("minute_key")).agg(
        F.count(F.lit(1)).alias("success"))


def minutes_without_success(facts: DataFrame) -> DataFrame:
    """Minutes with orders but not one success."""
    return (facts.groupBy("day", "hour", "minute")
            .agg(F.count(F.lit(1)).alias("total"), F.max("success").alias("_any"))
            .where(F.col("_any") == 0).drop("_any"))


def metric_ratio_table(facts: DataFrame) -> DataFrame:
    """The single-metric job's table: one row per (grain, bucket).

    Days and hours carry totals and success rates, days also amount, latency
    and mean latency; minutes appear only with a success and carry successes
    and amount.
    """
    return metric_ratio_rows(all_grains(facts, ("day", "hour", "minute")))


def metric_ratio_rows(grains: DataFrame) -> DataFrame:
    """Ratio rows from day, hour and minute rows of an all-grains table."""
    bucket = (F.when(F.col("grain") == "day", F.col("day"))
              .when(F.col("grain") == "hour", _hour_key())
              .otherwise(_minute_key()))
    rate = F.when(F.col("grain") != "minute",
                  F.try_divide(F.col("success").cast("double"), F.col("total")))
    avg = F.when(F.col("grain") == "day",
                 F.try_divide(F.col("latency_ms").cast("double"),
                              F.nullif(F.col("success"), F.lit(0))))
    kept = grains.where((F.col("grain") != "minute") | (F.col("success") > 0))
    return kept.select(
        "grain", bucket.alias("bucket"), "total", "success", "amount", "latency_ms",
        rate.alias("success_rate"), avg.alias("avg_latency_ms"))
