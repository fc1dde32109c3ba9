"""Batch queries over the landed recharge topic: facts, KPIs, ratios, provinces, checks.

Each function takes a session and the folder holding the tables and returns
a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup.operators import audits, capacity, health, kpis, layouts, rankings, settlement
from topup.operators.joins import province_join as join_provinces
from topup.operators.joins import province_lookup as lookup_provinces
from topup.operators.joins import unknown_province_codes as unknown_codes
from topup.operators.records import decode_log as decode
from topup.operators.records import (classified_records, distinct_records, facts_of, of_status, of_topic,
                                    rejects_of, service_match, successes)
from topup.plans import tables as t
from topup.session import new_run_folder
from topup.sources.topic import landed_records, record_lines, records_from_positions


# Record-level queries.

def recharge_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The facts; rejected records are set aside in a ``quarantine`` run folder with their reason."""
    classified = t.classified(spark, folder)
    rejects_of(classified).write.parquet(f"{new_run_folder(spark, 'quarantine')}/rows")
    return facts_of(classified)


def rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    return rejects_of(t.classified(spark, folder))


def decode_log(spark: SparkSession, folder: str) -> DataFrame:
    records = of_topic(t.messages(spark, folder)).select("partition", "offset", "value")
    return distinct_records(decode(records).drop("value"))


def _decoded_services(spark: SparkSession, folder: str, ignore_case: bool) -> DataFrame:
    records = of_topic(t.messages(spark, folder)).select("partition", "offset", "value")
    dec = decode(records).select("partition", "offset", "serviceName")
    kept = dec.where(F.coalesce(service_match(F.col("serviceName"), ignore_case=ignore_case),
                                F.lit(False)))
    return distinct_records(kept)


def filter_service(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_services(spark, folder, ignore_case=False)


def filter_service_nocase(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_services(spark, folder, ignore_case=True)


def filter_success(spark: SparkSession, folder: str) -> DataFrame:
    c = t.classified(spark, folder)
    return of_status(c.where(F.col("success") == 1), "fact", ("partition", "offset", "requestId"))


def success_measures(spark: SparkSession, folder: str) -> DataFrame:
    return t.facts(spark, folder).select("partition", "offset", "success", "amount", "latency_ms")


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return of_status(t.classified(spark, folder), "fact",
                     ("partition", "offset", "day", "hour", "minute", "stamp"))


def event_times(spark: SparkSession, folder: str) -> DataFrame:
    return of_status(t.classified(spark, folder), "fact",
                     ("partition", "offset", "event_time", "notify_time"))


def order_latency(spark: SparkSession, folder: str) -> DataFrame:
    return successes(t.facts(spark, folder)).select("partition", "offset", "latency_ms")


# KPIs of the canonical job.

def kpi_daily(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_daily(t.facts(spark, folder))


def kpi_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_hourly(t.facts(spark, folder))


def kpi_minute(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.kpi_minute(t.facts(spark, folder))


def kpi_province_daily(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.named_province_daily(t.facts(spark, folder), t.provinces(spark, folder))


def kpi_all_grains(spark: SparkSession, folder: str) -> DataFrame:
    grains = kpis.all_grains(t.facts(spark, folder))
    return kpis.name_grains(grains, t.provinces(spark, folder))


def kpi_key_layout(spark: SparkSession, folder: str) -> DataFrame:
    return layouts.kpi_key_layout(kpi_all_grains(spark, folder))


# Single-metric KPIs and ratios.

def daily_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_orders(t.facts(spark, folder))


def daily_successes(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_successes(t.facts(spark, folder))


def daily_amount(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_amount(t.facts(spark, folder))


def daily_latency(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_latency(t.facts(spark, folder))


def daily_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_success_rate(t.facts(spark, folder))


def daily_avg_latency(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_avg_latency(t.facts(spark, folder))


def daily_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: orders, successes, amount, latency, success rate and mean latency."""
    return kpis.with_daily_ratios(kpis.kpi_daily(t.facts(spark, folder)))


def hourly_orders(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_orders(t.facts(spark, folder))


def hourly_successes(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_successes(t.facts(spark, folder))


def hourly_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_success_rate(t.facts(spark, folder))


def minute_amount(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.minute_amount(t.facts(spark, folder))


def minute_successes(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.minute_successes(t.facts(spark, folder))


def minutes_without_success(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.minutes_without_success(t.facts(spark, folder))


def metric_ratio_table(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.metric_ratio_table(t.facts(spark, folder))


def kpi_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's KPIs as they were known at the end of every later date."""
    return audits.kpi_revisions(t.classified(spark, folder))


# Money, load and trouble.

def daily_settlement(spark: SparkSession, folder: str) -> DataFrame:
    """Money to settle per day and province, each request charged once."""
    return settlement.daily_settlement(t.classified(spark, folder), t.provinces(spark, folder))


def failure_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how often each gateway, channel and province fails against the day's average."""
    return health.failure_drivers(classified_records(
        t.messages(spark, folder), more_fields=("gatewayId", "channelCode")))


def province_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches of five or more recharges of a province that failed one after another."""
    return health.province_outages(t.facts(spark, folder), t.provinces(spark, folder), 5)


def missing_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour's orders per province against the week before, silent hours included."""
    hourly = rankings.province_hourly(t.facts(spark, folder), t.provinces(spark, folder))
    return health.missing_traffic(hourly, t.provinces(spark, folder))


def peak_orders_in_flight(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the most recharge orders in progress at one moment, and when."""
    return capacity.peak_orders_in_flight(t.classified(spark, folder))


def order_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected orders per province and hour for the week from 24 June 2025, beside what came."""
    return capacity.order_forecast(
        rankings.province_hourly(t.facts(spark, folder), t.provinces(spark, folder)), "20250624")


# Provinces.

def province_join(spark: SparkSession, folder: str) -> DataFrame:
    joined = join_provinces(t.nocase_facts(spark, folder), t.text_dimension(spark, folder))
    return joined.select("partition", "offset", "day", "province_code", "province", "success")


def province_lookup(spark: SparkSession, folder: str) -> DataFrame:
    named = lookup_provinces(t.facts(spark, folder).select("partition", "offset", "province_code"),
                             t.provinces(spark, folder))
    return named.select("partition", "offset", "province_code", "province")


def province_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.province_orders(t.nocase_facts(spark, folder), t.text_dimension(spark, folder))


def province_successes(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.province_successes(t.nocase_facts(spark, folder),
                                       t.text_dimension(spark, folder))


def province_daily_success_rate(spark: SparkSession, folder: str) -> DataFrame:
    named = kpi_province_daily(spark, folder)
    return named.withColumn(
        "success_rate", F.try_divide(F.col("success").cast("double"), F.col("total")))


def province_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the provinces whose success rate is far below the day's."""
    return rankings.province_rate_outliers(kpi_province_daily(spark, folder))


def unknown_province_codes(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_codes(t.facts(spark, folder), t.provinces(spark, folder))


def rank_provinces_by_orders(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.rank_provinces(kpi_province_daily(spark, folder), "total")


def rank_provinces_by_successes(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.rank_provinces(kpi_province_daily(spark, folder), "success")


def rank_province_days(spark: SparkSession, folder: str) -> DataFrame:
    scores = rankings.province_scores(t.nocase_facts(spark, folder),
                                      t.text_dimension(spark, folder))
    return rankings.rank_province_days(scores)


def top_province_days(spark: SparkSession, folder: str) -> DataFrame:
    return rankings.top_province_days(province_orders(spark, folder), 10)


# Checks over the topic and the facts.

def intake_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.intake_reconciliation(t.classified(spark, folder))


def kpi_consistency_check(spark: SparkSession, folder: str) -> DataFrame:
    return audits.kpi_consistency_check(t.facts(spark, folder))


def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_requests(t.classified(spark, folder))


def offset_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return audits.offset_gaps(t.table(spark, folder, "recharge_messages"))


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, what a consumer has yet to read and what it can no longer read."""
    return audits.consumer_lag(t.table(spark, folder, "recharge_messages"),
                               t.table(spark, folder, "start_positions"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arrivals(t.classified(spark, folder))


def negative_latency_orders(spark: SparkSession, folder: str) -> DataFrame:
    return audits.negative_latency_orders(t.facts(spark, folder))


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected recharge records per request day and reason, to watch the topic's quality."""
    return audits.quarantine_summary(t.classified(spark, folder))


def copy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition, how many landed rows repeat a record, and which offsets."""
    return audits.copy_report(t.messages(spark, folder))


def resend_report(spark: SparkSession, folder: str) -> DataFrame:
    """Request ids sent again under a new offset, with the delay between first and last."""
    return audits.resend_report(t.classified(spark, folder))


def hourly_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate success latency quantiles per hour and province code, to find slow regions."""
    return audits.hourly_latency_quantiles(t.facts(spark, folder))


def result_code_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Notifications per day and result code, with the code's share of the day."""
    return audits.result_code_mix(t.classified(spark, folder))


def province_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and successes per hour and province code, named when the code is known."""
    return rankings.province_hourly(t.facts(spark, folder), t.provinces(spark, folder))


def approx_daily_distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_daily_distinct_requests(t.classified(spark, folder))


def approx_daily_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return audits.approx_daily_latency_quantiles(t.facts(spark, folder))


# The topic itself.

def topic_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    records = t.messages(spark, folder).where(F.col("topic") == "recharge")
    kept = records_from_positions(records, t.table(spark, folder, "start_positions"))
    return kept.select("partition", "offset", "key", "value", "timestamp").distinct()


def record_dump(spark: SparkSession, folder: str) -> DataFrame:
    """Every record as a line of text files, read back from them."""
    path = f"{new_run_folder(spark, 'record-dump')}/lines"
    record_lines(landed_records(t.messages(spark, folder))).select("line").write.text(path)
    line = spark.read.text(path).withColumnRenamed("value", "line")
    return line.select(F.get_json_object("line", "$.partition").cast("int").alias("partition"),
                       F.get_json_object("line", "$.offset").cast("bigint").alias("offset"), "line")


# Province dimensions.

def dimension_text_scan(spark: SparkSession, folder: str) -> DataFrame:
    return t.text_dimension(spark, folder)


def dimension_from_mapping(spark: SparkSession, folder: str) -> DataFrame:
    return t.provinces(spark, folder)
