"""Checks over the landed topic and the facts: gaps, reconciliation, lateness, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.operators.joins import size_checked_broadcast
from topup.operators.kpis import all_grains
from topup.operators.records import distinct_records, of_status, successes
from topup.schemas import MONEY

# Rank accuracy of the latency quantiles: 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000
DISTINCT_RSD = 0.005


# Width, in offsets, of the slices in which neighbouring offsets are compared.
GAP_BUCKET = 1 << 16

# Offsets that one of Spark's bitmaps holds.
BITMAP_OFFSETS = 1 << 15


def offset_gaps(records: DataFrame, bucket: int = GAP_BUCKET) -> DataFrame:
    """Maximal runs of offsets missing between each partition's first and last offset.

    One scan and one shuffle: each offset is compared with the next one of its slice of ``bucket``
    offsets (a copy's next one is itself, which is no gap). One row per slice then carries the
    slice's gaps and compares its last offset with the first of the next slice that has any.
    """
    def gap(last, following):
        return F.when(following > last + 1, F.struct((last + 1).alias("gap_from"), following.alias("gap_until")))

    part, offset = ["topic", "partition"], F.col("offset")
    placed = records.select(*part, "offset", F.floor(offset / bucket).alias("_slice"))
    in_slice = Window.partitionBy(*part, "_slice").orderBy("offset")
    slices = (placed.withColumn("_gap", gap(offset, F.lead("offset").over(in_slice)))
              .groupBy(*part, "_slice")
              .agg(F.min("offset").alias("_first"), F.max("offset").alias("_last"), F.collect_list("_gap").alias("_gaps")))
    next_first = F.lead("_first").over(Window.partitionBy(*part).orderBy("_slice"))
    between = slices.select(*part, "_gaps", gap(F.col("_last"), next_first).alias("_gap"))
    return between.select(*part, F.inline(F.concat("_gaps", F.array_compact(F.array("_gap")))))


def intake_reconciliation(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Per partition: records, facts, rejects and other services; they add up."""
    def n(status):
        return F.sum((F.col("status") == status).cast("bigint")).alias(
            {"fact": "facts", "rejected": "rejected", "other": "other_services"}[status])
    rows = classified.select("partition", "offset", "status")
    if dedupe:
        rows = distinct_records(rows)
    return rows.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), n("fact"), n("rejected"), n("other"))


def duplicate_requests(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Request ids carried by two or more distinct fact records."""
    facts = of_status(classified, "fact", ("partition", "offset", "requestId"), dedupe)
    return (facts.groupBy("requestId").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_arrivals(classified: DataFrame, threshold_ms: int = 3_600_000,
                  dedupe: bool = True) -> DataFrame:
    """Per request day: facts, facts that arrived over the threshold late, largest delay."""
    facts = of_status(classified, "fact",
                      ("partition", "offset", "day", "timestamp", "event_time"), dedupe)
    delay = F.floor((F.unix_micros("timestamp") - F.unix_micros("event_time")) / 1000).cast("bigint")
    return facts.withColumn("_d", delay).groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        F.sum((F.col("_d") > threshold_ms).cast("bigint")).alias("late"),
        F.max("_d").alias("max_delay_ms"))


def negative_latency_orders(facts: DataFrame) -> DataFrame:
    return successes(facts).where(F.col("latency_ms") < 0).select(
        "partition", "offset", "day", "latency_ms")


def kpi_consistency_check(facts: DataFrame) -> DataFrame:
    """Per day: do hours, minutes and provinces add up to the day, and is 0 <= success <= total?

    All grains come from one grouping-sets pass; the check is one more
    aggregation over that small table.
    """
    g = all_grains(facts)

    def s(grain, col):
        return F.sum(F.when(F.col("grain") == grain, F.col(col)))

    def day(col):
        return F.max(F.when(F.col("grain") == "day", F.col(col)))

    per_day = g.groupBy("day").agg(
        day("total").alias("t"), day("success").alias("s"), day("amount").alias("a"),
        s("hour", "total").alias("ht"), s("hour", "success").alias("hs"),
        s("minute", "success").alias("ms"), s("minute", "amount").alias("ma"),
        s("province", "total").alias("pt"), s("province", "success").alias("ps"))

    def eq(a, b):
        return F.coalesce(F.col(a) == F.col(b), F.lit(False))

    return per_day.select(
        "day",
        (eq("ht", "t") & eq("hs", "s")).alias("hours_match"),
        (eq("ms", "s") & eq("ma", "a")).alias("minutes_match"),
        (eq("pt", "t") & eq("ps", "s")).alias("provinces_match"),
        F.coalesce((F.col("s") >= 0) & (F.col("s") <= F.col("t")), F.lit(False)).alias("bounded_ok"))


def approx_daily_distinct_requests(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    facts = of_status(classified, "fact", ("partition", "offset", "day", "requestId"), dedupe)
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("total"),
        F.approx_count_distinct("requestId", DISTINCT_RSD).alias("distinct_requests"))


def _latency_quantiles(facts: DataFrame, keys: list[str]) -> DataFrame:
    """Success count and approximate latency quantiles per group, from mergeable sketches."""
    q = F.percentile_approx("latency_ms", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_group = successes(facts).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_group.select(*keys, "n", *[F.col("_q")[i].cast("bigint").alias(c)
                                          for i, c in enumerate(("p50", "p90", "p99"))])


def approx_daily_latency_quantiles(facts: DataFrame) -> DataFrame:
    return _latency_quantiles(facts, ["day"])


def hourly_latency_quantiles(facts: DataFrame) -> DataFrame:
    """Per day, hour and province code: approximate p50, p90 and p99 of success latency.

    A null province code is its own group.
    """
    return _latency_quantiles(facts, ["day", "hour", "province_code"])


def offset_ranges(batch: DataFrame) -> DataFrame:
    """Offsets a batch read per partition: smallest, and one past the largest."""
    return batch.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))


def quarantine_summary(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Rejected records per request day and reason.

    The day is the request day only when the request id starts with a valid
    stamp; other rejects fall under a null day.
    """
    rejects = classified.where(F.col("status") == "rejected").select(
        "partition", "offset", "reason",
        F.when(F.col("event_time").isNotNull(), F.col("day")).alias("day"))
    if dedupe:
        rejects = distinct_records(rejects)
    return rejects.groupBy("day", "reason").agg(F.count(F.lit(1)).alias("rejected"))


def copy_report(records: DataFrame) -> DataFrame:
    """Per topic and partition: landed rows, distinct records, and the copies among them.

    Rows equal in (topic, partition, offset) are copies of one record. The
    first aggregation is per offset, so a partition holding most of the
    topic is still spread over many tasks; the second is per partition and
    combines map-side. The repeated offsets are summarised by their number
    and their smallest and largest, never listed.
    """
    per_offset = records.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("_n"))
    repeated = F.col("_n") > 1
    return per_offset.groupBy("topic", "partition").agg(
        F.sum("_n").cast("bigint").alias("landed_rows"),
        F.count(F.lit(1)).alias("records"),
        (F.sum("_n") - F.count(F.lit(1))).cast("bigint").alias("copy_rows"),
        F.count(F.when(repeated, F.lit(1))).alias("repeated_offsets"),
        F.min(F.when(repeated, F.col("offset"))).alias("first_repeated_offset"),
        F.max(F.when(repeated, F.col("offset"))).alias("last_repeated_offset"))


def resend_report(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Request ids carried by more than one fact record, with the time between arrivals.

    Arrival is the broker timestamp. Count, first and last arrival all
    combine map-side, so a request id resent very often costs no more than a
    rare one.
    """
    facts = of_status(classified, "fact",
                      ("partition", "offset", "requestId", "timestamp"), dedupe)
    per_id = facts.groupBy("requestId").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("timestamp").alias("first_arrival"),
        F.max("timestamp").alias("last_arrival"))
    delay = F.floor((F.unix_micros("last_arrival") - F.unix_micros("first_arrival")) / 1000)
    return per_id.where(F.col("records") > 1).withColumn(
        "resend_delay_ms", delay.cast("bigint"))


def result_code_mix(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Recharge notifications per request day and result code, with each code's share of the day.

    Success is the one code that counts as paid; the others tell which
    failures dominate. The share divides by the day's total after the
    aggregation, a small join over days.
    """
    facts = of_status(classified, "fact", ("partition", "offset", "day", "bussinessRst"), dedupe)
    per_code = facts.groupBy("day", F.col("bussinessRst").alias("result_code")).agg(
        F.count(F.lit(1)).alias("total"))
    per_day = per_code.groupBy("day").agg(F.sum("total").alias("_day_total"))
    return per_code.join(per_day, "day").select(
        "day", "result_code", "total",
        (F.col("total") / F.col("_day_total")).alias("share"))


def kpi_revisions(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each day's orders, successes and amount as known at the end of every later date.

    A fact is known from the date on which its record arrived. ``completeness`` is the share of the
    day's final orders. Facts are added up per day and arrival date first; only those sums are
    accumulated.
    """
    facts = of_status(classified, "fact", ("partition", "offset", "day", "timestamp", "success", "amount"), dedupe)
    arrived = facts.groupBy("day", F.to_date("timestamp").alias("as_of")).agg(
        F.count(F.lit(1)).alias("total"), F.sum("success").alias("success"), F.sum("amount").alias("amount"))
    of_day = Window.partitionBy("day")
    known = of_day.orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("total").over(known)
    return arrived.select(
        "day", "as_of", total.alias("total"), F.sum("success").over(known).alias("success"),
        F.sum("amount").over(known).cast(MONEY).alias("amount"),
        (total / F.sum("total").over(of_day)).alias("completeness"))


def consumer_lag(records: DataFrame, positions: DataFrame) -> DataFrame:
    """Per partition: where a consumer goes on reading, and how many records it has yet to read or has lost.

    Reading goes on at the saved position, or at the smallest offset held if that is larger or no
    position is saved. Copies of a record count once: unread offsets are kept as bits of one bitmap per
    slice, so the shuffle carries bitmaps and not the records.
    """
    part = ["topic", "partition"]
    saved = positions.groupBy(*part).agg(F.max("offset").alias("saved_offset"))
    unread = F.col("saved_offset").isNull() | (F.col("offset") >= F.col("saved_offset"))
    slices = (records.select(*part, "offset", "timestamp").join(size_checked_broadcast(saved), part, "left")
              .groupBy(*part, "saved_offset", F.floor(F.col("offset") / BITMAP_OFFSETS).alias("_slice")).agg(
                  F.min("offset").alias("_first"),
                  F.bitmap_construct_agg(F.when(unread, F.col("offset") % BITMAP_OFFSETS)).alias("_unread"),
                  F.min(F.when(unread, F.col("timestamp"))).alias("_oldest")))
    held = slices.groupBy(*part, "saved_offset").agg(
        F.min("_first").alias("_first"), F.sum(F.bitmap_count("_unread")).alias("unread"),
        F.min("_oldest").alias("oldest_unread"))
    lost = F.greatest(F.col("_first") - F.col("saved_offset"), F.lit(0))
    return held.select(*part, "saved_offset", F.greatest("saved_offset", "_first").alias("start_offset"),
                       lost.alias("lost"), "unread", "oldest_unread")
