"""Signs of trouble in the recharge service: what fails, where it stops working, what stays silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topup.operators.joins import province_lookup
from topup.operators.records import of_status

# JSON fields whose values are compared with the day's average.
DRIVER_FIELDS = ("gatewayId", "channelCode", "provinceCode")

# Seconds of request time in which the facts of one province are put in order together.
SLICE_SECONDS = 600


def failure_drivers(classified: DataFrame, fields=DRIVER_FIELDS, dedupe: bool = True) -> DataFrame:
    """Per day and value of each field: facts, failures, failure rate and lift over the day's rate.

    ``classified`` must hold the fields as decoded text. Every fact counts once under each field; a
    missing value is a group of its own. The lift is null on a day without a failure. Only the
    counts per value are compared with the day, never the facts.
    """
    facts = of_status(classified, "fact", ("partition", "offset", "day", "success", *fields), dedupe)
    values = F.array(*[F.struct(F.lit(f).alias("attribute"), F.col(f).alias("value")) for f in fields])
    counts = facts.select("day", "success", F.inline(values)).groupBy("day", "attribute", "value").agg(
        F.count(F.lit(1)).alias("total"), F.sum(1 - F.col("success")).alias("failures"))
    of_day = Window.partitionBy("day", "attribute")
    rate = F.col("failures") / F.col("total")
    day_rate = F.sum("failures").over(of_day) / F.sum("total").over(of_day)
    return counts.select("day", "attribute", "value", "total", "failures", rate.alias("failure_rate"),
                         F.try_divide(rate, day_rate).alias("lift"))


def province_outages(facts: DataFrame, dimension: DataFrame, least: int = 5,
                     slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Runs of at least ``least`` failures in a row per province code, with start, length and recovery.

    Facts are ordered by request time, partition and offset. They are put in order within slices of
    time, so that a busy province is spread over many tasks. A run that touches an edge of its slice
    is then joined with its continuation in the next slices: at most two such runs stay of each slice,
    and these alone are ordered over a province's whole history.
    """
    in_slice = Window.partitionBy("province_code", "_slice").orderBy("event_time", "partition", "offset")
    earlier = Window.unboundedPreceding, -1
    failed, recovered = F.col("success") == 0, F.col("recovered_at").isNotNull()
    # A success belongs to the run of failures that it ends: both follow equally many successes.
    runs = (facts.select("province_code", "event_time", "partition", "offset", "success",
                         F.floor(F.unix_seconds("event_time") / slice_seconds).alias("_slice"))
            .withColumn("_run", F.coalesce(F.sum("success").over(in_slice.rowsBetween(*earlier)), F.lit(0)))
            .groupBy("province_code", "_slice", "_run").agg(
                F.min(F.when(failed, F.struct("event_time", "partition", "offset"))).alias("first"),
                F.sum(failed.cast("bigint")).alias("failures"),
                F.max(F.when(failed, F.col("event_time"))).alias("last_failure_at"),
                F.max(F.when(~failed, F.col("event_time"))).alias("recovered_at")))
    run = F.struct("first", "failures", "last_failure_at", "recovered_at")
    at_edge = (F.col("_run") == 0) | ~recovered
    slices = runs.where(at_edge | (F.col("failures") >= least)).groupBy("province_code", "_slice").agg(
        F.sort_array(F.collect_list(F.when(at_edge, F.struct("_run", run.alias("run"))))).alias("_edges"),
        F.collect_list(F.when(~at_edge, run)).alias("_whole"))
    edges = slices.select("province_code", "_slice", "_whole", F.posexplode("_edges").alias("_pos", "_edge")).select(
        "province_code", "_slice", "_pos", F.when(F.col("_pos") == 0, F.col("_whole")).alias("_whole"), "_edge.run.*")
    over_slices = Window.partitionBy("province_code").orderBy("_slice", "_pos").rowsBetween(*earlier)
    joined = (edges.withColumn("_chain", F.coalesce(F.sum(recovered.cast("int")).over(over_slices), F.lit(0)))
              .groupBy("province_code", "_chain").agg(
                  F.flatten(F.collect_list("_whole")).alias("_whole"), F.min("first").alias("first"),
                  F.sum("failures").alias("failures"), F.max("last_failure_at").alias("last_failure_at"),
                  F.max("recovered_at").alias("recovered_at")))
    outages = joined.select("province_code", F.inline(F.concat("_whole", F.array(run)))).where(F.col("failures") >= least)
    return province_lookup(outages, dimension).select(
        "first.partition", "first.offset", "province_code", "province", "failures",
        F.col("first.event_time").alias("started_at"), "last_failure_at", "recovered_at")


def missing_traffic(hourly: DataFrame, dimension: DataFrame, deviations: int = 3) -> DataFrame:
    """Orders per day, hour and province code against the same hour of the seven days before.

    ``hourly`` holds ``total`` per day, hour and code. An hour without orders gives a row if it had
    any in those seven days. It is ``low`` if it lacks more than ``deviations`` times the square root
    of the usual number, compared on whole numbers. Days run from the eighth to the last.
    """
    dated = hourly.select(F.try_to_date("day", "yyyyMMdd").alias("_date"), "hour", "province_code", "total")
    span = dated.agg(F.struct(F.date_add(F.min("_date"), 7).alias("first"), F.max("_date").alias("last"))).scalar()
    week = (dated.select("hour", "province_code", "total", "_date", F.explode(F.sequence(F.lit(0), F.lit(7))).alias("_ago"))
            .groupBy(F.expr("date_add(_date, _ago)").alias("_date"), "hour", "province_code").agg(
                F.coalesce(F.sum(F.when(F.col("_ago") == 0, F.col("total"))), F.lit(0)).alias("total"),
                F.sum(F.when(F.col("_ago") > 0, F.col("total"))).alias("_before"))
            .where(F.col("_before").isNotNull() & F.col("_date").between(span["first"], span["last"])))
    lacking = (F.col("_before") - 7 * F.col("total")).cast("decimal(18,0)")
    low = (lacking > 0) & (lacking * lacking > F.col("_before").cast("decimal(18,0)") * (7 * deviations * deviations))
    return province_lookup(week, dimension).select(
        F.date_format("_date", "yyyyMMdd").alias("day"), "hour", "province_code", "province", "total",
        (F.col("_before") / 7).alias("usual"), low.alias("low"))
