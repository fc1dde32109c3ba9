"""Load of the recharge service: orders in progress at once, and orders to expect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Seconds of a slice of time; a day is a whole number of slices.
SLICE_SECONDS = 600

# Days before the forecast that it learns from: whole weeks, so that each weekday counts alike.
LEARNED_DAYS = 28


def peak_orders_in_flight(classified: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Per day, the most orders in progress at one moment, and the first moment with that many.

    An order is in progress from its request until just before its completion; a notification sent
    again with the same completion is the same order. Beginnings and ends are added up within slices
    of time. Only one row per slice is added up over the whole history, to carry on what earlier
    slices left in progress.
    """
    if 86_400 % slice_seconds:
        raise ValueError("a day must be a whole number of slices")
    orders = classified.where((F.col("status") == "fact") & (F.col("notify_time") > F.col("event_time"))).select(
        "requestId", "event_time", "notify_time").distinct()
    changes = orders.select(F.inline(F.array(
        F.struct(F.col("event_time").alias("at"), F.lit(1).alias("change")),
        F.struct(F.col("notify_time").alias("at"), F.lit(-1).alias("change")))))
    placed = changes.withColumn("_slice", F.floor(F.unix_seconds("at") / slice_seconds))
    # Without a row frame the running sum takes in all changes of the same moment.
    running = F.sum("change").over(Window.partitionBy("_slice").orderBy("at"))
    slices = placed.withColumn("_running", running).groupBy("_slice").agg(
        F.sum("change").alias("_net"),
        F.max(F.when(F.col("change") == 1, F.struct("_running", (-F.unix_micros("at")).alias("_before")))).alias("_top"))
    carried = F.coalesce(F.sum("_net").over(
        Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tops = slices.select("_slice", "_top", carried.alias("_carried")).where(F.col("_top").isNotNull())
    day = F.date_format(F.timestamp_seconds(F.col("_slice") * slice_seconds), "yyyyMMdd")
    peak = F.max(F.struct((F.col("_carried") + F.col("_top._running")).alias("peak"), F.col("_top._before").alias("_before")))
    return tops.groupBy(day.alias("day")).agg(peak.alias("_peak")).select(
        "day", "_peak.peak", F.timestamp_micros(-F.col("_peak._before")).alias("peak_at"))


def order_forecast(hourly: DataFrame, start: str, learned_days: int = LEARNED_DAYS) -> DataFrame:
    """Expected orders per province code and hour for the seven days from ``start`` (yyyyMMdd).

    ``hourly`` holds ``total`` per day, hour and code. A forecast is the weekday's mean number of orders
    (the mean of all days for a weekday not seen) times the share that the hour and code had in all
    orders of the learned days. Every code seen before ``start`` gets all hours; what really came
    stands beside the forecast and never changes it.
    """
    first = F.to_date(F.lit(start), "yyyyMMdd")
    dated = hourly.withColumn("_date", F.try_to_date("day", "yyyyMMdd"))
    past, learned = F.col("_date") < first, (F.col("_date") < first) & (F.col("_date") >= F.date_sub(first, learned_days))
    coming = F.explode(F.sequence(first, F.date_add(first, 6))).alias("_day")
    same_weekday = F.weekday("_date") == F.weekday("_day")
    volumes = (dated.where(learned).groupBy("_date").agg(F.sum("total").alias("_n")).select("_date", "_n", coming)
               .groupBy("_day").agg((F.coalesce(F.avg(F.when(same_weekday, F.col("_n"))), F.avg("_n"))
                                     / F.sum("_n")).alias("_volume")))
    came = (F.col("_date") >= first) & (F.col("_date") <= F.date_add(first, 6))
    by_hour = dated.groupBy("province_code", "hour").agg(
        F.max(past).alias("_seen"), F.sum(F.when(learned, F.col("total"))).alias("_past"),
        F.map_from_entries(F.collect_list(F.when(came, F.struct("_date", "total")))).alias("_came"))
    by_code = by_hour.groupBy("province_code").agg(
        F.max("_seen").alias("_seen"),
        F.map_from_entries(F.collect_list(F.struct("hour", F.struct("_past", "_came")))).alias("_hours")).where("_seen")
    hours = F.explode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))).alias("hour")
    grid = by_code.select("province_code", "_hours", hours).select(
        "province_code", "hour", F.try_element_at("_hours", F.col("hour")).alias("_hour"), coming)
    return grid.join(volumes, "_day", "left").select(
        F.date_format("_day", "yyyyMMdd").alias("day"), "hour", "province_code",
        F.coalesce(F.try_element_at("_hour._came", F.col("_day")), F.lit(0)).alias("orders"),
        F.coalesce(F.col("_hour._past") * F.col("_volume"), F.lit(0.0)).alias("forecast"))
