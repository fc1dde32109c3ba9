"""Province rankings, as descending reads of leaderboards.

Ties are broken by member in descending byte order, which is what a
descending read of a sorted set gives and keeps results deterministic.
Spark compares strings by their UTF-8 bytes.

A day's ranking holds one row per known province, so each window partition
is bounded by the dimension size. The cross-day ranking is bounded by days
times provinces, which does not grow with message volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topup.operators.joins import province_join
from topup.operators.kpis import kpi_province_codes


def rank_within(df: DataFrame, partition: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_provinces(named_daily: DataFrame, measure: str) -> DataFrame:
    """Rank each day's named provinces by ``measure``; null names are skipped."""
    rows = named_daily.where(F.col("province").isNotNull()).select("day", "province", measure)
    return rank_within(rows, ["day"], [F.desc(measure), F.desc("province")])


def province_orders(nocase_facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Orders per day and province name, over facts joined to the dimension."""
    joined = province_join(nocase_facts, dimension)
    return joined.groupBy("day", "province").agg(F.count(F.lit(1)).alias("total"))


def province_successes(nocase_facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Summed success flag per day and province name; zero-success pairs kept."""
    joined = province_join(nocase_facts, dimension)
    return joined.groupBy("day", "province").agg(
        F.sum("success").cast("bigint").alias("success"))


def province_scores(nocase_facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Orders and successes per day and province name in one aggregate."""
    joined = province_join(nocase_facts, dimension)
    return joined.groupBy("day", "province").agg(
        F.count(F.lit(1)).alias("total"), F.sum("success").cast("bigint").alias("success"))


def rank_province_days(scores: DataFrame) -> DataFrame:
    """Rank all (day, province) pairs across days, once per metric.

    ``scores`` has day, province, total and success. Order: score, then
    day, then province, all descending.
    """
    long = scores.select(
        "day", "province",
        F.explode(F.array(
            F.struct(F.lit("orders").alias("metric"), F.col("total").alias("score")),
            F.struct(F.lit("successes").alias("metric"), F.col("success").alias("score")),
        )).alias("_m"))
    long = long.select(F.col("_m.metric").alias("metric"), "day", "province",
                       F.col("_m.score").cast("bigint").alias("score"))
    ranked = rank_within(long, ["metric"],
                         [F.desc("score"), F.desc("day"), F.desc("province")])
    return ranked.select("metric", "day", "province", "score", "rank")


def top_province_days(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with most orders; a distributed top-k, then ranks."""
    top = orders.orderBy(F.desc("total"), F.desc("day"), F.desc("province")).limit(k)
    ranked = rank_within(top.withColumn("_one", F.lit(1)), ["_one"],
                         [F.desc("total"), F.desc("day"), F.desc("province")])
    return ranked.select("rank", "day", "province", "total")


def named_province_daily(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per day and code: orders and successes, then the name (null if unknown)."""
    from topup.operators.joins import province_lookup
    return province_lookup(kpi_province_codes(facts), dimension).select(
        "day", "province_code", "province", "total", "success")


def province_hourly(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Per day, hour and province code: orders and successes, then the name (null if unknown).

    The aggregate is small (hours times provinces), so naming it after the
    shuffle joins a few rows per code instead of every fact.
    """
    from topup.operators.joins import province_lookup
    per_hour = facts.groupBy("day", "hour", "province_code").agg(
        F.count(F.lit(1)).alias("total"), F.sum("success").cast("bigint").alias("success"))
    return province_lookup(per_hour, dimension).select(
        "day", "hour", "province_code", "province", "total", "success")


def province_rate_outliers(named_daily: DataFrame, deviations: int = 3) -> DataFrame:
    """The provinces of a day whose success rate lies more than ``deviations`` standard deviations
    below that of all the day's orders, so that few orders need a larger drop than many.

    ``named_daily`` has day, province_code, province, total and success. The comparison is made
    on whole numbers: with a province's n orders and s successes among the day's N and S, the
    condition is S n - s N > deviations * sqrt(S (N - S) n). A day has one row per code, so the
    window over it stays small.
    """
    def whole(name: str) -> Column:
        return F.col(name).cast("decimal(19,0)")

    day = Window.partitionBy("day")
    with_day = named_daily.withColumns({
        "_total": F.sum("total").over(day), "_success": F.sum("success").over(day)})
    drop = (whole("_success") * whole("total") - whole("success") * whole("_total")).cast("decimal(19,0)")
    spread = (whole("_success") * (whole("_total") - whole("_success"))).cast("decimal(25,0)") * whole("total").cast(
        "decimal(12,0)")
    far = (drop > 0) & (drop * drop > spread * F.lit(deviations ** 2).cast("decimal(4,0)"))
    return with_day.where(far).select(
        "day", "province_code", "province", "total", "success",
        (F.col("success").cast("double") / F.col("total")).alias("success_rate"),
        (F.col("_success").cast("double") / F.col("_total")).alias("day_rate"))
