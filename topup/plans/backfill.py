"""Recomputing published KPIs from the archived topic, and repairing a store that disagrees with it.

Both work on the tables that the streaming jobs publish, which may go on publishing meanwhile or
afterwards (see ``continue_published`` of the jobs' settings). Running them twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup.operators import kpis, layouts
from topup.operators.joins import size_checked_broadcast
from topup.operators.records import classified_records, facts_of, rejects_of
from topup.schemas import COUNTER_STORE_SCHEMA, DEFAULT_KEY_PREFIX
from topup.sinks import store
from topup.sinks.published import PublishedTable
from topup.streaming.jobs import counter_table, kpi_table

DAY_OF_KEY = r"([0-9]{8})$"
LAYOUT_KEY = r"^:((day|hour|minute|pro-total|pro-success):|pro-(total|success)-zsort)[0-9]{8}\z"


def counters_of(grains: DataFrame, prefix: str = DEFAULT_KEY_PREFIX) -> DataFrame:
    """All counters and leaderboard scores (key, field, value) of an all-grains table."""
    boards = store.board_entries_as_counters(layouts.leaderboard_entries(grains, prefix))
    return layouts.kpi_key_layout(grains, prefix).unionByName(boards)


def replace_days(table: PublishedTable, fresh: DataFrame, days: DataFrame, day_of) -> None:
    """Put ``fresh`` in the place of all rows of these days."""
    if table.state()[0] == 0:
        table.publish(fresh, "backfill", 0)
    else:
        table.rewrite(lambda old: old.withColumn("_day", day_of).join(
            days.withColumnRenamed("day", "_day"), "_day", "left_anti").select(fresh.columns).unionByName(fresh))


def backfill_kpis(spark: SparkSession, archive: DataFrame, dimension: DataFrame, root: str,
                  prefix: str = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Recompute the KPIs of the archive's days, publish them and return all published rows.

    ``root`` is the ``out`` folder of a KPI job, or a new one. Values of days that the archive does
    not cover stay. Rejected records are written to ``<root>/rejected`` with their reason.
    """
    classified = classified_records(archive)
    store.write_version(spark, rejects_of(classified), f"{root}/rejected")
    grains = kpis.name_grains(kpis.all_grains(facts_of(classified)), dimension)
    grains = spark.read.parquet(store.write_version(spark, grains, f"{root}/recomputed"))
    days = size_checked_broadcast(grains.select("day").distinct())
    counters = counters_of(grains, prefix).withColumn("batch_id", F.lit(None).cast("bigint")).withColumn(
        "written_at", F.current_timestamp()).select(COUNTER_STORE_SCHEMA.names)
    replace_days(counter_table(spark, root), counters, days, F.regexp_extract("key", DAY_OF_KEY, 1))
    replace_days(kpi_table(spark, root), grains, days, F.col("day"))
    return kpi_table(spark, root).read()


def repair_counters(spark: SparkSession, archive: DataFrame, dimension: DataFrame, root: str,
                    prefix: str = DEFAULT_KEY_PREFIX) -> DataFrame:
    """Put the counters of the archive's days right, and return what was wrong: key, field, the
    stored text and the expected number, null where a field is missing or has to go.

    Values are compared as numbers. Keys of other layouts and of other days are left alone.
    """
    table = counter_table(spark, root)
    grains = kpis.name_grains(kpis.all_grains(facts_of(classified_records(archive))), dimension)
    right = spark.read.parquet(store.write_version(spark, counters_of(grains, prefix), f"{root}/expected"))
    day = F.regexp_extract("key", DAY_OF_KEY, 1)
    days = size_checked_broadcast(right.select(day.alias("_day")).distinct())
    layout = F.col("key").startswith(prefix) & F.substr("key", F.lit(len(prefix) + 1)).rlike(LAYOUT_KEY)
    stored = table.read().where(layout).withColumn("_day", day).join(days, "_day", "left_semi").select(
        "key", "field", F.col("value").alias("stored"))
    expected = right.select("key", "field", F.col("value").cast("decimal(18,2)").alias("expected"))
    number = F.col("stored").try_cast("decimal(38,10)")
    wrong = stored.join(expected, ["key", "field"], "full").where(
        F.col("expected").isNull() | number.isNull() | (number != F.col("expected")))
    wrong = spark.read.parquet(store.write_version(spark, wrong, f"{root}/repaired"))

    def repaired(old: DataFrame) -> DataFrame:
        fixed = right.join(wrong.where("expected is not null"), ["key", "field"], "left_semi").withColumns(
            {"batch_id": F.lit(None).cast("bigint"), "written_at": F.current_timestamp()})
        return old.join(wrong, ["key", "field"], "left_anti").select(old.columns).unionByName(fixed.select(old.columns))

    if not wrong.isEmpty():
        table.rewrite(repaired)
    return wrong
