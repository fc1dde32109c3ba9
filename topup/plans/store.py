"""Batch queries over a published counter store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup.operators import store
from topup.plans import tables as t
from topup.session import new_run_folder
from topup.streaming.jobs import counter_table


def counter_read(spark: SparkSession, folder: str) -> DataFrame:
    return store.counter_read(t.counter_store(spark, folder))


def leaderboard_read(spark: SparkSession, folder: str) -> DataFrame:
    return store.leaderboard_read(t.counter_store(spark, folder))


def counter_store_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the store's history as one table, compact it, and read the result."""
    table = counter_table(spark, new_run_folder(spark, "compaction"))
    table.publish(store.compact(t.counter_store(spark, folder)), "history", 0)
    table.rewrite()
    return table.read()
