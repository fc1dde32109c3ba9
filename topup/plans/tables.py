"""Reading the input tables of a folder, and the shared derived inputs of the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup.operators.records import classified_records, facts_of
from topup.session import use_utc
from topup.sources.dimensions import dimension_from_lines, dimension_table
from topup.sources.topic import spread_small_input


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    use_utc(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed recharge topic, spread over the cluster if its scan is narrow."""
    return spread_small_input(table(spark, folder, "recharge_messages"))


def classified(spark: SparkSession, folder: str, ignore_case: bool = False) -> DataFrame:
    """Distinct records of the recharge topic, decoded and classified."""
    return classified_records(messages(spark, folder), ignore_case=ignore_case)


def facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with the exact service match."""
    return facts_of(classified(spark, folder))


def nocase_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with the service matched ignoring ASCII case."""
    return facts_of(classified(spark, folder, ignore_case=True))


def provinces(spark: SparkSession, folder: str) -> DataFrame:
    """The configured province dimension."""
    return dimension_table(table(spark, folder, "provinces"))


def text_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The province dimension parsed from its raw text lines."""
    return dimension_from_lines(table(spark, folder, "province_lines"))


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "text_lines")


def counter_store(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "counter_store")
