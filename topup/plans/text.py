"""Batch queries over the text line stream: tokens, word counts, top words, sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topup.operators import words
from topup.plans import tables as t
from topup.session import new_run_folder
from topup.sources.topic import publish_rows, write_partition_folders


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return words.tokenize(t.lines(spark, folder))


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_count(t.lines(spark, folder))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_words(words.word_count(t.lines(spark, folder)), 20)


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.approx_distinct_words(t.lines(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.approx_top_words(t.lines(spark, folder), 20)


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    return words.trending_words(t.lines(spark, folder), 20)


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The line table as messages of topic ``lines``, landed as a folder for each of its three
    partitions and read back."""
    path = f"{new_run_folder(spark, 'published-topic')}/messages"
    messages = publish_rows(t.lines(spark, folder), "line_id", "lines", 3)
    write_partition_folders(messages, path)
    return spark.read.schema(messages.schema).parquet(path).select(messages.columns)
