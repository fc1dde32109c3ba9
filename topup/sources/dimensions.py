"""The province dimension: from a raw ``code name`` text file, or from a mapping."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topup.schemas import DIMENSION_SCHEMA


def dimension_from_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Parse ``code name`` lines (one blank between, no header).

    Trailing carriage returns and blanks are removed and lines left empty are
    skipped. The code is the text before the first blank, the name the text
    after it up to the next blank. Identical lines give one row.
    """
    clean = F.regexp_replace(F.col(value), r"[\r ]+$", "")
    parts = F.split(clean, " ", -1)
    return (lines.select(clean.alias("_line"), parts.alias("_parts"))
            .where(F.col("_line") != "")
            .select(F.col("_parts").getItem(0).alias("province_code"),
                    F.get(F.col("_parts"), 1).alias("province"))
            .dropDuplicates(["province_code", "province"]))


def read_dimension_text(spark: SparkSession, path: str) -> DataFrame:
    """Load the dimension from a UTF-8 text file of ``code name`` lines."""
    return dimension_from_lines(spark.read.text(path))


def dimension_from_mapping(spark: SparkSession, mapping: Mapping[str, str]) -> DataFrame:
    """Build the dimension from a configured code-to-name mapping."""
    return spark.createDataFrame(sorted(mapping.items()), DIMENSION_SCHEMA)


def dimension_table(provinces: DataFrame) -> DataFrame:
    """A configured dimension table, values unchanged."""
    return provinces.select(F.col("province_code").cast("string"),
                            F.col("province").cast("string"))
