"""Province joins: naming facts or aggregates from the province dimension.

The dimension is broadcast only after its size is checked; above the limit
the join falls back to a shuffle join chosen by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000


def size_checked_broadcast(small: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``small`` marked for broadcast if it has at most ``limit`` rows.

    The check runs a bounded count (it stops reading after ``limit + 1``
    rows), so it costs little even when the side turns out to be large.
    """
    if small.isStreaming:
        return small
    n = small.limit(limit + 1).count()
    return F.broadcast(small) if n <= limit else small


def province_join(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Inner join on the exact code: facts of unknown provinces are dropped."""
    return facts.join(size_checked_broadcast(dimension), "province_code", "inner")


def province_lookup(rows: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join on the exact code: unknown or null codes get a null name.

    Codes in the dimension are unique, so no row is repeated.
    """
    return rows.join(size_checked_broadcast(dimension), "province_code", "left")


def unknown_province_codes(facts: DataFrame, dimension: DataFrame) -> DataFrame:
    """Codes of the facts that the dimension lacks, with volume and day count.

    A null code is its own group; codes compare as text.
    """
    per_day = facts.groupBy("province_code", "day").agg(F.count(F.lit(1)).alias("n"))
    per_code = per_day.groupBy("province_code").agg(
        F.sum("n").cast("bigint").alias("total"), F.count(F.lit(1)).alias("days"))
    known = size_checked_broadcast(dimension.select("province_code"))
    return per_code.join(known, per_code["province_code"].eqNullSafe(known["province_code"]),
                         "left_anti")
