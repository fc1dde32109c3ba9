"""Money owed per day and province, when notifications may be sent more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topup.operators.joins import province_lookup
from topup.operators.records import of_status
from topup.schemas import MONEY


def daily_settlement(classified: DataFrame, dimension: DataFrame, dedupe: bool = True) -> DataFrame:
    """Paid requests and their amount per day and province code, each request charged once.

    A request's earliest record, by arrival, partition and offset, is charged. Its other records
    are repeats, whatever amount or province they name; their amounts add up in ``repeat_amount``
    beside the charged record, so both columns together give the day's plain sum. A null code is
    a group of its own. Requests combine map-side, so one sent very often costs no more than others.
    """
    paid = of_status(classified.where(F.col("success") == 1), "fact",
                     ("partition", "offset", "timestamp", "requestId", "day", "province_code", "amount"), dedupe)
    charged = paid.groupBy("requestId", "day").agg(
        F.min(F.struct("timestamp", "partition", "offset", "province_code", "amount")).alias("_first"),
        F.sum("amount").alias("_all"))
    per_code = charged.groupBy("day", F.col("_first.province_code").alias("province_code")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("_first.amount").cast(MONEY).alias("amount"),
        F.sum(F.col("_all") - F.col("_first.amount")).cast(MONEY).alias("repeat_amount"))
    return province_lookup(per_code, dimension).select(
        "day", "province_code", "province", "requests", "amount", "repeat_amount")
