"""Schemas of the inputs and outputs, and the names and codes of the wire format."""

from __future__ import annotations

from pyspark.sql import types as T

# Wire-format constants of the top-up notification log. The misspelled
# result field is part of the format.
RECHARGE_SERVICE = "reChargeNotifyReq"
SUCCESS_CODE = "0000"
DEFAULT_TOPIC = "recharge"
DEFAULT_KEY_PREFIX = "rc"

# The six top-level JSON fields the jobs read, in the order they are reported.
LOG_FIELDS = (
    "requestId",
    "serviceName",
    "bussinessRst",
    "chargefee",
    "receiveNotifyTime",
    "provinceCode",
)


def log_json_schema(fields: tuple[str, ...] = LOG_FIELDS) -> T.ArrayType:
    """JSON schema used to decode message values. Every field is read as text, so a nested value
    comes back as its JSON text."""
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType(), True) for f in fields]))


# One record of the topic as landed or as delivered by the broker.
ENVELOPE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
])

LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("received_at", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

DIMENSION_SCHEMA = T.StructType([
    T.StructField("province_code", T.StringType(), True),
    T.StructField("province", T.StringType(), True),
])

POSITIONS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
])

COUNTER_STORE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), True),
    T.StructField("field", T.StringType(), True),
    T.StructField("value", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("written_at", T.TimestampType(), True),
])

MONEY = T.DecimalType(18, 2)

FACT_COLUMNS = (
    "partition", "offset", "day", "hour", "minute", "province_code",
    "event_time", "success", "amount", "latency_ms",
)

# Columns of the all-grains KPI table; measures a grain lacks are null.
GRAIN_COLUMNS = (
    "grain", "day", "hour", "minute", "province_code", "province",
    "total", "success", "amount", "latency_ms",
)
