"""The current state of every recharge request, published to a topic keyed by request id.

Spark's state store keeps each request's newest record. A batch sends one message for each request
that it changed, always to the partition of its id, so a request's messages lie in order. A
request's state has as many notifications as records made it; with the request id, that number is
the message's id. A batch that is sent again therefore repeats ids, and readers drop the repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from topup.operators.records import classified_records, of_status
from topup.schemas import MONEY
from topup.streaming.jobs import JobSettings, on_persisted, start_query

STATUS_TOPIC = "recharge-status"
MESSAGE_ID = "message-id"

STATE_SCHEMA = T.StructType([
    T.StructField("result_code", T.StringType()), T.StructField("success", T.LongType()),
    T.StructField("amount", MONEY), T.StructField("province_code", T.StringType()),
    T.StructField("notifications", T.LongType()),
    T.StructField("first_seen", T.TimestampType()), T.StructField("last_seen", T.TimestampType())])

# Timestamps in messages keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def order_states(records: DataFrame, **kw) -> DataFrame:
    """One row per request id: what its newest record says, and how often and when it was notified.

    The newest record has the latest broker timestamp, then the largest partition and offset.
    """
    facts = of_status(classified_records(records, **kw), "fact", (
        "partition", "offset", "timestamp", "requestId", F.col("bussinessRst").alias("result_code"), "success",
        "amount", "province_code"), dedupe=not records.isStreaming)
    newest = F.max_by(F.struct("result_code", "success", "amount", "province_code"),
                      F.struct("timestamp", "partition", "offset"))
    states = facts.groupBy("requestId").agg(
        newest.alias("_newest"), F.count(F.lit(1)).alias("notifications"),
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen"))
    return states.select("requestId", "_newest.*", "notifications", "first_seen", "last_seen")


def state_messages(states: DataFrame, topic: str = STATUS_TOPIC, partitions: int = 6) -> DataFrame:
    """States as messages with a header that tells repeats apart."""
    message_id = F.concat_ws(":", "requestId", "notifications")
    return states.select(
        F.lit(topic).alias("topic"), F.pmod(F.xxhash64("requestId"), F.lit(partitions)).cast("int").alias("partition"),
        F.col("requestId").alias("key"), F.to_json(F.struct(*STATE_SCHEMA.names), JSON_OPTIONS).alias("value"),
        F.array(F.struct(F.lit(MESSAGE_ID).alias("key"), F.encode(message_id, "UTF-8").alias("value"))).alias("headers"))


def start_order_status(records: DataFrame, settings: JobSettings, send: Callable[[DataFrame], None],
                       topic: str = STATUS_TOPIC, partitions: int = 6) -> StreamingQuery:
    """Keep the state of every request and ``send`` messages for those that a batch changed.

    The stream must deliver each record once. ``send`` may fail half-way and is then called again
    with the same messages.
    """
    states = order_states(records, service=settings.service, success_code=settings.success_code)

    def handle(batch: DataFrame, batch_id: int) -> None:
        on_persisted(batch, lambda b: send(state_messages(b, topic, partitions)))

    return start_query(states, "order-status", settings, handle)


def without_repeats(messages: DataFrame) -> DataFrame:
    """Each message once, told apart by the id in its headers."""
    own = F.get(F.filter("headers", lambda h: h["key"] == MESSAGE_ID), F.lit(0))["value"]
    return messages.withColumn("message_id", own.cast("string")).dropDuplicates(["message_id"])


def current_states(messages: DataFrame) -> DataFrame:
    """What a reader of the whole topic ends up with: the latest state of every request."""
    state = F.from_json("value", STATE_SCHEMA, JSON_OPTIONS)
    read = without_repeats(messages).select(F.col("key").alias("requestId"), state.alias("_state"))
    return read.groupBy("requestId").agg(F.max_by("_state", "_state.notifications").alias("_state")).select(
        "requestId", "_state.*")
