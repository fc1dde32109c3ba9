"""Decoding and classifying topic records: the shared fact table and its quarantine.

Every recharge query starts here. A record is decoded once, classified as a
fact, a reject (with the first reason that applies) or another service, and
given its typed fact columns. The same transformations serve batch reads of
the landed topic and streaming reads of the live topic.

For a landed table, exact copies of a record (same partition and offset)
count once. Copies are identical in every column, so a ``distinct`` over any
projection that keeps ``(partition, offset)`` leaves one row per record. It
runs *after* decoding, classifying and filtering, so the shuffle that finds
copies carries only the narrow typed rows a query needs, never the raw JSON,
and it is a hash aggregation with a map-side step rather than a sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topup.functions import stamps
from topup.functions.text import ascii_lower
from topup.schemas import (DEFAULT_TOPIC, FACT_COLUMNS, LOG_FIELDS,
                           MONEY, RECHARGE_SERVICE, SUCCESS_CODE, log_json_schema)

RECORD_KEY = ("partition", "offset")

# Reasons a recharge record is set aside, in the order they are tested.
REJECT_REASONS = (
    "malformed_json",
    "missing_service",
    "missing_result",
    "bad_request_id",
    "bad_fee",
    "bad_notify_time",
)

FEE_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def of_topic(records: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Records of one topic; the filter reaches the Parquet scan."""
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record of a projection that keeps ``(partition, offset)``."""
    missing = [c for c in RECORD_KEY if c not in df.columns]
    if missing:
        raise ValueError(f"a record projection needs {missing}")
    return df.distinct()


def number_text(value: Column, field: str, parsed: Column) -> Column:
    """A parsed field as the message writes it: the parser shortens numbers with a fraction
    (``1000.50`` becomes ``1000.5``), so their digits are taken from the message."""
    written = F.regexp_extract_all(value, F.lit(rf'"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == parsed.try_cast("double"))
    return F.when(parsed.contains("."), F.coalesce(F.try_element_at(same, F.lit(-1)), parsed)).otherwise(parsed)


def decode_log(records: DataFrame, value: str = "value", more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Add the six log fields and ``more_fields`` as text, plus ``malformed`` for undecodable values.

    A value is malformed when it is anything but one JSON object: null, empty, truncated,
    or followed by more text. Field names match exactly; other fields are ignored.

    The parser stops at the end of the first object, so the value is read as the first
    element of an array, which fails or gets longer where more follows. Only what looks like the
    end of that array gets past it; such a value is also read as the field of an object, where it
    fails. The parse is emitted by a generator, which filters on the decoded fields cannot be
    pushed below; otherwise the optimizer would inline the parse into every pushed-down predicate
    and decode each message twice.
    """
    wanted = (*LOG_FIELDS, *more_fields)
    parsed = F.from_json(F.concat(F.lit("["), F.col(value), F.lit(",{}]")), log_json_schema(wanted),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    as_field = F.get_json_object(F.concat(F.lit('{"v":'), F.col(value), F.lit("}")), "$.v")
    more = F.col(value).rlike(r"(?s)\}\s*,\s*\{.*\]") & as_field.isNull()
    with_json = records.select(*records.columns, F.inline(F.array(F.struct(
        parsed.alias("_logs"), more.alias("_more")))))
    log = F.get("_logs", F.lit(0))
    malformed = F.coalesce((F.size("_logs") != 2) | log.isNull() | F.col("_more"), F.lit(True))
    fields = [F.when(~malformed, number_text(F.col(value), f, log[f])).alias(f) for f in wanted]
    return with_json.select(*records.columns, *fields, malformed.alias("malformed"))


def service_match(service: Column, name: str = RECHARGE_SERVICE,
                  ignore_case: bool = False) -> Column:
    """Exact service-name match, or one that ignores ASCII letter case."""
    if ignore_case:
        return ascii_lower(service) == F.lit(name.lower())
    return service == F.lit(name)


def classify(decoded: DataFrame, service: str = RECHARGE_SERVICE,
             success_code: str = SUCCESS_CODE, ignore_case: bool = False) -> DataFrame:
    """Add ``status`` ('fact', 'rejected' or 'other'), ``reason`` and the fact columns.

    Reasons follow a fixed order: malformed JSON, missing service, then for
    the recharge service only a missing result or bad request id, then for
    successes only a bad fee or bad completion time. A missing province code
    is not a reason. Failures carry zero amount and latency whatever their
    fee and completion time hold.
    """
    rid, svc, rst = F.col("requestId"), F.col("serviceName"), F.col("bussinessRst")
    # The stamps and the fee are the costly part of classifying; a generator
    # computes each once, so that the status filter pushed down by the
    # optimizer reuses them instead of parsing the stamps a second time.
    measured = F.struct(
        stamps.stamp_millis(rid).alias("_event_ms"),
        stamps.stamp_millis(F.col("receiveNotifyTime"), exact=True).alias("_notify_ms"),
        F.when(F.col("chargefee").rlike(FEE_PATTERN),
               F.col("chargefee").try_cast(MONEY)).alias("_fee"))
    stamped = decoded.select(*decoded.columns, F.inline(F.array(measured))).withColumn(
        "_is_service", F.coalesce(service_match(svc, service, ignore_case), F.lit(False)))
    ok = F.coalesce(rst == F.lit(success_code), F.lit(False))
    reason = (
        F.when(F.col("malformed"), F.lit("malformed_json"))
        .when(svc.isNull(), F.lit("missing_service"))
        .when(~F.col("_is_service"), F.lit(None))
        .when(rst.isNull(), F.lit("missing_result"))
        .when(F.col("_event_ms").isNull(), F.lit("bad_request_id"))
        .when(~ok, F.lit(None))
        .when(F.col("_fee").isNull(), F.lit("bad_fee"))
        .when(F.col("_notify_ms").isNull(), F.lit("bad_notify_time"))
    )
    stamp = stamps.stamp_of(rid)
    classified = stamped.withColumn("reason", reason).withColumns({
        "status": F.when(F.col("reason").isNotNull(), F.lit("rejected"))
                   .when(F.col("_is_service"), F.lit("fact"))
                   .otherwise(F.lit("other")),
        "stamp": stamp,
        "day": stamps.day_of(stamp),
        "hour": stamps.hour_of(stamp),
        "minute": stamps.minute_of(stamp),
        "province_code": F.col("provinceCode"),
        "event_time": stamps.millis_to_time(F.col("_event_ms")),
        "notify_time": stamps.millis_to_time(F.col("_notify_ms")),
        "success": ok.cast("bigint"),
        "amount": F.when(ok, F.col("_fee")).otherwise(F.lit(0).cast(MONEY)),
        "latency_ms": F.when(ok, F.col("_notify_ms") - F.col("_event_ms"))
                       .otherwise(F.lit(0).cast("bigint")),
    })
    return classified.drop("_is_service", "_event_ms", "_notify_ms", "_fee")


def classified_records(records: DataFrame, topic: str = DEFAULT_TOPIC,
                       ignore_case: bool = False, service: str = RECHARGE_SERVICE,
                       success_code: str = SUCCESS_CODE, more_fields: tuple[str, ...] = ()) -> DataFrame:
    """Records of a topic, decoded and classified; copies are still present.

    ``more_fields`` names JSON fields to read as text besides those of the log.

    Use ``facts_of``, ``rejects_of`` or ``distinct_records`` on a projection
    to get one row per record.
    """
    decoded = decode_log(of_topic(records, topic), more_fields=more_fields)
    return classify(decoded, service, success_code, ignore_case)


def of_status(classified: DataFrame, status: str, columns, dedupe: bool = True) -> DataFrame:
    """Rows of one status, projected, one per record when ``dedupe``.

    Turn ``dedupe`` off for sources that cannot deliver a record twice, such
    as a live broker subscription or a replay that removed copies.
    """
    rows = classified.where(F.col("status") == status).select(*columns)
    return distinct_records(rows) if dedupe else rows


def facts_of(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """The typed fact rows of classified records."""
    return of_status(classified, "fact", FACT_COLUMNS, dedupe)


def rejects_of(classified: DataFrame, dedupe: bool = True) -> DataFrame:
    """The quarantined records with their reason and raw value."""
    return of_status(classified, "rejected", ("partition", "offset", "reason", "value"), dedupe)


def recharge_facts(records: DataFrame, dedupe: bool = True, **kw) -> DataFrame:
    """One typed fact row per recharge notification of the topic."""
    return facts_of(classified_records(records, **kw), dedupe)


def rejected_messages(records: DataFrame, dedupe: bool = True, **kw) -> DataFrame:
    """Recharge records set aside, with the first reason that applies."""
    return rejects_of(classified_records(records, **kw), dedupe)


def successes(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("success") == 1)
