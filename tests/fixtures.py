"""Hand-written inputs for the edge-case tests.

All rows here are made up for the tests: the ids, fees, province codes and
names are invented and describe no real order or place.
"""

from __future__ import annotations

import datetime as dt
import json

from topup.schemas import ENVELOPE_SCHEMA, LINE_SCHEMA

ABSENT = object()

# Request stamp, service, result, fee, completion stamp, province code.
EDGE_ROWS = [
    ("20170412030008190", "reChargeNotifyReq", "0000", "1000", "20170412030031117", "100"),
    ("20170412030045000", "reChargeNotifyReq", "0000", "3000", "20170412030105000", "200"),
    ("20170412030110000", "reChargeNotifyReq", "9999", ABSENT, ABSENT, "200"),
    ("20170412115959000", "reChargeNotifyReq", "0000", "500", "20170412120001000", "100"),
    ("20170412125959000", "reChargeNotifyReq", "0000", "500", "20170412130001000", "210"),
    ("20170412235959500", "reChargeNotifyReq", "0000", "10.50", "20170413000000500", "100"),
    ("20170413080000000", "reChargeNotifyReq", "9999", "2000", "20170413080001000", "100"),
    ("20170412040000000", "RECHARGENOTIFYREQ", "0000", "700", "20170412040001000", "100"),
    ("20170412040000000", "otherServiceReq", ABSENT, ABSENT, ABSENT, ABSENT),
    ("20170412050000000", "reChargeNotifyReq", "0000", "200", "20170412045959000", "999"),
    ("20170412030045000", "reChargeNotifyReq", "0000", "3000", "20170412030105000", "200"),
]

PROVINCE_LINES = ["100 北岭", "200 广泽", "210 东坪"]

FIELDS = ("requestId", "serviceName", "bussinessRst", "chargefee", "receiveNotifyTime",
          "provinceCode")


def message(stamp, service, result, fee, notify, code, suffix="000000000000001", **extra):
    values = (stamp + suffix if stamp is not ABSENT else ABSENT, service, result, fee, notify,
              code)
    body = {k: v for k, v in zip(FIELDS, values) if v is not ABSENT}
    body.update(extra)
    return json.dumps(body)


def edge_messages():
    return [message(*row, suffix=f"{i:015d}") for i, row in enumerate(EDGE_ROWS, start=1)]


def envelopes(spark, values, topic="recharge", partition=0, start=0, copies=()):
    """An envelope table with one record per value, offsets from ``start``."""
    base = dt.datetime(2017, 4, 14, 0, 0, 0)
    rows = [(topic, partition, start + i, None, v, base + dt.timedelta(seconds=i))
            for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def lines(spark, values):
    base = dt.datetime(2017, 4, 14, 0, 0, 0)
    return spark.createDataFrame(
        [(i, base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)], LINE_SCHEMA)
