"""Column expressions for the 17-digit ``yyyyMMddHHmmssSSS`` stamps.

A stamp is read from its digits rather than by a pattern parser: the date
part is cast from ``yyyy-MM-dd`` text (Spark's fast date cast, which rejects
month 13 or 30 February), and the clock fields are range-checked. This
gives a 24-hour clock and a result that does not depend on the session time
zone. Everything stays a JVM expression inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def stamp_of(request_id: Column) -> Column:
    """The first 17 characters of a request id: the request stamp."""
    return F.substring(request_id, 1, 17)


def stamp_millis(text: Column, exact: bool = False) -> Column:
    """Milliseconds since the epoch of a stamp read as UTC wall clock.

    ``text`` must start with 17 digits (or be exactly 17 digits when
    ``exact``) forming a valid date and a valid 24-hour time; otherwise the
    result is null.
    """
    pattern = r"^[0-9]{17}\z" if exact else "^[0-9]{17}"
    date = F.concat(F.substring(text, 1, 4), F.lit("-"), F.substring(text, 5, 2), F.lit("-"),
                    F.substring(text, 7, 2)).try_cast("date")
    hh = F.substring(text, 9, 2).try_cast("int")
    mi = F.substring(text, 11, 2).try_cast("int")
    ss = F.substring(text, 13, 2).try_cast("int")
    ms = F.substring(text, 15, 3).try_cast("int")
    ok = text.rlike(pattern) & (hh < 24) & (mi < 60) & (ss < 60)
    # An invalid calendar date makes the cast, and so the whole value, null.
    value = (F.unix_date(date).cast("bigint") * F.lit(MS_PER_DAY)
             + hh * F.lit(3_600_000) + mi * F.lit(60_000) + ss * F.lit(1_000) + ms)
    return F.when(ok, value)


def millis_to_time(ms: Column) -> Column:
    """A timestamp for epoch milliseconds."""
    return F.timestamp_millis(ms)


def day_of(stamp: Column) -> Column:
    return F.substring(stamp, 1, 8)


def hour_of(stamp: Column) -> Column:
    return F.substring(stamp, 9, 2)


def minute_of(stamp: Column) -> Column:
    return F.substring(stamp, 11, 2)
