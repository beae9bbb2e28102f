"""Time arithmetic on zone-less (``timestamp_ntz``) columns.

Results never depend on the session zone: in a UTC session the built-in
``timestamp_diff``/``timestamp_add`` are exact and used; in any other zone
epoch offsets are built from calendar fields and day-time intervals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SECONDS_PER_UNIT = {"minute": 60, "hour": 3600, "day": 86400}


def ntz(value: dt.datetime | str | None) -> Column:
    """A zone-less timestamp literal. It is built from text, because a Python
    ``datetime`` literal would pass through the session zone on its way."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    text = value if isinstance(value, str) else value.isoformat(sep=" ")
    return F.lit(text).cast("timestamp_ntz")


def _epoch() -> Column:
    return ntz("1970-01-01 00:00:00")


MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


_UTC_NAMES = {"UTC", "Etc/UTC", "GMT", "Etc/GMT", "Z", "+00:00", "Zulu", "UCT", "Etc/UCT", "Universal"}


def _utc_session() -> bool:
    """Whether the active session's zone is UTC. An expression's zone is
    fixed when its plan is built, so the choice made here holds for it."""
    spark = SparkSession.getActiveSession()
    return spark is not None and spark.conf.get("spark.sql.session.timeZone") in _UTC_NAMES


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less time.

    ``timestamp_diff`` passes NTZ values through the session zone, which is
    exact in UTC but an hour off, in other zones, for wall-clock times in the
    zone's daylight-saving gap; outside UTC the offset is built from the
    calendar date and the wall-clock fields instead.
    """
    if _utc_session():
        return F.timestamp_diff("MICROSECOND", _epoch(), ts)
    day = F.unix_date(F.to_date(ts)).cast("bigint")
    seconds = (F.date_part(F.lit("SECOND"), ts) * F.lit(MICROS_PER_SECOND)).cast("bigint")
    return (
        day * F.lit(MICROS_PER_DAY)
        + F.hour(ts).cast("bigint") * F.lit(MICROS_PER_HOUR)
        + F.minute(ts).cast("bigint") * F.lit(MICROS_PER_MINUTE)
        + seconds
    )


def from_epoch_micros(micros: Column) -> Column:
    """The zone-less time ``micros`` microseconds after 1970-01-01 00:00:00.

    Adding a day-time interval to a ``timestamp_ntz`` is plain arithmetic,
    with no zone involved.
    """
    if _utc_session():
        return F.timestamp_add("MICROSECOND", micros, _epoch())
    seconds = (micros.cast("decimal(20,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch with the fraction dropped.

    Two times are compared by subtracting these: from 00:00:59.9 to 00:02:00 is
    61 boundaries apart, not the 60.1 seconds that elapsed.
    """
    return F.floor(epoch_micros(ts) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def from_epoch_seconds(seconds: Column) -> Column:
    """The UTC wall-clock time ``seconds`` after 1970-01-01 00:00:00."""
    if _utc_session():
        return F.timestamp_add("SECOND", seconds, _epoch())
    whole = seconds.cast("decimal(18,6)")
    return _epoch() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), whole)


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds."""
    return epoch_micros(later) - epoch_micros(earlier)


def truncate(ts: Column, unit: str) -> Column:
    """``ts`` truncated to the start of its minute, hour or day, still NTZ."""
    step = SECONDS_PER_UNIT[unit]
    return from_epoch_seconds(F.floor(epoch_seconds(ts) / F.lit(step)) * F.lit(step))


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-less time."""
    return F.to_date(ts)


def whole_seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero."""
    return (micros_between(later, earlier) / F.lit(MICROS_PER_SECOND)).cast("bigint")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds as a double with microsecond precision."""
    return micros_between(later, earlier).cast("double") / F.lit(1e6)
