"""Reading and writing the ``dt`` text.

Parsing builds each time from Spark's own date arithmetic (``make_timestamp``
plus an interval), reading every field once, so the expressions stay small
enough for whole-stage code generation. Times are read in UTC whatever the
session zone; formatting uses the session zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingreport.config import EPOCH_MILLIS, LENIENT, STRICT

REPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Lenient layout: optional leading white space, then Y-M-D h:m:s as runs of
# ASCII digits; anything after the seconds is ignored.
_LENIENT_PATTERN = r"^\s*([0-9]+)-([0-9]+)-([0-9]+) ([0-9]+):([0-9]+):([0-9]+)"
_STRICT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_EPOCH_PATTERN = r"^-?[0-9]{1,18}\z"
_MILLIS_PATTERN = r"^-?[0-9]+\z"

# Representable range of TIMESTAMP, in milliseconds: 0001-01-01 to 9999-12-31 23:59:59.999.
_MIN_MILLIS = -62_135_596_800_000
_MAX_MILLIS = 253_402_300_799_999


def _field(dt: Column, i: int, kind: str = "int") -> Column:
    return F.regexp_extract(dt, _LENIENT_PATTERN, i).try_cast(kind)


def lenient_ts(dt: Column) -> Column:
    """``dt`` read leniently as a UTC timestamp with whole seconds, or null.

    The time is Y-01-01 00:00:00 plus M-1 months, then D-1 days, h hours,
    m minutes and s seconds, so fields that overflow roll forward:
    ``2018-02-30 10:11:22`` reads as ``2018-03-02 10:11:22``. A result out of
    the timestamp range is null. Most texts name a real time in the strict layout,
    which a cast reads at a fraction of the cost; only the others are taken apart,
    in a lambda, which keeps that code out of the compiled loop over the rows.
    """
    plain = F.when(dt.rlike(_STRICT_PATTERN), F.concat(dt, F.lit("Z")).try_cast("timestamp"))
    return F.coalesce(plain, F.get(F.transform(F.array(dt), _rolled_ts), 0))


def _rolled_ts(dt: Column) -> Column:
    """``lenient_ts`` field by field, for texts of any lenient form."""
    y, mo, d, h = (_field(dt, i) for i in range(1, 5))
    # Minutes and seconds that reach into the last representable year don't fit an INT.
    seconds = _field(dt, 5, "decimal(12,0)") * 60 + _field(dt, 6, "decimal(12,0)")
    year_start = F.make_timestamp(y, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    offset = F.make_interval(F.lit(0), mo - 1, F.lit(0), d - 1, h, F.lit(0), seconds.try_cast("decimal(18,6)"))
    return F.try_add(year_start, offset)


def strict_ts(dt: Column) -> Column:
    """``dt`` read strictly as ``yyyy-MM-dd HH:mm:ss`` naming a real time in UTC, or null."""
    parsed = F.try_to_timestamp(F.concat(dt, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss z"))
    return F.when(dt.rlike(_STRICT_PATTERN), parsed)


def millis_text_ts(text: Column) -> Column:
    """Text of an optional '-' and digits read as epoch milliseconds, or null."""
    ms = F.when(text.rlike(_MILLIS_PATTERN), text).try_cast("bigint")
    return F.timestamp_millis(F.when(ms.between(_MIN_MILLIS, _MAX_MILLIS), ms))


def within_range(ts: Column) -> Column:
    """``ts`` if it lies in the years 1 to 9999, else null: the range of every time format."""
    return F.when((ts >= F.timestamp_millis(F.lit(_MIN_MILLIS))) & (ts < F.timestamp_millis(F.lit(_MAX_MILLIS + 1))), ts)


def epoch_millis_ts(dt: Column) -> Column:
    """``dt`` of at most 18 digits read as epoch milliseconds, keeping the milliseconds, or null."""
    return millis_text_ts(F.when(dt.rlike(_EPOCH_PATTERN), dt))


def parse_time(dt: Column, time_format: str = LENIENT) -> Column:
    """``dt`` read with the chosen time format."""
    if time_format == LENIENT:
        return lenient_ts(dt)
    if time_format == STRICT:
        return strict_ts(dt)
    if time_format == EPOCH_MILLIS:
        return epoch_millis_ts(dt)
    raise ValueError(f"unknown time format {time_format!r}")


def format_time(ts: Column) -> Column:
    """Report form of a timestamp, ``yyyy-MM-dd HH:mm:ss`` in the session zone."""
    return F.date_format(ts, REPORT_TIME_FORMAT)


def window_start_ms(ms: Column, window_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``ms``; floors pre-1970 times too."""
    return ms - F.pmod(ms, F.lit(window_ms).cast("bigint"))


def window_start(ts: Column, window_ms: int) -> Column:
    """Window start of ``ts`` as a timestamp."""
    return F.timestamp_millis(window_start_ms(F.unix_millis(ts), window_ms))
