"""Parse messages into pings, keep the countable ones, set the rest aside.

A message is one JSON object ``{"dt", "sim", "lonlat"}``. The first reason
that applies decides why a message cannot be counted:

``bad_json``      the value is null, empty or not exactly one JSON object
``missing_time``  ``dt`` is absent or JSON null (names are case-sensitive)
``bad_time``      ``dt`` is present but unreadable in the chosen time format
``epoch_zero``    the time is exactly 1970-01-01 00:00:00 UTC, the sentinel
                  the report has always treated as "no time"
``missing_key``   ``sim`` or ``lonlat`` is absent or null
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.functions.messages import decode_array, decoded_ok
from pingreport.functions.timestamps import parse_time, within_range

BAD_JSON = "bad_json"
MISSING_TIME = "missing_time"
BAD_TIME = "bad_time"
EPOCH_ZERO = "epoch_zero"
MISSING_KEY = "missing_key"
REASONS = (BAD_JSON, MISSING_TIME, BAD_TIME, EPOCH_ZERO, MISSING_KEY)


def reject_reason(json_ok: Column, dt: Column, ts: Column, sim: Column, lonlat: Column) -> Column:
    """First reason in ``REASONS`` that applies, or null for a countable ping."""
    return (
        F.when(~json_ok, F.lit(BAD_JSON))
        .when(dt.isNull(), F.lit(MISSING_TIME))
        .when(ts.isNull(), F.lit(BAD_TIME))
        .when(F.unix_micros(ts) == 0, F.lit(EPOCH_ZERO))
        .when(sim.isNull() | lonlat.isNull(), F.lit(MISSING_KEY))
    )


def parse_pings(messages: DataFrame, cfg: ReportConfig = DEFAULT, value_col: str = "value") -> DataFrame:
    """Add ``dt, sim, lonlat, ts, reason`` to every message; no row is dropped.

    ``reason`` is null for a countable ping. Each step is its own projection,
    so the JSON text is parsed once and the time text read once per row. The
    parsed columns pass through a one-row generator, which keeps later filters on
    ``reason`` above the parse: pushed below it, a filter would inline the
    whole parse, several times over, into its condition. Columns of the message
    itself stay outside: those not needed aren't read, and filters on them come before the parse.
    """
    kept = messages.columns
    value = F.col(value_col)
    decoded = messages.select(*kept, decode_array(value).alias("_arr"))
    first = decoded.select(
        *kept, decoded_ok(value, F.col("_arr")).alias("_json_ok"), F.get("_arr", 0).alias("_first")
    )
    fields = first.select(
        *kept,
        "_json_ok",
        *[F.when(F.col("_json_ok"), F.col("_first")[f]).alias(f) for f in ("dt", "sim", "lonlat")],
    )
    timed = fields.withColumn("ts", parse_time(F.col("dt"), cfg.time_format)).withColumn("ts", within_range(F.col("ts")))
    reason = reject_reason(F.col("_json_ok"), F.col("dt"), F.col("ts"), F.col("sim"), F.col("lonlat"))
    parsed = F.struct("dt", "sim", "lonlat", "ts", reason.alias("reason"))
    return timed.select(*kept, F.inline(F.array(parsed)))


def valid_pings(parsed: DataFrame) -> DataFrame:
    """The pings a report may count."""
    return parsed.where(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """The messages a report cannot count, each with its reason."""
    return parsed.where(F.col("reason").isNotNull())
