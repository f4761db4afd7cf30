"""Search-index document ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingreport.functions.timestamps import window_start_ms


# More partitions than a topic has.
PARTITION_NUMBERS = 1 << 16


def source_position(partition: Column, offset: Column) -> Column:
    """One number for a record's place in its topic: unique, and rising with the offset within a partition."""
    return offset * F.lit(PARTITION_NUMBERS) + partition


def natural_id(time: Column, sim: Column, lonlat: Column) -> Column:
    """``time`` with its first space as ``_``, then ``-sim-lonlat``; null if any part is."""
    return F.concat(F.regexp_replace(time, "^([^ ]*) ", "$1_"), F.lit("-"), sim, F.lit("-"), lonlat)


def bounded_id(natural: Column, max_bytes: int = 512) -> Column:
    """The id itself, or its lowercase hex SHA-256 when over ``max_bytes`` in UTF-8.

    Search indexes cap ids at 512 bytes, and an opaque position can be longer
    than that on its own.
    """
    return F.when(F.octet_length(natural) > max_bytes, F.sha2(natural, 256)).otherwise(natural)


def document_id(time: Column, sim: Column, lonlat: Column, max_bytes: int = 512) -> Column:
    """Id keyed by the window's latest event time (the report job's default ids)."""
    return bounded_id(natural_id(time, sim, lonlat), max_bytes)


def stable_document_id(window_start: Column, sim: Column, lonlat: Column, max_bytes: int = 512) -> Column:
    """Id keyed by the window start, so a window keeps one document whatever its revisions."""
    start = F.date_format(window_start, "yyyy-MM-dd_HH:mm:ss")
    return bounded_id(F.concat(start, F.lit("-"), sim, F.lit("-"), lonlat), max_bytes)


def window_of_time_text(time: Column, window_ms: int = 30_000) -> Column:
    """Window start of a document's ``time`` text read strictly; null if unreadable."""
    from pingreport.functions.timestamps import strict_ts

    ms = F.unix_millis(strict_ts(time))
    return F.timestamp_millis(window_start_ms(ms, window_ms))
