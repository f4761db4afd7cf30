"""Late-data lines: ``millis<TAB>sim<TAB>lonlat`` with no escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pingreport.functions.timestamps import millis_text_ts


def late_line(ts: Column, sim: Column, lonlat: Column) -> Column:
    """Render a ping as a late line: whole epoch milliseconds, sim and lonlat joined by tabs."""
    return F.concat(F.unix_millis(ts).cast("string"), F.lit("\t"), sim, F.lit("\t"), lonlat)


def parse_late_line(value: Column) -> Column:
    """Split a late line at its first two tabs into ``struct<ts, sim, lonlat, ok>``.

    Everything after the second tab is the position, unchanged. The text
    ``null`` in a key field stands for a missing key. Lines with fewer than two
    tabs give nulls.
    """
    parts = F.split(value, "\t", 3)
    whole = F.size(parts) == 3
    millis = F.when(whole, F.get(parts, 0))
    sim = F.when(whole, F.nullif(F.get(parts, 1), F.lit("null")))
    lonlat = F.when(whole, F.nullif(F.get(parts, 2), F.lit("null")))
    ts = millis_text_ts(millis)
    ok = F.coalesce(ts.isNotNull() & sim.isNotNull() & lonlat.isNotNull(), F.lit(False))
    return F.struct(ts.alias("ts"), sim.alias("sim"), lonlat.alias("lonlat"), ok.alias("ok"))
