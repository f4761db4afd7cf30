"""Event-time reporting on device location pings, built on Spark DataFrames.

Messages carry JSON pings ``{"dt", "sim", "lonlat"}``. The library parses and
validates them, sets aside what cannot be counted, assigns 30-second tumbling
event-time windows, classifies lateness against a bounded-disorder watermark,
and produces window reports, search-index documents and late-data lines. The
same DataFrame transforms serve batch backfills and Structured Streaming jobs.
"""

from pingreport.config import ReportConfig

__all__ = ["ReportConfig"]
