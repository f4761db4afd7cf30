"""The late-data path: too-late pings as tab-separated lines, and reading them back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.functions.lines import late_line, parse_late_line
from pingreport.functions.timestamps import format_time, window_start
from pingreport.operators.lateness import TOO_LATE


def late_lines(classified: DataFrame) -> DataFrame:
    """``seq, value`` for every too-late ping, as the late-data sink receives it."""
    late = classified.where(F.col("lateness") == TOO_LATE)
    return late.select("seq", late_line(F.col("ts"), F.col("sim"), F.col("lonlat")).alias("value"))


def parse_late_records(records: DataFrame) -> DataFrame:
    """``partition, offset, ts, sim, lonlat, ok`` for every late-data record."""
    p = records.select("partition", "offset", parse_late_line(F.col("value")).alias("_p"))
    return p.select("partition", "offset", "_p.ts", "_p.sim", "_p.lonlat", "_p.ok")


def distinct_late(records: DataFrame) -> DataFrame:
    """Readable late records once each: a redelivered copy in the same partition is dropped."""
    p = records.select("partition", "offset", "value", parse_late_line(F.col("value")).alias("_p"))
    ok = p.where(F.col("_p.ok"))
    g = ok.groupBy("partition", "value").agg(
        F.min("offset").alias("offset"),
        F.count(F.lit(1)).alias("copies"),
        F.first("_p").alias("_p"),
    )
    return g.select("partition", "offset", "_p.ts", "_p.sim", "_p.lonlat", "copies")


def late_per_window(late_pings: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Late pings per key and window: count and latest time."""
    ws = window_start(F.col("ts"), cfg.window_ms)
    g = late_pings.withColumn("window_start", ws).groupBy("sim", "lonlat", "window_start").agg(
        F.count(F.lit(1)).alias("late_count"), F.max("ts").alias("latest_ts")
    )
    return g.select("sim", "lonlat", "window_start", format_time("latest_ts").alias("time"), "latest_ts", "late_count")


def corrected_report(classified: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Closed window counts plus the too-late pings as the late sink carries them.

    Too-late pings go through the line rendering and parsing they would meet on
    the late topic; all pings are then counted in one aggregation.
    """
    counted = classified.where(F.col("lateness") != TOO_LATE).select(
        "sim", "lonlat", "ts", F.lit(1).alias("on"), F.lit(0).alias("late")
    )
    late = classified.where(F.col("lateness") == TOO_LATE).select(
        parse_late_line(late_line(F.col("ts"), F.col("sim"), F.col("lonlat"))).alias("_p")
    ).where(F.col("_p.ok"))
    late = late.select("_p.sim", "_p.lonlat", "_p.ts", F.lit(0).alias("on"), F.lit(1).alias("late"))
    both = counted.unionByName(late).withColumn("window_start", window_start(F.col("ts"), cfg.window_ms))
    g = both.groupBy("sim", "lonlat", "window_start").agg(
        F.max("ts").alias("latest_ts"),
        F.sum("on").cast("bigint").alias("on_time_count"),
        F.sum("late").cast("bigint").alias("late_count"),
    )
    return g.select(
        "sim", "lonlat", "window_start", format_time("latest_ts").alias("time"), "latest_ts",
        "on_time_count", "late_count", (F.col("on_time_count") + F.col("late_count")).alias("count"),
    )
