"""Window reports: counts and latest event time per SIM, position and window.

The report's window function emits ``(time, sim, lonlat, count)``,
where ``time`` is the greatest event time in the window, not a window bound.
Here it is a hash aggregate with map-side partial aggregation, so a hot key
sends one partial row per task through the shuffle, not every ping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.functions.timestamps import format_time, window_start
from pingreport.operators.lateness import LATE_ALLOWED, ON_TIME, TOO_LATE
from pingreport.operators.prefix import MAX, SUM, running_aggregates

KEY = ["sim", "lonlat"]


def assign_windows(valid: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add the epoch-aligned half-open window ``[window_start, window_end)`` of each ping."""
    start = window_start(F.col("ts"), cfg.window_ms)
    return valid.withColumn("window_start", start).withColumn(
        "window_end", F.col("window_start") + F.expr(f"INTERVAL {cfg.window_ms} MILLISECONDS")
    )


def window_aggregate(pings: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``sim, lonlat, window_start, latest_ts, count`` per key and window; lateness ignored."""
    if "window_start" not in pings.columns:
        pings = assign_windows(pings, cfg)
    return pings.groupBy(*KEY, "window_start").agg(
        F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("count")
    )


def ping_report(valid: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The backfill report ``time, sim, lonlat, count``: every valid ping counts."""
    agg = window_aggregate(valid, cfg)
    return agg.select(format_time(F.col("latest_ts")).alias("time"), *KEY, "count")


def _report_columns(df: DataFrame) -> DataFrame:
    return df.select(*KEY, "window_start", format_time("latest_ts").alias("time"), "latest_ts", "count")


def on_time_report(classified: DataFrame) -> DataFrame:
    """First result of each window: its on-time pings."""
    on = classified.where(F.col("lateness") == ON_TIME)
    agg = on.groupBy(*KEY, "window_start").agg(F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("count"))
    return _report_columns(agg)


def final_report(classified: DataFrame) -> DataFrame:
    """Result of each window once closed: on-time and allowed-late pings, too-late ones not."""
    counted = classified.where(F.col("lateness") != TOO_LATE)
    agg = counted.groupBy(*KEY, "window_start").agg(
        F.max("ts").alias("latest_ts"), F.count(F.lit(1)).alias("count")
    )
    return _report_columns(agg)


REVISION_COLUMNS = ["sim", "lonlat", "window_start", "revision", "fired_by", "time", "latest_ts", "count"]


def revisions_from(
    on_state: DataFrame,
    late_rows: DataFrame,
    cfg: ReportConfig = DEFAULT,
) -> DataFrame:
    """One cumulative revision per allowed-late ping.

    ``on_state`` holds per window what was counted before these late pings:
    ``on_count, on_max`` (its on-time pings) and ``late_n, late_max`` (late
    pings already revised). ``late_rows`` are the new allowed-late pings with
    ``seq``. Revision ``k`` counts everything counted up to its own ping.
    """
    running = running_aggregates(
        late_rows.select(*KEY, "window_start", "seq", "ts"),
        [*KEY, "window_start"],
        "seq",
        [("run_n", SUM, F.lit(1)), ("run_max_ms", MAX, F.unix_millis("ts"))],
        inclusive=True,
        rows_per_bucket=cfg.rows_per_bucket,
    )
    joined = running.join(on_state, [*KEY, "window_start"], "left")
    revision = F.coalesce(F.col("late_n"), F.lit(0)) + F.col("run_n")
    latest_ms = F.greatest(
        F.unix_millis("on_max"), F.unix_millis("late_max"), F.col("run_max_ms")
    )
    latest = F.timestamp_millis(latest_ms)
    out = joined.select(
        *KEY,
        "window_start",
        revision.cast("int").alias("revision"),
        F.col("seq").alias("fired_by"),
        latest.alias("latest_ts"),
        (F.coalesce(F.col("on_count"), F.lit(0)) + revision).alias("count"),
    )
    return out.select(*KEY, "window_start", "revision", "fired_by", format_time("latest_ts").alias("time"), "latest_ts", "count")


def revisions(classified: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every result the job emits: revision 0 per window with on-time pings, then one per straggler."""
    on = on_time_report(classified)
    first = on.select(
        *KEY,
        "window_start",
        F.lit(0).alias("revision"),
        F.lit(None).cast("bigint").alias("fired_by"),
        "time",
        "latest_ts",
        "count",
    )
    on_state = on.select(
        *KEY,
        "window_start",
        F.col("count").alias("on_count"),
        F.col("latest_ts").alias("on_max"),
        F.lit(None).cast("bigint").alias("late_n"),
        F.lit(None).cast("timestamp").alias("late_max"),
    )
    late = classified.where(F.col("lateness") == LATE_ALLOWED)
    return first.unionByName(revisions_from(on_state, late, cfg))


def firing_stats(classified: DataFrame) -> DataFrame:
    """Per window start: keys, results fired, revisions among them, pings counted and too late."""
    per_key = classified.groupBy(*KEY, "window_start").agg(
        F.count_if(F.col("lateness") == ON_TIME).alias("on_n"),
        F.count_if(F.col("lateness") == LATE_ALLOWED).alias("late_n"),
        F.count_if(F.col("lateness") == TOO_LATE).alias("too_late_n"),
    )
    return per_key.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("keys"),
        (F.count_if(F.col("on_n") > 0) + F.sum("late_n")).alias("firings"),
        F.sum("late_n").alias("revisions"),
        F.sum(F.col("on_n") + F.col("late_n")).alias("counted"),
        F.sum("too_late_n").alias("too_late"),
    )


def keys_per_window(windowed: DataFrame) -> DataFrame:
    """Per window: pings, distinct SIMs, distinct keys and the largest key's share."""
    per_key = windowed.groupBy("window_start", *KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("window_start").agg(
        F.sum("n").alias("pings"),
        F.count_distinct("sim").alias("sims"),
        F.count(F.lit(1)).alias("keys"),
        (F.max("n") / F.sum("n")).alias("top_share"),
    )


def stream_batch_diff(classified: DataFrame) -> DataFrame:
    """Windows whose closed streaming count differs from the count of every valid ping."""
    per = classified.groupBy(*KEY, "window_start").agg(
        F.count(F.lit(1)).alias("batch_count"),
        F.count_if(F.col("lateness") != TOO_LATE).alias("stream_count"),
    )
    return per.where(F.col("batch_count") != F.col("stream_count")).select(
        *KEY, "window_start", "batch_count", "stream_count",
        (F.col("batch_count") - F.col("stream_count")).alias("too_late"),
    )


def top_by_rank(df: DataFrame, order_cols: list, limit: int) -> DataFrame:
    """First ``limit`` rows in the given order with a gapless rank."""
    top = df.orderBy(*order_cols).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order_cols)).cast("int"))
