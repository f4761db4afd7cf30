"""Native streaming reports on Spark's own event-time aggregation, and the landing job.

Spark keeps one lateness bound: a window's state is dropped once the
watermark, the greatest event time seen less the delay, passes its end. The
report's delay of 10 s plus 30 s of allowed lateness becomes one 40 s bound,
so the native jobs count on-time and allowed-late pings alike and drop only
pings Spark itself finds too late. They emit no late sink and no revisions;
the routed job does. They are the cheapest streaming form of the report.

- Update mode rewrites a window's row as pings arrive; the target is upserted
  by ``(sim, lonlat, window_start)``, keyed by window start so early partial
  results never leave stale rows behind.
- Append mode writes each window once, when the watermark expires it, to a
  file sink, which is exactly-once through its own log.

A bounded replay ends when the input does, which leaves the last windows
open. Heartbeat records, those whose ``msg_key`` is ``HEARTBEAT_KEY``, carry
their broker time as event time: they advance the watermark and are never
counted, so a heartbeat past every window closes them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.functions.timestamps import format_time
from pingreport.operators.parse import parse_pings
from pingreport.operators.reports import KEY
from pingreport.session import list_children, use_utc

HEARTBEAT_KEY = "__heartbeat__"
REPORT_COLUMNS = ["sim", "lonlat", "window_start", "time", "count"]
UPDATE_SCHEMA = "sim STRING, lonlat STRING, window_start TIMESTAMP, time STRING, count BIGINT, batch_id BIGINT"


def lateness_bound_ms(cfg: ReportConfig = DEFAULT) -> int:
    """Spark's single lateness bound standing for the report's delay plus allowed lateness."""
    return cfg.delay_ms + cfg.lateness_ms


def native_report(stream: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Streaming ``sim, lonlat, window_start, time, count`` under a watermark of delay plus lateness."""
    use_utc(stream.sparkSession)
    parsed = parse_pings(stream, cfg)
    beat = F.coalesce(F.col("msg_key") == HEARTBEAT_KEY, F.lit(False))
    rows = parsed.where(F.col("reason").isNull() | beat).select(
        *KEY,
        F.when(beat, F.col("broker_ts")).otherwise(F.col("ts")).alias("event_ts"),
        beat.alias("heartbeat"),
    )
    bound = f"{lateness_bound_ms(cfg)} milliseconds"
    # The predicate reads the event-time column, so the optimizer keeps it
    # above the watermark, which must still see the heartbeats.
    keep = F.when(F.col("event_ts").isNotNull(), ~F.col("heartbeat")).otherwise(F.lit(False))
    counted = rows.withWatermark("event_ts", bound).where(keep)
    agg = counted.groupBy(F.window("event_ts", f"{cfg.window_ms} milliseconds").alias("w"), *KEY).agg(
        F.max("event_ts").alias("latest_ts"), F.count(F.lit(1)).alias("count")
    )
    return agg.select(*KEY, F.col("w.start").alias("window_start"), format_time("latest_ts").alias("time"), "count")


@contextmanager
def state_partitions(spark: SparkSession) -> Iterator[None]:
    """Let a stream started in the block keep its state in at most two partitions for each core, and no more than the session's.

    Every micro-batch opens and commits the state of every partition, also where it has no record for it. A stream keeps the
    number it first started with.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 2 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class UpsertByWindow:
    """``foreachBatch`` sink of update mode: each batch's updated rows under ``batch_id=n``.

    A replayed batch replaces its own folder. The table's current contents
    are, per key and window, the row of the latest batch that updated it.
    """

    def __init__(self, out_dir: str):
        self.out_dir = out_dir.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(*REPORT_COLUMNS).write.mode("overwrite").parquet(f"{self.out_dir}/batch_id={batch_id}")

    def table(self, spark: SparkSession) -> DataFrame:
        if not list_children(spark, self.out_dir):
            return spark.createDataFrame([], UPDATE_SCHEMA).select(*REPORT_COLUMNS)
        rows = spark.read.schema(UPDATE_SCHEMA).parquet(self.out_dir)
        last = rows.groupBy("sim", "lonlat", "window_start").agg(
            F.max(F.struct("batch_id", "count", "time")).alias("r")
        )
        return last.select("sim", "lonlat", "window_start", "r.time", "r.count")


def start_update(stream: DataFrame, sink: UpsertByWindow, checkpoint_dir: str, cfg: ReportConfig = DEFAULT):
    """Run the native report in update mode into ``sink``; stops when the available input is consumed."""
    with state_partitions(stream.sparkSession):
        return (
            native_report(stream, cfg)
            .writeStream.outputMode("update")
            .foreachBatch(sink)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


def start_append(stream: DataFrame, out_dir: str, checkpoint_dir: str, cfg: ReportConfig = DEFAULT):
    """Run the native report in append mode into a Parquet folder; each window is written once."""
    with state_partitions(stream.sparkSession):
        return (
            native_report(stream, cfg)
            .writeStream.outputMode("append")
            .format("parquet")
            .option("path", out_dir)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )


LANDING_COLUMNS = ["seq", "partition", "offset", "broker_ts", "value"]


def start_landing(stream: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Land every topic record once, decoded, with its position, into a Parquet folder.

    The file sink commits each batch through its log, so a stop and restart
    from the checkpoint neither loses nor repeats a record.
    """
    writer = (
        stream.select(*LANDING_COLUMNS)
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
