"""Land the late-data topic as a stream, each late ping once.

A writer that retries a failed transaction sends lines again. A line counts as such a copy if its partition held an equal
one shortly before, by the time of appending. What was appended since is carried from batch to
batch, so it makes no difference where a batch ends; older lines are forgotten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.operators.late import parse_late_records
from pingreport.operators.prefix import MAX, running_aggregates
from pingreport.session import list_children, use_utc

LANDED, SEEN, MARKS = "landed", "seen", "marks"
LANDED_SCHEMA = "partition INT, offset BIGINT, ts TIMESTAMP, sim STRING, lonlat STRING"
SEEN_SCHEMA = "partition INT, value STRING, appended BIGINT"
MARKS_SCHEMA = "partition INT, mark BIGINT"
RETRY_HORIZON_MS = 15 * 60 * 1000


class LateLanding:
    """``foreachBatch`` handler that lands late records under ``out_dir``, without redelivered copies.

    ``horizon_ms`` is how long after a line its copy may be appended: the writer's transaction timeout. A record's append time
    is the greatest broker time in its partition so far. Each batch writes folders of its own, the marks last, and
    replaces them when it runs again.
    """

    def __init__(self, out_dir: str, horizon_ms: int = RETRY_HORIZON_MS, cfg: ReportConfig = DEFAULT):
        self.out_dir, self.horizon_us, self.cfg = out_dir.rstrip("/"), horizon_ms * 1000, cfg

    def _path(self, sink: str, batch_id: int) -> str:
        return f"{self.out_dir}/{sink}/batch_id={batch_id}"

    def _earlier(self, spark: SparkSession, sink: str, schema: str, batch_id: int) -> DataFrame:
        done = [int(name.split("=")[1]) for name in list_children(spark, f"{self.out_dir}/{MARKS}") if name.startswith("batch_id=")]
        last = max((b for b in done if b < batch_id), default=None)
        return spark.createDataFrame([], schema) if last is None else spark.read.schema(schema).parquet(self._path(sink, last))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        use_utc(spark)
        marks = self._earlier(spark, MARKS, MARKS_SCHEMA, batch_id)
        records = batch.select("partition", "offset", "value", F.unix_micros("broker_ts").alias("_us"))
        timed = running_aggregates(records, ["partition"], "offset", [("_max", MAX, F.col("_us"))], inclusive=True, rows_per_bucket=self.cfg.rows_per_bucket)
        # One mark a partition, of which a topic has few.
        timed = timed.join(F.broadcast(marks), "partition", "left").select("partition", "offset", "value", F.greatest("_max", "mark").alias("appended"))
        seen = self._earlier(spark, SEEN, SEEN_SCHEMA, batch_id).withColumn("offset", F.lit(-1).cast("bigint"))
        equal = Window.partitionBy("partition", "value").orderBy("offset")
        since = F.col("appended") - F.lag("appended").over(equal)
        judged = timed.unionByName(seen).withColumn("copy", F.coalesce(since <= self.horizon_us, F.lit(False)))
        landed = parse_late_records(judged.where("offset >= 0 and not copy")).where("ok").drop("ok")
        landed.write.mode("overwrite").parquet(self._path(LANDED, batch_id))
        now = timed.groupBy("partition").agg(F.max("appended").alias("mark")).unionByName(marks).groupBy("partition").agg(F.max("mark").alias("mark"))
        last = timed.drop("offset").unionByName(seen.drop("offset")).groupBy("partition", "value").agg(F.max("appended").alias("appended"))
        recent = last.join(F.broadcast(now), "partition").where(F.col("mark") - F.col("appended") <= self.horizon_us)
        recent.select("partition", "value", "appended").write.mode("overwrite").parquet(self._path(SEEN, batch_id))
        now.write.mode("overwrite").parquet(self._path(MARKS, batch_id))

    def landed(self, spark: SparkSession) -> DataFrame:
        """Every late ping landed so far."""
        path = f"{self.out_dir}/{LANDED}"
        if not list_children(spark, path):
            return spark.createDataFrame([], LANDED_SCHEMA)
        return spark.read.schema(f"{LANDED_SCHEMA}, batch_id INT").parquet(path).drop("batch_id")
