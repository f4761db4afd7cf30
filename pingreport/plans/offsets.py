"""Consumer-group offsets: where a resumed job starts, lag, and rewinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingreport.session import path_exists, use_utc
from pingreport.sources.tables import read_messages, read_offset_commits

COMMITTED = "committed"
LATEST = "latest"


def start_offsets(spark: SparkSession, data_dir: str, group_id: str = "con1", topic: str = "simData", progress: str | None = None) -> DataFrame:
    """Per partition: log end, and where the group resumes (its last commit, else the log end).

    ``progress`` is a folder of later commits, as ``resume_from_commits`` appends them.

    Both inputs reduce to one row per partition before they meet, so the join
    is between two tables of the size of the partition list.
    """
    use_utc(spark)
    msgs = read_messages(spark, data_dir)
    ends = msgs.groupBy("partition").agg((F.max("offset") + 1).alias("log_end"))
    commits = read_offset_commits(spark, data_dir)
    if progress and path_exists(spark, progress):
        commits = commits.unionByName(spark.read.parquet(progress), allowMissingColumns=True)
    commits = commits.where(
        (F.col("group_id") == group_id) & (F.col("topic") == topic)
    )
    last = commits.groupBy("partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("c")
    ).select("partition", F.col("c.committed_offset").alias("committed"))
    j = ends.join(last, "partition", "left")
    usable = F.col("committed").isNotNull() & F.col("committed").between(F.lit(0), F.col("log_end"))
    return j.select(
        "partition",
        "log_end",
        F.when(usable, F.col("committed")).otherwise(F.col("log_end")).alias("start_offset"),
        F.when(usable, F.lit(COMMITTED)).otherwise(F.lit(LATEST)).alias("origin"),
    )


def consumer_lag(spark: SparkSession, data_dir: str, group_id: str = "con1") -> DataFrame:
    """Records and broker seconds the group is behind, per partition."""
    starts = start_offsets(spark, data_dir, group_id)
    msgs = read_messages(spark, data_dir).select("partition", "offset", "broker_ts")
    newest = msgs.groupBy("partition").agg(F.max("broker_ts").alias("newest"))
    s = starts.select(F.col("partition").alias("sp"), "start_offset")
    at_start = msgs.join(
        F.broadcast(s), (msgs["partition"] == s["sp"]) & (msgs["offset"] == s["start_offset"]), "inner"
    ).select("partition", F.col("broker_ts").alias("start_ts"))
    j = starts.join(newest, "partition", "left").join(at_start, "partition", "left")
    lag = F.col("log_end") - F.col("start_offset")
    seconds = (F.unix_micros("newest") - F.unix_micros("start_ts")) / F.lit(1_000_000.0)
    return j.select(
        "partition", "log_end", "start_offset", lag.alias("lag"),
        F.when(lag > 0, seconds).cast("double").alias("lag_seconds"),
    )


def offset_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commits that moved a partition's offset backwards, and how many records are reread.

    Commits are ordered per (group, topic, partition); that ordering is a
    window over one partition's commit history, which grows with commits, not
    with records.
    """
    use_utc(spark)
    c = read_offset_commits(spark, data_dir)
    w = Window.partitionBy("group_id", "topic", "partition").orderBy("committed_at", "committed_offset")
    prev = F.lag("committed_offset").over(w)
    r = c.select("group_id", "partition", "committed_at", "committed_offset", prev.alias("previous_offset"))
    r = r.where(F.col("committed_offset") < F.col("previous_offset"))
    return r.withColumn("reread", F.col("previous_offset") - F.col("committed_offset"))


# SQL (DuckDB) over the same tables stating what the jobs above return; the tests compare them.
START_OFFSETS_SQL = """
WITH ends AS (
    SELECT partition, max("offset") + 1 AS log_end FROM ping_messages GROUP BY 1
), ranked AS (
    SELECT partition, committed_offset,
           row_number() OVER (PARTITION BY partition ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM offset_commits WHERE group_id = 'con1' AND topic = 'simData'
), last AS (
    SELECT partition, committed_offset FROM ranked WHERE rn = 1
)
SELECT e.partition, e.log_end,
       CASE WHEN l.committed_offset BETWEEN 0 AND e.log_end THEN l.committed_offset ELSE e.log_end END AS start_offset,
       CASE WHEN l.committed_offset BETWEEN 0 AND e.log_end THEN 'committed' ELSE 'latest' END AS origin
FROM ends e LEFT JOIN last l ON e.partition = l.partition
"""

CONSUMER_LAG_SQL = f"""
WITH starts AS ({START_OFFSETS_SQL}),
newest AS (SELECT partition, max(broker_ts) AS newest FROM ping_messages GROUP BY 1)
SELECT s.partition, s.log_end, s.start_offset, s.log_end - s.start_offset AS lag,
       CASE WHEN s.log_end - s.start_offset > 0
            THEN (epoch_us(n.newest) - epoch_us(m.broker_ts)) / 1000000.0 END::DOUBLE AS lag_seconds
FROM starts s
LEFT JOIN newest n ON n.partition = s.partition
LEFT JOIN ping_messages m ON m.partition = s.partition AND m."offset" = s.start_offset
"""

OFFSET_REGRESSIONS_SQL = """
SELECT group_id, partition, timezone('UTC', committed_at) AS committed_at, committed_offset,
       previous_offset, previous_offset - committed_offset AS reread
FROM (
    SELECT *, lag(committed_offset) OVER (
        PARTITION BY group_id, topic, partition ORDER BY committed_at, committed_offset) AS previous_offset
    FROM offset_commits
)
WHERE committed_offset < previous_offset
"""
