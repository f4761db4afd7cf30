"""Operational audits of the topic and the archive: rates, sizes, delays, clocks, retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, EPOCH_MILLIS, ReportConfig
from pingreport.functions.timestamps import format_time
from pingreport.operators.parse import parse_pings, valid_pings
from pingreport.plans.common import landed_lines, parsed_archive, parsed_messages, valid_messages, write_table
from pingreport.session import path_exists, use_utc, work_dir
from pingreport.sources.tables import read_archive, read_messages

# Lower bounds, in seconds, of the arrival-delay buckets; -1 holds negative delays.
DELAY_BUCKETS_S = (-1, 0, 1, 5, 10, 30, 60, 300, 3600)

# A device clock counts as running ahead when its event time is this far past the broker's time.
AHEAD_MS = 60_000

# A position longer than this many characters is a long opaque blob.
LONG_LONLAT_CHARS = 64


def _delay_ms() -> F.Column:
    return F.unix_millis("broker_ts") - F.unix_millis("ts")


def partition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and null values per partition and minute of arrival."""
    use_utc(spark)
    m = read_messages(spark, data_dir)
    return m.groupBy("partition", F.date_trunc("minute", "broker_ts").alias("minute")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
    )


def arrival_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings per arrival-delay bucket, with their share of all valid pings."""
    v = valid_messages(spark, data_dir)
    d = _delay_ms()
    bucket = F.lit(DELAY_BUCKETS_S[0])
    for lo in DELAY_BUCKETS_S[1:]:
        bucket = F.when(d >= lo * 1000, F.lit(lo)).otherwise(bucket)
    g = v.groupBy(bucket.cast("int").alias("bucket_lo")).agg(F.count(F.lit(1)).alias("pings"))
    # One row per bucket, a fixed handful: the total is a window over them,
    # so the pings are read once.
    return g.withColumn("share", F.col("pings") / F.sum("pings").over(Window.partitionBy()))


def clock_skew_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIMs with pings more than a minute ahead of the broker."""
    v = valid_messages(spark, data_dir)
    ahead = -_delay_ms()
    g = v.groupBy("sim").agg(
        F.count_if(ahead > AHEAD_MS).alias("ahead"),
        F.count(F.lit(1)).alias("pings"),
        F.max(F.when(ahead > AHEAD_MS, ahead)).alias("max_ahead_ms"),
    )
    return g.where(F.col("ahead") > 0)


def message_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: records, null values, largest and total bytes, long positions."""
    p = parsed_messages(spark, data_dir)
    return p.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.max(F.octet_length("value")).cast("bigint").alias("max_bytes"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("total_bytes"),
        F.count_if(F.char_length("lonlat") > LONG_LONLAT_CHARS).alias("long_lonlat"),
    )


def archive_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: distinct lines, rows, times landed and newest modification time."""
    a = read_archive(spark, data_dir)
    per_line = a.groupBy("file_name", "line_no").agg(
        F.count(F.lit(1)).alias("n"), F.max("file_mtime").alias("file_mtime")
    )
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("n").alias("rows"),
        F.max("n").alias("landings"),
        F.max("file_mtime").alias("file_mtime"),
    )


def retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values sent two or more times in the same partition, as producer retries are.

    Hashes that repeat are found first, so that only messages which may have a copy are compared by their text.
    """
    m = read_messages(spark, data_dir).where(F.col("value").isNotNull()).withColumn("hash", F.xxhash64("value"))
    repeated = m.groupBy("partition", "hash").count().where("count >= 2")
    g = m.join(repeated, ["partition", "hash"], "left_semi").groupBy("partition", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )
    return g.where(F.col("copies") >= 2)


def land_archive(spark: SparkSession, archive: DataFrame, table: str) -> DataFrame:
    """Append lines not yet in the landing ``table`` folder; return the table.

    The new lines are found with an anti join on ``(file_name, line_no)``, so
    landing the same files again adds nothing.
    """
    lines = landed_lines(archive)
    if path_exists(spark, table):
        landed = spark.read.parquet(table).select("file_name", "line_no")
        lines = lines.join(landed, ["file_name", "line_no"], "left_anti")
    lines.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def archive_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the archive into a table once; a second landing of the same files adds no rows."""
    use_utc(spark)
    table = work_dir(spark, "landing")
    land_archive(spark, read_archive(spark, data_dir), table)
    return land_archive(spark, read_archive(spark, data_dir), table)


def publish_values(valid: DataFrame, time_format: str = "formatted") -> DataFrame:
    """JSON messages ``{"dt", "sim", "lonlat"}`` for valid pings, with ``dt`` formatted or as epoch milliseconds."""
    if time_format == EPOCH_MILLIS:
        dt = F.unix_millis("ts").cast("string")
    else:
        dt = format_time(F.col("ts"))
    return F.to_json(F.struct(dt.alias("dt"), F.col("sim"), F.col("lonlat")))


def ping_publish_roundtrip(spark: SparkSession, data_dir: str, time_format: str = "formatted") -> DataFrame:
    """Publish the archive's valid pings as JSON messages to a text folder; return them with their source lines.

    The folder holds one JSON object per line, as a file stream source reads it.
    """
    p = valid_pings(parsed_archive(spark, data_dir))
    out = p.select("file_name", "line_no", publish_values(p, time_format).alias("value"))
    published = write_table(spark, out, "published")
    published.select("value").write.text(work_dir(spark, "published_messages"))
    return published


# SQL (DuckDB) over the same tables stating what the jobs above return; the tests compare them.
PARTITION_RATES_SQL = """
SELECT partition,
       date_trunc('minute', timezone('UTC', broker_ts)) AS minute,
       count(*) AS messages,
       coalesce(sum(strlen(value)), 0)::BIGINT AS bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ping_messages
GROUP BY 1, 2
"""

ARCHIVE_FILE_AUDIT_SQL = """
WITH per_line AS (
    SELECT file_name, line_no, count(*) AS n, max(file_mtime) AS m
    FROM ping_archive GROUP BY 1, 2
)
SELECT file_name, count(*) AS lines, sum(n)::BIGINT AS rows, max(n) AS landings,
       timezone('UTC', max(m)) AS file_mtime
FROM per_line GROUP BY 1
"""

ARCHIVE_LANDING_SQL = """
SELECT file_name, line_no, first(value) AS value, timezone('UTC', max(file_mtime)) AS file_mtime
FROM ping_archive GROUP BY 1, 2
"""

RETRY_DUPLICATES_SQL = """
SELECT partition, value, count(*) AS copies, min("offset") AS first_offset, max("offset") AS last_offset
FROM ping_messages WHERE value IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 2
"""
