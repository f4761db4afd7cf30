"""Declared schemas and readers of the tables the jobs consume.

Every read names its schema, so a file with a drifted or missing column fails
loudly instead of being inferred, and column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Records of the ping topic, in the shape of a Kafka source row plus an
# arrival number ``seq`` that totally orders records across partitions.
MESSAGES_SCHEMA = (
    "seq BIGINT, topic STRING, partition INT, offset BIGINT, broker_ts TIMESTAMP, "
    "msg_key STRING, value STRING"
)
# One row per line of a landed JSON-lines file.
ARCHIVE_SCHEMA = "file_name STRING, line_no INT, value STRING, file_mtime TIMESTAMP"
# A snapshot of the search index.
INDEX_DOCS_SCHEMA = (
    "doc_id STRING, time STRING, sim STRING, lonlat STRING, count BIGINT, version BIGINT, "
    "indexed_at TIMESTAMP"
)
# Records of the late-data topic.
LATE_RECORDS_SCHEMA = (
    "partition INT, offset BIGINT, broker_ts TIMESTAMP, msg_key STRING, value STRING"
)
# Consumer-group offset commits on the ping topic.
OFFSET_COMMITS_SCHEMA = (
    "group_id STRING, topic STRING, partition INT, committed_offset BIGINT, "
    "committed_at TIMESTAMP, metadata STRING"
)

SCHEMAS = {
    "ping_messages": MESSAGES_SCHEMA,
    "ping_archive": ARCHIVE_SCHEMA,
    "index_docs": INDEX_DOCS_SCHEMA,
    "earlier_docs": INDEX_DOCS_SCHEMA,
    "late_records": LATE_RECORDS_SCHEMA,
    "offset_commits": OFFSET_COMMITS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``{data_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ping_messages")


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ping_archive")


def read_index_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_docs")


def read_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "late_records")


def read_offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "offset_commits")


def topic_partitions(messages: DataFrame) -> list[int]:
    """The partitions of the topic that ``messages`` holds, in order; a topic has few."""
    return sorted(r["partition"] for r in messages.select("partition").distinct().collect())
