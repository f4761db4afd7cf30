"""Late-data sink: too-late pings as tab-separated lines.

A Kafka topic is the usual target. ``write_late_kafka`` writes there with
the source position as the record key, so a consumer can drop the copies an
at-least-once retry leaves. ``write_late_folder`` writes one folder per batch
id and replaces it on replay, which is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.functions.lines import parse_late_line


def write_late_folder(lines: DataFrame, folder: str, batch_id: int) -> None:
    """Write ``seq, value`` lines under ``folder/batch_id=N``, replacing that batch's earlier output.

    Lines are stored in Parquet rather than as plain text because a position
    may itself hold a line break, which a text file could not round-trip.
    """
    out = lines.select("seq", "value").withColumn("batch_id", F.lit(int(batch_id)))
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(folder)
    )


def read_late_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line in a late-data folder, parsed as the late topic is read."""
    raw = spark.read.schema("seq BIGINT, value STRING, batch_id INT").parquet(folder)
    p = raw.select("seq", "value", parse_late_line(F.col("value")).alias("_p"))
    return p.select("seq", "value", "_p.ts", "_p.sim", "_p.lonlat", "_p.ok")


def write_late_kafka(lines: DataFrame, bootstrap_servers: str, topic: str = "lateData") -> None:
    """Send lines to a Kafka topic, keyed by the ping's arrival number for de-duplication."""
    (
        lines.select(F.col("seq").cast("string").alias("key"), F.col("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
