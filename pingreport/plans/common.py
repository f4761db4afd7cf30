"""Loading steps shared by the jobs: parse, validate, classify."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.operators.lateness import classify
from pingreport.operators.parse import parse_pings, valid_pings
from pingreport.session import use_utc, work_dir
from pingreport.sources.tables import read_archive, read_messages

PING_COLUMNS = ["seq", "partition", "offset", "ts", "sim", "lonlat"]


def parsed_messages(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Every topic record with ``dt, sim, lonlat, ts, reason`` added."""
    use_utc(spark)
    return parse_pings(read_messages(spark, data_dir), cfg)


def valid_messages(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Valid pings of the topic with their position in it and broker time."""
    p = valid_pings(parsed_messages(spark, data_dir, cfg))
    return p.select(*PING_COLUMNS, "broker_ts")


def valid_messages_once(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``valid_messages`` written to the shared folder, for jobs that read the pings more than once.

    The parse runs once, nothing stays in executor memory, and a lost executor loses none of it.
    """
    return write_table(spark, valid_messages(spark, data_dir, cfg), "pings")


def classified_messages(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Valid pings classified by lateness in global arrival order."""
    return classify(valid_messages_once(spark, data_dir, cfg), cfg)


def classified_messages_once(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``classified_messages`` written to the shared folder, for reports that read the classes more than once.

    The running maximum is worked out once, not again for each use.
    """
    return write_table(spark, classified_messages(spark, data_dir, cfg), "classified")


def parsed_once(spark: SparkSession, parsed: DataFrame, place: Sequence[str]) -> DataFrame:
    """Parsed messages written to the shared folder with their ``place``, for jobs that use rejects and pings apart.

    Only rejects keep their text.
    """
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return write_table(spark, parsed.select(*place, value, "reason", "ts", "sim", "lonlat"), "parsed")


def landed_lines(archive: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: a file landed twice contributes its lines once.

    Copies of a line are identical, so any one stands for all; the aggregate
    combines map-side, so a file landed many times sends one row per task.
    """
    g = archive.groupBy("file_name", "line_no").agg(
        F.first("value", ignorenulls=False).alias("value"),
        F.max("file_mtime").alias("file_mtime"),
    )
    return g.select("file_name", "line_no", "value", "file_mtime")


def parsed_archive(spark: SparkSession, data_dir: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each landed archive line once, parsed as a topic message is.

    A carriage return at the end of a line is white space around the JSON
    object, which the parser already allows.
    """
    use_utc(spark)
    return parse_pings(landed_lines(read_archive(spark, data_dir)), cfg)


def write_table(spark: SparkSession, df: DataFrame, name: str, mode: str = "error") -> DataFrame:
    """Write ``df`` as Parquet in a fresh folder under the shared checkpoint root; return it read back."""
    path = work_dir(spark, name)
    df.write.mode(mode).parquet(path)
    return spark.read.parquet(path)
