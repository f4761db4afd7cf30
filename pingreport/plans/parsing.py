"""Parsing, validation and data-quality jobs over the ping topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, EPOCH_MILLIS, STRICT, ReportConfig
from pingreport.functions.messages import parse_fields_variant
from pingreport.functions.timestamps import epoch_millis_ts, lenient_ts, strict_ts
from pingreport.operators.parse import BAD_TIME, parse_pings, rejected, valid_pings
from pingreport.plans.common import PING_COLUMNS, parsed_messages, write_table
from pingreport.session import use_utc
from pingreport.sources.tables import read_messages

REJECT_COLUMNS = ["seq", "partition", "offset", "value", "reason"]


def ping_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message as a typed ping; an unreadable time stays null."""
    p = parsed_messages(spark, data_dir)
    return p.select("seq", "partition", "offset", "dt", "ts", "sim", "lonlat")


def _dt_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = parsed_messages(spark, data_dir)
    return p.where(F.col("dt").isNotNull()).select("seq", "dt")


def ping_parse_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present ``dt`` read leniently, as a lenient date parser would."""
    return _dt_rows(spark, data_dir).withColumn("ts", lenient_ts(F.col("dt")))


def ping_parse_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present ``dt`` read strictly as ``yyyy-MM-dd HH:mm:ss``."""
    return _dt_rows(spark, data_dir).withColumn("ts", strict_ts(F.col("dt")))


def ping_parse_epoch_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every present ``dt`` read as epoch-millisecond text."""
    return _dt_rows(spark, data_dir).withColumn("ts", epoch_millis_ts(F.col("dt")))


def ping_valid_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pings a report may count."""
    return valid_pings(parsed_messages(spark, data_dir)).select(*PING_COLUMNS)


def rejects_of(parsed: DataFrame) -> DataFrame:
    return rejected(parsed).select(*REJECT_COLUMNS)


def ping_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every message that cannot be counted, with its reason.

    The quarantine is written as a table and returned as read back.
    """
    return write_table(spark, rejects_of(parsed_messages(spark, data_dir)), "rejects")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejects per reason and hour of arrival, with the hour's share of rejects.

    One aggregation per (hour, reason) including a null reason for valid
    messages, then a window over each hour's handful of rows for the total.
    """
    p = parsed_messages(spark, data_dir)
    hour = F.date_trunc("hour", F.col("broker_ts"))
    g = p.groupBy(hour.alias("hour"), "reason").agg(F.count(F.lit(1)).alias("n"))
    from pyspark.sql import Window

    per_hour = F.sum("n").over(Window.partitionBy("hour"))
    out = g.select("hour", "reason", F.col("n").alias("rejects"), per_hour.alias("messages"))
    out = out.where(F.col("reason").isNotNull())
    return out.withColumn("share", F.col("rejects") / F.col("messages"))


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level field names the devices send, and how often not as a JSON string.

    The message is decoded to ``map<string, variant>``; a repeated name keeps
    its last value. Exploding the map gives one row per (message, name).
    """
    use_utc(spark)
    m = read_messages(spark, data_dir).select(parse_fields_variant(F.col("value")).alias("m"))
    m = m.where(F.col("m").isNotNull())
    entries = F.map_entries("m")
    # Keep each name's last entry only, so a repeated name counts once with its last value.
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))),
            lambda x: x["key"] == e["key"],
        ),
    )
    e = m.select(F.explode(last).alias("e"))
    e = e.select(F.col("e.key").alias("field"), F.col("e.value").alias("v"))
    kind = F.schema_of_variant(F.col("v"))
    non_string = F.col("v").isNull() | (kind != F.lit("STRING"))
    return e.groupBy("field").agg(
        F.count(F.lit(1)).alias("messages"), F.count_if(non_string).alias("non_string")
    )


def recover_epoch_rejects(quarantine: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Rejects for ``bad_time`` that become valid pings once ``dt`` may be epoch milliseconds."""
    bad = quarantine.where(F.col("reason") == BAD_TIME).select("seq", "partition", "offset", "value")
    again = parse_pings(bad, cfg.with_(time_format=EPOCH_MILLIS))
    return valid_pings(again).select("seq", "ts", "sim", "lonlat")


def rejects_reparse_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quarantine back and recover the pings whose time was sent as epoch milliseconds."""
    quarantine = ping_rejects(spark, data_dir)
    return write_table(spark, recover_epoch_rejects(quarantine), "recovered")


def strict_valid_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pings under the strict time format."""
    use_utc(spark)
    p = parse_pings(read_messages(spark, data_dir), DEFAULT.with_(time_format=STRICT))
    return valid_pings(p).select(*PING_COLUMNS)
