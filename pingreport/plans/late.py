"""Jobs over the late-data topic, and the late sink's round trip."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.operators.late import distinct_late, late_lines, late_per_window, parse_late_records
from pingreport.operators.lateness import TOO_LATE
from pingreport.plans.common import classified_messages_once
from pingreport.session import use_utc, work_dir
from pingreport.sinks.corrected import CorrectedIndex
from pingreport.sinks.late import read_late_folder, write_late_folder
from pingreport.sources.tables import read_late_records, read_table


def late_record_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each late-data record split into event time, SIM and position."""
    use_utc(spark)
    return parse_late_records(read_late_records(spark, data_dir))


def late_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable late records once each, redelivered copies dropped."""
    use_utc(spark)
    return distinct_late(read_late_records(spark, data_dir))


def late_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late pings per key and window, as corrections to the report."""
    use_utc(spark)
    p = parse_late_records(read_late_records(spark, data_dir)).where(F.col("ok"))
    return late_per_window(p).select("sim", "lonlat", "window_start", "time", "latest_ts", "late_count")


def late_reprocess_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search index after each window's late pings were added back to its document."""
    use_utc(spark)
    index = CorrectedIndex(work_dir(spark, "corrected_index"))
    return index.add(read_table(spark, data_dir, "earlier_docs"), read_late_records(spark, data_dir))


def late_sink_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write this run's too-late pings to a late-data folder, twice, and read them back.

    The second write replays the same batch id and replaces the first, so
    every too-late ping comes back once. Lines are matched to the pings they
    came from by arrival number; pings whose SIM holds a tab or is the text
    ``null`` cannot be told apart from other lines once written, so they are
    written but not checked.
    """
    c = classified_messages_once(spark, data_dir).where(F.col("lateness") == TOO_LATE)
    folder = work_dir(spark, "late_sink")
    write_late_folder(late_lines(c), folder, batch_id=0)
    write_late_folder(late_lines(c), folder, batch_id=0)
    back = read_late_folder(spark, folder)
    checkable = c.where(~F.col("sim").contains("\t") & (F.col("sim") != F.lit("null"))).select("seq")
    j = back.join(checkable, "seq", "inner")
    return j.groupBy("ts", "sim", "lonlat").agg(F.count(F.lit(1)).alias("copies"))


# SQL (DuckDB) over the same tables stating what the jobs above return; the tests compare them.
LATE_RECORD_PARSE_SQL = r"""
WITH split AS (
    SELECT partition, "offset", value,
           regexp_matches(value, '(?s)^[^\t]*\t[^\t]*\t.*$') AS whole,
           regexp_extract(value, '(?s)^([^\t]*)\t([^\t]*)\t(.*)$', 1) AS p1,
           regexp_extract(value, '(?s)^([^\t]*)\t([^\t]*)\t(.*)$', 2) AS p2,
           regexp_extract(value, '(?s)^([^\t]*)\t([^\t]*)\t(.*)$', 3) AS p3
    FROM late_records
), typed AS (
    SELECT partition, "offset", value,
           CASE WHEN whole AND regexp_full_match(p1, '-?[0-9]{1,18}')
                     AND p1::HUGEINT BETWEEN -62135596800000 AND 253402300799999
                THEN make_timestamp(p1::BIGINT * 1000) END AS ts,
           CASE WHEN whole THEN nullif(p2, 'null') END AS sim,
           CASE WHEN whole THEN nullif(p3, 'null') END AS lonlat
    FROM split
)
SELECT partition, "offset", ts, sim, lonlat,
       coalesce(ts IS NOT NULL AND sim IS NOT NULL AND lonlat IS NOT NULL, false) AS ok
FROM typed
"""

LATE_DISTINCT_SQL = f"""
WITH parsed AS ({LATE_RECORD_PARSE_SQL.replace('SELECT partition, "offset", ts, sim, lonlat,', 'SELECT partition, "offset", value, ts, sim, lonlat,')})
SELECT partition, min("offset") AS "offset", first(ts) AS ts, first(sim) AS sim, first(lonlat) AS lonlat,
       count(*) AS copies
FROM parsed WHERE ok
GROUP BY partition, value
"""

LATE_REPROCESS_SQL = f"""
WITH parsed AS ({LATE_RECORD_PARSE_SQL}),
w AS (
    SELECT sim, lonlat, ts, epoch_ms(ts) AS ms FROM parsed WHERE ok
)
SELECT sim, lonlat,
       make_timestamp((ms - (((ms % 30000) + 30000) % 30000)) * 1000) AS window_start,
       strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS time,
       max(ts) AS latest_ts,
       count(*) AS late_count
FROM w GROUP BY 1, 2, 3
"""
