"""Corrections of the search index by pings that came too late for their windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.functions.ids import document_id
from pingreport.operators.index import DOC_COLUMNS, GROUP, with_doc_window

CORRECTED_COLUMNS = [*DOC_COLUMNS, "late_added"]


def corrected_documents(index_docs: DataFrame, late: DataFrame, cfg: ReportConfig = DEFAULT) -> tuple[DataFrame, DataFrame]:
    """The documents that late pings lead to, and the ids of those they replace.

    ``late`` has ``sim, lonlat, window_start, time, late_count``, one row a window. All documents of such a window, stale ones
    included, give way to one that adds the late pings to the greatest count, under the latest time. If
    two corrected documents share an id, the greater count wins, then the greater sim, then lonlat.
    """
    docs = with_doc_window(index_docs, cfg).join(late.select(*GROUP), GROUP, "left_semi").select(*GROUP, "doc_id", "time", "count")
    known = docs.groupBy(*GROUP).agg(F.max("count").alias("known"), F.max("time").alias("known_time"))
    time = F.greatest("time", "known_time")
    merged = late.join(known, GROUP, "left").select(
        document_id(time, F.col("sim"), F.col("lonlat"), cfg.max_id_bytes).alias("doc_id"),
        F.struct(
            (F.coalesce("known", F.lit(0)) + F.col("late_count")).alias("count"), "sim", "lonlat", time.alias("time"), F.col("late_count").alias("late_added")
        ).alias("doc"),
    )
    best = merged.groupBy("doc_id").agg(F.max("doc").alias("doc"))
    corrected = best.select("doc_id", "doc.time", "doc.sim", "doc.lonlat", "doc.count", "doc.late_added")
    return corrected, docs.select("doc_id")


def apply_corrections(index_docs: DataFrame, corrected: DataFrame, replaced: DataFrame) -> DataFrame:
    """The index after corrections, as ``CORRECTED_COLUMNS``; ``late_added`` is 0 for documents left as they were."""
    gone = replaced.select("doc_id").union(corrected.select("doc_id")).distinct()
    rest = index_docs.join(gone, "doc_id", "left_anti").select(*DOC_COLUMNS, F.lit(0).cast("bigint").alias("late_added"))
    return rest.unionByName(corrected.select(*CORRECTED_COLUMNS))
