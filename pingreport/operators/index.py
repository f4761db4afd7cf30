"""Search-index documents: ids, reduction per id, merges with a snapshot, audits.

The report job writes one document per firing under an id that embeds the
window's latest event time. The index keeps the last write per id, so a
straggler that raises the latest time writes a second document and leaves the
first in place: a stale document that makes sums over the index over-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, WINDOW_START, ReportConfig
from pingreport.functions.ids import document_id, stable_document_id, window_of_time_text, natural_id, bounded_id

DOC_COLUMNS = ["doc_id", "time", "sim", "lonlat", "count"]
GROUP = ["sim", "lonlat", "window_start"]


def reduce_per_id(docs: DataFrame) -> DataFrame:
    """One document per id: the greatest count wins, then the greater sim, then lonlat.

    Counts only rise across a window's revisions, so for one window this is
    its last write; the tie-break settles ids shared by different keys.
    """
    best = docs.groupBy("doc_id").agg(
        F.max(F.struct("count", "sim", "lonlat", "time")).alias("w")
    )
    return best.select("doc_id", "w.time", "w.sim", "w.lonlat", "w.count")


def firing_documents(firings: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The document that each firing (``time, sim, lonlat, count``) writes; several may have one id.

    ``cfg.id_mode`` chooses the id: by latest event time, or by window start.
    """
    if cfg.id_mode == WINDOW_START:
        start = F.col("window_start") if "window_start" in firings.columns else window_of_time_text(F.col("time"), cfg.window_ms)
        doc_id = stable_document_id(start, F.col("sim"), F.col("lonlat"), cfg.max_id_bytes)
    else:
        doc_id = document_id(F.col("time"), F.col("sim"), F.col("lonlat"), cfg.max_id_bytes)
    return firings.select(doc_id.alias("doc_id"), "time", "sim", "lonlat", "count")


def documents(firings: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Documents written by a set of firings, one per id."""
    return reduce_per_id(firing_documents(firings, cfg))


def stable_documents(final: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Documents keyed by window start: one per window, never stale."""
    return documents(final, cfg.with_(id_mode=WINDOW_START))


def upsert(snapshot: DataFrame, writes: DataFrame, written_source: str = "run") -> DataFrame:
    """Index after ``writes``: a written id replaces the whole document, others stay.

    One shuffle join on ``doc_id``. ``source`` tells which side each document
    comes from.
    """
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in DOC_COLUMNS])
    w = writes.select(*[F.col(c).alias(f"w_{c}") for c in DOC_COLUMNS])
    j = s.join(w, F.col("s_doc_id") == F.col("w_doc_id"), "full_outer")
    written = F.col("w_doc_id").isNotNull()
    return j.select(
        *[F.when(written, F.col(f"w_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in DOC_COLUMNS],
        F.when(written, F.lit(written_source)).otherwise(F.lit("snapshot")).alias("source"),
    )


def with_doc_window(index_docs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``window_start`` from the document's time, null when it belongs to no window."""
    ws = window_of_time_text(F.col("time"), cfg.window_ms)
    in_window = ws.isNotNull() & F.col("sim").isNotNull() & F.col("lonlat").isNotNull() & F.col("count").isNotNull()
    return index_docs.withColumn("window_start", F.when(in_window, ws))


def stale_documents(index_docs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Documents that another document of the same window supersedes.

    The kept document has the greatest count, then time, then doc_id. The
    choice is an aggregate per window followed by a join, so a window with
    many documents is not sorted in one task.
    """
    docs = with_doc_window(index_docs, cfg).where(F.col("window_start").isNotNull())
    kept = docs.groupBy(*GROUP).agg(F.max(F.struct("count", "time", "doc_id")).alias("k"))
    kept = kept.select(*GROUP, F.col("k.doc_id").alias("kept_doc_id"))
    j = docs.join(kept, GROUP, "inner")
    return j.where(F.col("doc_id") != F.col("kept_doc_id")).select(
        "doc_id", "sim", "lonlat", "window_start", "count", "kept_doc_id"
    )


def overcount(index_docs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per window with two or more documents: how much a sum of counts over-counts."""
    docs = with_doc_window(index_docs, cfg).where(F.col("window_start").isNotNull())
    g = docs.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("docs"), F.sum("count").alias("sum_count"), F.max("count").alias("max_count")
    )
    return g.where(F.col("docs") >= 2).withColumn("overcount", F.col("sum_count") - F.col("max_count"))


def hourly_rollup(index_docs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per key and hour: its windows, their pings and latest time. Each window counts once, by the document with the greatest count, then time."""
    docs = with_doc_window(index_docs, cfg).where(F.col("window_start").isNotNull())
    kept = docs.groupBy(*GROUP).agg(F.max(F.struct("count", "time")).alias("k"))
    return kept.groupBy("sim", "lonlat", F.date_trunc("hour", "window_start").alias("hour")).agg(
        F.count("*").alias("windows"), F.sum("k.count").alias("count"), F.max("k.time").alias("last_time")
    )


def compaction_actions(index_docs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """``keep`` or ``delete`` for every document; stale ones are deleted."""
    stale = stale_documents(index_docs, cfg).select("doc_id", F.lit(True).alias("_stale"))
    j = index_docs.join(stale, "doc_id", "left")
    action = F.when(F.col("_stale"), F.lit("delete")).otherwise(F.lit("keep"))
    return j.select(*DOC_COLUMNS, action.alias("action"))


def reconcile(snapshot: DataFrame, run_docs: DataFrame) -> DataFrame:
    """Status of every id in the snapshot or the run: only_index, only_run, same or changed."""
    s = snapshot.select(*[F.col(c).alias(f"s_{c}") for c in DOC_COLUMNS])
    r = run_docs.select(*[F.col(c).alias(f"r_{c}") for c in DOC_COLUMNS])
    j = s.join(r, F.col("s_doc_id") == F.col("r_doc_id"), "full_outer")
    same = F.lit(True)
    for c in ("time", "sim", "lonlat", "count"):
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"r_{c}"))
    status = (
        F.when(F.col("r_doc_id").isNull(), F.lit("only_index"))
        .when(F.col("s_doc_id").isNull(), F.lit("only_run"))
        .when(same, F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return j.select(
        F.coalesce("s_doc_id", "r_doc_id").alias("doc_id"),
        status.alias("status"),
        F.col("s_count").alias("index_count"),
        F.col("r_count").alias("run_count"),
    )


def id_mismatches(index_docs: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Documents whose id is not the one their fields imply, or whose fields imply none."""
    nat = natural_id(F.col("time"), F.col("sim"), F.col("lonlat"))
    df = index_docs.select(
        "doc_id",
        bounded_id(nat, cfg.max_id_bytes).alias("expected_id"),
        F.octet_length(nat).cast("int").alias("natural_bytes"),
    )
    return df.where(F.col("expected_id").isNull() | (F.col("doc_id") != F.col("expected_id")))


# SQL (DuckDB) over the same tables stating what the index audits return; the tests compare them.
DOC_WINDOWS_SQL = """
SELECT doc_id, time, sim, lonlat, count,
       CASE WHEN regexp_full_match(time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 AND try_strptime(time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
                 AND sim IS NOT NULL AND lonlat IS NOT NULL AND count IS NOT NULL
            THEN make_timestamp((epoch_ms(try_strptime(time, '%Y-%m-%d %H:%M:%S'))
                 - (((epoch_ms(try_strptime(time, '%Y-%m-%d %H:%M:%S')) % 30000) + 30000) % 30000)) * 1000)
       END AS window_start
FROM index_docs
"""

STALE_DOC_AUDIT_SQL = f"""
WITH d AS ({DOC_WINDOWS_SQL}),
ranked AS (
    SELECT *, row_number() OVER w AS rn, first_value(doc_id) OVER w AS kept_doc_id
    FROM d WHERE window_start IS NOT NULL
    WINDOW w AS (PARTITION BY sim, lonlat, window_start ORDER BY count DESC, time DESC, doc_id DESC)
)
SELECT doc_id, sim, lonlat, window_start, count, kept_doc_id FROM ranked WHERE rn > 1
"""

INDEX_OVERCOUNT_SQL = f"""
WITH d AS ({DOC_WINDOWS_SQL})
SELECT sim, lonlat, window_start, count(*) AS docs, sum(count)::BIGINT AS sum_count, max(count) AS max_count,
       (sum(count) - max(count))::BIGINT AS overcount
FROM d WHERE window_start IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

INDEX_COMPACTION_SQL = f"""
WITH stale AS ({STALE_DOC_AUDIT_SQL})
SELECT i.doc_id, i.time, i.sim, i.lonlat, i.count,
       CASE WHEN s.doc_id IS NULL THEN 'keep' ELSE 'delete' END AS action
FROM index_docs i LEFT JOIN stale s ON i.doc_id = s.doc_id
"""

DOC_ID_CHECK_SQL = """
WITH n AS (
    SELECT doc_id, regexp_replace(time, ' ', '_') || '-' || sim || '-' || lonlat AS natural_id FROM index_docs
), e AS (
    SELECT doc_id, CASE WHEN strlen(natural_id) > 512 THEN sha256(natural_id) ELSE natural_id END AS expected_id,
           strlen(natural_id)::INTEGER AS natural_bytes
    FROM n
)
SELECT doc_id, expected_id, natural_bytes FROM e WHERE expected_id IS NULL OR doc_id <> expected_id
"""
