"""Watermark, lateness classes, revisions and final results on a hand-made trace.

Twelve pings of two SIMs at one position, times in seconds after
2024-01-01 00:00:00, with the default 30 s windows, 10 s delay and 30 s of
allowed lateness. The trace crosses both boundaries of the first window.
"""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from pingreport.operators import index as ix
from pingreport.operators.late import late_lines
from pingreport.operators.lateness import classify
from pingreport.operators.parse import parse_pings, valid_pings
from pingreport.operators.reports import final_report, revisions

from helpers import BASE, at, message, messages_df

TRACE = [("A", 5), ("A", 20), ("B", 39), ("A", 12), ("B", 40), ("A", 10), ("A", 25), ("B", 69), ("A", 1),
         ("B", 70), ("A", 29), ("B", 200)]
EXPECTED_CLASSES = ["on_time"] * 5 + ["late_allowed"] * 2 + ["on_time", "late_allowed", "on_time", "too_late", "on_time"]
POS = "116.397128,39.916527"


@pytest.fixture(scope="module")
def trace(spark):
    return messages_df(spark, [message(at(t), sim, POS) for sim, t in TRACE])


@pytest.fixture(scope="module")
def classified(spark, trace):
    return classify(valid_pings(parse_pings(trace)))


def _t(s):
    return (BASE + timedelta(seconds=s)).replace(tzinfo=None)


def test_classes(classified):
    rows = classified.orderBy("seq").collect()
    assert [r["lateness"] for r in rows] == EXPECTED_CLASSES
    # The watermark on arrival: the greatest earlier time less 10 s, from 0 at the start.
    base_ms = int(BASE.timestamp() * 1000)
    assert rows[0]["wm_ms"] == -10_000
    assert [r["wm_ms"] - base_ms for r in rows[1:5]] == [-5_000, 10_000, 29_000, 29_000]


def test_classes_with_small_buckets(spark, trace):
    from pingreport.config import ReportConfig

    small = classify(valid_pings(parse_pings(trace)), ReportConfig(rows_per_bucket=2))
    assert [r["lateness"] for r in small.orderBy("seq").collect()] == EXPECTED_CLASSES


def test_revisions(classified):
    got = {
        (r["sim"], r["window_start"], r["revision"]): (r["count"], r["latest_ts"], r["fired_by"])
        for r in revisions(classified).collect()
    }
    assert got == {
        ("A", _t(0), 0): (3, _t(20), None),
        ("A", _t(0), 1): (4, _t(20), 6),
        ("A", _t(0), 2): (5, _t(25), 7),
        ("A", _t(0), 3): (6, _t(25), 9),
        ("B", _t(30), 0): (2, _t(40), None),
        ("B", _t(60), 0): (2, _t(70), None),
        ("B", _t(180), 0): (1, _t(200), None),
    }


def test_final_report(classified):
    got = sorted((r["sim"], r["time"], r["count"]) for r in final_report(classified).collect())
    assert got == [("A", at(25), 6), ("B", at(40), 2), ("B", at(70), 2), ("B", at(200), 1)]


def test_late_line(classified):
    rows = late_lines(classified).collect()
    assert [(r["seq"], r["value"]) for r in rows] == [(11, f"1704067229000\tA\t{POS}")]


def test_documents_keep_a_stale_one(classified):
    docs = ix.documents(revisions(classified))
    got = sorted((r["doc_id"], r["count"]) for r in docs.collect())
    assert got == sorted([
        (f"{at(20).replace(' ', '_')}-A-{POS}", 4),
        (f"{at(25).replace(' ', '_')}-A-{POS}", 6),
        (f"{at(40).replace(' ', '_')}-B-{POS}", 2),
        (f"{at(70).replace(' ', '_')}-B-{POS}", 2),
        (f"{at(200).replace(' ', '_')}-B-{POS}", 1),
    ])
    stable = ix.stable_documents(final_report(classified))
    assert stable.count() == 4


def test_long_ids_are_hashed(spark):
    long_pos = "f" * 512
    docs = spark.createDataFrame([(at(1), "A", long_pos, 1)], "time STRING, sim STRING, lonlat STRING, count BIGINT")
    row = ix.documents(docs).collect()[0]
    assert len(row["doc_id"]) == 64 and all(c in "0123456789abcdef" for c in row["doc_id"])


def test_per_partition_watermark(spark):
    # Partition 1 is far ahead; partition 0 judges its own pings by its own earlier pings only.
    values0 = [message(at(5), "A"), message(at(12), "A")]
    values1 = [message(at(500), "B")]
    df = messages_df(spark, values0, 0).unionByName(
        messages_df(spark, values1, 1).withColumn("seq", F.col("seq") + 10)
    )
    c = classify(valid_pings(parse_pings(df)), order_col="offset", group_cols=["partition"])
    assert {r["seq"]: r["lateness"] for r in c.collect()} == {1: "on_time", 2: "on_time", 11: "on_time"}
