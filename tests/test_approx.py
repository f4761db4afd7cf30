"""Estimates against exact counts of the same pings."""

import pytest
from pyspark.sql import functions as F

from pingreport.plans import approx
from pingreport.plans.common import valid_messages
from pingreport.sources.tables import MESSAGES_SCHEMA


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_top_sims_hold_their_share(spark, small_dir, odd_dir, tables):
    data_dir = small_dir if tables == "small" else odd_dir
    exact = {r["sim"]: r["n"] for r in valid_messages(spark, data_dir).groupBy("sim").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r["sim"]: r["approx_pings"] for r in approx.approx_top_sims(spark, data_dir).collect()}
    assert got == {sim: n for sim, n in exact.items() if n >= approx.SUPPORT * sum(exact.values())}


def test_delay_quantiles_have_their_rank(spark, small_dir):
    delays = {}
    for r in valid_messages(spark, small_dir).select("partition", (F.unix_millis("broker_ts") - F.unix_millis("ts")).alias("ms")).collect():
        delays.setdefault(r.partition, []).append(r.ms)
    for r in approx.approx_delay_quantiles(spark, small_dir).collect():
        for q, value in zip(approx.QUANTILES, (r.p50, r.p90, r.p99, r.p999)):
            ms = delays[r.partition]
            assert sum(d < value for d in ms) <= q * len(ms) + 1 and sum(d <= value for d in ms) >= q * len(ms) - 1


def test_few_positions_are_told_apart(spark, tmp_path):
    # Pings made up for the test: one SIM reports from 150 positions, one of them empty.
    value = F.to_json(F.struct(F.lit("2026-03-01 10:00:00").alias("dt"), F.lit("7").alias("sim"), F.when(F.col("id") % 150 > 0, (F.col("id") % 150).cast("string")).otherwise("").alias("lonlat")))
    known = {"seq": F.col("id"), "partition": F.lit(0), "offset": F.col("id"), "value": value}
    fields = [f.split() for f in MESSAGES_SCHEMA.split(", ")]
    rows = spark.range(300).select(*[known.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in fields])
    rows.write.parquet(f"{tmp_path}/ping_messages.parquet")
    assert [tuple(r) for r in approx.approx_distinct_positions_per_sim(spark, str(tmp_path)).collect()] == [("7", 150)]
