"""Approximate aggregates for dashboards and tuning: sketches that stay small per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.operators.reports import assign_windows
from pingreport.plans.common import valid_messages, write_table

# Relative standard deviation of the HyperLogLog++ sketches of the few window groups.
WINDOW_RSD = 0.01
# The many SIMs have sketches that start as short lists and grow to 2**12 registers, off by 1.6%, only where needed.
SIM_LG_REGISTERS = 12

# Rank accuracy of the quantile sketch: ranks are off by at most n / accuracy.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99, 0.999)

# Share of all pings from which a SIM is a heavy hitter.
SUPPORT = 0.01


def approx_distinct_sims_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct SIMs per 30 s window, from a HyperLogLog++ sketch per window."""
    v = assign_windows(valid_messages(spark, data_dir))
    return v.groupBy("window_start").agg(F.approx_count_distinct("sim", WINDOW_RSD).alias("approx_sims"))


def approx_distinct_positions_per_sim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct positions per SIM. Positions are hashed first, as the sketch skips an empty text."""
    v = valid_messages(spark, data_dir)
    return v.groupBy("sim").agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("lonlat"), SIM_LG_REGISTERS)).alias("approx_positions"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated arrival-delay quantiles per partition, in milliseconds."""
    v = valid_messages(spark, data_dir)
    delay = F.unix_millis("broker_ts") - F.unix_millis("ts")
    q = F.percentile_approx(delay, list(QUANTILES), QUANTILE_ACCURACY)
    g = v.groupBy("partition").agg(q.alias("q"))
    names = ["p50", "p90", "p99", "p999"]
    return g.select("partition", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def approx_top_sims(spark: SparkSession, data_dir: str) -> DataFrame:
    """SIMs that send at least 1% of all valid pings.

    Each task counts its SIMs before the shuffle, so the counts are exact at the cost of one row per SIM and task. They are
    written once, so the pings are read once for both the total and the counts.
    """
    counts = write_table(spark, valid_messages(spark, data_dir).groupBy("sim").agg(F.count("*").alias("approx_pings")), "sim_counts")
    total = counts.agg(F.sum("approx_pings")).first()[0] or 0
    return counts.where(F.col("approx_pings") >= SUPPORT * total)
