"""Event-time watermark and the three-way lateness split.

For a valid ping at ``t`` (epoch milliseconds) with window ``[start, end)``:

    wm = greatest(0, greatest event time among earlier valid pings) - delay
    on_time       wm <  end - 1
    late_allowed  end - 1 <= wm < end - 1 + allowed lateness
    too_late      otherwise

The class depends on the window's end, not on the ping's own time. The
watermark advances after every ping, which is deterministic for a given
arrival order. "Earlier" is a smaller arrival number for a totally ordered
input, or a smaller offset within the same topic partition when only the
partition order is known.

Parallel readers of a partitioned topic each keep a maximum of their own, and windows
follow the slowest: the maximum is then the least over all partitions of each
partition's greatest earlier event time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingreport.config import DEFAULT, ReportConfig
from pingreport.operators.prefix import MAX, running_aggregates

ON_TIME = "on_time"
LATE_ALLOWED = "late_allowed"
TOO_LATE = "too_late"
CLASSES = (ON_TIME, LATE_ALLOWED, TOO_LATE)


def with_prior_max(
    valid: DataFrame,
    cfg: ReportConfig = DEFAULT,
    order_col: str = "seq",
    group_cols: Sequence[str] = (),
    initial_max_ms: Column | int | None = None,
) -> DataFrame:
    """Add ``prior_max_ms``: the greatest event time among earlier valid pings, or null; and ``reached_ms``, with the ping's own.

    ``initial_max_ms`` carries a high-water mark from input already processed,
    as a micro-batch does from its predecessors.
    """
    df = valid.withColumn("t_ms", F.unix_millis("ts"))
    df = running_aggregates(
        df,
        group_cols,
        order_col,
        [("prior_max_ms", MAX, F.col("t_ms"))],
        inclusive=False,
        rows_per_bucket=cfg.rows_per_bucket,
    )
    if initial_max_ms is not None:
        init = initial_max_ms if isinstance(initial_max_ms, Column) else F.lit(initial_max_ms).cast("bigint")
        df = df.withColumn("prior_max_ms", F.greatest("prior_max_ms", init))
    return df.withColumn("reached_ms", F.greatest("prior_max_ms", "t_ms"))


def with_slowest_max(
    valid: DataFrame,
    partitions: Sequence[int],
    cfg: ReportConfig = DEFAULT,
    order_col: str = "seq",
    initial_max_ms: Mapping[int, int | None] | None = None,
) -> DataFrame:
    """Add ``prior_max_ms``: how far the slowest of ``partitions`` had come before each ping, 0 if it had none;
    and ``reached_ms``, how far after it.

    Each ordered bucket carries one maximum per partition, as a column, so the work grows with their number.
    ``initial_max_ms`` carries each partition's maximum from input already processed.
    """
    df = valid.withColumn("t_ms", F.unix_millis("ts"))
    own = {f"_max_{i}": p for i, p in enumerate(partitions)}
    specs = [(name, MAX, F.when(F.col("partition") == p, F.col("t_ms"))) for name, p in own.items()]
    df = running_aggregates(df, [], order_col, specs, inclusive=False, rows_per_bucket=cfg.rows_per_bucket)
    before = initial_max_ms or {}
    zero = F.lit(0).cast("bigint")
    earlier = {name: F.greatest(F.col(name), F.lit(before.get(p)).cast("bigint"), zero) for name, p in own.items()}
    now = [F.greatest(earlier[name], F.when(F.col("partition") == p, F.col("t_ms"))) for name, p in own.items()]
    slowest = lambda maxima: F.array_min(F.array(*maxima)) if own else zero
    return df.select("*", slowest(earlier.values()).alias("prior_max_ms"), slowest(now).alias("reached_ms")).drop(*own)


def watermark_ms(prior_max_ms: Column, delay_ms: int) -> Column:
    """Watermark met by a ping: ``greatest(0, prior maximum) - delay``."""
    return F.greatest(F.lit(0).cast("bigint"), prior_max_ms) - F.lit(delay_ms)


def lateness_class(wm: Column, window_end: Column, lateness_ms: int) -> Column:
    return (
        F.when(wm < window_end - 1, F.lit(ON_TIME))
        .when(wm < window_end - 1 + lateness_ms, F.lit(LATE_ALLOWED))
        .otherwise(F.lit(TOO_LATE))
    )


def judge(df: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``wm_ms, window_end_ms, window_start, lateness`` to pings with ``t_ms`` and ``prior_max_ms``."""
    end = F.col("t_ms") - F.pmod(F.col("t_ms"), F.lit(cfg.window_ms).cast("bigint")) + cfg.window_ms
    df = df.withColumn("wm_ms", watermark_ms(F.col("prior_max_ms"), cfg.delay_ms))
    df = df.withColumn("window_end_ms", end)
    df = df.withColumn("window_start", F.timestamp_millis(F.col("window_end_ms") - cfg.window_ms))
    return df.withColumn("lateness", lateness_class(F.col("wm_ms"), F.col("window_end_ms"), cfg.lateness_ms))


def classify(
    valid: DataFrame,
    cfg: ReportConfig = DEFAULT,
    order_col: str = "seq",
    group_cols: Sequence[str] = (),
    initial_max_ms: Column | int | None = None,
) -> DataFrame:
    """Add ``t_ms, prior_max_ms, wm_ms, window_end_ms, window_start, lateness`` to valid pings."""
    return judge(with_prior_max(valid, cfg, order_col, group_cols, initial_max_ms), cfg)


def classify_by_slowest(
    valid: DataFrame,
    partitions: Sequence[int],
    cfg: ReportConfig = DEFAULT,
    initial_max_ms: Mapping[int, int | None] | None = None,
) -> DataFrame:
    """As ``classify``, in the order of ``seq``, by the watermark of the slowest of ``partitions``."""
    return judge(with_slowest_max(valid, partitions, cfg, initial_max_ms=initial_max_ms), cfg)


def what_if_counts(
    with_prior: DataFrame,
    delays_s: Sequence[int],
    lateness_s: Sequence[int],
    window_ms: int = 30_000,
) -> DataFrame:
    """Class counts for every (delay, allowed lateness) pair, in one pass over the pings.

    The prior maximum does not depend on either setting, so each pair only
    changes the comparison; all pairs are counted as conditional sums of a
    single aggregation and then unpivoted to one row per pair.
    """
    t = F.col("t_ms")
    end = t - F.pmod(t, F.lit(window_ms).cast("bigint")) + window_ms
    aggs, names = [], []
    for d in delays_s:
        wm = watermark_ms(F.col("prior_max_ms"), d * 1000)
        for lt in lateness_s:
            cls = lateness_class(wm, end, lt * 1000)
            for c in CLASSES:
                name = f"c_{d}_{lt}_{c}"
                aggs.append(F.count_if(cls == c).alias(name))
                names.append(name)
    counts = with_prior.agg(*aggs)
    rows = ", ".join(
        f"{d}, {lt}, c_{d}_{lt}_{ON_TIME}, c_{d}_{lt}_{LATE_ALLOWED}, c_{d}_{lt}_{TOO_LATE}"
        for d in delays_s
        for lt in lateness_s
    )
    n = len(delays_s) * len(lateness_s)
    return counts.select(
        F.expr(f"stack({n}, {rows}) AS (delay_s, lateness_s, on_time, late_allowed, too_late)")
    ).select(
        F.col("delay_s").cast("int"),
        F.col("lateness_s").cast("int"),
        F.col("on_time").cast("bigint"),
        F.col("late_allowed").cast("bigint"),
        F.col("too_late").cast("bigint"),
    )
