"""Running aggregates over an ordered column, without one task per group.

A running maximum over arrival order (the watermark) or a running count per
window (report revisions) is a window function with an ordered frame. Run
naively, a global order puts every row into one task, and a hot group puts
all of its rows into one. Here the order column is cut into buckets of at
most ``rows_per_bucket`` values: each (group, bucket) is ordered in its own
task, and a small table of bucket totals supplies what earlier buckets
contributed. Only that table, one row per (group, bucket), is ordered per
group, and adaptive execution broadcasts it when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX = "max"
SUM = "sum"


def _agg(kind: str, c: Column) -> Column:
    return F.max(c) if kind == MAX else F.sum(c)


def running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    specs: Sequence[tuple[str, str, Column]],
    *,
    inclusive: bool,
    rows_per_bucket: int | None,
) -> DataFrame:
    """Add one column per ``(name, kind, value)`` spec: ``kind`` of ``value`` over earlier rows.

    Earlier means a smaller ``order_col`` within the same ``group_cols``;
    ``inclusive`` adds the row itself. ``kind`` is ``"max"`` or ``"sum"``. A
    running maximum over no rows is null, a running sum 0. ``order_col`` must
    be unique within a group, as an arrival number or an offset is. Without
    ``rows_per_bucket`` each group is one bucket, which saves small input the totals.
    """
    group = list(group_cols)
    frame_end = Window.currentRow if inclusive else -1
    if rows_per_bucket is None:
        along = Window.partitionBy(*group).orderBy(order_col).rowsBetween(Window.unboundedPreceding, frame_end)
        over = {name: _agg(kind, value).over(along) for name, kind, value in specs}
        return df.select("*", *[(over[name] if kind == MAX else F.coalesce(over[name], F.lit(0))).alias(name) for name, kind, _ in specs])
    bucket = "_bucket"
    b = df.withColumn(bucket, F.floor(F.col(order_col) / F.lit(rows_per_bucket)))
    w_in = (
        Window.partitionBy(*group, bucket)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, frame_end)
    )
    inner = b.select(
        "*",
        *[_agg(kind, value).over(w_in).alias(f"_in_{name}") for name, kind, value in specs],
    )
    # Bucket totals straight from the input: a hash aggregate that combines
    # map-side, so the ordered rows are sorted once, not twice.
    totals = b.groupBy(*group, bucket).agg(
        *[_agg(kind, value).alias(f"_tot_{name}") for name, kind, value in specs]
    )
    w_prior = (
        (Window.partitionBy(*group) if group else Window.partitionBy())
        .orderBy(bucket)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = totals.select(
        *group,
        bucket,
        *[_agg(kind, F.col(f"_tot_{name}")).over(w_prior).alias(f"_pre_{name}") for name, kind, _ in specs],
    )
    joined = inner.join(prior, [*group, bucket], "left")
    out = []
    for name, kind, _ in specs:
        within, before = F.col(f"_in_{name}"), F.col(f"_pre_{name}")
        if kind == MAX:
            out.append(F.greatest(within, before).alias(name))
        else:
            out.append((F.coalesce(within, F.lit(0)) + F.coalesce(before, F.lit(0))).alias(name))
    drop = [bucket] + [f"_{p}_{n}" for n, _, _ in specs for p in ("in", "pre")]
    return joined.select("*", *out).drop(*drop)


# Bits of monotonically_increasing_id() that number the rows within a Spark partition.
ROW_BITS = 33


def number_in_order(df: DataFrame, order_cols: Sequence[str], path: str, first: int = 0, name: str = "seq") -> DataFrame:
    """The rows of ``df`` numbered without gaps from ``first``, in the order of ``order_cols``.

    The rows are sorted across tasks by ranges and written to ``path``, so that their numbers can't change; only
    one count per task is added up.
    """
    spark = df.sparkSession
    ordered = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    placed = ordered.withColumn("_at", F.monotonically_increasing_id())
    placed.write.mode("overwrite").parquet(path)
    rows = spark.read.schema(placed.schema).parquet(path).withColumn("_task", F.shiftright("_at", ROW_BITS))
    before = F.coalesce(F.sum("count").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tasks = rows.groupBy("_task").count().select("_task", before.alias("_before"))
    number = F.lit(first) + F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    return rows.join(F.broadcast(tasks), "_task").withColumn(name, number.cast("bigint")).drop("_task", "_at", "_before")


def with_previous(df: DataFrame, order_cols: Sequence[str], fields: Sequence[str], path: str, rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Add ``row`` (number in the order of ``order_cols``), its ``bucket``, and ``previous``, a struct of the ``fields`` one row earlier.

    Each bucket is ordered in its own task, so a key with a large share of the rows isn't one task. The last row of each
    bucket, one in ``rows_per_bucket``, is handed to the next. A window over ``bucket`` by ``row`` needs no further shuffle.
    """
    rows = number_in_order(df, order_cols, path, name="row").withColumn("bucket", F.floor(F.col("row") / rows_per_bucket))
    last = rows.where((F.col("row") + 1) % rows_per_bucket == 0)
    edges = last.select((F.col("bucket") + 1).alias("bucket"), F.struct(*fields).alias("_edge"))
    along = Window.partitionBy("bucket").orderBy("row")
    joined = rows.join(F.broadcast(edges), "bucket", "left")
    return joined.withColumn("previous", F.coalesce(F.lag(F.struct(*fields)).over(along), "_edge")).drop("_edge")
