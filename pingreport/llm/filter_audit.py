"""How filters of a text corpus work together, whatever order they run in.

What a filter removes depends on those before it, but only through the set of filters that a
document fails. So documents are counted once by that set, as a bit mask, and
every order of the filters follows from these few counts.

A filter that removes later copies of a text needs to know the first. Counts of hashed
places (a counting Bloom filter, added up over all tasks) clear the texts that are surely unique. Only the others are compared.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import order_key, stored
from pingreport.llm.repeats import bitmap, marks, possible, with_group


def orders(filters: str) -> tuple[list[tuple[str, int]], np.ndarray]:
    """Each order and step of the filters, and which masks its five measures add up, with what weight."""
    masks, n = np.arange(1 << len(filters)), len(filters)
    failed = np.array([int(m).bit_count() for m in masks])
    steps, weights = [], []
    for order in permutations(filters):
        before = 0
        for i, name in enumerate(order, 1):
            bit = 1 << filters.index(name)
            fails, earlier = masks & bit > 0, masks & before > 0
            # Over all orders each filter that a document fails comes first equally often.
            shapley = np.where(fails, factorial(n) // np.maximum(1, failed), 0)
            before |= bit
            steps.append(("".join(order), i))
            weights.append([masks & before == 0, fails & ~earlier, fails & earlier, masks == bit, shapley])
    return steps, np.array(weights, np.int64)


def _replay(filters: str, measures: list[str]):
    """Turn the counts by mask of a part into one row per order and step."""

    def run(batches):
        steps, weights = orders(filters)
        order, step = pa.array([o for o, _ in steps]), pa.array([i for _, i in steps], pa.int32())
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                n = np.zeros((1 << len(filters), len(measures) - 4), np.int64)
                for row in counts:
                    n[row["mask"]] = row["n"]
                all_ = weights @ n[:, 0]
                lost = weights[:, 1] @ n[:, 1:]
                columns = [*all_.T[:4], *lost.T, all_[:, 4]]
                yield pa.RecordBatch.from_arrays([pa.array([part] * len(steps), pa.string()), order, step, *map(pa.array, columns)], names=["part", "filter_order", "step", *measures])

    return run


def first_copies(keys: DataFrame, texts: DataFrame, hash_: Column, digest: Column) -> DataFrame:
    """The smallest id (``first``) and the number (``copies``) of each text that occurs more than once, by ``digest``."""
    counters = marks(keys, "hash").groupBy("block", "place").count().where("count > 1")
    bits = stored(bitmap(counters), "repeats")
    return possible(texts, hash_, bits).groupBy("text").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").select(digest.alias("digest"), "first", "copies")


def audit_filters(
    docs: DataFrame,
    filters: dict[str, Column | None],
    labels: DataFrame,
    marked: dict[str, Column],
    part_col: str = "source",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per part, order of the filters and step: how many documents the filter of that step meets and removes.

    ``filters`` maps a letter to the condition on which a document fails; null passes. One filter may have None for a
    condition: a document then fails if a document with a smaller id, in any part, has the same text. ``marked`` maps
    names to conditions on ``labels``, such as good documents, whose losses are counted apart.

    Returns ``part``, ``filter_order``, ``step``, ``kept`` after the step, ``removed`` by it, ``redundant`` (fail, but are gone
    already), ``unique_fails`` (fail this filter alone), one column ``<name>_lost`` for each of ``marked``, and
    ``shapley``, what the filter removes in all orders together. Rows and orders grow with the factorial of the
    filters: five give 600 rows a part.

    A null part is an empty string and a null text an empty text, which is compared like others. Null ids come last.
    Repeated rows count each; rows with the same id are no copies of each other. Of repeated labels, any may mark a document.
    """
    copies = [name for name, condition in filters.items() if condition is None]
    given = docs.withColumn(text_col, F.coalesce(text_col, F.lit("")))
    fails = [F.when(condition, 1 << i).otherwise(0) for i, condition in enumerate(filters.values()) if condition is not None]
    hash_, digest = F.xxhash64("text"), F.unhex(F.sha2("text", 256))
    text = F.col(text_col)
    keys = stored(
        given.select(
            order_key(id_col).alias("id"),
            F.coalesce(part_col, F.lit("")).alias("part"),
            sum(fails, F.lit(0)).alias("mask"),
            F.xxhash64(text).alias("hash"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
        ),
        "flags",
    )
    rows = keys
    if copies:
        groups = stored(first_copies(keys, given.select(order_key(id_col).alias("id"), text.alias("text")), hash_, digest), "first_copies")
        bit = 1 << list(filters).index(copies[0])
        rows = with_group(keys, groups, "digest", "copies").withColumn("mask", F.col("mask") + F.when(F.col("id") > F.col("first"), bit).otherwise(0))
    names = [f"_{name}" for name in marked]
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).cast("long").alias("id")).agg(F.count("*").alias("labels"), *(F.max(F.when(condition, 1).otherwise(0)).alias(name) for name, condition in zip(names, marked.values())))
    counts = rows.select("id", "part", "mask").join(known.hint("merge"), "id", "left").groupBy("part", "mask").agg(F.array(F.count("*"), *(F.coalesce(F.sum(name), F.lit(0)) for name in names)).alias("n"))
    measures = ["kept", "removed", "redundant", "unique_fails", *(f"{name}_lost" for name in marked), "shapley"]
    schema = "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in measures)
    return counts.groupBy("part").agg(F.collect_list(F.struct("mask", "n"))).mapInArrow(_replay("".join(filters), measures), schema)
