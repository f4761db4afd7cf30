"""Delete runs of lines that an earlier document, or an earlier place of the same one, already holds.

A suffix array orders every line's suffix, that is the lines from there on. Prefix
doubling builds it: suffixes ranked by their first ``h`` lines are sorted by that rank and
the rank ``h`` lines further on, which ranks them by ``2 h`` lines. Suffixes with a
common prefix stand together and form an interval. The first of an interval keeps its
lines, the others are later copies.

The common prefix must hold ``min_words`` words. The shortest prefixes that do,
and the shortest runs that do and end at a given line, together cover every maximal repeated
run. None has more than ``min_words`` lines, so that is how deep the sorting goes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingreport.llm.common import NO_ID, stored
from pingreport.session import Handover


def _rank(suffixes: DataFrame, *keys: str) -> DataFrame:
    """Sort suffixes by ``keys`` and number them so that equal ones share a ``rank``. Those without an equal are left out.

    Place breaks ties, so a frequent key fills as many partitions as it needs.
    """
    order = [*keys, "row", "pos"]
    array = stored(suffixes.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "suffixes")
    along = Window.partitionBy(F.shiftright("at", 33)).orderBy("at")
    key = F.struct(*keys)
    starts = ~key.eqNullSafe(F.lag(key).over(along))
    ends = ~key.eqNullSafe(F.lead(key).over(along))
    ranked = array.select("*", starts.alias("starts"), ends.alias("ends")).withColumn("rank_here", F.max(F.when(F.col("starts"), F.col("at"))).over(along.rowsBetween(Window.unboundedPreceding, 0)))
    # Keys at the head of a partition may begin in an earlier one. There are at most as many as partitions.
    heads = array.where(F.col("at").bitwiseAND((1 << 33) - 1) == 0).select(*keys).distinct()
    spanning = array.join(F.broadcast(heads), list(keys)).groupBy(*keys).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    return (
        ranked.join(F.broadcast(spanning), list(keys), "left")
        .where(F.coalesce(F.col("n") > 1, ~(F.col("starts") & F.col("ends"))))
        .select("row", "pos", F.coalesce("first", "rank_here").alias("rank"))
    )


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with words: their digest, and how many lines the shortest runs from (``ahead``) and up to (``back``) each have."""
    lines = docs.select("id", "row", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("id", "row", "line_no", F.unhex(F.md5("line")).alias("digest"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words")).where("words > 0")
    document = Window.partitionBy("row")
    so_far = document.orderBy("line_no")
    lines = lines.select("*", F.row_number().over(so_far).alias("pos"), F.sum("words").over(so_far).alias("after"), F.sum("words").over(document).alias("total"))
    return lines.withColumn("before", F.col("after") - F.col("words")).select(
        "id", "row", "pos", "line_no", "digest",
        F.when(F.col("total") - F.col("before") >= min_words, F.count("*").over(document.orderBy("before").rangeBetween(0, min_words - 1))).alias("ahead"),
        F.when(F.col("after") >= min_words, F.count("*").over(document.orderBy("after").rangeBetween(1 - min_words, 0))).alias("back"),
    )


def _removed(docs: DataFrame, min_words: int) -> DataFrame:
    """The runs to delete from each document that has any, by ``row``."""
    lines = stored(_lines(docs, min_words), "lines")
    ahead = lines.where("ahead is not null").select("id", "row", F.col("pos").alias("start"), F.col("ahead").alias("n"))
    back = lines.where("back is not null").select("id", "row", (F.col("pos") - F.col("back") + 1).alias("start"), F.col("back").alias("n"))
    runs = ahead.union(back).distinct()
    longest = lines.agg(F.max(F.greatest("ahead", "back"))).first()[0] or 0

    ranks, size, found = stored(_rank(lines.select("row", "pos", "digest"), "digest"), "ranks"), 1, []
    while size <= longest:
        # Two overlapping prefixes of ``size`` lines tell whether runs of up to twice that are equal.
        due = runs.where(F.col("n").between(size, 2 * size - 1))
        head = ranks.select("row", F.col("pos").alias("start"), F.col("rank").alias("head"))
        tail = ranks.select("row", F.col("pos").alias("last"), F.col("rank").alias("tail"))
        found.append(due.join(head, ["row", "start"]).withColumn("last", F.col("start") + F.col("n") - size).join(tail, ["row", "last"]).select("n", "head", "tail", "id", "row", "start"))
        if 2 * size <= longest:
            further = Window.partitionBy("row").orderBy("pos").rangeBetween(size, size)
            pairs = ranks.withColumn("next", F.first("rank").over(further)).where("next is not null")
            ranks = stored(_rank(pairs, "rank", "next"), "ranks")
        size *= 2
    if not found:
        return docs.select("row", F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("removed")).limit(0)

    found = stored(reduce(DataFrame.union, found), "runs")
    firsts = found.groupBy("n", "head", "tail").agg(F.min(F.struct("id", "row", "start")).alias("first")).select("first.row", "first.start", "n")
    later = found.join(firsts, ["row", "start", "n"], "left_anti").groupBy("row", F.col("start").alias("pos")).agg(F.max(F.col("start") + F.col("n")).alias("reach"))
    so_far = Window.partitionBy("row").orderBy("pos")
    covered = lines.select("row", "pos", "line_no").join(later, ["row", "pos"], "left").withColumn("reach", F.max("reach").over(so_far)).where("reach > pos")
    islands = covered.withColumn("island", F.col("pos") - F.row_number().over(so_far)).groupBy("row", "island").agg(F.min("line_no").alias("start"), (F.max("line_no") + 1).alias("end"))
    return islands.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))


def drop_repeated_lines(docs: DataFrame, min_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc`` (its row as given), ``kept`` (the text left), ``n_lines`` and ``removed``.

    ``removed`` lists the maximal runs deleted, as ``start`` and ``end`` line numbers from 0, end exclusive.
    A run goes if it holds at least ``min_words`` words. Three take single repeated lines such as notices and
    page footers; a line of one or two words, which often recurs by chance, goes only with its neighbours.
    Of equal runs the one in the document with the smallest id stays, the first if it holds several;
    a null id comes last. Lines are parted by line feeds and compared exactly. Lines without words
    are passed over, and go if those around them do. Runs are judged on the input, not on what is left.
    A null text has no lines and stays null. Repeated rows count as documents of their own.
    """
    given = docs.select(F.struct("*").alias("doc"))
    field = lambda name: F.col("doc").getField(name)
    numbered = stored(given.select("doc", F.coalesce(field(id_col).cast("long"), F.lit(NO_ID)).alias("id"), F.monotonically_increasing_id().alias("row")), "documents")
    removed = Handover(docs.sparkSession).write("removed", lambda: _removed(numbered.select("id", "row", field(text_col).alias("text")), min_words))
    # Always a merge: broadcasting the runs while they are few would make the shuffle jump once they are not.
    out = numbered.join(removed.hint("merge"), "row", "left").select("doc", F.split(field(text_col), "\n").alias("lines"), F.coalesce("removed", F.expr("cast(array() as array<struct<start:int,end:int>>)")).alias("removed"))
    edge = lambda i, name, otherwise: F.coalesce(F.get("removed", i).getField(name), otherwise)
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("removed")),
        lambda i: F.slice("lines", edge(i - 1, "end", F.lit(0)) + 1, edge(i, "start", F.size("lines")) - edge(i - 1, "end", F.lit(0))),
    )
    return out.select("doc", F.when(F.col("lines").isNotNull(), F.array_join(F.flatten(gaps), "\n")).alias("kept"), F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).alias("n_lines"), "removed")
