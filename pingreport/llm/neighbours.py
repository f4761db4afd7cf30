"""Approximate nearest neighbours by cosine with an inverted multi-index.

Each vector's halves are quantised apart, so ``centroids`` squared cells cost
only twice ``centroids`` distances. A query takes the pairs of centroids from the
least summed distance on, until their cells hold a given share of
the different vectors. Vectors in those cells are compared exactly. How large that share must be is
measured on the sample that the centroids are fitted on: the better a table falls into clusters, the less is read.

Small cells share a shard and a crowded cell is split over several, so no task holds more than
its share of rows. A query goes only to the shards of the cells that it visits. It takes along how far it
reaches, not a list of its cells, whose length would grow with the table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingreport.llm.common import stored


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(1) - 2 * x @ centres.T


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """K-means from evenly spaced rows; an empty cluster keeps its centre."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        at = _nearest(x, centres).argmin(1)
        centres = np.array([x[at == i].mean(0) if (at == i).any() else c for i, c in enumerate(centres)])
    return centres


def centroid_pairs(left: np.ndarray, right: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of summed distance, until they hold ``wanted`` vectors."""
    order = np.argsort((left[:, None] + right).ravel(), kind="stable")
    return order[: np.searchsorted(np.cumsum(sizes[order]), wanted) + 1].tolist()


def share_needed(sample: np.ndarray, centres: list[np.ndarray], top: int, recall: float, queries: int = 128) -> float:
    """The share of vectors to compare so that ``recall`` of the ``top`` neighbours within a sample are among them.

    In the whole table the nearest vectors are nearer than in a sample, so it errs on the safe side.
    """
    sample = np.unique(sample, axis=0)
    halves = _unit_halves(sample)
    at = np.linspace(0, len(sample) - 1, min(queries, len(sample))).astype(int)
    left, right = (_nearest(h, c) for h, c in zip(halves, centres))
    cell = left.argmin(1) * len(centres[1]) + right.argmin(1)
    sizes, unit, needed = np.bincount(cell, minlength=len(centres[0]) * len(centres[1])), np.hstack(halves), []
    for q in at:
        cosine = unit @ unit[q]
        cosine[q] = -np.inf
        order = np.argsort((left[q][:, None] + right[q]).ravel(), kind="stable")
        held = np.empty(len(order))
        held[order] = np.cumsum(sizes[order])
        needed += (held[cell[np.argsort(-cosine)[: min(top, len(sample) - 1)]]] / len(sample)).tolist()
    return float(np.quantile(needed, recall)) if needed else 1.0


def deal_cells(rows: np.ndarray, shard_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """The first shard of each cell, and how many it has. Cells that fit share one; a larger cell has its own."""
    first, count = np.zeros(len(rows), np.int64), np.maximum(1, np.ceil(rows / shard_rows)).astype(np.int64)
    shard = held = 0
    for cell, n in enumerate(rows):
        if held and held + n > shard_rows:
            shard, held = shard + 1, 0
        first[cell], held = shard, held + n
        if count[cell] > 1:
            shard, held = shard + count[cell], 0
    return first, count


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _unit_halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    x = x / np.abs(x).max(1, keepdims=True)
    x = x / np.linalg.norm(x, axis=1, keepdims=True)
    return x[:, : x.shape[1] // 2], x[:, x.shape[1] // 2 :]


def _assign(centres):
    def run(batches):
        for batch in batches:
            if len(batch):
                left, right = (_nearest(h, c).argmin(1) for h, c in zip(_unit_halves(_matrix(batch.column(1))), centres))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(left * len(centres[1]) + right, pa.int32())], names=["id", "vector", "cell"])

    return run


def _probe(centres, sizes, wanted, first, count):
    """Add how far each query reaches, as the summed distance of its last cell, and the shards it visits."""
    shards = int((first + count).max())

    def visited(cells: np.ndarray) -> np.ndarray:
        cells = cells[sizes[cells] > 0]
        opened, closed = (np.bincount(at, minlength=shards + 1) for at in (first[cells], (first + count)[cells]))
        return np.flatnonzero(np.cumsum(opened - closed))

    def run(batches):
        for batch in batches:
            if len(batch):
                reach, at = [], []
                for left, right in zip(*(_nearest(h, c) for h, c in zip(_unit_halves(_matrix(batch.column(1))), centres))):
                    cells = np.array(centroid_pairs(left, right, sizes, wanted))
                    reach.append(left[cells[-1] // len(right)] + right[cells[-1] % len(right)])
                    at.append(visited(cells))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(reach, pa.float64()), pa.array(at, pa.list_(pa.int64()))], names=["id", "vector", "reach", "shards"])

    return run


def _search(centres, top: int):
    """Compare a shard's vectors with the queries that reach their cells."""

    def run(index: pa.Table, queries: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not len(index) or not len(queries):
            return schema.empty_table()
        index = index.sort_by([("cell", "ascending"), ("id", "ascending")])
        ids, cell, x = index.column("id").to_numpy(), index.column("cell").to_numpy(), _matrix(index.column("vector"))
        own, q = queries.column("id").to_numpy(), _matrix(queries.column("vector"))
        norm, q_norm = np.linalg.norm(x, axis=1), np.linalg.norm(q, axis=1)
        left, right = (_nearest(h, c) for h, c in zip(_unit_halves(q), centres))
        # Sums may differ in the last bits from those that the reach was taken from.
        reach = queries.column("reach").to_numpy() + 1e-9
        best = np.full((len(q), top), -np.inf)
        best_id = np.full((len(q), top), -1, np.int64)
        starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
        for a, b in zip(starts, [*starts[1:], len(cell)]):
            n = np.flatnonzero(left[:, cell[a] // len(centres[1])] + right[:, cell[a] % len(centres[1])] <= reach)
            for n in np.array_split(n, 1 + len(n) * (b - a) // 2_000_000):
                if not len(n):
                    continue
                # einsum adds up every pair in the same order, so equal vectors get equal scores.
                score = np.einsum("ij,kj->ik", q[n], x[a:b]) / (q_norm[n][:, None] * norm[a:b])
                score[own[n][:, None] == ids[a:b]] = -np.inf
                at = np.argsort(-score, axis=1, kind="stable")[:, :top]
                both = np.hstack([best[n], np.take_along_axis(score, at, 1)])
                both_id = np.hstack([best_id[n], ids[a:b][at]])
                order = np.lexsort((both_id, -both), axis=1)[:, :top]
                best[n], best_id[n] = np.take_along_axis(both, order, 1), np.take_along_axis(both_id, order, 1)
        found = best > -np.inf
        return pa.Table.from_arrays([pa.array(np.repeat(own, found.sum(1))), pa.array(best_id[found]), pa.array(best[found])], schema=schema)

    return lambda key, index, queries: run(index, queries)


def nearest_neighbours(vectors: DataFrame, is_query, top: int = 5, recall: float = 0.95, share: float | None = None, centroids: int | None = None, sample_rows: int = 16384, shard_rows: int = 32768, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``top`` vectors of largest cosine for each query, out of all others.

    ``is_query`` is a condition on the rows. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``, the cosine in double precision; ties go to
    the smaller id. Centroids are fitted on at most ``sample_rows`` vectors,
    while every vector is indexed. Their number grows with the root of the rows, from 32 to 256 a half, unless
    given. ``share`` of the different vectors is compared with each query, by default
    as many as finding ``recall`` of the true neighbours takes in the sample. 1 compares all. In a small table
    it is at least as many as ``top`` neighbours and the query itself need.

    Rows without an id, and vectors that are null, zero, of another length than
    most, or hold a null or non-finite component, take no part. Rows that share an id are
    separate candidates but one query, by the least of their vectors. Other columns are ignored.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists(vector, lambda v: v != 0)
    usable = vectors.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    size = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == size["size"])
    sample = _matrix(pa.array([r.vector for r in usable.orderBy(F.xxhash64("id"), "id").limit(sample_rows).select("vector").collect()]))
    centroids = centroids or int(min(256, max(32, math.sqrt(size["count"] / 64))))
    centres = [fit_centroids(h, centroids) for h in _unit_halves(sample)]
    share = share or share_needed(sample, centres, top, recall)
    index = stored(usable.select("id", "vector").mapInArrow(_assign(centres), "id long, vector array<double>, cell int"), "vector_index")
    sizes, rows = np.zeros((2, len(centres[0]) * len(centres[1])))
    for r in index.groupBy("cell").agg(F.approx_count_distinct(F.xxhash64("vector")).alias("n"), F.count("*").alias("rows")).collect():  # a row per cell
        sizes[r.cell], rows[r.cell] = r.n, r.rows
    first, count = deal_cells(rows, shard_rows)
    queries = usable.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    probe = _probe(centres, sizes, max(share * sizes.sum(), top + 1), first, count)
    queries = stored(queries.mapInArrow(probe, "id long, vector array<double>, reach double, shards array<long>"), "vector_queries")
    # A shard that very many queries visit is searched for a block of them at a time.
    visits = queries.select(F.explode("shards").alias("shard")).groupBy("shard").agg(F.ceil(F.count("*") / shard_rows).cast("int").alias("blocks"))
    visits = stored(visits, "vector_visits")
    cells = F.broadcast(spark.createDataFrame([(c, int(first[c]), int(count[c])) for c in np.flatnonzero(rows).tolist()], "cell int, first long, parts long"))
    left = index.join(cells, "cell").select("id", "vector", "cell", (F.col("first") + F.pmod(F.xxhash64("id", "vector"), "parts")).alias("shard"))
    left = left.join(visits, "shard").select("id", "vector", "cell", "shard", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    right = queries.select("id", "vector", "reach", F.explode("shards").alias("shard")).join(visits, "shard").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int")).drop("blocks")
    found = left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(_search(centres, top), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
