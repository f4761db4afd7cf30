import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pingreport.llm.neighbours import _probe, centroid_pairs, deal_cells, fit_centroids, nearest_neighbours, share_needed


def test_recall_against_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(1500, 32))
    x[700:1200] = x[700]  # a third of the rows are one vector
    rows = [(i, [float(v) for v in r], None) for i, r in enumerate(x)]
    odd = [(2000, None, None), (2010, [0.0] * 32, None), (2020, [None] * 32, None), (2030, [float("nan")] * 32, None), (2040, [1.0], None), (None, rows[3][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, score string")
    got = nearest_neighbours(df, F.col("vec_id") % 10 == 0, centroids=8, sample_rows=500, shard_rows=400).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 10):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5] and q not in [r.vec_id for r in mine]
        cosine = unit @ unit[q]
        assert np.allclose([r.score for r in mine], cosine[[r.vec_id for r in mine]])
        assert [(-r.score, r.vec_id) for r in mine] == sorted((-r.score, r.vec_id) for r in mine)
        cosine[q] = -2
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(1500), -cosine.round(12)))[:5].tolist()))
    assert hits >= 0.9 * 5 * 150
    assert len(got) == 5 * 150


def test_few_vectors(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = nearest_neighbours(df, F.col("vec_id") == 0, share=1).collect()
    assert [(r.query_id, r["rank"], r.vec_id) for r in got] == [(0, 1, 1)]
    assert nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def test_small_tables_give_all_neighbours(spark):
    for n in (2, 6, 8):
        rows = [(i, [float(np.cos(i)), float(np.sin(i)), float(i % 3), 1.0]) for i in range(n)]
        got = nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.lit(True)).collect()
        assert sorted((r.query_id, r["rank"]) for r in got) == [(q, k) for q in range(n) for k in range(1, min(5, n - 1) + 1)]


def test_pairs_come_in_order_of_summed_distance():
    left, right = np.array([3.0, 1.0]), np.array([0.5, 4.0, 1.0])
    assert centroid_pairs(left, right, np.ones(6), 6) == [3, 5, 0, 2, 4, 1]
    assert centroid_pairs(left, right, np.ones(6), 2) == [3, 5]


def test_clustered_vectors_need_a_smaller_share():
    rng = np.random.default_rng(5)
    loose = rng.normal(size=(3000, 16))
    tight = rng.normal(size=(60, 16))[rng.integers(0, 60, 3000)] + 0.1 * loose
    halves = lambda x: [h for h in np.split(x / np.linalg.norm(x, axis=1, keepdims=True), 2, axis=1)]
    share = {n: share_needed(x, [fit_centroids(h, 16) for h in halves(x)], 5, 0.95) for n, x in (("loose", loose), ("tight", tight))}
    assert share["tight"] < 0.15 < share["loose"] <= 1


def test_crowded_cells_are_split_and_small_ones_share_a_shard():
    first, count = deal_cells(np.array([3, 4, 0, 25, 5, 6, 10]), 10)
    assert first.tolist() == [0, 0, 0, 1, 4, 5, 6] and count.tolist() == [1, 1, 1, 3, 1, 1, 1]


def test_what_a_query_takes_along_does_not_grow_with_the_cells():
    x = np.random.default_rng(2).normal(size=(600, 8))
    batch = pa.RecordBatch.from_arrays([pa.array([7]), pa.array([x[0].tolist()])], names=["id", "vector"])
    size = {}
    for k in (4, 64):
        centres = [fit_centroids(h, k) for h in np.split(x / np.linalg.norm(x, axis=1, keepdims=True), 2, axis=1)]
        first, count = deal_cells(np.ones(k * k), 10_000)
        [row] = _probe(centres, np.ones(k * k), k * k / 2, first, count)([batch])
        size[k] = row.nbytes
    assert size[4] == size[64]
