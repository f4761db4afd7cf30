import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pingreport.llm.suffix_dedup import _runs, _suffixes, drop_repeated_passages, hot_digits


def brute_force(rows, length=50):
    """Kept bytes and spans per document, by comparing every window with those of smaller ids."""
    texts = [(k, (t or "").encode()) for k, t in rows]
    windows = {}
    for key, b in texts:
        for i in range(len(b) - length + 1):
            w = b[i : i + length]
            windows[w] = min(windows.get(w, key), key)
    out = []
    for key, b in texts:
        gone = [False] * len(b)
        for i in range(len(b) - length + 1):
            if windows[b[i : i + length]] < key:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((key, len(b), bytes(x for x, g in zip(b, gone) if not g), spans))
    return sorted(out)


def result(spark, rows, **options):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = drop_repeated_passages(df, bucket_bytes=2000, **options).collect()
    return sorted((r.doc_id, r.n_bytes, bytes(r.kept), len(r.removed)) for r in got)


@pytest.mark.parametrize("hot_runs", [10_000, 8, 1])
def test_matches_brute_force(spark, hot_runs):
    rng = random.Random(1)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    shared = [text(rng.randint(8, 40)) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(shared) if rng.random() < 0.4 else text(rng.randint(1, 30)) for _ in range(6))) for i in range(120)]
    rows += [(200, rows[3][1]), (201, rows[3][1] + "x"), (202, "a" * 400), (203, "a" * 70 + "b"), (204, "a" * 49), (205, ""), (206, None)]
    rng.shuffle(rows)
    assert result(spark, rows, hot_runs=hot_runs) == brute_force(rows)


def test_a_common_phrase_spreads_over_tasks(spark):
    """One phrase in 2000 surroundings, which others repeat with and without it."""
    rng = random.Random(7)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnop ") for _ in range(n))
    rows = [(i, noise(60) + "all rights reserved by the publisher" + noise(60)) for i in range(2000)]
    rows += [(3000 + i, rows[i * 7][1][20:120]) for i in range(100)]
    assert result(spark, rows, hot_runs=1000) == brute_force(rows)
    hot = hot_digits(spark.createDataFrame(rows, "key long, text string"), 50, 1000)
    texts = [text.encode() for _, text in rows]
    runs = [np.concatenate([run >> np.uint64(16) for _, _, run, _, _ in _runs([text], 50)]).tobytes() for text in texts]
    batch = pa.RecordBatch.from_arrays([pa.array([i for i, _ in rows]), pa.array(texts), pa.array(runs)], names=["key", "text", "open"])
    sizes = Counter()
    for row in next(_suffixes(64, 50, hot)([batch])).to_pylist():
        sizes[row["bucket"]] += len(row["text"])
    assert len(hot) and len(sizes) == 64 and max(sizes.values()) < 2 * sum(sizes.values()) / 64


def test_long_text_is_cut_into_segments(spark):
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh ") for _ in range(600_000))
    at = (1 << 17) - 30
    rows = [(1, long), (2, "zz" + long[at : at + 80] + "yy"), (3, long[at - 500 : at + 500] + "tail")]
    assert result(spark, rows) == [(1, 600_000, long.encode(), 0), (2, 84, b"zzyy", 1), (3, 1004, b"tail", 1)]


def test_repeated_ids_and_empty_table(spark):
    text = "the same words in two rows of one document, and long enough to be a window"
    rows = [(7, text), (7, text), (9, text)]
    assert result(spark, rows) == [(7, len(text), text.encode(), 0)] * 2 + [(9, len(text), b"", 1)]
    assert result(spark, []) == []
