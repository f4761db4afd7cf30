import random
from itertools import permutations

from pyspark.sql import functions as F

from pingreport.llm.filter_audit import audit_filters
from pingreport.llm.queries import removal_audit

FILTERS = {"S": lambda t: len(t) < 4, "X": lambda t: "x" in t, "E": None}


def replay(rows, good, filters):
    """Run the filters one after the other, in every order."""
    first = {}
    for i, text, _ in rows:
        key = 10**9 if i is None else i
        first[text or ""] = min(key, first.get(text or "", key))
    fails = lambda name, i, text: filters[name](text) if filters[name] else (10**9 if i is None else i) > first[text]
    docs = [(part or "", i, {f for f in filters if fails(f, i, text or "")}) for i, text, part in rows]
    out, total = {}, {}
    for order in permutations(filters):
        for part in {p for p, _, _ in docs}:
            left = [d for d in docs if d[0] == part]
            all_ = left
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[2]]
                redundant = sum(f in d[2] for d in all_) - len(gone)
                left = [d for d in left if f not in d[2]]
                total[part, f] = total.get((part, f), 0) + len(gone)
                out[part, "".join(order), step] = (len(left), len(gone), redundant, sum(d[2] == {f} for d in all_), sum(d[1] in good for d in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_matches_running_every_order(spark):
    rng = random.Random(5)
    texts = ["", None, "abc", "abcd", "x", "axbxcx", "y" * 100_000, *(f"only {i}" for i in range(40))]
    rows = [(rng.choice([None, i, i]), rng.choice(texts), rng.choice(["web", "book", None, ""])) for i in range(200)]
    rows += rows[:5]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, mask int").repartition(4)
    labels = spark.createDataFrame([(i, i % 3) for i in range(200)] + [(3, 1), (None, 1)], "doc_id long, quality int")
    good = {i for i in range(200) if i % 3 == 1} | {3}
    filters = {"S": F.length("text") < 4, "X": F.col("text").contains("x"), "E": None}
    got = audit_filters(df, filters, labels, {"good": F.col("quality") == 1}).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got} == replay(rows, good, FILTERS)
    assert len(got) == 3 * 6 * len({r[2] or "" for r in rows})
    assert audit_filters(df.limit(0), filters, labels, {}).collect() == []


def test_filters_of_the_corpus(spark, tmp_path):
    words = " ".join(f"word{i}" for i in range(60))
    texts = {1: words, 2: words, 3: "few", 4: "same " * 60, 5: words.upper(), 6: words + " a|b", 7: words + "\x0b\x1f", 8: None}
    spark.createDataFrame([(i, t, "web") for i, t in texts.items()], "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(2, 1, 0), (3, 1, 1), (9, 1, 1)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    rows = {(r.filter_order, r.step): r for r in removal_audit(spark, str(tmp_path)).collect()}
    assert len(rows) == 600 and {r.part for r in rows.values()} == {"web"}
    assert [rows["ABCDE", i].removed for i in range(1, 6)] == [2, 1, 1, 1, 1]
    assert [rows["ABCDE", i].kept for i in range(1, 6)] == [6, 5, 4, 3, 2]
    assert (rows["ABCDE", 5].good_lost, rows["ABCDE", 1].toxic_lost, rows["EDCBA", 1].shapley) == (1, 1, 120)
