import random

from pingreport.llm.quality import score_quality


def test_votes_on_held_out_documents(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice(["tion", "er", "the", "an", "in", "re"]) for _ in range(rng.randint(1, 3)))
    good = lambda: " ".join(word() for _ in range(rng.randint(20, 200))) + "."
    # Junk made up for the test.
    bad = lambda: rng.choice([lambda: " | ".join(word() for _ in range(60)), lambda: (word() + " ") * 80, lambda: "!! ".join(word().upper() for _ in range(60))])()
    rows = [(i, good() if i % 3 else bad(), i % 3 > 0) for i in range(600)]
    extra = [(1000, None, True), (1001, "", True), (1001, "", True)]
    docs = spark.createDataFrame([(i, t, 5.0) for i, t, _ in rows + extra], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, int(y)) for i, _, y in rows if i % 5] + [(None, 1), (7, None), (8, 3), (9999, 1)], "doc_id long, quality int")
    got = [(r.doc_id, r.score) for r in score_quality(docs, labels).collect()]
    assert len(got) == 603 and all(0 <= s <= 1 for _, s in got)
    score = dict(got)
    right = [(score[i] >= 0.3) == y for i, _, y in rows if i % 5 == 0]
    assert sum(right) / len(right) >= 0.95
    assert {r.score for r in score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert score_quality(docs.limit(0), labels).collect() == []
