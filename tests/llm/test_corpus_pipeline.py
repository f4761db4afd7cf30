import os

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def tables(spark, tmp_path):
    """Made-up documents of plain words, broken ones, copies and a benchmark passage."""
    plain = lambda i, n=60: "\n".join(" ".join(f"word{(i * 37 + j * j) % 211}x{i}" for j in range(a, a + 20)) for a in range(0, n, 20))
    question = " ".join(f"question{i}" for i in range(20))
    docs = [(i, plain(i), "en", "web", 1) for i in range(1, 41)]
    docs += [(i, "spam " * 80, "en", "web", 1) for i in range(41, 61)]
    docs += [(70, plain(3), None, None, None), (71, plain(200).replace("\n", " "), "en", "web", 1), (72, plain(200).replace("\n", " ") + " end", "en", "web", 1)]
    docs += [(80, question + " " + plain(90), "en", "web", 1), (None, plain(91), "en", "web", 1), (None, plain(92), "en", "web", 1)]
    spark.createDataFrame(docs, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i <= 40), 0) for i in range(1, 61)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, question), (None, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tables):
    docs, left = spark.read.parquet(f"{tables}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.schema.simpleString() == spark.read.parquet(f"{tables}/documents.parquet").schema.simpleString()
        left.append(sorted((r.doc_id for r in docs.collect()), key=lambda i: i or 999))
    good = [*range(1, 41), 70, 71, 72, 80, None, None]
    assert left[0] == good
    assert left[1] == [i for i in good if i != 70]
    assert len(left[2]) == len(left[1]) - 1 and len({71, 72} & set(left[2])) == 1
    assert left[3] == [i for i in left[2] if i != 80]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_packs_what_is_kept(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert {r.doc_id for r in pieces} >= {*range(1, 41), None}
    assert not {r.doc_id for r in pieces} & {*range(41, 61), 70, 80}
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0) and len(r.ids) == r.length
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_empty_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, tables).collect() == []
