import os

import sentencepiece

from pingreport.llm.token_counts import count_tokens


def test_counts_come_from_the_tokenizer_once(spark, tmp_path):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    texts = ["one two", "one two", "", None, "naïve 字 <s> </s>\n x", "word " * 20_000]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    cache = str(tmp_path / "cache")
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted(map(tuple, count_tokens(df, model, cache).collect())) == expected
    assert spark.read.parquet(cache).count() == 4
    more = df.union(spark.createDataFrame([(9, "new", 1)], df.schema))
    assert len(count_tokens(more, model, cache).collect()) == 7
    assert spark.read.parquet(cache).count() == 5
    assert count_tokens(df.limit(0), model, str(tmp_path / "none")).collect() == []
