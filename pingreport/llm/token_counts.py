"""Count tokens through a cache of counts, so that no text is tokenised twice.

The cache is a Parquet table of counts by the digest of the tokenizer's file and
the digest of the text. A run looks up every text there, tokenises each missing
text once however many documents hold it, and appends the new counts.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.session import path_exists

CACHE = "tokenizer string, digest string, n_tokens long"


def _count(model: bytes):
    def run(batches):
        import sentencepiece

        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts, counts = batch.column(1).to_pylist(), []
            for i in range(0, len(texts), 64):
                counts += map(len, tokenizer.encode(texts[i : i + 64], num_threads=1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, model_file: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_bytes`` of its UTF-8 text and ``n_tokens``.

    ``model_file`` is a sentencepiece model on the driver and ``cache`` a folder
    that all executors reach; it is made if missing and only ever appended to.
    A null text counts as empty: no bytes, no tokens. Repeated rows each give a row. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as f:
        model = f.read()
    version = hashlib.sha256(model).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.col(id_col), text.alias("text"), F.sha2(text.cast("binary"), 256).alias("digest"))

    def stored() -> DataFrame:
        table = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
        return table.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may have added the same text

    missing = keyed.groupBy("digest").agg(F.first("text").alias("text"))
    if path_exists(spark, cache):
        missing = missing.join(stored(), "digest", "left_anti")
    counted = missing.mapInArrow(_count(model), "digest string, n_tokens long")
    counted.select(F.lit(version).alias("tokenizer"), "digest", "n_tokens").write.mode("append").parquet(cache)
    sized = keyed.select(id_col, "digest", F.octet_length("text").cast("long").alias("n_bytes"))
    return sized.join(stored(), "digest").select(id_col, "n_bytes", "n_tokens")
