"""Prepare a training corpus: from raw documents to packed token sequences.

Each stage takes a session, the documents that the stage before it kept and the folder of
the stored tables. Its result is written as Parquet in the shared folder and read
again, so a lost executor never costs more than one stage. Rows are judged one by one,
not by ``doc_id``, which may be null or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.llm.common import stored
from pingreport.llm.decontaminate import benchmark_overlap, contaminated
from pingreport.llm.jaccard_join import link_similar
from pingreport.llm.line_dedup import drop_repeated_lines
from pingreport.llm.packing import pack_documents
from pingreport.llm.quality import score_quality
from pingreport.llm.queries import LEAST_QUALITY, table, tokenizer_file, training_labels
from pingreport.session import Handover


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Without labels all stay."""
    return score_quality(docs, training_labels(spark, sf_dir), keep_rows=True).where(F.col("score") >= LEAST_QUALITY).select("doc.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete later copies of repeated runs of lines, and documents of which no word is left."""
    cut = drop_repeated_lines(docs).where((F.size("removed") == 0) | F.col("kept").rlike(r"\S"))
    new = {"text": F.col("kept"), "n_chars": F.when(F.size("removed") == 0, F.col("doc").getField("n_chars")).otherwise(F.length("kept"))}
    return cut.select(*(new.get(c, F.col("doc").getField(c)).cast(docs.schema[c].dataType).alias(c) for c in docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    numbered = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    copies = Handover(spark).write("copies", lambda: link_similar(numbered.select("row", "doc.text"), id_col="row").where("component_id <> row").select("row"))
    return numbered.join(copies, "row", "left_anti").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return benchmark_overlap(docs, table(spark, sf_dir, "benchmark"), keep_rows=True).where(~contaminated()).select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences, with the ids themselves."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), keep_ids=True)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", cut_repeated_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the stored documents to packed sequences."""
    docs, kept = table(spark, sf_dir, "documents"), Handover(spark)
    for name, stage in STAGES:
        docs = kept.write(name, lambda: stage(spark, docs, sf_dir))
    return docs
