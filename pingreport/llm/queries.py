"""The text and vector operators applied to stored tables.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``embeddings`` as Parquet, reads whole tables and
returns digests of the operator's result. Tokenizer files come from the folder
named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pingreport.llm.decontaminate import benchmark_overlap, contaminated
from pingreport.llm.exact_dedup import find_copies
from pingreport.llm.filter_audit import audit_filters
from pingreport.llm.jaccard_join import link_similar
from pingreport.llm.licenses import find_licenses
from pingreport.llm.line_dedup import drop_repeated_lines
from pingreport.llm.neighbours import nearest_neighbours
from pingreport.llm.packing import pack_documents
from pingreport.llm.quality import score_quality
from pingreport.llm.secrets import RANDOM, find_secrets
from pingreport.llm.suffix_dedup import drop_repeated_passages
from pingreport.llm.token_counts import count_tokens
from pingreport.session import work_dir

CONTEXT_TOKENS = 4096
LEAST_QUALITY = 0.3
HELD_OUT = "crc32(cast(cast(doc_id as string) as binary)) % 5 = 0"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once passages of 50 bytes held by earlier documents are cut."""
    out = drop_repeated_passages(table(spark, data_dir, "documents"))
    return out.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once runs of lines held by earlier documents are deleted, and which lines went."""
    out = drop_repeated_lines(table(spark, data_dir, "documents"))
    return out.select(
        "doc.doc_id",
        "n_lines",
        F.aggregate("removed", F.lit(0), lambda n, run: n + run.end - run.start).alias("n_removed"),
        F.array_join(F.transform("removed", lambda run: F.concat_ws(":", run.start, run.end)), ",").alias("runs"),
        F.col("kept").alias("text"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: how many of each known shape, and where all of them stand."""
    found = find_secrets(table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    known = F.filter("spans", lambda s: s.kind != RANDOM)
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(written(known).cast("binary"), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 4096. Starts from an empty cache."""
    counts = count_tokens(table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), work_dir(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items each document repeats, and whether they make up a twentieth of it."""
    found = benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 2048 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").where(f"not ({HELD_OUT})")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document, learned from four fifths of the labels; the other documents are held out."""
    scores = score_quality(table(spark, data_dir, "documents"), training_labels(spark, data_dir))
    return scores.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to: three quarters of two texts' five-word shingles agree."""
    return link_similar(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in each document: how many, of which licenses, and where."""
    found = find_licenses(table(spark, data_dir, "documents"))
    written = F.transform("notices", lambda n: F.concat_ws(":", n.license, n.start, n.end))
    return found.select(
        "doc_id",
        F.size("notices").cast("long").alias("n_notices"),
        F.array_join(F.array_sort(F.array_distinct("notices.license")), ",").alias("licenses"),
        F.array_join(written, ",").alias("spans"),
    )


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of each fiftieth vector."""
    return nearest_neighbours(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def removal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five filters remove from each source, in every order, and what good and toxic documents go.

    A: under 50 words; B: under 65% different words; C: over 5% capitals; D: symbols of code and markup; E: a later copy.
    """
    words = F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "")
    capitals = F.length("text") - F.length(F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    filters = {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length("text"),
        "D": F.col("text").rlike("[#$%&*|]"),
        "E": None,
    }
    marked = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return audit_filters(table(spark, data_dir, "documents"), filters, table(spark, data_dir, "labels"), marked)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text byte for byte, and which row of each group stays."""
    found = find_copies(table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
