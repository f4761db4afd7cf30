"""Score documents by the labels of their nearest neighbours in a latent semantic space.

A text is described by its byte trigrams and by how often its words repeat. A
singular value decomposition of a bounded labelled sample turns that into a short
vector. The sample's vectors are broadcast, every document is compared with all
of them in blocks, and the labels of the nearest vote with their similarity.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import blobs, keyed_texts, slices, with_key

GRAMS = 2048
REPEATS = 64
BLOCK = 512


def features(texts: list[bytes]) -> np.ndarray:
    """Square roots of the shares of hashed trigrams, and of the words that occur about 1, 2, 4... times."""
    out = np.zeros((len(texts), GRAMS + REPEATS), np.float32)
    for row, text in zip(out, texts):
        b = np.frombuffer(b"  %s " % text, np.uint8).astype(np.uint32)
        h = b[:-2] * np.uint32(0x9E3779B1) ^ b[1:-1] * np.uint32(0x85EBCA77) ^ b[2:] * np.uint32(0xC2B2AE3D)
        row[:GRAMS] = np.sqrt(np.bincount(h * np.uint32(0x27D4EB2F) >> np.uint32(21), minlength=GRAMS) / len(h))
        times = np.fromiter(Counter(text.lower().split()).values(), float)
        if len(times):
            level = np.minimum(REPEATS - 1, 8 * np.log2(times)).astype(int)
            row[GRAMS:] = 0.7 * np.sqrt(np.bincount(level, times, REPEATS) / times.sum())
    return out / np.maximum(1e-9, np.linalg.norm(out, axis=1, keepdims=True))


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-9, np.linalg.norm(x, axis=1, keepdims=True))


def _features(batches):
    for batch in slices(batches, BLOCK):
        rows = [r.tobytes() for r in features(blobs(batch.column(2)))]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], names=["id", "label", "features"])


def _fit(sample_rows, dimensions):
    """One task turns the sample's features into the mean, the basis, and the sample's vectors and labels."""

    def run(batches):
        # Filled row by row, so that the sample is held once.
        x, labels = np.empty((sample_rows, GRAMS + REPEATS), np.float32), []
        for batch in slices(batches, BLOCK):
            for label, row in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                x[len(labels)] = np.frombuffer(row, np.float32)
                labels.append(label)
        if not labels:
            return
        x = x[: len(labels)]
        mean = x.mean(0)
        x -= mean
        basis = np.linalg.eigh(x.T @ x)[1][:, -dimensions:]
        parts = mean, basis, _unit(x @ basis), np.array(labels, np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([p.astype(np.float32).tobytes()], pa.binary()) for p in parts], names=["mean", "basis", "sample", "labels"])

    return run


def _vote(mean, basis, sample, labels, neighbours, sharpness):
    def run(batches):
        for batch in slices(batches, BLOCK):
            near = _unit((features(blobs(batch.column(1))) - mean) @ basis) @ sample.T
            at = np.argpartition(-near, neighbours - 1, axis=1)[:, :neighbours]
            weight = np.maximum(0, np.take_along_axis(near, at, 1)).astype(float) ** sharpness + 1e-9
            score = np.clip((weight * labels[at]).sum(1) / weight.sum(1), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score, pa.float64())], names=[batch.schema.names[0], "score"])

    return run


def score_quality(docs: DataFrame, labelled: DataFrame, sample_rows: int = 8192, dimensions: int = 64, neighbours: int = 15, sharpness: float = 8, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", keep_rows: bool = False) -> DataFrame:
    """One row per document: the id and ``score``, from 0 to 1, higher where label 1 is likelier.

    ``labelled`` holds ids and labels of 0 or 1; others are ignored, and of
    repeated ids the lowest label counts. The model is fitted on at most
    ``sample_rows`` of them, picked by a hash of the id, and only their text and
    label are learned from. Empty and null texts are scored like any other. Without labelled
    documents every score is 0.5. Repeated rows each give a row. Other columns are ignored,
    but with ``keep_rows`` each document's whole row, as ``doc``, takes the place of its id.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    known = labelled.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("int").alias("label")).where("id is not null and label in (0, 1)")
    chosen = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(sample_rows)
    picked = texts.join(F.broadcast(chosen), "id").select("id", "label", "text").mapInArrow(_features, "id long, label int, features binary").orderBy("id", "features").limit(sample_rows)
    # The sample is bounded, so one task holds it; only the model comes to the driver.
    model = picked.coalesce(1).mapInArrow(_fit(sample_rows, dimensions), "mean binary, basis binary, sample binary, labels binary").first()
    scored = keyed_texts(docs, id_col, text_col, keep_rows)
    if model is None:
        return scored.select(scored.columns[0], F.lit(0.5).alias("score"))
    mean, basis, sample, labels = (np.frombuffer(part, np.float32) for part in model)
    vote = _vote(mean, basis.reshape(len(mean), -1), sample.reshape(len(labels), -1), labels.astype(float), min(neighbours, len(labels)), sharpness)
    return scored.mapInArrow(vote, with_key(scored, "score double"))
