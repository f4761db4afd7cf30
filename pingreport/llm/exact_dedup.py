"""Find texts that are equal byte for byte, and keep one row of each.

A counting quotient filter holds 64-bit fingerprints with their counts: the leading
bits of a fingerprint, its quotient, are told by where it stands, so only the remainder is stored. Each task fills
filters of its own. As remainders stand in order and nothing is lost, filters merge like sorted lists.
Texts whose fingerprint counts once are unique. The bytes of all others are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import stored
from pingreport.llm.repeats import bitmap, marks, possible, with_group

FILTER_ITEMS = 1 << 20
FILTER_SCHEMA = "region long, quotient_bits int, occupied binary, run_ends binary, remainders binary, counts binary, large_counts binary"


def encode(fingerprints: np.ndarray, counts: np.ndarray, bits: int) -> tuple[int, bytes, bytes, bytes, bytes, bytes]:
    """A filter of ascending different fingerprints of ``bits`` bits; counts of 255 and more stand apart."""
    q = min(bits - 1, max(1, len(fingerprints).bit_length()))
    quotients = fingerprints >> np.uint64(bits - q)
    occupied, ends = np.zeros(1 << q, bool), np.ones(len(fingerprints), bool)
    occupied[quotients] = True
    ends[:-1] = quotients[1:] != quotients[:-1]
    remainders = (fingerprints & np.uint64((1 << (bits - q)) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : (bits - q + 7) // 8]
    return q, np.packbits(occupied).tobytes(), np.packbits(ends).tobytes(), remainders.tobytes(), np.minimum(counts, 255).astype(np.uint8).tobytes(), counts[counts >= 255].astype("<i8").tobytes()


def decode(bits: int, q: int, occupied: bytes, ends: bytes, remainders: bytes, counts: bytes, large: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The ascending fingerprints of a filter, and their counts."""
    n = np.frombuffer(counts, np.uint8).astype(np.int64)
    n[n == 255] = np.frombuffer(large, "<i8")
    last = np.unpackbits(np.frombuffer(ends, np.uint8), count=len(n)).astype(np.int64)
    quotients = np.flatnonzero(np.unpackbits(np.frombuffer(occupied, np.uint8), count=1 << q))[np.cumsum(last) - last]
    low = np.zeros((len(n), 8), np.uint8)
    low[:, : (bits - q + 7) // 8] = np.frombuffer(remainders, np.uint8).reshape(len(n), -1)
    return quotients.astype(np.uint64) << np.uint64(bits - q) | low.view("<u8").ravel(), n


def merge(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Ascending lists of fingerprints as one, with the counts of equal ones added up."""
    fingerprints, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(fingerprints, kind="stable")
    fingerprints = fingerprints[order]
    starts = np.flatnonzero(np.r_[True, fingerprints[1:] != fingerprints[:-1]])
    return fingerprints[starts], np.add.reduceat(counts[order], starts)


def _filters(region_bits: int):
    """Filters of the fingerprints in a partition, a million at a time, parted by their first ``region_bits`` bits."""

    def build(values: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found, counts = np.unique(np.concatenate(values).view(np.uint64), return_counts=True)
        regions = found >> np.uint64(64 - region_bits) if region_bits else np.zeros(len(found), np.uint64)
        edges = np.r_[0, np.flatnonzero(regions[1:] != regions[:-1]) + 1, len(found)]
        within = found & np.uint64((1 << (64 - region_bits)) - 1)
        rows = [(int(regions[a]), *encode(within[a:b], counts[a:b], 64 - region_bits)) for a, b in zip(edges, edges[1:])]
        types = [pa.int64(), pa.int32(), *[pa.binary()] * 5]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[c.split()[0] for c in FILTER_SCHEMA.split(", ")])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch.column(0).to_numpy())
            n += batch.num_rows
            if n >= FILTER_ITEMS:
                yield from build(held)
                held, n = [], 0
        if n:
            yield from build(held)

    return run


def _repeated(region_bits: int):
    """Merge the filters of a region; gives the fingerprints that count more than once."""

    def run(filters: pa.Table) -> pa.Table:
        rows = zip(*(filters.column(i).to_pylist() for i in range(1, 7)))
        found, counts = merge(decode(64 - region_bits, *row) for row in rows)
        region = np.uint64(filters.column(0)[0].as_py())
        whole = found[counts > 1] | (region << np.uint64(64 - region_bits) if region_bits else np.uint64(0))
        return pa.table({"fingerprint": whole.view(np.int64)})

    return run


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """The values of a column of longs that occur more than once, from merged counting quotient filters."""
    regions = max(1, fingerprints.count() / FILTER_ITEMS)
    bits = ceil(log2(regions))
    return fingerprints.mapInArrow(_filters(bits), FILTER_SCHEMA).groupBy("region").applyInArrow(_repeated(bits), "fingerprint long")


def find_copies(docs: DataFrame, normalise: Callable[[Column], Column] = lambda text: text, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256 of the normalised text).

    Documents with equal normalised text form a group, of which the row with the largest id stays; ``keep_id`` is its id.
    A null text is an empty one, and empty texts equal each other. A null id is smaller than any other. Of repeated
    rows with the largest id just one is kept. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(normalise(F.col(text_col)), F.lit("")).alias("text"))
    digest, fingerprint = F.unhex(F.sha2("text", 256)), F.xxhash64("text")
    keys = stored(texts.select("id", F.monotonically_increasing_id().alias("row"), fingerprint.alias("fingerprint"), digest.alias("digest")), "keys")
    bits = stored(bitmap(marks(repeated_fingerprints(keys.select("fingerprint")), "fingerprint")), "repeats")
    # Grouping by the text compares its bytes. Each task combines its copies first, so a common text isn't sent row by row.
    equal = possible(texts.select("text"), fingerprint, bits).groupBy("text").count().where("count > 1").select(digest.alias("digest"))
    best = keys.groupBy("digest").agg(F.max(F.struct("id", "row")).alias("best"), F.count("*").alias("n")).where("n > 1")
    groups = stored(best.join(equal, "digest", "left_semi"), "groups")
    return with_group(keys, groups, "digest", "n").select(
        F.col("id").alias(id_col),
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        "digest",
    )
