"""Tokenise documents and pack them into training sequences of fixed length.

Packing is bounded-space online best-fit: each piece goes to the open sequence
that it fills best. Open sequences are kept by free space in one bitset, so the
best fit is the lowest set bit at or above the piece's length. Their number is
bounded, and when one too many is open, the fullest closes. Each task takes its
pieces longest first, which leaves the short ones to fill the gaps.
"""

from __future__ import annotations

import json
import math
import zlib
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import slices, stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PROBE = "It's a test: naïve 字 12,345\n\n\tdone  <|endoftext|> x"


def byte_level_encoder(definition: str):
    """An encoder with the ids of a byte-level BPE file of the ``tokenizers`` library, several times as fast.

    Such a file writes each byte as one printable character: itself where it is
    printable in Latin-1, else the next free character from 256 on.
    """
    import tiktoken

    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    spec = json.loads(definition)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def _pieces(definition: str, length: int, end_id: int, keep_ids: bool):
    def run(batches):
        encoder = byte_level_encoder(definition)
        names = ["id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids]
        for batch in slices(batches):
            out = {n: [] for n in names}
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = [*encoder.encode(text or "", allowed_special="all"), end_id]
                start, stop = 0, len(ids) % length or length
                for piece in range(math.ceil(len(ids) / length)):
                    part = pa.array(ids[start:stop], pa.uint32())
                    row = (key, piece, start, stop - start, zlib.crc32(part.buffers()[1].to_pybytes()[: 4 * len(part)]), ids[start:stop])
                    for n, v in zip(names, row):
                        out[n].append(v)
                    start, stop = stop, stop + length
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(out[n], t) for n, t in zip(names, types)], names=names)

    return run


def best_fit(lengths: Iterable[int], capacity: int, max_open: int) -> Iterator[tuple[int, int]]:
    """The bin and the offset in it for each length, in order."""
    spaces, bins, opened, made = 0, defaultdict(deque), 0, 0
    for length in lengths:
        fitting = spaces >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = bins[free].popleft()
            spaces ^= (not bins[free]) << free
            opened -= 1
        else:
            free, number = capacity, made
            made += 1
        yield number, capacity - free
        free -= length
        if free:
            bins[free].append(number)
            spaces |= 1 << free
            opened += 1
        if opened > max_open:
            fullest = (spaces & -spaces).bit_length() - 1
            bins[fullest].popleft()
            spaces ^= (not bins[fullest]) << fullest
            opened -= 1


def _pack(capacity: int, max_open: int):
    def run(batches):
        first = TaskContext.get().partitionId() << 40
        held = list(batches)
        if not held:
            return
        held = pa.Table.from_batches(held)
        placed = list(best_fit(held.column("length").to_pylist(), capacity, max_open))
        held = held.append_column("sequence_id", pa.array([first + p[0] for p in placed], pa.int64()))
        yield from held.append_column("offset", pa.array([p[1] for p in placed], pa.int64())).to_batches(max_chunksize=10_000)

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 2048, end_id: int = 0, max_open: int = 1 << 18, keep_ids: bool = False, id_col: str = "doc_id", text_col: str = "text", pieces_per_task: int = 500_000) -> DataFrame:
    """Tokens of every document, with ``end_id`` after them, as pieces placed in sequences of at most ``length``.

    A document of more tokens is cut into pieces of ``length``, of which the
    first may be shorter. Returns per piece the id, ``piece``, ``start`` (the
    document's tokens before it), ``length``, ``ids_crc32`` (of its ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` there, and the
    ``ids`` themselves if ``keep_ids`` is set. A null text counts as empty: one
    piece that holds only ``end_id``. Repeated rows are packed each. Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    from tokenizers import Tokenizer

    if Tokenizer.from_str(definition).encode(PROBE, add_special_tokens=False).ids != byte_level_encoder(definition).encode(PROBE, allowed_special="all"):
        raise ValueError(f"{tokenizer_file} is not a byte-level BPE with the usual split pattern")
    columns = "id long, piece int, start long, length long, ids_crc32 long"
    made = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_pieces(definition, length, end_id, keep_ids), columns + ", ids array<int>" * keep_ids)
    pieces = stored(made.withColumn("row", F.monotonically_increasing_id()), "pieces")
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))
    dealt = pieces.drop("ids").repartition(tasks, F.xxhash64("row")).sortWithinPartitions(F.desc("length"), "row")
    placed = dealt.mapInArrow(_pack(length, max_open), f"{columns}, row long, sequence_id long, offset long")
    if keep_ids:
        placed = placed.join(pieces.select("row", "ids"), "row")
    return placed.drop("row").withColumnRenamed("id", id_col)
