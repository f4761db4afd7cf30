"""Find benchmark questions and answers inside training documents.

Every window of ``window`` consecutive words of a benchmark item is a pattern of
one Aho-Corasick automaton, which reads each normalised document once and
reports all patterns in it. Normalising maps each byte to one byte, so every
found word has its place in the original text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import blobs, keyed_texts, slices, with_key
from pingreport.session import Handover

# Words are runs of digits, ASCII letters in lower case and all non-ASCII characters; every other byte becomes a space.
NORMAL = bytes(ord(chr(b).lower()) if b >= 128 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def item_windows(items: list[tuple[int, bytes]], window: int) -> dict[bytes, tuple[int, set[int]]]:
    """Each window's normalised words, with their number and the items that hold it. A shorter item is one window."""
    out: dict[bytes, tuple[int, set[int]]] = {}
    for item, text in items:
        words = text.translate(NORMAL).split()
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            out.setdefault(b" %s " % b" ".join(words[i : i + size]), (size, set()))[1].add(item)
    return out


def item_blocks(items: Iterable[tuple[int, bytes]], window: int, block_bytes: int, part_windows: int = 1024) -> Iterator[list[tuple[int, bytes]]]:
    """Blocks of items whose windows have about ``block_bytes`` together; one empty block if there are no items.

    Long items are cut into parts that overlap by less than a window, so each window lies in one part.
    """
    block, size = [], 0
    for item, text in items:
        words = text.translate(NORMAL).split()
        for at in range(0, max(1, len(words) - window + 1), part_windows):
            part = b" ".join(words[at : at + part_windows + window - 1])
            cost = min(window, len(words)) * len(part)
            if block and size + cost > block_bytes:
                yield block
                block, size = [], 0
            block.append((item, part))
            size += cost
    yield block


STATE = "text string, found array<int>, items array<long>"
RESULT = "n_words long, n_hit long, items array<long>, spans array<struct<start long, end long>>"


def _scan(items: list[tuple[int, bytes]], window: int, last: bool):
    """Look for ``items``; add to what earlier blocks of items found and, in the last, sum up."""
    pair = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    schema = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())), ("spans", pa.list_(pair))])

    def run(batches):
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for words, value in item_windows(items, window).items():
            automaton.add_word(words.decode("latin-1"), value)
        automaton.make_automaton()
        for batch in slices(batches):
            rows, all_found, all_items = [], [], []
            for text, found, seen in zip(blobs(batch.column(1)), *(batch.column(c).to_pylist() for c in (2, 3))):
                normal = text.translate(NORMAL)
                words = normal.split()
                line = " %s " % b" ".join(words).decode("latin-1")
                hits = [(end, size, where) for end, (size, where) in automaton.iter(line)] if len(automaton) else []
                if hits:
                    gaps = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
                    stops = np.searchsorted(gaps, [h[0] for h in hits])
                    found = found + [int(x) for stop, h in zip(stops, hits) for x in (stop - h[1], stop)]
                    seen = sorted({*seen, *(i for h in hits for i in h[2])})
                if last:
                    rows.append({"n_words": len(words), "items": seen, **_sum_up(normal, len(words), found)})
                all_found.append(found), all_items.append(seen)
            key = batch.schema.names[0]
            if last:
                yield pa.RecordBatch.from_arrays([batch.column(0), *pa.RecordBatch.from_pylist(rows, schema).columns], names=[key, *schema.names])
            else:
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(all_found, pa.list_(pa.int32())), pa.array(all_items, pa.list_(pa.int64()))], names=[key, "text", "found", "items"])

    return run


def _sum_up(normal: bytes, n_words: int, found: list[int]) -> dict:
    """How many words lie in the found ranges of words, and the byte spans of their unbroken stretches."""
    if not found:
        return {"n_hit": 0, "spans": []}
    marks = np.zeros(n_words + 1, np.int64)
    np.add.at(marks, found[::2], 1)
    np.add.at(marks, found[1::2], -1)
    hit = np.cumsum(marks)[:-1] > 0
    letter = np.frombuffer(normal, np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.r_[False, letter, False]))
    stretch = np.flatnonzero(np.diff(np.r_[False, hit, False]))
    return {"n_hit": int(hit.sum()), "spans": [{"start": int(edges[2 * a]), "end": int(edges[2 * b - 1])} for a, b in zip(stretch[::2], stretch[1::2])]}


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = 13, block_bytes: int = 8 << 20, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", keep_rows: bool = False) -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` words inside a benchmark window, ``items`` found and ``spans``.

    ``spans`` are byte offsets in the original UTF-8 text. Overlapping windows share
    little of an automaton, which takes some 50 times their bytes. So it holds windows of about ``block_bytes``; a larger benchmark
    is taken in blocks, and what one finds is written before the next starts. A null text has no words; an item
    without words or id is never found; repeated rows each give a row. Other columns are ignored,
    but with ``keep_rows`` each document's whole row, as ``doc``, takes the place of its id.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("binary").alias("text")).dropna()
    out = keyed_texts(docs, id_col, text_col, keep_rows).select("*", F.array().cast("array<int>").alias("found"), F.array().cast("array<long>").alias("items"))
    blocks = item_blocks(((r.item, bytes(r.text)) for r in items.toLocalIterator()), window, block_bytes)
    block, found = next(blocks), Handover(docs.sparkSession)
    for following in blocks:
        out = found.write("overlap", lambda: out.mapInArrow(_scan(block, window, False), with_key(out, STATE)))
        block = following
    return out.mapInArrow(_scan(block, window, True), with_key(out, RESULT))


def contaminated(share_of: int = 20):
    """Whether found words make up at least one in ``share_of`` of the document's words."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * share_of >= F.col("n_words"))
