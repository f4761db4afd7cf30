"""Remove passages that an earlier document already holds, to the byte.

Two documents share a passage when both hold the same ``length`` bytes, a
window. Ordering every suffix of a corpus costs many times its size, so suffixes are ordered
by most-significant-digit passes that stop at ``length`` bytes, and each pass
carries on only what can still be equal:

1. The leading digit of a window is the smallest hash among its ``GRAM``-byte
   strings. It depends on the window's bytes alone, so equal windows agree on
   it, and neighbouring windows mostly share it: a run of some 18 windows makes
   one record. A run whose whole text stands in an earlier document is settled.
2. Where different runs have the same leading digit, one run of each text sends
   its bytes, and their suffixes are ordered 8 bytes at a time. Groups still
   equal after ``length`` bytes are exactly the repeated windows.

The texts are shuffled once by document and read from there by both passes.

A phrase that very many documents hold in different surroundings gives as many different runs one leading
digit. Such digits are found first. Their runs are told apart by their text, and their windows are dealt by a
further digit, a checksum of all their bytes, on which equal windows agree as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import blobs, byte_buckets, order_key

GRAM = 24
SEGMENT = 1 << 17
COMBINE_BYTES = 48 << 20
BASE = 0x5851F42D4C957F2D
# A digit is hot from so many runs on; at most so many digits are told to all tasks.
HOT_RUNS = 10_000
HOT_DIGITS = 1 << 16


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, base, np.uint64)
    p[0] = 1
    return np.cumprod(p)


_TABLES: dict[str, np.ndarray] = {}


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse modulo 2**64."""
    if not _TABLES:
        n = 2 * SEGMENT + 4096
        _TABLES.update(up=_powers(BASE, n), down=_powers(pow(BASE, -1, 2**64), n))
    return _TABLES["up"], _TABLES["down"]


def _mix(x: np.ndarray) -> np.ndarray:
    x = x * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def window_runs(buf: bytes, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one leading digit in texts that ``buf`` holds end to end.

    Returns the digit, a hash of the run's text, and the first and last-plus-one
    window start, all as arrays. No window crosses the end of a text.
    """
    up, down = _tables()
    words = np.ndarray((len(buf) - 7,), "<u8", buf, 0, (1,))
    x = _mix(words)
    x *= up[: len(x)]
    sums = np.zeros(len(x) + 1, np.uint64)
    np.cumsum(x, out=sums[1:])
    gram = sums[GRAM - 7 :] - sums[: 7 - GRAM]
    gram *= down[: len(gram)]
    low, span, width = _mix(gram), 1, length - GRAM + 1
    while span * 2 <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[: span - width], low[width - span :])
    inside = np.ones(len(low), bool)
    for end in ends[:-1]:
        inside[max(0, end - length + 1) : end] = False
    new = (low[1:] != low[:-1]) | (inside[1:] != inside[:-1])
    new[ends[:-1][ends[:-1] < len(low)] - 1] = True
    cut = np.flatnonzero(new) + 1
    first, last = np.concatenate(([0], cut)), np.concatenate((cut, [len(low)]))
    keep = inside[first]
    first, last = first[keep], last[keep]
    text = (sums[last + (length - 8)] - sums[first]) * down[first]
    return low[first], _mix(text ^ (last - first).astype(np.uint64)), first, last


def _segments(texts: list[bytes], length: int) -> Iterator[tuple[list[int], list[int], bytes, np.ndarray]]:
    """Blocks of about ``SEGMENT`` bytes: text numbers, offsets in them, the bytes and where each part ends.

    A long text is cut into parts that overlap by less than a window, so each
    window lies in one part.
    """
    which, base, parts, size = [], [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text) - length + 1), SEGMENT):
            part = text[at : at + SEGMENT + length - 1]
            if len(part) < length:
                continue
            if size and size + len(part) > SEGMENT:
                yield which, base, b"".join(parts), np.cumsum([len(p) for p in parts])
                which, base, parts, size = [], [], [], 0
            which.append(i), base.append(at), parts.append(part)
            size += len(part)
    if parts:
        yield which, base, b"".join(parts), np.cumsum([len(p) for p in parts])


def _runs(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each block of texts: text number, digit, text hash, first and last-plus-one window start in the text."""
    for which, base, buf, ends in _segments(texts, length):
        digit, text, first, last = window_runs(buf, ends, length)
        part = np.searchsorted(ends, first, "right")
        shift = np.array(base)[part] - np.concatenate(([0], ends[:-1]))[part]
        yield np.array(which)[part], digit, text, first + shift, last + shift


def _short(x: np.ndarray) -> np.ndarray:
    """48 of the 64 bits, to send."""
    return np.ascontiguousarray((x >> np.uint64(16)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6])


def _long(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return out.view("<u8").ravel()


def _split(number: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each value of ``number`` with the places that hold it, in order."""
    number = number.astype(np.uint16 if len(number) and number.max() < 1 << 16 else np.int64)
    order = np.argsort(number, kind="stable")
    cuts = np.flatnonzero(np.diff(number[order])) + 1
    for at in np.split(order, cuts) if len(order) else []:
        yield int(number[at[0]]), at


def _frequent(length: int):
    """The digits that make up more than one in ``HOT_DIGITS`` runs of a task, with their counts."""

    def run(batches):
        held, size = [], 0

        def flush():
            digits = np.concatenate(held)
            found, n = np.unique(digits, return_counts=True)
            often = n * HOT_DIGITS > len(digits)
            return pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(n[often])], names=["digit", "n"])

        for batch in batches:
            texts = blobs(batch.column(1))
            held += [digit for _, digit, *_ in _runs(texts, length)]
            size += sum(map(len, texts))
            if size >= COMBINE_BYTES:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    return run


def hot_digits(texts: DataFrame, length: int, hot_runs: int) -> np.ndarray:
    """Leading digits of ``hot_runs`` runs or more, in order; of more than ``HOT_DIGITS`` the most frequent."""
    counts = texts.mapInArrow(_frequent(length), "digit long, n long").groupBy("digit").agg(F.sum("n").alias("n"))
    rows = counts.where(F.col("n") >= hot_runs).orderBy(F.desc("n"), "digit").limit(HOT_DIGITS).collect()
    return np.sort(np.array([r["digit"] for r in rows], np.int64).view(np.uint64))


def _among(digit: np.ndarray, hot: np.ndarray) -> np.ndarray:
    """Which digits are hot."""
    return hot[np.minimum(np.searchsorted(hot, digit), len(hot) - 1)] == digit if len(hot) else np.zeros(len(digit), bool)


REQUEST = "bucket int, docs binary, digits binary, texts binary, kind int"
ASKED, SETTLED, HOT = range(3)


def _request(buckets: int, length: int, hot: np.ndarray):
    """Runs of each task's documents by bucket of their digit.

    Of equal runs within a task only the earliest document's goes to its
    digit's bucket. The others are settled already and go to any bucket, so a
    passage that very many documents share does not gather in one. Runs of a hot digit go by their text.
    """

    def rows(docs, digit, text):
        both = _mix(digit) ^ text
        order = np.argsort(both)
        both = both[order]
        starts = np.flatnonzero(np.r_[True, both[1:] != both[:-1]])
        lead = np.empty_like(docs)
        lead[order] = np.repeat(np.minimum.reduceat(docs[order], starts), np.diff(np.r_[starts, len(docs)]))
        often = _among(digit, hot)
        for kind, keep in ((ASKED, (docs == lead) & ~often), (SETTLED, docs != lead), (HOT, (docs == lead) & often)):
            d, g, t = docs[keep], digit[keep], text[keep]
            for b, at in _split((g if kind == ASKED else t) % np.uint64(buckets)):
                yield {"bucket": b, "docs": d[at].tobytes(), "digits": _short(g[at]).tobytes() if kind == ASKED else b"", "texts": _short(t[at]).tobytes(), "kind": kind}

    def run(batches):
        schema = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("digits", pa.binary()), ("texts", pa.binary()), ("kind", pa.int32())])
        held, size = [], 0

        def flush():
            for row in rows(*(np.concatenate(x) for x in zip(*held))):
                yield pa.RecordBatch.from_pylist([row], schema)

        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), blobs(batch.column(1))
            held += [(ids[i], digit, text) for i, digit, text, _, _ in _runs(texts, length)]
            size += sum(map(len, texts))
            if size >= COMBINE_BYTES:
                yield from flush()
                held, size = [], 0
        if held:
            yield from flush()

    return run


ANSWER = "part int, kind int, docs binary, found binary"
COVERED, OPEN, WINDOWS = range(3)


def _answers(parts: int, *found: tuple[int, np.ndarray, np.ndarray]) -> pa.Table:
    """What was found, as one row for each part of the documents: a kind, documents and a value for each."""
    out = []
    for kind, docs, values in found:
        for part, at in _split(_mix(docs.astype(np.uint64)) % np.uint64(parts)):
            out.append({"part": part, "kind": kind, "docs": docs[at].tobytes(), "found": values[at].tobytes()})
    return pa.Table.from_pylist(out, pa.schema([("part", pa.int32()), ("kind", pa.int32()), ("docs", pa.binary()), ("found", pa.binary())]))


def _gather(kinds: tuple[int, ...]):
    """One row per document of a part, with all that was found for it, by kind."""

    def run(table: pa.Table) -> pa.Table:
        rows, by_doc = table.to_pylist(), {}
        for place, kind in enumerate(kinds):
            own = [r for r in rows if r["kind"] == kind]
            docs = np.frombuffer(b"".join(r["docs"] for r in own), "<i8")
            found = np.frombuffer(b"".join(r["found"] for r in own), "<u8")
            order = np.argsort(docs, kind="stable")
            cuts = np.flatnonzero(np.diff(docs[order])) + 1
            for at in np.split(order, cuts) if len(order) else []:
                by_doc.setdefault(int(docs[at[0]]), [None] * len(kinds))[place] = found[at].tobytes()
        columns = [pa.array(by_doc, pa.int64()), *(pa.array([v[n] for v in by_doc.values()], pa.binary()) for n in range(len(kinds)))]
        return pa.Table.from_arrays(columns, names=["key", *(f"found{k}" for k in kinds)])

    return run


def _match(parts: int):
    """Settle the runs of one bucket: covered by an earlier document, or open where texts with one digit differ."""

    def run(table: pa.Table) -> pa.Table:
        rows = table.select(["docs", "digits", "texts", "kind"]).to_pylist()
        todo, done, often = ([r for r in rows if r["kind"] == kind] for kind in (ASKED, SETTLED, HOT))
        docs = np.frombuffer(b"".join(r["docs"] for r in todo), "<i8")
        digit, text = (_long(b"".join(r[c] for r in todo)) for c in ("digits", "texts"))
        order = np.argsort(digit)
        same = np.diff(digit[order]) == 0
        order = order[np.r_[False, same] | np.r_[same, False]] if len(order) else order
        order = order[np.lexsort((docs[order], text[order], digit[order]))]
        docs, digit, text = docs[order], digit[order], text[order]
        covered = opened = np.zeros(0, bool)
        if len(docs):
            new_digit = np.r_[True, digit[1:] != digit[:-1]]
            new_text = new_digit | np.r_[True, text[1:] != text[:-1]]
            group, starts = np.cumsum(new_digit) - 1, np.flatnonzero(new_digit)
            covered = docs > docs[np.flatnonzero(new_text)][np.cumsum(new_text) - 1]
            shared = np.minimum.reduceat(docs, starts) != np.maximum.reduceat(docs, starts)
            opened = ((np.add.reduceat(new_text, starts, dtype=int) > 1) & shared)[group] & ~covered
        settled, hot = ((np.frombuffer(b"".join(r["docs"] for r in part), "<i8"), _long(b"".join(r["texts"] for r in part))) for part in (done, often))
        order = np.lexsort(hot)
        hot_docs, hot_text = hot[0][order], hot[1][order]
        first = np.r_[True, hot_text[1:] != hot_text[:-1]][: len(hot_text)]
        later = hot_docs > hot_docs[first][np.cumsum(first) - 1]
        return _answers(
            parts,
            (COVERED, docs[covered], text[covered]),
            (COVERED, *settled),
            (COVERED, hot_docs[later], hot_text[later]),
            (OPEN, docs[opened], text[opened]),
            (OPEN, hot_docs[~later], hot_text[~later]),
        )

    return run


def _tagged(lists: list[bytes | None]) -> np.ndarray:
    """The 48-bit hashes listed for each text of a batch, with the text's number above them, sorted."""
    parts = [np.frombuffer(x or b"", "<u8") | np.uint64(i << 48) for i, x in enumerate(lists)]
    return np.unique(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _listed(i: np.ndarray, text: np.ndarray, tagged: np.ndarray) -> np.ndarray:
    """Places of the runs whose text is listed for their document."""
    tag = text >> np.uint64(16) | i.astype(np.uint64) << np.uint64(48)
    at = np.searchsorted(tagged, tag)
    return np.flatnonzero(tagged[np.minimum(at, len(tagged) - 1)] == tag) if len(tagged) else at[:0]


SUFFIXES = "bucket int, docs binary, starts binary, sizes binary, text binary, settled boolean"


def _suffixes(buckets: int, length: int, hot: np.ndarray):
    """The bytes of open runs, by bucket of their digit; for hot digits those of each window, by a checksum.

    Of equal windows in a batch only the earliest document's is sent. The others are settled.
    """

    def run(batches):
        schema = pa.schema([("bucket", pa.int32()), *((c, pa.binary()) for c in ("docs", "starts", "sizes", "text")), ("settled", pa.bool_())])
        for batch in batches:
            ids, texts = batch.column(0).to_numpy(), blobs(batch.column(1))
            wanted = _tagged(batch.column(2).to_pylist())
            sent: dict[tuple[int, bool], list] = {}
            windows: dict[bytes, list] = {}
            for i, digit, text, first, last in _runs(texts, length):
                at = _listed(i, text, wanted)
                often = _among(digit[at], hot).tolist()
                for b, n, start, stop, apart in zip((digit[at] % np.uint64(buckets)).tolist(), i[at].tolist(), first[at].tolist(), last[at].tolist(), often):
                    if apart:
                        for w in range(start, stop):
                            windows.setdefault(texts[n][w : w + length], []).append((ids[n], w))
                    else:
                        sent.setdefault((b, False), []).append((ids[n], start, texts[n][start : stop + length - 1]))
            for window, places in windows.items():
                lead = min(places)[0]
                for doc, w in places:
                    settled = bool(doc > lead)
                    b = int(doc) % buckets if settled else crc32(window) % buckets
                    sent.setdefault((b, settled), []).append((doc, w, b"" if settled else window))
            out = [
                {"bucket": b, "docs": np.array([r[0] for r in rows], "<i8").tobytes(), "starts": np.array([r[1] for r in rows], "<i8").tobytes(), "sizes": np.array([len(r[2]) for r in rows], "<i4").tobytes(), "text": b"".join(r[2] for r in rows), "settled": settled}
                for (b, settled), rows in sent.items()
            ]
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def repeated_suffixes(text: bytes, at: np.ndarray, docs: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes share their first ``length`` bytes with one of a smaller document.

    Radix passes from the most significant 8 bytes on: after each, only groups
    of equal suffixes from several documents go on to the next.
    """
    words = np.ndarray((max(0, len(text) - 7),), ">u8", text, 0, (1,))
    live, group = np.arange(len(at)), np.zeros(len(at), np.int64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        if not len(live):
            break
        digit = words[at[live] + offset].astype(np.uint64)
        order = np.lexsort((digit, group))
        live, group, digit = live[order], group[order], digit[order]
        new = np.r_[True, (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])]
        starts, group = np.flatnonzero(new), np.cumsum(new) - 1
        lead = np.minimum.reduceat(docs[live], starts)
        keep = (lead != np.maximum.reduceat(docs[live], starts))[group]
        live, group, lead = live[keep], group[keep], lead[group[keep]]
    found = np.zeros(len(at), bool)
    if len(live):
        found[live] = docs[live] > lead
    return found


def _order(length: int, parts: int):
    """Order the suffixes of one bucket and return the repeated windows of each document."""

    def run(table: pa.Table) -> pa.Table:
        done = table.filter(table["settled"])
        known = (np.frombuffer(b"".join(done.column(c).to_pylist()), "<i8") for c in ("docs", "starts"))
        table = table.filter(pa.compute.invert(table["settled"]))
        docs, starts, sizes, text = (b"".join(table.column(c).to_pylist()) for c in ("docs", "starts", "sizes", "text"))
        docs, starts, sizes = np.frombuffer(docs, "<i8"), np.frombuffer(starts, "<i8"), np.frombuffer(sizes, "<i4").astype(np.int64)
        n = sizes - length + 1
        run_of = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(run_of)) - np.repeat(np.cumsum(n) - n, n)
        found = repeated_suffixes(text, (np.cumsum(sizes) - sizes)[run_of] + within, docs[run_of], length)
        return _answers(parts, (WINDOWS, docs[run_of][found], (starts[run_of] + within)[found]), (WINDOWS, *known))

    return run


def _cut(length: int):
    """Cut the covered bytes out of each text."""
    schema = pa.schema([("key", pa.int64()), ("n_bytes", pa.int64()), ("kept", pa.binary()), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    def run(batches):
        for batch in batches:
            texts = blobs(batch.column(1))
            covered, marks = batch.column(2).to_pylist(), {}
            for n, windows in enumerate(batch.column(3).to_pylist()):
                if covered[n] or windows:
                    marks[n] = np.zeros(len(texts[n]) + 1, np.int32)
                    at = np.frombuffer(windows or b"", "<i8")
                    np.add.at(marks[n], at, 1)
                    np.add.at(marks[n], at + length, -1)
            listed = _tagged(covered)
            for i, _, text, first, last in _runs([t if c else b"" for t, c in zip(texts, covered)], length):
                at = _listed(i, text, listed)
                for at in np.split(at, np.flatnonzero(np.diff(i[at])) + 1) if len(at) else []:
                    mark = marks[int(i[at[0]])]
                    np.add.at(mark, first[at], 1)
                    np.add.at(mark, last[at] + length - 1, -1)
            out = []
            for n, text in enumerate(texts):
                spans = []
                if n in marks:
                    gone = np.cumsum(marks[n])[:-1] > 0
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False]))
                    spans = [{"start": int(a), "end": int(b)} for a, b in zip(edge[::2], edge[1::2])]
                    kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                out.append({"key": batch.column(0)[n].as_py(), "n_bytes": len(text), "kept": kept if spans else text, "removed": spans})
            yield pa.RecordBatch.from_pylist(out, schema)

    return run


def drop_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text", bucket_bytes: int = 16 << 20, hot_runs: int = HOT_RUNS) -> DataFrame:
    """Cut every byte covered by ``length`` bytes that also start in a document with a smaller id.

    Returns one row per input row: the id, ``n_bytes`` of the UTF-8 text,
    ``kept`` (the remaining bytes) and ``removed`` (maximal spans cut out, by
    byte offset). Passages are judged on the input, so overlapping ones all
    go. A null text counts as empty and texts shorter than ``length`` stay
    whole; rows that share an id are one place in the order and never remove
    from each other; a null id comes after all others. Other columns are ignored.
    Digits of ``hot_runs`` runs or more are split, which changes no result.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    buckets = byte_buckets(docs, text_col, bucket_bytes)
    texts = docs.select(order_key(id_col).alias("key"), F.col(text_col).alias("text"))
    long = texts.where(F.octet_length("text") >= length)
    hot = hot_digits(long, length, hot_runs)
    runs = long.mapInArrow(_request(buckets, length, hot), REQUEST)
    answers = runs.groupBy("bucket").applyInArrow(_match(buckets), ANSWER)
    answers = answers.groupBy("part").applyInArrow(_gather((COVERED, OPEN)), "key long, found0 binary, found1 binary")
    joined = texts.join(answers, "key", "left")
    opened = joined.where(F.col("found1").isNotNull()).select("key", "text", "found1")
    windows = opened.mapInArrow(_suffixes(buckets, length, hot), SUFFIXES).groupBy("bucket").applyInArrow(_order(length, buckets), ANSWER)
    windows = windows.groupBy("part").applyInArrow(_gather((WINDOWS,)), "key long, found2 binary")
    parts = joined.select("key", "text", "found0").join(windows, "key", "left")
    cut = parts.mapInArrow(_cut(length), "key long, n_bytes long, kept binary, removed array<struct<start:long,end:long>>")
    return cut.select(F.when(F.col("key") != F.lit(2**63 - 1), F.col("key")).alias(id_col), "n_bytes", "kept", "removed")
