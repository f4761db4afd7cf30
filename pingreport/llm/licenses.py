"""Find license notices in text, also where words were changed, added or left out.

A notice is held against a stretch of text by patience alignment: words that
occur once in both are anchors, the longest run of anchors in the same order
is kept, and the gaps between them are aligned in the same way. The share of the notice's words
that found a partner is its coverage.

Related licenses differ in few words: a version, "Affero" or "Lesser", a clause more. Those
must be the same in the text and in the notice, whatever the coverage.

Two exact tests spare most of the work: a text that lacks too many of a notice's
words can't cover it, and each place where a notice may start shows as
a cluster of words at the same distance from their place in the notice.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.license_texts import NOTICES

WORD = re.compile(r"[^\W_]+")
NUMBER = re.compile("v?[0-9]+")
CC_TERMS = {"sharealike", "noncommercial", "noderivatives", "noderivs"}
# Words of clauses that one license has and a related one lacks.
CLAUSES = {"advertising", "endorse"}


def longest_rising(values: list[int]) -> list[int]:
    """Places of the longest rising subsequence of different numbers."""
    tails, places, before = [], [], []
    for i, v in enumerate(values):
        at = bisect_left(tails, v)
        before.append(places[at - 1] if at else -1)
        tails[at : at + 1], places[at : at + 1] = [v], [i]
    out, i = [], places[-1] if places else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def patience(a: list[str], b: list[str]) -> list[tuple[int, int]]:
    """Pairs of places in ``a`` and ``b`` that hold the same word, rising in both."""
    out, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        i, i_end, j, j_end = todo.pop()
        while i < i_end and j < j_end and a[i] == b[j]:
            out.append((i, j))
            i, j = i + 1, j + 1
        while i < i_end and j < j_end and a[i_end - 1] == b[j_end - 1]:
            i_end, j_end = i_end - 1, j_end - 1
            out.append((i_end, j_end))
        if i == i_end or j == j_end:
            continue
        in_a, in_b = Counter(a[i:i_end]), Counter(b[j:j_end])
        place = {w: n for n, w in enumerate(b[j:j_end], j) if in_b[w] == 1}
        anchors = [(n, place[w]) for n, w in enumerate(a[i:i_end], i) if in_a[w] == 1 and w in place]
        for n in longest_rising([p[1] for p in anchors]):
            x, y = anchors[n]
            out.append((x, y))
            todo.append((i, x, j, y))
            i, j = x + 1, y + 1
        if anchors:
            todo.append((i, i_end, j, j_end))
    return sorted(out)


def qualifiers(words: list[str]) -> set[int]:
    """Places of the words that make a license's name that of a related one, as in GNU Lesser General, CC BY-NC and Attribution-ShareAlike."""
    out: set[int] = set()
    for i, w in enumerate(words):
        if w in ("affero", "lesser", "library") and words[i + 1 : i + 2] == ["general"] or w in CC_TERMS or w in ("nc", "nd", "sa") and i and (words[i - 1] == "by" or i - 1 in out):
            out.add(i)
    return out


def version(words: list[str]) -> set[int]:
    """Places of the first number, with its parts after points."""
    start = next((i for i, w in enumerate(words) if NUMBER.fullmatch(w)), len(words))
    return set(range(start, next((i for i in range(start, len(words)) if not words[i].isdigit()), len(words))))


class Notice:
    def __init__(self, name: str, text: str, least: float):
        self.name, self.words = name, WORD.findall(text.lower())
        self.counts, self.places = Counter(self.words), {}
        for i, w in enumerate(self.words):
            self.places.setdefault(w, []).append(i)
        self.needed = least * len(self.words)
        self.slack = len(self.words) // 5
        self.telling = qualifiers(self.words) | version(self.words) | {i for i, w in enumerate(self.words) if w in CLAUSES}
        if self.words[:3] == ["spdx", "license", "identifier"]:
            self.telling |= set(range(len(self.words)))

    def possible(self, known: set[str]) -> bool:
        return sum(n for w, n in self.counts.items() if w in known) >= self.needed

    def told_apart(self, words: list[str], pairs: list[tuple[int, int]]) -> bool:
        """Whether the words that tell this license from related ones are paired, and the text has no others of them."""
        first, last = pairs[0][0], pairs[-1][0]
        return self.telling <= {p[1] for p in pairs} and {first + i for i in qualifiers(words[first : last + 1])} <= {p[0] for p in pairs}

    def extends(self, other: Notice) -> bool:
        """Whether this is the notice of another license that has all words of ``other`` and more."""
        return self.name != other.name and other.counts < self.counts

    def stretches(self, words: list[str]) -> list[tuple[int, int]]:
        """Stretches of the text in which enough of the notice's words stand about where they should."""
        starts = sorted(i - j for i, w in enumerate(words) if w in self.places for j in self.places[w])
        out, a = [], 0
        for b in range(1, len(starts) + 1):
            if b == len(starts) or starts[b] - starts[b - 1] > max(1, self.slack // 2):
                if b - a >= self.needed / 2:
                    # Words that occur often can chain clusters into a long one, which is taken in steps.
                    for at in range(starts[a], starts[b - 1] + 1, 2 * self.slack + 1):
                        out.append((max(0, at - self.slack), at + len(self.words) + 2 * self.slack + 1))
                a = b
        return out


def find_notices(text: str, notices: list[Notice], least: float) -> list[tuple[int, int, str, float]]:
    """Start, end, license and coverage of each notice; of overlapping ones the best covered, then the longest.

    A license that adds clauses to another's goes before it.
    """
    found = set()
    known = set(WORD.findall(text.lower()))
    likely = [n for n in notices if n.possible(known)]
    if likely:
        spots = [(m[0].lower(), m.start(), m.end()) for m in WORD.finditer(text)]
        words = [s[0] for s in spots]
        for no, notice in enumerate(likely):
            for a, b in notice.stretches(words):
                pairs = patience(words[a:b], notice.words)
                if len(pairs) >= notice.needed and notice.told_apart(words[a:b], pairs):
                    found.add((-len(pairs) / len(notice.words), -len(pairs), spots[a + pairs[0][0]][1], spots[a + pairs[-1][0]][2], notice.name, no))
    kept: list[tuple] = []
    apart = lambda x, y: x[3] <= y[2] or y[3] <= x[2]
    ordered = sorted(found)
    for f in ordered:
        if all(apart(f, k) for k in kept):
            fuller = [g for g in ordered if not apart(f, g) and likely[g[5]].extends(likely[f[5]]) and all(apart(g, k) for k in kept)]
            kept.append(min(fuller, key=lambda g: g[1], default=f))
    return sorted((start, end, name, -coverage) for coverage, _, start, end, name, _ in kept)


def _scan(texts: list[tuple[str, str]], least: float):
    def run(batches):
        notices = [Notice(name, text, least) for name, text in texts]
        span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("license", pa.string()), ("coverage", pa.float64())])
        for batch in batches:
            found = [[dict(zip(("start", "end", "license", "coverage"), f)) for f in find_notices(t or "", notices, least)] for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=["id", "notices"])

    return run


def find_licenses(docs: DataFrame, texts: list[tuple[str, str]] = NOTICES, least: float = 0.85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``notices``: start and end in code points, license and coverage, by start.

    ``texts`` are pairs of a license and one of its notices; ``least`` is the
    share of a notice's words that must be there, in order; those that tell it from related licenses always must. A null text counts as empty and gives
    none; repeated rows each give a row. Other columns are ignored.
    """
    scan = _scan(list(texts), least)
    out = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(scan, "id long, notices array<struct<start long, end long, license string, coverage double>>")
    return out.withColumnRenamed("id", id_col)
