"""Find secrets in text: known shapes, and other strings that look random.

Known shapes are assignments to names such as ``password``, access keys and
long hexadecimal strings. Any other unbroken string of 20 or more letters,
digits and ``+/_-``, with ``=`` as padding at its end, is put to a battery of tests for
randomness over the alphabet of its likely encoding:

- a runs test and a lag-1 serial correlation test discard strings whose symbols
  follow each other in a pattern;
- over base64's alphabet, the chi-squared statistic of the symbol counts is held against what ordinary
  words of that length would give. Words use their letters unevenly, and the
  longer the string, the more that shows, so short strings need more evidence;
- alphabets of digits and letters of one case are too small for that. Ordinary strings over them are
  words and numbers joined, so frequent letters prevail, and letters and digits stand in stretches of their own.
  How much likelier the string is as a random one than as one of those is the evidence. Strings that
  repeat few symbols are discarded.

The last gives each string a p-value for being ordinary words. The
Benjamini-Hochberg rule over all strings of the corpus picks those to report,
so that at most ``false_share`` of them are expected to be words.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.session import work_dir

# Kind, pattern, the group whose length counts, and its least length.
SHAPES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
]
RANDOM = "random"
KINDS = [*(s[0] for s in SHAPES), RANDOM]
# Runs of 24 and more hexadecimal digits are all that can pass, and finding them alone is much faster.
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

# Parts of a candidate: "=" ends a name or pads the end.
PART = re.compile(r"[^=]+(?:=+$)?")

# Alphabets of encodings, from the smallest on.
ENCODINGS = [
    "0123456789abcdef",
    "0123456789ABCDEF",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789",
    "abcdefghijklmnopqrstuvwxyz0123456789",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
]
# How often two symbols of an ordinary word are the same.
SAME = 0.065
# Letters a to z in a thousand of European text; rare ones count as 10, as names and other languages use them more.
LETTERS = dict(zip("abcdefghijklmnopqrstuvwxyz", (86, 15, 32, 44, 145, 15, 17, 36, 73, 10, 10, 47, 26, 80, 59, 22, 10, 68, 72, 70, 46, 11, 10, 10, 10, 10)))
# How often a digit follows a letter, and a letter a digit, where words and numbers are joined.
TO_DIGIT, TO_LETTER = 0.02, 0.1
SPAN = "start long, kind_no int, kind string, end long"


def _below(z: float) -> float:
    """Probability that a standard normal value is at most ``z``."""
    return 0.5 * math.erfc(-z / math.sqrt(2))


def _joined_p_value(token: str, symbols: str) -> float:
    """Bound on the probability that words and numbers joined look as random over ``symbols`` as ``token``.

    The ratio of random to ordinary likelihood is 1 on average over ordinary strings, so at most one in ``r`` of them reaches ``r``.
    """
    letters = sum(LETTERS.get(s.lower(), 0) for s in symbols)
    digits = sum(s.isdigit() for s in symbols)
    ratio, before = 0.0, None
    for s in token:
        digit = s.isdigit()
        to_digit = 0.5 if before is None else 1 - TO_LETTER if before else TO_DIGIT
        ratio -= math.log(len(symbols) * (to_digit / digits if digit else (1 - to_digit) * LETTERS[s.lower()] / letters))
        before = digit
    return math.exp(-max(0.0, ratio))


def word_p_value(token: str, pattern_level: float = 0.001) -> float:
    """Probability that an ordinary string looks as random as ``token``; 1 if its symbols follow a pattern."""
    token = token.rstrip("=")
    symbols = next((a for a in ENCODINGS if set(token) <= set(a)), None)
    n = len(token)
    if symbols is None or n < 8:
        return 1.0
    k = len(symbols)
    x = [symbols.index(s) for s in token]
    high = [v >= k / 2 for v in x]
    above = sum(high)
    if above in (0, n):
        return 1.0
    runs = 1 + sum(a != b for a, b in zip(high, high[1:]))
    expected = 1 + 2 * above * (n - above) / n
    spread = math.sqrt(max(1e-9, (expected - 1) * (expected - 2) / (n - 1)))
    mean = sum(x) / n
    serial = sum((a - mean) * (b - mean) for a, b in zip(x, x[1:])) / max(1e-9, sum((v - mean) ** 2 for v in x)) * math.sqrt(n)
    if any(2 * _below(-abs(z)) < pattern_level for z in ((runs - expected) / spread, serial)):
        return 1.0
    chi = sum(c * c for c in Counter(x).values()) * k / n - n
    if symbols != ENCODINGS[-1]:
        # Four deviations above what random strings give, a few symbols fill the string.
        return 1.0 if chi - (k - 1) > 4 * math.sqrt(2 * (k - 1)) else _joined_p_value(token, symbols)
    uneven = (n - 1) * (k * SAME - 1)
    return _below((chi - (k - 1 + uneven)) / math.sqrt(2 * (k - 1) + 4 * uneven))


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind number and end of every known shape, leftmost first and without overlaps per kind."""
    found = []
    for no, (kind, pattern, group, least) in enumerate(SHAPES):
        for m in (LONG_HEX if kind == "hex" else pattern).finditer(text):
            if m.end(group) - m.start(group) >= least:
                found.append((m.start(), no, m.end()))
    return sorted(found)


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int]]:
    """Start and end of each string of 20 or more symbols outside ``spans``. A name and the value after its ``=`` are two."""
    parts = [(m.start() + p.start(), m.start() + p.end()) for m in CANDIDATE.finditer(text) for p in PART.finditer(m[0])]
    return [(start, end) for start, end in parts if end - start >= 20 and not any(a < end and start < b for a, _, b in spans)]


def _scan(batches):
    span = pa.struct([("start", pa.int64()), ("kind_no", pa.int32()), ("kind", pa.string()), ("end", pa.int64())])
    candidate = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("evidence", pa.int32())])
    schema = pa.schema([("id", pa.int64()), ("known", pa.list_(span)), ("others", pa.list_(candidate))])
    for batch in batches:
        known, others = [], []
        for text in batch.column(1).to_pylist():
            spans = known_spans(text or "")
            known.append([{"start": a, "kind_no": k, "kind": KINDS[k], "end": b} for a, k, b in spans])
            others.append([{"start": a, "end": b, "evidence": evidence(word_p_value(text[a:b]))} for a, b in candidates(text or "", spans)])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(known, schema[1].type), pa.array(others, schema[2].type)], schema=schema)


def evidence(p: float) -> int:
    """A p-value in tenths of a power of ten, rounded towards 1: 0 for 1, 30 for 0.001; at most 3000."""
    return min(3000, int(-10 * math.log10(p))) if p > 0 else 3000


def least_evidence(counts: dict[int, int], false_share: float) -> int | None:
    """The Benjamini-Hochberg threshold over all strings, from how many have each evidence; None if none passes."""
    total, reported, least = sum(counts.values()), 0, None
    for e in sorted(counts, reverse=True):
        reported += counts[e]
        if 10 ** (-e / 10) * total <= false_share * reported:
            least = e
    return least


def find_secrets(docs: DataFrame, false_share: float = 0.01, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``spans``: start, kind and end of each secret, in code points, ordered by start and kind.

    Kinds are ``assign``, ``access``, ``hex`` and, for other strings that look
    random, ``random``; the last never overlap the others. A null text counts
    as empty and gives no spans; repeated rows each give a row. Other columns are ignored.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "secrets")
    docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(_scan, f"id long, known array<struct<{SPAN}>>, others array<struct<start long, end long, evidence int>>").write.parquet(path)
    found = spark.read.parquet(path)
    # At most 3001 different values.
    counts = {r[0]: r[1] for r in found.select(F.explode("others.evidence").alias("evidence")).groupBy("evidence").count().collect()}
    least = least_evidence(counts, false_share)
    random = F.transform(
        F.filter("others", lambda o: o.evidence >= F.lit(least)),
        lambda o: F.struct(o.start.alias("start"), F.lit(len(SHAPES)).alias("kind_no"), F.lit(RANDOM).alias("kind"), o.end.alias("end")),
    )
    return found.select(F.col("id").alias(id_col), F.array_sort(F.concat("known", random) if least is not None else F.col("known")).alias("spans"))
