"""The queries on stored tables against plain Python over the same rows."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from pingreport.llm import queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
lower = lambda text: "".join(c.lower() if c.isascii() else c for c in text)
sha = lambda data: hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def made_up_documents():
    """Texts with shared passages, copies, and made-up credentials."""
    rng = random.Random(11)
    words = ["".join(rng.choice("abcdeghiklmnoprstuvwé") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passages, items = [text(25) for _ in range(4)], [text(rng.choice([5, 13, 30])) for _ in range(12)]
    docs = [text(rng.randint(1, 80)) + rng.choice(["", " " + rng.choice(passages) + ". ", " " + rng.choice(items).upper() + "! "]) + text(rng.randint(0, 60)) for _ in range(80)]
    docs += [docs[3], docs[3], docs[7] + " ", None, "", " \n", "token=abcdef1 x PASSWORD: 'zzzzzz9' AKIA" + "Q7" * 9 + " " + "0a" * 15, "secret=short"]
    docs += ["a <s> b </s> <unk> <|endoftext|>", text(9000), "ab" * 300]
    return list(enumerate(docs, 100)), [*enumerate(items), (50, None), (51, "--")]


DOCS, ITEMS = made_up_documents()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    ids, texts = zip(*DOCS)
    pq.write_table(pa.table({"doc_id": ids, "text": texts, "lang": ["en"] * len(ids), "source": ["made up"] * len(ids)}), path / "documents.parquet")
    pq.write_table(pa.table({"item_id": [i for i, _ in ITEMS], "text": [t for _, t in ITEMS]}), path / "benchmark.parquet")
    pq.write_table(pa.table({"doc_id": ids, "quality": pa.array([i % 2 for i in ids], pa.int32()), "toxic": pa.array([0] * len(ids), pa.int32())}), path / "labels.parquet")
    return str(path)


def rows(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.select(*columns).collect())


def test_repeated_passages(spark, folder):
    first, expected = {}, []
    for key, text in DOCS:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i : i + 50], key) < key:
                gone[i : i + 50] = b"\1" * 50
        spans = len(re.findall(b"\1+", gone))
        expected.append((key, len(data), sum(gone), spans, sha(bytes(b for b, g in zip(data, gone) if not g))))
    assert any(e[2] for e in expected)
    assert rows(queries.repeated_passages(spark, folder), "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256") == expected


def test_document_secrets(spark, folder):
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    expected = []
    for key, text in DOCS:
        found = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[1]) >= 6]
        found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        count = [sum(f[1] == n for f in found) for n in range(3)]
        expected.append((key, *count, sha(",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found)))))
    assert [sum(e[n] for e in expected) for n in (1, 2)] == [2, 1]
    got = queries.document_secrets(spark, folder)
    assert rows(got, "doc_id", "n_assign", "n_access", "n_hex", "base_sha256") == expected


def test_document_tokens(spark, folder):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    count = {key: len(library.encode(text or "")) for key, text in DOCS}
    expected = [(key, len((text or "").encode()), count[key], count[key] > 4096) for key, text in DOCS]
    assert {e[3] for e in expected} == {True, False}
    assert rows(queries.document_tokens(spark, folder), "doc_id", "n_bytes", "n_tokens", "over_limit") == expected


def test_benchmark_contamination(spark, folder):
    windows = defaultdict(set)
    for item, text in ITEMS:
        w = WORD.findall(lower(text or ""))
        for i in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[i : i + 13])].add(item)
    expected = []
    for key, text in DOCS:
        w, hit, items = WORD.findall(lower(text or "")), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(tuple(w[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected.append((key, len(w), len(hit), len(items), sha(",".join(sorted(map(str, items)))), bool(hit) and 20 * len(hit) >= len(w)))
    assert {e[5] for e in expected} == {True, False}
    got = queries.benchmark_contamination(spark, folder)
    assert rows(got, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_packed_sequences(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected, total = [], 0
    for key, text in DOCS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        total += len(ids)
        head = len(ids) % 2048 or 2048
        for piece, (a, b) in enumerate(zip([0, *range(head, len(ids), 2048)], range(head, len(ids) + 1, 2048))):
            expected.append((key, piece, a, b - a, zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids[a:b]))))
    got = queries.packed_sequences(spark, folder)
    assert rows(got, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    end = defaultdict(int)
    for sequence, offset, length in rows(got, "sequence_id", "offset", "length"):
        assert offset == end[sequence] and offset + length <= 2048
        end[sequence] += length
    assert len(end) <= -(-total // 2048) + 1


def test_document_copies(spark, folder):
    groups = defaultdict(list)
    for key, text in DOCS:
        groups[text or ""].append(key)
    expected = [(key, max(g := groups[text or ""]), len(g), key == max(g), sha(text or "")) for key, text in DOCS]
    assert rows(queries.document_copies(spark, folder), "doc_id", "keep_id", "group_size", "kept", "text_sha256") == expected


def test_document_quality(spark, folder):
    got = queries.document_quality(spark, folder).collect()
    assert sorted((r.doc_id, r.held_out) for r in got) == [(key, zlib.crc32(str(key).encode()) % 5 == 0) for key, _ in DOCS]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got)


def test_held_out_labels_are_never_learned(spark, folder):
    learned = {r.doc_id for r in queries.training_labels(spark, folder).collect()}
    assert learned == {key for key, _ in DOCS if zlib.crc32(str(key).encode()) % 5}
