"""Link documents whose word shingles overlap, and group the linked ones.

Two documents link when their sets of shingles have a Jaccard similarity of at
least ``THRESHOLD``. Equal sets are taken as one. The others are first brought together:

- Min-hashes in ``BANDS`` bands of ``ROWS`` give each set its keys. Two linked
  sets share no key with a probability under 1e-9, as rare as a hash collision.
- Sets with a common key are held against each other by a sketch of 240 bits.
  Those that may link form a neighbourhood, and all linked sets share one.

A neighbourhood's exact links come from a signature tree. Its nodes hold the
OR-combined token bitmaps and the range of sizes of the sets below. The tree is
traversed against itself, and a pair of nodes is left out if even the greatest possible overlap
can't reach the threshold, or if all sets below are connected already.
A large neighbourhood is divided into blocks, twice and at random, and a tree links the sets of
each block. As a rule that connects nearly all sets that links can connect. A link that is
still missing has an end outside the neighbourhood's largest group, so only the sets
outside it are held against all others, again block by block.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pingreport.llm.common import blobs, order_key, slices, stored
from pingreport.llm.components import components
from pingreport.llm.repeats import bitmap, marks, possible

WORDS = 5
THRESHOLD = (3, 4)
ROWS, BANDS = 3, 40
SKETCH_MATCHES = 72  # of 120 hashes by 2 bits: six standard deviations below what linked sets have
BITMAP = 4096
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

_RANDOM = np.random.default_rng(20)
BYTE = _RANDOM.integers(1, 2**63, 256, np.uint64)
PLACE = _RANDOM.integers(1, 2**63, 4096, np.uint64) * np.uint64(2) + np.uint64(1)
HASHES = _RANDOM.integers(1, 2**31, ROWS * BANDS, np.uint32) * np.uint32(2) + np.uint32(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(29)) * np.uint64(0xD6E8FEB86659FD93) ^ x >> np.uint64(32)


def shingles(text: bytes) -> np.ndarray:
    """Hashes of the different runs of five words, sorted; of fewer words, one of all of them."""
    words = text.translate(LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(line == 32) + 1
    starts = np.r_[0, ends[:-1]]
    within = (np.arange(len(line)) - np.repeat(starts, ends - starts)) & 4095
    word = _mix(np.add.reduceat(BYTE[line] * PLACE[within], starts))
    size = min(WORDS, len(word))
    both = np.full(len(word) - size + 1, size, np.uint64)
    for i in range(size):
        both += word[i : len(word) - size + 1 + i] * PLACE[i]
    return np.unique(_mix(both))


def signature(tokens: np.ndarray) -> tuple[bytes, bytes]:
    """The keys of a set's bands, and two bits of each of its min-hashes."""
    x, low = (tokens >> np.uint64(32)).astype(np.uint32), np.full(len(HASHES), 2**32 - 1, np.uint32)
    for i in range(0, len(x), 4096):
        np.minimum(low, (x[i : i + 4096, None] * HASHES).min(axis=0), out=low)
    low = _mix(low.astype(np.uint64) + np.arange(len(low), dtype=np.uint64) * np.uint64(2**32))
    bits = np.zeros(128, np.uint64)
    bits[: len(low)] = low & np.uint64(3)
    sketch = np.bitwise_or.reduce(bits.reshape(4, 32) << np.arange(0, 64, 2, dtype=np.uint64), axis=1)
    return _mix((low.reshape(BANDS, ROWS) * PLACE[:ROWS]).sum(axis=1)).tobytes(), sketch.tobytes()


def _features(batches):
    names = ["id", "n_shingles", "digest", "keys", "sketch"]
    for batch in slices(batches):
        rows = []
        for text in blobs(batch.column(1)):
            tokens = shingles(text)
            rows.append((len(tokens), blake2b(tokens.tobytes(), digest_size=16).digest(), *(signature(tokens) if len(tokens) else (None, None))))
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.binary(), pa.binary(), pa.binary()))]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)


def _route(buckets: int):
    """Ids, keys and sketches, packed by bucket of the key."""
    schema = pa.schema([("bucket", pa.int32()), ("ids", pa.binary()), ("keys", pa.binary()), ("sketches", pa.binary())])

    def run(batches):
        for batch in batches:
            ids = np.repeat(batch.column(0).to_numpy(), BANDS)
            keys = np.frombuffer(b"".join(batch.column(1).to_pylist()), "<u8")
            sketches = np.frombuffer(b"".join(batch.column(2).to_pylist()), "<u8").reshape(-1, 4)
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else []:
                row = {"bucket": int(bucket[at[0]]), "ids": ids[at].tobytes(), "keys": keys[at].tobytes(), "sketches": sketches[at // BANDS].tobytes()}
                yield pa.RecordBatch.from_pylist([row], schema)

    return run


def _may_link(sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
    differ = sketch ^ others
    same = ~(differ | differ >> np.uint64(1)) & np.uint64(0x5555555555555555)
    return np.bitwise_count(same).sum(axis=1) >= SKETCH_MATCHES + 8  # the last 8 places are empty in all


def _neighbours(table: pa.Table) -> pa.Table:
    """Of the sets with one key, those that may link, each with the first that it was reached from."""
    rows = table.to_pylist()
    ids, keys, sketches = (np.frombuffer(b"".join(r[c] for r in rows), t) for c, t in (("ids", "<i8"), ("keys", "<u8"), ("sketches", "<u8")))
    order = np.argsort(keys, kind="stable")
    cuts = np.r_[0, np.flatnonzero(np.diff(keys[order])) + 1, len(order)]
    sketches, out = sketches.reshape(-1, 4), set()
    for a, b in zip(cuts, cuts[1:]):
        if b - a < 2:
            continue
        left = order[a:b]
        while len(left) > 1:
            first, left, reached = left[0], left[1:], [left[0]]
            while reached and len(left):
                near = _may_link(sketches[reached.pop()], sketches[left])
                reached += left[near].tolist()
                out.update((int(ids[n]), int(ids[first])) for n in left[near])
                left = left[~near]
    return pa.table({"a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})


class SignatureTree:
    """Sets in leaves of limited size, under nodes with bitmaps and sizes."""

    def __init__(self, sets: list[np.ndarray], known: np.ndarray | None = None, leaf_sets: int = 64, leaf_tokens: int = 1 << 16):
        """``known`` numbers groups of sets that are connected already. They share leaves, so they are not compared again."""
        self.sets, self.component = sets, np.arange(len(sets)) if known is None else known
        grouped = np.where(np.bincount(self.component)[self.component] > 1, self.component, -1)
        order, leaves, held = np.lexsort(([len(s) for s in sets], grouped)).tolist(), [[]], 0
        for i in order:
            if leaves[-1] and (len(leaves[-1]) == leaf_sets or held + len(sets[i]) > leaf_tokens):
                leaves.append([])
                held = 0
            leaves[-1].append(i)
            held += len(sets[i])
        level = [self._leaf(np.array(leaf)) for leaf in leaves]
        while len(level) > 1:
            level = [self._join(level[i : i + 2]) for i in range(0, len(level), 2)]
        self.root = level[0]

    def _leaf(self, members: np.ndarray) -> dict:
        bits = np.zeros((len(members), BITMAP), bool)
        for row, i in zip(bits, members):
            row[self.sets[i] & np.uint64(BITMAP - 1)] = True
        sizes = np.array([len(self.sets[i]) for i in members])
        # Tokens that share a bit with another of their set can overlap without showing in the bitmap.
        return {"members": members, "below": [], "bits": np.packbits(bits.any(axis=0)), "least": sizes.min(), "most": sizes.max(), "hidden": (sizes - bits.sum(axis=1)).max()}

    @staticmethod
    def _join(nodes: list[dict]) -> dict:
        pick = lambda f, key: f(n[key] for n in nodes)
        return {"members": np.concatenate([n["members"] for n in nodes]), "below": nodes, "bits": np.bitwise_or.reduce([n["bits"] for n in nodes]), "least": pick(min, "least"), "most": pick(max, "most"), "hidden": pick(max, "hidden")}

    def _can_link(self, x: dict, y: dict) -> bool:
        part, whole = THRESHOLD
        if whole * min(x["most"], y["most"]) < part * max(x["least"], y["least"]):
            return False
        overlap = np.bitwise_count(x["bits"] & y["bits"]).sum(dtype=int) + min(x["hidden"], y["hidden"])
        if (part + whole) * overlap < part * (x["least"] + y["least"]):
            return False
        known = self.component[x["members"]]
        return not ((known == known[0]).all() and (self.component[y["members"]] == known[0]).all())

    def _link(self, x: dict, y: dict) -> None:
        """Exact overlaps of all sets of two leaves, by a product of their token matrices."""
        tokens = np.unique(np.concatenate([self.sets[i] for i in x["members"]]))
        sides = []
        for leaf in (x, y):
            held = np.zeros((len(leaf["members"]), len(tokens)), np.float32)
            for row, i in zip(held, leaf["members"]):
                at = np.searchsorted(tokens, self.sets[i])
                at[at == len(tokens)] = 0
                row[at[tokens[at] == self.sets[i]]] = 1
            sides.append(held)
        overlap = (sides[0] @ sides[1].T).astype(np.int64)
        sizes = [np.array([len(self.sets[i]) for i in leaf["members"]]) for leaf in (x, y)]
        part, whole = THRESHOLD
        linked = whole * overlap >= part * (sizes[0][:, None] + sizes[1] - overlap)
        for i, j in zip(*np.nonzero(linked)):
            a, b = self.component[x["members"][i]], self.component[y["members"][j]]
            if a != b:
                self.component[self.component == max(a, b)] = min(a, b)

    def connect(self) -> np.ndarray:
        """A number for each set, equal for those that links connect."""
        todo = [(self.root, self.root)]
        while todo:
            x, y = todo.pop()
            if not self._can_link(x, y):
                continue
            if not x["below"] and not y["below"]:
                self._link(x, y)
            elif x is y:
                todo += [(a, b) for i, a in enumerate(x["below"]) for b in x["below"][i:]][::-1]
            else:
                todo += [(a, b) for a in x["below"] or [x] for b in y["below"] or [y]]
        return self.component


def _connect(table: pa.Table) -> pa.Table:
    """Link each group of sets to the smallest group that it is connected with in this block."""
    groups, known = np.unique(table.column("known").to_numpy(), return_inverse=True)
    component = SignatureTree([shingles(t) for t in blobs(table.column("text").combine_chunks())], known.copy()).connect()
    least = np.full(len(known), np.iinfo(np.int64).max)
    np.minimum.at(least, component, groups[known])
    links = pa.table({"a": pa.array(groups[known]), "b": pa.array(least[component]), "split": table.column("split")})
    return links.group_by(["a", "b", "split"]).aggregate([])


def _unconnected(sets: DataFrame, block_shingles: int) -> DataFrame:
    """Blocks in which all sets meet that no group holds together yet, save those of one neighbourhood's largest group.

    ``sets`` has the columns ``id``, ``home``, ``n_shingles`` and ``known``, the group. The largest
    group's blocks are numbered after those of the other sets, and never meet each other.
    """
    groups = sets.groupBy("home", "known").agg(F.sum("n_shingles").alias("size"))
    homes = groups.groupBy("home").agg(F.max(F.struct("size", "known")).alias("main"), F.sum("size").alias("size"))
    count = lambda size: F.ceil(size / block_shingles).cast("int")
    homes = homes.select("home", F.col("main.known").alias("main"), count(F.col("main.size")).alias("inner"), count(F.col("size") - F.col("main.size")).alias("outer"))
    in_main, place = F.col("known") == F.col("main"), F.xxhash64("id", F.lit(3))
    own = F.when(in_main, F.col("outer") + F.pmod(place, "inner")).otherwise(F.pmod(place, "outer")).cast("int")
    others = F.sequence(F.lit(0), F.col("outer") - 1 + F.when(in_main, 0).otherwise(F.col("inner")))
    met = F.transform(others, lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    return sets.join(homes.where("outer > 0"), "home").select("id", "home", "known", F.lit(True).alias("split"), F.explode(met).alias("block"))


def _compared(texts: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups that meet in each block of ``sets``. A bitmap of their ids keeps other texts out of the shuffle."""
    bits = stored(bitmap(marks(sets.select(F.xxhash64("id").alias("hash")), "hash")), "compared")
    met = possible(texts, F.xxhash64("id"), bits).join(sets.hint("merge"), "id")
    return met.groupBy("home", "block").applyInArrow(_connect, "a long, b long, split boolean")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_shingles: int = 1 << 22, bucket_bytes: int = 16 << 20) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id that links lead to.

    Words are what white space parts, without regard to ASCII case. A text of fewer words
    than a shingle has all of them as its only one. Null texts and those without words have
    none and link with nothing. Rows that share an id must share their text to be told apart from others
    rightly: each keeps its own sets, but the id is one document in the result's links. A null id counts as
    the largest. Other columns are ignored.
    """
    texts = docs.select(order_key(id_col).alias("id"), F.col(text_col).alias("text"))
    features = stored(texts.mapInArrow(_features, "id long, n_shingles long, digest binary, keys binary, sketch binary"), "shingles")
    classes = features.where("n_shingles > 0").groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "keys", "sketch")).alias("first")).select("digest", "first.*")
    buckets = 1 + features.count() * BANDS * 48 // bucket_bytes
    routed = classes.select("id", "keys", "sketch").mapInArrow(_route(buckets), "bucket int, ids binary, keys binary, sketches binary")
    near = components(routed.groupBy("bucket").applyInArrow(_neighbours, "a long, b long"))
    homes = near.union(near.select("component", "component").distinct()).toDF("id", "home")
    sizes = homes.join(classes.select("id", "n_shingles"), "id")
    blocks = sizes.groupBy("home").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    halls = F.transform(F.array(F.lit(1), F.lit(2)), lambda n: F.struct(n.alias("i"), F.pmod(F.xxhash64("id", n), "blocks").cast("int").alias("j")))
    halls = F.when(F.col("blocks") > 1, halls).otherwise(F.slice(halls, 1, 1))
    placed = sizes.join(blocks, "home").select("id", "home", F.col("id").alias("known"), (F.col("blocks") > 1).alias("split"), F.explode(halls).alias("block"), "n_shingles")
    placed = stored(placed, "neighbourhoods")
    links = stored(_compared(texts, placed.drop("n_shingles")), "links")
    found = components(links.where("split").select("a", "b"))
    large = placed.where("split and block.i = 1").join(found, F.col("id") == F.col("node"), "left")
    large = large.select("id", "home", "n_shingles", F.coalesce("component", "id").alias("known"))
    more = stored(_compared(texts, stored(_unconnected(large, block_shingles), "unconnected")), "more_links")
    split = components(found.toDF("a", "b").union(more.select("a", "b")))
    connected = links.where("not split").select("a", "b").union(split).groupBy("a").agg(F.min("b").alias("component"))
    named = classes.select("digest", F.col("id").alias("a")).join(connected, "a", "left").select("digest", F.coalesce("component", "a").alias("component"))
    out = features.select("id", "n_shingles", "digest").join(named, "digest", "left")
    back = lambda c: F.when(c != F.lit(2**63 - 1), c)
    return out.select(back(F.col("id")).alias(id_col), "n_shingles", back(F.coalesce("component", "id")).alias("component_id"))
