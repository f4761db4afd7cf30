"""Repair the structure of conversations by the cheapest edits.

A repaired conversation is empty, or holds turns of user and assistant in alternation after an optional
system turn, and ends with the assistant. The Viterbi algorithm finds the cheapest edits turn by turn: it keeps
the best way to each of four states (nothing yet, after a system, a user or an assistant turn). Ways share what they have in
common as a tree of edits that point back. Each edit counts what refers to it, so once all ways go through the same
edit it is final and is handed on. Only edits that are still open stay in memory, with their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from pingreport.llm.common import slices

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
SPACE = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
# States by the initial of the last turn's role; the initials that may follow each.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
ENDS = ("", "a")
OUTPUT_ROWS = 512
EDITS = "edit string, cost int, turn long, given_role string, fault string, role string, text string"


class Edit:
    """One edit, the edit before it, and how many later edits and ways refer to it."""

    __slots__ = ("before", "kind", "given", "role", "refs")

    def __init__(self, before: Edit | None, kind: str, given: tuple | None, role: str | None):
        self.before, self.kind, self.given, self.role, self.refs = before, kind, given, role, 0
        if before:
            before.refs += 1


def _forget(edit: Edit | None) -> None:
    """Take back one reference, and those of every edit that nothing refers to any more."""
    while edit:
        edit.refs -= 1
        if edit.refs:
            return
        edit = edit.before


def _open(edit: Edit, final: Edit) -> list[Edit]:
    """The edits after ``final`` up to ``edit``, in order."""
    way = []
    while edit is not final:
        way.append(edit)
        edit = edit.before
    return way[::-1]


class Repair:
    """The cheapest edits of one conversation, fed turn by turn. Equal costs go by the edits' initials in ASCII order."""

    def __init__(self):
        self.final = Edit(None, "", None, None)
        self.ways = {"": (0, self.final)}
        self.final.refs = 1
        self._advance([(0, self.final, "", None, None, "")])

    def _less(self, a: tuple, b: tuple) -> bool:
        """Whether option ``a`` beats ``b``: by cost, or by the whole of the edits that are still open."""
        if a[0] != b[0]:
            return a[0] < b[0]
        text = lambda o: "".join(e.kind for e in _open(o[1], self.final)) + o[2]
        return text(a) < text(b)

    def _best(self, options: list[tuple]) -> dict[str, tuple]:
        best = {}
        for option in options:
            state = option[5]
            if state not in best or self._less(option, best[state]):
                best[state] = option
        return best

    @staticmethod
    def _drop(way: tuple | None) -> None:
        """Give up a new way, unless another one goes through its last edit."""
        if way and not way[1].refs:
            _forget(way[1].before)

    def _advance(self, options: list[tuple]) -> None:
        """Take the best option to each state, then those that insert turns after it.

        An option is its cost, the edit before, its kind, the given turn, its role and the state it leads to.
        """
        made = {}
        for state, (cost, before, kind, given, role, _) in self._best(options).items():
            made[state] = (cost, Edit(before, kind, given, role) if kind else before)
        for target in "ua":
            inserted = [(cost + COST[INSERT], edit, INSERT, None, ROLES[target], target) for state, (cost, edit) in made.items() if target in NEXT[state]]
            if inserted:
                best = self._best(inserted)[target]
                beaten = made.get(target)
                if beaten is None or self._less(best, (*beaten, "")):
                    made[target] = (best[0], Edit(best[1], INSERT, None, ROLES[target]))
                    self._drop(beaten)
        # Whatever may follow nothing or a system turn can follow an assistant turn, if a system turn that comes next is deleted.
        for state, bridge in ("s", 0), ("", COST[DELETE]):
            if state in made and "a" in made and made[state][0] > made["a"][0] + bridge:
                self._drop(made.pop(state))
        for _, edit in made.values():
            edit.refs += 1
        old, self.ways = self.ways, made
        for _, edit in old.values():
            _forget(edit)

    def feed(self, given: tuple) -> list[Edit]:
        """Add a turn (turn, role, text, fault); returns the edits that are final now."""
        _, role, _, fault = given
        initial, extra = (role or "")[:1], TRUNCATED_COST if fault == "truncated" else 0
        options = []
        for state, (cost, edit) in self.ways.items():
            options.append((cost + COST[DELETE], edit, DELETE, given, None, state))
            if fault in ("blank", "duplicate"):
                continue
            if initial and initial in NEXT[state]:
                options.append((cost + COST[KEEP] + extra, edit, KEEP, given, role, initial))
            for target in NEXT[state]:
                if target in ROLES:
                    options.append((cost + COST[REROLE] + extra, edit, REROLE, given, ROLES[target], target))
        self._advance(options)
        return self._settled()

    def _settled(self) -> list[Edit]:
        """The edits that all ways have gone through since the last final one."""
        done = []
        if self.final.refs == 1:
            for edit in _open(next(iter(self.ways.values()))[1], self.final):
                done.append(edit)
                if edit.refs > 1:
                    break
        if done:
            self.final = done[-1]
            self.final.before = None
        return done

    def finish(self) -> list[Edit]:
        """The edits still open on the best way to a whole conversation."""
        best = None
        for state in ENDS:
            if state in self.ways and (best is None or self._less((*self.ways[state], ""), best)):
                best = (*self.ways[state], "")
        return _open(best[1], self.final)


def _edits(key: str):
    """Repair the conversations of a partition, in which the turns of each stand together in order."""

    def batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def row(key_, edit: Edit) -> tuple:
        turn, role, text, fault = edit.given or (None,) * 4
        cost = COST[edit.kind] + (TRUNCATED_COST if fault == "truncated" and edit.kind != DELETE else 0)
        return key_, edit.kind, cost, turn, role, fault, edit.role, None if edit.kind == DELETE else text or ""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, now, repair, out = None, None, None, []
        for part in slices(batches):
            if schema is None:
                kinds = [pa.string(), pa.int32(), pa.int64(), *[pa.string()] * 4]
                schema = pa.schema([(key, part.schema[0].type), *zip((c.split()[0] for c in EDITS.split(", ")), kinds)])
            for key_, *given in zip(*(c.to_pylist() for c in part.columns)):
                if repair is None or key_ != now:
                    if repair:
                        out += [row(now, e) for e in repair.finish()]
                    now, repair = key_, Repair()
                out += [row(now, e) for e in repair.feed(tuple(given))]
                if len(out) >= OUTPUT_ROWS:
                    yield batch(out, schema)
                    out = []
        if repair:
            out += [row(now, e) for e in repair.finish()]
        if out:
            yield batch(out, schema)

    return run


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The edits that repair each conversation at the least cost, in order, with the repaired turns.

    ``turns`` has ``turn``, ``role`` and ``text`` beside the id. A conversation's rows are taken by turn, null first, then by
    role and text. A turn has a ``fault`` if it is ``blank`` (null or no more than white space), a ``duplicate`` (role and text seen
    earlier) or ``truncated`` (does not end with ``.``, ``!`` or ``?``); the first that applies counts.
    Each row is one edit: ``K`` keeps a turn (cost 0), ``R`` gives it the role user or assistant (3), ``D`` deletes it (4; a must for
    blank and duplicate turns) and ``I`` inserts an empty turn (3). A truncated turn that stays costs 3 more.
    Roles count by their initial s, u or a; others, and null, can't be kept. Equally cheap edits go by the ASCII order of their initials.

    Returns the id, ``edit``, ``cost``, ``turn``, ``given_role``, ``fault``, and ``role`` and ``text`` as repaired, null where deleted.
    Rows of a conversation stand together and in order within their partition. Other columns are ignored, and a null id is a
    conversation of its own. However long a conversation, its turns pass one by one.
    """
    place = ["turn", "role", "text"]
    given = turns.select(F.col(id_col).alias("id"), F.col("turn").cast("long").alias("turn"), "role", "text").repartition("id")
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("turn")) > 1
    rest = F.rtrim("text", F.lit(SPACE))
    fault = (
        F.when(F.coalesce(F.length(rest), F.lit(0)) == 0, "blank")
        .when(F.col("seen"), "duplicate")
        .when(~F.substring(rest, -1, 1).isin(".", "!", "?"), "truncated")
    )
    ordered = given.withColumn("seen", seen).select("id", *place, fault.alias("fault")).sortWithinPartitions("id", *place)
    schema = StructType([StructField(id_col, turns.schema[id_col].dataType), *StructType.fromDDL(EDITS)])
    return ordered.mapInArrow(_edits(id_col), schema)


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Summary:
    """Counts over one conversation's edits, and the digest of the repaired turns."""

    def __init__(self):
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.last = self.role = None
        self.turns = self.illegal = self.cost = 0
        self.audit, self.digest, self.parted = [], sha256(), b""

    def add(self, edit, cost, turn, given_role, fault, role, text) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            initial = (given_role or " ")[:1]
            self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
            self.role = initial
            if turn is not None and turn != self.last:
                self.first = turn if self.first is None else self.first
                self.last, self.turns = turn, self.turns + 1
        if edit != DELETE:
            self.digest.update(self.parted + f"{role}:{text}".encode())
            self.parted = b"\n"

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest()


def _summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now, summary, rows, schema = None, None, [], None
    for part in slices(batches):
        if schema is None:
            names = [c.split() for c in REPORT.split(", ")]
            schema = pa.schema([part.schema[0], *((name, pa.int64() if kind == "long" else pa.string()) for name, kind in names)])
        for key, *edit in zip(*(c.to_pylist() for c in part.columns)):
            if summary is None or key != now:
                if summary:
                    rows.append((now, *summary.row()))
                now, summary = key, Summary()
            summary.add(*edit)
        if len(rows) >= OUTPUT_ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
            rows = []
    if summary:
        rows.append((now, *summary.row()))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def repair_report(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """One row per conversation: what was wrong, what its repair costs, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbouring turns whose roles do not
    follow each other, and ``blank``, ``duplicate`` and ``truncated`` the turns with that fault. ``audit`` holds the initials
    of the edits in order, and ``repaired_sha256`` the digest of the lines ``role:text``. See ``repair_conversations``, whose
    rows are read as they come, without another shuffle.
    """
    edits = repair_conversations(turns, id_col)
    return edits.mapInArrow(_summaries, StructType([edits.schema[0], *StructType.fromDDL(REPORT)]))
