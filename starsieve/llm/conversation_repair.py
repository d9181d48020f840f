"""Repair of conversations whose turns are missing, repeated, empty, cut short or out of turn.

A sound conversation is an optional system turn followed by user and assistant
turns in alternation, ending with the assistant.  A generalised LR parser reads
a conversation's rows against that grammar.  Besides keeping a row it may
delete it, give it another role, or insert a turn with empty text, each at a
cost.  All readings share one stack graph: readings whose stacks end alike are
merged into the cheapest one, and of equally cheap ones into that whose list of
edits comes first in ASCII order.  So there are at most four stack tops at any
time, and each carries the digest of its repaired text along.  Rows are read in
order and none is held back, so a conversation may have any length.
"""

from __future__ import annotations

import hashlib
import os.path
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Which roles, by initial, may follow the one on top of the stack; a conversation may end with nothing or an assistant turn.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
FINAL = ("", "a")
WRITTEN_ROLES = {"u": "user", "a": "assistant"}  # roles that an edit may give

REROLE, DELETE, INSERT, KEEP_TRUNCATED = 3, 4, 3, 3
AUDIT_TAIL = 256  # edits kept per stack top before their common beginning is set aside

SPACE = " \\x09-\\x0D"
REPORT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")


class Top(NamedTuple):
    """The best reading that leaves a given role on top of the stack."""

    cost: int
    audit: str
    digest: object  # of the repaired text so far; copied before it grows

    def then(self, cost: int, edit: str, line: str | None = None, first: bool = False) -> Top:
        if line is None:
            return Top(self.cost + cost, self.audit + edit, self.digest)
        digest = self.digest.copy()
        digest.update((line if first else "\n" + line).encode("utf-8", "surrogatepass"))
        return Top(self.cost + cost, self.audit + edit, digest)


class Repair:
    """The stack graph of one conversation, fed row by row."""

    def __init__(self):
        self.shared: list[str] = []  # edits that all readings begin with
        self.tops = {"": Top(0, "", hashlib.sha256())}
        self._insert()

    def _insert(self) -> None:
        """Let every reading insert turns; two in a row reach every role, and more only add cost."""
        for role, name in WRITTEN_ROLES.items():
            best = self.tops.get(role)
            rank, source = (best.cost, best.audit) if best else None, None
            for below, top in self.tops.items():
                offer = (top.cost + INSERT, top.audit + "I")
                if role in FOLLOWERS[below] and (rank is None or offer < rank):
                    rank, source = offer, below
            if source is not None:
                self.tops[role] = self.tops[source].then(INSERT, "I", name + ":", source == "")

    def read(self, role: str, text: str, fault: str | None) -> None:
        """Take in one row; ``fault`` is blank, duplicate, truncated or None."""
        extra = KEEP_TRUNCATED if fault == "truncated" else 0
        best: dict[str, tuple] = {below: (top.cost + DELETE, top.audit + "D", below, "D") for below, top in self.tops.items()}
        if fault in (None, "truncated"):
            for below, top in self.tops.items():
                for above in FOLLOWERS[below]:
                    if above == role[:1]:
                        offer = (top.cost + extra, top.audit + "K", below, "K")
                    elif above in WRITTEN_ROLES:
                        offer = (top.cost + REROLE + extra, top.audit + "R", below, "R")
                    else:
                        continue
                    if above not in best or offer[:2] < best[above][:2]:
                        best[above] = offer
        tops = {}
        for above, (cost, _, below, edit) in best.items():
            top = self.tops[below]
            name = {"D": None, "K": role, "R": WRITTEN_ROLES.get(above)}[edit]
            tops[above] = top.then(cost - top.cost, edit, None if name is None else f"{name}:{text}", below == "")
        self.tops = tops
        self._insert()
        if len(self.tops[""].audit) > AUDIT_TAIL:
            common = len(os.path.commonprefix([top.audit for top in self.tops.values()]))
            self.shared.append(self.tops[""].audit[:common])
            self.tops = {role: top._replace(audit=top.audit[common:]) for role, top in self.tops.items()}

    def result(self) -> tuple[int, str, str]:
        """Cost, edits and text digest of the best reading that ends soundly."""
        best = min((self.tops[role] for role in FINAL if role in self.tops), key=lambda top: top[:2])
        return best.cost, "".join(self.shared) + best.audit, best.digest.hexdigest()


class _Conversation:
    """Counts and repair of the rows read so far."""

    def __init__(self, key):
        self.key, self.repair = key, Repair()
        self.first_turn = self.last_turn = self.before = None
        self.turns = self.illegal = 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}

    def read(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        if turn is not None and turn != self.last_turn:
            self.first_turn = turn if self.first_turn is None else self.first_turn
            self.last_turn, self.turns = turn, self.turns + 1
        if fault:
            self.faults[fault] += 1
        if self.before is not None and self.before + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.before = role[:1]
        self.repair.read(role, text, fault)

    def report(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.key, gaps, *self.faults.values(), self.illegal, *self.repair.result())


def _reports(batches):
    now, done = None, []
    for batch in batches:
        for key, *row in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.key != key:
                done += [now.report()] if now else []
                now = _Conversation(key)
            now.read(*row)
        if done:
            yield _batch(done, batch.schema.field(0).type)
            done = []
    if now:
        yield _batch([now.report()], batch.schema.field(0).type)


def _batch(rows: list[tuple], key_type: pa.DataType) -> pa.RecordBatch:
    types = [key_type, *[pa.int64()] * 6, pa.string(), pa.string()]
    names = ["_key", *[part.split()[0] for part in REPORT.split(", ")]]
    return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)


def repair_conversations(rows: DataFrame, key_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that make it sound.

    Rows are taken by turn, those without a turn first, and rows of the same
    turn by role and text.  A null role or text counts as one space; rows with
    a null key are one conversation.  A row has at most one fault: ``blank``
    (no text), ``duplicate`` (role and text stand earlier in the conversation)
    or ``truncated`` (the text does not end with a full stop, exclamation or
    question mark).  Blank and duplicate rows must go, and a row keeps its role
    only if that begins with s, u or a and fits there.

    Gives the key and ``gaps`` (turn numbers missing between the first and the
    last), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring
    roles that may not follow each other), ``cost``, ``audit`` (one letter per
    edit in order: Keep, Rerole, Delete, Insert) and ``repaired_sha256`` (of
    the repaired turns as ``role:text`` lines).  An empty table gives an empty
    result.
    """
    source = rows.select(
        F.col(key_col).alias("_key"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text")).repartition("_key")
    kind = source.schema["_key"].dataType.simpleString()
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    earlier = F.row_number().over(Window.partitionBy("_key", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("_earlier"), "duplicate")
             .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), "truncated"))
    read = source.withColumn("_earlier", earlier).select("_key", "turn", "role", "text", fault.alias("fault"))
    return read.sortWithinPartitions("_key", *order).mapInArrow(_reports, f"_key {kind}, {REPORT}").withColumnRenamed("_key", key_col)
