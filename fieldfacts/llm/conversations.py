"""Cheapest repair of conversations whose turns are missing, doubled, empty or out of turn.

A whole conversation is an optional system turn and then user and assistant in turn, the
assistant last. Every turn can be kept, given the other role or deleted, and empty turns can be
inserted. A Viterbi search over the four states between turns finds the cheapest edits.

The search reads the turns as a stream. Its survivors, the best edits that lead to each state, are
leaves of a tree of choices. As soon as they share their first choice, it is final and its turn
is given out; a choice that no survivor builds on is dropped. So memory holds only the
undecided turns, however long the conversation is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
# States: nothing yet, after the system turn, after a user turn, after an assistant turn. For each
# state and initial of a kept turn: empty turns to insert before it, and the next state.
MOVES = [{"s": (0, 1), "u": (0, 2), "a": (1, 3)}, {"u": (0, 2), "a": (1, 3)},
         {"u": (1, 2), "a": (0, 3)}, {"u": (0, 2), "a": (1, 3)}]
# Empty turns that complete the conversation from each state.
ENDING = [0, 2, 1, 0]
# Any state can take the place of another for two insertions at most, so dearer survivors can't win.
DEAREST = 2 * INSERT
LEGAL = {"su", "ua", "au"}
REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_BATCH_BYTES = 4 << 20


class Choice:
    """Edits up to and including one turn; ``heirs`` are the choices that build on it."""

    __slots__ = ("parent", "edits", "turn", "heirs")

    def __init__(self, parent: Choice | None, edits: str = "", turn: tuple[str, str] | None = None):
        self.parent, self.edits, self.turn, self.heirs = parent, edits, turn, set()


class Repair:
    """The search over one conversation; ``add`` and ``finish`` give out turns once they are certain."""

    def __init__(self):
        self.root = Choice(None)
        # Cost and last choice by state, in the order of their whole edit strings. No such string begins
        # another one, as all end with a turn's own edit. So what follows can't change their order.
        self.survivors = [(0, 0, self.root)]
        self.deleted = 0
        self.state, self.edits = 0, ""

    def add(self, role: str, text: str, faulty: bool, cut_short: bool) -> Iterator[tuple[str, str, str]]:
        """Take the next turn; ``faulty`` ones must be deleted."""
        if faulty:
            self.deleted += 1  # the same for all survivors
            return
        before, turn, extra = "D" * self.deleted, (role, text), CUT_SHORT * cut_short
        found: dict[int, tuple] = {}
        for rank, (cost, state, choice) in enumerate(self.survivors):
            options = [(cost + DELETE, "D", state)]
            for initial, (missing, after) in MOVES[state].items():
                if initial == role[:1]:
                    options.append((cost + extra + INSERT * missing, "I" * missing + "K", after))
                elif initial != "s":
                    options.append((cost + extra + INSERT * missing + REROLE, "I" * missing + "R", after))
            for total, edits, after in options:
                option = (total, rank, edits, choice)
                if after not in found or option[:3] < found[after][:3]:
                    found[after] = option
        self.deleted = 0
        dearest = min(option[0] for option in found.values()) + DEAREST
        old, self.survivors = self.survivors, []
        for after, (total, _, edits, choice) in sorted(found.items(), key=lambda item: item[1][1:3]):
            if total <= dearest:
                heir = Choice(choice, before + edits, None if edits == "D" else turn)
                choice.heirs.add(heir)
                self.survivors.append((total, after, heir))
        for _, _, choice in old:
            while not choice.heirs and choice.parent:
                choice.parent.heirs.discard(choice)
                choice = choice.parent
        yield from self._certain()

    def _certain(self) -> Iterator[tuple[str, str, str]]:
        while len(self.root.heirs) == 1:
            self.root = self.root.heirs.pop()
            self.root.parent = None
            yield from self._apply(self.root.edits, self.root.turn)

    def _apply(self, edits: str, turn: tuple[str, str] | None) -> Iterator[tuple[str, str, str]]:
        """Repaired turns as edits since the last one, role and text."""
        kept = edits.lstrip("D")
        self.edits += edits[:len(edits) - len(kept)]
        for edit in kept:
            role, text = ("assistant" if self.state == 2 else "user"), ""
            if edit != "I":
                role, text = (turn[0] if edit == "K" else role), turn[1]
            self.state = MOVES[self.state][role[:1]][1]
            yield self.edits + edit, role, text
            self.edits = ""

    def finish(self) -> tuple[int, list[tuple[str, str, str]]]:
        """Cost of the open choices' cheapest end, and the last turns; ``edits`` keeps final deletions."""
        cost, _, state, choice = min((cost + INSERT * ENDING[state], rank, state, choice)
                                     for rank, (cost, state, choice) in enumerate(self.survivors))
        path = []
        while choice is not self.root:
            path.append(choice)
            choice = choice.parent
        turns = [turn for step in reversed(path) for turn in self._apply(step.edits, step.turn)]
        return cost, turns + list(self._apply("D" * self.deleted + "I" * ENDING[state], None))


def _repaired(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Repair the conversations of one task, whose turns come in order."""
    out: list[tuple] = []
    size = 0
    conversation, repair, report, place, last_role, turns = None, None, {}, 0, None, []

    def packed() -> pa.RecordBatch:
        nonlocal out, size
        columns = zip(*out) if out else [[]] * len(schema)
        batch = pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)
        out, size = [], 0
        return batch

    def give(found) -> None:
        nonlocal place, size
        for edits, role, text in found:
            place += 1
            out.append((conversation, place, edits, role, text, None))
            size += len(text) + len(edits) + 64

    def close() -> None:
        cost, found = repair.finish()
        give(found)
        if turns:
            report["gaps"] = turns[1] - turns[0] + 1 - turns[2]
        report["cost"] = cost + DELETE * (report["blank"] + report["duplicate"])
        out.append((conversation, place + 1, repair.edits, None, None, report))

    for batch in batches:
        for key, turn, role, text, copy in zip(*(column.to_pylist() for column in batch.columns)):
            if repair is None or key != conversation:
                if repair:
                    close()
                conversation, repair, report, place, last_role, turns = key, Repair(), dict.fromkeys(REPORT, 0), 0, None, []
            if turn is not None:
                # First, last and number of the distinct turn numbers, which come in order.
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if last_role is not None:
                report["illegal"] += last_role[:1] + role[:1] not in LEGAL
            last_role, words = role, text.rstrip(BLANKS)
            fault = "blank" if not words else "duplicate" if copy > 1 else "truncated" if words[-1] not in ".!?" else None
            if fault:
                report[fault] += 1
            give(repair.add(role, text, fault in ("blank", "duplicate"), fault == "truncated"))
            if size > _BATCH_BYTES:
                yield packed()
    if repair:
        close()
    yield packed()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repaired turns of every conversation, each with the edits that led to it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. The result has the repaired turns in order of
    ``place`` with ``role``, ``text`` and ``edits``: K (kept), R (other role), I (inserted), after a D for each
    turn deleted since the turn before. Each conversation ends with a row without role that has the last
    deletions and a ``report``: missing turn numbers (``gaps``), turns that are ``blank``, ``duplicate`` (role and
    text seen earlier) or ``truncated`` (no full stop, question or exclamation mark at the end), neighbours
    out of turn (``illegal``) and the ``cost``. Among equally cheap repairs the first in ASCII order is taken.

    Turns come in order of their number, nulls first, equal numbers by role and text. Null roles and
    texts count as empty; a turn without one of the three roles' initials can't be kept as it is. Turns
    with a null ``conv_id`` are one conversation. Repeated rows are duplicates. Further columns are ignored.
    An empty table gives no rows.

    The rows of one conversation are read by one task, as a stream that is never held as a whole; they
    stay together and in order in the result's partitions.
    """
    rows = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    ordered = rows.withColumn("copy", F.row_number().over(copies)).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
    report = ", ".join(f"{name}: bigint" for name in REPORT)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        schema = pa.schema([("conv_id", first.schema.field(0).type), ("place", pa.int64()), ("edits", pa.string()), ("role", pa.string()),
                            ("text", pa.string()), ("report", pa.struct([(name, pa.int64()) for name in REPORT]))])

        def again():
            yield first
            yield from batches
        yield from _repaired(again(), schema)

    return ordered.mapInArrow(run, f"conv_id {kind}, place bigint, edits string, role string, text string, report struct<{report}>")


def summarize_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`, taken as it comes from there.

    Returns ``conv_id``, the report's columns, ``audit`` (all edits) and ``repaired_sha256`` over the lines
    ``role:text`` of the repaired turns.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, audit, first = hashlib.sha256(), [], True
        for batch in batches:
            done = []
            for key, edits, role, text, report in zip(*(column.to_pylist() for column in batch.columns)):
                audit.append(edits)
                if report is None:
                    digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                    first = False
                else:
                    done.append((key, *(report[name] for name in REPORT), "".join(audit), digest.hexdigest()))
                    digest, audit, first = hashlib.sha256(), [], True
            types = [batch.schema.field(0).type, *[pa.int64()] * len(REPORT), pa.string(), pa.string()]
            columns = list(zip(*done)) or [[]] * len(types)
            yield pa.record_batch([pa.array(list(c), t) for c, t in zip(columns, types)],
                                  names=["conv_id", *REPORT, "audit", "repaired_sha256"])

    columns = ", ".join(f"{name} bigint" for name in REPORT)
    return repaired.select("conv_id", "edits", "role", "text", "report").mapInArrow(
        run, f"conv_id {kind}, {columns}, audit string, repaired_sha256 string")
