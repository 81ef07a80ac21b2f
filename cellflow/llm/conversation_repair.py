"""Repair of conversation structure with the cheapest edits.

A conversation should be an optional system turn, then pairs of a user's and an assistant's turn. Rows are
kept (K), given the other role (R) or deleted (D), and turns without text are inserted (I):

=================================================  ====
K                                                     0
R to user or assistant                                2
D; blank and repeated rows must be deleted            3
I of an empty user or assistant turn                  2
each row that stays although its text breaks off     +1
=================================================  ====

Of the cheapest ways, the one whose letters come first in ASCII order is taken. A dynamic programme finds it:
going backwards, it computes what the rest costs from each state. It keeps these costs only at checkpoints,
one in each square root of the rows; going forwards, it computes one block of them again at a time and
emits the least letter that wastes nothing. A task so holds one byte for each row of a conversation, and streams
the texts past the edits in a second pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: What the turns so far end with: nothing yet, a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
#: A row's code is its role (by initial: s, u, a, others) plus four times its fault.
SOUND, TRUNCATED, BLANK, DUPLICATE = range(4)
ROLES = "sua"
BLANKS = " \t\n\v\f\r"
#: First characters of a text by which rows of one turn and role are ordered; a hash decides between equal ones.
HEAD = 32

AUDIT_COLUMNS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _after(state: int, role: int) -> int | None:
    """The state after a row that is kept, or None if the row doesn't fit there."""
    fits = {START: (SYSTEM, USER), SYSTEM: (None, USER), USER: (None, None, ASSISTANT), ASSISTANT: (None, USER)}[state]
    return fits[role] if role < len(fits) else None


@cache
def _options(code: int, ahead: tuple[int, ...], state: int) -> list[tuple[int, str, int]]:
    """``(cost of all that follows, letter, next state)`` for each edit of a row, given the costs after it."""
    role, fault = code % 4, code // 4
    out = [(3 + ahead[state], "D", state)]
    if fault < BLANK:
        out.append((2 + fault + ahead[NEXT[state]], "R", NEXT[state]))
        if (kept := _after(state, role)) is not None:
            out.append((fault + ahead[kept], "K", kept))
    return out


def _with_inserts(least: list[int]) -> tuple[int, ...]:
    """Costs if turns may be inserted first; more than two never help."""
    for _ in range(2):
        least = [min(cost, 2 + least[NEXT[state]]) for state, cost in enumerate(least)]
    return tuple(least)


@cache
def _before(code: int, ahead: tuple[int, ...]) -> tuple[int, ...]:
    """Costs from each state before a row, less the least of them, so that few vectors occur."""
    costs = _with_inserts([min(_options(code, ahead, state))[0] for state in range(4)])
    return tuple(cost - min(costs) for cost in costs)


@cache
def _walk(code: int, ahead: tuple[int, ...], state: int) -> tuple[str, int]:
    """The letters up to and including a row's own, and the state after it."""
    costs = _with_inserts([min(_options(code, ahead, s))[0] for s in range(4)])
    letters = ""
    while True:
        tight = [(letter, to) for cost, letter, to in _options(code, ahead, state) if cost == costs[state]]
        if 2 + costs[NEXT[state]] == costs[state]:
            tight.append(("I", NEXT[state]))
        letter, state = min(tight)
        letters += letter
        if letter != "I":
            return letters, state


#: Costs after the last row: a user's turn still needs an answer, a system turn a pair.
END = _with_inserts([0, 99, 99, 0])


def cheapest_edits(codes: bytes) -> str:
    """The edits of one conversation, given its rows' codes."""
    block = isqrt(len(codes)) + 1
    costs, checkpoints = END, {}
    for at in range(len(codes) - 1, -1, -1):
        if (at + 1) % block == 0 or at == len(codes) - 1:
            checkpoints[at // block] = costs          # what follows the last row of the block
        costs = _before(codes[at], costs)
    edits, state = [], START
    for start in range(0, len(codes), block):
        part = codes[start:start + block]
        ahead = [checkpoints[start // block]]
        for code in reversed(part[1:]):
            ahead.append(_before(code, ahead[-1]))
        for code in part:
            letters, state = _walk(code, ahead.pop(), state)
            edits.append(letters)
    return "".join(edits) + {SYSTEM: "II", USER: "I"}.get(state, "")


class _Conversation:
    """What is kept of one conversation while its rows pass by: a byte for each."""

    def __init__(self, conv_id):
        self.conv_id, self.codes, self.turns, self.low, self.high = conv_id, bytearray(), 0, None, None

    def add(self, codes: np.ndarray, turns: np.ndarray) -> None:
        self.codes += codes.tobytes()
        if len(turns):
            self.turns += int(np.count_nonzero(np.diff(turns))) + (turns[0] != self.high)
            self.low, self.high = int(turns[0]) if self.low is None else self.low, int(turns[-1])

    def audit(self) -> tuple:
        codes = np.frombuffer(bytes(self.codes), np.uint8)
        faults, roles = np.bincount(codes // 4, minlength=4), codes % 4
        legal = np.isin(roles[:-1] * 4 + roles[1:], [0 * 4 + 1, 1 * 4 + 2, 2 * 4 + 1])
        edits = cheapest_edits(bytes(self.codes))
        own = np.frombuffer(edits.replace("I", "").encode(), np.uint8)
        stay = int(np.count_nonzero((own != ord("D")) & (codes // 4 == TRUNCATED)))
        cost = 3 * edits.count("D") + 2 * edits.count("I") + 2 * edits.count("R") + stay
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, *(int(faults[f]) for f in (BLANK, DUPLICATE, TRUNCATED)),
                int(len(legal) - legal.sum()), cost, edits)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(HEAD)), F.xxhash64("text")]


def _filled(rows: DataFrame) -> DataFrame:
    return rows.select("conv_id", F.col("turn").cast("long"),
                       *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


def audit_conversations(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults, and the letters of the edits that repair it for the least cost.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``. Rows go by turn, those without one first, then by role and
    text. Each row counts for its first fault: ``blank``, ``duplicate`` (role and text seen before) or ``truncated``
    (the last character isn't ``.``, ``!`` or ``?``). ``gaps`` is the number of turns missing between the first and
    the last, ``illegal`` the number of neighbours whose roles don't follow each other. Null roles and texts
    count as empty; rows without ``conv_id`` form one conversation.
    """
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    small = _filled(rows).select(
        "conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), F.struct(*_order()[1:]).alias("place"),
        F.struct(F.xxhash64("role", "text"), F.xxhash64("text", "role")).alias("content"),
        F.when(last == "", BLANK).when(last.isin(*".!?"), SOUND).otherwise(TRUNCATED).alias("fault")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "content").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(again & (F.col("fault") != BLANK), DUPLICATE).otherwise(F.col("fault"))
    role = F.coalesce(*(F.when(F.col("initial") == r, i) for i, r in enumerate(ROLES)), F.lit(3))
    coded = (small.withColumn("again", again).withColumn("code", (role + 4 * fault).cast("int"))
             .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "place", "again").select("conv_id", "turn", "code"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            done = []
            for conv_id, start, end in _runs(batch.column("conv_id")):
                if now is None or conv_id != now.conv_id:
                    done += [now.audit()] if now else []
                    now = _Conversation(conv_id)
                part = batch.slice(start, end - start)
                now.add(part.column("code").to_numpy(False).astype(np.uint8), part.column("turn").drop_null().to_numpy(False))
            yield _rows(done, batch.schema.field("conv_id").type)
        if now:
            yield _rows([now.audit()], batch.schema.field("conv_id").type)

    return coded.mapInArrow(audit, f"conv_id {kind}, {AUDIT_COLUMNS}")


def _rows(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 8
    types = [kind, *[pa.int64()] * 6, pa.string()]
    names = ["conv_id", *(c.split()[0] for c in AUDIT_COLUMNS.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def _runs(ids: pa.Array) -> Iterator[tuple[object, int, int]]:
    """``(id, start, end)`` of each run of equal ids."""
    if len(ids):
        runs = pc.run_end_encode(ids)
        ends = runs.run_ends.to_pylist()
        yield from zip(runs.values.to_pylist(), [0, *ends], ends, strict=False)


def repaired_conversations(rows: DataFrame, audits: DataFrame) -> DataFrame:
    """``(conv_id, position, edit, role, text)``: the turns after the edits that ``audit_conversations`` found.

    Each conversation lies in one partition, in order.
    """
    filled = _filled(rows)
    edits = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(False).alias("is_row"))
    stream = (edits.unionByName(filled.withColumn("is_row", F.lit(True))).repartition("conv_id")
              .sortWithinPartitions("conv_id", "is_row", *_order()).select("conv_id", "is_row", "role", "text"))
    kind = rows.schema["conv_id"].dataType.simpleString()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, position, before, out = None, "", 0, 0, "", []

        def put(edit: str, role: str | None, text: str) -> None:
            nonlocal position, before
            before = role or ("assistant" if before[:1] == "u" else "user")
            out.append((conv_id, position, edit, before, text))
            position += 1

        for batch in batches:
            kind = batch.schema.field("conv_id").type
            for next_id, is_row, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if not is_row:
                    for _ in edits[at:]:
                        put("I", None, "")
                    conv_id, edits, at, position, before = next_id, text, 0, 0, ""
                    continue
                while edits[at] == "I":
                    put("I", None, "")
                    at += 1
                if edits[at] != "D":
                    put(edits[at], role if edits[at] == "K" else None, text)
                at += 1
            yield _turns(out, kind)
            out.clear()
        for _ in edits[at:]:
            put("I", None, "")
        if out:
            yield _turns(out, kind)

    return stream.mapInArrow(repair, f"conv_id {kind}, position long, edit string, role string, text string")


def _turns(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 5
    types = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                      ["conv_id", "position", "edit", "role", "text"])


def conversation_checksums(turns: DataFrame) -> DataFrame:
    """``(conv_id, sha256)`` over the lines ``role:text`` of each conversation, streamed without holding it.

    ``turns`` is the result of ``repaired_conversations``, whose partitions hold whole conversations in order.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, held = None, None
        for batch in batches:
            done = []
            for next_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 0:
                    done += [(conv_id, held.hexdigest())] if held else []
                    conv_id, held = next_id, hashlib.sha256()
                held.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            yield _sums(done, batch.schema.field("conv_id").type)
        if held:
            yield _sums([(conv_id, held.hexdigest())], batch.schema.field("conv_id").type)

    return turns.select("conv_id", "position", "role", "text").mapInArrow(digest, f"conv_id {kind}, sha256 string")


def _sums(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * 2
    return pa.RecordBatch.from_arrays([pa.array(columns[0], kind), pa.array(columns[1], pa.string())], ["conv_id", "sha256"])
