"""Repair of conversations whose turns were lost, repeated, cut short or given the wrong role.

A well-formed conversation may open with a system turn, then user and assistant take turns and the
assistant has the last word.  Every turn is kept, given the other role or deleted, and missing turns are
put in, at the least total cost.  The cheapest edits are found by Hirschberg's method: the cost of reaching
each of four states from the front and from the back is added up mid-conversation, the best state there
is fixed, and both halves are solved alike.  That needs one byte a turn, not a table of all states.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polycast.session import materialize

SPACES = " \t\n\x0b\f\r"
REROLE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
#: What the turns so far end with: nothing yet, system, user, assistant.  Which role may come next in each case.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
NAMES = {USER: "user", ASSISTANT: "assistant"}
FAR = 1 << 60

#: Cost of ending the conversation in each state, and the turns put in for that.
ENDING = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))


def _alternate(state: int) -> int:
    """The state after a user or assistant turn that is put in or given its role."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def moves(kind: str) -> tuple[tuple[int, int, int, str], ...]:
    """Ways over one turn: (state before, state after, cost, edits), cheapest and first in ASCII order for each pair.

    ``kind`` is ``b`` (blank) or ``d`` (seen before), which must go, or else the first letter of the role,
    ``o`` for any other role, in upper case if the text is cut short.
    """
    best: dict[tuple[int, int], tuple[int, str]] = {}

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        best[before, after] = min(best.get((before, after), (FAR, "")), (cost, edits))

    for before in FOLLOWS:
        state = before
        for added in range(3):
            cost, edits = added * INSERT, "I" * added
            offer(before, state, cost + DELETE, edits + "D")
            if kind not in "bd":
                cost += CUT_SHORT * kind.isupper()
                offer(before, _alternate(state), cost + REROLE, edits + "R")
                if kind.lower() in FOLLOWS[state]:
                    offer(before, FOLLOWS[state][kind.lower()], cost, edits + "K")
            state = _alternate(state)
    return tuple((*ends, *found) for ends, found in best.items())


@lru_cache(maxsize=1 << 16)
def _forward(costs: tuple[int, ...], ranks: tuple[int, ...], kind: str) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """Costs of reaching each state after one more turn, and the ASCII order of the edits that do so.

    Costs come back relative to the least one, which is returned first; so few different vectors occur.
    """
    best = [(FAR, 0, "")] * 4
    for before, after, cost, edits in moves(kind):
        if costs[before] < FAR:
            best[after] = min(best[after], (costs[before] + cost, ranks[before], edits))
    least = min(best)[0]
    order = sorted(range(4), key=lambda s: best[s][1:])
    return least, tuple(c - least if c < FAR else FAR for c, _, _ in best), tuple(order.index(s) for s in range(4))


@lru_cache(maxsize=1 << 16)
def _backward(costs: tuple[int, ...], kind: str) -> tuple[int, ...]:
    """Relative costs of going on from each state before a turn, given those after it."""
    best = [FAR] * 4
    for before, after, cost, _ in moves(kind):
        best[before] = min(best[before], costs[after] + cost)
    least = min(best)
    return tuple(c - least if c < FAR else FAR for c in best)


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else FAR for s in range(4))


def _reach(kinds: str, start: int) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    total, costs, ranks = 0, _only(start), (0, 1, 2, 3)
    for kind in kinds:
        least, costs, ranks = _forward(costs, ranks, kind)
        total += least
    return total, costs, ranks


def _between(kinds: str, start: int, end: int) -> str:
    """The cheapest edits that lead from one state to another, first in ASCII order among equals."""
    if len(kinds) == 1:
        return next(edits for before, after, _, edits in moves(kinds) if (before, after) == (start, end))
    middle = len(kinds) // 2
    _, front, ranks = _reach(kinds[:middle], start)
    back = _only(end)
    for kind in reversed(kinds[middle:]):
        back = _backward(back, kind)
    crossing = min(range(4), key=lambda s: (front[s] + back[s], ranks[s]))
    return _between(kinds[:middle], start, crossing) + _between(kinds[middle:], crossing, end)


@lru_cache(maxsize=1 << 14)
def _short(kinds: str) -> tuple[int, str]:
    total, costs, ranks = _reach(kinds, START)
    end = min(range(4), key=lambda s: (costs[s] + ENDING[s][0], ranks[s]))
    return total + costs[end] + ENDING[end][0], (_between(kinds, START, end) if kinds else "") + ENDING[end][1]


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Least cost and its edits, a letter each: Keep, Rerole, Delete, Insert.  See :func:`moves` for ``kinds``."""
    return _short(kinds) if len(kinds) <= 64 else _short.__wrapped__(kinds)


PLAN = ("conv_id {id}, n_turns long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string")


class _Conversation:
    """Gathers a conversation's turns in order, a letter or two each."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.kinds, self.illegal = conv_id, [], 0
        self.initial = self.turn = self.first_turn = None
        self.turns = 0

    def add(self, turn: int | None, initial: str, kind: str, copies: int) -> None:
        if turn is not None and turn != self.turn:
            self.turns, self.turn = self.turns + 1, turn
            self.first_turn = turn if self.first_turn is None else self.first_turn
        if self.initial is not None:
            self.illegal += self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.illegal += copies - 1
        self.kinds.append(kind + ("b" if kind == "b" else "d") * (copies - 1))

    def plan(self) -> tuple:
        kinds = "".join(self.kinds)
        cost, audit = cheapest_edits(kinds)
        gaps = self.turn - self.first_turn + 1 - self.turns if self.turns else 0
        cut = sum(map(kinds.count, "SUAO"))
        return self.conv_id, len(kinds), gaps, kinds.count("b"), kinds.count("d"), cut, self.illegal, cost, audit


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_one, done = None, []
    for batch in batches:
        for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns)):
            if open_one is None or open_one.conv_id != conv_id:
                done += [open_one.plan()] if open_one else []
                open_one = _Conversation(conv_id)
            open_one.add(*turn)
        if done:
            yield _batch(done)
            done = []
    if open_one:
        yield _batch([open_one.plan()])


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [part.split()[0] for part in PLAN.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], names=names)


def _described(turns: DataFrame) -> DataFrame:
    """Every turn with what orders it: turn, role and text; a digest stands for a long text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    turns = turns.where(F.col("conv_id").isNotNull())
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.substring(text, 1, 16).alias("head"), F.unhex(F.md5(F.concat_ws("\0", role, text))).alias("digest"))


ORDER = ["turn", "role", "head", "digest"]


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation of ``turns`` (conv_id, turn, role, text; other columns are not used).

    One row per conversation: n_turns, gaps (missing turn numbers), blank, duplicate and truncated (each turn counts
    for its first fault), illegal (neighbours whose roles may not follow each other), cost, and audit, the edits'
    first letters in order.  Turns are taken by turn number, without one first; then by role and text.  A null role
    or text counts as one space, so such a text is blank.  Copies of a turn are counted before any shuffle of
    conversations.  What travels is the turns' digests, not their texts; a conversation's edits are one value and are
    found in one task.  Turns without a conv_id are left out; no turns give no rows.
    """
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    copies = _described(turns).select(
        "conv_id", *ORDER, initial.alias("initial"),
        F.when(last == "", "b").when(last.isin(".", "!", "?"), letter).otherwise(F.upper(letter)).alias("kind"),
    ).groupBy("conv_id", *ORDER, "initial", "kind").agg(F.count("*").alias("copies"))
    # The earliest turn with a text is not a duplicate; a struct puts a missing turn number first.
    first = copies.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"))
    kind = F.when((F.col("kind") != "b") & ~F.struct("turn").eqNullSafe(F.col("first")), "d").otherwise(F.col("kind"))
    known = copies.join(first, ["conv_id", "digest"]).withColumn("kind", kind).repartition("conv_id")
    ordered = known.sortWithinPartitions("conv_id", *ORDER).select("conv_id", "turn", "initial", "kind", "copies")
    return ordered.mapInArrow(_plan, PLAN.format(id=turns.schema["conv_id"].dataType.simpleString()))


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of conversations in order, each led by a row with its edits -> its repaired turns."""
    edits, at, state, position, conv_id = "", 0, START, 0, None
    for batch in batches:
        out: list[tuple] = []

        def put(edit: str, role: str, text: str) -> None:
            nonlocal position, state
            out.append((conv_id, position, edit, role, text))
            position += 1
            state = FOLLOWS[state][role[0]]

        def insert() -> None:
            nonlocal at
            while edits[at : at + 1] == "I":
                put("I", NAMES[_alternate(state)], "")
                at += 1

        for next_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                conv_id, edits, at, state, position = next_id, audit, 0, START, 0
                continue
            insert()
            if edits[at] != "D":
                put(edits[at], role if edits[at] == "K" else NAMES[_alternate(state)], text)
            at += 1
            if at + 2 >= len(edits):
                # Only turns that are put in can follow the last one.
                if set(edits[at:]) <= {"I"}:
                    insert()
        columns = zip(*out) if out else ((),) * 5
        types = [batch.schema.field(0).type, pa.int64(), pa.string(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["conv_id", "position", "edit", "role", "text"])


def repair(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired turns: conv_id, position (from 0), edit (K, R or I), role and text.

    ``repairs`` comes from :func:`plan_repairs` for the same turns.  Texts are shuffled once, by conversation, and
    pass through in order, so a task holds one batch of them at a time.  Rows of a conversation stay in order.
    """
    rows = _described(turns).select("conv_id", F.lit(None).cast("string").alias("audit"), "text", *ORDER)
    plans = repairs.select("conv_id", "audit")
    both = plans.unionByName(rows, allowMissingColumns=True).withColumn("is_turn", F.col("audit").isNull())
    ordered = both.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", *ORDER)
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(
        _apply, f"conv_id {conv_id}, position long, edit string, role string, text string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_id, digest, done = None, None, []
    for batch in batches:
        for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if digest is None or conv_id != open_id:
                done += [(open_id, digest.hexdigest())] if digest else []
                open_id, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "replace"))
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["conv_id", "repaired_sha256"])
            done = []
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([open_id]), pa.array([digest.hexdigest()])], names=["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cost, edits and the SHA-256 of the repaired ``role:text`` lines for every conv_id of ``conversations``.

    A conversation of which ``turns`` holds nothing gets zeros, no edits and the digest of an empty text.
    """
    repairs = materialize(plan_repairs(turns), "repairs")
    conv_id = turns.schema["conv_id"].dataType.simpleString()
    digests = repair(turns, repairs).select("conv_id", "role", "text").mapInArrow(
        _digest, f"conv_id {conv_id}, repaired_sha256 string")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    joined = conversations.select("conv_id").distinct().join(repairs, "conv_id", "left").join(digests, "conv_id", "left")
    return joined.select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts],
                         F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
