"""Repair of made-up conversations, compared with trying all edits."""

import hashlib
import random
import re
from functools import lru_cache

import pytest

from polycast.llm import dialogue

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}


def all_repairs(rows):
    """(cost, edits, roles) of every sensible repair of rows (role initial, must go, cut short)."""
    def go(left, roles, cost, edits, added):
        if not re.fullmatch(r"s?(ua)*u?", "".join(r[0] for r in roles)):
            return
        if not left and re.fullmatch(r"(s?(ua)+)?", "".join(r[0] for r in roles)):
            yield cost, edits, roles
        if added < 2:
            for role in ("user", "assistant"):
                yield from go(left, (*roles, role), cost + 2, edits + "I", added + 1)
        if left:
            (role, gone, cut), rest = left[0], left[1:]
            yield from go(rest, roles, cost + 3, edits + "D", 0)
            if not gone:
                yield from go(rest, (*roles, role), cost + cut, edits + "K", 0)
                for other in ("user", "assistant"):
                    yield from go(rest, (*roles, other), cost + 2 + cut, edits + "R", 0)
    yield from go(tuple(rows), (), 0, "", 0)


@lru_cache(maxsize=None)
def expected(rows):
    return min(all_repairs(rows))


@pytest.mark.parametrize("seed", range(3))
def test_cheapest_edits_equal_all_edits_tried(seed):
    pick = random.Random(seed)
    for _ in range(60):
        kinds = "".join(pick.choice("bdsuaoSUAO" if pick.random() < 0.5 else "sua") for _ in range(pick.randint(0, 4)))
        rows = tuple((k.lower() if k.lower() in "sua" else "?", k in "bd", k.isupper()) for k in kinds)
        assert dialogue.cheapest_edits(kinds) == expected(rows)[:2], kinds


def test_long_conversations_cost_what_their_edits_cost():
    pick = random.Random(5)
    kinds = "".join(pick.choices("uasoUAd", k=30_000))
    cost, edits = dialogue.cheapest_edits(kinds)
    letters = [e for e in edits if e != "I"]
    assert len(letters) == len(kinds) and all(e == "D" for e, k in zip(letters, kinds) if k == "d")
    assert cost == sum(COSTS[e] for e in edits) + sum(k.isupper() and e != "D" for e, k in zip(letters, kinds))


def report_by_hand(rows):
    """The same report for one conversation's rows (turn, role, text), by the rules as stated."""
    rows = sorted(((t is not None, t, r or " ", x or " ") for t, r, x in rows), key=lambda r: (r[0], r[1] or 0, *r[2:]))
    seen, facts, texts = set(), [], []
    blank = duplicate = truncated = 0
    for _, _, role, text in rows:
        bare = text.strip(" \t\n\x0b\f\r")
        gone = not bare or (role, text) in seen
        blank, duplicate = blank + (not bare), duplicate + (bool(bare) and gone)
        cut = not gone and bare[-1] not in ".!?"
        truncated += cut
        seen.add((role, text))
        facts.append((role[0] if role[0] in "sua" else "?", gone, cut))
        texts.append((role, text))
    cost, edits, roles = expected(tuple(facts))
    left, names, lines = iter(texts), iter(roles), []
    for e in edits:
        role, text = ("", "") if e == "I" else next(left)
        if e != "D":
            name = next(names)
            lines.append(f"{role if e == 'K' else name}:{text}")
    turns = {t for _, t, _, _ in rows if t is not None}
    initials = [r[2][0] for r in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    return gaps, blank, duplicate, truncated, illegal, cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_of_damaged_conversations(spark):
    """Random made-up turns with nulls, repeats, missing numbers and copies."""
    pick = random.Random(11)
    texts = ["Hello there.", "Why?", "cut sho", " \n", "", None, "Olá! ", "x" * 5000 + ".", "Hello there, again."]
    convs = {c: [(pick.choice([None, 0, 1, 2, 3, 9]), pick.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]),
                  pick.choice(texts)) for _ in range(pick.randint(1, 5))] for c in range(70)}
    rows = [(c, *r, "clash") for c, own in convs.items() for r in own] + [(None, 1, "user", "Lost.", "clash")]
    schema = "conv_id long, turn long, role string, text string, digest string"
    turns = spark.createDataFrame(rows, schema)
    every = spark.createDataFrame([(c,) for c in [*convs, 500]], "conv_id long")
    got = {r[0]: tuple(r)[1:] for r in dialogue.repair_report(turns, every).collect()}
    empty = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {c: report_by_hand(r) for c, r in convs.items()} | {500: empty}
    assert {tuple(r)[1:] for r in dialogue.repair_report(turns.limit(0), every).collect()} == {empty}


def test_repaired_turns_stay_in_order_across_batches(spark):
    """One made-up conversation of many turns, every third one lost."""
    rows = [(1, t, ("user", "assistant")[t % 2], f"Turn {t}.") for t in range(3000) if t % 3]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 100)
    try:
        repairs = dialogue.plan_repairs(turns).persist()
        fixed = dialogue.repair(turns, repairs).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert [r.role[0] for r in fixed] == list("ua") * (len(fixed) // 2)
    kept = [r.text for r in fixed if r.edit != "I"]
    assert kept == sorted(kept, key=lambda t: int(t[5:-1])) and repairs.first().cost > 0
