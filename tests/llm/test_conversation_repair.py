"""Conversation repair against all ways of repairing short conversations."""

from __future__ import annotations

import hashlib
import itertools
import re

import numpy as np

from dimtrail.llm import conversation_repair as cr

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns):
    """The least (cost, audit) and its repaired turns, by trying every edit of every turn."""
    options = []
    for role, text, fault in turns:
        here = [(cr.DELETE, "D", [])]
        if fault not in ("blank", "duplicate"):
            more = cr.CUT_OFF if fault == "truncated" else 0
            here += [(more, "K", [(role, text)])] + [(cr.REROLE + more, "R", [(x, text)]) for x in ("user", "assistant")]
        options.append(here)
    most = 2 if len(turns) < 3 else 1
    between = [(cr.INSERT * n, "I" * n, [(x, "") for x in roles]) for n in range(most + 1) for roles in itertools.product(("user", "assistant"), repeat=n)]
    steps = [between]
    for here in options:
        steps += [here, between]
    found = []
    for chosen in itertools.product(*steps):
        made = [turn for _, _, turns in chosen for turn in turns]
        if SOUND.fullmatch("".join(role[:1] or "?" for role, _ in made)):
            found.append((sum(cost for cost, _, _ in chosen), "".join(edit for _, edit, _ in chosen), made))
    return min(found, key=lambda x: x[:2])


def test_cheapest_repair():
    # Roles and faults made up for this test.
    kinds = [("user", None), ("assistant", None), ("system", None), ("tool", None), ("user", "blank"), ("assistant", "truncated"), ("user", "truncated")]
    for n in range(4):
        for chosen in itertools.product(kinds, repeat=n):
            turns = [(role, f"t{i}", fault) for i, (role, fault) in enumerate(chosen)]
            *edits, last = cr.repair(iter(turns))
            cost, audit, made = all_repairs(turns)
            assert (last[3], "".join(x[0] for x in edits)) == (cost, audit), turns
            assert [x[1:3] for x in edits if x[1] is not None] == made


def test_long_conversation_is_given_out_early(monkeypatch):
    rng = np.random.default_rng(3)
    turns = [(str(rng.choice(["user", "assistant", "system"])), "x", str(rng.choice(["truncated", "blank", ""])) or None) for _ in range(5_000)]
    early = list(cr.repair(iter(turns)))
    monkeypatch.setattr(cr, "SETTLE_AFTER", 10**9)
    assert early == list(cr.repair(iter(turns)))
    read = []
    monkeypatch.setattr(cr, "SETTLE_AFTER", 100)
    next(cr.repair(read.append(1) or turn for turn in turns))
    assert len(read) <= 200


def report_of(rows):
    """What the report says of one conversation of (turn, role, text)."""
    seen, turns, counts = set(), [], dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    rows = sorted(rows, key=lambda r: tuple((x is not None, x or 0 if i == 0 else x or "") for i, x in enumerate(r)))
    for _, role, text in rows:
        visible = (text or "").strip(" \t\n\v\f\r")
        fault = "blank" if not visible else "duplicate" if (role, text) in seen else None if visible[-1] in ".!?" else "truncated"
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        turns.append((role or "", text or "", fault))
    numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, audit, made = all_repairs(turns)
    return (gaps, *counts.values(), illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in made).encode()).hexdigest())


def test_report(spark):
    rng = np.random.default_rng(11)
    # Turns made up for this test, with NULLs, repeats and shared turn numbers.
    pick = lambda *values: values[rng.integers(len(values))]
    rows = [
        (conv, pick(None, 1, 2, 3, 7), pick("user", "assistant", "system", None, ""), pick("Yes.", "No", " ", None, "Why? \n", "Größe!\v", "a\nb"), "clash")
        for conv in (*range(60), None) for _ in range(rng.integers(1, 5))
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    ids = spark.createDataFrame([(i,) for i in (*range(61), None, 3)], "conv_id long")
    got = {row[0]: tuple(row)[1:] for row in cr.repair_report(turns, ids).collect()}
    assert got == {conv: report_of([r[1:4] for r in rows if r[0] == conv]) for conv in (*range(61), None)}

    places = cr.repaired_turns(turns).collect()
    for conv, found in got.items():
        own = sorted((r.place, f"{r.role}:{r.text}") for r in places if r.conv_id == conv)
        assert hashlib.sha256("\n".join(line for _, line in own).encode()).hexdigest() == found[-1]
    assert cr.repair_report(turns.limit(0), ids.limit(0)).count() == 0
