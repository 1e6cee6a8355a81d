"""Repair conversations whose turns are lost, repeated, cut off or given the wrong role.

A sound conversation is a system turn, if any, and then pairs of a user's and an
assistant's turn. A generalised LR parser reads the turns as they are and follows all
repairs at once: keep, delete or rerole a turn, or insert an empty one. Parses with the
same top of the stack can only go on alike, so they merge into the one with the least
(cost, audit). A finished pair is reduced, which leaves four possible tops, however long
the conversation is. What all parses have in common is given out at once, so a long
conversation isn't held in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Costs of the edits; keeping or reroling a cut-off turn costs CUT_OFF more.
DELETE, REROLE, INSERT, CUT_OFF = 4, 3, 3, 3

#: The parser's tables: by the top of the stack, the initials it takes and the next top.
TAKES = {"start": {"s": "system", "u": "user"}, "system": {"u": "user"}, "user": {"a": "pairs"}, "pairs": {"u": "user"}}
ACCEPTED = ("start", "pairs")
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")

#: Turns after which the parser looks for what its parses have in common.
SETTLE_AFTER = 1000

NOT_BLANK, WHOLE = r"[^\x20\x09-\x0D]", r"[.!?][\x20\x09-\x0D]*\z"


@dataclass(eq=False, slots=True)
class Parse:
    """A node of the graph-structured stack: the best way to this top after some turns."""

    top: str
    cost: int
    before: Parse | None
    edits: str  # the edits of the last turn, with insertions before it
    turn: tuple[str, str] | None  # its role and text


def _made(top: str) -> str:
    """The initial of the role that a made-up or changed turn can have here."""
    return next(role for role in TAKES[top] if role in ROLES)


def read_turn(parses: list[Parse], role: str, text: str, fault: str | None) -> list[Parse]:
    """Continue all parses with one turn.

    Parses are ordered by their audits. Each has one letter per turn and no insertion at
    its end, so none begins with another, and the order outlives what is added.
    """
    best: dict[str, tuple] = {}

    def offer(top: str, cost: int, place: int, edits: str) -> None:
        if top not in best or (cost, place, edits) < best[top]:
            best[top] = (cost, place, edits)

    more = CUT_OFF if fault == "truncated" else 0
    for place, parse in enumerate(parses):
        offer(parse.top, parse.cost + DELETE, place, "D")
        if fault in ("blank", "duplicate"):
            continue
        top, cost = parse.top, parse.cost + more
        for inserted in ("", "I"):
            if role[:1] in TAKES[top]:
                offer(TAKES[top][role[:1]], cost, place, inserted + "K")
            offer(TAKES[top][_made(top)], cost + REROLE, place, inserted + "R")
            top, cost = TAKES[top][_made(top)], cost + INSERT
    # From any top, one deletion and one insertion lead on to whatever another top takes.
    most = min(best.values())[0] + DELETE + INSERT
    merged = sorted(((top, found) for top, found in best.items() if found[0] <= most), key=lambda x: x[1][1:])
    return [Parse(top, cost, parses[place], edits, (role, text)) for top, (cost, place, edits) in merged]


def finish(parses: list[Parse]) -> Parse:
    """The cheapest parse after inserting what is still missing."""
    ends = []
    for place, parse in enumerate(parses):
        top, missing = parse.top, 0
        while top not in ACCEPTED:
            top, missing = TAKES[top][_made(top)], missing + 1
        ends.append((parse.cost + INSERT * missing, place, "I" * missing, top))
    cost, place, edits, top = min(ends)
    return Parse(top, cost, parses[place], edits, None)


def settled(parses: list[Parse]) -> Parse:
    """The last node that all parses have in common."""
    while any(parse is not parses[0] for parse in parses):
        parses = [parse.before for parse in parses]
    return parses[0]


def edited(last: Parse, since: Parse) -> Iterator[tuple[str, str | None, str | None]]:
    """(edit, role, text) from one node to a later one; deleted turns have no role."""
    path = []
    while last is not since:
        path.append(last)
        last = last.before
    for parse in reversed(path):
        top = parse.before.top
        for edit in parse.edits:
            if edit == "D":
                yield edit, None, None
                continue
            initial = parse.turn[0][:1] if edit == "K" else _made(top)
            top = TAKES[top][initial]
            yield edit, parse.turn[0] if edit == "K" else ROLES[initial], "" if edit == "I" else parse.turn[1]


def repair(turns: Iterator[tuple[str, str, str | None]]) -> Iterator[tuple[str, str | None, str | None, int]]:
    """The edits that make (role, text, fault) turns a sound conversation, as
    (edit, role, text, cost); the total cost stands in the last row, which has no edit."""
    start = Parse("start", 0, None, "", None)
    parses, given = [start], start
    for i, turn in enumerate(turns, 1):
        parses = read_turn(parses, *turn)
        if i % SETTLE_AFTER == 0:
            common = settled(parses)
            yield from ((*edit, 0) for edit in edited(common, given))
            given, common.before = common, None  # nothing before it is needed again
    end = finish(parses)
    yield from ((*edit, 0) for edit in edited(end, given))
    yield "", None, None, end.cost


def with_faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault), each conversation in order within one partition.

    The first fault of a turn counts: `blank`, `duplicate` (an earlier turn has its role and
    text), `truncated` (its last visible character ends no sentence).
    """
    own = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    visible = F.coalesce(F.regexp_like("text", F.lit(NOT_BLANK)), F.lit(False))
    fault = F.when(~visible, "blank").when(again, "duplicate").when(~F.regexp_like("text", F.lit(WHOLE)), "truncated")
    return own.withColumn("fault", fault).sortWithinPartitions("conv_id", "turn", "role", "text")


def _by_conversation(turns: DataFrame, work: Callable[[int, Iterator[dict]], Iterator[dict]], schema: str, types: pa.Schema) -> DataFrame:
    """Run `work` on the turns of each conversation, as they stream through a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
        found, size = [], 0
        for conv_id, own in groupby(rows, itemgetter("conv_id")):
            for row in work(conv_id, own):
                found.append(row)
                size += 1000 + sum(len(x) for x in row.values() if isinstance(x, str))
                if size > 4 << 20:
                    yield pa.RecordBatch.from_pylist(found, types)
                    found, size = [], 0
        if found:
            yield pa.RecordBatch.from_pylist(found, types)

    return with_faults(turns).mapInArrow(run, schema)


def _for_parser(own: Iterator[dict]) -> Iterator[tuple[str, str, str | None]]:
    return ((row["role"] or "", row["text"] or "", row["fault"]) for row in own)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations as (conv_id, place, role, text), places from 0.

    Takes turns(conv_id, turn, role, text) in the order of `turn`, NULL first; turns with
    equal numbers go by role and text. A turn without text is blank and goes; one without a
    role gets a role or goes. A NULL conv_id is a conversation too. Other columns are ignored.
    """

    def work(conv_id: int, own: Iterator[dict]) -> Iterator[dict]:
        place = 0
        for _, role, text, _ in repair(_for_parser(own)):
            if role is not None:
                yield {"conv_id": conv_id, "place": place, "role": role, "text": text}
                place += 1

    types = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _by_conversation(turns, work, "conv_id long, place long, role string, text string", types)


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """What ails each conversation and what its repair costs, one row per conv_id of
    `conversations`.

    Counts: `gaps` (missing turn numbers), `blank`, `duplicate`, `truncated`, `illegal`
    (neighbours whose roles can't follow each other), `cost`. `audit` has a letter for each
    edit (Keep, Rerole, Delete, Insert), and `repaired_sha256` is the digest of the repaired
    turns as lines `role:text`. A conversation without turns has zeros, an empty audit and
    the digest of nothing. See `repaired_turns` for the order of turns and NULLs.
    """

    def work(conv_id: int, own: Iterator[dict]) -> Iterator[dict]:
        counts, numbers, last = dict.fromkeys(COUNTS, 0), [], {}

        def watched() -> Iterator[dict]:
            for row in own:
                if row["fault"]:
                    counts[row["fault"]] += 1
                if last and (last["role"] or "")[:1] + (row["role"] or "")[:1] not in LEGAL_PAIRS:
                    counts["illegal"] += 1
                if row["turn"] is not None:
                    if numbers:
                        counts["gaps"] += max(0, row["turn"] - numbers[0] - 1)
                    numbers[:] = [row["turn"]]
                last.update(role=row["role"])
                yield row

        digest, audit, between = hashlib.sha256(), [], b""
        for edit, role, text, cost in repair(_for_parser(watched())):
            audit.append(edit)
            counts["cost"] += cost
            if role is not None:
                digest.update(between + f"{role}:{text}".encode())
                between = b"\n"
        yield {"conv_id": conv_id, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    types = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in COUNTS), ("audit", pa.string()), ("repaired_sha256", pa.string())])
    schema = ", ".join(["conv_id long", *(f"{c} long" for c in COUNTS), "audit string", "repaired_sha256 string"])
    found = _by_conversation(turns, work, schema, types).withColumnRenamed("conv_id", "__id")
    every = conversations.select("conv_id").distinct()
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(found, F.col("conv_id").eqNullSafe(F.col("__id")), "left").select("conv_id", *(F.coalesce(c, F.lit(x)).alias(c) for c, x in nothing.items()))
