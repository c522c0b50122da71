"""Repair of conversations whose turns were lost, emptied, cut, repeated or given the wrong role.

A sound conversation starts with at most one system turn, followed by pairs of a user's and an assistant's turn. The
cheapest edits that make one are found by iterative-deepening A*: a depth-first search that tries edits in the order of
their letters, under a cost bound that rises until a path fits. What failed before is remembered as a lower bound
of the cost from there, so the first path found is the cheapest, and the first of those in alphabetical order.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What it costs to leave a truncated turn in.
TRUNCATED_COST = 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITE = " \t\n\x0b\x0c\r"
#: From any state, what any other can do takes at most two more turns and one less.
SLACK = 2 * COSTS[INSERT] + COSTS[DELETE]
#: Conversations are searched in blocks of so many turns; a longer one is put together from its blocks.
BLOCK = 32

# How far a conversation has come: nothing yet, a system turn, a user's turn to answer, a full pair.
START, SYSTEM, ASKED, ANSWERED = range(4)
SOUND = {START, ANSWERED}
#: After each state, the role that can be written next and the state it leads to.
NEXT = {START: ("user", ASKED), SYSTEM: ("user", ASKED), ASKED: ("assistant", ANSWERED), ANSWERED: ("user", ASKED)}


def _edits(initial: str, fault: str | None, state: int) -> Iterator[tuple[str, int, int]]:
    """(letter, cost, next state) of the edits of one turn, in the order of their letters."""
    yield DELETE, COSTS[DELETE], state
    role, after = NEXT[state]
    if fault in (BLANK, DUPLICATE):
        return
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    if initial == role[0]:
        yield KEEP, COSTS[KEEP] + extra, after
        return
    if initial == "s" and state == START:
        yield KEEP, COSTS[KEEP] + extra, SYSTEM
    yield REROLE, COSTS[REROLE] + extra, after


def cheapest_edits(turns: list[tuple[str, str | None]], start: int = START, goals: set[int] = SOUND, last: bool = True) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits of ``turns`` (role initial, fault) that lead from ``start`` to a goal.

    Of equally cheap ones, the first in alphabetical order. Unless the block is the ``last`` of its
    conversation, nothing is inserted after its last turn. None if no edits lead there.
    """
    # Each turn costs at least its cheapest edit, whatever the state.
    floor = [0] * (len(turns) + 1)
    for i in range(len(turns) - 1, -1, -1):
        floor[i] = floor[i + 1] + (COSTS[DELETE] if turns[i][1] else 0)
    at_least: dict[tuple[int, int], int] = {}
    # Deleting all turns but one and inserting three reaches whatever can be reached.
    limit = COSTS[DELETE] * len(turns) + 3 * COSTS[INSERT] + TRUNCATED_COST

    def search(i: int, state: int, bound: int) -> str | None:
        if max(goals) < min(state, ASKED):
            # There is no way back to the start.
            at_least[i, state] = limit + 1
        if at_least.get((i, state), floor[i]) > bound:
            return None
        if i == len(turns) and state in goals:
            return ""
        steps = [(letter, cost, i + 1, after) for letter, cost, after in _edits(*turns[i], state)] if i < len(turns) else []
        if i < len(turns) or last:
            steps.insert(1, (INSERT, COSTS[INSERT], i, NEXT[state][1]))
        cheapest = limit + 1
        for letter, cost, j, after in steps:
            rest = search(j, after, bound - cost) if cost <= bound else None
            if rest is not None:
                return letter + rest
            cheapest = min(cheapest, cost + at_least.get((j, after), floor[j]))
        at_least[i, state] = max(cheapest, bound + 1)
        return None

    bound = floor[0]
    while bound <= limit:
        found = search(0, start, bound)
        if found is not None:
            return bound, found
        bound = at_least[0, start]
    return None


def apply_edits(turns: list[dict], letters: str, state: int = START) -> tuple[list[dict], int]:
    """Every turn with its edit and its role after it, inserted turns included, and the state at the end."""
    done, rest = [], iter(turns)
    for letter in letters:
        turn = {"turn": None, "role": None, "text": "", "fault": None} if letter == INSERT else next(rest)
        new_role = None
        if letter == KEEP:
            new_role = turn["role"]
            state = SYSTEM if state == START and new_role[0] == "s" else NEXT[state][1]
        elif letter != DELETE:
            new_role, state = NEXT[state]
        done.append({**turn, "edit": letter, "new_role": new_role})
    return done, state


def repair(blocks: Iterator[list[dict]]) -> Iterator[tuple[dict, int]]:
    """All turns of one conversation with their edits, and what each adds to the cost of the whole.

    ``blocks`` are its turns in order. For every state a block can end in, the best edits so far are kept.
    What these have in common is settled and given out, so only few blocks are in memory at once.
    """
    best: dict[int, tuple[int, str]] = {START: (0, "")}
    waiting: list[dict] = []
    state, block = START, next(blocks, None)
    while block is not None:
        following = next(blocks, None)
        turns = [((t["role"] or " ")[:1], t["fault"]) for t in block]
        waiting += block
        ends: dict[int, tuple[int, str]] = {}
        for goals in [SOUND] if following is None else [{s} for s in NEXT]:
            options = []
            for entry, (cost, letters) in best.items():
                found = cheapest_edits(turns, entry, goals, following is None)
                if found:
                    options.append((cost + found[0], letters + found[1]))
            if options:
                ends[max(goals)] = min(options)
        bound = min(ends.values())[0] + SLACK
        ends = {s: end for s, end in ends.items() if end[0] <= bound}
        settled = os.path.commonprefix([letters for _, letters in ends.values()])
        best = {s: (cost, letters[len(settled) :]) for s, (cost, letters) in ends.items()}
        done, state = apply_edits(waiting, settled, state)
        waiting = waiting[len(settled) - settled.count(INSERT) :]
        for turn in done:
            extra = TRUNCATED_COST if turn["fault"] == TRUNCATED and turn["edit"] != DELETE else 0
            yield turn, COSTS[turn["edit"]] + extra
        block = following


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with the column ``fault``: blank, duplicate or truncated, whichever holds first, or NULL.

    A blank turn has nothing but white space. A duplicate has the role and text of an earlier turn. A truncated one doesn't end in
    one of ``.!?``. A NULL role or text counts as a single space.
    """
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    return filled.select(
        "*",
        F.when(trimmed == "", BLANK)
        .when(F.row_number().over(earlier) > 1, DUPLICATE)
        .when(~F.substring(trimmed, -1, 1).isin(".", "!", "?"), TRUNCATED)
        .alias("fault"),
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """Sorted rows as one iterator per conversation; only a batch is in memory."""
    rows = (row for batch in batches for row in _rows(batch))
    row = next(rows, None)
    while row is not None:
        key = row["conv_id"]

        def same() -> Iterator[dict]:
            nonlocal row
            while row is not None and row["conv_id"] == key:
                yield row
                row = next(rows, None)

        conversation = same()
        yield key, conversation
        for _ in conversation:
            pass


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    for start in range(0, len(batch), 1000):
        yield from batch.slice(start, 1000).to_pylist()


def _batches(rows: Iterator[dict], schema: pa.Schema, size: int = 2000) -> Iterator[pa.RecordBatch]:
    some = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield pa.RecordBatch.from_pylist(some, schema)
            some = []
    if some:
        yield pa.RecordBatch.from_pylist(some, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of (conv_id, turn, role, text) rows with its fault and edit, and the turns to insert.

    Columns: conv_id, place (from 0 in the repaired order), turn, role, text, fault, edit (K keep, R change the role, D delete,
    I insert), new_role (NULL if deleted), cost. Turns are taken in the order of ``turn`` (NULLs first), equal ones by role
    and text. An empty table gives none. One task walks through a conversation, since every edit
    depends on the turns before it, but it holds only a few blocks of turns at a time.
    """
    marked = with_faults(turns.select("conv_id", "turn", "role", "text").repartition("conv_id"))
    ordered = marked.sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    schema = StructType([marked.schema["conv_id"]]).add("place", "long").add(marked.schema["turn"])
    for name in ("role", "text", "fault", "edit", "new_role"):
        schema = schema.add(name, "string")
    schema = schema.add("cost", "long")
    arrow_schema = to_arrow_schema(schema)

    def blocks(rows: Iterator[dict]) -> Iterator[list[dict]]:
        some = []
        for row in rows:
            some.append(row)
            if len(some) == BLOCK:
                yield some
                some = []
        if some:
            yield some

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = (
            {**turn, "conv_id": key, "place": place, "cost": cost}
            for key, rows in _conversations(batches)
            for place, (turn, cost) in enumerate(repair(blocks(rows)))
        )
        return _batches(found, arrow_schema)

    return ordered.mapInArrow(repaired, schema)


def repair_summary(repaired: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and its edits and repaired text as a string and a digest.

    Columns: conv_id, gaps (turn numbers missing between the first and the last), blank, duplicate, truncated, illegal
    (neighbours whose roles can't follow each other), cost, audit (the edits' letters in order),
    repaired_sha256 (of ``role:text`` of all turns after the repair, one a line).
    """
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = StructType([repaired.schema["conv_id"]])
    for name in counts:
        schema = schema.add(name, "long")
    schema = schema.add("audit", "string").add("repaired_sha256", "string")
    arrow_schema = to_arrow_schema(schema)

    def summed(key: object, rows: Iterator[dict]) -> dict:
        row = {"conv_id": key} | dict.fromkeys(counts, 0)
        audit, digest, started, before, known = [], sha256(), False, None, None
        for turn in rows:
            audit.append(turn["edit"])
            row["cost"] += turn["cost"]
            if turn["new_role"] is not None:
                line = f"{turn['new_role']}:{turn['text']}"
                digest.update(("\n" + line if started else line).encode("utf-8", "surrogatepass"))
                started = True
            if turn["edit"] == INSERT:
                continue
            if turn["fault"]:
                row[turn["fault"]] += 1
            row["illegal"] += before is not None and before + turn["role"][:1] not in ("su", "ua", "au")
            before = turn["role"][:1]
            if turn["turn"] is not None and turn["turn"] != known:
                row["gaps"] += turn["turn"] - known - 1 if known is not None else 0
                known = turn["turn"]
        return row | {"audit": "".join(audit), "repaired_sha256": digest.hexdigest()}

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches((summed(key, rows) for key, rows in _conversations(batches)), arrow_schema)

    return ordered.mapInArrow(summaries, schema)
