"""Cheapest repair of conversations whose turns are out of order, cut off, empty or repeated.

A sound conversation has an optional system turn, then user and assistant turns in
alternation, ending with an assistant. While it is read it is in one of four states, named by
the last role: nothing yet, system, user, assistant. Every turn is kept, given another role or
deleted, and empty turns may be inserted; the cheapest edits are wanted, and of equally
cheap ones those whose initials come first in the alphabet.

They are found by dividing and conquering: costs of reaching each state from the start and of
finishing from it meet halfway, the best crossing is chosen, and both halves are solved
alike, so nothing is kept for each turn and state. Long conversations are cut into blocks.
Blocks are summed up in parallel as the costs between any two states, the same search over these
sums fixes the states between blocks, and then every block is repaired by itself.
"""

from __future__ import annotations

import hashlib
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .stored import stored

STATES = ["", "s", "u", "a"]
#: Which role may follow which, by their initials.
PAIRS = {"su", "ua", "au"}
LEGAL = PAIRS | {"s", "u"}
NAMES = {"u": "user", "a": "assistant"}
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Turns inserted after the last one to end with an assistant, by the state before.
ENDINGS = {"": "", "s": "ua", "u": "a", "a": ""}
#: A block has up to two to the power of this many turns.
BLOCK_BITS = 16
WHITE_SPACE = " \t\n\v\f\r"
_EDIT_DDL = "place long, step int, edit string, cost long, fault string, new_role string"
_REPORT_DDL = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str | None) -> dict[str, dict[str, tuple[int, str, str]]]:
    """From each state to each other over one turn: cost, edits and the roles they give."""
    options = []
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for edit, role, cost in (("K", initial, extra), ("R", "u", extra + REROLE), ("R", "a", extra + REROLE)):
            options += [(cost, edit, role), *((cost + INSERT, "I" + edit, before + role) for before in "ua")]
    moves = {state: {state: (DELETE, "D", "")} for state in STATES}
    for state in STATES:
        for option in options:
            path = state + option[2]
            if all(path[max(k - 1, 0) : k + 1] in LEGAL for k in range(len(state), len(path))):
                moves[state][path[-1]] = min(option, moves[state].get(path[-1], option))
    return moves


def _reach(steps: list, start: str) -> dict[str, tuple[int, int]]:
    """Cost of each state after ``steps``, and the place of its edits in alphabetical order."""
    reached = {start: (0, 0)}
    for step in steps:
        best: dict[str, tuple] = {}
        for state, (cost, place) in reached.items():
            for end, (more, edits, *_) in step[state].items():
                way = (cost + more, place, edits)
                best[end] = min(way, best.get(end, way))
        order = sorted(best, key=lambda end: best[end][1:])
        reached = {end: (best[end][0], place) for place, end in enumerate(order)}
    return reached


def _finish(steps: list, ends: dict[str, int]) -> dict[str, int]:
    """Cost of finishing from each state before ``steps``, if ending costs ``ends``."""
    for step in reversed(steps):
        ends = {
            state: min(ways)
            for state, moves in step.items()
            if (ways := [move[0] + ends[end] for end, move in moves.items() if end in ends])
        }
    return ends


def crossings(steps: list, start: str, ends: dict[str, int]) -> list[str]:
    """The state after each of ``steps`` on the best way from ``start``."""
    if not steps:
        return []
    half = len(steps) // 2
    if not half:
        moves = steps[0][start]
        return [min((end for end in moves if end in ends), key=lambda end: (moves[end][0] + ends[end], moves[end][1]))]
    reached, left = _reach(steps[:half], start), _finish(steps[half:], ends)
    middle = min((s for s in reached if s in left), key=lambda s: (reached[s][0] + left[s], reached[s][1]))
    return crossings(steps[:half], start, {middle: 0}) + crossings(steps[half:], middle, ends)


END_COSTS = {state: INSERT * len(roles) for state, roles in ENDINGS.items()}
#: Faults by the characters that stand for them in a block.
FAULTS = {"-": None, "b": "blank", "d": "duplicate", "t": "truncated"}


def _steps(initials: str, faults: str) -> list:
    return [_moves(initial, FAULTS[fault]) for initial, fault in zip(initials, faults)]


@lru_cache(maxsize=50_000)
def _sum_up(initials: str, faults: str) -> list[list[int]]:
    """Cost and alphabetical place of the edits between any two states over a block, -1 if there is no way."""
    steps = _steps(initials, faults)
    return [list(reached.get(end, (-1, -1))) for start in STATES for reached in [_reach(steps, start)] for end in STATES]


def block_edits(initials: str, faults: str, start: str, end: str | None) -> list[tuple[int, str, int, str]]:
    """Turn, edit, cost and initial of the new role for each edit of a block that is entered in
    state ``start`` and left in ``end``, or ends the conversation (None)."""
    steps, edits, state = _steps(initials, faults), [], start
    for k, after in enumerate(crossings(steps, start, END_COSTS if end is None else {end: 0})):
        cost, letters, roles = steps[k][state][after]
        cost -= INSERT * (len(letters) - 1)
        edits += [(k, "I", INSERT, role) for role in roles[:-1]]
        edits.append((k, letters[-1], cost, roles[-1:]))
        state = after
    if end is None:
        edits += [(len(steps) - 1, "I", INSERT, role) for role in ENDINGS[state]]
    return edits


_cached_edits = lru_cache(maxsize=50_000)(block_edits)


def _placed(conversations: DataFrame) -> DataFrame:
    """The turns with their place in the order of all turns; the turns of one conversation follow
    each other. Stored, so that every later step sees the same places."""
    filled = conversations.select(
        "conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    ).withColumn("_tie", F.xxhash64("text"))
    order = ["conv_id", "turn", "role", "_tie"]
    # By ranges, so that a conversation of any length is spread over tasks.
    ordered = filled.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.drop("_tie").withColumn("place", F.monotonically_increasing_id()))


def _with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``initial`` and ``fault`` of every turn: the first of blank,
    duplicate, truncated, by initial, or '-'."""
    trimmed = F.rtrim("text", F.lit(WHITE_SPACE))
    key = F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256)
    rows = turns.select(
        "conv_id",
        "place",
        F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-").alias("initial"),
        (trimmed == "").alias("blank"),
        (~F.right(trimmed, F.lit(1)).isin(".", "!", "?")).alias("open"),
        key.alias("key"),
    )
    repeated = rows.groupBy("key").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    fault = F.when(F.col("blank"), "b").when(F.col("place") > F.col("first"), "d").when(F.col("open"), "t").otherwise("-")
    return rows.join(repeated, "key", "left").select("conv_id", "place", "initial", fault.alias("fault"))


def _blocks(turns: DataFrame) -> DataFrame:
    """One row per block: ``conv_id``, the first ``place``, and a character per turn in ``initials`` and ``faults``."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("turns")
    blocks = _with_faults(turns).groupBy("conv_id", F.shiftright("place", BLOCK_BITS).alias("_block")).agg(ordered)
    return blocks.select(
        "conv_id",
        F.col("turns")[0]["place"].alias("place"),
        F.array_join("turns.initial", "").alias("initials"),
        F.array_join("turns.fault", "").alias("faults"),
    )


def _sums(batches):
    for batch in batches:
        sums = [_sum_up(*pair) for pair in zip(batch["initials"].to_pylist(), batch["faults"].to_pylist())]
        columns = [batch["conv_id"], batch["place"], pa.array(sums, pa.list_(pa.list_(pa.int64())))]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "place", "ways"])


def _states(batches):
    """The states in which each block is entered and left; the last one of a conversation ends it."""
    for batch in batches:
        rows = []
        for blocks in batch["blocks"].to_pylist():
            steps = [
                {
                    start: {end: tuple(way) for end, way in zip(STATES, block["ways"][4 * k : 4 * k + 4]) if way[0] >= 0}
                    for k, start in enumerate(STATES)
                }
                for block in blocks
            ]
            after = crossings(steps, "", END_COSTS)
            rows += zip([b["place"] for b in blocks], ["", *after[:-1]], [*after[:-1], None])
        yield pa.RecordBatch.from_pylist([{"place": p, "enter": a, "leave": b} for p, a, b in rows], _STATES)


_STATES = pa.schema([("place", pa.int64()), ("enter", pa.string()), ("leave", pa.string())])
_EDITS = pa.schema(
    [(name, {"long": pa.int64(), "int": pa.int32()}.get(kind, pa.string())) for name, kind in map(str.split, _EDIT_DDL.split(", "))]
)


def _edits(batches):
    for batch in batches:
        for block in batch.to_pylist():
            edits = _cached_edits(block["initials"], block["faults"], block["enter"], block["leave"])
            turn, edit, cost, role = zip(*edits)
            places = [block["place"] + k for k in turn]
            faults = [None if e == "I" else FAULTS[block["faults"][k]] for k, e in zip(turn, edit)]
            roles = [None if e in "DK" else NAMES[r] for e, r in zip(edit, role)]
            columns = [places, range(len(edits)), edit, cost, faults, roles]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _EDITS)], schema=_EDITS)


def repair(conversations: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation sound, with the turns they give.

    Reads ``conv_id``, ``turn``, ``role`` and ``text`` and ignores other columns. Turns are taken by
    ``turn``, nulls first; turns that share a number by role and text. A null role or text
    counts as one blank, and a null ``conv_id`` as a conversation of its own.

    One row per edit: ``conv_id``, ``turn`` and ``old_role`` of the turn it belongs to, ``place`` and
    ``step``, which put the edits in order, ``edit`` (K keep, R change the role, D delete, I insert,
    before the turn or, at the end, after it), ``cost``, ``fault`` (the turn's first of blank, duplicate and
    truncated, if any), and ``role`` and ``text`` of the resulting turn, null if deleted.
    """
    turns = _placed(conversations)
    blocks = stored(_blocks(turns))
    sums = blocks.mapInArrow(_sums, "conv_id long, place long, ways array<array<long>>")
    chains = sums.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("place", "ways"))).alias("blocks"))
    states = chains.select("blocks").mapInArrow(_states, "place long, enter string, leave string")
    edits = blocks.join(states, "place").mapInArrow(_edits, _EDIT_DDL)
    inserted, deleted = F.col("edit") == "I", F.col("edit") == "D"
    return (
        turns.withColumnRenamed("role", "old_role")
        .join(edits, "place")
        .select(
            "conv_id",
            "turn",
            "old_role",
            "place",
            "step",
            "edit",
            "cost",
            "fault",
            F.when(~deleted, F.coalesce("new_role", "old_role")).alias("role"),
            F.when(inserted, "").when(~deleted, F.col("text")).alias("text"),
        )
    )


class _Report:
    """What is reported of one conversation, gathered from its edits in order."""

    def __init__(self, conv_id: int | None):
        self.conv_id = conv_id
        self.first = self.last = self.initial = None
        self.numbers = self.illegal = self.cost = self.lines = 0
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.audit, self.digest = [], hashlib.sha256()

    def add(self, edit: dict) -> None:
        self.audit.append(edit["edit"])
        self.cost += edit["cost"]
        if edit["fault"]:
            self.faults[edit["fault"]] += 1
        if edit["edit"] != "I":
            self._add_turn(edit["turn"], edit["old_role"][:1])
        if edit["edit"] != "D":
            self.digest.update(f"{chr(10) if self.lines else ''}{edit['role']}:{edit['text']}".encode())
            self.lines += 1

    def _add_turn(self, number: int | None, initial: str) -> None:
        self.illegal += self.initial is not None and self.initial + initial not in PAIRS
        self.initial = initial
        if number is not None and number != self.last:
            self.first, self.last = number if self.first is None else self.first, number
            self.numbers += 1

    def row(self) -> list:
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.numbers
        audit = "".join(self.audit)
        return [self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, audit, self.digest.hexdigest()]


_REPORT = pa.schema(
    [(name, pa.string() if kind == "string" else pa.int64()) for name, kind in map(str.split, _REPORT_DDL.split(", "))]
)


def _reports(batches):
    current = None
    for batch in batches:
        done = []
        for edit in batch.to_pylist():
            if current is None or edit["conv_id"] != current.conv_id:
                done += [current.row()] if current else []
                current = _Report(edit["conv_id"])
            current.add(edit)
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), _REPORT)], schema=_REPORT)
    if current:
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(current.row(), _REPORT)], schema=_REPORT)


def repair_report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: turn numbers missing between the first and last (``gaps``), faulty turns
    by kind, neighbours whose roles may not follow each other (``illegal``), cost and initials of the
    edits, and a digest of the repaired ``role:text`` lines.

    The digest takes a conversation's text in order, so one task reads it, as a stream: nothing but the
    initials is held.
    """
    edits = repair(conversations)
    return edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step").mapInArrow(_reports, _REPORT_DDL)
