"""Repairs the structure of conversations with the fewest edits, however long they are.

A sound conversation may begin with a system turn and then alternates between user and
assistant. Each conversation is read once, in order of its turns. What is carried from turn
to turn, also across batches, is small: for each role that may have come last, the least
cost so far, a running hash of the repaired text, and how its edits rank in alphabetical order.
One byte for each turn and last role tells how it was reached. Of very long
conversations these bytes leave the task in packed parts, and the edits are traced back later.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopscotch.llm.tables import stored
from hopscotch.operators.sizing import join_small

SPACES = " \t\n\x0b\f\r"
FULL_STOPS = ".!?"
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
ROLES = {"u": "user", "a": "assistant"}
#: What may follow: nothing yet (0), a system turn (1), a user turn (2), an assistant turn (3).
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
STATES, SOUND_ENDS = range(4), (0, 3)
LETTERS = "KRD"
TURNS_PER_PART = 1 << 18
ORDERLY = ("su", "ua", "au")

SUMMARY = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, repaired_sha256 string"
RESULT = f"conv_id long, part long, steps binary, end int, inserted int, audit string, {SUMMARY}"


class Move(NamedTuple):
    """One way past a turn: turns inserted before it, and what happens to it."""

    cost: int
    letters: str
    came_from: int
    inserted: tuple[str, ...]
    role: str | None

    @property
    def code(self) -> int:
        return self.came_from | len(self.inserted) << 2 | LETTERS.index(self.letters[-1]) << 4


def insertions(state: int) -> Iterator[tuple[tuple[str, ...], int]]:
    """Turns to insert after ``state``, and where they lead. More than two lead nowhere new."""
    inserted: tuple[str, ...] = ()
    for _ in range(3):
        yield inserted, state
        role = next(r for r in ROLES if (state, r) in FOLLOWS)
        inserted, state = (*inserted, role), FOLLOWS[state, role]


@lru_cache(maxsize=None)
def moves(initial: str, must_go: bool, truncated: bool) -> tuple[tuple[int, tuple[Move, ...]], ...]:
    """For each state that can follow a turn of this kind, the best way there from each state before it."""
    best: dict[tuple[int, int], Move] = {}
    for before in STATES:
        for inserted, at in insertions(before):
            options = [("D", DELETE, at, None)]
            if not must_go:
                extra = TRUNCATED * truncated
                if (at, initial) in FOLLOWS:
                    options.append(("K", extra, FOLLOWS[at, initial], initial))
                options += [("R", REROLE + extra, FOLLOWS[at, r], r) for r in ROLES if (at, r) in FOLLOWS]
            for letter, cost, after, role in options:
                move = Move(INSERT * len(inserted) + cost, "I" * len(inserted) + letter, before, inserted, role)
                best[before, after] = min(best.get((before, after), move), move)
    return tuple((after, tuple(m for (_, to), m in best.items() if to == after)) for after in STATES)


class Path(NamedTuple):
    """The cheapest repair so far that ends in some state. ``rank`` orders the paths by their letters."""

    cost: int
    rank: int
    text: "hashlib._Hash"


class Conversation:
    """The state carried from turn to turn. Turns come in order, equal ones next to each other."""

    def __init__(self) -> None:
        self.paths: dict[int, Path] = {0: Path(0, 0, hashlib.sha256())}
        self.steps = bytearray()
        self.turns: list[int] = []
        self.distinct = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.last: tuple[int | None, str, str] | None = None

    def add(self, turn: int | None, role: str, text: str, seen: bool) -> None:
        """The next turn; ``seen``: an earlier turn has the same role and text."""
        if turn is not None and (self.last is None or self.last[0] != turn):
            self.turns = [*self.turns[:1], turn]
            self.distinct += 1
        said = text.rstrip(SPACES)
        blank, again = not said, seen or self.last == (turn, role, text)
        cut = not blank and not again and said[-1] not in FULL_STOPS
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + (again and not blank), self.truncated + cut
        self.illegal += self.last is not None and self.last[1][:1] + role[:1] not in ORDERLY
        self.last = (turn, role, text)

        chosen: dict[int, Move] = {}
        for after, ways in moves(role[:1], blank or again, cut):
            open_ = [m for m in ways if m.came_from in self.paths]
            if open_:
                chosen[after] = min(open_, key=lambda m: (self.paths[m.came_from].cost + m.cost, self.paths[m.came_from].rank, m.letters))
        # All paths have one K, R or D for each turn, so none of them is the beginning of another.
        keys = {after: (self.paths[m.came_from].rank, m.letters) for after, m in chosen.items()}
        ranks = {key: rank for rank, key in enumerate(sorted(set(keys.values())))}
        line = text.encode()
        self.steps += bytes(chosen[s].code if s in chosen else 0 for s in STATES)
        self.paths = {
            after: Path(self.paths[m.came_from].cost + m.cost, ranks[keys[after]], self.written(m.came_from, m.inserted, (m.role, role, line)))
            for after, m in chosen.items()
        }

    def written(self, state: int, inserted: tuple[str, ...], turn: tuple[str | None, str, bytes] = (None, "", b"")) -> "hashlib._Hash":
        """The hash of the repaired text with inserted turns and, unless it is deleted, the next turn."""
        new_role, role, line = turn
        lines = [f"{ROLES[r]}:".encode() for r in inserted]
        if new_role:
            lines += [(role if new_role == role[:1] else ROLES[new_role]).encode() + b":" + line]
        if not lines:
            return self.paths[state].text
        text = self.paths[state].text.copy()
        text.update((b"\n" if state else b"") + b"\n".join(lines))
        return text

    def result(self) -> dict[str, object]:
        """The cheapest sound ending and all counts."""
        ends = [
            (path.cost + INSERT * len(inserted), path.rank, "I" * len(inserted), state, inserted)
            for state, path in self.paths.items()
            for inserted, at in insertions(state)
            if at in SOUND_ENDS
        ]
        cost, _, letters, state, inserted = min(ends)
        return {
            "end": state, "inserted": len(letters), "cost": cost, "repaired_sha256": self.written(state, inserted).hexdigest(),
            "gaps": self.turns[-1] - self.turns[0] + 1 - self.distinct if self.turns else 0,
            "blank": self.blank, "duplicate": self.duplicate, "truncated": self.truncated, "illegal": self.illegal,
        }


def trace(parts: list[bytes], end: int, inserted: int) -> str:
    """The edits in order, from the steps of all turns and the state they end in."""
    found = ["I" * inserted]
    for steps in reversed(parts):
        for at in range(len(steps) - len(STATES), -1, -len(STATES)):
            code = steps[at + end]
            found.append("I" * (code >> 2 & 3) + LETTERS[code >> 4])
            end = code & 3
    return "".join(reversed(found))


def repair_conversations(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row for each ``conv_id``: what is wrong with it and the cheapest repair.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read. A null role or text counts as one
    space. Turns are taken in ascending order, null first, equal ones by role and text.

    - ``gaps``: missing numbers between the least and greatest turn.
    - ``blank``, ``duplicate`` (role and text were there before), ``truncated`` (doesn't end in a full stop): turns by their first fault.
    - ``illegal``: neighbours whose roles don't follow each other.
    - ``audit``: the edits in order: K keep, R give another role, D delete, I insert an empty turn. Of equally cheap
      ones the alphabetically first. ``cost`` is their cost; truncated turns that stay cost extra.
    - ``repaired_sha256``: of the repaired turns as lines ``role:text``.
    """
    either = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), either("role"), either("text"))
    turns = turns.withColumn("digest", F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256)))
    # Where a text comes again, its first turn; so no task has to remember what a conversation has said.
    again = turns.groupBy("conv_id", "digest").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("n"))
    again = stored(again.where("n > 1 and conv_id is not null").select("conv_id", "digest", "first"), "repeated-turns")
    seen = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    ordered = (
        join_small(turns, again, ["conv_id", "digest"], "left")
        .select("conv_id", "turn", "role", "text", seen.alias("seen"))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    schema = turns.sparkSession.createDataFrame([], RESULT).schema
    names = schema.fieldNames()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, part = None, None, 0
        arrow = pa.schema([("conv_id", pa.int64()), ("part", pa.int64()), ("steps", pa.binary()), ("end", pa.int32()), ("inserted", pa.int32()), ("audit", pa.string()),
                           *((n, pa.string() if n == "repaired_sha256" else pa.int64()) for n in names[6:])])

        def finished() -> dict[str, object]:
            row = {"conv_id": current, "part": part, **state.result()}
            if part:
                return {**row, "steps": zlib.compress(bytes(state.steps))}
            return {**row, "audit": trace([bytes(state.steps)], row["end"], row["inserted"])}

        for batch in batches:
            rows = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if state is None or conv_id != current:
                    rows += [finished()] if state else []
                    current, state, part = conv_id, Conversation(), 0
                state.add(*turn)
                if len(state.steps) >= turns_per_part * len(STATES):
                    rows.append({"conv_id": current, "part": part, "steps": zlib.compress(bytes(state.steps))})
                    state.steps.clear()
                    part += 1
            yield pa.RecordBatch.from_pylist(rows, arrow)
        if state:
            yield pa.RecordBatch.from_pylist([finished()], arrow)

    @F.udf("string")
    def trace_parts(parts, end, inserted):
        return trace([zlib.decompress(p.steps) for p in parts], end, inserted)

    found = stored(ordered.mapInArrow(read, schema), "conversation-repairs")
    long_ones = found.where("steps is not null").groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "steps"))).alias("parts"), F.max("end").alias("end"), F.max("inserted").alias("inserted")
    )
    traced = long_ones.select(F.struct("conv_id").alias("of"), trace_parts("parts", "end", "inserted").alias("traced"))
    whole = found.where("cost is not null").withColumn("of", F.struct("conv_id"))
    return join_small(whole, traced, ["of"], "left").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", F.coalesce("audit", "traced").alias("audit"), "repaired_sha256"
    )
