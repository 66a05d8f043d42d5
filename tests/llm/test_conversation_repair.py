"""Conversation repair against a plain search over all edits. All turns are made up for the test."""

import hashlib
import random
from functools import lru_cache

from hopscotch.llm.conversation_repair import repair_conversations

TURNS = "conv_id long, turn long, role string, text string, audit string"
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def plain_repair(rows):
    """All columns of the result for one conversation, from rows (turn, role, text)."""
    rows = sorted(((t, " " if r is None else r, " " if x is None else x) for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, said = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in said else "truncated" if body[-1] not in ".!?" else "")
        said.add((role, text))

    @lru_cache(maxsize=None)
    def cheapest(at, last, inserts):
        options = [(0, "", ())] if at == len(rows) and last in ("", "a") else []
        if inserts:
            for r in AFTER[last].replace("s", ""):
                cost, audit, lines = cheapest(at, r, inserts - 1)
                options.append((cost + 3, "I" + audit, (NAMES[r] + ":", *lines)))
        if at < len(rows):
            _, role, text = rows[at]
            cost, audit, lines = cheapest(at + 1, last, 3)
            options.append((cost + 4, "D" + audit, lines))
            if faults[at] not in ("blank", "duplicate"):
                extra = 3 * (faults[at] == "truncated")
                for letter, price, to, name in [("K", 0, role[:1], role), ("R", 3, "u", "user"), ("R", 3, "a", "assistant")]:
                    if to and to in AFTER[last]:
                        cost, audit, lines = cheapest(at + 1, to, 3)
                        options.append((cost + price + extra, letter + audit, (f"{name}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    cost, audit, lines = cheapest(0, "", 3)
    turns = [t for t, _, _ in rows if t is not None]
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:])]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(p not in ("su", "ua", "au") for p in pairs),
        cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def made_up(rng, n):
    texts = ["Yes.", "No!", "Why?", "so it", "", " \n", None, "é."] + [f"Line {k}." for k in range(8)]
    turns = sorted(rng.choice([None, *range(12)]) or 0 for _ in range(n)) if rng.random() < 0.8 else [rng.choice([None, 1, 5]) for _ in range(n)]
    return [(t, rng.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)) for t in turns]


def test_same_as_plain_search(spark):
    rng = random.Random(4)
    talks = {k: made_up(rng, rng.randrange(1, 9)) for k in range(400)}
    talks[400] = [(k, "system", f"Rule {k}.") for k in range(9)]
    rows = [(k, *turn, "x") for k, talk in talks.items() for turn in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, TURNS)
    want = {k: plain_repair(talk) for k, talk in talks.items()}
    assert {r[0]: tuple(r[1:]) for r in repair_conversations(df).collect()} == want
    # The same when the steps leave the task in parts.
    assert {r[0]: tuple(r[1:]) for r in repair_conversations(df, turns_per_part=3).collect()} == want


def test_no_turns(spark):
    assert repair_conversations(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversation(spark):
    roles = ["user", "assistant"]
    rows = [(1, k, roles[k % 2], f"Turn {k}.", None) for k in range(30_000) if k != 20_001]
    row = repair_conversations(spark.createDataFrame(rows, TURNS), turns_per_part=4096).first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * 20_001 + "I" + "K" * 9_998
