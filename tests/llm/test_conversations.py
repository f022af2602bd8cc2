"""Repair of conversations against a search over all edits.

All turns are made up, and deliberately damaged, for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from tradewind.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
SPACE = " \t\n\v\f\r"


def plain_audit(turns):
    """All that ``audit_conversations`` returns of one conversation, by search for the least cost and audit."""
    key = lambda row: (row[0] is not None, row[0] or 0, row[1], hashlib.sha256(row[2].encode()).digest())
    rows, seen, faults = sorted([(n, role or "", text or "") for n, role, text in turns], key=key), set(), []
    for _, role, text in rows:
        last = text.rstrip(SPACE)[-1:]
        faults.append("blank" if not last else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    numbers = {n for n, *_ in rows if n is not None}
    initials = [role[:1] for _, role, _ in rows]
    # Ordered by cost, then audit: the first way to reach a state is the best one.
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, lines = heapq.heappop(queue)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(rows) and last in ("", "a"):
            break
        follow = "assistant" if last == "u" else "user"

        def write(more, letter, at, role, text):
            if role and last + role[0] in ("s", "u", "su", "au", "ua"):
                heapq.heappush(queue, (cost + more, audit + letter, at, role[:1], (*lines, f"{role}:{text}")))

        write(3, "I", i, follow, "")
        if i < len(rows):
            heapq.heappush(queue, (cost + 4, audit + "D", i + 1, last, lines))
            if faults[i] not in ("blank", "duplicate"):
                stay = 3 * (faults[i] == "truncated")
                write(3 + stay, "R", i + 1, follow, rows[i][2])
                write(stay, "K", i + 1, *rows[i][1:])
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials)), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest()), lines


@pytest.fixture(scope="module")
def turns():
    rng = random.Random(9)
    rows = []
    for conversation in range(150):
        size = rng.choice([1, 2, 3, 5, 9, 40])
        for n in range(size):
            role = rng.choice(["system"] * (n == 0) + ["user", "assistant"][n % 2:][:1] * 3 + ["user", "assistant", "tool", "", None])
            text = rng.choice(["One.", "Two!", "Three?\n", "cut off", "cut, \u2028", " \t", "", None, f"Turn {n}.", f"Turn {n}!", "é."])
            rows += [(conversation, rng.choice([n, n, n, n + 1, None]), role, text, "x")] * rng.choice([1, 1, 1, 2])
    rows += [(None, 1, "user", "Hello.", "x"), (None, None, "user", "Hello.", "x"), (500, 1, "user", "long. " * 50_000, "x")]
    rows += [(501, n, "user", "Again.", "x") for n in range(0, 5000, 2)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("block", [7, 1 << 15])
def test_repairs_equal_search(spark, turns, monkeypatch, block):
    want = {}
    for conversation, rows in itertools.groupby(sorted(turns, key=lambda r: str(r[0])), key=lambda r: r[0]):
        want[conversation] = plain_audit([row[1:4] for row in rows])
    # Blocks are set where the search runs: first here, without Spark.
    monkeypatch.setattr(conversations, "BLOCK", block)
    letters = ["".join(chr(65 + x) for x in random.Random(i).choices(range(16), k=i % 30)) for i in range(300)]
    whole = conversations.repair_turns(letters)
    assert whole == [conversations.repair_turns([text])[0] for text in letters]
    frame = spark.createDataFrame(turns, SCHEMA).repartition(5)
    got = conversations.audit_conversations(frame).collect()
    assert len(got) == len(want)
    for row in got:
        assert tuple(row)[1:] == want[row.conv_id][0], row
    repaired = {}
    for row in sorted(conversations.repair_conversations(frame).collect(), key=lambda r: r.place):
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    assert repaired == {c: list(lines) for c, (_, lines) in want.items() if lines}


def test_no_conversations(spark, turns):
    none = spark.createDataFrame(turns[:1], SCHEMA).limit(0)
    assert conversations.audit_conversations(none).count() == conversations.repair_conversations(none).count() == 0
