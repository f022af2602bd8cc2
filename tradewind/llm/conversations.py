"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A conversation is an optional system turn followed by user and assistant turns in
alternation.  Its turns are kept, given another role, deleted, or new ones inserted,
at the least total cost.  Many repairs may cost the same; the one whose audit, a
letter for each edit, comes first in the alphabet is taken.  To find it, the edits
that lie on a cheapest repair are ranked by the 1, 2, 4, ... letters that follow from
them, and the pointers over as many letters lead through the best-ranked repair.

Each turn is one letter while repairs are searched for, so a conversation is never
larger there than its audit.  The texts pass by once more, in order, to be digested.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tradewind.session import ship_package

#: Costs of the edits; a cut-off turn that stays costs ``STAY`` more.
DELETE, INSERT, REROLE, STAY = 4, 3, 3, 3
#: Edits in the order of their letters.
LETTERS = "DIKR"
#: Turns of one sorted array, and turns whose repairs are ranked at a time.
BUCKET, BLOCK = 1024, 1 << 15
#: What a repair has written last: nothing, the system, the user or the assistant.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
#: What an inserted or rewritten turn makes of it.
_NEXT = np.array([_USER, _USER, _ASSISTANT, _USER])
_NEVER = 1 << 40


class Repair(NamedTuple):
    """A conversation's cheapest edits and what was wrong with it."""

    blank: int
    duplicate: int
    truncated: int
    illegal: int
    cost: int
    audit: str


def costs_to_go(turns: np.ndarray) -> np.ndarray:
    """The least cost of repairing what follows each turn, for each role written last."""
    out = np.empty((len(turns) + 1, 4), dtype=np.int64)
    start, system, user, assistant = 0, 2 * INSERT, INSERT, 0
    out[-1] = start, system, user, assistant
    for i in range(len(turns) - 1, -1, -1):
        fault, initial = divmod(int(turns[i]), 4)
        if fault in (1, 2):
            after = [x + DELETE for x in (start, system, user, assistant)]
        else:
            stay = STAY if fault == 3 else 0
            asks, answers = stay + user, stay + assistant
            after = [min(start + DELETE, asks + REROLE), min(system + DELETE, asks + REROLE),
                     min(user + DELETE, answers + REROLE), min(assistant + DELETE, asks + REROLE)]
            if initial == 0:
                after[0] = min(after[0], stay + system)
            elif initial == 1:
                after[0], after[1], after[3] = min(after[0], asks), min(after[1], asks), min(after[3], asks)
            elif initial == 2:
                after[2] = min(after[2], answers)
        user, assistant = min(after[2], after[3] + INSERT), min(after[3], after[2] + INSERT)
        start, system = min(after[0], user + INSERT), min(after[1], user + INSERT)
        out[i] = start, system, user, assistant
    return out


def edit_arcs(turns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cost and next node of each edit, by turn, role written last and letter.

    Node ``4 * i + role`` stands before turn i.  A turn of -1 closes a
    conversation: only insertions are possible there.
    """
    at, role = np.arange(len(turns))[:, None] * 4, np.arange(4)
    fault, initial = turns[:, None] // 4, turns[:, None] % 4
    sound, stay = np.isin(fault, (0, 3)), np.where(fault == 3, STAY, 0)
    fits = np.where(initial == 0, role == _START, _NEXT == initial + 1) & (initial < 3)
    cost = [np.where(fault < 0, _NEVER, DELETE) + 0 * role, np.full((len(turns), 4), INSERT),
            np.where(sound & fits, stay, _NEVER), np.where(sound, stay + REROLE, _NEVER) + 0 * role]
    target = [at + 4 + role, at + _NEXT, at + 4 + np.where(initial == 0, _SYSTEM, _NEXT), at + 4 + _NEXT]
    return np.stack(cost, axis=2), np.stack(target, axis=2)


def least_audits(turns: np.ndarray, to_go: np.ndarray, starts: np.ndarray) -> list[str]:
    """The first audit in the alphabet among the cheapest, for conversations laid end to end.

    ``turns`` has a closing mark after each conversation, ``to_go`` the costs
    from every turn, and ``starts`` the first turn of each conversation.
    """
    audits: list[list[str]] = [[] for _ in starts]
    stands: dict[int, int] = {}  # the node that the audit of each unfinished conversation has reached
    for first in range(0, len(turns), BLOCK):
        size = min(BLOCK, len(turns) - first)
        cost, target = edit_arcs(turns[first:first + size])
        ahead = np.vstack([to_go[first:first + size + 1], np.full((1, 4), _NEVER)])[:size + 1]
        cheapest = cost + ahead.ravel()[target] == ahead[:size, :, None]
        edits = np.flatnonzero(cheapest)
        end = len(edits)
        of_node = np.full(cheapest.size, end)
        of_node[edits] = np.arange(end)
        of_node = of_node.reshape(-1, 4)
        goes, rank = target.ravel()[edits], np.append(edits % 4 + 1, 0)
        # The edits of a node have different letters, so the least letter tells which one follows.
        follows = np.append(of_node.min(axis=1), np.full(4, end))
        pointers = [np.append(follows[goes], end)]
        while (pointers[-1] < end).any():
            rank = np.unique(rank * (rank.max() + 1) + rank[pointers[-1]], return_inverse=True)[1]
            pointers.append(pointers[-1][pointers[-1]])
        stands |= {c: 4 * int(starts[c] - first) for c in range(*np.searchsorted(starts, [first, first + size]))}
        for conversation, node in list(stands.items()):
            path = of_node[node][of_node[node] < end]
            path = path[rank[path] == rank[path].min(initial=end + 1)]
            for pointer in pointers:
                if not len(path) or path[-1] == end:
                    break
                path = np.concatenate([path, pointer[path]])
            path = path[path < end]
            audits[conversation].append("".join(LETTERS[x] for x in edits[path] % 4))
            stands[conversation] = (int(goes[path[-1]]) if len(path) else node) - 4 * size
            if stands[conversation] < 0:
                del stands[conversation]
    return ["".join(parts) for parts in audits]


def repair_turns(letters: list[str]) -> list[Repair]:
    """The cheapest repair of each conversation, given the letters of its turns."""
    codes = [np.frombuffer(text.encode(), dtype=np.uint8).astype(np.int64) - 65 for text in letters]
    if not codes:
        return []
    to_go = [costs_to_go(turns) for turns in codes]
    starts = np.cumsum([0, *[len(turns) + 1 for turns in codes[:-1]]])
    audits = least_audits(np.concatenate([np.append(turns, -1) for turns in codes]), np.concatenate(to_go), starts)
    out = []
    for turns, cost, audit in zip(codes, to_go, audits):
        faults, roles = np.bincount(turns // 4, minlength=4), turns % 4
        legal = np.isin(roles[:-1] * 4 + roles[1:], [1, 6, 9])  # system and user, user and assistant, assistant and user
        out.append(Repair(*map(int, faults[1:]), int((~legal).sum()), int(cost[0, 0]), audit))
    return out


def _turn_letters(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``gaps`` and ``letters``, a letter for each turn in order."""
    last = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = F.when(last == "", 1).when(~last.isin(".", "!", "?"), 3).otherwise(0)
    known = (turns.select("conv_id", "turn", "role", "digest", fault.alias("fault"))
             .groupBy("conv_id", "turn", "role", "digest", "fault").agg(F.count("*").alias("copies")))
    # The first of equal turns is found by aggregation and joined by its whole key, which no other row has.
    key = lambda turn: F.struct("conv_id", "role", "digest", turn.alias("turn")).alias("key")
    firsts = (known.groupBy("conv_id", "role", "digest").agg(F.min(F.struct("turn")).alias("at"))
              .select(key(F.col("at.turn")), F.lit(True).alias("first")))
    known = known.select("*", key(F.col("turn"))).join(firsts, "key", "left")
    initial = F.when(F.left("role", F.lit(1)) == "s", 0).when(F.left("role", F.lit(1)) == "u", 1).when(
        F.left("role", F.lit(1)) == "a", 2).otherwise(3)
    repeated = F.when(F.col("fault") == 1, 1).otherwise(2)
    letter = lambda fault: F.char(F.lit(65) + 4 * fault + initial)
    letters = F.concat(letter(F.when(F.col("first"), F.col("fault")).otherwise(repeated)),
                       F.repeat(letter(repeated), F.col("copies").cast("int") - 1))
    # Sorted part by part, so that no array holds a whole conversation's turns.
    parts = (known.groupBy("conv_id", F.floor(F.col("turn") / BUCKET).alias("part"))
             .agg(F.array_join(F.sort_array(F.collect_list(F.struct("turn", "role", "digest", letters.alias("letters"))))["letters"],
                               "").alias("letters"),
                  F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("numbers")))
    gaps = F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).cast("long")
    return parts.groupBy("conv_id").agg(gaps.alias("gaps"), F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "letters")))["letters"], "").alias("letters"))


def _with_repairs(turns: DataFrame) -> DataFrame:
    """Each conversation's repair, and after it the turns in order, all in one partition."""
    @F.pandas_udf("blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    def repair(letters: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(repair_turns(letters.tolist()), columns=Repair._fields)

    repairs = _turn_letters(turns).select("conv_id", F.struct("gaps", repair("letters").alias("r")).alias("found"))
    repairs = repairs.select("conv_id", F.struct("found.gaps", "found.r.*").alias("repair"))
    both = turns.unionByName(repairs, allowMissingColumns=True)
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", F.col("repair").isNull(), "turn", "role", "digest")
            .select("conv_id", "repair", "role", "text"))


class _Repairer:
    """Applies an audit to the turns of a conversation as they pass by."""

    def __init__(self, audit: str) -> None:
        self.edits, self.last = iter(audit), ""

    def _written(self, role: str, text: str, edit: str) -> tuple[str, str, str]:
        self.last = role
        return role, text, edit

    def _next_role(self) -> str:
        return "assistant" if self.last[:1] == "u" else "user"

    def turn(self, role: str | None = None, text: str | None = None) -> Iterator[tuple[str, str, str]]:
        """The repaired turns up to and with the given one; without one, those inserted at the end."""
        for edit in self.edits:
            if edit == "I":
                yield self._written(self._next_role(), "", edit)
                continue
            if edit != "D":
                yield self._written(role if edit == "K" else self._next_role(), text, edit)
            return


def _clean(turns: DataFrame) -> DataFrame:
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.unhex(F.sha2(text, 256)).alias("digest"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``place`` (from 0), ``role``, ``text`` and ``edit`` (K, R or I).

    Takes the rows that ``audit_conversations`` takes.
    """
    ship_package(turns.sparkSession)
    ordered = _with_repairs(_clean(turns))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repairer, place = None, _Repairer(""), 0
        for batch in chain(batches, [None]):
            out = []
            rows = batch.to_pylist() if batch else [{"conv_id": None, "repair": {"audit": ""}}]
            for row in rows:
                new = row["repair"] is not None
                for written in repairer.turn() if new else repairer.turn(row["role"], row["text"]):
                    out.append((conversation, place, *written))
                    place += 1
                if new:
                    conversation, repairer, place = row["conv_id"], _Repairer(row["repair"]["audit"]), 0
            yield _record_batch(out, written_kind)

    written_kind = _kinds(turns, "place long, role string, text string, edit string")
    return ordered.mapInArrow(write, written_kind)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are taken by number, those without one first; turns of one
    number by role and the hash of their text.  A null role or text is empty.

    Returns per conversation: ``conv_id``, ``gaps`` (missing turn numbers),
    ``blank``, ``duplicate`` and ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles do not follow each other), ``cost`` and
    ``audit`` (a letter for each edit: keep, rerole, delete, insert), and
    ``repaired_sha256``, of the lines ``role:text`` of the repaired conversation.
    Rows without ``conv_id`` are one conversation.  Repeated rows are turns of
    their own, and all but the first are duplicates.
    """
    ship_package(turns.sparkSession)
    ordered = _with_repairs(_clean(turns))
    kinds = _kinds(turns, "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, repairer, lines, sha = None, _Repairer(""), 0, hashlib.sha256()
        for batch in chain(batches, [None]):
            out = []
            for row in batch.to_pylist() if batch else [{"conv_id": None, "repair": {"audit": ""}}]:
                new = row["repair"] is not None
                for role, text, _ in repairer.turn() if new else repairer.turn(row["role"], row["text"]):
                    sha.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
                if new:
                    if current:
                        out.append((current["conv_id"], *current["repair"].values(), sha.hexdigest()))
                    current, repairer, lines, sha = row, _Repairer(row["repair"]["audit"]), 0, hashlib.sha256()
            yield _record_batch(out, kinds)

    return ordered.mapInArrow(digest, kinds)


def _kinds(turns: DataFrame, others: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(others)])


def _record_batch(rows: list[tuple], kinds: T.StructType) -> pa.RecordBatch:
    schema = to_arrow_schema(kinds)
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(columns, schema)], schema=schema)
