"""Find secrets in texts with one automaton for all rules.

The automaton reads each text once and reports where a rule's match ends.  The
rule's reversed automaton then walks back from there to the earliest start that
does not overlap the rule's previous match.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tradewind.llm.automaton import compile_patterns, parse
from tradewind.session import ship_package


class Rule(NamedTuple):
    """A kind of secret; matches of fewer than ``least`` characters are dropped.

    For an assignment, ``least`` counts the assigned value: what follows the first
    ``:`` or ``=``, spaces and an opening quote aside.
    """

    kind: str
    pattern: str
    least: int
    assignment: bool = False


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?[A-Za-z0-9+/_.=-]+""", 12, True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
#: Public formats of issued tokens and keys.
RULES = BASE_RULES + (
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 24),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 30),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 27),
)


_VALUE = re.compile(rb"""^[^:=]*[:=] *["']?""")


class Scanner:
    """Compiled rules.

    ``table`` holds the next state for each state and class of byte, as the
    offset of its row.  A negative entry points to ``ended``: the next state and
    the rules whose matches end before this byte.
    """

    def __init__(self, rules: Sequence[Rule] = RULES) -> None:
        self.rules = rules
        trees = [parse(rule.pattern, any_case=rule.assignment) for rule in rules]
        joint = compile_patterns(trees)
        self.byte_class, width = joint.byte_class, joint.following.shape[1]
        self.table: list[int] = []
        self.ended: list[tuple[int, int]] = []
        self.complete = {state * width: int(bits) for state, bits in enumerate(joint.complete) if bits}
        for state, row in enumerate(joint.following):
            for following in row:
                over = int(joint.complete[state] & ~joint.complete[following])
                if over:
                    self.ended.append((int(following) * width, over))
                self.table.append(-len(self.ended) if over else int(following) * width)
        self.reverse = []
        for tree in trees:
            back = compile_patterns([tree], anywhere=False, backwards=True)
            dead = {s for s, row in enumerate(back.following) if not back.complete[s] and (row == s).all()}
            self.reverse.append((back.byte_class, back.following.tolist(), back.complete.tolist(), dead))

    def _start(self, rule: int, data: bytes, floor: int, end: int) -> int:
        """The earliest start, from ``floor`` on, of a match that ends at ``end``; -1 if there is none."""
        byte_class, following, complete, dead = self.reverse[rule]
        state, found = 0, -1
        for at in range(end - 1, floor - 1, -1):
            state = following[state][byte_class[data[at]]]
            if complete[state]:
                found = at
            elif state in dead:
                break
        return found

    def scan(self, text: str | None) -> list[tuple[int, int, int]]:
        """Spans of a whole text as (start, end, rule), in characters, sorted."""
        data = (text or "").encode()
        table, ended, state, ends = self.table, self.ended, 0, []
        for at, kind in enumerate(data.translate(self.byte_class)):
            state = table[state + kind]
            if state < 0:
                state, over = ended[-state - 1]
                ends.append((at, over))
        if state in self.complete:
            ends.append((len(data), self.complete[state]))
        spans, upto = [], [0] * len(self.rules)
        for end, over in ends:
            for number, rule in enumerate(self.rules):
                if over >> number & 1 and (start := self._start(number, data, upto[number], end)) >= 0:
                    upto[number] = end
                    match = data[start:end]
                    if len(_VALUE.sub(b"", match) if rule.assignment else match) >= rule.least:
                        spans.append((start, end, number))
        if len(data) > len(text or ""):
            spans = [(len(data[:s].decode()), len(data[:e].decode()), n) for s, e, n in spans]
        return sorted(spans, key=lambda span: (span[0], span[2]))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Find the secrets in every whole ``text``.

    Returns the columns of ``docs`` but ``text``, and ``secrets``: an array of
    ``kind``, ``start`` and ``end`` (characters from 0, end exclusive) by start,
    then in the order of the rules.  Matches of one rule do not overlap; those of
    different rules may.  A null text counts as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    scanner = spark.sparkContext.broadcast(Scanner(rules))

    @F.pandas_udf("array<struct<kind string, start int, end int>>")
    def scan(texts: pd.Series) -> pd.Series:
        found = scanner.value
        return texts.map(lambda text: [
            {"kind": found.rules[n].kind, "start": s, "end": e} for s, e, n in found.scan(text)])

    return docs.withColumn("secrets", scan(F.coalesce("text", F.lit("")))).drop("text")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of the ``documents`` table under ``root``: counts and spans, and a hash of the base rules' spans."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    base = F.filter("secrets", lambda s: s.kind.isin([rule.kind for rule in BASE_RULES]))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select("doc_id", *[count(rule.kind) for rule in BASE_RULES],
                                     F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
