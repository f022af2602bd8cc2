"""One deterministic byte automaton for many search patterns.

Patterns are compiled to a joint nondeterministic automaton, made deterministic
by subset construction, minimised, and stored as one transition array, so that
a single pass over the bytes of a text searches for all of them.

Patterns know literals, ``\\`` before a literal, classes such as ``[A-Z_]``,
groups, ``|``, ``?``, ``*``, ``+``, ``{n}`` and ``{n,}``, over ASCII.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class _Fragments:
    """Nondeterministic automaton: byte steps and free steps between numbered states."""

    def __init__(self) -> None:
        self.steps: list[tuple[frozenset[int], int] | None] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.steps.append(None)
        self.free.append([])
        return len(self.steps) - 1

    def add(self, tree: tuple, start: int, backwards: bool) -> int:
        """Append what ``tree`` matches after ``start`` and return the state behind it."""
        kind, *parts = tree
        if kind == "bytes":
            end = self.state()
            self.steps[start] = (parts[0], end)
            return end
        if kind == "all":
            for part in reversed(parts[0]) if backwards else parts[0]:
                inner = self.state()
                self.free[start].append(inner)
                start = self.add(part, inner, backwards)
            return start
        if kind == "any":
            end = self.state()
            for part in parts[0]:
                inner = self.state()
                self.free[start].append(inner)
                self.free[self.add(part, inner, backwards)].append(end)
            return end
        part, least, most = parts
        for _ in range(least):
            inner = self.state()
            self.free[start].append(inner)
            start = self.add(part, inner, backwards)
        inner, end = self.state(), self.state()
        self.free[start] += [inner, end]
        self.free[self.add(part, inner, backwards)] += [end] if most == 1 else [inner, end]
        return end

    def closure(self, states: set[int]) -> frozenset[int]:
        found, left = set(states), list(states)
        while left:
            for state in self.free[left.pop()]:
                if state not in found:
                    found.add(state)
                    left.append(state)
        return frozenset(found)


def parse(pattern: str, any_case: bool = False) -> tuple:
    """The syntax tree of a pattern."""
    at = 0

    def letters(chars: set[str]) -> tuple:
        if any_case:
            chars = {c for char in chars for c in (char.lower(), char.upper())}
        return "bytes", frozenset(map(ord, chars))

    def choice() -> tuple:
        nonlocal at
        options = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                options.append([])
                at += 1
            else:
                options[-1].append(repeated(item()))
        return "any", [("all", option) for option in options]

    def item() -> tuple:
        nonlocal at
        char = pattern[at]
        at += 1
        if char == "(":
            inside = choice()
            at += 1
            return inside
        if char == "[":
            end = pattern.index("]", at)
            inside, chars = pattern[at:end], set()
            at = end + 1
            while inside:
                last = inside[2] if inside[1:2] == "-" and len(inside) > 2 else inside[0]
                chars |= {chr(c) for c in range(ord(inside[0]), ord(last) + 1)}
                inside = inside[3 if last != inside[0] or inside[1:2] == "-" and len(inside) > 2 else 1:]
            return letters(chars)
        if char == "\\":
            char = pattern[at]
            at += 1
        return letters({char})

    def repeated(tree: tuple) -> tuple:
        nonlocal at
        sign = pattern[at:at + 1]
        if sign and sign in "?*+":
            at += 1
            return "repeat", tree, int(sign == "+"), 1 if sign == "?" else None
        if sign == "{":
            end = pattern.index("}", at)
            least, comma, _ = pattern[at + 1:end].partition(",")
            at = end + 1
            return ("repeat", tree, int(least), None) if comma else ("all", [tree] * int(least))
        return tree

    return choice()


class Automaton(NamedTuple):
    """A minimal automaton: classes of bytes, next states and the patterns complete in each state."""

    byte_class: bytes
    following: np.ndarray
    complete: np.ndarray


def compile_patterns(trees: Sequence[tuple], anywhere: bool = True, backwards: bool = False) -> Automaton:
    """Compile patterns into one automaton; ``complete`` has bit i set where pattern i ends.

    With ``anywhere`` a match may begin at any byte, else only at the first.
    State 0 is the start.
    """
    parts = _Fragments()
    starts = [parts.state() for _ in trees]
    ends = [parts.add(tree, start, backwards) for tree, start in zip(trees, starts)]
    used = {step[0] for step in parts.steps if step}
    kinds: dict[tuple, int] = {}
    byte_class = bytes(kinds.setdefault(tuple(byte in chars for chars in used), len(kinds)) for byte in range(256))
    examples = [byte_class.index(kind) for kind in range(len(kinds))]

    begin = parts.closure(set(starts))
    number, subsets, following = {begin: 0}, [begin], []
    for subset in subsets:
        row = []
        for byte in examples:
            after = {parts.steps[s][1] for s in subset if parts.steps[s] and byte in parts.steps[s][0]}
            after = parts.closure(after | set(starts) if anywhere else after)
            if after not in number:
                number[after] = len(subsets)
                subsets.append(after)
            row.append(number[after])
        following.append(row)
    following = np.array(following)
    complete = np.array([sum(1 << i for i, end in enumerate(ends) if end in subset) for subset in subsets])

    # States stay together while they complete the same patterns and lead to the same groups.
    group = np.unique(complete, return_inverse=True)[1]
    while True:
        finer = np.unique(np.column_stack([group, group[following]]), axis=0, return_inverse=True)[1].ravel()
        if finer.max() == group.max():
            break
        group = finer
    _, first = np.unique(group, return_index=True)
    order = np.argsort(first)
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return Automaton(byte_class, rank[group[following[first[order]]]], complete[first[order]])
