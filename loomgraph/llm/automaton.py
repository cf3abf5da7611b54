"""One deterministic automaton for many regular expressions.

Patterns are taken apart by Python's own parser, joined into one nondeterministic
automaton over bytes, made deterministic by subset construction and minimised.
The result is a transition array that finds the matches of all patterns in one
pass over the bytes, wherever they begin.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from re import _parser

import numpy as np


@dataclass(frozen=True)
class Automaton:
    """`table[256 * state + byte]` is 256 times the next state.  State 0 is the first.
    `accepts[state]` has bit r set where a match of pattern r ends."""

    table: np.ndarray
    accepts: np.ndarray

    @property
    def resets(self) -> np.ndarray:
        """Bytes that lead back to the first state from every state."""
        return (self.table.reshape(-1, 256) == 0).all(axis=0)


class _Builder:
    """Nondeterministic automaton: moves on sets of bytes, and free moves."""

    def __init__(self) -> None:
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, items, start: int, ignore_case: bool = False) -> int:
        """Append a parsed pattern behind a state; returns the state after it."""
        for kind, value in items:
            name = str(kind)
            if name in ("LITERAL", "IN"):
                members = _members([(kind, value)] if name == "LITERAL" else value, ignore_case)
                end = self.state()
                self.moves[start].append((members, end))
            elif name == "SUBPATTERN":
                end = self.add(value[3], start, ignore_case or bool(value[1] & re.IGNORECASE))
            elif name == "BRANCH":
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, start, ignore_case)].append(end)
            elif name == "MAX_REPEAT":
                low, high, part = value
                for _ in range(low):
                    start = self.add(part, start, ignore_case)
                end = self.state()
                self.free[start].append(end)
                if high == _parser.MAXREPEAT:
                    loop = self.state()
                    self.free[start].append(loop)
                    last = self.add(part, loop, ignore_case)
                    self.free[last] += [loop, end]
                else:
                    for _ in range(high - low):
                        start = self.add(part, start, ignore_case)
                        self.free[start].append(end)
            else:
                raise ValueError(f"patterns with {name} are not supported")
            start = end
        return start

    def closure(self, states) -> frozenset[int]:
        found, todo = set(states), list(states)
        while todo:
            for s in self.free[todo.pop()]:
                if s not in found:
                    found.add(s)
                    todo.append(s)
        return frozenset(found)


def _members(items, ignore_case: bool) -> frozenset[int]:
    out: set[int] = set()
    for kind, value in items:
        name = str(kind)
        if name == "LITERAL":
            out.add(value)
        elif name == "RANGE":
            out.update(range(value[0], value[1] + 1))
        else:
            raise ValueError(f"character sets with {name} are not supported")
    if ignore_case:
        out |= {ord(chr(b).swapcase()) for b in out if b < 128 and chr(b).isalpha()}
    return frozenset(out)


def compile_patterns(patterns: Sequence[str]) -> Automaton:
    """The minimal automaton that reports, byte by byte, which patterns end here."""
    if len(patterns) > 62:
        raise ValueError("at most 62 patterns fit one automaton")
    nfa = _Builder()
    start = nfa.state()
    finals: dict[int, int] = {}
    for rule, pattern in enumerate(patterns):
        finals[nfa.add(_parser.parse(pattern.encode()), start)] = 1 << rule
    first = nfa.closure([start])
    numbers, rows, accepts = {first: 0}, [], []
    todo = [first]
    for subset in todo:  # grows while subsets are found
        targets: list[set[int]] = [set() for _ in range(256)]
        for s in subset:
            for members, end in nfa.moves[s]:
                for b in members:
                    targets[b].add(end)
        row, known = [], {}
        for t in map(frozenset, targets):
            if t not in known:
                known[t] = nfa.closure(t | {start})  # a match may begin anywhere
                if known[t] not in numbers:
                    numbers[known[t]] = len(numbers)
                    todo.append(known[t])
            row.append(numbers[known[t]])
        rows.append(row)
        accepts.append(sum({finals[s] for s in subset if s in finals}))
    return _minimise(np.array(rows), np.array(accepts, dtype=np.int64))


def _minimise(rows: np.ndarray, accepts: np.ndarray) -> Automaton:
    """Merge states that no input tells apart, by refining classes until they stay."""
    classes = np.unique(accepts, return_inverse=True)[1].ravel()
    while True:
        signature = np.column_stack([classes, classes[rows]])
        _, first, refined = np.unique(signature, axis=0, return_index=True, return_inverse=True)
        refined = refined.ravel()
        if len(first) == classes.max() + 1:
            break
        classes = refined
    # The class of the first state becomes number 0.
    order = np.argsort(first, kind="stable")
    number = np.empty(len(first), dtype=np.int64)
    number[order] = np.arange(len(first))
    table = number[refined][rows[first[order]]]
    return Automaton((table * 256).astype(np.int32).ravel(), accepts[first[order]])
