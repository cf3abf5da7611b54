"""Packing plans from a histogram of lengths, by linear grouping.

Work and memory depend on the number of distinct lengths, not on how many pieces
there are: pieces of one length are interchangeable, and sequences of one make-up
are kept as a run.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

#: Pieces above this share of a sequence are large: fewer than five fit one sequence.
LARGE_SHARE = 0.2
GROUPS = 32


@dataclass
class Plan:
    """Where the pieces of each length go, in the order of their numbers from 0: the
    pieces from `rank` on fill the sequences from `sequence` on, `each` in every one."""

    capacity: int
    sequences: int = 0
    entries: list[tuple[int, int, int, int]] = field(default_factory=list)  # length, rank, sequence, each
    used: dict[int, int] = field(default_factory=dict)

    def place(self, length: int, count: int, sequence: int, each: int = 1) -> None:
        rank = self.used.get(length, 0)
        self.entries.append((length, rank, sequence, each))
        self.used[length] = rank + count

    def lookup(self, lengths: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Sequence of each piece, given its length and its number among equal lengths."""
        table = np.array(sorted(self.entries), dtype=np.int64).reshape(-1, 4)
        span = 1 << 48
        at = np.searchsorted(table[:, 0] * span + table[:, 1], lengths.astype(np.int64) * span + ranks, side="right") - 1
        return table[at, 2] + (ranks - table[at, 1]) // table[at, 3]


def make_plan(histogram: dict[int, int], capacity: int, groups: int = GROUPS) -> Plan:
    """Pack `histogram[length]` pieces of each length into few sequences."""
    plan = Plan(capacity)
    left = dict(histogram)
    room: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of (first sequence, count)
    large = [(n, c) for n, c in sorted(histogram.items(), reverse=True) if n > capacity * LARGE_SHARE]
    classes = _equal_groups(large, groups)
    if classes:
        sizes = np.array([members[0][0] for members in classes])  # rounded up to the longest
        counts = np.array([sum(c for _, c in members) for members in classes])
        for make_up, times in _configurations(sizes, counts, capacity):
            _substitute(plan, left, room, classes, make_up, times)
    _best_fit(plan, left, room)
    return plan


def _equal_groups(large: list[tuple[int, int]], groups: int) -> list[list[tuple[int, int]]]:
    """Cut the descending lengths into groups of equally many pieces (the last may be smaller)."""
    size = -(-sum(c for _, c in large) // groups)
    out: list[list[tuple[int, int]]] = []
    free = 0
    for length, count in large:
        while count:
            if not free:
                out.append([])
                free = size
            take = min(free, count)
            out[-1].append((length, take))
            free, count = free - take, count - take
    return out


def _configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Make-ups of a sequence and how often to use each: the linear programme that
    covers all counts with fewest sequences, by column generation, rounded down."""
    base = np.diag((capacity // sizes).astype(float))
    amount = counts / np.diag(base)
    for _ in range(50 * len(sizes)):
        inverse = np.linalg.inv(base)
        worth = inverse.sum(axis=0)
        column = _fullest(sizes, worth, capacity)
        if worth @ column <= 1 + 1e-9:
            break
        change = inverse @ column
        ratio = np.where(change > 1e-12, amount / np.where(change > 1e-12, change, 1), np.inf)
        out = int(np.argmin(ratio))
        amount = np.maximum(amount - ratio[out] * change, 0)
        amount[out] = ratio[out]
        base[:, out] = column
    return [(base[:, i].astype(int), int(amount[i] + 1e-9)) for i in range(len(sizes)) if amount[i] >= 1 - 1e-9]


def _fullest(sizes: np.ndarray, worth: np.ndarray, capacity: int) -> np.ndarray:
    """The make-up of the highest worth that fits, by number of pieces and tokens."""
    best, choices = np.zeros(capacity + 1), []
    for _ in range(int(capacity // sizes.min())):
        options = np.full((len(sizes) + 1, capacity + 1), -1.0)
        options[-1] = best
        for i, size in enumerate(sizes):
            options[i, size:] = best[: capacity + 1 - size] + worth[i]
        choices.append(options.argmax(axis=0))
        best = options.max(axis=0)
    column, free = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if (i := choice[free]) < len(sizes):
            column[i] += 1
            free -= sizes[i]
    return column


def _substitute(plan: Plan, left: dict[int, int], room: dict[int, list[tuple[int, int]]],
                classes: list[list[tuple[int, int]]], make_up: np.ndarray, times: int) -> None:
    """Fill `times` sequences of one make-up with actual pieces of its groups, and
    note what they leave free."""
    slots = [i for i, n in enumerate(make_up) for _ in range(n)]
    while times:
        taken = []
        run = times
        for i in slots:  # a group in several slots gives one run of pieces to each
            members = classes[i]
            share = slots.count(i)
            if members:
                length, count = members[-1]
                if count < share:  # too few equal pieces to serve every slot
                    run = 1
                else:
                    run = min(run, count // share)
        for i in slots:
            if classes[i]:
                length, count = classes[i][-1]
                give = min(run, count)
                taken.append(length)
                plan.place(length, give, plan.sequences)
                left[length] -= give
                classes[i][-1] = (length, count - give)
                if count == give:
                    classes[i].pop()
        room.setdefault(plan.capacity - sum(taken), []).append((plan.sequences, run))
        plan.sequences += run
        times -= run


def _best_fit(plan: Plan, left: dict[int, int], room: dict[int, list[tuple[int, int]]]) -> None:
    """Give the other pieces, longest first, to the fullest sequences with room."""
    free = np.zeros(plan.capacity + 1, dtype=bool)
    free[[r for r in room]] = True
    for length in sorted(left, reverse=True):
        count = left[length]
        while count:
            fits = int(np.argmax(free[length:])) + length if free[length:].any() else None
            if fits is None:
                fits, each = plan.capacity, plan.capacity // length
                run = max(1, count // each)
                first = plan.sequences
                plan.sequences += run
            else:
                first, run = room[fits].pop()
                free[fits] = bool(room[fits])
            each = min(fits // length, count)
            use = min(run, count // each)
            plan.place(length, use * each, first, each)
            count -= use * each
            for rest, begin, n in ((fits - each * length, first, use), (fits, first + use, run - use)):
                if n:
                    room.setdefault(rest, []).append((begin, n))
                    free[rest] = True
