"""Running a byte automaton over many texts at once.

Texts are cut into lanes at bytes after which the automaton is back in its first
state whatever came before, and NumPy advances all lanes by one byte per step.
A text without such bytes is one long lane: nothing is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

LANE_BYTES = 512


def cut(data: np.ndarray, offsets: np.ndarray, resets: np.ndarray,
        size: int = LANE_BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, length, text) of lanes of about `size` bytes, the longest first.
    A lane ends with its text or just behind a byte that `resets` marks."""
    breaks = np.flatnonzero(resets[data]) + 1
    at = np.searchsorted(breaks, np.arange(size, len(data), size))
    starts = np.unique(np.concatenate([offsets[:-1], breaks[at[at < len(breaks)]]]))
    starts = starts[starts < len(data)]
    lengths = np.diff(np.append(starts, len(data)))
    order = np.argsort(-lengths, kind="stable")
    text = np.searchsorted(offsets, starts, side="right") - 1
    return starts[order], lengths[order], text[order]


def walk(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, table: np.ndarray, first: int,
         seen: Callable[[int, np.ndarray, np.ndarray], None]) -> np.ndarray:
    """Advance every lane to its end and return the last states.

    `table` holds, at state + byte, the next state; a state is 256 times its number.
    `seen(step, moves, states)` gets the entries used and the states reached by
    the lanes that are still running, which are the first ones.
    """
    states = np.full(len(starts), first, dtype=np.int32)
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    for step, n in enumerate(running.tolist()):
        moves = states[:n] + data[starts[:n] + step]
        states[:n] = reached = table[moves]
        seen(step, moves, reached)
    return states
