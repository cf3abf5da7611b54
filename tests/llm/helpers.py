"""Made-up texts for the tests of the training-data operations."""

from __future__ import annotations

import random

WORDS = "alpha beta gamma delta omega river stone cloud north south amber green silver quiet early".split()


def sentence(rng: random.Random, count: int) -> list[str]:
    return [rng.choice(WORDS) + str(rng.randrange(60)) for _ in range(count)]


def components(nodes: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    """The smallest node that links lead to, for every node."""
    parent = {n: n for n in nodes}

    def root(x: int) -> int:
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}
