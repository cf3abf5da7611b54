"""Plain spelling of disguised words, decoded as a noisy channel.

A writer hides a word by swapping letters for look-alikes, repeating letters or putting
gaps between them.  Each disguised stretch is a lattice of what its characters may
stand for, and Viterbi decoding picks the path that a language model over characters
and the costs of the disguises find likeliest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomgraph.llm import words as W

#: Letters that digits and signs are written for.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
               "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
#: Signs that are put between the letters of a word.
GAPS = " .-_*"
#: Natural logarithms of how unusual each disguise is, and a single sign that stands for
#: itself in front of a letter.
SWAPPED, JOINED, SHORTENED, LITERAL = 1.0, 0.0, 0.5, 10.0

#: Symbols of the language model: 0 between words, 1 to 26 for a to z, 27 for any other letter.
SYMBOLS = 28
_SYMBOL = np.zeros(256, dtype=np.int64)
_SYMBOL[0xC0:] = 27
for _i in range(26):
    _SYMBOL[[ord("a") + _i, ord("A") + _i]] = _i + 1
_LETTER = _SYMBOL > 0
_SOLID = _LETTER.copy()
_SOLID[ord("0") : ord("9") + 1] = True
_SWAP, _GAP = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_SWAP[[ord(c) for c in LOOK_ALIKES]] = True
_GAP[[ord(c) for c in GAPS if c != " "]] = True


def count_trigrams(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often each three symbols follow each other in all texts, by 28 x 28 x 28 codes."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in W.slices(batches, text_col):
            data, _ = W.text_bytes(batch[text_col])
            symbols = _SYMBOL[data[(data < 0x80) | (data >= 0xC0)]]  # one for each character
            symbols = symbols[np.append(True, (symbols[1:] > 0) | (symbols[:-1] > 0))[: len(symbols)]]
            codes = (symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:]
            total += np.bincount(codes, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["code", "n"])

    found = docs.select(text_col).mapInArrow(count, "code bigint, n bigint").groupBy("code").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(SYMBOLS**3, dtype=np.int64)
    counts[found["code"].to_numpy()] = found["n"].to_numpy()
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Speller:
    """Restores the plain spelling of texts under a character model."""

    def __init__(self, counts: np.ndarray):
        self._counts = counts
        counts = counts + 0.5
        counts[0, 0] = counts[:, 0].sum(axis=0)  # whatever stood before the last word
        self._costs = (-np.log(counts / counts.sum(axis=2, keepdims=True))).tolist()
        self.restore = lru_cache(maxsize=50_000)(self._restore)

    def __reduce__(self) -> tuple:
        return Speller, (self._counts,)  # tasks start with an empty cache

    def _restore(self, stretch: str) -> str:
        # Best path to each pair of last symbols: its cost and what it spells, as linked pairs.
        paths: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for options in _lattice(stretch.lower() + " "):
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (first, second), (cost, spelt) in paths.items():
                for letters, extra in options:
                    a, b, total = first, second, cost + extra
                    for letter in letters:
                        code = _symbol(letter)
                        if code or b:
                            total += self._costs[a][b][code]
                            a, b = b, code
                    if (a, b) not in reached or total < reached[a, b][0]:
                        reached[a, b] = total, (spelt, letters)
            paths = reached
        spelt, parts = min(paths.values(), key=lambda path: path[0])[1], []
        while spelt:
            spelt, letters = spelt
            parts.append(letters)
        return "".join(reversed(parts))[:-1]

    def restore_texts(self, column: pa.Array) -> pa.Array:
        """The texts with every disguised stretch spelt out; null becomes empty."""
        data, offsets = W.text_bytes(column)
        starts, ends = disguised(data, offsets)
        if not len(starts):
            return column.fill_null("")
        parts, at, texts = data.tobytes(), 0, []
        owner = np.searchsorted(starts, offsets)
        for text in range(len(column)):
            pieces, at = [], int(offsets[text])
            for i in range(owner[text], owner[text + 1]):
                pieces += [parts[at : starts[i]], self.restore(parts[starts[i] : ends[i]].decode()).encode()]
                at = int(ends[i])
            texts.append(b"".join([*pieces, parts[at : offsets[text + 1]]]))
        return pa.array(texts, pa.binary()).cast(pa.string())


def _symbol(letter: str) -> int:
    if "a" <= letter <= "z":
        return ord(letter) - 96
    return 27 if letter.isalpha() else 0


def _lattice(text: str) -> Iterator[list[tuple[str, float]]]:
    """For each run of one character, what it may stand for and at which cost."""
    at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[end] == text[at]:
            end += 1
        char, run = text[at], text[at:end]
        if char.isalpha():
            yield [(run, 0.0)] if end - at == 1 else [(char * 2, 0.0), (char, SHORTENED)]
        elif char in LOOK_ALIKES:
            literal = LITERAL if end - at == 1 and end < len(text) and text[end].isalpha() else 0.0
            yield [(run, literal)] + [(letter * n, SWAPPED) for letter in LOOK_ALIKES[char] for n in range(1, min(end - at, 2) + 1)]
        elif char in GAPS and _alone(text, at - 1) + _alone(text, end) >= (2 if char == " " else 1):
            yield [(run, 0.0), ("", JOINED)]
        else:
            yield [(run, 0.0)]
        at = end


def _alone(text: str, at: int) -> bool:
    """Whether one letter or look-alike stands there by itself."""
    return (0 <= at < len(text) and (text[at].isalpha() or text[at] in LOOK_ALIKES)
            and (at == 0 or text[at - 1] in GAPS) and (at + 1 >= len(text) or text[at + 1] in GAPS))


def disguised(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where stretches begin and end that have more than one reading: words in which a look-alike
    touches a letter, a letter comes three times in a row or single letters
    alternate with gaps, and three or more words of a single letter in a row."""
    words = W.split(pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)))
    letter, swap, gap = (np.append(kind[data], [False] * 4) for kind in (_LETTER | (np.arange(256) >= 0x80), _SWAP, _GAP))
    n = len(data)
    odd = (letter[:n] & swap[1 : n + 1]) | (swap[:n] & letter[1 : n + 1])
    odd[: n - 2] |= letter[: n - 2] & (data[: n - 2] == data[1 : n - 1]) & (data[1 : n - 1] == data[2:])
    sign = letter | swap
    odd |= sign[:n] & gap[1 : n + 1] & sign[2 : n + 2] & gap[3 : n + 3]
    upto = np.append(0, np.cumsum(odd))
    # The last byte of a word only matters together with the next one, which is not in it.
    noisy = upto[np.maximum(words.ends - 1, words.starts)] > upto[words.starts]
    # A word of one letter or look-alike may have punctuation behind it.
    solid = np.append(0, np.cumsum(_SOLID[data]))
    single = sign[words.starts] & (solid[words.ends] == solid[words.starts + 1])
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    near = np.append(False, single[1:] & single[:-1] & (text[1:] == text[:-1]) & (words.starts[1:] == words.ends[:-1] + 1))[: len(text)]
    begins = np.flatnonzero(~near)
    last = np.append(begins[1:], len(text)) - 1
    keep = (last - begins >= 2) | (last == begins) & noisy[begins]
    # Neighbours of one letter each that are too few for a stretch have one reading.
    return words.starts[begins[keep]], words.ends[last[keep]]
