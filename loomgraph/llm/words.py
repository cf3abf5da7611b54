"""Words of many texts at once, as NumPy arrays over Arrow string columns.

A column is handled in slices of a few megabytes, so that a batch of long texts
never needs arrays for all of its bytes together.  Hashes are 64-bit polynomial
hashes that do not depend on where in the slice a word or a run of words lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BLOCK = 1 << 17

#: Bytes that separate words: the space and tab to carriage return.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Bytes that separate plain words: every ASCII byte that is no lower-case letter or digit.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse."""

    def __init__(self, base: int):
        self._base = base
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> None:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            self.up = self._table(self._base, size)
            self.down = self._table(pow(self._base, -1, 2**64), size)

    @staticmethod
    def _table(base: int, size: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)


_OF_BYTES = _Powers(0x9E3779B97F4A7C15)
_OF_WORDS = _Powers(0xD6E8FEB86659FD93)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes in each span; spans are in order and do not overlap."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _BLOCK)))
        low, high = int(starts[i]), int(ends[j - 1])
        _OF_BYTES.upto(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * _OF_BYTES.up[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = mix((sums[e] - sums[s]) * _OF_BYTES.down[s])
        i = j
    return out


def hash_runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` consecutive words, by the run's first word."""
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    out = np.empty(count, dtype=np.uint64)
    _OF_WORDS.upto(min(count, _BLOCK) + length + 1)
    for low in range(0, count, _BLOCK):
        high = min(count, low + _BLOCK)
        part = hashes[low : high + length - 1]
        sums = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(part * _OF_WORDS.up[: len(part)], out=sums[1:])
        n = high - low
        out[low:high] = mix((sums[length : length + n] - sums[:n]) * _OF_WORDS.down[:n])
    return out


@dataclass
class Words:
    """Words of consecutive texts.  Word i spans bytes starts[i] to ends[i] of
    `data`; the words of text t are numbers first[t] to first[t + 1]."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """(text, hash) of every run of `length` words that lies within one text."""
        hashes = hash_runs(self.hashes, length)
        text = np.repeat(np.arange(len(self.first) - 1), self.counts)[: len(hashes)]
        inside = np.arange(len(hashes)) + length <= self.first[1:][text]
        return text[inside], hashes[inside]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts; null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def split(column: pa.Array, separators: np.ndarray = WHITE_SPACE) -> Words:
    """Words of the texts of a column: maximal runs of bytes that do not separate."""
    data, offsets = text_bytes(column)
    inside = np.zeros(len(data) + 2, dtype=bool)
    np.logical_not(separators[data], out=inside[1:-1])
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    # Texts follow each other without a separator: a text's first byte begins a word.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges + 1]
    finishes[edges - 1] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(finishes) + 1, np.searchsorted(starts, offsets))


def split_plain(column: pa.Array) -> Words:
    """Words in lower case without ASCII punctuation, for comparing wordings."""
    return split(pc.utf8_lower(pc.fill_null(column, "")), NOT_ALPHANUMERIC)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of rows with at most `size` bytes of text (or one row)."""
    for batch in batches:
        if not len(batch):
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(lengths, dtype=np.int64)
        row = 0
        while row < len(batch):
            base = int(ends[row - 1]) if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, base + size, side="right")))
            yield batch.slice(row, stop - row)
            row = stop
