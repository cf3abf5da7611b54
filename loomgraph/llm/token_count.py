"""Token counts by greedy longest match, in time linear in the text.

The vocabulary is a trie with failure links: where no longer piece can match, the
link leads to the node of what remains after the pieces that are then certain, and
their number is known beforehand.  Folding links into the transitions leaves one
table of next nodes and one of finished pieces: a text costs one look-up a byte,
and no piece is ever built.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from loomgraph.llm import lanes
from loomgraph.llm.words import WHITE_SPACE, slices, text_bytes

#: Marks the beginning of a word in the pieces.
WORD_START = "▁"


@dataclass(frozen=True)
class Matcher:
    """`table` and `popped` are indexed by node + byte, a node being 256 times its
    number; `rest` has the pieces of a node's own string, by number."""

    table: np.ndarray
    popped: np.ndarray
    rest: np.ndarray
    between_words: int


def sentencepiece_vocabulary(path: str) -> tuple[bytes, ...]:
    """The pieces of a sentencepiece model file, without control pieces and bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return tuple(model.id_to_piece(i).encode() for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)))


@lru_cache(maxsize=2)
def build_matcher(pieces: tuple[bytes, ...]) -> Matcher:
    """Every single byte counts as a piece too, for characters the pieces lack."""
    children: list[dict[int, int]] = [{}]
    final = [False]
    for piece in [*pieces, WORD_START.encode(), *(bytes([b]) for b in range(256))]:
        node = 0
        for byte in piece:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                final.append(False)
            node = children[node][byte]
        final[node] = True
    size = len(children) + 1  # the last node waits between words
    link, pops, rest = [0] * size, [0] * size, np.zeros(size, dtype=np.int64)
    table, popped = np.zeros((size, 256), dtype=np.int32), np.zeros((size, 256), dtype=np.uint16)
    level = [0]
    while level:
        below = []
        for node in level:
            if node:
                table[node], popped[node] = table[link[node]], popped[link[node]] + pops[node]
                rest[node] = pops[node] + rest[link[node]]
            for byte, child in children[node].items():
                if final[child]:
                    link[child], pops[child] = 0, 1
                else:
                    link[child] = int(table[link[node], byte])
                    pops[child] = pops[node] + int(popped[link[node], byte])
                below.append(child)
            for byte, child in children[node].items():
                table[node, byte], popped[node, byte] = child, 0
        level = below
    between, start = size - 1, 0
    for byte in WORD_START.encode():
        start = children[start][byte]
    table[between], popped[between] = table[start], popped[start]
    table[:, WHITE_SPACE] = between
    popped[:, WHITE_SPACE] = rest[:, None]
    return Matcher((table * 256).ravel(), popped.ravel(), rest, between)


def count_pieces(column: pa.Array, matcher: Matcher) -> np.ndarray:
    """Pieces in each text."""
    data, offsets = text_bytes(column)
    starts, lengths, text = lanes.cut(data, offsets, WHITE_SPACE)
    total = np.zeros(len(starts), dtype=np.int64)

    def seen(_step: int, moves: np.ndarray, _states: np.ndarray) -> None:
        total[: len(moves)] += matcher.popped[moves]

    last = lanes.walk(data, starts, lengths, matcher.table, matcher.between_words * 256, seen)
    total += matcher.rest[last >> 8]
    return np.bincount(text, weights=total, minlength=len(column)).astype(np.int64)


def count_tokens(docs: DataFrame, vocabulary: Sequence[bytes], text_col: str = "text") -> DataFrame:
    """`docs` with a column `n_tokens`: how many pieces greedy longest match cuts the
    text into.  Words end at ASCII white space and begin with the word-start mark.

    Null and empty texts have 0.  Other columns and all rows are kept; an input
    column named `n_tokens` is replaced.
    """
    docs = docs.drop("n_tokens")
    pieces = tuple(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = build_matcher(pieces)
        for batch in slices(batches, text_col):
            yield batch.append_column("n_tokens", pa.array(count_pieces(batch[text_col], matcher)))

    return docs.mapInArrow(run, docs.selectExpr("*", "0L as n_tokens").schema)


def tokens_in_documents(spark: SparkSession, folder: str, vocabulary_file: str | None = None) -> DataFrame:
    """Token count of every document; the model file defaults to the one in TOKENIZER_DIR."""
    path = vocabulary_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, sentencepiece_vocabulary(path)).select("doc_id", "n_tokens")
