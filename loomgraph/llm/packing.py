"""Tokenise documents and pack them into training sequences of a fixed length.

Only a histogram of piece lengths, bounded by the sequence length, goes to the driver.
The plan made from it says where the pieces of each length go; tasks look it up.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomgraph.llm.bin_plan import Plan, make_plan
from loomgraph.llm.words import slices
from loomgraph.operators.numbering import number_within
from loomgraph.session import stored

CAPACITY = 4096
END_ID = 1
#: Stretches, and word parts, that one worker process remembers: under 100 MB together.
_REMEMBERED = 200_000
#: Longer ones, in characters, are encoded each time.
_LONGEST = 64

#: Text that the quick path splits like the tokenizer: printable ASCII and the
#: letters of Latin-1, which have one lower case and no other normal form.
_SIMPLE = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")
#: Byte-level vocabularies spell printable bytes as themselves and number the others from 256 on.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_SPELLED = {b: 256 + n for n, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


class WordIds(dict):
    """Token ids of text between blanks, as little-endian 32-bit numbers, remembered.

    The tokenizer never joins text across white space, so each stretch is encoded once.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__({"": b""})
        self._tokenizer = Tokenizer.from_file(path)
        self._parts: dict[str, bytes] = {}
        self._spelled_ids = [_packed([i]) for i in range(self._tokenizer.get_vocab_size())]

    def __missing__(self, stretch: str) -> bytes:
        if _SIMPLE.fullmatch(stretch) and "<|" not in stretch:
            ids = b"".join([self._parts.get(p) or self._part(p) for p in _PARTS.findall(stretch.lower())])
        else:
            ids = _packed(self._tokenizer.encode(stretch, add_special_tokens=False).ids)
        if len(stretch) <= _LONGEST:
            self[stretch] = ids
        return ids

    def _part(self, part: str) -> bytes:
        spelled = part if part.isascii() else part.encode().decode("latin-1").translate(_SPELLED)
        ids = b"".join([self._spelled_ids[t.id] for t in self._tokenizer.model.tokenize(spelled)])
        if len(part) <= _LONGEST:
            self._parts[part] = ids
        return ids

    def encode(self, text: str) -> bytes:
        ids = b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
        if len(self) > _REMEMBERED:
            self.clear()
            self[""] = b""
        if len(self._parts) > _REMEMBERED:
            self._parts.clear()
        return ids


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """Worker processes serve many tasks and keep what they have encoded."""
    return WordIds(path)


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


def tokenize_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID,
                    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """One row per piece: id, `piece`, `start`, `length`, `ids_crc32` and, on request, `ids`.

    A document is its token ids and the end id; only longer ones than `capacity`
    are cut.  A null text is empty, which leaves the end id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = word_ids(tokenizer_file)
        for batch in slices(batches, text_col):
            rows, numbers, starts, lengths, sums, tokens = [], [], [], [], [], []
            for row, text in enumerate(batch[text_col].to_pylist()):
                ids = known.encode(text or "") + _packed([end_id])
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    numbers.append(number)
                    starts.append(at // 4)
                    lengths.append(len(part) // 4)
                    sums.append(zlib.crc32(part))
                    if with_ids:
                        tokens.append(np.frombuffer(part, dtype="<u4").astype(np.int32))
            columns = [batch[id_col].take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()),
                       pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns + [pa.array(tokens, pa.list_(pa.int32()))] * with_ids,
                                  [id_col, "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids)

    schema = f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(id_col, text_col).mapInArrow(run, schema + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_col: str = "doc_id") -> DataFrame:
    """`pieces` with `sequence_id` and `offset`: sequences of at most `capacity` tokens,
    filled from 0 without gaps.  Every piece is packed once, repeated rows too.

    Large lengths are rounded up within groups of equally many pieces, whose few sizes
    have near-optimal combinations; the actual pieces take those places, and the small
    ones go best-fit into the room that is left.
    """
    plan: Plan = make_plan({r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}, capacity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence = plan.lookup(batch["length"].to_numpy(), batch["rank"].to_numpy()) if len(batch) else []
            yield batch.append_column("sequence_id", pa.array(sequence, pa.int64()))

    order = [id_col, "piece", "start", "ids_crc32"]
    ranked = number_within(pieces, ["length"], order, "rank", blocks=32)
    placed = ranked.mapInArrow(run, ranked.selectExpr("*", "0L as sequence_id").schema).drop("rank")
    before = Window.partitionBy("sequence_id").orderBy(F.desc("length"), *order).rowsBetween(Window.unboundedPreceding, -1)
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents in sequences of 4,096 tokens; the tokenizer defaults to the one in TOKENIZER_DIR."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(stored(tokenize_pieces(spark.read.parquet(f"{folder}/documents.parquet"), path), "pieces"))
