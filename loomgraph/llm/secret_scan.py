"""Scan for secrets: all rules run as one automaton, one pass over the bytes.

A rule is a head and a tail of at least `shortest` bytes.  The automaton reports in
which texts a head is followed by a tail; only there does the rule's regular
expression settle where each secret begins and ends, and whether it is long enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import lanes
from loomgraph.llm.automaton import Automaton, compile_patterns
from loomgraph.llm.words import slices, text_bytes


@dataclass(frozen=True)
class Rule:
    kind: str
    head: str
    tail: str
    shortest: int

    @property
    def core(self) -> str:
        """What the automaton looks for.  Behind a head a few tail bytes tell enough,
        which keeps the number of states small."""
        return f"{self.head}{self.tail}{{{min(self.shortest, 4) if self.head else self.shortest}}}"

    @property
    def whole(self) -> re.Pattern[bytes]:
        return re.compile(f"{self.head}(?P<tail>{self.tail}+)".encode())


#: Assigned credentials, cloud access key ids and long hexadecimal keys.
BASE_RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]", 8),
    Rule("access", "AKIA", "[A-Z0-9]", 12),
    Rule("hex", "", "[0-9a-f]", 32),
)
#: Tokens that name their issuer, authorisation headers and private key blocks.
MORE_RULES = (
    Rule("issued", "gh[pousr]_", "[A-Za-z0-9]", 36),
    Rule("bearer", r"(?i:bearer)\x20+", "[A-Za-z0-9._~+/-]", 20),
    Rule("private", "-----BEGIN[ A-Z]{0,20} PRIVATE KEY-----", r"[A-Za-z0-9+/=\n\r]", 16),
)
RULES = BASE_RULES + MORE_RULES

Span = tuple[str, int, int]


def matched_rules(column: pa.Array, automaton: Automaton) -> np.ndarray:
    """For each text, the bits of the rules that match in it."""
    data, offsets = text_bytes(column)
    starts, lengths, text = lanes.cut(data, offsets, automaton.resets)
    hits = np.zeros(len(starts), dtype=np.int64)
    accepting = automaton.accepts != 0

    def seen(_step: int, _moves: np.ndarray, states: np.ndarray) -> None:
        found = np.flatnonzero(accepting[states >> 8])
        if len(found):
            hits[found] |= automaton.accepts[states[found] >> 8]

    lanes.walk(data, starts, lengths, automaton.table, 0, seen)
    out = np.zeros(len(column), dtype=np.int64)
    np.bitwise_or.at(out, text[hits != 0], hits[hits != 0])
    return out


def find_spans(text: str, bits: int, rules: Sequence[Rule]) -> list[Span]:
    """(kind, start, end) in code points of the secrets of the given rules, in order."""
    data, found = text.encode(), []
    for number, rule in enumerate(rules):
        if bits >> number & 1:
            found += [(m.start(), number, m.end()) for m in rule.whole.finditer(data)
                      if m.end("tail") - m.start("tail") >= rule.shortest]
    point, at, out = 0, 0, []
    for start, number, end in sorted(found):
        point, at = point + len(data[at:start].decode()), start
        out.append((rules[number].kind, point, point + end - start))
    return out


def scan_secrets(docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES,
                 redact: str | None = None) -> DataFrame:
    """`docs` with a column `secrets`: array of (kind, start, end), in code points, by
    start.  Spans of one rule do not overlap; those of different rules may.

    With `redact`, the text has every secret replaced by that string, overlapping
    ones together.  Null and empty texts hold no secrets.  All other columns and
    all rows are kept; an input column named `secrets` is replaced.
    """
    docs = docs.drop("secrets")
    automaton = compile_patterns([r.core for r in rules])
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            spans: list[list[Span]] = [[] for _ in range(len(batch))]
            changed: dict[int, str] = {}
            bits = matched_rules(batch[text_col], automaton)
            for row in np.flatnonzero(bits).tolist():
                text = batch[text_col][row].as_py()
                spans[row] = find_spans(text, int(bits[row]), rules)
                if redact is not None:
                    changed[row] = _redacted(text, spans[row], redact)
            columns = batch.columns
            if changed:
                columns[place] = pa.array([changed.get(i, t) for i, t in enumerate(columns[place].to_pylist())],
                                          columns[place].type)
            found = pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in spans], _SPANS)
            yield pa.record_batch([*columns, found], [*batch.schema.names, "secrets"])

    return docs.mapInArrow(run, docs.withColumn("secrets", F.lit(None).cast(
        "array<struct<kind: string, start: bigint, end: bigint>>")).schema)


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _redacted(text: str, spans: list[Span], mark: str) -> str:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kinds = [r.kind for r in BASE_RULES]
    joined = "array_join(transform({0}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(secrets, s -> s.kind in ({}))".format(", ".join(f"'{k}'" for k in kinds))
    return scan_secrets(docs).select(
        "doc_id", *[F.expr(f"cast(size(filter(secrets, s -> s.kind = '{k}')) as bigint)").alias(f"n_{k}") for k in kinds],
        F.sha2(F.expr(joined.format(base)), 256).alias("base_sha256"), F.expr(joined.format("secrets")).alias("spans"))
