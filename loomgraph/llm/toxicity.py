"""Toxicity scores learned from labelled texts, read in their plain spelling.

Every text is first freed of disguised words (see `spelling`).  Its words, and how they
begin, then speak for toxicity as far as labelled texts that hold them are
toxic more often than chance among so many words explains.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomgraph.llm import words as W
from loomgraph.llm.spelling import Speller, count_trigrams
from loomgraph.session import stored

#: Labelled documents that the model is fitted on, at most.
LABELLED_ROWS = 50_000
#: Words that begin with the same bytes share evidence, as inflected forms do.
STEM_BYTES = 4
#: Texts in which a word must be seen for its share of toxic ones to count by half.
PRIOR = 3.0
#: Equal runs of that many words mark copies, which count as one labelled text.
COPY_WORDS = 5


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) once for each distinct word and word beginning of each text, in order."""
    words = W.split_plain(column)
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    longer = words.ends - words.starts > STEM_BYTES
    starts = words.starts[longer]
    stems = W.mix(W.hash_spans(words.data, starts, starts + STEM_BYTES) + np.uint64(1))
    text, feature = np.concatenate([text, text[longer]]), np.concatenate([words.hashes, stems])
    order = np.lexsort((feature, text))
    text, feature = text[order], feature[order]
    new = np.append(True, (text[1:] != text[:-1]) | (feature[1:] != feature[:-1]))[: len(text)]
    return text[new], feature[new].view(np.int64)


@dataclass(frozen=True)
class Lexicon:
    """Features that labelled texts may speak through: how many of `texts` labelled texts hold
    each one (`held`), how many toxic ones (`toxic`), and the sum from which a text is toxic."""

    features: np.ndarray
    held: np.ndarray
    toxic: np.ndarray
    rate: float
    chance: float
    least: float = np.inf

    def weigh(self, rows: int, text: np.ndarray, feature: np.ndarray, own: np.ndarray | None = None) -> np.ndarray:
        """The evidence in each text.  `own` has the labels of texts that were counted
        themselves; each is judged by the others alone."""
        if not len(self.features):
            return np.zeros(rows)
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        known = self.features[at] == feature
        text, at = text[known], at[known]
        held, toxic = self.held[at].astype(float), self.toxic[at].astype(float)
        if own is not None:
            held, toxic = held - 1, toxic - own[text]
        return np.bincount(text, weights=_evidence(held, toxic, self.rate, self.chance), minlength=rows)

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """From 0 to 1; 0.5 and more is toxic."""
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(self.least - evidence))


def _evidence(held: np.ndarray, toxic: np.ndarray, rate: float, chance: float) -> np.ndarray:
    """Log odds by which a feature raises the share of toxic texts, 0 where that may be chance."""
    share = toxic / np.maximum(held, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = (np.where(toxic > 0, toxic * np.log(share / rate), 0)
                    + np.where(held > toxic, (held - toxic) * np.log((1 - share) / (1 - rate)), 0))
    drawn = (toxic + PRIOR * rate) / (held + PRIOR)
    odds = np.log(drawn / (1 - drawn)) - np.log(rate / (1 - rate))
    return np.where((share > rate) & (surprise >= chance), odds, 0.0)


def fit(docs: DataFrame, labels: DataFrame, speller: Speller, labelled_rows: int = LABELLED_ROWS) -> Lexicon:
    """Count the features of labelled texts and choose the evidence that tells toxic ones apart.

    Labels with a null are ignored; an id with both labels is toxic.  Of near copies with
    one label, one counts.  Without both labels nothing is toxic.
    """
    sample = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows))
    marked = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))

    def list_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            plain = speller.restore_texts(batch["text"])
            text, feature = text_features(plain)
            owner, runs = W.split_plain(plain).runs(COPY_WORDS)
            mark = np.full(len(batch), np.iinfo(np.uint64).max)
            np.minimum.at(mark, owner, runs)
            lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(len(batch) + 1)).astype(np.int32), feature)
            short = mark == np.iinfo(np.uint64).max
            mark[short] = [hash(t) & (2**64 - 1) for t in map(tuple, lists.filter(pa.array(short)).to_pylist())]
            yield pa.record_batch([pa.array(mark.view(np.int64)), batch["toxic"], lists], ["mark", "toxic", "features"])

    texts = stored(marked.mapInArrow(list_features, "mark bigint, toxic int, features array<bigint>")
                   .groupBy("mark", "toxic").agg(F.min("features").alias("features")), "labelled-features")
    number, toxic = texts.agg(F.count("*"), F.sum("toxic")).first()
    nothing = np.empty(0, dtype=np.int64)
    if not toxic or toxic == number:
        return Lexicon(nothing, nothing, nothing, 0.5, 0.0)
    counts = stored(texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
                    .agg(F.count("*").alias("held"), F.sum("toxic").alias("toxic")), "feature-counts")
    rate, chance = toxic / number, float(np.log(counts.count()))
    # Fewer toxic texts than that are chance even if no other text holds the feature.
    found = counts.where((F.col("toxic") >= chance / -np.log(rate)) & (F.col("toxic") > F.col("held") * rate)).orderBy("feature").toArrow()
    lexicon = Lexicon(*(found[c].to_numpy() for c in ("feature", "held", "toxic")), rate, chance)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = np.repeat(np.arange(len(batch)), batch["features"].value_lengths().to_numpy())
            own = batch["toxic"].to_numpy()
            evidence = lexicon.weigh(len(batch), text, batch["features"].flatten().to_numpy(), own)
            yield pa.record_batch([batch["toxic"], pa.array(evidence)], ["toxic", "evidence"])

    judged = texts.mapInArrow(judge, "toxic int, evidence double").toArrow()
    least = _best_cut(judged["evidence"].to_numpy(), judged["toxic"].to_numpy() == 1)
    return Lexicon(lexicon.features, lexicon.held, lexicon.toxic, rate, chance, least)


def _best_cut(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """Half way between the two neighbouring sums that best part toxic from other texts."""
    values = np.unique(evidence)
    if len(values) < 2:
        return np.inf
    below = np.searchsorted(np.sort(evidence[~toxic]), values[1:]) / (~toxic).sum()
    missed = np.searchsorted(np.sort(evidence[toxic]), values[1:]) / toxic.sum()
    best = int(np.argmax(below - missed))
    return float(values[best] + values[best + 1]) / 2


def score_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """`docs` with a column `toxicity`, 0 to 1, from 0.5 on likelier toxic than not.

    `docs` has doc_id and text; the character model is counted over all of it, the words that
    speak for toxicity over its rows in `labels` (doc_id, toxic).  Every row is scored by its
    text alone, nulls like empty texts.  Other columns are kept; one named `toxicity` is replaced.
    """
    docs = docs.drop("toxicity")
    speller = Speller(count_trigrams(docs))
    lexicon = fit(docs, labels, speller, labelled_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.slices(batches):
            evidence = lexicon.weigh(len(batch), *text_features(speller.restore_texts(batch["text"])))
            yield batch.append_column("toxicity", pa.array(lexicon.score(evidence)))

    return docs.mapInArrow(score, docs.selectExpr("*", "0D as toxicity").schema)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out from learning."""
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return (score_toxicity(docs.select("doc_id", "text"), labels.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                    (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
