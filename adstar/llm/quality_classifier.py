"""Text quality from hashed word n-grams: logistic regression learned online.

Words and pairs of words are hashed into a fixed number of weights, so the model has the same
size whatever the corpus. Shards of the labelled documents, of which a bounded number is
used, are learned from in parallel by follow-the-regularised-leader updates, which give every
weight a step of its own, and their weights are averaged. A score is a sparse dot product and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import read
from adstar.llm.words import MIX, numbers, raw, scramble

BITS = 18
"""The model has 2^18 weights."""
MOST_LABELLED = 60_000
"""Labelled documents that a model learns from at most, chosen by a hash of their id."""
SHARD = 20_000
"""Labelled documents that one shard learns from, on average."""
PASSES = 3
ALPHA, BETA, L1, L2 = 20.0, 1.0, 0.0001, 0.01
"""Step size and its start, and how strongly weights are drawn to zero."""
THRESHOLD = 0.3

_PARTS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+")
"""Runs of letters and digits, and runs of other signs, are words."""


def n_grams(text: bytes | None) -> np.ndarray:
    """Distinct hashes of a text's words and pairs, of its length and of how often a word repeats the one before."""
    found = numbers(_PARTS.findall(text or b""))
    again = np.count_nonzero(found[1:] == found[:-1])
    shape = numbers([b" length %d" % len(found).bit_length(), b" repeats %d" % (10 * again // max(len(found), 1))])
    pairs = scramble(scramble(found[:-1]) * MIX + found[1:])
    return np.unique(scramble(np.concatenate([found, pairs, shape])) >> np.uint64(64 - BITS)).astype(np.int32)


def probability(weights: np.ndarray, size: int) -> float:
    """Of label 1, from the weights of a text's n-grams; long and short texts weigh alike."""
    return 1 / (1 + np.exp(-np.clip(weights.sum() / np.sqrt(size), -500, 500)))


def learn(examples: list[tuple[np.ndarray, int]], passes: int = PASSES) -> np.ndarray:
    """Weights after a few passes over (n-grams, label)."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def current(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(n)) / ALPHA + L2)

    for _ in range(passes):
        for grams, label in examples:
            old = n[grams]
            weights = current(z[grams], old)
            slope = (probability(weights, len(grams)) - label) / np.sqrt(len(grams))
            new = old + slope * slope
            z[grams] += slope - (np.sqrt(new) - np.sqrt(old)) / ALPHA * weights
            n[grams] = new
    return current(z, n)


def labelled_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", most: int = MOST_LABELLED) -> DataFrame:
    """``docs`` with a label from ``labels`` (id, label), for at most ``most`` labels.

    The chosen labels are few enough to be sent to every executor, so only their texts move.
    """
    known = labels.filter(F.col("label").isNotNull()).select(id_column, "label")
    chosen = known.orderBy(F.xxhash64(id_column), id_column, "label").limit(most)
    return docs.select(id_column, "text").join(F.broadcast(chosen), id_column)


def train(labelled: DataFrame, shard: int = SHARD, id_column: str = "doc_id") -> np.ndarray:
    """The model's weights, learned from every row of ``labelled`` (id, text, label 0 or 1).

    Rows without label are left out; a null text counts as empty, and a repeated row counts
    each time. Without any row all weights are zero and every text scores 0.5.
    """
    rows = labelled.filter(F.col("label").isNotNull()).select(id_column, "text", F.col("label").cast("int").alias("label"))
    shards = rows.count() // shard + 1
    # A fixed order within fixed shards: a repeated task learns the same weights.
    digest = F.xxhash64(id_column, "text")
    dealt = rows.repartition(shards, digest).sortWithinPartitions(F.xxhash64(digest), "text", "label").select("text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [
            (n_grams(text), label) for batch in batches for text, label in zip(raw(batch.column("text")), batch.column("label").to_pylist(), strict=True)
        ]
        if examples:
            weights = learn(examples)
            used = np.flatnonzero(weights)
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(weights[used])], names=["gram", "weight"])

    found = dealt.mapInArrow(fit, "gram int, weight double").groupBy("gram").agg(F.sum(F.round("weight", 9).cast("decimal(28,9)")).alias("weight"))
    table = found.select("gram", F.col("weight").cast("double").alias("weight")).toArrow()
    weights = np.zeros(1 << BITS, np.float32)
    weights[table["gram"].to_numpy()] = table["weight"].to_numpy() / shards
    return weights


def score(docs: DataFrame, weights: np.ndarray, id_column: str = "doc_id") -> DataFrame:
    """(id, score): the probability that a text has label 1, from its whole text; null counts as empty.

    One row for each row of ``docs``; other columns are dropped.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            grams = map(n_grams, raw(batch.column("text")))
            scores = pa.array([float(probability(known[g].astype(np.float64), len(g))) for g in grams], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(id_column), scores], names=[id_column, "score"])

    return docs.select(id_column, "text").mapInArrow(rate, f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}, score double")


def held_out(id_column: str = "doc_id", parts: int = 5) -> F.Column:
    """One in ``parts`` documents, chosen by id, that the model never learns from."""
    return F.crc32(F.coalesce(F.col(id_column).cast("string"), F.lit("")).cast("binary")) % parts == 0


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from the labelled ones that are not held out."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    labels = read(spark, folder, "labels").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scored = score(docs, train(labelled_documents(docs, labels)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
