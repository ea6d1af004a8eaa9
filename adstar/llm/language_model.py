"""Log-likelihoods of whole documents under a recurrent language model trained on the corpus.

Word counts cover every training document. The commonest words are the vocabulary of a small
gated recurrent network; all other words share one class, within which they are weighted by
their counts, so that every text has a proper probability. In each training round, every
task learns from its own share of the documents and the results are averaged. The rounds
together take every training document once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm import recurrent
from adstar.llm.tables import read, written
from adstar.llm.words import raw, words

END = b" "
"""The token after a document's last word; no word can hold a space."""
FREQUENT = 1 << 18
"""Words whose counts every task has at hand, at most; the counts of others are joined."""
ROUNDS = (1, 1, 2, 4, 8, 16)
"""Parts of the training documents that each round learns from; together they are all documents.

The first rounds are short, so that tasks start the long ones from weights that agree.
"""
FLUSH = 400_000
BLOCKS = 32


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n): how often each lower-cased word, and the end of a document, comes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"]
            )

        for batch in batches:
            for text in raw(batch.column("text")):
                found.update(words(text, lower=True))
            found[END] += batch.num_rows
            if len(found) > FLUSH:
                yield rows()
                found.clear()
        if found:
            yield rows()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int) -> tuple[list[tuple[str, int]], int]:
    """The words with at least some count, ``most`` of them at most, commonest first; and that count."""
    level = F.floor(F.log2("n") * 16)
    levels = counts.groupBy(level.alias("level")).agg(F.count("n").alias("words"), F.min("n").alias("n")).collect()
    least, total = None, 0
    for row in sorted(levels, reverse=True):
        total += row["words"]
        if total > most:
            break
        least = row["n"]
    rows = counts.filter(F.col("n") >= least).collect() if least is not None else []
    return sorted(((r["word"], r["n"]) for r in rows), key=lambda r: (-r[1], r[0])), least or 2**62


def numbers(batch: pa.RecordBatch) -> list[np.ndarray]:
    """The documents of a batch as the network knows them."""
    return [np.frombuffer(x, "<u2") for x in raw(batch.column("numbers"))]


def train_round(docs: DataFrame, weights: recurrent.Weights) -> recurrent.Weights:
    """The average of what every task learns from its documents, weighted by their words."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    shapes = {k: v.shape for k, v in weights.items()}

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer, size = recurrent.Trainer(shared.value), 0
        for batch in batches:
            documents = numbers(batch)
            if documents:
                trainer.learn(documents)
                size += sum(map(len, documents))
        if size:
            flat = np.concatenate([trainer.w[k].ravel() for k in shapes]) * np.float32(size)
            parts = [p.astype(np.float32).tobytes() for p in np.array_split(flat, BLOCKS)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(BLOCKS), pa.int32()), pa.array([float(size)] * BLOCKS), pa.array(parts, pa.binary())],
                names=["block", "size", "part"],
            )

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p, np.float32).astype(np.float64) for p in table.column("part").to_pylist())
        size = sum(table.column("size").to_pylist())
        return pa.table({"block": table.column("block")[:1], "part": [(total / size).astype(np.float32).tobytes()]})

    learned = docs.select("numbers").mapInArrow(learn, "block int, size double, part binary")
    parts = learned.groupBy("block").applyInArrow(add, "block int, part binary").collect()
    if not parts:
        return weights
    flat = np.concatenate([np.frombuffer(r["part"], np.float32) for r in sorted(parts, key=lambda r: r["block"])])
    ends = np.cumsum([math.prod(s) for s in shapes.values()])[:-1]
    return {k: p.reshape(s).copy() for (k, s), p in zip(shapes.items(), np.split(flat, ends), strict=True)}


def score_documents(docs: DataFrame, learn: Column, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (log10 probability by smoothed word counts) and ``score`` (by the model).

    ``learn`` says which documents are learned from; null means not. Tokens are lower-cased
    words and one end, so a null or empty text has one token. Without training documents all
    words are unknown. Repeated rows count as often as they come; other columns are dropped.
    """
    spark = docs.sparkSession
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(F.col(id_column).alias("id"), "text", F.coalesce(learn, F.lit(False)).alias("learn"))
    counts = written(count_words(rows.filter("learn")), "word-counts")
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent, least = frequent_words(counts, FREQUENT)
    vocabulary = frequent[: recurrent.VOCABULARY]
    sizes = np.zeros(recurrent.VOCABULARY + 1)
    sizes[: len(vocabulary)] = [n for _, n in vocabulary]
    sizes[recurrent.RARE] = rare_tokens = tokens - int(sizes.sum())
    shared = spark.sparkContext.broadcast(frequent)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = {w.encode(): k for k, (w, _) in enumerate(shared.value)}
        logs = np.log10(np.array([n for _, n in shared.value] + [1]) + 0.5)
        for batch in batches:
            documents, tokens, known, base, rare, rare_known, rest, rest_counts = [], [], [], [], [], [], [], []
            for text in raw(batch.column("text")):
                found = [*words(text, lower=True), END]
                ids = np.fromiter(map(number.get, found, repeat(-1)), np.int64, len(found))
                seen = ids >= 0
                beyond = ids >= recurrent.VOCABULARY
                documents.append(np.where(seen & ~beyond, ids, recurrent.RARE).astype("<u2").tobytes())
                tokens.append(len(found))
                known.append(int(seen.sum()))
                base.append(float(logs[ids[seen]].sum()))
                rare_known.append(float(logs[ids[beyond]].sum()))
                rare.append(int(len(found) - seen.sum() + beyond.sum()))
                others = Counter([found[k] for k in np.flatnonzero(~seen)])
                rest.append([w.decode() for w in others])
                rest_counts.append(list(others.values()))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("part"),
                    pa.array(tokens, pa.int64()),
                    pa.array(known, pa.int64()),
                    pa.array(base, pa.float64()),
                    pa.array(rare, pa.int64()),
                    pa.array(rare_known, pa.float64()),
                    pa.array(documents, pa.binary()),
                    pa.array(rest, pa.list_(pa.string())),
                    pa.array(rest_counts, pa.list_(pa.int64())),
                ],
                names=["id", "part", "n_tokens", "known", "base", "rare", "rare_base", "numbers", "word", "times"],
            )

    # Every text is split once for its counts and once for its numbers; all rounds and the scores read these.
    part = F.when(F.col("learn"), F.pmod(F.xxhash64("id", "text"), F.lit(sum(ROUNDS))))
    encoded = written(
        rows.select("id", part.cast("int").alias("part"), "text")
        .mapInArrow(
            encode,
            f"id {id_type}, part int, n_tokens long, known long, base double, rare long, rare_base double, "
            "numbers binary, word array<string>, times array<long>",
        )
        .withColumn("row", F.monotonically_increasing_id()),
        "numbered-words",
    )
    weights = recurrent.initial(sizes)
    for first, end in pairwise(accumulate(ROUNDS, initial=0)):
        weights = train_round(encoded.filter((F.col("part") >= first) & (F.col("part") < end)), weights)
    trained = spark.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            logs = recurrent.log_likelihoods(trained.value, numbers(batch), 512, 32) / math.log(10)
            yield batch.drop_columns(["numbers"]).append_column("model", pa.array(logs, pa.float64()))

    scored = encoded.select("row", "id", "n_tokens", "known", "base", "rare", "rare_base", "numbers").mapInArrow(
        score, f"row long, id {id_type}, n_tokens long, known long, base double, rare long, rare_base double, model double"
    )
    # Words too rare to send to every task get their counts by a join.
    rest = (
        encoded.select("row", F.inline(F.arrays_zip("word", "times")))
        .join(counts.filter(F.col("n") < least), "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rest"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rest_known"),
        )
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (
        scored.join(rest, "row", "left")
        .select(
            F.col("id").alias(id_column),
            "n_tokens",
            (F.col("known") + zero("rest_known")).cast("long").alias("n_known"),
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("base") + zero("rest") - F.col("n_tokens") * math.log10(tokens + 0.5 * (types + 1))).alias("base_score"),
            (
                F.col("model") + F.col("rare_base") + zero("rest")
                - F.col("rare") * math.log10(rare_tokens + 0.5 * (types - len(vocabulary) + 1))
            ).alias("score"),
        )
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by a model that learned from four fifths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    scored = score_documents(read(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
