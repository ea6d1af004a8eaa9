"""Quality rules: repetition inside a document, and lines repeated across the documents of a host.

Each line is normalised and hashed; a line that stands in more documents of its host than a
limit is boilerplate and is removed; a document of which too little is left is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import join_sized, read, with_text, written
from adstar.llm.words import LOWER, lists, numbers, raw, words

SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Limits:
    """When a line counts as boilerplate and a document as depleted."""

    line_documents: int = 100
    """A line found in more documents of one host is removed."""
    host_share: float = 0.5
    """On a smaller host, so is one found in a larger share of its documents,"""
    least_documents: int = 5
    """if these are more than so many; a few near copies are no boilerplate."""
    line_words: int = 4
    """Shorter lines, which chance repeats, must reach the share of a host of any size."""
    left_share: float = 0.3
    """A document that keeps a smaller share of its words is rejected."""
    least_words: int = 50
    """A document with fewer words fails before lines are looked at."""
    repeated_percent: int = 50
    """So does one with a larger share of its words in repeated three-word runs."""


def repeated_words(text_words: list[bytes], size: int = 3) -> int:
    """Words covered by runs of ``size`` words that occur twice or more, the first included."""
    n = len(text_words) - size + 1
    if n < 2:
        return 0
    number = {w: k for k, w in enumerate(set(text_words))}
    ids = np.fromiter(map(number.__getitem__, text_words), np.int64, len(text_words))
    runs = ids[:n]
    for k in range(1, size):
        if len(number) > 2_000_000:  # three such numbers would not fit 64 bits
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(number) + ids[k : n + k]
    _, inverse, counts = np.unique(runs, return_inverse=True, return_counts=True)
    covered = np.zeros(len(text_words), bool)
    for k in range(size):
        covered[k : n + k] |= counts[inverse] > 1
    return int(covered.sum())


_LINE_BYTES = bytes(ord("0") if chr(b).isdigit() and b < 128 else LOWER[b] for b in range(256))


def line_key(line: bytes) -> bytes:
    """A line without differences of case (A-Z), white space or digits."""
    return b" ".join(line.translate(_LINE_BYTES).split())


def measure(text: bytes | None) -> tuple:
    """Counts of one text, its hash, and its distinct lines: hash, words, words in all its copies.

    Only copies share the text's hash: many copies of one document must not turn its lines
    into boilerplate.
    """
    text = text or b""
    found = words(text)
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    continued = np.count_nonzero(np.frombuffer(text, np.uint8) & 0xC0 == 0x80)  # bytes that start no character
    keys = list(map(line_key, lines))
    distinct, first, at = np.unique(numbers(keys), return_index=True, return_inverse=True)
    sizes = np.array([k.count(b" ") + 1 for k in keys], np.int64)
    return (
        len(found),
        sum(map(len, found)) - int(continued),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(found),
        int(numbers([text]).astype(np.int64)[0]),
        distinct.astype(np.int64),
        sizes[first],
        sizes[first] * np.bincount(at, minlength=len(distinct)),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LINES = ("line", "line_size", "line_words")


def row_key(id_column: str) -> F.Column:
    """Ties a verdict to its document: a hash of the id and the text."""
    return F.xxhash64(id_column, "text")


def measure_documents(docs: DataFrame, id_column: str, host: str) -> DataFrame:
    """One row per document: id, host, the counts, the text's hash and its lines."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*map(measure, raw(batch.column("text"))), strict=True))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c) for c in ("_row", "_id", "row_key", "_host")]
                    + [pa.array(c, pa.int64()) for c in rows[:6]]
                    + [lists(list(c), pa.int64()) for c in rows[6:]],
                    names=["_row", "_id", "row_key", "_host", *COUNTS, "text_key", *LINES],
                )

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        F.col(id_column).alias("_id"),
        row_key(id_column).alias("row_key"),
        F.col(host).cast("string").alias("_host"),
        "text",
    )
    longs = ", ".join([*(f"{c} long" for c in (*COUNTS, "text_key")), *(f"{c} array<long>" for c in LINES)])
    return rows.mapInArrow(scan, f"_row long, _id {id_type}, row_key long, _host string, {longs}")


def judge_documents(docs: DataFrame, host: str = "source", limits: Limits = Limits(), id_column: str = "doc_id") -> DataFrame:
    """One row per document with its counts, ``boilerplate`` (hashes of the lines to remove),
    ``n_removed`` (words in them), ``base_failed`` and ``kept``.

    A null or empty text has no words and fails. Documents without a host form one host.
    Repeated rows are judged alike and count once among a line's documents, as do exact
    copies of a document; texts that differ count each. Other columns are dropped.
    """
    measured = written(measure_documents(docs, id_column, host), "measured")
    lines = measured.select(
        "_row", F.coalesce("_host", F.lit("")).alias("_host"), "text_key", F.inline(F.arrays_zip(*LINES))
    )
    hosts = written(
        measured.select(F.coalesce("_host", F.lit("")).alias("_host"), "text_key").distinct().groupBy("_host").agg(F.count("*").alias("texts")),
        "hosts",
    )
    share = F.greatest(F.lit(limits.least_documents), limits.host_share * F.col("texts"))
    limit = F.when(F.col("line_size") < limits.line_words, share).otherwise(F.least(F.lit(limits.line_documents), share))
    # Distinct texts first, so that a line in very many documents is folded before it is counted.
    counts = lines.select("_host", "line", "line_size", "text_key").distinct().groupBy("_host", "line", "line_size").count()
    counts = counts.filter(F.col("count") > min(limits.line_documents, limits.least_documents))
    common = written(join_sized(counts, hosts, "_host", "inner").filter(F.col("count") > limit).select("_host", "line"), "boilerplate")
    removed = (
        join_sized(lines, common, ["_host", "line"], "inner")
        .groupBy("_row")
        .agg(F.sum("line_words").alias("n_removed"), F.collect_list("line").alias("boilerplate"))
    )
    base_failed = (F.col("n_words") < limits.least_words) | (
        100 * F.col("n_repeat_words") > limits.repeated_percent * F.col("n_words")
    )
    left = F.col("n_words") - F.col("n_removed")
    return (
        measured.drop(*LINES, "text_key")
        .join(removed, "_row", "left")
        .withColumn("n_removed", F.coalesce("n_removed", F.lit(0).cast("long")))
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (left >= limits.left_share * F.col("n_words")))
        .withColumnRenamed("_id", id_column)
    )


def without_boilerplate(docs: DataFrame, host: str = "source", limits: Limits = Limits()) -> DataFrame:
    """``docs`` without rejected documents and, in the others, without boilerplate lines.

    A column ``n_chars`` follows the text; all others stay as they are, whatever their names.
    Rows with the same id and text share one verdict; a null or empty text is rejected.
    """
    judged = judge_documents(docs, host, limits).filter(~F.col("kept") | (F.col("n_removed") > 0))
    judged = judged.select(*(F.col(c).alias(f"_{c}") for c in ("row_key", "kept", "boilerplate")))
    changed = written(judged.dropDuplicates(["_row_key"]), "changed")

    @F.pandas_udf("string")
    def remove(texts: pd.Series, lines: pd.Series) -> pd.Series:
        return pd.Series([drop_lines(t, b) if b is not None else t for t, b in zip(texts, lines, strict=True)])

    joined = join_sized(docs.withColumn("_row_key", row_key("doc_id")), changed, "_row_key")
    text = F.when(F.col("_boilerplate").isNull(), F.col("text")).otherwise(remove("text", "_boilerplate"))
    return with_text(joined.filter(F.coalesce("_kept", F.lit(True))), text).select(*docs.columns)


def drop_lines(text: str, hashes: np.ndarray) -> str:
    lines = text.split("\n")
    own = numbers([line_key(line.encode()) for line in lines]).astype(np.int64)
    return "\n".join(line for line, gone in zip(lines, np.isin(own, hashes), strict=True) if not gone)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; sources serve as hosts."""
    judged = judge_documents(read(spark, folder, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "n_removed")
