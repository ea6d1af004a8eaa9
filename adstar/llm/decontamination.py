"""Find and remove passages of benchmark items in training documents.

The items' word n-grams are normalised, hashed and sent to every executor; each document's
word windows are looked up in that set and every hit is compared word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import numbered, read
from adstar.llm.words import LOWER, raw, shingles

WINDOW = 13
"""Words of one window; an item with fewer words is a single window."""
BLOCK_BYTES = 32 << 20
"""Benchmark text sent to executors at once; a larger benchmark is searched in several blocks."""

# Letters, digits and everything beyond ASCII belong to words; upper case becomes lower case.
_WORD_BYTES = bytes(LOWER[b] if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256))
_FOUND = "n_words long, spans array<array<long>>, items array<string>"


def normal_words(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class WindowSet:
    """Every window of the benchmark items: by length, sorted 64-bit hashes with the windows' places."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        self.vocabulary: dict[bytes, int] = {}
        self.items: list[str | None] = []
        texts, found, at = [np.empty(0, np.uint32)], {}, 0
        for item, text in items:
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in normal_words(text)], np.uint32)
            if len(ids):
                size = min(window, len(ids))
                hashes, first = np.unique(shingles(ids.astype(np.uint64), size), return_index=True)
                found.setdefault(size, []).append((hashes, first + at, np.full(len(first), len(self.items), np.int32)))
                self.items.append(item)
                texts.append(ids)
                at += len(ids)
        self.words = np.concatenate(texts)
        self.windows = {}
        for size, parts in found.items():
            hashes, starts, owners = map(np.concatenate, zip(*parts, strict=True))
            order = np.argsort(hashes)
            self.windows[size] = hashes[order], starts[order], owners[order]

    def search(self, text: bytes | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged [start, end) word spans of all occurrences, and their items."""
        found = normal_words(text)
        if not found:
            return 0, [], set()
        get = self.vocabulary.get
        ids = np.fromiter(map(get, found, repeat(0)), np.int64, len(found))
        # Only runs of benchmark words can hold a window.
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids > 0, [0]]).astype(np.int8)))
        spans, owners = [], set()
        for start, end in edges.reshape(-1, 2):
            for size, (hashes, starts, items) in self.windows.items():
                if end - start < size:
                    continue
                run = shingles(ids[start:end].astype(np.uint64), size)
                first = np.searchsorted(hashes, run)
                hits = np.flatnonzero(hashes[np.minimum(first, len(hashes) - 1)] == run)
                for k, low, high in zip(hits + start, first[hits], np.searchsorted(hashes, run[hits], "right"), strict=True):
                    same = (self.words[starts[low:high, None] + np.arange(size)] == ids[k : k + size]).all(1)
                    if same.any():
                        spans.append((int(k), int(k) + size))
                        owners.update(items[low:high][same].tolist())
        return len(found), merged(spans), {self.items[k] for k in owners} - {None}


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (hit [start, end) word positions) and ``items``.

    Both tables need a ``text`` column, ``benchmark`` also ``item_id``. A null or empty text
    has no words and no hits; an item without words has no window; items repeated under one
    id count once, and an item without id marks words but is not named. Columns of ``docs``
    with the names of the results are replaced.

    The size of the benchmark is measured first. What fits in ``block_bytes`` is searched in
    one pass without a shuffle; a larger benchmark is split into blocks of that size, each
    read and sent on its own, and the hits of a document are merged.
    """
    spark = docs.sparkSession
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    docs = docs.drop("n_words", "spans", "items")
    keep = docs.columns

    def hits(rows: DataFrame, block: int) -> DataFrame:
        own = benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block) if blocks > 1 else benchmark
        items = [(r[0], r[1] and bytes(r[1])) for r in own.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).collect()]
        shared = spark.sparkContext.broadcast(WindowSet(items, window))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                found = [known.search(t) for t in raw(batch.column("text"))]
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns,
                        pa.array([f[0] for f in found], pa.int64()),
                        pa.array([f[1] for f in found], pa.list_(pa.list_(pa.int64()))),
                        pa.array([sorted(f[2]) for f in found], pa.list_(pa.string())),
                    ],
                    names=[*batch.schema.names, "n_words", "spans", "items"],
                )

        schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), _FOUND])
        return rows.mapInArrow(scan, schema)

    if blocks == 1:
        return hits(docs, 0)
    # One pass for each block; the hits of a document meet under a digest of its row.
    key = F.struct(*(F.col(f"`{c}`") for c in keep if c != "text"), F.xxhash64("text").alias("_text"))
    keyed = docs.withColumn("_key", F.sha2(F.to_json(key), 256))
    parts = [hits(keyed.select("_key", "text"), k).select("_key", "n_words", "spans", "items") for k in range(blocks)]
    together = (
        reduce(DataFrame.union, parts)
        .groupBy("_key")
        .agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        )
    )
    merge = F.udf(lambda s: [list(x) for x in merged([tuple(x) for x in s])], "array<array<long>>")
    return keyed.join(together.withColumn("spans", merge("spans")), "_key").drop("_key")


def hit_words() -> F.Column:
    """Number of words inside the spans."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def contaminated(parts: int = 20) -> F.Column:
    """Whether at least one in ``parts`` words, and one at all, stands in a benchmark window."""
    return (hit_words() > 0) & (parts * hit_words() >= F.col("n_words"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those in benchmark windows, the items found and a digest of their ids."""
    found = find_benchmark(read(spark, folder, "documents").select("doc_id", "text"), read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        hit_words().alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
        "spans",
    )


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, all columns as they were.

    Null and empty texts stay, and repeated rows are judged alike.
    """
    rows = numbered(docs)
    return find_benchmark(rows, benchmark).filter(~contaminated()).select(*rows.columns).toDF(*docs.columns)
