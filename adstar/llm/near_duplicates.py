"""Near-duplicate documents by min-max hashing, confirmed on the full shingle sets.

Each permutation of the hashed shingles gives two signature values, its minimum and its
maximum, so half the permutations give a signature of the same length. Documents that agree
in a whole band of values are candidates. Candidates that hang together are brought together
in blocks of bounded size, where links are confirmed on complete sets; copies of a text are
one candidate. Only links needed to connect a group are reported, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.llm.tables import join_sized, read, written
from adstar.llm.words import MIX, lists, numbers, raw, scramble, shingles, words
from adstar.operators.components import connected_components

BANDS = 48
PERMUTATIONS_PER_BAND = 3
"""Each band has the minimum and maximum of this many permutations: six values, so a pair
of similarity 0.8 is missed with a chance of (1 - 0.8^6)^48, below one in a million."""
BLOCK_SHINGLES = 2_000_000
"""Shingles of one candidate group compared in one task; larger groups are compared block by block."""


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` lower-cased words; a shorter text is one run."""
    return np.unique(shingles(numbers(words(text, lower=True)), size))


def band_keys(found: np.ndarray, bands: int = BANDS, per_band: int = PERMUTATIONS_PER_BAND) -> np.ndarray:
    """One number for each band of the min-max signature; none for an empty set."""
    if not len(found):
        return np.empty(0, np.int64)
    factors = scramble(np.arange(1, bands * per_band + 1, dtype=np.uint64)) | np.uint64(1)
    ends = np.empty((2, len(factors)), np.uint64)
    for k, factor in enumerate(factors):  # an odd factor permutes the 64-bit numbers
        moved = found * factor
        ends[0, k], ends[1, k] = moved.min(), moved.max()
    keys = np.arange(bands, dtype=np.uint64)
    for values in ends.reshape(2 * per_band, bands):
        keys = scramble(keys * MIX + values)
    return keys.astype(np.int64)


def links(ids: list, sets: list[np.ndarray], threshold: int) -> Iterator[tuple[int, int]]:
    """Pairs that connect all documents which similarities of ``threshold`` percent connect.

    A document is compared with all others at once. One that already belongs to the largest
    group need not be, since whatever is outside the group is compared with it in its turn.
    """
    sizes = np.array(list(map(len, sets)))
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(ids))
    members = np.ones(len(ids), np.int64)
    waiting = np.ones(len(ids), bool)
    mark = np.zeros(codes.max() + 1, np.int32)
    while True:
        outside = np.flatnonzero(waiting & (group != np.argmax(members)))
        if not len(outside):
            return
        k = outside[0]
        own = codes[starts[k] : starts[k + 1]]
        mark[own] = 1
        shared = np.add.reduceat(mark[codes], starts[:-1])
        mark[own] = 0
        waiting[k] = False
        alike = np.flatnonzero(100 * shared >= threshold * (sizes + sizes[k] - shared))
        for g in np.unique(group[alike]):
            if g != group[k]:
                yield ids[k], ids[alike[group[alike] == g][0]]
        joined = np.isin(group, group[alike])
        members[np.unique(group[joined])] = 0
        group[joined] = group[k]
        members[group[k]] = joined.sum()


def signatures(docs: DataFrame, id_column: str, size: int) -> DataFrame:
    """One row per document: id, ``text_key``, ``n_shingles`` and ``bands``."""
    id_type = docs.schema[id_column].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, size) for t in raw(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("text_key"),
                    pa.array(map(len, sets), pa.int64()),
                    lists([band_keys(s) for s in sets], pa.int64()),
                ],
                names=["id", "text_key", "n_shingles", "bands"],
            )

    rows = docs.select(F.col(id_column).alias("id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sign, f"id {id_type}, text_key long, n_shingles long, bands array<long>")


def confirmed_links(docs: DataFrame, groups: DataFrame, id_column: str, size: int, threshold: int) -> DataFrame:
    """Links (a, b) inside candidate groups, confirmed on the full shingle sets.

    ``groups`` has (id, component, n_shingles). A group beyond ``BLOCK_SHINGLES`` is cut into
    blocks by a hash of the id, and every two of its blocks meet in a task of their own.
    """
    parts = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_SHINGLES)).cast("int").alias("parts"))
    blocks = groups.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = blocks.withColumn("other", other).select(
        F.col("id"), "component", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q")
    )
    id_type = docs.schema[id_column].dataType.simpleString()
    texts = join_sized(docs.select(F.col(id_column).alias("id"), "text"), written(blocks, "blocks"), "id", "inner")

    def compare(table: pa.Table) -> pa.Table:
        rows = zip(table.column("id").to_pylist(), table.column("component").to_pylist(), raw(table.column("text")), strict=True)
        by_component: dict = {}
        for row_id, component, text in rows:
            if len(found := shingle_set(text, size)):
                by_component.setdefault(component, []).append((row_id, found))
        pairs = [
            pair
            for own in by_component.values()
            if len(own) > 1
            for pair in links([row_id for row_id, _ in own], [found for _, found in own], threshold)
        ]
        kind = table.column("id").type
        return pa.table({"a": pa.array([a for a, _ in pairs], kind), "b": pa.array([b for _, b in pairs], kind)})

    # Small groups share calls of about one block; the later blocks of a large group have their own.
    calls = 1 + (groups.agg(F.sum("n_shingles")).first()[0] or 0) // BLOCK_SHINGLES
    call = F.when(F.col("q") == 0, F.pmod(F.xxhash64("component"), F.lit(calls))).otherwise(F.xxhash64("component"))
    return texts.withColumn("call", call).groupBy("call", "p", "q").applyInArrow(compare, f"a {id_type}, b {id_type}")


def group_documents(docs: DataFrame, size: int = 5, threshold: int = 80, id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``n_shingles`` and ``component_id``, the smallest id reachable
    over documents whose sets of ``size``-word shingles are at least ``threshold`` percent alike.

    Case (A-Z) and white space are ignored. A null or empty text has no shingles and is linked
    with nothing. Ids should be unique; repeated rows get equal results. A row without id
    gets the component of an equal text, else null. Other columns are dropped.
    """
    signed = written(signatures(docs, id_column, size), "signatures")
    # Copies of a text stand behind the one with the smallest id.
    copies = written(
        signed.filter("n_shingles > 0 AND id IS NOT NULL")
        .groupBy("text_key")
        .agg(F.min("id").alias("first"), F.min_by(F.struct("n_shingles", "bands"), "id").alias("s")),
        "texts",
    )
    bands = copies.select(F.col("first").alias("id"), F.explode("s.bands").alias("band"))
    hubs = bands.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).filter("hub != last")
    candidates = bands.join(hubs.drop("last"), "band").filter("id != hub").select("id", "hub").distinct()
    groups = connected_components(candidates, "id", "hub").withColumnRenamed("node", "id")
    groups = written(groups.join(copies.select(F.col("first").alias("id"), "s.n_shingles"), "id"), "groups")
    linked = connected_components(confirmed_links(docs, groups, id_column, size, threshold))
    firsts = join_sized(copies.select("text_key", "first"), linked.withColumnRenamed("node", "first"), "first")
    firsts = written(firsts.select("text_key", F.coalesce("component", "first").alias("component")), "components")
    return join_sized(signed.drop("bands"), firsts, "text_key").select(
        F.col("id").alias(id_column), "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose two-word shingles are at least 80 % alike; one of each is kept."""
    grouped = group_documents(read(spark, folder, "documents"), size=2)
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with the document of the smallest id for each group of near duplicates."""
    gone = group_documents(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return join_sized(docs, written(gone, "duplicates"), "doc_id", "left_anti").select(*docs.columns)
