"""Hard negatives: for each anchor, rows of other labels that score close to its positives.

Anchors are grouped into clusters of similar direction. In each part of the candidates, a
cluster sorts them once by an upper bound that holds for every member: nobody in it can score
more than |candidate| * cos(angle to the cluster's centre - the cluster's widest angle), times
the member's own length. Every member walks down this shared list and stops where the bound
falls below what it still needs, so no row it has left out can belong to its result.

Components are rounded down to 256ths, so scores are integers and the same on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstar.llm.tables import written

SCALE = 256
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90
"""A hard negative scores between these shares of the positive's score."""
BLOCK_VALUES = 1 << 22
"""Vector components of the anchors that are sent to every executor at once."""
PART_VALUES = 1 << 22
"""Vector components of the candidates behind one shared list."""
CLUSTER = 64
"""Anchors of a cluster, on average."""
STEP = 256
"""Candidates that are compared before the bound is looked at again; doubled every time."""
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; beyond 64 bits they stay at the type's ends."""
    reach = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if reach < 1 << 23:  # no partial sum is larger than the product of the lengths
        return (a.astype(np.float32) @ b.astype(np.float32).T).astype(np.int64)
    if reach < 1 << 52:
        return (a @ b.T).astype(np.int64)
    a, b = (np.array([[int(x) for x in row] for row in rows], object).reshape(rows.shape) for rows in (a, b))
    return np.clip(a @ b.T, LOWEST, HIGHEST).astype(np.int64)


def directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass
class Rows:
    """Vectors of one length with their ids and labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def __getitem__(self, at: np.ndarray | slice) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at])


def by_length(ids: np.ndarray, labels: np.ndarray, vectors: pa.ListArray) -> dict[int, Rows]:
    """Rows of each vector length, components rounded down to 256ths."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    starts = np.cumsum(sizes) - sizes
    out = {}
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        out[int(size)] = Rows(ids[at], labels[at], values[starts[at][:, None] + np.arange(size)])
    return out


@dataclass
class Wants:
    """What anchors look for: scores from ``low`` to ``high``; ``owner`` is the anchor's place."""

    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray
    tag: np.ndarray
    """Returned with every row found for it."""

    def __getitem__(self, at: np.ndarray) -> Wants:
        return Wants(self.owner[at], self.low[at], self.high[at], self.tag[at])


@dataclass
class Cluster:
    anchors: Rows
    wants: Wants
    centre: np.ndarray
    width: float
    """Widest angle between a member and the centre."""


def clusters(anchors: Rows, wants: Wants, rounds: int = 4) -> list[Cluster]:
    """Group anchors by direction with a few rounds of k-means."""
    ways = directions(anchors.vectors)
    centres = ways[:: max(1, min(CLUSTER, len(ways)))]
    for _ in range(rounds):
        near = (ways @ centres.T).argmax(1)
        centres = directions(np.stack([ways[near == k].sum(0) if (near == k).any() else centres[k] for k in range(len(centres))]))
    near = (ways @ centres.T).argmax(1)
    out = []
    for k in np.unique(near):
        at = np.flatnonzero(near == k)
        own = wants[np.isin(wants.owner, at)]
        own.owner = np.searchsorted(at, own.owner)
        width = np.arccos(np.clip(ways[at] @ centres[k], -1, 1)).max()
        out.append(Cluster(anchors[at], own, centres[k], float(width)))
    return out


def best(want: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Places of the ``most`` highest scores of every want; ties by smaller id."""
    order = np.lexsort((ids, -scores, want))
    sorted_wants = want[order]
    return order[np.arange(len(order)) - np.searchsorted(sorted_wants, sorted_wants) < most]


def walk(cluster: Cluster, rows: Rows, most: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(want, id, score) of the ``most`` best rows for each want of the cluster."""
    lengths = np.linalg.norm(rows.vectors, axis=1)
    angles = np.arccos(np.clip(directions(rows.vectors) @ cluster.centre, -1, 1))
    bound = lengths * np.cos(np.maximum(angles - cluster.width, 0))
    order = np.argsort(-bound, kind="stable")
    bound = bound[order] * (1 + 1e-6) + 1e-3  # rounding must not end a walk early
    own_length = np.linalg.norm(cluster.anchors.vectors, axis=1)
    wants = cluster.wants
    needed = wants.low.copy()
    want, ids, scores = (np.empty(0, np.int64) for _ in range(3))
    start, step = 0, STEP
    while start < len(order):
        walking = np.flatnonzero(bound[start] * own_length[wants.owner] + 1 >= needed)
        if not len(walking):
            break
        part = rows[order[start : start + step]]
        members, at = np.unique(wants.owner[walking], return_inverse=True)
        anchors = cluster.anchors[members]
        found = products(anchors.vectors, part.vectors)
        allowed = ((anchors.labels[:, None] == part.labels) == same_label) & (anchors.ids[:, None] != part.ids)
        found = found[at]
        hits = allowed[at] & (found >= needed[walking, None]) & (found <= wants.high[walking, None])
        w, c = np.nonzero(hits)
        want = np.concatenate([want, walking[w]])
        ids = np.concatenate([ids, part.ids[c]])
        scores = np.concatenate([scores, found[w, c]])
        kept = best(want, scores, ids, most)
        want, ids, scores = want[kept], ids[kept], scores[kept]
        full, counts = np.unique(want, return_counts=True)
        lasts = np.cumsum(counts) - 1
        done = counts == most
        needed[full[done]] = scores[lasts[done]]
        start, step = start + step, step * 2
    return want, ids, scores


def valid(vector: Column) -> Column:
    """Vectors that exist and have only finite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))


def search(rows: DataFrame, anchors: DataFrame, wants: DataFrame | None, most: int) -> DataFrame:
    """(anchor_id, tag, other_id, score): for each anchor, or each of its wants, its ``most`` best rows.

    Without ``wants`` these are rows of the anchor's own label, else rows of other labels with
    scores from ``low`` to ``high``. The anchors are searched for in blocks of bounded size,
    each in one pass over ``rows``.
    """
    values = anchors.agg(F.sum(F.size("vector"))).first()[0] or 0
    blocks = int(values // BLOCK_VALUES) + 1
    found = []
    for block in range(blocks):
        mine = F.pmod(F.xxhash64("id"), F.lit(blocks)) == block
        table = anchors.filter(mine).select("id", "label", "vector").toArrow().combine_chunks()
        asked = wants.filter(mine).select("id", "low", "high", "tag").toPandas() if wants is not None else None
        found.append(search_block(rows, grouped(table, asked), most, same_label=wants is None))
    ranks = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "other_id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(ranks)).filter(F.col("rank") <= most)


def search_block(rows: DataFrame, block: dict[int, list[Cluster]], most: int, same_label: bool) -> DataFrame:
    """The best rows of each task for the clusters of ``block``."""
    shared = rows.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches):
            for size, candidates in part.items():
                for cluster in shared.value.get(size, []):
                    want, ids, scores = walk(cluster, candidates, most, same_label)
                    if len(want):
                        owner = cluster.wants.owner[want]
                        columns = (cluster.anchors.ids[owner], cluster.wants.tag[want], ids, scores)
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["id", "tag", "other_id", "score"])

    return rows.select("id", "label", "vector").mapInArrow(scan, "id long, tag long, other_id long, score long")


def grouped(anchors: pa.Table, asked) -> dict[int, list[Cluster]]:
    """Clusters of the anchors of every vector length."""
    if not len(anchors):
        return {}
    vectors = pa.concat_arrays(anchors["vector"].chunks)
    ids, labels = (anchors[c].to_numpy().astype(np.int64) for c in ("id", "label"))
    out = {}
    for size, rows in by_length(ids, labels, vectors).items():
        order = np.argsort(rows.ids)
        rows = rows[order]
        if asked is None:
            owner = np.arange(len(rows.ids))
            wants = Wants(owner, np.full(len(owner), LOWEST), np.full(len(owner), HIGHEST), np.zeros(len(owner), np.int64))
        else:
            own = asked[asked["id"].isin(rows.ids)]
            wants = Wants(np.searchsorted(rows.ids, own["id"].to_numpy()), *(own[c].to_numpy() for c in ("low", "high", "tag")))
        out[size] = clusters(rows, wants)
    return out


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[int, Rows]]:
    """The task's rows in parts of bounded size, by vector length."""
    held, values = [], 0

    def part() -> dict[int, Rows]:
        table = pa.Table.from_batches(held)
        ids, labels = (table[c].to_numpy().astype(np.int64) for c in ("id", "label"))
        return by_length(ids, labels, pa.concat_arrays(table["vector"].chunks))

    for batch in batches:
        held.append(batch)
        values += len(batch.column("vector").flatten())
        if values >= PART_VALUES:
            yield part()
            held, values = [], 0
    if held:
        yield part()


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, id_column: str = "vec_id", label: str = "label", vector: str = "embedding"
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), all rows searched.

    An anchor's positives are the five other rows of its label that score highest; each has up
    to ten negatives, the highest-scoring rows of other labels whose score lies between 30 and
    90 % of the positive's. Ties go to the smaller id. ``anchors`` is a condition on ``rows``.

    Rows without id or label, and those whose vector is null or has a null or non-finite
    component, take no part. Of rows that share an id, the one with the smallest label, then
    vector, counts. Vectors of different lengths are never compared. An anchor alone in its
    label, or without negatives in range, has no rows. Other columns are ignored.
    """
    usable = rows.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull() & valid(F.col(vector)))
    chosen = usable.select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(F.col(label).cast("long").alias("label"), F.col(vector).alias("vector")).alias("row"),
        anchors.alias("anchor"),
    )
    chosen = chosen.groupBy("id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("id", "row.*", "anchor")
    ready = written(chosen, "vectors")
    own = ready.filter("anchor")
    positives = written(search(ready, own, None, POSITIVES).select("id", F.col("other_id").alias("positive_id"), "score"), "positives")
    share = F.col("tag").cast("decimal(20,0)") / 100
    wanted = positives.select("id", F.col("score").alias("tag")).distinct().select(
        "id",
        F.ceil(share * LEAST_PERCENT).cast("long").alias("low"),
        F.floor(share * MOST_PERCENT).cast("long").alias("high"),
        "tag",
    )
    negatives = search(ready, own, wanted, NEGATIVES)
    found = positives.withColumnRenamed("score", "tag").join(negatives, ["id", "tag"])
    return found.select(
        F.col("id").alias("anchor_id"),
        "positive_id",
        F.col("rank").cast("int").alias("rank"),
        F.col("other_id").alias("negative_id"),
        F.col("tag").alias("positive_score"),
        F.col("score").alias("negative_score"),
    )
