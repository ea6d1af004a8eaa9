"""Sessionization that does not put a heavy user in one task.

A session is a run of a user's events in which no gap between consecutive events
exceeds ``gap``. Computing it with one window per user would sort all of a robot's
events in a single task. Instead events are cut into fixed time buckets: sessions are
first built inside each (user, bucket), then the per-bucket sessions (a handful per
bucket) are stitched across bucket boundaries with a second, much smaller window. The
result is identical to the one-window definition because a gap larger than ``gap``
inside a bucket is also a gap across the whole timeline, and consecutive bucket
sessions are merged exactly when the boundary gap is at most ``gap``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.time import MICROS_PER_HOUR, floor_div

THIRTY_MINUTES = 1_800_000_000


def local_sessions(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    item_col: str,
    gap: int = THIRTY_MINUTES,
    bucket: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Sessions inside each (keys, time bucket): start, end, row count and item set.

    Consecutive pieces of one session that crosses a bucket boundary are returned
    separately; ``stitch`` joins them.
    """
    keys = list(keys)
    ev = events.select(*keys, F.col(time_col).alias("__t"), F.col(item_col).alias("__item")).withColumn(
        "__b", floor_div("__t", bucket)
    )
    in_bucket = Window.partitionBy(*keys, "__b").orderBy("__t")
    starts = F.col("__t") - F.lag("__t").over(in_bucket)
    ev = ev.withColumn("__new", F.when(starts.isNull() | (starts > gap), 1).otherwise(0))
    ev = ev.withColumn("__local", F.sum("__new").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)))
    return ev.groupBy(*keys, "__b", "__local").agg(
        F.min("__t").alias("start"),
        F.max("__t").alias("end"),
        F.count(F.lit(1)).alias("rows"),
        F.collect_set("__item").alias("items"),
    ).drop("__b", "__local")


def stitch(pieces: DataFrame, keys: Sequence[str], gap: int = THIRTY_MINUTES) -> DataFrame:
    """Merge (start, end, rows, items) pieces per key whose gaps are at most ``gap``.

    Pieces may overlap (a late event inside a known session); a piece starts a new
    session only when it begins more than ``gap`` after every earlier piece has ended.
    Runs over pieces, not events, so even a very active key has few rows here.
    """
    keys = list(keys)
    along = Window.partitionBy(*keys).orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("__new", F.when(reach.isNull() | (F.col("start") - reach > gap), 1).otherwise(0))
    pieces = pieces.withColumn("__sid", F.sum("__new").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy(*keys, "__sid").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.sum("rows").alias("rows"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
    ).drop("__sid")


def sessionize(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    item_col: str,
    gap: int = THIRTY_MINUTES,
    bucket: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Sessions of ``events`` per ``keys``: start, end, row count and distinct non-null items.

    ``events`` must have no null ``time_col``. ``bucket`` only bounds the work per task;
    it does not change the result.
    """
    pieces = local_sessions(events, keys, time_col, item_col, gap, bucket)
    return stitch(pieces, keys, gap).select(
        *keys,
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        F.col("rows").alias("impressions"),
        F.size("items").cast("long").alias("campaigns"),
    )
