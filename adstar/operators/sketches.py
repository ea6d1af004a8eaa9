"""Mergeable summaries: frequent items and bottom-k set summaries.

Both are computed per partition or per group and merged with ordinary Spark
aggregations, so no task ever sees more than one partition's rows or one group's
bounded summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

def frequent_items(df: DataFrame, key: str, item: str, tracked: int, top: int) -> DataFrame:
    """Per key: its ``top`` most frequent items with estimated counts, and the key's row total.

    Returns (key, item, count, total). Spark's frequent-items sketch tracks ``tracked`` items
    per key in each task and merges the sketches; an estimate is at most
    ``2.7 * total / tracked`` away from the true count.
    """
    top_items = F.call_function("approx_top_k", F.col(item), F.lit(top), F.lit(tracked))
    agg = df.groupBy(key).agg(top_items.alias("__top"), F.count(F.lit(1)).alias("total"))
    return agg.select(key, F.inline("__top").alias(item, "count"), "total")


def bottom_k(df: DataFrame, keys: Sequence[str], member: str, k: int) -> DataFrame:
    """Bottom-k summary of each group's distinct members: the k smallest 64-bit member hashes.

    Returns (keys, hashes sorted ascending, members = exact distinct count). A group
    with at most k members keeps all of them, so its summary is exact.
    """
    keys = list(keys)
    df = df.filter(F.col(member).isNotNull())
    hashed = df.select(*keys, F.xxhash64(member).alias("__h")).distinct()
    smallest = Window.partitionBy(*keys).orderBy("__h")
    kept = hashed.withColumn("__r", F.row_number().over(smallest)).filter(F.col("__r") <= k)
    sizes = df.groupBy(*keys).agg(F.countDistinct(member).alias("members"))
    sketch = kept.groupBy(*keys).agg(F.array_sort(F.collect_list("__h")).alias("hashes"))
    return sketch.join(sizes, keys)


def estimated_jaccard(places: str, size_a: str, size_b: str, k: int) -> Column:
    """Jaccard index of two sets from what their bottom-k summaries share (exact when both are complete).

    ``places`` holds, for every hash in both summaries, the sum of its places in the two,
    counted from 1; ``size_a`` and ``size_b`` are the summaries' sizes. Among the k smallest
    hashes of the union, the fraction present in both summaries estimates the Jaccard index
    with standard error at most 0.5/sqrt(k).
    """
    # In the union, the i-th shared hash comes i places earlier than that sum, as i hashes are in both.
    both = F.size(F.filter(F.array_sort(places), lambda place, i: place - (i + 1) <= k))
    union_k = F.least(F.lit(k), F.col(size_a) + F.col(size_b) - F.size(places))
    return both / union_k.cast("double")
