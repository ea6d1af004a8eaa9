"""Largest number of events in any sliding time window, without one task per heavy key.

For a window length ``w``, the busiest window ``[t, t + w)`` can always be taken to
start at an event. Time is cut into buckets of length ``w``: a window starting in
bucket ``m`` ends before bucket ``m + 2``, so it only sees events of buckets ``m`` and
``m + 1``. Each event is therefore also copied into the previous bucket as a "tail"
row, after which every bucket holds all events its windows can reach, and a range
window over one (key, bucket) partition counts them exactly.

When only keys above a limit matter, events are first counted per bucket, and only buckets
that exceed the limit together with the next one are looked at event by event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstar.functions.time import floor_div


def max_events_in_window(events: DataFrame, keys: Sequence[str], time_col: str, width: int, above: int = 0) -> DataFrame:
    """Per key: the largest count of events in a half-open window of ``width`` (same units as time).

    Keys without a window of more than ``above`` events may be missing or counted too low.
    """
    keys = list(keys)
    ev = events.select(*keys, F.col(time_col).alias("__t")).withColumn("__b", floor_div("__t", width))
    copies = F.explode(
        F.array(
            F.struct(F.col("__b").alias("b"), F.lit(True).alias("start")),
            F.struct((F.col("__b") - 1).alias("b"), F.lit(False).alias("start")),
        )
    )
    rows = ev.select(*keys, "__t", copies.alias("__c")).select(
        *keys, "__t", F.col("__c.b").alias("__bucket"), F.col("__c.start").alias("__start")
    )
    if above:
        counts = ev.groupBy(*keys, "__b").agg(F.count(F.lit(1)).alias("__n"))
        reach = counts.select(*keys, F.explode(F.array("__b", F.col("__b") - 1)).alias("__bucket"), "__n")
        busy = reach.groupBy(*keys, "__bucket").agg(F.sum("__n").alias("__n")).filter(F.col("__n") > above)
        rows = rows.join(busy.drop("__n"), [*keys, "__bucket"], "left_semi")
    window = Window.partitionBy(*keys, "__bucket").orderBy("__t").rangeBetween(0, width - 1)
    counted = rows.withColumn("__in_window", F.count(F.lit(1)).over(window)).filter(F.col("__start"))
    return counted.groupBy(*keys).agg(F.max("__in_window").alias("max_in_window"))
