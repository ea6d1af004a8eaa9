"""Lasting shifts in a campaign's share of its client's delivery."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from adstar.sources.tables import Tables, catalog

EQUAL = 1e-6
"""Divisions whose sums differ by less are equally good."""


def level_ends(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """Last positions of the levels that describe the share ``counts / totals`` best.

    The best division has the largest likelihood after a charge of 2 ln(n) for each further
    level. Among equals the one with fewer levels wins, then the one that shifts earlier. The
    best division of every tail of the days is found once, from the last day backwards.
    """
    n = len(counts)
    charge = 2 * np.log(n)
    c, t = (np.append(0, np.cumsum(x, dtype=float)) for x in (counts, totals))
    value, levels, end = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    value[n] = charge  # the last level has no further one to pay for
    for start in range(n - 1, -1, -1):
        inside, whole = c[start + 1 :] - c[start], t[start + 1 :] - t[start]
        sums = inside * np.log(np.where(inside > 0, inside, 1) / np.where(inside > 0, whole, 1)) + value[start + 1 :] - charge
        equal = np.flatnonzero(sums >= sums.max() - EQUAL)
        best = equal[np.argmin(levels[start + 1 + equal])]
        value[start], levels[start], end[start] = sums[best], levels[start + 1 + best] + 1, start + best
    ends, at = [], 0
    while at < n:
        ends.append(int(end[at]))
        at = ends[-1] + 1
    return ends


@F.pandas_udf(ArrayType(IntegerType()))
def _ends(counts: pd.Series, totals: pd.Series) -> pd.Series:
    return pd.Series([level_ends(c, t) for c, t in zip(counts, totals, strict=True)])


def delivery_change_points(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Each campaign's days divided into levels of steady share in its client's impressions.

    Impressions are counted per day first, so a campaign is one row with a number for each
    delivery day of its client, 0 where it had none. Impressions without campaign are
    treated as a campaign; repeated rows each count.
    """
    daily = catalog(spark, source).impression.groupBy("client", "campaign_id", "file_date").agg(F.count("*").alias("n"))
    totals = daily.groupBy("client", "file_date").agg(F.sum("n").alias("total"))
    calendar = totals.groupBy("client").agg(F.array_sort(F.collect_list(F.struct("file_date", "total"))).alias("days"))
    own = daily.groupBy("client", "campaign_id").agg(F.map_from_entries(F.collect_list(F.struct("file_date", "n"))).alias("own"))
    rows = own.join(calendar, "client").select(
        "client",
        "campaign_id",
        "days",
        F.transform("days", lambda d: F.coalesce(F.col("own")[d["file_date"]], F.lit(0))).alias("counts"),
    )
    levels = rows.withColumn("ends", _ends("counts", F.col("days.total"))).select("*", F.posexplode("ends").alias("level", "last"))
    first = F.when(F.col("level") == 0, 0).otherwise(F.get("ends", F.col("level") - 1) + 1)

    def total(values: str) -> F.Column:
        return F.aggregate(F.slice(values, F.col("first") + 1, F.col("last") - F.col("first") + 1), F.lit(0).cast("long"), lambda a, x: a + x)

    found = levels.withColumn("first", first).select(
        "client",
        "campaign_id",
        F.get("days", F.col("first"))["file_date"].alias("first_date"),
        F.get("days", F.col("last"))["file_date"].alias("last_date"),
        total("counts").alias("impressions"),
        (total("counts") / total("days.total")).alias("share"),
    )
    before = F.lag("share").over(Window.partitionBy("client", "campaign_id").orderBy("first_date"))
    return found.withColumn("share_change", F.col("share") - before)
