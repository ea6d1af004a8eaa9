"""Reach of any combination of campaigns and days, from one small stored summary each.

A summary is a theta sketch: the smallest hashes of the users that a campaign reached on a
day. Below the threshold that all summaries of a question share, they hold the same sample of
users, so union, intersection and difference become set operations on hashes, and a count
divided by the sampled share of the hash range estimates the users. A summary that is not full
holds everyone, and its answers are exact.

Summaries are merged by union: adding a delivery changes those of its event dates only, and
adding it again changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adstar.config import run_folder
from adstar.functions.time import utc_date
from adstar.sources.tables import Tables, catalog

SIZE = 1 << 16
"""Hashes of a full summary; an estimate of all its users is off by about 1/256 of them."""
WHOLE_RANGE = (1 << 63) - 1
GROUP = ("client", "campaign_id", "event_date")
SUMMARY_DDL = "client string, campaign_id bigint, hashes array<bigint>, size int, event_date date"


def smallest(hashes: DataFrame, size: int) -> DataFrame:
    """One summary per client, campaign and event date from (client, campaign_id, event_date, hash)."""
    rank = F.row_number().over(Window.partitionBy(*GROUP).orderBy("hash"))
    kept = hashes.distinct().withColumn("rank", rank).filter(F.col("rank") <= size)
    summaries = kept.groupBy(*GROUP).agg(F.array_sort(F.collect_list("hash")).alias("hashes"))
    return summaries.select("client", "campaign_id", "hashes", F.lit(size).alias("size"), "event_date")


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(SUMMARY_DDL).parquet(root)


def add_deliveries(impression: DataFrame, root: str, size: int = SIZE) -> None:
    """Merge impressions into the summaries stored below ``root``.

    The merged days are first written aside, then swapped in day by day, so a stopped run
    can simply be repeated. ``size`` must stay the same for all of a store's deliveries.
    """
    spark = impression.sparkSession
    seen = impression.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    user = F.shiftrightunsigned(F.xxhash64("user_id"), 1).alias("hash")
    new = smallest(seen.select("client", "campaign_id", utc_date("event_time").alias("event_date"), user), size)
    aside = run_folder(spark, "reach")
    new.write.parquet(f"{aside}/new")
    new = spark.read.schema(SUMMARY_DDL).parquet(f"{aside}/new")
    try:
        days = new.select("event_date").distinct()
        stored = read_summaries(spark, root).join(F.broadcast(days), "event_date", "left_semi").select(*new.columns)
        merged = smallest(new.unionByName(stored).select(*GROUP, F.explode("hashes").alias("hash")), size)
        merged.write.parquet(f"{aside}/merged")
        new = spark.read.schema(SUMMARY_DDL).parquet(f"{aside}/merged")
    except AnalysisException as missing:  # the first delivery finds no store
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
    new.repartition("event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root)


def threshold() -> Column:
    """A full summary knows only hashes below its largest one; any other knows them all."""
    return F.when(F.size("hashes") < F.col("size"), F.lit(WHOLE_RANGE)).otherwise(F.element_at("hashes", -1))


def users(count: Column, limit: Column) -> Column:
    return count * (float(WHOLE_RANGE) / limit)


def reach(summaries: DataFrame, reached_by: Sequence[Column], but_not_by: Sequence[Column] = ()) -> DataFrame:
    """(client, users): estimated users in every selection of ``reached_by`` and none of ``but_not_by``.

    A selection is a condition on client, campaign_id and event_date and stands for the union
    of all summaries that meet it. "A or B" is one selection, "A and B" are two.
    """
    chosen = [*reached_by, *but_not_by]
    flags = [F.coalesce(c, F.lit(False)).alias(f"in{i}") for i, c in enumerate(chosen)]
    names = [f"in{i}" for i in range(len(chosen))]
    asked = summaries.select("client", "hashes", threshold().alias("limit"), *flags).filter(F.greatest(F.lit(False), *names))
    limits = asked.groupBy("client").agg(F.min("limit").alias("limit"))
    members = asked.select("client", F.explode("hashes").alias("hash"), *names).groupBy("client", "hash").agg(*(F.max(n).alias(n) for n in names))
    wanted = F.lit(True)
    for i, name in enumerate(names):
        wanted = wanted & (F.col(name) if i < len(reached_by) else ~F.col(name))
    sampled = members.join(limits, "client").filter((F.col("hash") < F.col("limit")))
    return sampled.groupBy("client").agg(users(F.count_if(wanted), F.first("limit")).alias("users"))


def cumulative_reach(summaries: DataFrame) -> DataFrame:
    """Per campaign and day: users reached so far, and those whom no other campaign of the client has reached.

    A sampled user counts for a campaign from their first day with it, and for it alone until
    another campaign reaches them, so running sums over days answer both for all campaigns.
    """
    so_far = Window.partitionBy("client").orderBy("event_date")
    days = summaries.groupBy("client", "event_date").agg(F.min(threshold()).alias("limit"))
    days = days.withColumn("limit", F.min("limit").over(so_far))
    # Once the shared threshold has fallen below a hash, its user leaves the sample.
    steps = days.groupBy("client").agg(F.array_sort(F.collect_list(F.struct("event_date", "limit"))).alias("steps"))

    first = summaries.select(*GROUP, F.explode("hashes").alias("hash")).groupBy("client", "campaign_id", "hash").agg(F.min("event_date").alias("first"))
    by_user = first.groupBy("client", "hash").agg(F.array_sort(F.collect_list(F.struct("first", "campaign_id"))).alias("met"))
    gone = F.get(F.filter("steps", lambda s: s["limit"] <= F.col("hash")), F.lit(0))["event_date"]
    alone_until = F.get("met", F.lit(1))["first"]
    met = by_user.join(F.broadcast(steps), "client").select(
        "client", gone.alias("gone"), alone_until.alias("shared"), F.posexplode("met").alias("place", "m")
    )
    never = F.lit("9999-12-31").cast("date")
    until = F.coalesce("gone", never)
    alone = F.when(F.col("place") == 0, F.least(until, F.coalesce("shared", never))).otherwise(F.col("m.first"))
    changes = met.filter(F.col("m.first") < until).select(
        "client",
        F.col("m.campaign_id").alias("campaign_id"),
        F.inline(
            F.array(
                F.struct(F.col("m.first").alias("event_date"), F.lit(1).alias("all"), F.lit(1).alias("only")),
                F.struct(until.alias("event_date"), F.lit(-1).alias("all"), F.lit(0).alias("only")),
                F.struct(alone.alias("event_date"), F.lit(0).alias("all"), F.lit(-1).alias("only")),
            )
        ),
    )
    asked = summaries.select(*GROUP, F.lit(0).alias("all"), F.lit(0).alias("only"), F.lit(True).alias("asked"))
    daily = changes.withColumn("asked", F.lit(False)).unionByName(asked).groupBy(*GROUP).agg(
        F.sum("all").alias("all"), F.sum("only").alias("only"), F.max("asked").alias("asked")
    )
    running = Window.partitionBy("client", "campaign_id").orderBy("event_date")
    sums = daily.withColumns({"all": F.sum("all").over(running), "only": F.sum("only").over(running)}).filter("asked")
    return sums.join(F.broadcast(days), ["client", "event_date"]).select(
        *GROUP, users(F.col("all"), F.col("limit")).alias("approx_users"), users(F.col("only"), F.col("limit")).alias("approx_only_users")
    )


def reach_of_any_combination(spark: SparkSession, source: str | Tables, root: str | None = None, size: int = SIZE) -> DataFrame:
    """Store the summaries of all deliveries, then answer from them alone how many users each
    campaign had reached by each of its days, and how many of them nobody else had."""
    root = root or f"{run_folder(spark, 'reach')}/summaries"
    add_deliveries(catalog(spark, source).impression, root, size)
    return cumulative_reach(read_summaries(spark, root))


# Reference SQL (DuckDB dialect): the exact numbers that the summaries estimate.
EXACT_REACH_SQL = """
WITH seen AS (SELECT client, campaign_id, user_id,
                     DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER) AS event_date
              FROM impression WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
met AS (SELECT client, campaign_id, user_id, min(event_date) AS first FROM seen GROUP BY ALL),
alone AS (SELECT m.*, (SELECT min(o.first) FROM met o WHERE o.client = m.client AND o.user_id = m.user_id
                       AND o.campaign_id IS DISTINCT FROM m.campaign_id) AS shared FROM met m)
SELECT d.client, d.campaign_id, d.event_date, CAST(count(*) AS DOUBLE) AS approx_users,
       CAST(count_if(shared IS NULL OR shared > d.event_date) AS DOUBLE) AS approx_only_users
FROM (SELECT DISTINCT client, campaign_id, event_date FROM seen) d
JOIN alone a ON a.client = d.client AND a.campaign_id IS NOT DISTINCT FROM d.campaign_id AND a.first <= d.event_date
GROUP BY ALL
"""
