"""Billing jobs over redelivered impressions: corrected costs and the published delivery mart.

The ad server redelivers a line when its billable cost changes. Lines are therefore
identified by every column except the delivery date and that cost, and carry the cost of
their latest delivery.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar import schemas
from adstar.config import run_folder
from adstar.functions.time import utc_date
from adstar.operators.lines import line_columns, line_hash
from adstar.sources.tables import Tables, catalog

COST = "dbm_billable_cost_usd"


def _cost() -> Column:
    return F.coalesce(F.col(COST), F.lit(0)).cast("long")


def _delivery_day() -> Column:
    """The delivery date as a day number, which hash aggregation can keep a maximum of."""
    return F.unix_date(F.to_date("file_date"))


def billing_corrections(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per delivery and campaign: lines redelivered at another cost, and the adjustment due.

    A line's cost in a delivery is the largest it has there, null as 0. Repeats are folded
    before the shuffle, so a line's history holds one narrow row per delivery date.
    """
    h1, h2 = line_hash(without=[COST])
    line = ["client", "campaign_id", "h1", "h2"]
    daily = (
        catalog(spark, source).impression.withColumns({"h1": h1, "h2": h2})
        .groupBy(*line, "file_date")
        .agg(F.max(_cost()).alias("cost"))
    )
    previous = F.lag("cost").over(Window.partitionBy(*line).orderBy("file_date"))
    return (
        daily.withColumn("previous", previous)
        .filter(F.col("cost") != F.col("previous"))
        .groupBy("client", "file_date", "campaign_id")
        .agg(
            F.count(F.lit(1)).alias("corrected_lines"),
            F.sum("previous").alias("previous_cost_usd"),
            F.sum("cost").alias("corrected_cost_usd"),
            F.sum(F.col("cost") - F.col("previous")).alias("adjustment_usd"),
        )
    )


def _unusable_reasons() -> Column:
    rules = [
        ("event_time", F.col("event_time").isNull() | (F.col("event_time") <= 0)),
        ("ids", F.col("advertiser_id").isNull() | F.col("campaign_id").isNull() | F.col("placement_id").isNull()),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


def _latest_label(lookup: DataFrame, key: str, label: str) -> DataFrame:
    """One label per client and id, from the latest snapshot that lists the id."""
    return (
        lookup.filter(F.col(key).isNotNull())
        .groupBy("client", key, _delivery_day().alias("day"))
        .agg(F.min(label).alias(label))
        .groupBy("client", key)
        .agg(F.max_by(label, "day").alias(label))
    )


def publish_delivery_mart(spark: SparkSession, source: str | Tables, output_root: str) -> None:
    """Write the daily mart (``<root>/daily``) and the unusable lines (``<root>/quarantine``).

    The mart is partitioned by client and event date. Quarantined lines keep all columns,
    with their latest cost and delivery date, and the reasons. Both tables are
    computed from all deliveries and replaced whole, so a rerun leaves them the same.
    """
    tables = catalog(spark, source)
    tagged = tables.impression.withColumn("reasons", _unusable_reasons())

    identity = [c for c in line_columns() if c != COST]
    unusable = (
        tagged.filter(F.size("reasons") > 0)
        .groupBy(*identity, "reasons")
        .agg(F.max(F.struct("file_date", _cost().alias(COST))).alias("last"))
        .select(*identity, "reasons", "last.*")
    )
    unusable.select(*schemas.IMPRESSION_COLUMNS, "client", "file_date", "reasons").write.mode("overwrite").parquet(
        f"{output_root}/quarantine"
    )

    h1, h2 = line_hash(without=[COST])
    keys = ["client", "event_date", "advertiser_id", "campaign_id", "placement_id"]
    line = [*keys, "user_id", "viewable", "h1", "h2"]
    lines = (
        tagged.filter(F.size("reasons") == 0)
        .withColumns(
            {
                "h1": h1,
                "h2": h2,
                "event_date": utc_date("event_time"),
                "viewable": F.coalesce("active_view_viewable_impressions", F.lit(0)),
            }
        )
        .groupBy(*line, _delivery_day().alias("day"))
        .agg(F.max(_cost()).alias("cost"))
        .groupBy(*line)
        .agg(F.max_by("cost", "day").alias("cost"))
    )
    # Users are folded first, so exact distinct counts need no copies of the rows.
    per_user = lines.groupBy(*keys, "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("viewable").alias("viewable"), F.sum("cost").alias("cost")
    )
    mart = per_user.groupBy(*keys).agg(
        F.sum("n").alias("impressions"),
        F.count("user_id").alias("users"),
        F.sum("viewable").alias("viewable"),
        F.sum("cost").alias("billable_cost_usd"),
    )
    for table, key, label in (
        ("advertisers", "advertiser_id", "advertiser"),
        ("campaigns", "campaign_id", "campaign"),
        ("placements", "placement_id", "placement"),
    ):
        mart = mart.join(_latest_label(tables.lookup(table), key, label), ["client", key], "left")
    mart.repartition("client", "event_date").write.mode("overwrite").partitionBy("client", "event_date").parquet(
        f"{output_root}/daily"
    )


MART_DDL = (
    "client string, event_date date, advertiser_id long, campaign_id long, placement_id long, advertiser string, "
    "campaign string, placement string, impressions long, users long, viewable long, billable_cost_usd long"
)


def clean_delivery_mart(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Publish the labelled daily mart: every line once, at its corrected cost; returns the mart."""
    root = output_root or run_folder(spark, "clean_delivery_mart")
    publish_delivery_mart(spark, source, root)
    columns = [c.split()[0] for c in MART_DDL.split(", ")]
    return spark.read.schema(MART_DDL).parquet(f"{root}/daily").select(*columns)


# Reference SQL (DuckDB dialect, one view per feed table) for the queries above.
_DAILY_LINES_SQL = """
d AS (SELECT * EXCLUDE (dbm_billable_cost_usd), max(coalesce(dbm_billable_cost_usd, 0)) AS cost
      FROM impression GROUP BY ALL)"""

BILLING_CORRECTIONS_SQL = f"""
WITH {_DAILY_LINES_SQL},
l AS (SELECT * EXCLUDE (file_date, cost), list({{'day': file_date, 'cost': cost}} ORDER BY file_date) AS h
      FROM d GROUP BY ALL),
s AS (SELECT client, campaign_id, h, unnest(range(2, len(h) + 1)) AS i FROM l)
SELECT client, h[i].day AS file_date, campaign_id, count(*) AS corrected_lines,
       CAST(sum(h[i - 1].cost) AS BIGINT) AS previous_cost_usd, CAST(sum(h[i].cost) AS BIGINT) AS corrected_cost_usd,
       CAST(sum(h[i].cost - h[i - 1].cost) AS BIGINT) AS adjustment_usd
FROM s WHERE h[i].cost <> h[i - 1].cost GROUP BY ALL
"""


def _label_sql(table: str, key: str, label: str) -> str:
    return (
        f"(SELECT client, {key}, arg_max(l, file_date) AS {label} FROM ("
        f"SELECT client, {key}, file_date, coalesce(min({label}), chr(1)) AS l FROM {table} GROUP BY ALL) GROUP BY ALL)"
    )


CLEAN_DELIVERY_MART_SQL = f"""
WITH {_DAILY_LINES_SQL},
l AS (SELECT * EXCLUDE (file_date, cost), arg_max(cost, file_date) AS cost FROM d GROUP BY ALL),
m AS (SELECT client, DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER) AS event_date,
             advertiser_id, campaign_id, placement_id, count(*) AS impressions, count(DISTINCT user_id) AS users,
             CAST(sum(coalesce(active_view_viewable_impressions, 0)) AS BIGINT) AS viewable,
             CAST(sum(cost) AS BIGINT) AS billable_cost_usd
      FROM l WHERE event_time > 0 AND advertiser_id IS NOT NULL AND campaign_id IS NOT NULL AND placement_id IS NOT NULL
      GROUP BY ALL)
SELECT client, event_date, advertiser_id, campaign_id, placement_id,
       nullif(advertiser, chr(1)) AS advertiser, nullif(campaign, chr(1)) AS campaign, nullif(placement, chr(1)) AS placement,
       impressions, users, viewable, billable_cost_usd
FROM m
LEFT JOIN {_label_sql("advertisers", "advertiser_id", "advertiser")} USING (client, advertiser_id)
LEFT JOIN {_label_sql("campaigns", "campaign_id", "campaign")} USING (client, campaign_id)
LEFT JOIN {_label_sql("placements", "placement_id", "placement")} USING (client, placement_id)
"""
