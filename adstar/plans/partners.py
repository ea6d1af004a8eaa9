"""Delivery figures for outside partners, in which no row stands for only a few people.

Places with too few users are merged into the next larger one: market areas into what is
left of their country, countries into what is left of the campaign. What is still too small
then is withheld, and reported apart from the export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.config import run_folder
from adstar.functions.text import normalized_country
from adstar.sources.csv import ROUND_TRIP_OPTIONS, read_csv
from adstar.sources.escapes import escape_text
from adstar.sources.tables import Tables, catalog

LEAST_USERS = 50
"""Distinct users that a published row stands for, at least."""
CAMPAIGN = ("client", "campaign_id")
LEVELS = {"market_area": ("country", "designated_market_area_dma_id"), "country": ("country",), "campaign": ()}
EXPORT_DDL = (
    "client string, campaign_id bigint, level string, country string, designated_market_area_dma_id bigint, "
    "impressions bigint, users bigint, viewable bigint"
)


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_places(impression: DataFrame, root: str, least_users: int = LEAST_USERS) -> None:
    """Write ``<root>/export`` (headed CSV) and ``<root>/withheld`` (impressions per campaign).

    Rows without user are left out of both. Every impression counts in at most one row of the
    export. User ids stay in the working folder below the cluster's checkpoint folder.
    """
    work = run_folder(impression.sparkSession, "partner_export")
    rest = impression.filter(F.col("user_id").isNotNull()).select(
        *CAMPAIGN,
        normalized_country("country_code").alias("country"),
        "designated_market_area_dma_id",
        "user_id",
        F.lit(1).cast("long").alias("impressions"),
        F.coalesce("active_view_viewable_impressions", F.lit(0)).cast("long").alias("viewable"),
    )
    columns = [c.split()[0] for c in EXPORT_DDL.split(", ")]
    export = None
    for level, places in LEVELS.items():
        keys = [*CAMPAIGN, *places]
        # One row per user and place: exact user counts, and a busy place is spread over its users.
        sums = [F.sum(c).alias(c) for c in ("impressions", "viewable")]
        users = _kept(rest.groupBy(*keys, "user_id").agg(*sums), f"{work}/{level}-users")
        groups = _kept(users.groupBy(*keys).agg(*sums, F.count("user_id").alias("users")), f"{work}/{level}")
        enough = F.col("users") >= least_users
        published = groups.filter(enough).withColumn("level", F.lit(level))
        export = published if export is None else export.unionByName(published, allowMissingColumns=True)
        small = groups.filter(~enough)
        same = [users[k].eqNullSafe(small[k]) for k in keys]
        rest = users.join(small, same, "left_semi")
    options = {k: v for k, v in ROUND_TRIP_OPTIONS.items() if k != "escapedText"}
    escape_text(export.select(*columns)).write.mode("overwrite").options(**options).csv(f"{root}/export")
    small.select(*CAMPAIGN, "impressions").write.mode("overwrite").parquet(f"{root}/withheld")


def partner_delivery_export(
    spark: SparkSession, source: str | Tables, output_root: str | None = None, least_users: int = LEAST_USERS
) -> DataFrame:
    """Campaign delivery by place for partners; returns the exported files' rows."""
    root = output_root or run_folder(spark, "partner_delivery_export")
    publish_places(catalog(spark, source).impression, root, least_users)
    return read_csv(spark, f"{root}/export", EXPORT_DDL, ROUND_TRIP_OPTIONS)


# Reference SQL (DuckDB dialect) with the least number of users to fill in.
PARTNER_DELIVERY_EXPORT_SQL = r"""
WITH r AS (SELECT client, campaign_id, upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) AS country,
                  designated_market_area_dma_id AS area, user_id, coalesce(active_view_viewable_impressions, 0) AS v
           FROM impression WHERE user_id IS NOT NULL),
a AS (SELECT client, campaign_id, country, area, count(*) AS n, count(DISTINCT user_id) AS users, sum(v) AS v FROM r GROUP BY ALL),
r2 AS (SELECT r.* FROM r SEMI JOIN (FROM a WHERE users < {least}) s ON r.client IS NOT DISTINCT FROM s.client
       AND r.campaign_id IS NOT DISTINCT FROM s.campaign_id AND r.country IS NOT DISTINCT FROM s.country
       AND r.area IS NOT DISTINCT FROM s.area),
b AS (SELECT client, campaign_id, country, count(*) AS n, count(DISTINCT user_id) AS users, sum(v) AS v FROM r2 GROUP BY ALL),
r3 AS (SELECT r2.* FROM r2 SEMI JOIN (FROM b WHERE users < {least}) s ON r2.client IS NOT DISTINCT FROM s.client
       AND r2.campaign_id IS NOT DISTINCT FROM s.campaign_id AND r2.country IS NOT DISTINCT FROM s.country),
c AS (SELECT client, campaign_id, count(*) AS n, count(DISTINCT user_id) AS users, sum(v) AS v FROM r3 GROUP BY ALL)
SELECT client, campaign_id, level, country, area AS designated_market_area_dma_id, n AS impressions, users,
       CAST(v AS BIGINT) AS viewable
FROM (SELECT *, 'market_area' AS level FROM a UNION ALL BY NAME SELECT *, 'country' AS level FROM b
      UNION ALL BY NAME SELECT *, 'campaign' AS level FROM c)
WHERE users >= {least}
"""
