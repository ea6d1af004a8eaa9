"""Delivery reports: volume, spend, viewability and reach cut by campaign, placement, site,
creative, geography, device, time and targeting.

Every report is a grouped aggregation over the impression table. Partial (map-side)
aggregation folds rows before the shuffle, so a hot key such as the one site carrying
a tenth of the traffic costs one partial row per task, not a skewed partition.
Per-group rankings use ``row_number() <= k``, which Spark turns into a partial top-k
below the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.functions.text import (
    comma_tokens,
    lenient_date,
    major_version,
    normalized_country,
    url_host,
    whitespace_tokens,
)
from adstar.functions.time import MICROS_PER_MINUTE, hour_of_day, utc_date, utc_hour_of_truncated_second
from adstar.sources.tables import Tables, catalog


def _imp(spark: SparkSession, source: str | Tables) -> DataFrame:
    return catalog(spark, source).impression


def _rows() -> Column:
    return F.count(F.lit(1))


def _ratio(num: str, den: str) -> Column:
    return F.when(F.col(den) != 0, F.col(num) / F.col(den).cast("double"))


def campaign_daily_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions, viewability and spend per advertiser and campaign by UTC event date."""
    return _imp(spark, source).groupBy(
        "client", utc_date("event_time").alias("event_date"), "advertiser_id", "campaign_id"
    ).agg(
        _rows().alias("impressions"),
        F.sum("active_view_measurable_impressions").alias("measurable"),
        F.sum("active_view_viewable_impressions").alias("viewable"),
        F.sum("dbm_media_cost_usd").alias("media_cost_usd"),
        F.sum("dbm_revenue_usd").alias("revenue_usd"),
        F.sum("dbm_billable_cost_usd").alias("billable_cost_usd"),
    )


def placement_daily_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per delivery day: impressions, users, viewability counters and cost of each placement on its site."""
    return _imp(spark, source).groupBy("client", "file_date", "placement_id", "site_id_dcm").agg(
        _rows().alias("impressions"),
        F.countDistinct("user_id").alias("users"),
        F.sum("active_view_eligible_impressions").alias("eligible"),
        F.sum("active_view_measurable_impressions").alias("measurable"),
        F.sum("active_view_viewable_impressions").alias("viewable"),
        F.sum("dbm_total_media_cost_usd").alias("total_media_cost_usd"),
    )


def site_delivery_share(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Sites ranked by their share of each client's impressions over the span."""
    per_site = _imp(spark, source).groupBy("client", "site_id_dcm").agg(_rows().alias("impressions"))
    client = Window.partitionBy("client")
    ranked = Window.partitionBy("client").orderBy(F.desc("impressions"), F.asc_nulls_last("site_id_dcm"))
    return per_site.select(
        "client",
        "site_id_dcm",
        "impressions",
        (F.col("impressions") / F.sum("impressions").over(client).cast("double")).alias("share"),
        F.row_number().over(ranked).cast("int").alias("rank"),
    )


def creative_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and viewability per rendering and creative version."""
    agg = _imp(spark, source).groupBy("client", "rendering_id", "creative_version").agg(
        _rows().alias("impressions"),
        F.sum("active_view_measurable_impressions").alias("measurable"),
        F.sum("active_view_viewable_impressions").alias("viewable"),
    )
    return agg.withColumn("viewable_rate", _ratio("viewable", "measurable"))


def geo_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and users by normalised country, subdivision and market area."""
    return _imp(spark, source).groupBy(
        "client", normalized_country("country_code").alias("country"), "state_region", "designated_market_area_dma_id"
    ).agg(_rows().alias("impressions"), F.countDistinct("user_id").alias("users"))


def device_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and viewability by browser, operating system and device type."""
    agg = _imp(spark, source).groupBy("client", "browser_platform_id", "operating_system_id", "dbm_device_type").agg(
        _rows().alias("impressions"),
        F.sum("active_view_measurable_impressions").alias("measurable"),
        F.sum("active_view_viewable_impressions").alias("viewable"),
    )
    return agg.withColumn("viewable_rate", _ratio("viewable", "measurable"))


def hourly_delivery_curve(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Each client's impressions by UTC hour of day, with each hour's share."""
    per_hour = _imp(spark, source).groupBy("client", utc_hour_of_truncated_second("event_time").alias("hour")).agg(
        _rows().alias("impressions")
    )
    return per_hour.withColumn(
        "share", F.col("impressions") / F.sum("impressions").over(Window.partitionBy("client")).cast("double")
    )


def viewability_by_placement(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Measurability and viewability rates per placement across the span."""
    agg = _imp(spark, source).groupBy("client", "placement_id").agg(
        F.coalesce(F.sum("active_view_eligible_impressions"), F.lit(0)).alias("eligible"),
        F.coalesce(F.sum("active_view_measurable_impressions"), F.lit(0)).alias("measurable"),
        F.coalesce(F.sum("active_view_viewable_impressions"), F.lit(0)).alias("viewable"),
    )
    return agg.select(
        "*",
        _ratio("measurable", "eligible").alias("measurable_rate"),
        _ratio("viewable", "measurable").alias("viewable_rate"),
    )


def spend_by_line_item(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Programmatic spend per bid-manager advertiser, insertion order and line item."""
    return (
        _imp(spark, source)
        .filter(F.col("dbm_line_item_id").isNotNull())
        .groupBy("client", "dbm_advertiser_id", "dbm_insertion_order_id", "dbm_line_item_id")
        .agg(
            _rows().alias("impressions"),
            F.sum("dbm_bid_price_usd").alias("bid_price_usd"),
            F.sum("dbm_media_cost_usd").alias("media_cost_usd"),
            F.sum("dbm_total_media_cost_usd").alias("total_media_cost_usd"),
            F.sum("dbm_revenue_usd").alias("revenue_usd"),
            F.sum("dbm_billable_cost_usd").alias("billable_cost_usd"),
        )
    )


def exchange_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Daily programmatic volume, share and average cost per exchange."""
    agg = (
        _imp(spark, source)
        .filter(F.col("dbm_exchange_id").isNotNull())
        .groupBy("client", "file_date", "dbm_exchange_id")
        .agg(
            _rows().alias("impressions"),
            F.avg("dbm_media_cost_usd").alias("avg_media_cost_usd"),
            F.avg("dbm_bid_price_usd").alias("avg_bid_price_usd"),
        )
    )
    day = Window.partitionBy("client", "file_date")
    return agg.select(
        "client",
        "file_date",
        "dbm_exchange_id",
        "impressions",
        (F.col("impressions") / F.sum("impressions").over(day).cast("double")).alias("share"),
        "avg_media_cost_usd",
        "avg_bid_price_usd",
    )


def _sum_of(cols: list[str]) -> Column:
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.coalesce(F.col(c).cast("long"), F.lit(0))
    return F.sum(total)


def supply_path_costs(spark: SparkSession, source: str | Tables) -> DataFrame:
    """What each client's impressions on one site cost through each exchange, for sites bought through several."""
    bought = _imp(spark, source).filter(
        F.col("dbm_site_id").isNotNull()
        & F.col("dbm_exchange_id").isNotNull()
        & F.col("dbm_total_media_cost_usd").isNotNull()
    )
    paths = (
        bought.groupBy("client", "dbm_site_id", "dbm_exchange_id")
        .agg(_rows().alias("impressions"), F.sum("dbm_total_media_cost_usd").alias("total_media_cost_usd"))
        .withColumn("unit_cost", F.col("total_media_cost_usd") / F.col("impressions").cast("double"))
    )
    site = Window.partitionBy("client", "dbm_site_id")
    compared = paths.withColumns({"__paths": _rows().over(site), "__cheapest": F.min("unit_cost").over(site)})
    return compared.filter(F.col("__paths") >= 2).select(*paths.columns, _ratio("unit_cost", "__cheapest").alias("premium"))


def fee_breakdown_by_advertiser(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Each advertiser's programmatic cost split into media, CPM fees, media fees and data fees."""
    return _imp(spark, source).groupBy("client", "advertiser_id").agg(
        _sum_of([f"dbm_cpm_fee{i}_usd" for i in range(1, 6)]).alias("cpm_fees_usd"),
        _sum_of([f"dbm_media_fee{i}_usd" for i in range(1, 6)]).alias("media_fees_usd"),
        _sum_of(["dbm_data_fees_usd"]).alias("data_fees_usd"),
        _sum_of(["dbm_media_cost_usd"]).alias("media_cost_usd"),
        _sum_of(["dbm_total_media_cost_usd"]).alias("total_media_cost_usd"),
    )


def delivery_rollup(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and revenue at grand-total, client, advertiser and campaign level in one result."""
    agg = _imp(spark, source).rollup("client", "advertiser_id", "campaign_id").agg(
        F.grouping_id().alias("gid"), _rows().alias("impressions"), F.sum("dbm_revenue_usd").alias("revenue_usd")
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return agg.select(level.cast("int").alias("level"), "client", "advertiser_id", "campaign_id", "impressions", "revenue_usd")


def device_type_pivot(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Daily impressions per client, one column per device type 0-4 and one for the rest."""
    t = F.col("dbm_device_type")
    counts = [F.count(F.when(t == i, 1)).alias(f"device_{i}") for i in range(5)]
    other = F.count(F.when(t.isNull() | ~t.isin(0, 1, 2, 3, 4), 1)).alias("device_other")
    return _imp(spark, source).groupBy("client", "file_date").agg(*counts, other, _rows().alias("total"))


def invoice_billing_summary(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Billable cost per client, invoice code and campaign, codes taken from each delivery's snapshot."""
    tables = catalog(spark, source)
    codes = (
        tables.lookup("campaigns")
        .filter(F.col("campaign_id").isNotNull())
        .select("client", "file_date", "campaign_id", "billing_invoice_code")
        .distinct()
    )
    daily = tables.impression.groupBy("client", "file_date", "campaign_id").agg(
        _rows().alias("impressions"), _sum_of(["dbm_billable_cost_usd"]).alias("billable_cost_usd")
    )
    joined = daily.join(codes, ["client", "file_date", "campaign_id"], "left")
    return joined.groupBy("client", "billing_invoice_code", "campaign_id").agg(
        F.sum("impressions").alias("impressions"), F.sum("billable_cost_usd").alias("billable_cost_usd")
    )


def rolling_7day_campaign_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Daily impressions per campaign with the trailing seven-calendar-day total."""
    daily = (
        _imp(spark, source)
        .filter(F.col("event_time").isNotNull())
        .groupBy("client", "campaign_id", utc_date("event_time").alias("event_date"))
        .agg(_rows().alias("impressions"))
    )
    trailing = Window.partitionBy("client", "campaign_id").orderBy(F.unix_date("event_date")).rangeBetween(-6, 0)
    return daily.withColumn("impressions_7d", F.sum("impressions").over(trailing))


def day_over_day_change(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Change in each advertiser's impressions from the previous calendar day's delivery."""
    imp = _imp(spark, source)
    daily = imp.groupBy("client", "advertiser_id", "file_date").agg(_rows().alias("impressions"))
    client_days = imp.select("client", F.col("file_date").alias("prev_date")).distinct().withColumn("present", F.lit(True))
    prev = daily.select(
        F.col("client").alias("p_client"),
        F.col("advertiser_id").alias("p_adv"),
        F.col("file_date").alias("p_date"),
        F.col("impressions").alias("p_impressions"),
    )
    cur = daily.withColumn("prev_date", F.date_sub(F.to_date("file_date"), 1).cast("string"))
    joined = cur.join(
        prev,
        (cur["client"] == prev["p_client"])
        & cur["advertiser_id"].eqNullSafe(prev["p_adv"])
        & (cur["prev_date"] == prev["p_date"]),
        "left",
    ).join(client_days, ["client", "prev_date"], "left")
    prev_impressions = F.when(F.col("present"), F.coalesce(F.col("p_impressions"), F.lit(0)))
    return joined.select(
        "client",
        "advertiser_id",
        "file_date",
        "impressions",
        prev_impressions.alias("prev_impressions"),
        (F.col("impressions") - prev_impressions).alias("change"),
    )


def cumulative_spend_pacing(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Running billable spend per campaign across delivery days and the share of its span total."""
    daily = _imp(spark, source).groupBy("client", "campaign_id", "file_date").agg(
        _sum_of(["dbm_billable_cost_usd"]).alias("spend")
    )
    running = Window.partitionBy("client", "campaign_id").orderBy("file_date").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("client", "campaign_id")
    out = daily.withColumn("cumulative", F.sum("spend").over(running)).withColumn("__total", F.sum("spend").over(whole))
    return out.select(
        "client", "campaign_id", "file_date", "spend", "cumulative", _ratio("cumulative", "__total").alias("share")
    )


def local_hour_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions by the viewer's local hour, from the browser's time-zone offset."""
    imp = _imp(spark, source).filter(
        F.col("event_time").isNotNull() & F.col("dbm_browser_timezone_offset_minutes").isNotNull()
    )
    local = F.col("event_time") + F.col("dbm_browser_timezone_offset_minutes") * F.lit(MICROS_PER_MINUTE)
    return imp.groupBy("client", hour_of_day(local).alias("local_hour")).agg(
        _rows().alias("impressions"), F.sum("active_view_viewable_impressions").alias("viewable")
    )


def flight_window_violations(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions served before their placement's start date or after its end date."""
    tables = catalog(spark, source)
    flights = (
        tables.lookup("placements")
        .filter(F.col("placement_id").isNotNull())
        .groupBy("client", "file_date", "placement_id")
        .agg(
            F.min(lenient_date("placement_start_date")).alias("start"),
            F.max(lenient_date("placement_end_date")).alias("end"),
        )
        .filter(F.col("start").isNotNull() | F.col("end").isNotNull())
    )
    served = (
        tables.impression.filter(F.col("event_time").isNotNull())
        .groupBy("client", "file_date", "placement_id", utc_date("event_time").alias("d"))
        .agg(_rows().alias("n"))
    )
    joined = served.join(flights, ["client", "file_date", "placement_id"])
    return joined.groupBy("client", "file_date", "placement_id").agg(
        F.sum("n").alias("checked"),
        F.sum(F.when(F.col("d") < F.col("start"), F.col("n")).otherwise(0)).alias("early"),
        F.sum(F.when(F.col("d") > F.col("end"), F.col("n")).otherwise(0)).alias("late"),
    )


def _percentiles(df: DataFrame, value: Column, probs: list[float], names: list[str]) -> DataFrame:
    """Approximate percentiles per client and exchange (rank error 1/10,000), with exact row counts."""
    q = F.percentile_approx(value, probs, 10_000)
    agg = df.groupBy("client", "dbm_exchange_id").agg(_rows().alias("rows"), q.alias("q"))
    return agg.select(
        "client", "dbm_exchange_id", "rows", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(names)]
    )


def bid_price_percentiles(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Approximate median, 90th and 99th percentile bid price per exchange."""
    imp = _imp(spark, source).filter(F.col("dbm_exchange_id").isNotNull() & F.col("dbm_bid_price_usd").isNotNull())
    return _percentiles(imp, F.col("dbm_bid_price_usd"), [0.5, 0.9, 0.99], ["p50", "p90", "p99"])


def serve_latency_percentiles(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Approximate distribution of the delay from bid request to served impression per exchange."""
    imp = _imp(spark, source).filter(
        F.col("event_time").isNotNull() & F.col("dbm_request_time").isNotNull() & F.col("dbm_exchange_id").isNotNull()
    )
    latency = F.col("event_time") - F.col("dbm_request_time")
    return _percentiles(imp, latency, [0.5, 0.95, 0.99], ["p50", "p95", "p99"])


def segment_reach(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and users per targeted audience segment."""
    imp = _imp(spark, source).select(
        "client", "user_id", F.explode(whitespace_tokens("dbm_matching_targeted_segments")).alias("segment")
    )
    return imp.groupBy("client", "segment").agg(_rows().alias("impressions"), F.countDistinct("user_id").alias("users"))


def page_category_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and viewable impressions per page category."""
    imp = _imp(spark, source).select(
        "client",
        "active_view_viewable_impressions",
        F.explode(comma_tokens("dbm_adx_page_categories")).alias("category"),
    )
    return imp.groupBy("client", "category").agg(
        _rows().alias("impressions"), _sum_of(["active_view_viewable_impressions"]).alias("viewable")
    )


def keyword_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions per matched targeting keyword, ignoring case and surrounding white space."""
    imp = _imp(spark, source).select(
        "client", F.explode(comma_tokens("dbm_matching_targeted_keywords", lower=True)).alias("keyword")
    )
    return imp.groupBy("client", "keyword").agg(_rows().alias("impressions"))


def url_domain_delivery(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions and distinct placements per page host of the bid-request URL; null without one."""
    imp = _imp(spark, source).select("client", "placement_id", url_host("dbm_url").alias("host"))
    return imp.groupBy("client", "host").agg(_rows().alias("impressions"), F.countDistinct("placement_id").alias("placements"))


def top_sites_per_advertiser(spark: SparkSession, source: str | Tables, k: int = 5) -> DataFrame:
    """The k sites with the most impressions for each advertiser."""
    counts = (
        _imp(spark, source)
        .filter(F.col("advertiser_id").isNotNull() & F.col("site_id_dcm").isNotNull())
        .groupBy("client", "advertiser_id", "site_id_dcm")
        .agg(_rows().alias("impressions"))
    )
    order = Window.partitionBy("client", "advertiser_id").orderBy(F.desc("impressions"), F.asc("site_id_dcm"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("client", "advertiser_id", F.col("rank").cast("int").alias("rank"), "site_id_dcm", "impressions")


def top_urls_per_campaign(spark: SparkSession, source: str | Tables, k: int = 3) -> DataFrame:
    """The k most frequent bid-request URLs for each campaign."""
    counts = (
        _imp(spark, source)
        .filter(F.col("campaign_id").isNotNull() & F.col("dbm_url").isNotNull())
        .groupBy("client", "campaign_id", "dbm_url")
        .agg(_rows().alias("impressions"))
    )
    order = Window.partitionBy("client", "campaign_id").orderBy(F.desc("impressions"), F.asc("dbm_url"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("client", "campaign_id", F.col("rank").cast("int").alias("rank"), "dbm_url", "impressions")


def browser_major_version_share(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Share of each browser's impressions by major version."""
    counts = _imp(spark, source).groupBy(
        "client", "browser_platform_id", major_version("browser_platform_version").alias("major")
    ).agg(_rows().alias("impressions"))
    browser = Window.partitionBy("client", "browser_platform_id")
    return counts.withColumn("share", F.col("impressions") / F.sum("impressions").over(browser).cast("double"))


def latest_snapshot(df: DataFrame) -> tuple[str, str]:
    """The newest snapshot of a lookup: latest file_date, first client by name."""
    row = df.select("file_date", "client").orderBy(F.desc("file_date"), "client").first()
    if row is None:
        raise ValueError("the lookup has no snapshots")
    return row["client"], row["file_date"]


def delivery_dimension_flatten(
    spark: SparkSession, source: str | Tables, client: str | None = None, file_date: str | None = None
) -> DataFrame:
    """One delivery's placements with their campaign, advertiser and site names.

    By default the newest placements snapshot is flattened.
    """
    tables = catalog(spark, source)
    if client is None or file_date is None:
        client, file_date = latest_snapshot(tables.lookup("placements"))
    p = tables.delivery("placements", client, file_date).select("placement_id", "placement", "campaign_id", "site_id_dcm")
    c = tables.delivery("campaigns", client, file_date).select(
        F.col("campaign_id").alias("c_id"), "campaign", "advertiser_id"
    )
    a = tables.delivery("advertisers", client, file_date).select(F.col("advertiser_id").alias("a_id"), "advertiser")
    s = tables.delivery("sites", client, file_date).select(F.col("site_id_dcm").alias("s_id"), "site_dcm")
    out = (
        p.join(c, p["campaign_id"] == c["c_id"], "left")
        .join(a, F.col("advertiser_id") == a["a_id"], "left")
        .join(s, p["site_id_dcm"] == s["s_id"], "left")
    )
    return out.select(
        "placement_id", "placement", "campaign_id", "campaign", "advertiser_id", "advertiser", "site_id_dcm", "site_dcm"
    )


# Reference SQL (DuckDB dialect, one view per feed table) for the reports above.
_UTC_DATE = "(DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER))"
_TRIM = r"regexp_replace({c}, '^\s+|\s+$', '', 'g')"

CAMPAIGN_DAILY_DELIVERY_SQL = f"""
SELECT client, {_UTC_DATE} AS event_date, advertiser_id, campaign_id, count(*) AS impressions,
       CAST(sum(active_view_measurable_impressions) AS BIGINT) AS measurable,
       CAST(sum(active_view_viewable_impressions) AS BIGINT) AS viewable,
       CAST(sum(dbm_media_cost_usd) AS BIGINT) AS media_cost_usd,
       CAST(sum(dbm_revenue_usd) AS BIGINT) AS revenue_usd,
       CAST(sum(dbm_billable_cost_usd) AS BIGINT) AS billable_cost_usd
FROM impression GROUP BY ALL
"""

PLACEMENT_DAILY_DELIVERY_SQL = """
SELECT client, file_date, placement_id, site_id_dcm, count(*) AS impressions, count(DISTINCT user_id) AS users,
       CAST(sum(active_view_eligible_impressions) AS BIGINT) AS eligible,
       CAST(sum(active_view_measurable_impressions) AS BIGINT) AS measurable,
       CAST(sum(active_view_viewable_impressions) AS BIGINT) AS viewable,
       CAST(sum(dbm_total_media_cost_usd) AS BIGINT) AS total_media_cost_usd
FROM impression GROUP BY ALL
"""

SITE_DELIVERY_SHARE_SQL = """
SELECT client, site_id_dcm, impressions,
       impressions / CAST(sum(impressions) OVER (PARTITION BY client) AS DOUBLE) AS share,
       CAST(row_number() OVER (PARTITION BY client ORDER BY impressions DESC, site_id_dcm ASC NULLS LAST) AS INTEGER) AS rank
FROM (SELECT client, site_id_dcm, count(*) AS impressions FROM impression GROUP BY ALL)
"""

CREATIVE_DELIVERY_SQL = """
SELECT *, CASE WHEN measurable <> 0 THEN viewable / CAST(measurable AS DOUBLE) END AS viewable_rate
FROM (SELECT client, rendering_id, creative_version, count(*) AS impressions,
             CAST(sum(active_view_measurable_impressions) AS BIGINT) AS measurable,
             CAST(sum(active_view_viewable_impressions) AS BIGINT) AS viewable
      FROM impression GROUP BY ALL)
"""

GEO_DELIVERY_SQL = f"""
SELECT client, upper({_TRIM.format(c="country_code")}) AS country, state_region, designated_market_area_dma_id,
       count(*) AS impressions, count(DISTINCT user_id) AS users
FROM impression GROUP BY ALL
"""

DEVICE_DELIVERY_SQL = """
SELECT *, CASE WHEN measurable <> 0 THEN viewable / CAST(measurable AS DOUBLE) END AS viewable_rate
FROM (SELECT client, browser_platform_id, operating_system_id, dbm_device_type, count(*) AS impressions,
             CAST(sum(active_view_measurable_impressions) AS BIGINT) AS measurable,
             CAST(sum(active_view_viewable_impressions) AS BIGINT) AS viewable
      FROM impression GROUP BY ALL)
"""

HOURLY_DELIVERY_CURVE_SQL = """
SELECT client, hour, impressions, impressions / CAST(sum(impressions) OVER (PARTITION BY client) AS DOUBLE) AS share
FROM (SELECT client, CAST((((event_time // 1000000) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
             count(*) AS impressions
      FROM impression GROUP BY ALL)
"""

VIEWABILITY_BY_PLACEMENT_SQL = """
SELECT *, CASE WHEN eligible <> 0 THEN measurable / CAST(eligible AS DOUBLE) END AS measurable_rate,
          CASE WHEN measurable <> 0 THEN viewable / CAST(measurable AS DOUBLE) END AS viewable_rate
FROM (SELECT client, placement_id,
             CAST(coalesce(sum(active_view_eligible_impressions), 0) AS BIGINT) AS eligible,
             CAST(coalesce(sum(active_view_measurable_impressions), 0) AS BIGINT) AS measurable,
             CAST(coalesce(sum(active_view_viewable_impressions), 0) AS BIGINT) AS viewable
      FROM impression GROUP BY ALL)
"""

SPEND_BY_LINE_ITEM_SQL = """
SELECT client, dbm_advertiser_id, dbm_insertion_order_id, dbm_line_item_id, count(*) AS impressions,
       CAST(sum(dbm_bid_price_usd) AS BIGINT) AS bid_price_usd, CAST(sum(dbm_media_cost_usd) AS BIGINT) AS media_cost_usd,
       CAST(sum(dbm_total_media_cost_usd) AS BIGINT) AS total_media_cost_usd,
       CAST(sum(dbm_revenue_usd) AS BIGINT) AS revenue_usd, CAST(sum(dbm_billable_cost_usd) AS BIGINT) AS billable_cost_usd
FROM impression WHERE dbm_line_item_id IS NOT NULL GROUP BY ALL
"""

EXCHANGE_DELIVERY_SQL = """
SELECT client, file_date, dbm_exchange_id, impressions,
       impressions / CAST(sum(impressions) OVER (PARTITION BY client, file_date) AS DOUBLE) AS share,
       avg_media_cost_usd, avg_bid_price_usd
FROM (SELECT client, file_date, dbm_exchange_id, count(*) AS impressions,
             avg(dbm_media_cost_usd) AS avg_media_cost_usd, avg(dbm_bid_price_usd) AS avg_bid_price_usd
      FROM impression WHERE dbm_exchange_id IS NOT NULL GROUP BY ALL)
"""

SUPPLY_PATH_COSTS_SQL = """
WITH p AS (SELECT client, dbm_site_id, dbm_exchange_id, count(*) AS impressions,
                  CAST(sum(dbm_total_media_cost_usd) AS BIGINT) AS total_media_cost_usd
           FROM impression
           WHERE dbm_site_id IS NOT NULL AND dbm_exchange_id IS NOT NULL AND dbm_total_media_cost_usd IS NOT NULL
           GROUP BY ALL),
u AS (SELECT *, CAST(total_media_cost_usd AS DOUBLE) / impressions AS unit_cost FROM p)
SELECT *, unit_cost / nullif(min(unit_cost) OVER (PARTITION BY client, dbm_site_id), 0) AS premium
FROM u QUALIFY count(*) OVER (PARTITION BY client, dbm_site_id) >= 2
"""

FEE_BREAKDOWN_BY_ADVERTISER_SQL = (
    "SELECT client, advertiser_id, "
    + "CAST(sum(" + " + ".join(f"coalesce(dbm_cpm_fee{i}_usd, 0)" for i in range(1, 6)) + ") AS BIGINT) AS cpm_fees_usd, "
    + "CAST(sum(" + " + ".join(f"coalesce(dbm_media_fee{i}_usd, 0)" for i in range(1, 6)) + ") AS BIGINT) AS media_fees_usd, "
    + "CAST(sum(coalesce(dbm_data_fees_usd, 0)) AS BIGINT) AS data_fees_usd, "
    + "CAST(sum(coalesce(dbm_media_cost_usd, 0)) AS BIGINT) AS media_cost_usd, "
    + "CAST(sum(coalesce(dbm_total_media_cost_usd, 0)) AS BIGINT) AS total_media_cost_usd "
    + "FROM impression GROUP BY ALL"
)

DELIVERY_ROLLUP_SQL = """
SELECT CAST(CASE GROUPING(client, advertiser_id, campaign_id) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       client, advertiser_id, campaign_id, count(*) AS impressions, CAST(sum(dbm_revenue_usd) AS BIGINT) AS revenue_usd
FROM impression GROUP BY ROLLUP (client, advertiser_id, campaign_id)
"""

DEVICE_TYPE_PIVOT_SQL = (
    "SELECT client, file_date, "
    + ", ".join(f"count(*) FILTER (WHERE dbm_device_type = {i}) AS device_{i}" for i in range(5))
    + ", count(*) FILTER (WHERE dbm_device_type IS NULL OR dbm_device_type NOT IN (0, 1, 2, 3, 4)) AS device_other"
    + ", count(*) AS total FROM impression GROUP BY ALL"
)

INVOICE_BILLING_SUMMARY_SQL = """
SELECT f.client, c.billing_invoice_code, f.campaign_id, count(*) AS impressions,
       CAST(sum(coalesce(f.dbm_billable_cost_usd, 0)) AS BIGINT) AS billable_cost_usd
FROM impression f
LEFT JOIN (SELECT DISTINCT client, file_date, campaign_id, billing_invoice_code FROM campaigns) c
  ON c.client = f.client AND c.file_date = f.file_date AND c.campaign_id = f.campaign_id
GROUP BY ALL
"""

ROLLING_7DAY_CAMPAIGN_DELIVERY_SQL = f"""
SELECT client, campaign_id, event_date, impressions,
       CAST(sum(impressions) OVER (PARTITION BY client, campaign_id ORDER BY (event_date - DATE '1970-01-01')
                              RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS impressions_7d
FROM (SELECT client, campaign_id, {_UTC_DATE} AS event_date, count(*) AS impressions
      FROM impression WHERE event_time IS NOT NULL GROUP BY ALL)
"""

DAY_OVER_DAY_CHANGE_SQL = """
WITH d AS (SELECT client, advertiser_id, file_date, count(*) AS impressions FROM impression GROUP BY ALL),
c AS (SELECT DISTINCT client, file_date FROM impression)
SELECT d.client, d.advertiser_id, d.file_date, d.impressions,
       CASE WHEN c.client IS NOT NULL THEN coalesce(p.impressions, 0) END AS prev_impressions,
       d.impressions - CASE WHEN c.client IS NOT NULL THEN coalesce(p.impressions, 0) END AS change
FROM d
LEFT JOIN d p ON p.client = d.client AND p.advertiser_id IS NOT DISTINCT FROM d.advertiser_id
  AND p.file_date = CAST(CAST(CAST(d.file_date AS DATE) - INTERVAL 1 DAY AS DATE) AS VARCHAR)
LEFT JOIN c ON c.client = d.client AND c.file_date = CAST(CAST(CAST(d.file_date AS DATE) - INTERVAL 1 DAY AS DATE) AS VARCHAR)
"""

CUMULATIVE_SPEND_PACING_SQL = """
SELECT client, campaign_id, file_date, spend, cumulative,
       CASE WHEN total <> 0 THEN cumulative / CAST(total AS DOUBLE) END AS share
FROM (SELECT *, CAST(sum(spend) OVER (PARTITION BY client, campaign_id ORDER BY file_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative,
             sum(spend) OVER (PARTITION BY client, campaign_id) AS total
      FROM (SELECT client, campaign_id, file_date, CAST(sum(coalesce(dbm_billable_cost_usd, 0)) AS BIGINT) AS spend
            FROM impression GROUP BY ALL))
"""

LOCAL_HOUR_DELIVERY_SQL = """
SELECT client,
       CAST((((event_time + dbm_browser_timezone_offset_minutes * 60000000) % 86400000000 + 86400000000) % 86400000000) // 3600000000 AS INTEGER) AS local_hour,
       count(*) AS impressions, CAST(sum(active_view_viewable_impressions) AS BIGINT) AS viewable
FROM impression
WHERE event_time IS NOT NULL AND dbm_browser_timezone_offset_minutes IS NOT NULL
GROUP BY ALL
"""

_LENIENT_DATE = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE) "
    "WHEN regexp_full_match({c}, '\\d{{2}}/\\d{{2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE) END"
)

FLIGHT_WINDOW_VIOLATIONS_SQL = f"""
WITH fl AS (
  SELECT client, file_date, placement_id,
         min({_LENIENT_DATE.format(c="placement_start_date")}) AS s,
         max({_LENIENT_DATE.format(c="placement_end_date")}) AS e
  FROM placements WHERE placement_id IS NOT NULL GROUP BY ALL)
SELECT f.client, f.file_date, f.placement_id, count(*) AS checked,
       count(*) FILTER (WHERE {_UTC_DATE.replace("event_time", "f.event_time")} < fl.s) AS early,
       count(*) FILTER (WHERE {_UTC_DATE.replace("event_time", "f.event_time")} > fl.e) AS late
FROM impression f JOIN fl ON fl.client = f.client AND fl.file_date = f.file_date AND fl.placement_id = f.placement_id
WHERE f.event_time IS NOT NULL AND (fl.s IS NOT NULL OR fl.e IS NOT NULL)
GROUP BY ALL
"""

SEGMENT_REACH_SQL = r"""
SELECT client, segment, count(*) AS impressions, count(DISTINCT user_id) AS users
FROM (SELECT client, user_id,
             unnest(list_distinct(list_filter(regexp_split_to_array(dbm_matching_targeted_segments, '\s+'), lambda x: x <> ''))) AS segment
      FROM impression WHERE dbm_matching_targeted_segments IS NOT NULL)
GROUP BY ALL
"""

PAGE_CATEGORY_DELIVERY_SQL = r"""
SELECT client, category, count(*) AS impressions, CAST(sum(coalesce(active_view_viewable_impressions, 0)) AS BIGINT) AS viewable
FROM (SELECT client, active_view_viewable_impressions,
             unnest(list_distinct(list_filter(list_transform(string_split(dbm_adx_page_categories, ','),
                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''))) AS category
      FROM impression WHERE dbm_adx_page_categories IS NOT NULL)
GROUP BY ALL
"""

KEYWORD_DELIVERY_SQL = r"""
SELECT client, keyword, count(*) AS impressions
FROM (SELECT client,
             unnest(list_distinct(list_filter(list_transform(string_split(dbm_matching_targeted_keywords, ','),
                    lambda x: lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''))) AS keyword
      FROM impression WHERE dbm_matching_targeted_keywords IS NOT NULL)
GROUP BY ALL
"""

URL_DOMAIN_DELIVERY_SQL = r"""
SELECT client, host, count(*) AS impressions, count(DISTINCT placement_id) AS placements
FROM (SELECT client, placement_id,
             CASE WHEN strpos(dbm_url, '://') > 0 THEN
               nullif(regexp_replace(lower(regexp_extract(dbm_url, '://([^/?#:]*)', 1)), '^www\.', ''), '') END AS host
      FROM impression)
GROUP BY ALL
"""

TOP_SITES_PER_ADVERTISER_SQL = """
SELECT client, advertiser_id, CAST(rank AS INTEGER) AS rank, site_id_dcm, impressions
FROM (SELECT *, row_number() OVER (PARTITION BY client, advertiser_id ORDER BY impressions DESC, site_id_dcm) AS rank
      FROM (SELECT client, advertiser_id, site_id_dcm, count(*) AS impressions FROM impression
            WHERE advertiser_id IS NOT NULL AND site_id_dcm IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

TOP_URLS_PER_CAMPAIGN_SQL = """
SELECT client, campaign_id, CAST(rank AS INTEGER) AS rank, dbm_url, impressions
FROM (SELECT *, row_number() OVER (PARTITION BY client, campaign_id ORDER BY impressions DESC, dbm_url) AS rank
      FROM (SELECT client, campaign_id, dbm_url, count(*) AS impressions FROM impression
            WHERE campaign_id IS NOT NULL AND dbm_url IS NOT NULL GROUP BY ALL))
WHERE rank <= 3
"""

BROWSER_MAJOR_VERSION_SHARE_SQL = r"""
SELECT client, browser_platform_id, major, impressions,
       impressions / CAST(sum(impressions) OVER (PARTITION BY client, browser_platform_id) AS DOUBLE) AS share
FROM (SELECT client, browser_platform_id,
             TRY_CAST(nullif(regexp_extract(regexp_replace(browser_platform_version, '^\s+|\s+$', '', 'g'), '^([0-9]+)', 1), '') AS INTEGER) AS major,
             count(*) AS impressions
      FROM impression GROUP BY ALL)
"""

DELIVERY_DIMENSION_FLATTEN_SQL = """
WITH d AS (SELECT client, file_date FROM placements ORDER BY file_date DESC, client LIMIT 1)
SELECT p.placement_id, p.placement, p.campaign_id, c.campaign, c.advertiser_id, a.advertiser, p.site_id_dcm, s.site_dcm
FROM (SELECT placements.* FROM placements JOIN d USING (client, file_date)) p
LEFT JOIN (SELECT campaigns.* FROM campaigns JOIN d USING (client, file_date)) c ON c.campaign_id = p.campaign_id
LEFT JOIN (SELECT advertisers.* FROM advertisers JOIN d USING (client, file_date)) a ON a.advertiser_id = c.advertiser_id
LEFT JOIN (SELECT sites.* FROM sites JOIN d USING (client, file_date)) s ON s.site_id_dcm = p.site_id_dcm
"""
