"""Impression enrichment: the feed's daily job and its multi-day, restartable and restated forms.

The daily job reads one client-day of the twelve feed tables under their declared
schemas, labels each impression from the eleven lookup snapshots of the same delivery,
splits the event time into date, time and millisecond, and replaces that day's output
partition with the 119-column enriched table.

Plan shape: one fact scan with the delivery predicate pushed into the reader, a chain
of broadcast hash joins (each lookup's size is measured first; a lookup too large to
broadcast is shuffle-joined instead), one projection, one Parquet write. No shuffle of
the fact table happens on the broadcast path, so the job scales with the fact size
alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar import schemas
from adstar.config import run_folder
from adstar.functions.time import event_date_part, event_time_part, millisecond_part
from adstar.operators.lookup import (
    COUNTRY_AWARE_LOOKUPS,
    DAILY_LOOKUPS,
    LATEST_LISTING,
    SAME_DELIVERY,
    SINGLE_SNAPSHOT,
    Lookup,
    star_join,
)
from adstar.sources.csv import csv_delivery_tables
from adstar.sources.sinks import (
    committed_deliveries,
    overwrite_deliveries,
    overwrite_delivery,
    record_commits,
)
from adstar.sources.tables import Tables, catalog


class MissingDeliveryError(RuntimeError):
    """The impression delivery of a requested client-day does not exist."""


def add_time_parts(df: DataFrame, timezone: str = "UTC") -> DataFrame:
    """Append event_time_part, millisecond_part and event_date_part (UTC by default)."""
    return df.withColumns(
        {
            "event_time_part": event_time_part("event_time", timezone),
            "millisecond_part": millisecond_part("event_time"),
            "event_date_part": event_date_part("event_time", timezone),
        }
    )


def enrich(
    impression: DataFrame,
    lookups: dict[str, DataFrame],
    specs: Sequence[Lookup] = DAILY_LOOKUPS,
    scope: str = SAME_DELIVERY,
    broadcast: str | bool | dict[str, str | bool] = "auto",
    timezone: str = "UTC",
) -> DataFrame:
    """Impressions with all labels and time parts, in the 119-column order.

    client and file_date follow when the scope keeps several deliveries apart.
    """
    joined = add_time_parts(star_join(impression, lookups, specs, scope=scope, broadcast=broadcast), timezone)
    cols = list(schemas.ENRICHED_COLUMNS)
    if scope != SINGLE_SNAPSHOT:
        cols += list(schemas.DELIVERY_COLUMNS)
    return joined.select(*cols)


def latest_delivery(impression: DataFrame) -> tuple[str, str]:
    """The newest delivery: the latest file_date, and the first client (by name) delivering it."""
    row = impression.select("file_date", "client").orderBy(F.desc("file_date"), "client").first()
    if row is None:
        raise MissingDeliveryError("the impression table has no deliveries")
    return row["client"], row["file_date"]


def _delivery_tables(tables: Tables, client: str, file_date: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    fact = tables.delivery(schemas.FACT_TABLE, client, file_date)
    lookups = {t: tables.delivery(t, client, file_date) for t in schemas.LOOKUP_TABLES}
    return fact, lookups


def run_daily_enrichment(
    spark: SparkSession,
    source: str | Tables,
    output_root: str,
    client: str,
    file_date: str,
    specs: Sequence[Lookup] = DAILY_LOOKUPS,
    broadcast: str | bool | dict[str, str | bool] = "auto",
    require_delivery: bool = True,
    timezone: str = "UTC",
) -> str:
    """Enrich one client-day and replace its output partition; returns the partition path.

    Fails before anything is written when the impression delivery is absent. Other days
    and clients in ``output_root`` are left as they are; an empty result still replaces
    the day, so a rerun always leaves the same partition. ``broadcast`` is "auto" (by
    measured size), True, False, or a per-lookup mapping of those; ``timezone`` sets
    the zone of the date and time parts.
    """
    tables = catalog(spark, source)
    fact, lookups = _delivery_tables(tables, client, file_date)
    if require_delivery and not fact.select("client").limit(1).collect():
        raise MissingDeliveryError(f"no impression delivery for client={client} file_date={file_date}")
    enriched = enrich(fact, lookups, specs, scope=SINGLE_SNAPSHOT, broadcast=broadcast, timezone=timezone)
    return overwrite_delivery(enriched, output_root, client, file_date)


def read_enriched(spark: SparkSession, output_root: str) -> DataFrame:
    """The day-partitioned enriched table, with client and file_date from the folders."""
    return spark.read.schema(schemas.enriched_schema(with_delivery=True)).parquet(output_root)


def read_enriched_day(spark: SparkSession, leaf: str) -> DataFrame:
    return spark.read.schema(schemas.enriched_schema()).parquet(leaf)


def daily_impression_enrichment(
    spark: SparkSession,
    source: str | Tables,
    client: str | None = None,
    file_date: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Run the daily enrichment for one client-day (by default the newest delivery).

    Writes the 119-column partition and returns the compact view of it: the twelve
    fact columns the labels come from and the sixteen added columns.
    """
    tables = catalog(spark, source)
    if client is None or file_date is None:
        client, file_date = latest_delivery(tables.impression)
    output_root = output_root or run_folder(spark, "daily_impression_enrichment")
    leaf = run_daily_enrichment(spark, tables, output_root, client, file_date)
    return read_enriched_day(spark, leaf).select(*schemas.ENRICHMENT_VIEW_COLUMNS)


def csv_daily_enrichment(
    spark: SparkSession,
    csv_root: str,
    client: str,
    file_date: str,
    output_root: str,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """The daily enrichment reading all twelve inputs from headed-CSV delivery folders.

    This is the feed's own delivery format: ``<csv_root>/<table>/client=<c>/file_date=<d>/``.
    A missing folder fails before anything is written; an empty delivery still
    replaces the day. Returns the compact view of the written partition.
    """
    tables = csv_delivery_tables(spark, csv_root, client, file_date, options)
    leaf = run_daily_enrichment(spark, tables, output_root, client, file_date, require_delivery=False)
    return read_enriched_day(spark, leaf).select(*schemas.ENRICHMENT_VIEW_COLUMNS)


def country_aware_enrichment(
    spark: SparkSession,
    source: str | Tables,
    client: str | None = None,
    file_date: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """The daily enrichment with a state join on country and the whole subdivision code.

    The feed's own state join compares only two characters of the subdivision and
    ignores the country, so one impression can take the labels of several states and
    be counted twice; this variant matches ``country_code`` to the code's country part
    and ``state_region`` to everything after its hyphen.
    """
    tables = catalog(spark, source)
    if client is None or file_date is None:
        client, file_date = latest_delivery(tables.impression)
    output_root = output_root or run_folder(spark, "country_aware_enrichment")
    leaf = run_daily_enrichment(spark, tables, output_root, client, file_date, specs=COUNTRY_AWARE_LOOKUPS)
    return read_enriched_day(spark, leaf).select("country_code", *schemas.ENRICHMENT_VIEW_COLUMNS)


def delivery_predicate(days: Sequence[tuple[str, str]]) -> Column:
    """Rows of any of the given (client, file_date) deliveries, in a form that prunes partitions."""
    by_client: dict[str, list[str]] = {}
    for client, file_date in days:
        by_client.setdefault(client, []).append(file_date)
    pred = None
    for client, dates in sorted(by_client.items()):
        term = (F.col("client") == client) & F.col("file_date").isin(sorted(dates))
        pred = term if pred is None else pred | term
    return pred


def pending_deliveries(spark: SparkSession, tables: Tables, output_root: str) -> list[tuple[str, str]]:
    """Client-days with impression rows whose output is not yet committed, oldest first."""
    present = tables.impression.select("client", "file_date").distinct()
    done = committed_deliveries(spark, output_root)
    if done is not None:
        present = present.join(done, ["client", "file_date"], "left_anti")
    rows = present.orderBy("file_date", "client").collect()
    return [(r["client"], r["file_date"]) for r in rows]


DELIVERIES_PER_JOB = 14
"""Client-days that one backfill job enriches and commits together."""


def run_backfill(
    spark: SparkSession,
    source: str | Tables,
    output_root: str,
    days_per_job: int = DELIVERIES_PER_JOB,
    max_days: int | None = None,
    specs: Sequence[Lookup] = DAILY_LOOKUPS,
    broadcast: str | bool = "auto",
    files_per_delivery: int | None = None,
    timezone: str = "UTC",
) -> list[tuple[str, str]]:
    """Enrich every uncommitted client-day, each against its own lookup snapshots.

    Days are processed in file_date order, ``days_per_job`` client-days at a time in one
    Spark job each, so a stopped run keeps what it finished: every lookup is joined on (client, file_date, key),
    so no day ever sees another day's snapshot. Each job replaces whole day
    partitions (dynamic partition overwrite) and only then records the days in the
    commit log. A restart therefore skips committed days and rewrites whole any day
    a stopped run left half-written. ``max_days`` bounds one run, for catching up in
    steps; ``files_per_delivery`` bounds the files written per day (see
    ``overwrite_deliveries``). Returns the days written by this run.
    """
    tables = catalog(spark, source)
    pending = pending_deliveries(spark, tables, output_root)
    if max_days is not None:
        pending = pending[:max_days]
    written: list[tuple[str, str]] = []
    for start in range(0, len(pending), days_per_job):
        chunk = pending[start : start + days_per_job]
        pred = delivery_predicate(chunk)
        fact = tables.impression.filter(pred)
        lookups = {t: tables.lookup(t).filter(pred) for t in schemas.LOOKUP_TABLES}
        enriched = enrich(fact, lookups, specs, scope=SAME_DELIVERY, broadcast=broadcast, timezone=timezone)
        overwrite_deliveries(enriched, output_root, files_per_delivery)
        record_commits(spark.createDataFrame(chunk, "client string, file_date string"), output_root)
        written += chunk
    return written


def impression_backfill(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Enrich every client-day present in the impression table into a day-partitioned output."""
    output_root = output_root or run_folder(spark, "impression_backfill")
    run_backfill(spark, source, output_root)
    return read_enriched(spark, output_root).select("client", "file_date", *schemas.ENRICHMENT_VIEW_COLUMNS)


def enrichment_latest_labels(
    spark: SparkSession,
    source: str | Tables,
    client: str | None = None,
    output_root: str | None = None,
) -> DataFrame:
    """Restate enriched impressions with today's names.

    Each label comes from the client's most recent snapshot that lists the key, not
    from the impression's own delivery, so renamed entities read the same across the
    whole history. ``client`` restricts the restatement to one client; by default every
    client is restated against its own snapshots. The result is written partitioned by
    client and file_date, replacing the restated days.
    """
    tables = catalog(spark, source)
    fact = tables.impression
    lookups = {t: tables.lookup(t) for t in schemas.LOOKUP_TABLES}
    if client is not None:
        fact = fact.filter(F.col("client") == client)
        lookups = {t: df.filter(F.col("client") == client) for t, df in lookups.items()}
    enriched = enrich(fact, lookups, DAILY_LOOKUPS, scope=LATEST_LISTING)
    output_root = output_root or run_folder(spark, "enrichment_latest_labels")
    overwrite_deliveries(enriched, output_root)
    return read_enriched(spark, output_root).select("client", "file_date", *schemas.ENRICHMENT_VIEW_COLUMNS)


# Reference SQL (DuckDB dialect, one view per feed table) stating what the enrichment
# queries return; the tests compare each query with it.
TIME_PARTS_SQL = """
    printf('%02d:%02d:%02d', (((f.event_time // 1000000) % 86400 + 86400) % 86400) // 3600,
           ((((f.event_time // 1000000) % 86400 + 86400) % 86400) % 3600) // 60,
           (((f.event_time // 1000000) % 86400 + 86400) % 86400) % 60) AS event_time_part,
    round((f.event_time % 1000000) / 1000.0) AS millisecond_part,
    CAST(DATE '1970-01-01' + CAST(floor((f.event_time // 1000000) / 86400.0) AS INTEGER) AS VARCHAR)
        AS event_date_part"""

VIEW_SELECT_SQL = """
    f.event_time, f.advertiser_id, f.campaign_id, f.ad_id, f.rendering_id, f.site_id_dcm,
    f.placement_id, f.state_region, f.browser_platform_id, f.operating_system_id,
    f.designated_market_area_dma_id, f.city_id,""" + TIME_PARTS_SQL + """,
    adv.advertiser, cmp.campaign, ads.ad, cr.creative_id, cr.creative, st.site_dcm, pl.placement,
    sr.region, sr.state_region_full_name, br.browser_platform, os.operating_system,
    dma.designated_market_area_dma, ci.city"""

_OS_KEY_SQL = (
    "CASE WHEN f.operating_system_id > 22 THEN f.operating_system_id "
    "WHEN f.operating_system_id >= 0 THEN CAST(pow(2, f.operating_system_id) AS BIGINT) END"
)


def lookup_joins_sql(scope_cond: str, states_cond: str | None = None, wrap: str = "{body}") -> str:
    """LEFT JOINs of the eleven lookups; ``scope_cond`` relates lookup alias {a} to fact f.

    ``wrap`` is a query around each lookup's own, ``{body}``.
    """
    states_cond = states_cond or "sr.k = f.state_region"

    def j(alias: str, body: str, cond: str) -> str:
        body = wrap.format(body=body)
        return f"LEFT JOIN ({body}) {alias} ON {cond} AND {scope_cond.format(a=alias)}"

    return "\n".join(
        [
            j("adv", "SELECT client, file_date, advertiser_id AS k, advertiser FROM advertisers", "adv.k = f.advertiser_id"),
            j("cmp", "SELECT client, file_date, campaign_id AS k, campaign FROM campaigns", "cmp.k = f.campaign_id"),
            j("ads", "SELECT client, file_date, ad_id AS k, ad FROM ads", "ads.k = f.ad_id"),
            j("cr", "SELECT client, file_date, rendering_id AS k, creative_id, creative FROM creatives", "cr.k = f.rendering_id"),
            j("st", "SELECT client, file_date, site_id_dcm AS k, site_dcm FROM sites", "st.k = f.site_id_dcm"),
            j("pl", "SELECT client, file_date, placement_id AS k, placement FROM placements", "pl.k = f.placement_id"),
            j(
                "sr",
                "SELECT client, file_date, substring(state_region, 4, 2) AS k, "
                "substring(state_region, 1, 2) AS region, state_region_full_name, "
                "substring(state_region, 1, 2) AS cc, "
                "CASE WHEN strpos(state_region, '-') > 0 THEN substring(state_region, strpos(state_region, '-') + 1) END AS sub "
                "FROM states",
                states_cond,
            ),
            j("br", "SELECT client, file_date, browser_platform_id AS k, browser_platform FROM browsers", "br.k = f.browser_platform_id"),
            j("os", "SELECT client, file_date, operating_system_id AS k, operating_system FROM operating_systems", f"os.k = ({_OS_KEY_SQL})"),
            j(
                "dma",
                "SELECT client, file_date, designated_market_area_dma_id AS k, designated_market_area_dma FROM designated_market_areas",
                "dma.k = f.designated_market_area_dma_id",
            ),
            j("ci", "SELECT client, file_date, city_id AS k, city FROM cities", "ci.k = f.city_id"),
        ]
    )


_SAME_DELIVERY_SQL = "{a}.client = f.client AND {a}.file_date = f.file_date"
NEWEST_DELIVERY_SQL = "(SELECT client, file_date FROM impression ORDER BY file_date DESC, client LIMIT 1)"

DAILY_ENRICHMENT_SQL = f"""
SELECT {VIEW_SELECT_SQL}
FROM (SELECT i.* FROM impression i JOIN {NEWEST_DELIVERY_SQL} d USING (client, file_date)) f
{lookup_joins_sql(_SAME_DELIVERY_SQL)}
"""

COUNTRY_AWARE_ENRICHMENT_SQL = f"""
SELECT f.country_code, {VIEW_SELECT_SQL}
FROM (SELECT i.* FROM impression i JOIN {NEWEST_DELIVERY_SQL} d USING (client, file_date)) f
{lookup_joins_sql(_SAME_DELIVERY_SQL, "sr.cc = f.country_code AND sr.sub = f.state_region")}
"""

BACKFILL_ENRICHMENT_SQL = f"""
SELECT f.client, f.file_date, {VIEW_SELECT_SQL}
FROM impression f
{lookup_joins_sql(_SAME_DELIVERY_SQL)}
"""

_LATEST_LISTING_SQL = (
    "SELECT * FROM ({body}) WHERE k IS NOT NULL QUALIFY file_date = max(file_date) OVER (PARTITION BY client, k)"
)
LATEST_LABELS_SQL = f"""
SELECT f.client, f.file_date, {VIEW_SELECT_SQL}
FROM impression f
{lookup_joins_sql("{a}.client = f.client", wrap=_LATEST_LISTING_SQL)}
"""
