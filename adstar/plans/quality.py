"""Data-quality jobs over the raw deliveries: what the enrichment will find, miss or duplicate.

All of them are aggregations over the fact table joined to small per-delivery key
summaries of the lookups (distinct keys with their multiplicity), so the fact table is
never multiplied by duplicate lookup keys and is scanned once per job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from adstar import schemas
from adstar.config import run_folder
from adstar.functions.keys import os_match_key, state_match_part
from adstar.functions.text import normalized_country
from adstar.functions.time import utc_date
from adstar.operators.lines import line_columns, line_hash
from adstar.operators.lookup import DAILY_LOOKUPS, DEFAULT_MAX_BROADCAST_BYTES, Lookup, measure
from adstar.sources.sinks import overwrite_deliveries, overwrite_delivery
from adstar.sources.tables import Tables, catalog

# Text of each lookup's fact key as reported (the raw fact value, not the mapped key).
_RAW_FACT_KEY = {
    "advertisers": "advertiser_id",
    "campaigns": "campaign_id",
    "ads": "ad_id",
    "creatives": "rendering_id",
    "sites": "site_id_dcm",
    "placements": "placement_id",
    "states": "state_region",
    "browsers": "browser_platform_id",
    "operating_systems": "operating_system_id",
    "designated_market_areas": "designated_market_area_dma_id",
    "cities": "city_id",
}

# The key column of each lookup as listed in its snapshot.
LOOKUP_KEY_COLUMN = {
    "advertisers": "advertiser_id",
    "campaigns": "campaign_id",
    "ads": "ad_id",
    "creatives": "rendering_id",
    "sites": "site_id_dcm",
    "placements": "placement_id",
    "states": "state_region",
    "browsers": "browser_platform_id",
    "operating_systems": "operating_system_id",
    "designated_market_areas": "designated_market_area_dma_id",
    "cities": "city_id",
}

# The labels each lookup contributes to the enriched table.
LOOKUP_LABELS = {
    "advertisers": ["advertiser"],
    "campaigns": ["campaign"],
    "ads": ["ad"],
    "creatives": ["creative_id", "creative"],
    "sites": ["site_dcm"],
    "placements": ["placement"],
    "states": ["state_region_full_name"],
    "browsers": ["browser_platform"],
    "operating_systems": ["operating_system"],
    "designated_market_areas": ["designated_market_area_dma"],
    "cities": ["city"],
}


def _key_counts(lookup: DataFrame, spec: Lookup) -> DataFrame:
    """Per delivery, each non-null lookup key with the number of rows listing it."""
    key = spec.lookup_key[0]()
    return (
        lookup.select("client", "file_date", key.alias("__k"))
        .filter(F.col("__k").isNotNull())
        .groupBy("client", "file_date", "__k")
        .agg(F.count(F.lit(1)).alias("__n"))
    )


def with_match_counts(
    fact: DataFrame,
    tables: Tables,
    specs: Sequence[Lookup] = DAILY_LOOKUPS,
    max_broadcast_bytes: int = DEFAULT_MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Append ``m_<lookup>``: how many rows of the row's own delivery snapshot match it.

    Each lookup is reduced to distinct keys with counts before the join, so the fact
    table keeps its row count. Key summaries are broadcast when their measured size
    allows; the size is bounded by the un-grouped (delivery, key) rows, which are
    measured without a shuffle.
    """
    counts = {s.table: _key_counts(tables.lookup(s.table), s) for s in specs}
    sizes = measure(
        {
            s.table: tables.lookup(s.table).select("client", "file_date", s.lookup_key[0]().alias("__k"), F.lit(0).alias("__n"))
            for s in specs
        }
    )
    out = fact.select("*", *[s.fact_key[0]().alias(f"__fk_{s.table}") for s in specs])
    for s in specs:
        side = counts[s.table].select(
            F.col("client").alias("__c"), F.col("file_date").alias("__d"), "__k", F.col("__n").alias(f"m_{s.table}")
        )
        if sizes[s.table][1] <= max_broadcast_bytes:
            side = F.broadcast(side)
        cond = (
            (F.col(f"__fk_{s.table}") == F.col("__k"))
            & (F.col("client") == F.col("__c"))
            & (F.col("file_date") == F.col("__d"))
        )
        out = out.join(side, cond, "left").drop("__c", "__d", "__k")
        out = out.withColumn(f"m_{s.table}", F.coalesce(F.col(f"m_{s.table}"), F.lit(0)))
    return out.drop(*[f"__fk_{s.table}" for s in specs])


def _fact_key_matches(tables: Tables) -> DataFrame:
    """Impression rows per (delivery, lookup, raw key), and whether the delivery's snapshot lists the key.

    Rows are counted by key before the join, so no impression row is joined and a hot key
    is one row per delivery.
    """
    keys = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(s.table).alias("lookup"),
                    F.col(_RAW_FACT_KEY[s.table]).cast("string").alias("key_value"),
                    s.fact_key[0]().cast("string").alias("match_key"),
                )
                for s in DAILY_LOOKUPS
            ]
        )
    ).alias("k")
    counted = (
        tables.impression.select("client", "file_date", keys)
        .groupBy("client", "file_date", "k.lookup", "k.key_value", "k.match_key")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    listed = _union(
        [
            tables.lookup(s.table).select(
                "client", "file_date", F.lit(s.table).alias("lookup"), s.lookup_key[0]().cast("string").alias("match_key")
            )
            for s in DAILY_LOOKUPS
        ]
    )
    listed = listed.filter(F.col("match_key").isNotNull()).distinct().withColumn("listed", F.lit(True))
    return counted.join(listed, ["client", "file_date", "lookup", "match_key"], "left")


def lookup_match_rates(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per delivery and lookup: impression rows, rows that find a label, null keys, misses."""
    rows = F.col("rows")
    out = _fact_key_matches(catalog(spark, source)).groupBy("client", "file_date", "lookup").agg(
        F.sum("rows").alias("fact_rows"),
        F.sum(F.when(F.col("listed"), rows).otherwise(0)).alias("matched"),
        F.sum(F.when(F.col("key_value").isNull(), rows).otherwise(0)).alias("null_key"),
    )
    return out.withColumn("unmatched", F.col("fact_rows") - F.col("matched") - F.col("null_key"))


def unmatched_lookup_keys(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Fact key values that find no row in their delivery's snapshot, with affected rows."""
    matches = _fact_key_matches(catalog(spark, source))
    return matches.filter(F.col("key_value").isNotNull() & F.col("listed").isNull()).select(
        "client", "file_date", "lookup", "key_value", "rows"
    )


def enrichment_fanout(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per delivery: impression rows in, enriched rows out, multiplied rows and the largest fan-out."""
    tables = catalog(spark, source)
    needed = ["client", "file_date"] + sorted(set(_RAW_FACT_KEY.values()))
    fact = with_match_counts(tables.impression.select(*needed), tables)
    yield_ = F.lit(1).cast("long")
    for t in _RAW_FACT_KEY:
        yield_ = yield_ * F.greatest(F.col(f"m_{t}"), F.lit(1)).cast("long")
    return (
        fact.select("client", "file_date", yield_.alias("y"))
        .groupBy("client", "file_date")
        .agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.sum("y").alias("output_rows"),
            F.count(F.when(F.col("y") > 1, 1)).alias("multiplied_rows"),
            F.max("y").alias("max_fanout"),
        )
    )


def lookup_duplicate_keys(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Keys a delivery's snapshot lists more than once, with rows and distinct whole rows."""
    tables = catalog(spark, source)
    parts = []
    for t, key in LOOKUP_KEY_COLUMN.items():
        df = tables.lookup(t)
        cols = schemas.columns(t)
        whole = df.groupBy("client", "file_date", *cols).agg(F.count(F.lit(1)).alias("n"))
        parts.append(
            whole.filter(F.col(key).isNotNull())
            .groupBy("client", "file_date", F.col(key).cast("string").alias("key_value"))
            .agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(t).alias("lookup"), "client", "file_date", "key_value", "rows", "distinct_rows")
        )
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_impressions(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Rows per delivery by how many days their event date lies before the delivery date."""
    imp = catalog(spark, source).impression
    lag = F.datediff(F.try_to_date(F.col("file_date"), "yyyy-MM-dd"), utc_date("event_time"))
    return imp.groupBy("client", "file_date", lag.cast("int").alias("lag_days")).agg(F.count(F.lit(1)).alias("rows"))


def delivery_completeness(spark: SparkSession, source: str | Tables) -> DataFrame:
    """For each client-day present anywhere: rows of each of the twelve tables and whether all arrived."""
    tables = catalog(spark, source)
    tagged = _union(
        [tables.table(t).select("client", "file_date", F.lit(t).alias("t")) for t in schemas.ALL_TABLES]
    )
    order = ["impression"] + sorted(schemas.LOOKUP_TABLES)
    pivot = tagged.groupBy("client", "file_date").pivot("t", order).agg(F.count(F.lit(1)))
    counts = [F.coalesce(F.col(t), F.lit(0)).cast("long").alias(f"{t}_rows") for t in order]
    out = pivot.select("client", "file_date", *counts)
    complete = F.lit(True)
    for t in order:
        complete = complete & (F.col(f"{t}_rows") > 0)
    return out.withColumn("complete", complete)


class IncompleteDeliveryError(RuntimeError):
    """A delivery lacks one of the twelve tables (or has it empty)."""


def assert_complete(spark: SparkSession, source: str | Tables, client: str, file_date: str) -> None:
    """Block enrichment of a delivery unless all twelve tables arrived non-empty."""
    tables = catalog(spark, source)
    counts = _union(
        [
            tables.delivery(t, client, file_date).select(F.lit(t).alias("t")).limit(1)
            for t in schemas.ALL_TABLES
        ]
    ).distinct().collect()
    missing = sorted(set(schemas.ALL_TABLES) - {r["t"] for r in counts})
    if missing:
        raise IncompleteDeliveryError(f"client={client} file_date={file_date} lacks {', '.join(missing)}")


# Child column -> parent lookup key, within the same delivery.
RELATIONS = (
    ("campaigns", "advertiser_id", "advertisers", "advertiser_id"),
    ("ads", "advertiser_id", "advertisers", "advertiser_id"),
    ("creatives", "advertiser_id", "advertisers", "advertiser_id"),
    ("ads", "campaign_id", "campaigns", "campaign_id"),
    ("placements", "campaign_id", "campaigns", "campaign_id"),
    ("placements", "site_id_dcm", "sites", "site_id_dcm"),
)


def lookup_referential_integrity(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per relation and delivery: child rows, null references and references to unlisted parents."""
    tables = catalog(spark, source)
    parts = []
    for child, col, parent, key in RELATIONS:
        parents = (
            tables.lookup(parent)
            .select("client", "file_date", F.col(key).alias("__pk"))
            .filter(F.col("__pk").isNotNull())
            .distinct()
            .withColumn("__hit", F.lit(True))
        )
        rows = tables.lookup(child).select("client", "file_date", F.col(col).alias("__v"))
        joined = rows.join(
            parents,
            (rows["__v"] == parents["__pk"]) & (rows["client"] == parents["client"]) & (rows["file_date"] == parents["file_date"]),
            "left",
        ).select(rows["client"], rows["file_date"], "__v", "__hit")
        parts.append(
            joined.groupBy("client", "file_date")
            .agg(
                F.count(F.lit(1)).alias("child_rows"),
                F.count(F.when(F.col("__v").isNull(), 1)).alias("null_rows"),
                F.count(F.when(F.col("__v").isNotNull() & F.col("__hit").isNull(), 1)).alias("orphan_rows"),
            )
            .select(F.lit(f"{child}.{col}").alias("relation"), "client", "file_date", "child_rows", "null_rows", "orphan_rows")
        )
    return _union(parts)


# (check, lookup, lookup key = fact column, lookup attribute expected to equal a fact column)
HIERARCHY_CHECKS = (
    ("campaign_advertiser", "campaigns", "campaign_id", "advertiser_id"),
    ("placement_campaign", "placements", "placement_id", "campaign_id"),
    ("placement_site", "placements", "placement_id", "site_id_dcm"),
    ("ad_campaign", "ads", "ad_id", "campaign_id"),
)


def fact_hierarchy_mismatch(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per delivery and check: impression rows checked against the lookups and rows contradicting them.

    Rows are counted by the pair of ids each check compares before any join.
    """
    tables = catalog(spark, source)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(check).alias("check"), F.col(key).alias("key"), F.col(attr).alias("attr"))
                for check, _, key, attr in HIERARCHY_CHECKS
            ]
        )
    ).alias("p")
    counted = (
        tables.impression.select("client", "file_date", pairs)
        .groupBy("client", "file_date", "p.check", "p.key", "p.attr")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    allowed = _union(
        [
            tables.lookup(lookup)
            .filter(F.col(key).isNotNull())
            .groupBy("client", "file_date", F.lit(check).alias("check"), F.col(key).alias("key"))
            .agg(F.collect_set(attr).alias("allowed"))
            for check, lookup, key, attr in HIERARCHY_CHECKS
        ]
    )
    joined = counted.join(allowed, ["client", "file_date", "check", "key"], "left")
    checked = F.col("attr").isNotNull() & F.col("allowed").isNotNull()
    mismatched = checked & ~F.array_contains("allowed", F.col("attr"))
    return joined.groupBy("client", "file_date", "check").agg(
        F.sum(F.when(checked, F.col("rows")).otherwise(0)).alias("checked"),
        F.sum(F.when(mismatched, F.col("rows")).otherwise(0)).alias("mismatched"),
    )


def lookup_label_conflicts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Keys that one snapshot gives several labels, per label column, with those labels (null first)."""
    tables = catalog(spark, source)
    values = []
    for t, key in LOOKUP_KEY_COLUMN.items():
        labels = F.array(
            *[F.struct(F.lit(c).alias("label_column"), F.col(c).cast("string").alias("label")) for c in LOOKUP_LABELS[t]]
        )
        values.append(
            tables.lookup(t)
            .filter(F.col(key).isNotNull())
            .select(F.lit(t).alias("lookup"), "client", "file_date", F.col(key).cast("string").alias("key_value"), F.inline(labels))
        )
    grouped = _union(values).groupBy("lookup", "client", "file_date", "key_value", "label_column").agg(
        F.sort_array(F.collect_set("label")).alias("named"), F.max(F.col("label").isNull()).alias("unnamed")
    )
    unnamed = F.array(F.lit(None).cast("string"))
    labels = F.when(F.col("unnamed"), F.concat(unnamed, "named")).otherwise(F.col("named"))
    return grouped.select("lookup", "client", "file_date", "key_value", "label_column", labels.alias("labels")).filter(
        F.size("labels") >= 2
    )


def lookup_snapshot_changes(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Entities added, removed or relabelled between consecutive snapshots of each lookup.

    Every lookup is read once: the labels of all snapshots are written as one narrow table,
    and neighbouring dates are compared from it.
    """
    tables = catalog(spark, source)
    snaps = []
    for t, key in LOOKUP_KEY_COLUMN.items():
        labels = F.to_json(F.struct(*[F.col(c) for c in LOOKUP_LABELS[t]]))
        snaps.append(
            tables.lookup(t).select(
                F.lit(t).alias("lookup"), "client", "file_date", F.col(key).cast("string").alias("key_value"), labels.alias("l")
            )
        )
    snap = (
        _union(snaps)
        .groupBy("lookup", "client", "file_date", "key_value")
        .agg(F.array_sort(F.collect_set("l")).alias("labels"))
    )
    folder = run_folder(spark, "lookup_labels")
    snap.write.parquet(folder)
    snap = spark.read.schema(snap.schema).parquet(folder)
    days = Window.partitionBy("lookup", "client").orderBy("file_date")
    dates = (
        snap.select("lookup", "client", "file_date")
        .distinct()
        .withColumns({"has_previous": F.lag("file_date").over(days).isNotNull(), "next_date": F.lead("file_date").over(days)})
    )
    listed = snap.filter(F.col("key_value").isNotNull()).join(dates, ["lookup", "client", "file_date"])
    # Each snapshot speaks for its own date and, as the previous one, for the next.
    sides = F.array(
        F.when(F.col("has_previous"), F.struct("file_date", F.col("labels").alias("now"), F.lit(None).cast("array<string>").alias("before"))),
        F.when(
            F.col("next_date").isNotNull(),
            F.struct(F.col("next_date").alias("file_date"), F.lit(None).cast("array<string>").alias("now"), F.col("labels").alias("before")),
        ),
    )
    both = (
        listed.select("lookup", "client", "key_value", F.explode(sides).alias("s"))
        .filter(F.col("s").isNotNull())
        .groupBy("lookup", "client", "s.file_date", "key_value")
        .agg(F.max("s.now").alias("now"), F.max("s.before").alias("before"))
    )
    change = (
        F.when(F.col("before").isNull(), "added")
        .when(F.col("now").isNull(), "removed")
        .when(F.col("now") != F.col("before"), "relabelled")
    )
    return both.select("lookup", "client", "file_date", "key_value", change.alias("change")).filter(F.col("change").isNotNull())


def state_code_collisions(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Subdivision parts that several state codes of one snapshot share, with the impressions they affect."""
    tables = catalog(spark, source)
    parts = (
        tables.lookup("states")
        .filter(F.col("state_region").isNotNull())
        .groupBy("client", "file_date", state_match_part("state_region").alias("match_part"))
        .agg(F.array_sort(F.collect_set("state_region")).alias("codes"), F.count(F.lit(1)).alias("rows"))
        .filter(F.col("rows") > 1)
    )
    fact = (
        tables.impression.groupBy("client", "file_date", F.col("state_region").alias("match_part"))
        .agg(F.count(F.lit(1)).alias("fact_rows"))
    )
    return parts.join(fact, ["client", "file_date", "match_part"], "left").select(
        "client", "file_date", "match_part", "codes", "rows", F.coalesce("fact_rows", F.lit(0)).alias("fact_rows")
    )


def os_key_collisions(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Raw operating-system ids that share one lookup key in a delivery, and that key's labels."""
    tables = catalog(spark, source)
    ids = (
        tables.impression.filter(F.col("operating_system_id").isNotNull())
        .groupBy("client", "file_date", "operating_system_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("key", os_match_key("operating_system_id"))
        .filter(F.col("key").isNotNull())
    )
    shared = (
        ids.groupBy("client", "file_date", "key")
        .agg(F.array_sort(F.collect_list("operating_system_id")).alias("ids"), F.sum("n").alias("rows"))
        .filter(F.size("ids") >= 2)
    )
    labels = (
        tables.lookup("operating_systems")
        .groupBy("client", "file_date", F.col("operating_system_id").alias("key"))
        .agg(F.array_sort(F.collect_set("operating_system")).alias("labels"))
    )
    return shared.join(labels, ["client", "file_date", "key"], "left").select(
        "client", "file_date", "key", "ids", "rows", F.coalesce("labels", F.array().cast("array<string>")).alias("labels")
    )


# Validation rules, in the sorted order their names are reported in.
def validation_reasons() -> Column:
    rules = [
        ("event_time", F.col("event_time").isNull() | (F.col("event_time") <= 0)),
        ("fee_overflow", F.col("dbm_cpm_fee1_usd").isNull() & F.col("dbm_cpm_fee1_partner_currency").isNotNull()),
        ("ids", F.col("advertiser_id").isNull() | F.col("campaign_id").isNull() | F.col("placement_id").isNull()),
        (
            "viewability",
            F.coalesce(F.col("active_view_viewable_impressions") > F.col("active_view_measurable_impressions"), F.lit(False))
            | F.coalesce(F.col("active_view_measurable_impressions") > F.col("active_view_eligible_impressions"), F.lit(False)),
        ),
    ]
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]), lambda x: x.isNotNull())


VALIDATION_VIEW = [
    "client",
    "file_date",
    "event_time",
    "advertiser_id",
    "campaign_id",
    "placement_id",
    "dbm_cpm_fee1_usd",
    "dbm_cpm_fee1_partner_currency",
    "active_view_eligible_impressions",
    "active_view_measurable_impressions",
    "active_view_viewable_impressions",
    "reasons",
]


def run_validation(spark: SparkSession, source: str | Tables, output_root: str) -> None:
    """Write valid impressions to ``<root>/clean`` and the others, with reasons, to ``<root>/quarantine``.

    Both tables carry all 105 columns and are partitioned by client and file_date. A rerun
    of a delivery replaces its rows in both, also when one of them is left without any.
    """
    tagged = catalog(spark, source).impression.withColumn("reasons", validation_reasons())
    valid = F.size("reasons") == 0
    sides = {
        "clean": tagged.filter(valid).select(*schemas.IMPRESSION_COLUMNS, *schemas.DELIVERY_COLUMNS),
        "quarantine": tagged.filter(~valid).select(*schemas.IMPRESSION_COLUMNS, "reasons", *schemas.DELIVERY_COLUMNS),
    }
    deliveries = tagged.groupBy(*schemas.DELIVERY_COLUMNS).agg(
        F.count(F.when(valid, 1)).alias("clean"), F.count(F.when(~valid, 1)).alias("quarantine")
    )
    for side, rows in sides.items():
        overwrite_deliveries(rows, f"{output_root}/{side}")
    for day in deliveries.filter("clean = 0 OR quarantine = 0").collect():
        for side, rows in sides.items():
            if day[side] == 0:
                empty = spark.createDataFrame([], rows.drop(*schemas.DELIVERY_COLUMNS).schema)
                overwrite_delivery(empty, f"{output_root}/{side}", day["client"], day["file_date"])


def clean_impressions(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows that break no rule: the 105 impression columns, unchanged."""
    return spark.read.schema(schemas.schema(schemas.FACT_TABLE, with_delivery=True)).parquet(f"{output_root}/clean")


def quarantined_impressions(spark: SparkSession, output_root: str) -> DataFrame:
    """Rows that break at least one rule, with the 105 columns and their reasons."""
    fields = schemas.schema(schemas.FACT_TABLE, with_delivery=True).add("reasons", ArrayType(StringType()))
    return spark.read.schema(fields).parquet(f"{output_root}/quarantine")


def impression_validation_quarantine(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Tag every impression row with the validation rules it breaks (empty when valid)."""
    root = output_root or run_folder(spark, "impression_validation")
    run_validation(spark, source, root)
    clean = clean_impressions(spark, root).withColumn("reasons", F.array().cast("array<string>"))
    return clean.unionByName(quarantined_impressions(spark, root)).select(*VALIDATION_VIEW)


def geo_source_disagreement(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Agreement of the ad server's and the bid manager's country and market area."""
    imp = catalog(spark, source).impression.filter(F.col("dbm_country_code").isNotNull())
    country = F.when(F.col("country_code").isNotNull(), normalized_country("country_code") == normalized_country("dbm_country_code"))
    dma = F.col("designated_market_area_dma_id") == F.col("dbm_designated_market_area_dma_id")
    return imp.groupBy("client", "file_date", country.alias("country_match"), dma.alias("dma_match")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def implied_exchange_rates(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Each advertiser's daily partner and advertiser currency rates implied by media cost."""
    imp = catalog(spark, source).impression.filter(
        F.col("dbm_media_cost_usd").isNotNull()
        & F.col("dbm_media_cost_partner_currency").isNotNull()
        & F.col("dbm_media_cost_advertiser_currency").isNotNull()
    )
    agg = imp.groupBy("client", "file_date", "advertiser_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("dbm_media_cost_usd").alias("usd"),
        F.sum("dbm_media_cost_partner_currency").alias("p"),
        F.sum("dbm_media_cost_advertiser_currency").alias("a"),
    )
    usd = F.col("usd").cast("double")
    return agg.select(
        "client",
        "file_date",
        "advertiser_id",
        "rows",
        "usd",
        F.when(F.col("usd") != 0, F.col("p") / usd).alias("partner_rate"),
        F.when(F.col("usd") != 0, F.col("a") / usd).alias("advertiser_rate"),
    )


def impression_dedup(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Keep one row per impression line (equal in all columns but file_date), at its first delivery.

    The first delivery is kept as a day number: hash aggregation cannot keep a minimum of text.

    One shuffle of the fact rows by the whole line; the map side already folds the
    repeats within a delivery. The kept lines are written with all 105 columns as one
    table, sorted by delivery inside each file: the shuffle has spread every delivery
    over all tasks, so a per-delivery folder layout would cost either one file per task
    and delivery or a second shuffle.
    """
    imp = catalog(spark, source).impression
    kept = imp.groupBy(*line_columns()).agg(F.min(F.unix_date(F.to_date("file_date"))).alias("day"))
    kept = kept.withColumn("file_date", F.date_from_unix_date("day").cast("string"))
    ordered = kept.select(*schemas.IMPRESSION_COLUMNS, "client", "file_date").sortWithinPartitions("client", "file_date")
    root = output_root or run_folder(spark, "impression_dedup")
    ordered.write.mode("overwrite").parquet(root)
    out = spark.read.schema(schemas.schema(schemas.FACT_TABLE, with_delivery=True)).parquet(root)
    return out.select(
        "client", "file_date", "event_time", "user_id", "advertiser_id", "campaign_id", "placement_id",
        "dbm_auction_id", "dbm_billable_cost_usd",
    )


def auction_id_conflicts(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Auction ids carried by more than one distinct line, beyond exact redeliveries.

    Lines are told apart by a 128-bit hash of every column but file_date, so only
    the narrow (client, auction id, hash, file_date) tuples are shuffled.
    """
    imp = catalog(spark, source).impression.filter(F.col("dbm_auction_id").isNotNull())
    h1, h2 = line_hash()
    per_line = imp.groupBy("client", "dbm_auction_id", h1.alias("h1"), h2.alias("h2")).agg(
        F.count(F.lit(1)).alias("n"), F.collect_set("file_date").alias("dates")
    )
    return (
        per_line.groupBy("client", "dbm_auction_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("n").alias("rows"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("dates")))).alias("file_dates"),
        )
        .filter(F.col("lines") > 1)
    )


# Reference SQL (DuckDB dialect, one view per feed table) for the queries above.

def _fact_keys_sql(source: str = "impression", extra: str = "") -> str:
    """One row per (impression row, lookup): the key it joins on and its raw text."""
    os_key = (
        "CASE WHEN operating_system_id > 22 THEN operating_system_id "
        "WHEN operating_system_id >= 0 THEN CAST(pow(2, operating_system_id) AS BIGINT) END"
    )
    parts = []
    for t, raw in _RAW_FACT_KEY.items():
        k = f"CAST(({os_key}) AS VARCHAR)" if t == "operating_systems" else f"CAST({raw} AS VARCHAR)"
        parts.append(f"SELECT {extra}client, file_date, '{t}' AS lookup, {k} AS k, CAST({raw} AS VARCHAR) AS raw FROM {source}")
    return "\nUNION ALL ".join(parts)


def _key_counts_sql() -> str:
    parts = []
    for t, key in LOOKUP_KEY_COLUMN.items():
        k = "substring(state_region, 4, 2)" if t == "states" else f"CAST({key} AS VARCHAR)"
        parts.append(
            f"SELECT '{t}' AS lookup, client, file_date, {k} AS k, count(*) AS n FROM {t} "
            f"WHERE {key} IS NOT NULL GROUP BY ALL"
        )
    return "\nUNION ALL ".join(parts)


_MATCH_JOIN_SQL = (
    "LEFT JOIN kc ON kc.lookup = fk.lookup AND kc.client = fk.client "
    "AND kc.file_date = fk.file_date AND kc.k = fk.k"
)

LOOKUP_MATCH_RATES_SQL = f"""
WITH kc AS ({_key_counts_sql()}),
fk AS ({_fact_keys_sql()})
SELECT fk.client, fk.file_date, fk.lookup, count(*) AS fact_rows,
       count(*) FILTER (WHERE kc.n IS NOT NULL) AS matched,
       count(*) FILTER (WHERE fk.raw IS NULL) AS null_key,
       count(*) - count(*) FILTER (WHERE kc.n IS NOT NULL) - count(*) FILTER (WHERE fk.raw IS NULL) AS unmatched
FROM fk {_MATCH_JOIN_SQL}
GROUP BY fk.client, fk.file_date, fk.lookup
"""

UNMATCHED_LOOKUP_KEYS_SQL = f"""
WITH kc AS ({_key_counts_sql()}),
fk AS ({_fact_keys_sql()})
SELECT fk.client, fk.file_date, fk.lookup, fk.raw AS key_value, count(*) AS rows
FROM fk {_MATCH_JOIN_SQL}
WHERE fk.raw IS NOT NULL AND kc.n IS NULL
GROUP BY fk.client, fk.file_date, fk.lookup, fk.raw
"""

ENRICHMENT_FANOUT_SQL = f"""
WITH f AS (SELECT row_number() OVER () AS rid, * FROM impression),
kc AS ({_key_counts_sql()}),
fk AS ({_fact_keys_sql("f", "rid, ")}),
per AS (
  SELECT fk.rid, fk.client, fk.file_date, CAST(product(greatest(coalesce(kc.n, 0), 1)) AS BIGINT) AS y
  FROM fk {_MATCH_JOIN_SQL}
  GROUP BY fk.rid, fk.client, fk.file_date)
SELECT client, file_date, count(*) AS input_rows, CAST(sum(y) AS BIGINT) AS output_rows,
       count(*) FILTER (WHERE y > 1) AS multiplied_rows, max(y) AS max_fanout
FROM per GROUP BY client, file_date
"""

LOOKUP_DUPLICATE_KEYS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS lookup, client, file_date, CAST({key} AS VARCHAR) AS key_value,
       CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL)
WHERE {key} IS NOT NULL
GROUP BY client, file_date, {key} HAVING sum(n) > 1"""
    for t, key in LOOKUP_KEY_COLUMN.items()
)

LOOKUP_LABEL_CONFLICTS_SQL = "\nUNION ALL ".join(
    f"""SELECT '{t}' AS lookup, client, file_date, CAST({key} AS VARCHAR) AS key_value, '{label}' AS label_column,
       list_sort(list(DISTINCT CAST({label} AS VARCHAR)), 'ASC', 'NULLS FIRST') AS labels
FROM (SELECT DISTINCT client, file_date, {key}, {label} FROM {t} WHERE {key} IS NOT NULL)
GROUP BY client, file_date, {key} HAVING count(*) >= 2"""
    for t, key in LOOKUP_KEY_COLUMN.items()
    for label in LOOKUP_LABELS[t]
)

LATE_IMPRESSIONS_SQL = """
SELECT client, file_date,
       CAST(CAST(file_date AS DATE) - (DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER)) AS INTEGER) AS lag_days,
       count(*) AS rows
FROM impression GROUP BY ALL
"""

_COMPLETENESS_ORDER = ["impression"] + sorted(schemas.LOOKUP_TABLES)
DELIVERY_COMPLETENESS_SQL = (
    "WITH u AS ("
    + "\nUNION ALL ".join(f"SELECT client, file_date, '{t}' AS t FROM {t}" for t in _COMPLETENESS_ORDER)
    + ")\nSELECT client, file_date, "
    + ", ".join(f"count(*) FILTER (WHERE t = '{t}') AS {t}_rows" for t in _COMPLETENESS_ORDER)
    + ", "
    + " AND ".join(f"count(*) FILTER (WHERE t = '{t}') > 0" for t in _COMPLETENESS_ORDER)
    + " AS complete\nFROM u GROUP BY client, file_date"
)

LOOKUP_REFERENTIAL_INTEGRITY_SQL = "\nUNION ALL ".join(
    f"""SELECT '{child}.{col}' AS relation, c.client, c.file_date, count(*) AS child_rows,
       count(*) FILTER (WHERE c.{col} IS NULL) AS null_rows,
       count(*) FILTER (WHERE c.{col} IS NOT NULL AND p.k IS NULL) AS orphan_rows
FROM {child} c LEFT JOIN (SELECT DISTINCT client, file_date, {key} AS k FROM {parent}) p
  ON p.client = c.client AND p.file_date = c.file_date AND p.k = c.{col}
GROUP BY c.client, c.file_date"""
    for child, col, parent, key in RELATIONS
)

FACT_HIERARCHY_MISMATCH_SQL = "\nUNION ALL ".join(
    f"""SELECT client, file_date, '{check}' AS "check",
       count(*) FILTER (WHERE chk) AS checked, count(*) FILTER (WHERE chk AND NOT hit) AS mismatched
FROM (
  SELECT f.client, f.file_date,
         f.{key} IS NOT NULL AND f.{attr} IS NOT NULL AND EXISTS (
           SELECT 1 FROM {lookup} l WHERE l.client = f.client AND l.file_date = f.file_date AND l.{key} = f.{key}) AS chk,
         EXISTS (SELECT 1 FROM {lookup} l WHERE l.client = f.client AND l.file_date = f.file_date
                 AND l.{key} = f.{key} AND l.{attr} = f.{attr}) AS hit
  FROM impression f)
GROUP BY client, file_date"""
    for check, lookup, key, attr in HIERARCHY_CHECKS
)

LOOKUP_SNAPSHOT_CHANGES_SQL = (
    "WITH s AS ("
    + "\nUNION ALL ".join(
        f"SELECT '{t}' AS lookup, client, file_date, CAST({key} AS VARCHAR) AS key_value, "
        f"list_sort(list_distinct(list(to_json(struct_pack({', '.join(f'{c} := {c}' for c in LOOKUP_LABELS[t])}))))) AS labels "
        f"FROM {t} WHERE {key} IS NOT NULL GROUP BY ALL"
        for t, key in LOOKUP_KEY_COLUMN.items()
    )
    + "),\nd AS (SELECT lookup, client, file_date, "
    "lag(file_date) OVER (PARTITION BY lookup, client ORDER BY file_date) AS prev_date, "
    "lead(file_date) OVER (PARTITION BY lookup, client ORDER BY file_date) AS next_date FROM (SELECT DISTINCT * FROM ("
    + "\nUNION ALL ".join(f"SELECT '{t}' AS lookup, client, file_date FROM {t}" for t in LOOKUP_KEY_COLUMN)
    + """))),
cur AS (SELECT s.* FROM s JOIN d USING (lookup, client, file_date) WHERE d.prev_date IS NOT NULL),
prv AS (SELECT s.lookup, s.client, d.next_date AS file_date, s.key_value, s.labels AS prev_labels
        FROM s JOIN d USING (lookup, client, file_date) WHERE d.next_date IS NOT NULL)
SELECT * FROM (
  SELECT lookup, client, file_date, key_value,
         CASE WHEN prev_labels IS NULL THEN 'added' WHEN labels IS NULL THEN 'removed'
              WHEN labels <> prev_labels THEN 'relabelled' END AS change
  FROM cur FULL OUTER JOIN prv USING (lookup, client, file_date, key_value))
WHERE change IS NOT NULL
"""
)

STATE_CODE_COLLISIONS_SQL = """
SELECT p.client, p.file_date, p.match_part, p.codes, p.rows, coalesce(f.n, 0) AS fact_rows
FROM (SELECT client, file_date, substring(state_region, 4, 2) AS match_part,
             list_sort(list_distinct(list(state_region))) AS codes, count(*) AS rows
      FROM states WHERE state_region IS NOT NULL GROUP BY ALL HAVING count(*) > 1) p
LEFT JOIN (SELECT client, file_date, state_region, count(*) AS n FROM impression GROUP BY ALL) f
  ON f.client = p.client AND f.file_date = p.file_date AND f.state_region = p.match_part
"""

OS_KEY_COLLISIONS_SQL = """
WITH ids AS (
  SELECT client, file_date, operating_system_id AS id, count(*) AS n,
         CASE WHEN operating_system_id > 22 THEN operating_system_id
              WHEN operating_system_id >= 0 THEN CAST(pow(2, operating_system_id) AS BIGINT) END AS key
  FROM impression WHERE operating_system_id IS NOT NULL GROUP BY ALL),
shared AS (
  SELECT client, file_date, key, list_sort(list(id)) AS ids, CAST(sum(n) AS BIGINT) AS rows
  FROM ids WHERE key IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
SELECT s.client, s.file_date, s.key, s.ids, s.rows,
       coalesce((SELECT list_sort(list(DISTINCT o.operating_system) FILTER (WHERE o.operating_system IS NOT NULL))
                 FROM operating_systems o
                 WHERE o.client = s.client AND o.file_date = s.file_date AND o.operating_system_id = s.key),
                []) AS labels
FROM shared s
"""

VALIDATION_QUARANTINE_SQL = """
SELECT client, file_date, event_time, advertiser_id, campaign_id, placement_id, dbm_cpm_fee1_usd,
       dbm_cpm_fee1_partner_currency, active_view_eligible_impressions, active_view_measurable_impressions,
       active_view_viewable_impressions,
       list_filter([
         CASE WHEN event_time IS NULL OR event_time <= 0 THEN 'event_time' END,
         CASE WHEN dbm_cpm_fee1_usd IS NULL AND dbm_cpm_fee1_partner_currency IS NOT NULL THEN 'fee_overflow' END,
         CASE WHEN advertiser_id IS NULL OR campaign_id IS NULL OR placement_id IS NULL THEN 'ids' END,
         CASE WHEN coalesce(active_view_viewable_impressions > active_view_measurable_impressions, false)
                OR coalesce(active_view_measurable_impressions > active_view_eligible_impressions, false)
              THEN 'viewability' END], lambda x: x IS NOT NULL) AS reasons
FROM impression
"""

GEO_SOURCE_DISAGREEMENT_SQL = r"""
SELECT client, file_date,
       CASE WHEN country_code IS NOT NULL THEN
         upper(regexp_replace(country_code, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(dbm_country_code, '^\s+|\s+$', '', 'g'))
       END AS country_match,
       designated_market_area_dma_id = dbm_designated_market_area_dma_id AS dma_match,
       count(*) AS rows
FROM impression WHERE dbm_country_code IS NOT NULL GROUP BY ALL
"""

IMPLIED_EXCHANGE_RATES_SQL = """
SELECT client, file_date, advertiser_id, count(*) AS rows, CAST(sum(dbm_media_cost_usd) AS BIGINT) AS usd,
       CASE WHEN sum(dbm_media_cost_usd) <> 0 THEN CAST(sum(dbm_media_cost_partner_currency) AS DOUBLE) / CAST(sum(dbm_media_cost_usd) AS DOUBLE) END AS partner_rate,
       CASE WHEN sum(dbm_media_cost_usd) <> 0 THEN CAST(sum(dbm_media_cost_advertiser_currency) AS DOUBLE) / CAST(sum(dbm_media_cost_usd) AS DOUBLE) END AS advertiser_rate
FROM impression
WHERE dbm_media_cost_usd IS NOT NULL AND dbm_media_cost_partner_currency IS NOT NULL
  AND dbm_media_cost_advertiser_currency IS NOT NULL
GROUP BY ALL
"""

IMPRESSION_DEDUP_SQL = """
SELECT client, file_date, event_time, user_id, advertiser_id, campaign_id, placement_id, dbm_auction_id, dbm_billable_cost_usd
FROM (SELECT * EXCLUDE (file_date), min(file_date) AS file_date FROM impression GROUP BY ALL)
"""

AUCTION_ID_CONFLICTS_SQL = """
WITH l AS (SELECT * EXCLUDE (file_date), count(*) AS n, list(DISTINCT file_date) AS dates
           FROM impression WHERE dbm_auction_id IS NOT NULL GROUP BY ALL)
SELECT client, dbm_auction_id, count(*) AS lines, CAST(sum(n) AS BIGINT) AS rows,
       list_sort(list_distinct(flatten(list(dates)))) AS file_dates
FROM l GROUP BY client, dbm_auction_id HAVING count(*) > 1
"""
