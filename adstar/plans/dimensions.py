"""Dimensions and summaries kept up to date one delivery at a time.

Each job has a merge step that folds one delivery day into the current state (see
``adstar.operators.merge.VersionedTable``) and is safe to repeat: merging the same day
again leaves the table unchanged. Replaying all days in file_date order gives the same
table as a rebuild from all days.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from adstar import schemas
from adstar.config import run_folder
from adstar.functions.time import utc_date
from adstar.operators.merge import VersionedTable
from adstar.sources.sinks import committed_deliveries, overwrite_deliveries, record_commits
from adstar.sources.tables import Tables, catalog


def delivery_dates(df: DataFrame) -> list[str]:
    """Distinct file_date values in ascending order (one small aggregate)."""
    return [r["file_date"] for r in df.select("file_date").distinct().orderBy("file_date").collect()]


def pending_deliveries(done: set[str], source: DataFrame) -> list[tuple[str, list[str]]]:
    """Client-days not merged yet, as (file_date, clients), oldest date first.

    A delivery is one client's files of one date: a client that delivers a known date
    later than the others is still pending.
    """
    days: dict[str, list[str]] = {}
    for row in source.select("file_date", "client").distinct().orderBy("file_date", "client").collect():
        if delivery_note(row["client"], row["file_date"]) not in done:
            days.setdefault(row["file_date"], []).append(row["client"])
    return list(days.items())


def delivery_note(client: str, file_date: str) -> str:
    return f"{file_date}/{client}"


def _replay(table: VersionedTable, source: DataFrame, merge: Callable[[DataFrame, DataFrame, str], DataFrame]) -> None:
    """Merge every pending delivery of ``source`` into ``table``, one date at a time."""
    for day, clients in pending_deliveries(table.applied(), source):
        rows = source.filter((F.col("file_date") == day) & F.col("client").isin(clients))
        table.commit(merge(table.current(), rows, day), [delivery_note(c, day) for c in clients])


# --- campaign history (type 2 slowly changing dimension) ---------------------------

CAMPAIGN_VERSION_COLUMNS = [
    "client",
    "campaign_id",
    "advertiser_id",
    "campaign",
    "campaign_start_date",
    "campaign_end_date",
    "billing_invoice_code",
]
CAMPAIGN_HISTORY_SCHEMA = schemas.struct(
    "client string, campaign_id bigint, advertiser_id bigint, campaign string, campaign_start_date string, "
    "campaign_end_date string, billing_invoice_code string, valid_from string, valid_to string, is_current boolean"
)


def rebuild_campaign_history(campaigns: DataFrame) -> DataFrame:
    """The whole history in one pass: runs of consecutive client dates listing each version."""
    dates = campaigns.select("client", "file_date").distinct()
    dates = dates.withColumn("__i", F.dense_rank().over(Window.partitionBy("client").orderBy("file_date")))
    dates = dates.withColumn("__last", F.max("file_date").over(Window.partitionBy("client")))
    listed = (
        campaigns.filter(F.col("campaign_id").isNotNull())
        .select(*CAMPAIGN_VERSION_COLUMNS, "file_date")
        .distinct()
        .join(dates, ["client", "file_date"])
    )
    run = F.col("__i") - F.row_number().over(Window.partitionBy(*CAMPAIGN_VERSION_COLUMNS).orderBy("__i"))
    runs = listed.withColumn("__run", run).groupBy(*CAMPAIGN_VERSION_COLUMNS, "__run").agg(
        F.min("file_date").alias("valid_from"), F.max("file_date").alias("valid_to"), F.first("__last").alias("__last")
    )
    return runs.select(*CAMPAIGN_VERSION_COLUMNS, "valid_from", "valid_to", (F.col("valid_to") == F.col("__last")).alias("is_current"))


def merge_campaign_day(history: DataFrame, day_rows: DataFrame, file_date: str) -> DataFrame:
    """Fold one day's campaign snapshots into the history.

    For each client listing campaigns that day: open versions listed again are
    extended, open versions not listed are closed, and new versions are opened. A
    client whose history already reaches the day is left unchanged, so a repeated
    merge is a no-op.
    """
    latest = history.groupBy("client").agg(F.max("valid_to").alias("__p"))
    clients = (
        day_rows.select("client")
        .distinct()
        .join(latest, "client", "left")
        .filter(F.col("__p").isNull() | (F.col("__p") < F.lit(file_date)))
        .select("client")
    )
    touched = history.join(clients, "client", "left_semi")
    untouched = history.join(clients, "client", "left_anti")
    closed = touched.filter(~F.col("is_current"))
    open_rows = touched.filter(F.col("is_current")).select(
        *CAMPAIGN_VERSION_COLUMNS, "valid_from", "valid_to", F.lit(True).alias("__open"), F.lit(False).alias("__today")
    )
    today = (
        day_rows.join(clients, "client", "left_semi")
        .filter(F.col("campaign_id").isNotNull())
        .select(*CAMPAIGN_VERSION_COLUMNS)
        .distinct()
        .select(
            *CAMPAIGN_VERSION_COLUMNS,
            F.lit(None).cast("string").alias("valid_from"),
            F.lit(None).cast("string").alias("valid_to"),
            F.lit(False).alias("__open"),
            F.lit(True).alias("__today"),
        )
    )
    combined = open_rows.unionByName(today).groupBy(*CAMPAIGN_VERSION_COLUMNS).agg(
        F.max("__open").alias("__open"),
        F.max("__today").alias("__today"),
        F.max("valid_from").alias("valid_from"),
        F.max("valid_to").alias("valid_to"),
    )
    d = F.lit(file_date)
    merged = combined.select(
        *CAMPAIGN_VERSION_COLUMNS,
        F.when(F.col("__open"), F.col("valid_from")).otherwise(d).alias("valid_from"),
        F.when(F.col("__today"), d).otherwise(F.col("valid_to")).alias("valid_to"),
        F.col("__today").alias("is_current"),
    )
    return untouched.unionByName(closed).unionByName(merged)


def rebuild_late_clients(table: VersionedTable, campaigns: DataFrame) -> None:
    """Rebuild the history of clients that deliver a day older than one already merged.

    Such a day may split or join versions in the middle of the history, which no merge of
    the day alone can tell. ``campaigns`` must hold all snapshots of these clients.
    """
    newest: dict[str, str] = {}
    done = table.applied()
    for note in done:
        date, _, client = note.partition("/")
        newest[client] = max(newest.get(client, ""), date)
    pending = [(day, client) for day, clients in pending_deliveries(done, campaigns) for client in clients]
    late = sorted({client for day, client in pending if day < newest.get(client, "")})
    if late:
        own = F.col("client").isin(late)
        rebuilt = rebuild_campaign_history(campaigns.filter(own)).select(*CAMPAIGN_HISTORY_SCHEMA.fieldNames())
        table.commit(table.current().filter(~own).unionByName(rebuilt), [delivery_note(c, day) for day, c in pending if c in late])


def campaign_history_scd2(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Versioned campaign dimension with validity ranges, merged day by day from the snapshots.

    However late a day arrives, the table equals a rebuild from all days.
    """
    campaigns = catalog(spark, source).lookup("campaigns")
    table = VersionedTable(spark, output_root or run_folder(spark, "campaign_history"), CAMPAIGN_HISTORY_SCHEMA)
    rebuild_late_clients(table, campaigns)
    _replay(table, campaigns, merge_campaign_day)
    return table.current()


# --- current placement dimension -------------------------------------------------

PLACEMENT_COLUMNS = schemas.columns("placements")
PLACEMENT_DIMENSION_SCHEMA = StructType(
    [StructField("client", StringType())]
    + list(schemas.schema("placements").fields)
    + [StructField("first_seen", StringType()), StructField("last_seen", StringType())]
)


def merge_placement_day(dimension: DataFrame, day_rows: DataFrame, file_date: str) -> DataFrame:
    """Upsert one day's placement snapshots: a key takes the rows of its newest listing.

    Keys listed on the day take that day's distinct rows when the day is at least as new
    as their last listing; first_seen and last_seen widen to include the day. Keys not
    listed keep their last listing. Re-applying any day changes nothing.
    """
    d = F.lit(file_date)
    day = day_rows.filter(F.col("placement_id").isNotNull()).select("client", *PLACEMENT_COLUMNS).distinct()
    day_keys = day.select("client", "placement_id").distinct().withColumn("__listed", F.lit(True))
    seen = dimension.groupBy("client", "placement_id").agg(
        F.min("first_seen").alias("__first"), F.max("last_seen").alias("__last")
    )
    keys = day_keys.join(seen, ["client", "placement_id"], "full_outer").select(
        "client",
        "placement_id",
        F.coalesce(F.col("__listed"), F.lit(False)).alias("__listed"),
        (F.col("__listed") & (F.col("__last").isNull() | (F.col("__last") <= d))).alias("__take_day"),
        F.when(F.col("__listed"), F.least(F.col("__first"), d)).otherwise(F.col("__first")).alias("first_seen"),
        F.when(F.col("__listed"), F.greatest(F.col("__last"), d)).otherwise(F.col("__last")).alias("last_seen"),
    )
    take = keys.filter(F.coalesce(F.col("__take_day"), F.lit(False)))
    keep = keys.filter(~F.coalesce(F.col("__take_day"), F.lit(False)))
    from_day = day.join(take.select("client", "placement_id", "first_seen", "last_seen"), ["client", "placement_id"])
    from_state = dimension.drop("first_seen", "last_seen").join(
        keep.select("client", "placement_id", "first_seen", "last_seen"), ["client", "placement_id"]
    )
    cols = PLACEMENT_DIMENSION_SCHEMA.fieldNames()
    return from_day.select(*cols).unionByName(from_state.select(*cols))


def placement_dimension_upsert(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Current placement dimension with first and last day seen, upserted day by day."""
    placements = catalog(spark, source).lookup("placements")
    table = VersionedTable(spark, output_root or run_folder(spark, "placement_dimension"), PLACEMENT_DIMENSION_SCHEMA)
    _replay(table, placements, merge_placement_day)
    return table.current().select(*PLACEMENT_DIMENSION_SCHEMA.fieldNames())


# --- daily counts by event date, restated as late rows arrive -----------------------

EVENT_DATE_SUMMARY_DDL = "client string, campaign_id bigint, impressions bigint, last_file_date string, event_date date"
CONTRIBUTION_DDL = "client string, event_date date, campaign_id bigint, impressions bigint, file_date string"


def event_date_summary(spark: SparkSession, root: str) -> DataFrame:
    """The summary kept below ``root``, one partition for each event date."""
    summary = spark.read.schema(EVENT_DATE_SUMMARY_DDL).parquet(f"{root}/summary")
    return summary.select("client", "event_date", "campaign_id", "impressions", "last_file_date")


def merge_event_date_delivery(day_rows: DataFrame, root: str) -> None:
    """Fold one or more deliveries into the event-date summary, rewriting only the dates they touch.

    Each delivery's own counts replace its partition of the contributions, so a repeated
    merge replaces rather than adds. Then the partitions of the event dates it holds are
    computed anew from all contributions and swapped in; those of other dates stay as they
    are. A merge that was stopped can simply be repeated.
    """
    spark = day_rows.sparkSession
    contributions = day_rows.groupBy("client", "file_date", utc_date("event_time").alias("event_date"), "campaign_id").agg(
        F.count(F.lit(1)).alias("impressions")
    )
    overwrite_deliveries(
        contributions.select("client", "event_date", "campaign_id", "impressions", "file_date"), f"{root}/contributions"
    )
    merged = spark.read.schema(CONTRIBUTION_DDL).parquet(f"{root}/contributions")
    deliveries = F.broadcast(day_rows.select("client", "file_date").distinct())
    touched = merged.join(deliveries, ["client", "file_date"], "left_semi").select(F.col("event_date").alias("touched")).distinct()
    (
        merged.join(F.broadcast(touched), F.col("event_date").eqNullSafe(F.col("touched")), "left_semi")
        .groupBy("client", "campaign_id", "event_date")
        .agg(F.sum("impressions").alias("impressions"), F.max("file_date").alias("last_file_date"))
        .repartition("event_date")
        .select("client", "campaign_id", "impressions", "last_file_date", "event_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(f"{root}/summary")
    )


def event_date_restatement(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Daily campaign counts by event date, restated as late rows arrive in later deliveries."""
    impression = catalog(spark, source).impression
    root = output_root or run_folder(spark, "event_date_restatement")
    log = committed_deliveries(spark, root)
    done = set() if log is None else {delivery_note(r["client"], r["file_date"]) for r in log.collect()}
    for day, clients in pending_deliveries(done, impression):
        merge_event_date_delivery(impression.filter((F.col("file_date") == day) & F.col("client").isin(clients)), root)
        record_commits(spark.createDataFrame([(c, day) for c in clients], "client string, file_date string"), root)
    return event_date_summary(spark, root)


# --- per-user activity -----------------------------------------------------------------

USER_ACTIVITY_STATE_SCHEMA = StructType(
    [
        StructField("client", StringType()),
        StructField("user_id", StringType()),
        StructField("first_seen", LongType()),
        StructField("last_seen", LongType()),
        StructField("dates", ArrayType(DateType())),
        StructField("campaigns", ArrayType(LongType())),
        StructField("per_delivery", MapType(StringType(), LongType())),
    ]
)


def merge_user_delivery(state: DataFrame, day_rows: DataFrame, file_date: str) -> DataFrame:
    """Fold one delivery day into the per-user activity state.

    Distinct days and campaigns are kept as sets and row counts per delivery, so a
    repeated merge replaces that delivery's count instead of adding it again.
    """
    day = (
        day_rows.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
        .groupBy("client", "user_id")
        .agg(
            F.min("event_time").alias("d_first"),
            F.max("event_time").alias("d_last"),
            F.collect_set(utc_date("event_time")).alias("d_dates"),
            F.collect_set("campaign_id").alias("d_campaigns"),
            F.count(F.lit(1)).alias("d_rows"),
        )
    )
    delivering = day_rows.select("client").distinct().withColumn("delivers", F.lit(True))
    joined = state.join(day, ["client", "user_id"], "full_outer").join(delivering, "client", "left")
    empty_dates = F.array().cast(ArrayType(DateType()))
    empty_ids = F.array().cast(ArrayType(LongType()))
    empty_map = F.create_map().cast(MapType(StringType(), LongType()))
    # A delivery replaces what its own client had for the day, nobody else's.
    others = F.map_filter(
        F.coalesce(F.col("per_delivery"), empty_map), lambda k, v: (k != F.lit(file_date)) | F.col("delivers").isNull()
    )
    mine = F.when(F.col("d_rows").isNotNull(), F.create_map(F.lit(file_date), F.col("d_rows"))).otherwise(empty_map)
    return joined.select(
        "client",
        "user_id",
        F.least("first_seen", "d_first").alias("first_seen"),
        F.greatest("last_seen", "d_last").alias("last_seen"),
        F.array_union(F.coalesce("dates", empty_dates), F.coalesce("d_dates", empty_dates)).alias("dates"),
        F.array_union(F.coalesce("campaigns", empty_ids), F.coalesce("d_campaigns", empty_ids)).alias("campaigns"),
        F.map_concat(others, mine).alias("per_delivery"),
    )


def user_activity_view(state: DataFrame) -> DataFrame:
    return state.select(
        "client",
        "user_id",
        "first_seen",
        "last_seen",
        F.size("dates").cast("long").alias("active_days"),
        F.aggregate(F.map_values("per_delivery"), F.lit(0).cast("long"), lambda acc, x: acc + x).alias("impressions"),
        F.size("campaigns").cast("long").alias("campaigns"),
    )


def user_activity_upsert(spark: SparkSession, source: str | Tables, output_root: str | None = None) -> DataFrame:
    """Per-user first and last event, active days, impressions and campaigns, merged per delivery."""
    impression = catalog(spark, source).impression
    table = VersionedTable(spark, output_root or run_folder(spark, "user_activity"), USER_ACTIVITY_STATE_SCHEMA)
    _replay(table, impression, merge_user_delivery)
    return user_activity_view(table.current())


# Reference SQL (DuckDB dialect, one view per feed table): what each table equals after
# all deliveries are merged.
CAMPAIGN_HISTORY_SQL = """
WITH d AS (SELECT client, file_date, dense_rank() OVER (PARTITION BY client ORDER BY file_date) AS i,
                  max(file_date) OVER (PARTITION BY client) AS last
           FROM (SELECT DISTINCT client, file_date FROM campaigns)),
v AS (SELECT DISTINCT client, campaign_id, advertiser_id, campaign, campaign_start_date, campaign_end_date,
                      billing_invoice_code, file_date FROM campaigns WHERE campaign_id IS NOT NULL),
r AS (SELECT v.*, d.i - row_number() OVER (PARTITION BY v.client, v.campaign_id, v.advertiser_id, v.campaign,
                      v.campaign_start_date, v.campaign_end_date, v.billing_invoice_code ORDER BY d.i) AS run, d.last
      FROM v JOIN d USING (client, file_date))
SELECT client, campaign_id, advertiser_id, campaign, campaign_start_date, campaign_end_date, billing_invoice_code,
       min(file_date) AS valid_from, max(file_date) AS valid_to, max(file_date) = max(last) AS is_current
FROM r GROUP BY client, campaign_id, advertiser_id, campaign, campaign_start_date, campaign_end_date,
                billing_invoice_code, run
"""

PLACEMENT_DIMENSION_SQL = """
WITH k AS (SELECT client, placement_id, min(file_date) AS first_seen, max(file_date) AS last_seen
           FROM placements WHERE placement_id IS NOT NULL GROUP BY ALL)
SELECT DISTINCT p.client, p.campaign_id, p.site_id_dcm, p.placement_id, p.site_keyname, p.placement, p.content_category,
       p.placement_strategy, p.placement_start_date, p.placement_end_date, p.placement_group_type,
       p.packageroad_block_id, p.placement_cost_structure, p.placement_cap_cost_option, p.activity_id,
       p.flighting_activated, k.first_seen, k.last_seen
FROM placements p JOIN k ON k.client = p.client AND k.placement_id = p.placement_id AND p.file_date = k.last_seen
"""

EVENT_DATE_RESTATEMENT_SQL = """
SELECT client, (DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER)) AS event_date, campaign_id,
       count(*) AS impressions, max(file_date) AS last_file_date
FROM impression GROUP BY ALL
"""

USER_ACTIVITY_SQL = """
SELECT client, user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
       count(DISTINCT (DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER))) AS active_days,
       count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns
FROM impression WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL
"""
