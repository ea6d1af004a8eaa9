"""Streaming forms of the enrichment, dedup, windowed counts, running totals and sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from adstar import schemas
from adstar.functions.time import MICROS_PER_DAY
from adstar.operators.lines import line_hash
from adstar.operators.lookup import DAILY_LOOKUPS, SAME_DELIVERY
from adstar.operators.merge import VersionedTable
from adstar.operators.sessions import THIRTY_MINUTES, local_sessions, stitch
from adstar.plans.enrichment import delivery_predicate, enrich
from adstar.sources.tables import Tables, catalog
from adstar.streaming.sinks import update_log_writer

FIVE_MINUTES = 300_000_000


def impression_stream(spark: SparkSession, path: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Impression deliveries landing as Parquet files under ``path``, as a stream.

    Files are taken in arrival order, ``files_per_trigger`` per micro-batch, under the
    declared 105-column schema.
    """
    reader = spark.readStream.schema(schemas.schema(schemas.FACT_TABLE, with_delivery=True))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def enrichment_writer(source: str | Tables, output: str):
    """``foreachBatch`` step: enrich one micro-batch and write it into its own folders.

    The lookups are read anew for every batch, so a running stream sees the snapshots that
    arrived since it started; only those of the batch's deliveries are read. Each
    delivery's folder holds one subfolder per batch, which a replayed batch replaces.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = [tuple(r) for r in batch.select(*schemas.DELIVERY_COLUMNS).distinct().collect()]
        if days:
            tables = catalog(batch.sparkSession, source)
            lookups = {t: tables.lookup(t).filter(delivery_predicate(days)) for t in schemas.LOOKUP_TABLES}
            enriched = enrich(batch, lookups, DAILY_LOOKUPS, scope=SAME_DELIVERY).withColumn("batch_id", F.lit(batch_id))
            (
                enriched.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(*schemas.DELIVERY_COLUMNS, "batch_id")
                .parquet(output)
            )
        batch.unpersist()

    return write


def start_enrichment(
    stream: DataFrame, source: str | Tables, output: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Enrich each arriving delivery with its own lookup snapshots and append it, partitioned by day.

    ``source`` is the folder of the lookups, which must arrive before the impressions they
    label. Restarts neither lose nor duplicate rows.
    """
    writer = stream.writeStream.foreachBatch(enrichment_writer(source, output))
    return _start(writer, checkpoint, available_now).start()


def start_dedup(stream: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Emit each impression line once, at the first delivery that carries it.

    The state keeps the client and a 128-bit hash of each line seen, not the line
    itself; deliveries must arrive in file_date order for the kept copy to be the
    earliest one.
    """
    h1, h2 = line_hash()
    keyed = stream.withColumns({"__h1": h1, "__h2": h2})
    unique = keyed.dropDuplicates(["client", "__h1", "__h2"]).drop("__h1", "__h2")
    out = unique.select(*schemas.IMPRESSION_COLUMNS, *schemas.DELIVERY_COLUMNS)
    writer = out.writeStream.format("parquet").partitionBy("client", "file_date").outputMode("append")
    return _start(writer, checkpoint, available_now).start(output)


def window_counts(stream: DataFrame) -> DataFrame:
    """Impressions per campaign and five-minute event-time window, however late rows arrive."""
    start = F.col("event_time") - F.pmod(F.col("event_time"), F.lit(FIVE_MINUTES))
    return (
        stream.filter(F.col("event_time").isNotNull())
        .groupBy("client", "campaign_id", start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("impressions"))
    )


def start_window_counts(stream: DataFrame, log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = window_counts(stream).writeStream.outputMode("update").foreachBatch(update_log_writer(log_root))
    return _start(writer, checkpoint, available_now).start()


def spend_totals(stream: DataFrame) -> DataFrame:
    """Running impressions and billable spend per campaign."""
    return stream.groupBy("client", "campaign_id").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.sum(F.coalesce(F.col("dbm_billable_cost_usd"), F.lit(0))).alias("billable_cost_usd"),
    )


def start_spend_totals(stream: DataFrame, log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = spend_totals(stream).writeStream.outputMode("update").foreachBatch(update_log_writer(log_root))
    return _start(writer, checkpoint, available_now).start()


def late_drop_window_counts(stream: DataFrame, allowance: str = "6 hours", delay: str = "30 hours") -> DataFrame:
    """Five-minute window counts per campaign, without rows that arrive too late.

    A delivery brings one day of events. A row is on time from ``allowance`` before that day
    until its end and counts as an impression of its window. Older rows are dropped as late
    and rows dated after the day as early; both are counted in the first window of their
    delivery day, so that one wrong clock cannot move the watermark and drop other rows.
    The watermark trails the newest event by ``delay``, which spans a whole delivery day and
    the allowance; windows behind it leave the state, and a delivery that comes later still
    is dropped whole.
    """
    ts = F.timestamp_micros("event_time")
    day = F.timestamp_micros(F.unix_date(F.to_date("file_date")).cast("long") * F.lit(MICROS_PER_DAY))
    late = ts < day - F.expr(f"INTERVAL {allowance}")
    early = ts >= day + F.expr("INTERVAL 24 hours")
    return (
        stream.filter(F.col("event_time").isNotNull())
        .withColumns({"__late": late, "__early": early, "__ts": F.when(late | early, day).otherwise(ts)})
        .withWatermark("__ts", delay)
        .groupBy("client", "campaign_id", F.window("__ts", "5 minutes"))
        .agg(
            F.count(F.when(~F.col("__late") & ~F.col("__early"), 1)).alias("impressions"),
            F.count(F.when(F.col("__late"), 1)).alias("dropped_late"),
            F.count(F.when(F.col("__early"), 1)).alias("dropped_early"),
        )
        .select(
            "client",
            "campaign_id",
            F.unix_micros(F.col("window.start")).alias("window_start"),
            "impressions",
            "dropped_late",
            "dropped_early",
        )
    )


def start_late_drop_counts(stream: DataFrame, log_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the counts of ``late_drop_window_counts`` up to date, those of open windows included."""
    writer = late_drop_window_counts(stream).writeStream.outputMode("update").foreachBatch(update_log_writer(log_root))
    return _start(writer, checkpoint, available_now).start()


SESSION_STATE_SCHEMA = StructType(
    [
        StructField("client", StringType()),
        StructField("user_id", StringType()),
        StructField("start", LongType()),
        StructField("end", LongType()),
        StructField("rows", LongType()),
        StructField("items", ArrayType(LongType())),
    ]
)


def _session_merger(state_root: str, gap: int):
    """``foreachBatch`` step: fold one micro-batch of events into the session table.

    The batch is cut into per-hour session pieces on Spark, those pieces and the stored
    sessions of the users the batch touches are stitched together, and the result is
    written as the state version numbered by the batch id. A replayed batch starts from
    the version before it again, so replays neither lose nor repeat events.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = VersionedTable(spark, state_root, SESSION_STATE_SCHEMA)
        before = table.read(table.latest_before(batch_id))
        keys = ["client", "user_id"]
        pieces = local_sessions(batch, keys, "event_time", "campaign_id", gap)
        touched = pieces.select(*keys).distinct()
        known = before.join(touched, keys, "left_semi")
        untouched = before.join(touched, keys, "left_anti")
        merged = stitch(known.unionByName(pieces), keys, gap)
        table.commit_at(untouched.unionByName(merged.select(*SESSION_STATE_SCHEMA.fieldNames())), batch_id, "batch")

    return merge


def start_sessions(
    stream: DataFrame, state_root: str, checkpoint: str, gap: int = THIRTY_MINUTES, available_now: bool = True
) -> StreamingQuery:
    """Sessionize users continuously; a late event may extend or join sessions already stored.

    Only sessions (start, end, count, campaigns) are kept between batches, never events,
    and the per-batch work is the same bucketed sessionization as the batch job, so no
    user's events are gathered in one task.
    """
    events = stream.filter(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "client", "user_id", "event_time", "campaign_id"
    )
    writer = events.writeStream.foreachBatch(_session_merger(state_root, gap))
    return _start(writer, checkpoint, available_now).start()


def read_sessions(spark: SparkSession, state_root: str) -> DataFrame:
    """The current sessions kept by ``start_sessions``."""
    table = VersionedTable(spark, state_root, SESSION_STATE_SCHEMA)
    return table.current().select(
        "client",
        "user_id",
        F.col("start").alias("session_start"),
        F.col("end").alias("session_end"),
        F.col("rows").alias("impressions"),
        F.size("items").cast("long").alias("campaigns"),
    )


# Reference SQL (DuckDB dialect, one view per feed table): what the streaming results
# equal once every delivery has been processed.
WINDOW_COUNTS_SQL = """
SELECT client, campaign_id, event_time - (((event_time % 300000000) + 300000000) % 300000000) AS window_start,
       count(*) AS impressions
FROM impression WHERE event_time IS NOT NULL GROUP BY ALL
"""

SPEND_TOTALS_SQL = """
SELECT client, campaign_id, count(*) AS impressions,
       CAST(sum(coalesce(dbm_billable_cost_usd, 0)) AS BIGINT) AS billable_cost_usd
FROM impression GROUP BY ALL
"""
