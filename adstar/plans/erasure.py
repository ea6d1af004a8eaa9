"""Erase users from a table stored as one partition per client and delivery date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adstar import schemas
from adstar.sources.sinks import overwrite_deliveries, overwrite_delivery

# Kept rows of the partitions being rewritten, and the list of those partitions. Spark skips
# folders that begin with an underscore when it reads the table.
PENDING_ROWS = "_erasing/rows"
PENDING_DAYS = "_erasing/deliveries"


def _stored(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.schema(schemas.FACT_TABLE, with_delivery=True)).parquet(path)


def _note_pending(spark: SparkSession, store: str, days: list[tuple[str, str]]) -> None:
    frame = spark.createDataFrame(days, "client string, file_date string").coalesce(1)
    frame.write.mode("overwrite").parquet(f"{store}/{PENDING_DAYS}")


def finish_erasure(spark: SparkSession, store: str) -> None:
    """Put the kept rows in place of their partitions, if an erasure has got that far.

    The copies and the list stay until every partition is replaced, so this step can be
    repeated after a stop at any point.
    """
    try:
        days = {tuple(r) for r in spark.read.parquet(f"{store}/{PENDING_DAYS}").collect()}
    except AnalysisException:  # no erasure has ever reached this step
        return
    if not days:
        return
    kept = _stored(spark, f"{store}/{PENDING_ROWS}")
    overwrite_deliveries(kept, store)
    filled = {tuple(r) for r in kept.select(*schemas.DELIVERY_COLUMNS).distinct().collect()}
    for client, file_date in sorted(days - filled):
        overwrite_delivery(kept.drop(*schemas.DELIVERY_COLUMNS).limit(0), store, client, file_date)
    _note_pending(spark, store, [])
    spark.createDataFrame([], kept.schema).write.mode("overwrite").parquet(f"{store}/{PENDING_ROWS}")


def erase_users(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Erase every impression of the users in ``requests`` (column user_id); returns a report.

    Users are compared exactly, and rows without a user stay. Only partitions that hold a
    requested user are rewritten: their other rows are first copied aside, then take the
    partition's place, so a stopped run loses none and the next run finishes it first. No
    copy ever holds an erased row. The report has one row per delivery stored before:
    rows before, erased and after (counted in the store again), and users erased.
    """
    store = store.rstrip("/")
    finish_erasure(spark, store)
    asked = requests.select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    stored = _stored(spark, store)
    per_user = stored.groupBy("client", "file_date", "user_id").agg(F.count(F.lit(1)).alias("n"))
    found = per_user.join(asked.withColumn("asked", F.lit(True)), "user_id", "left")
    before = (
        found.groupBy("client", "file_date")
        .agg(
            F.sum("n").alias("rows_before"),
            F.sum(F.when(F.col("asked"), F.col("n")).otherwise(0)).alias("rows_erased"),
            F.count("asked").alias("users_erased"),
        )
        .collect()
    )
    days = [(r["client"], r["file_date"]) for r in before if r["rows_erased"]]
    if days:
        touched = spark.createDataFrame(days, "client string, file_date string")
        kept = stored.join(F.broadcast(touched), ["client", "file_date"], "left_semi").join(asked, "user_id", "left_anti")
        overwrite_all = kept.select(*stored.columns).write.mode("overwrite").partitionBy(*schemas.DELIVERY_COLUMNS)
        overwrite_all.parquet(f"{store}/{PENDING_ROWS}")
        _note_pending(spark, store, days)
        finish_erasure(spark, store)
    after = _stored(spark, store).groupBy("client", "file_date").agg(F.count(F.lit(1)).alias("rows_after"))
    report = spark.createDataFrame(
        [tuple(r) for r in before], "client string, file_date string, rows_before long, rows_erased long, users_erased long"
    )
    return report.join(after, ["client", "file_date"], "left").select(
        "client", "file_date", "rows_before", "rows_erased", F.coalesce("rows_after", F.lit(0)).alias("rows_after"), "users_erased"
    )
