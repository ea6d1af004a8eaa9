"""Day-partitioned Parquet outputs and the commit log that makes multi-day runs restartable."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adstar.sources.paths import delivery_path

COMMIT_LOG = "_committed"


def overwrite_delivery(df: DataFrame, root: str, client: str, file_date: str) -> str:
    """Replace exactly one ``client=<c>/file_date=<d>`` partition with ``df``.

    Writing the leaf folder in overwrite mode leaves every other day and client alone,
    and an empty ``df`` still replaces the day, so a rerun always yields the same partition.
    """
    leaf = delivery_path(root, None, client, file_date)
    df.write.mode("overwrite").parquet(leaf)
    return leaf


def overwrite_deliveries(df: DataFrame, root: str, files_per_delivery: int | None = None) -> None:
    """Replace every client-day present in ``df`` and leave the others untouched.

    Uses dynamic partition overwrite: a partition is swapped in whole at job commit.
    By default each writing task writes one file per client-day it holds, which is one
    file per input split when the input is itself laid out by delivery. With
    ``files_per_delivery`` the rows are first hash-partitioned by delivery and a salt,
    so each client-day gets at most that many files and a heavy day is spread over
    that many tasks, at the price of one shuffle.
    """
    if files_per_delivery:
        salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_delivery))
        df = df.repartition(F.col("client"), F.col("file_date"), salt)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("client", "file_date")
        .parquet(root)
    )


def committed_deliveries(spark: SparkSession, root: str) -> DataFrame | None:
    """The client-days whose output a previous run fully wrote, or None before the first commit."""
    try:
        return spark.read.parquet(f"{root.rstrip('/')}/{COMMIT_LOG}").select("client", "file_date").distinct()
    except AnalysisException:
        return None


def record_commits(days: DataFrame, root: str) -> None:
    """Append client-days to the commit log, after their data has been committed."""
    (
        days.select("client", "file_date")
        .withColumn("committed_at", F.current_timestamp())
        .coalesce(1)
        .write.mode("append")
        .parquet(f"{root.rstrip('/')}/{COMMIT_LOG}")
    )
