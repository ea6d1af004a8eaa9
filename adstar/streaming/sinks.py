"""Replay-safe sinks for streaming queries whose results are updated, not only appended."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType


def update_log_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's updated rows to its own folder.

    The folder is named by batch id and written in overwrite mode, so a batch replayed
    after a failure replaces its own earlier attempt instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id:010d}")

    return write


def read_update_log(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("batch_id", IntegerType())])
    return spark.read.schema(full).parquet(root)


def latest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each key, the rows of the newest batch that updated it."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return log.withColumn("__newest", newest).filter(F.col("batch_id") == F.col("__newest")).drop("__newest", "batch_id")
