"""Reading corpus tables, keeping intermediate results, and joins that check sizes before broadcasting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType

from adstar.config import run_folder

BROADCAST_ROWS = 1_000_000
"""Most rows of a narrow table that a join sends whole to every executor."""
BROADCAST_BYTES = 64 << 20
"""Most bytes in the texts and lists of such a table."""


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor repeats only its own tasks.
    """
    spark = df.sparkSession
    path = f"{run_folder(spark, 'llm')}/{name}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with every column but ``text`` renamed by its place, so that new columns clash with none."""
    return docs.toDF(*(c if c == "text" else f"_column_{k}" for k, c in enumerate(docs.columns)))


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new ``text``; where there is a column ``n_chars``, it follows."""
    docs = docs.withColumn("text", text)
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def varying_bytes(df: DataFrame) -> int:
    """Bytes in the texts and lists of numbers of ``df``; no job runs if it has none."""
    sizes = [
        F.octet_length(f"`{f.name}`") if isinstance(f.dataType, (StringType, BinaryType)) else 8 * F.size(f"`{f.name}`")
        for f in df.schema
        if isinstance(f.dataType, (StringType, BinaryType, ArrayType))
    ]
    if not sizes:
        return 0
    return df.agg(F.sum(sum((F.coalesce(s, F.lit(0)).cast("long") for s in sizes), F.lit(0)))).first()[0] or 0


def join_sized(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left", most: int = BROADCAST_ROWS
) -> DataFrame:
    """Join ``right``: broadcast if it has at most ``most`` rows and ``BROADCAST_BYTES``, else shuffled.

    ``right`` should be narrow and already written, so that measuring it is cheap.
    """
    small = right.limit(most + 1).count() <= most and varying_bytes(right) <= BROADCAST_BYTES
    return left.join(F.broadcast(right) if small else right, on, how)
