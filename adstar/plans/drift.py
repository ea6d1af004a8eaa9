"""Profiles of every column of each impression delivery, compared with the delivery before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from adstar import schemas
from adstar.sources.tables import Tables, catalog

SKETCH_SIZE = 12
"""Log2 of a sketch's registers: estimates stray by about 1.3 %, with 4 kB for each column and delivery."""


def sketched(name: str, kind: DataType) -> Column:
    """The values of a column as a distinct-count sketch takes them; it would skip empty text."""
    if isinstance(kind, (IntegerType, LongType)):
        return F.col(name)
    text = F.col(name) if isinstance(kind, StringType) else F.col(name).cast("string")
    return F.concat(F.lit("."), text)


def delivery_column_drift(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Share of nulls and estimated distinct values of each column in each delivery.

    ``null_share_change`` compares with the same client's delivery before, and is null for its
    first. ``emptied`` marks a column that has only nulls now and had a value then. All columns
    are profiled in one pass; what is shuffled is one small summary per task and delivery.
    """
    impression = catalog(spark, source).impression
    names = schemas.columns("impression")
    filled = [F.count(c).alias(f"filled_{c}") for c in names]
    values = [
        F.hll_sketch_estimate(F.hll_sketch_agg(sketched(c, impression.schema[c].dataType), SKETCH_SIZE)).alias(f"values_{c}")
        for c in names
    ]
    profiles = impression.groupBy("client", "file_date").agg(F.count(F.lit(1)).alias("rows"), *filled, *values)
    by_column = F.array(
        *(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col("rows") - F.col(f"filled_{c}")).alias("null_rows"),
                F.coalesce(F.col(f"values_{c}"), F.lit(0)).cast("double").alias("approx_values"),
            )
            for c in names
        )
    )
    before = Window.partitionBy("client", "column_name").orderBy("file_date")
    share = F.col("null_rows") / F.col("rows")
    return (
        profiles.select("client", "file_date", "rows", F.inline(by_column))
        .withColumn("null_share", share)
        .withColumn("_before", F.lag("null_share").over(before))
        .select(
            "client",
            "file_date",
            "column_name",
            "rows",
            "null_rows",
            "null_share",
            "approx_values",
            (F.col("null_share") - F.col("_before")).alias("null_share_change"),
            F.coalesce((F.col("null_share") == 1) & (F.col("_before") < 1), F.lit(False)).alias("emptied"),
        )
    )
