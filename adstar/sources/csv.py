"""Typed CSV deliveries in the feed's own layout.

A delivery is a folder of headed CSV files under
``<root>/<table>/client=<client>/file_date=<date>/``. Fields bind to the declared
schema by position; the header line is skipped, never used for names or types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from adstar import schemas
from adstar.sources.escapes import escape_text, restore_text
from adstar.sources.paths import delivery_path
from adstar.sources.tables import Tables

# Options under which the feed's CSV writer and reader agree on every value:
# white space is kept as data, and null is written as a marker that cannot be
# confused with an empty string. ``escapedText`` is no option of Spark's: text is written
# without line breaks or the null marker and restored when it is read.
ROUND_TRIP_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "escape": '"',
    "escapedText": "true",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV folder under a declared schema, skipping each file's header line."""
    reader = spark.read.schema(schema).option("header", "true")
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    return restore_text(df, options)


def read_csv_delivery(
    spark: SparkSession,
    root: str,
    table: str,
    client: str,
    file_date: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """One client-day of ``table`` from its delivery folder. A missing folder fails."""
    return read_csv(spark, delivery_path(root, table, client, file_date), schemas.schema(table), options)


def write_csv_deliveries(
    df: DataFrame,
    root: str,
    table: str,
    options: Mapping[str, str] | None = None,
) -> str:
    """Write a stacked table as one headed CSV folder per client and file_date.

    The two delivery columns become the folder names and leave the files, so each
    file holds exactly the declared columns in their declared order.
    """
    target = f"{root.rstrip('/')}/{table}"
    options = {**ROUND_TRIP_OPTIONS, **(options or {})}
    ordered = df.select(*schemas.columns(table), *schemas.DELIVERY_COLUMNS)
    if options["escapedText"] == "true":
        ordered = escape_text(ordered)
    writer = ordered.write.mode("overwrite").partitionBy(*schemas.DELIVERY_COLUMNS)
    for key, value in options.items():
        writer = writer.option(key, value)
    writer.csv(target)
    return target


def csv_delivery_tables(
    spark: SparkSession,
    root: str,
    client: str,
    file_date: str,
    options: Mapping[str, str] | None = None,
) -> Tables:
    """The twelve tables of one client-day from their CSV delivery folders, as a ``Tables`` catalog.

    Each table gets its delivery as literal client and file_date columns, so the jobs
    written for stacked tables run on it unchanged. A missing folder fails here, before
    any job writes output.
    """
    frames = {
        table: read_csv_delivery(spark, root, table, client, file_date, options).withColumns(
            {"client": F.lit(client), "file_date": F.lit(file_date)}
        )
        for table in schemas.ALL_TABLES
    }
    return Tables(spark, frames=frames)
