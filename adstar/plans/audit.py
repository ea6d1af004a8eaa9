"""Compare the stored enrichment with the deliveries it was made from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstar.operators.lines import line_hash
from adstar.plans.enrichment import read_enriched
from adstar.plans.quality import enrichment_fanout
from adstar.sources.tables import Tables, catalog

DELIVERY = ["client", "file_date"]


def stored_files(spark: SparkSession, root: str) -> DataFrame:
    """Files and bytes of every partition, from the folder listing; no file is opened."""
    listing = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(root)
    return listing.groupBy(*(F.col(c).cast("string").alias(c) for c in DELIVERY)).agg(
        F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes")
    )


def enriched_partition_audit(spark: SparkSession, source: str | Tables, enriched_root: str) -> DataFrame:
    """Per delivery: whether its enriched partition is missing, complete or faulty.

    Row counts are compared with what the lookups yield, and the distinct impression lines
    on both sides by a 128-bit hash: lines the partition lacks, and lines only it has.
    Both sides are folded and grouped together, so nothing is joined row by row.
    """
    tables = catalog(spark, source)
    enriched = read_enriched(spark, enriched_root)
    h1, h2 = line_hash()

    def lines(df: DataFrame, delivered: bool) -> DataFrame:
        flags = F.lit(int(delivered)).alias("delivered"), F.lit(int(not delivered)).alias("stored")
        return df.select(*DELIVERY, h1.alias("h1"), h2.alias("h2"), *flags)

    both = (
        lines(tables.impression, True).unionByName(lines(enriched, False))
        .groupBy(*DELIVERY, "h1", "h2")
        .agg(F.max("delivered").alias("delivered"), F.sum("stored").alias("stored"))
    )
    compared = both.groupBy(*DELIVERY).agg(
        F.sum("stored").alias("written_rows"),
        F.count(F.when(F.col("stored") == 0, 1)).alias("missing_lines"),
        F.count(F.when(F.col("delivered") == 0, 1)).alias("stale_lines"),
    )
    expected = enrichment_fanout(spark, tables).select(
        *DELIVERY, F.col("input_rows").alias("impression_rows"), F.col("output_rows").alias("expected_rows")
    )
    same = (F.col("written_rows") == F.col("expected_rows")) & (F.col("missing_lines") + F.col("stale_lines") == 0)
    status = F.when(F.col("files") == 0, "missing").when(same, "complete").otherwise("faulty")
    out = expected.join(compared, DELIVERY, "left").join(stored_files(spark, enriched_root), DELIVERY, "left")
    return out.fillna(0, ["files", "bytes"]).select(
        *DELIVERY, "impression_rows", "expected_rows", "written_rows", "files", "bytes", "missing_lines", "stale_lines",
        status.alias("status"),
    )
