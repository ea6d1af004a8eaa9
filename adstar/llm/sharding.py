"""Shuffle a corpus that no machine can hold, and deal it into shards.

First pass: every record goes to a random one of many buckets that each fit in memory.
Second pass: each bucket is shuffled by itself (Fisher-Yates) and written. The buckets in a
row are then a uniform random order of the corpus, dealt out to the shards in turn. All of
it is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar.llm.tables import read, written

BUCKET_BYTES = 16 << 20
"""Text in one bucket, which one task holds in memory."""


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 7, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the shard.

    Shards differ by one record at most and slots have no gaps. Every row is dealt, whatever
    it holds: nulls, empty texts and repeated rows included. Columns of ``docs`` named
    ``shard`` or ``slot`` are replaced. Buckets are drawn for each record, not for its
    contents, so copies of one text spread like other records. One seed gives one order for
    files read with the same splits.
    """
    docs = docs.drop("shard", "slot")
    sizes = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 64)).first()[0] or 0
    buckets = int(sizes // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(seed)), F.lit(buckets))
    shuffled = written(
        docs.select(bucket.alias("bucket"), F.struct(*docs.columns).alias("record"))
        .groupBy("bucket")
        .agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
        .select("bucket", F.posexplode("records").alias("place", "record")),
        "shuffled",
    )
    counts = shuffled.groupBy("bucket").count()
    before = F.sum("count").over(Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1))
    # One row per bucket: megabytes for a corpus of petabytes.
    offsets = counts.select("bucket", F.coalesce(before, F.lit(0)).alias("offset"))
    position = F.col("offset") + F.col("place")
    return shuffled.join(F.broadcast(offsets), "bucket").select(
        "record.*", F.pmod(position, F.lit(shards)).cast("int").alias("shard"), F.floor(position / shards).alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of files sorted by slot."""
    sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards whose counts differ by one at most, with sizes and checksums."""
    sharded = shuffle_into_shards(read(spark, folder, "documents"))
    text = F.coalesce(F.col("text"), F.lit(""))
    return sharded.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
