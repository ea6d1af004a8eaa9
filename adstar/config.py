"""Session-level helpers: where shared working data lives and which settings the jobs expect."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings the jobs are tuned for. They are applied by whoever builds the session
# (tests, launchers); the library itself never changes a running session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The enriched row has 119 columns; whole-stage codegen stops at 100 by default.
    "spark.sql.codegen.maxFields": "200",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Inferring constraints over 100+ columns and a dozen joins costs seconds of planning
    # per query and adds nothing here: lookups drop null keys explicitly.
    "spark.sql.constraintPropagation.enabled": "false",
    # When the feed is read from client=/file_date= folders, every lookup joins the
    # fact on partition columns; dynamic partition pruning then nests each side's plan
    # in the other's filters, which grows exponentially over eleven joins. The delivery
    # filters are static and already prune partitions, so the rule gains nothing here.
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
    # The fused code of the enrichment (eleven joins over 119 columns) is larger than
    # the JVM's default limit for just-in-time compilation; let it be compiled.
    "spark.driver.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.executor.extraJavaOptions": "-XX:-DontCompileHugeMethods",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE,
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep state write below it, never to a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running this job"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/adstar/{job}/{uuid.uuid4().hex}"


def state_session(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session beside ``spark``, with its settings, for streams that keep state between micro-batches.

    Every micro-batch opens, commits and stores each partition of the state, however little it
    holds, and the number of ``spark.sql.shuffle.partitions`` stays as it was at the first start.
    So the state has ``partitions`` parts, by default one for each core of the cluster. It is kept
    in RocksDB, outside the heap, and no micro-batch runs without new data.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.shuffle.partitions", str(partitions or spark.sparkContext.defaultParallelism))
    session.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    session.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    return session
