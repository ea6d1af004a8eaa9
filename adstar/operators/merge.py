"""Tables maintained by merging one delivery at a time, without a transactional table format.

A ``VersionedTable`` keeps every state as a numbered Parquet folder
(``<root>/version=000001``) and a commit log (``<root>/_log``) listing the committed
versions. A merge reads the current version, computes the next one with ordinary
DataFrame operations, writes it to a new folder and only then appends it to the log, so
a stopped merge leaves the previous version current. Writing each state also cuts the
lineage, so the plan of the hundredth merge is as small as the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._latest: int | None = None
        self._loaded = False

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/_log")
        except AnalysisException:
            return None

    def latest_version(self) -> int | None:
        if not self._loaded:
            log = self._log()
            row = log.agg(F.max("version").alias("v")).first() if log is not None else None
            self._latest = row["v"] if row is not None else None
            self._loaded = True
        return self._latest

    def applied(self) -> set[str]:
        """Notes of every committed merge (which deliveries are already in the table)."""
        log = self._log()
        return set() if log is None else {r["note"] for r in log.select("note").distinct().collect()}

    def latest_before(self, limit: int) -> int | None:
        """The newest committed version numbered below ``limit``."""
        log = self._log()
        if log is None:
            return None
        return log.filter(F.col("version") < limit).agg(F.max("version").alias("v")).first()["v"]

    def read(self, version: int | None) -> DataFrame:
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={version:06d}")

    def commit_at(self, state: DataFrame, version: int, note: str) -> None:
        """Write ``state`` as the given version, replacing an earlier attempt at it."""
        state.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/version={version:06d}")
        self._append_log([(version, note)])
        self._latest = max(version, self._latest or 0)
        self._loaded = True

    def _append_log(self, rows: list[tuple[int, str]]) -> None:
        (
            self.spark.createDataFrame(rows, "version int, note string")
            .withColumn("committed_at", F.current_timestamp())
            .coalesce(1)
            .write.mode("append")
            .parquet(f"{self.root}/_log")
        )

    def current(self) -> DataFrame:
        """The current state; an empty table before the first commit."""
        v = self.latest_version()
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/version={v:06d}")

    def commit(self, state: DataFrame, note: str | list[str]) -> int:
        """Write ``state`` as the next version, then log it with one note per applied item."""
        notes = [note] if isinstance(note, str) else list(note)
        v = (self.latest_version() or 0) + 1
        state.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(f"{self.root}/version={v:06d}")
        self._append_log([(v, n) for n in notes])
        self._latest = v
        self._loaded = True
        return v
