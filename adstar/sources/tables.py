"""Access to the feed's twelve tables under their declared schemas.

Two physical layouts are supported and give identical DataFrames (declared columns
followed by ``client`` and ``file_date``):

* a stacked dataset per table, ``<root>/<table>.parquet``, whose rows carry their
  delivery in the two trailing columns; filters on them reach the Parquet reader;
* a Hive-style folder per table, ``<root>/<table>/client=<c>/file_date=<d>/``, where
  the delivery is the directory and a filter on it prunes whole partitions; with
  ``fmt="csv"`` the folders hold the feed's headed CSV files, read under the declared
  schema.

``Tables`` can also wrap DataFrames built in memory, which is how the jobs are tested.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from adstar import schemas
from adstar.sources.escapes import restore_text


class Tables:
    """A catalog of the feed tables of one root folder (or of given DataFrames)."""

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
        fmt: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._frames = dict(frames or {})
        self.fmt = fmt
        self.options = dict(options or {})

    def table(self, name: str) -> DataFrame:
        """The whole stacked table ``name``: declared columns, then client and file_date."""
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]

    def _read(self, name: str) -> DataFrame:
        if self.root is None:
            raise KeyError(f"table {name} was not given")
        if name in schemas.ALL_TABLES:
            reader = self.spark.read.schema(schemas.schema(name, with_delivery=True))
        else:
            reader = self.spark.read
        if self.fmt == "csv":
            # Headed CSV delivery folders: <root>/<table>/client=<c>/file_date=<d>/.
            df = reader.option("header", "true").options(**self.options).csv(f"{self.root}/{name}")
            return restore_text(df, self.options)
        try:
            return reader.parquet(f"{self.root}/{name}.parquet")
        except AnalysisException:
            return reader.parquet(f"{self.root}/{name}")

    @property
    def impression(self) -> DataFrame:
        return self.table(schemas.FACT_TABLE)

    def lookup(self, name: str) -> DataFrame:
        return self.table(name)

    def delivery(self, name: str, client: str, file_date: str) -> DataFrame:
        """One client-day of a table; the predicate reaches the scan."""
        return self.table(name).filter(is_delivery(client, file_date))


def is_delivery(client: str, file_date: str) -> Column:
    return (F.col("client") == F.lit(client)) & (F.col("file_date") == F.lit(file_date))


def catalog(spark: SparkSession, source: str | Tables) -> Tables:
    """Accept either a root folder or an existing catalog."""
    return source if isinstance(source, Tables) else Tables(spark, source)
