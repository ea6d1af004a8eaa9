"""Erasing made-up users from a small store, also after a stop half-way."""

from pyspark.sql import functions as F

from adstar import schemas
from adstar.plans import erasure
from adstar.sources.sinks import overwrite_deliveries, overwrite_delivery


def test_erasure_keeps_other_rows_and_finishes_a_stopped_run(spark, workdir, monkeypatch):
    rows = [("u", 1, "2026-03-02"), ("v", 2, "2026-03-02"), (None, 3, "2026-03-02"), ("u", 4, "2026-03-03"), ("v", 5, "2026-03-04")]
    given = spark.createDataFrame(rows, "user_id string, event_time long, file_date string").withColumn("client", F.lit("c"))
    fields = schemas.schema("impression", with_delivery=True).fields
    table = given.select(*[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields])
    overwrite_deliveries(table, workdir)
    asked = spark.createDataFrame([("u",), (None,), ("nobody",)], "user_id string")

    def stop(*_):
        overwrite_delivery(table.drop("client", "file_date").limit(0), workdir, "c", "2026-03-02")
        raise RuntimeError("stopped while replacing partitions")

    with monkeypatch.context() as m:
        m.setattr(erasure, "overwrite_deliveries", stop)
        try:
            erasure.erase_users(spark, workdir, asked)
        except RuntimeError:
            pass
    report = {tuple(r)[1:] for r in erasure.erase_users(spark, workdir, asked).collect()}
    assert report == {("2026-03-02", 2, 0, 2, 0), ("2026-03-04", 1, 0, 1, 0)}
    left = spark.read.schema(table.schema).parquet(workdir)
    assert left.exceptAll(table).count() == 0 and {r["event_time"] for r in left.collect()} == {2, 3, 5}
    assert spark.read.schema(table.schema).parquet(f"{workdir}/{erasure.PENDING_ROWS}").count() == 0
