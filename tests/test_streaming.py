"""Streams over deliveries that the test lands one by one (all values made up)."""

from pyspark.sql import functions as F

from adstar import schemas
from adstar.config import state_session
from adstar.plans.enrichment import read_enriched
from adstar.streaming import jobs
from adstar.streaming.sinks import latest_rows, read_update_log


def _frame(spark, table, rows, columns):
    given = spark.createDataFrame(rows, columns)
    fields = schemas.schema(table, with_delivery=True).fields
    return given.select(
        *[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    )


def test_running_enrichment_sees_snapshots_that_arrive_later(spark, workdir):
    feed, landing = f"{workdir}/feed", f"{workdir}/landing"
    for t in schemas.LOOKUP_TABLES:
        spark.createDataFrame([], schemas.schema(t, with_delivery=True)).write.parquet(f"{feed}/{t}.parquet")

    def deliver(day, label):
        lookup = _frame(spark, "cities", [(1, label, "c", day)], "city_id long, city string, client string, file_date string")
        lookup.write.mode("append").parquet(f"{feed}/cities.parquet")
        rows = _frame(spark, "impression", [(1, "c", day), (2, "c", day)], "city_id long, client string, file_date string")
        rows.coalesce(1).write.mode("append").parquet(landing)

    deliver("2026-03-02", "Old Town")
    writer = jobs.impression_stream(spark, landing).writeStream.option("checkpointLocation", f"{workdir}/ckpt")
    query = writer.foreachBatch(jobs.enrichment_writer(feed, f"{workdir}/out")).start()
    try:
        query.processAllAvailable()
        deliver("2026-03-03", "New Town")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {(r["file_date"], r["city_id"], r["city"]) for r in read_enriched(spark, f"{workdir}/out").collect()}
    assert got == {
        ("2026-03-02", 1, "Old Town"), ("2026-03-02", 2, None), ("2026-03-03", 1, "New Town"), ("2026-03-03", 2, None)
    }


def test_an_event_from_the_future_drops_no_other_row(spark, workdir):
    day = 20_514 * 86_400_000_000  # 2026-03-02
    hour = 3_600_000_000
    landing = f"{workdir}/landing"
    columns = "event_time long, campaign_id long, client string, file_date string"
    for rows in (
        [(day + hour, 1, "c", "2026-03-02"), (day + 90 * hour, 1, "c", "2026-03-02")],
        [(day + 2 * hour, 2, "d", "2026-03-02"), (day - 48 * hour, 2, "d", "2026-03-02"), (None, 2, "d", "2026-03-02")],
        [(day + 23 * hour, 3, "c", "2026-03-03")],
    ):
        _frame(spark, "impression", rows, columns).coalesce(1).write.mode("append").parquet(landing)
    stream = jobs.impression_stream(spark, landing, files_per_trigger=1)
    jobs.start_late_drop_counts(stream, f"{workdir}/log", f"{workdir}/ckpt").awaitTermination()
    log = read_update_log(spark, f"{workdir}/log", jobs.late_drop_window_counts(stream).schema)
    got = {tuple(r)[1:] for r in latest_rows(log, ["client", "campaign_id", "window_start"]).collect()}
    assert got == {
        (1, day + hour, 1, 0, 0), (1, day, 0, 0, 1), (2, day + 2 * hour, 1, 0, 0), (2, day, 0, 1, 0), (3, day + 23 * hour, 1, 0, 0)
    }


def test_state_has_a_part_for_each_core_however_many_shuffle_partitions_are_set(spark, workdir):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "31")
    try:
        session = state_session(spark)
        assert spark.conf.get("spark.sql.shuffle.partitions") == "31"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert session.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
    columns = "event_time long, campaign_id long, client string, file_date string"
    for day in ("2026-03-02", "2026-03-03"):
        rows = _frame(spark, "impression", [(1, 1, "c", day), (2, 1, "c", day)], columns)
        rows.coalesce(1).write.mode("append").parquet(f"{workdir}/landing")
        query = jobs.start_dedup(jobs.impression_stream(session, f"{workdir}/landing"), f"{workdir}/out", f"{workdir}/ckpt")
        query.awaitTermination()
        (state,) = query.lastProgress["stateOperators"]
        assert state["numShufflePartitions"] == spark.sparkContext.defaultParallelism
    out = spark.read.parquet(f"{workdir}/out")
    assert sorted((r["event_time"], str(r["file_date"])) for r in out.collect()) == [(1, "2026-03-02"), (2, "2026-03-02")]
