"""Exact semantics of the daily enrichment on small inputs built here (all values made up)."""

import os

import pytest
from pyspark.sql import functions as F

from adstar import schemas
from adstar.functions.keys import os_match_key
from adstar.functions.time import event_date_part, event_time_part, millisecond_part
from adstar.operators.lookup import DAILY_LOOKUPS, SINGLE_SNAPSHOT, star_join
from adstar.plans import enrichment as E
from adstar.sources.csv import read_csv, read_csv_delivery, write_csv_deliveries
from adstar.sources.paths import delivery_path
from adstar.sources.tables import Tables


@pytest.mark.parametrize(
    "micros,date,time_,ms",
    [
        (1500000000000000, "2017-07-14", "02:40:00", 0.0),
        (1500000000123499, "2017-07-14", "02:40:00", 123.0),
        (1500000000122500, "2017-07-14", "02:40:00", 123.0),
        (1500000000999499, "2017-07-14", "02:40:00", 999.0),
        (1500000000999500, "2017-07-14", "02:40:00", 1000.0),
        (1500076799999999, "2017-07-14", "23:59:59", 1000.0),
        (0, "1970-01-01", "00:00:00", 0.0),
        (-500, "1970-01-01", "00:00:00", -1.0),
        (-1500000, "1969-12-31", "23:59:59", -500.0),
        (None, None, None, None),
    ],
)
def test_time_parts(spark, micros, date, time_, ms):
    df = spark.createDataFrame([(micros,)], "event_time long")
    row = df.select(
        event_date_part("event_time").alias("d"), event_time_part("event_time").alias("t"), millisecond_part("event_time").alias("m")
    ).first()
    assert (row["d"], row["t"], row["m"]) == (date, time_, ms)


def test_time_parts_ignore_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
        df = spark.createDataFrame([(1500000000000000,)], "event_time long")
        row = df.select(event_date_part("event_time").alias("d"), event_time_part("event_time").alias("t")).first()
        assert (row["d"], row["t"]) == ("2017-07-14", "02:40:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize(
    "os_id,key", [(0, 1), (5, 32), (22, 4194304), (23, 23), (32, 32), (-1, None), (-64, None), (None, None)]
)
def test_operating_system_key(spark, os_id, key):
    assert spark.createDataFrame([(os_id,)], "i long").select(os_match_key("i")).first()[0] == key


def _fact(spark, rows, cols="country_code string, state_region string"):
    """Impression rows with the given columns set and every other column null."""
    given = spark.createDataFrame(rows, cols)
    out = [
        (F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schemas.schema("impression").fields
    ]
    return given.select(*out)


def _lookup(spark, table, rows, cols):
    given = spark.createDataFrame(rows, cols)
    out = [
        (F.col(f.name) if f.name in given.columns else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schemas.schema(table).fields
    ]
    return given.select(*out)


def _empty_lookups(spark):
    return {t: spark.createDataFrame([], schemas.schema(t)) for t in schemas.LOOKUP_TABLES}


def test_state_join_ignores_country_and_cuts_the_code(spark):
    states = _lookup(
        spark,
        "states",
        [("US-WA", "Washington"), ("AU-WA", "Western Australia"), ("US-CA", "California"), ("CA-NS", "Nova Scotia"),
         ("AU-NSW", "New South Wales"), ("CA-ON", "Ontario")],
        "state_region string, state_region_full_name string",
    )
    fact = _fact(
        spark,
        [("US", "CA"), (None, "CA"), ("CA", "ON"), ("US", "WA"), ("CA", "NS"), ("AU", "NSW"), ("US", "ZZ"), ("US", None)],
    )
    lookups = {**_empty_lookups(spark), "states": states}
    out = star_join(fact, lookups, DAILY_LOOKUPS, scope=SINGLE_SNAPSHOT)
    got = sorted(
        (r["country_code"] or "", r["state_region"] or "", r["region"] or "", r["state_region_full_name"] or "")
        for r in out.collect()
    )
    assert got == sorted(
        [
            ("US", "CA", "US", "California"),
            ("", "CA", "US", "California"),
            ("CA", "ON", "CA", "Ontario"),
            ("US", "WA", "US", "Washington"),
            ("US", "WA", "AU", "Western Australia"),
            ("CA", "NS", "CA", "Nova Scotia"),
            ("CA", "NS", "AU", "New South Wales"),
            ("AU", "NSW", "", ""),
            ("US", "ZZ", "", ""),
            ("US", "", "", ""),
        ]
    )


def test_null_keys_never_match_and_duplicates_multiply(spark):
    fact = _fact(spark, [(1, 7, 1), (None, None, 2)], "advertiser_id long, campaign_id long, creative_version int")
    adv = _lookup(spark, "advertisers", [(1, "a1"), (1, "a1 again"), (None, "null key")], "advertiser_id long, advertiser string")
    cmp = _lookup(spark, "campaigns", [(7, "c"), (7, "c2"), (7, "c3")], "campaign_id long, campaign string")
    lookups = {**_empty_lookups(spark), "advertisers": adv, "campaigns": cmp}
    out = star_join(fact, lookups, DAILY_LOOKUPS, scope=SINGLE_SNAPSHOT).collect()
    matched = [r for r in out if r["advertiser_id"] == 1]
    assert len(matched) == 6
    unmatched = [r for r in out if r["advertiser_id"] is None]
    assert len(unmatched) == 1 and unmatched[0]["advertiser"] is None and unmatched[0]["campaign"] is None


def test_fact_creative_version_is_kept(spark):
    fact = _fact(spark, [(5, 1)], "rendering_id long, creative_version int")
    cr = _lookup(spark, "creatives", [(5, 900, "cr", 2)], "rendering_id long, creative_id long, creative string, creative_version int")
    out = E.enrich(fact, {**_empty_lookups(spark), "creatives": cr}, scope=SINGLE_SNAPSHOT).first()
    assert (out["creative_version"], out["creative_id"], out["creative"]) == (1, 900, "cr")
    assert out.__fields__ == schemas.ENRICHED_COLUMNS


def test_enriched_schema_has_119_columns_in_order():
    s = schemas.enriched_schema()
    assert len(s.fields) == 119
    assert s.fieldNames()[:4] == ["event_time", "event_time_part", "millisecond_part", "event_date_part"]
    assert s["millisecond_part"].dataType.simpleString() == "double"
    assert s["dbm_cpm_fee1_usd"].dataType.simpleString() == "int"


def test_csv_binds_by_position_and_parses_permissively(spark, workdir):
    path = os.path.join(workdir, "t.csv")
    with open(path, "w") as f:
        f.write(
            "x,y,z,b\n1,a,2,true\nbad,b,3,TRUE\n3,c,3000000000,1\n4,d\n5,e,1,false,extra\n6,\"q,r\",,\n7,\"\",1,yes\n"
        )
    rows = read_csv(spark, path, "id long, n string, i int, f boolean").collect()
    assert [tuple(r) for r in rows] == [
        (1, "a", 2, True),
        (None, "b", 3, True),
        (3, "c", None, None),
        (4, "d", None, None),
        (5, "e", 1, False),
        (6, "q,r", None, None),
        (7, None, 1, None),
    ]


@pytest.mark.parametrize("value", ["", "a/b", "*", "2026-03-0?", "x=y", "..", "a b"])
def test_unsafe_delivery_values_are_rejected(value):
    with pytest.raises(ValueError):
        delivery_path("/data", "impression", value, "2026-03-02")


def _stage_feed(spark, sf0001, root):
    tables = Tables(spark, sf0001)
    for t in schemas.ALL_TABLES:
        write_csv_deliveries(tables.table(t), root, t)


def test_daily_job_storage_rules(spark, sf0001, workdir):
    tables = Tables(spark, sf0001)
    out = os.path.join(workdir, "out")
    days = [(r["client"], r["file_date"]) for r in tables.impression.select("client", "file_date").distinct().orderBy("file_date", "client").limit(2).collect()]
    (c1, d1), (c2, d2) = days
    leaf1 = E.run_daily_enrichment(spark, tables, out, c1, d1)
    E.run_daily_enrichment(spark, tables, out, c2, d2)
    first = spark.read.parquet(leaf1).count()
    assert first == E.enrich(*E._delivery_tables(tables, c1, d1), scope=SINGLE_SNAPSHOT).count()
    E.run_daily_enrichment(spark, tables, out, c1, d1)
    assert spark.read.parquet(leaf1).count() == first
    assert spark.read.parquet(delivery_path(out, None, c2, d2)).count() > 0
    with pytest.raises(E.MissingDeliveryError):
        E.run_daily_enrichment(spark, tables, out, c1, "2030-01-01")
    # An empty delivery still replaces the day.
    empty = Tables(spark, frames={t: tables.table(t).limit(0) for t in schemas.ALL_TABLES})
    E.run_daily_enrichment(spark, empty, out, c1, d1, require_delivery=False)
    assert spark.read.parquet(leaf1).count() == 0
    assert spark.read.parquet(delivery_path(out, None, c2, d2)).count() > 0


def test_missing_lookup_folder_fails_before_writing(spark, sf0001, workdir):
    root = os.path.join(workdir, "feed")
    _stage_feed(spark, sf0001, root)
    client, file_date = E.latest_delivery(Tables(spark, sf0001).impression)
    out = os.path.join(workdir, "out")
    with pytest.raises(Exception):
        E.csv_daily_enrichment(spark, root, client, "2030-01-01", out)
    assert not os.path.exists(out)


def test_empty_lookup_keeps_every_fact_row(spark, sf0001):
    tables = Tables(spark, sf0001)
    client, file_date = E.latest_delivery(tables.impression)
    fact, lookups = E._delivery_tables(tables, client, file_date)
    lookups["cities"] = lookups["cities"].limit(0)
    out = E.enrich(fact, lookups, scope=SINGLE_SNAPSHOT)
    assert out.filter(F.col("city").isNotNull()).count() == 0
    assert out.select("event_time").distinct().count() == fact.select("event_time").distinct().count()


def test_csv_delivery_read_of_missing_folder_fails(spark, workdir):
    with pytest.raises(Exception):
        read_csv_delivery(spark, workdir, "impression", "c", "2026-03-02")


def test_backfill_restart_rewrites_only_uncommitted_days(spark, sf0001, workdir):
    tables = Tables(spark, sf0001)
    out = os.path.join(workdir, "out")
    first = E.run_backfill(spark, tables, out, days_per_job=2, max_days=4)
    assert len(first) == 4
    rest = E.run_backfill(spark, tables, out)
    assert set(first).isdisjoint(rest)
    assert E.run_backfill(spark, tables, out) == []
    total = E.read_enriched(spark, out).count()
    expected = E.enrich(tables.impression, {t: tables.lookup(t) for t in schemas.LOOKUP_TABLES}).count()
    assert total == expected


def test_time_parts_in_another_zone(spark):
    df = spark.createDataFrame([(1500000000000000,), (None,)], "event_time long")
    rows = df.select(
        event_date_part("event_time", "America/Chicago").alias("d"), event_time_part("event_time", "America/Chicago").alias("t")
    ).collect()
    assert (rows[0]["d"], rows[0]["t"]) == ("2017-07-13", "21:40:00")
    assert (rows[1]["d"], rows[1]["t"]) == (None, None)


def test_per_lookup_broadcast_switch(spark, sf0001):
    tables = Tables(spark, sf0001)
    client, file_date = E.latest_delivery(tables.impression)
    fact, lookups = E._delivery_tables(tables, client, file_date)
    out = star_join(fact, lookups, DAILY_LOOKUPS, scope=SINGLE_SNAPSHOT, broadcast={"cities": False})
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == 10
    assert plan.count("SortMergeJoin") == 1


def test_backfill_with_bounded_files_per_day(spark, sf0001, workdir):
    import glob

    tables = Tables(spark, sf0001)
    out = os.path.join(workdir, "out")
    E.run_backfill(spark, tables, out, files_per_delivery=2)
    for leaf in glob.glob(os.path.join(out, "client=*", "file_date=*")):
        assert len(glob.glob(os.path.join(leaf, "*.parquet"))) <= 2
    expected = E.enrich(tables.impression, {t: tables.lookup(t) for t in schemas.LOOKUP_TABLES}).count()
    assert E.read_enriched(spark, out).count() == expected


def test_backfill_straight_from_csv_feed_folders(spark, sf0001, workdir):
    from adstar.sources.csv import ROUND_TRIP_OPTIONS
    from tests.oracle import assert_matches_sql

    root = os.path.join(workdir, "feed")
    _stage_feed(spark, sf0001, root)
    csv_tables = Tables(spark, root, fmt="csv", options=ROUND_TRIP_OPTIONS)
    out = os.path.join(workdir, "out")
    E.run_backfill(spark, csv_tables, out)
    view = E.read_enriched(spark, out).select("client", "file_date", *schemas.ENRICHMENT_VIEW_COLUMNS)
    assert_matches_sql(view, E.BACKFILL_ENRICHMENT_SQL, sf0001)
