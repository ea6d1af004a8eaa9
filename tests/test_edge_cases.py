"""Jobs on small rows made up for these tests, with results written by hand."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from adstar import schemas
from adstar.__main__ import main
from adstar.operators.components import connected_components
from adstar.operators.lines import line_hash
from adstar.plans import audience, delivery, dimensions, quality
from adstar.sources.tables import Tables


def _tables(spark, folder, **columns):
    """One impression of the feed with other values, as the whole table."""
    imp = Tables(spark, folder).impression.limit(1).drop(*columns)
    values = spark.createDataFrame(list(zip(*columns.values(), strict=True)), ", ".join(f"{c} string" for c in columns))
    full = Tables(spark, folder).impression
    imp = imp.crossJoin(values).select(*(F.col(c).cast(full.schema[c].dataType) for c in full.columns))
    return Tables(spark, frames={"impression": imp})


def test_a_value_in_another_column_is_another_line(spark, sf0001):
    imp = _tables(spark, sf0001, partner1_id=["x", None, "x"], partner2_id=[None, "x", None]).impression
    assert imp.select(*line_hash()).distinct().count() == 2


def test_urls_without_host_are_counted(spark, sf0001):
    out = delivery.url_domain_delivery(spark, _tables(spark, sf0001, dbm_url=["http://www.A.com/x", "https://a.com?b", None, "a.com", "://"]))
    assert {r.host: r.impressions for r in out.collect()} == {"a.com": 2, None: 3}


def test_an_empty_user_id_is_a_user(spark, sf0001):
    out = audience.campaign_reach_approx(spark, _tables(spark, sf0001, user_id=["", "a", "a", None]))
    assert [round(r.approx_users) for r in out.collect()] == [2]


def test_long_chains_are_one_component(spark):
    chain = [(k, k + 1) for k in range(700)] + [(2_000, 2_001), (2_001, 2_000), (5, 5), (None, 3)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).toPandas()
    assert dict(found.groupby("component").size()) == {0: 701, 2_000: 2}


def test_a_late_client_is_merged_and_nothing_twice(spark, sf0001, workdir):
    tables = Tables(spark, sf0001)
    days = dimensions.delivery_dates(tables.impression)[:2]
    jobs = {
        "campaigns": dimensions.campaign_history_scd2,
        "placements": dimensions.placement_dimension_upsert,
        "impression": dimensions.event_date_restatement,
        "users": dimensions.user_activity_upsert,
    }
    for name, job in jobs.items():
        table = "impression" if name == "users" else name
        rows = (tables.impression if table == "impression" else tables.lookup(table)).filter(F.col("file_date").isin(days))
        first = rows.filter((F.col("client") == "orchard_mills") | (F.col("file_date") == days[0]))
        root = f"{workdir}/{name}"
        job(spark, Tables(spark, frames={table: first}), output_root=root)
        late = job(spark, Tables(spark, frames={table: rows}), output_root=root)
        whole = job(spark, Tables(spark, frames={table: rows}), output_root=f"{root}-whole")
        again = job(spark, Tables(spark, frames={table: rows}), output_root=root)
        same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
        assert same(late, whole) and same(again, whole)


def test_the_daily_command_stops_before_an_incomplete_delivery(spark, sf0001, workdir):
    run = ["daily", "--source", sf0001, "--output", f"{workdir}/out", "--client", "orchard_mills", "--date"]
    with pytest.raises(quality.IncompleteDeliveryError):
        main([*run, "2001-01-01"])
    assert not os.path.exists(f"{workdir}/out")
    main([*run, "2026-03-10"])
    assert os.listdir(f"{workdir}/out") == ["client=orchard_mills"]


def test_csv_text_with_line_breaks_and_null_markers_reads_back(spark, workdir):
    from adstar.sources.csv import ROUND_TRIP_OPTIONS, read_csv_delivery, write_csv_deliveries
    from adstar.sources.tables import Tables

    texts = ["two\nlines", "cr\r\nlf", "\\N", "\\n", "\\b\\", "", " x ", 'a "b", c', None]
    df = spark.createDataFrame([(i, t, "c", "2026-03-02") for i, t in enumerate(texts)], "city_id long, city string, client string, file_date string")
    write_csv_deliveries(df, workdir, "cities")
    one = read_csv_delivery(spark, workdir, "cities", "c", "2026-03-02", ROUND_TRIP_OPTIONS)
    stacked = Tables(spark, workdir, fmt="csv", options=ROUND_TRIP_OPTIONS).lookup("cities")
    for got in (one, stacked):
        assert [r["city"] for r in got.orderBy("city_id").collect()] == texts


def test_validation_rerun_replaces_both_tables(spark, workdir):
    """Made-up delivery whose only broken row is mended in the second run."""
    from adstar.plans.quality import clean_impressions, quarantined_impressions, run_validation
    from adstar.sources.tables import Tables

    def delivery(times):
        rows = spark.createDataFrame([(t, "c", "2026-03-02") for t in times], "event_time long, client string, file_date string")
        fields = schemas.schema("impression", with_delivery=True).fields
        ids = {k: F.lit(1) for k in ("advertiser_id", "campaign_id", "placement_id")}
        rows = rows.withColumns(ids)
        return Tables(spark, frames={"impression": rows.select(
            *[(F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
        )})

    for times, clean, bad in (([5, None], 1, 1), ([5, 6], 2, 0), ([None], 0, 1)):
        run_validation(spark, delivery(times), workdir)
        assert clean_impressions(spark, workdir).count() == clean
        assert quarantined_impressions(spark, workdir).count() == bad
