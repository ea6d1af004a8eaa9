import pytest
from pyspark.sql import functions as F

from adstar import schemas
from adstar.plans import billing as B
from adstar.sources.tables import Tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize(
    "query,sql",
    [(B.billing_corrections, B.BILLING_CORRECTIONS_SQL), (B.clean_delivery_mart, B.CLEAN_DELIVERY_MART_SQL)],
    ids=["billing_corrections", "clean_delivery_mart"],
)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_billing_query_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def _tables(spark, rows):
    """Impressions made up for the test: (event_time, user_id, file_date, cost), else equal or null."""
    given = spark.createDataFrame(rows, "event_time long, user_id string, file_date string, dbm_billable_cost_usd long")
    given = given.withColumns({"client": F.lit("c"), **{k: F.lit(1) for k in ("advertiser_id", "campaign_id", "placement_id")}})
    fields = schemas.schema("impression", with_delivery=True).fields
    impression = given.select(
        *[(F.col(f.name) if f.name in given.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in fields]
    )
    lookups = {t: spark.createDataFrame([], schemas.schema(t, with_delivery=True)) for t in schemas.LOOKUP_TABLES}
    return Tables(spark, frames={"impression": impression, **lookups})


def test_corrected_lines_count_once_at_their_latest_cost(spark, workdir):
    tables = _tables(
        spark,
        [
            (5, "u", "2026-03-02", 10),
            (5, "u", "2026-03-02", 7),
            (5, "u", "2026-03-03", 4),
            (5, "u", "2026-03-05", None),
            (6, "u", "2026-03-02", 1),
            (6, "u", "2026-03-03", 1),
            (0, "v", "2026-03-02", 9),
            (0, "v", "2026-03-03", 8),
        ],
    )
    got = {(r["file_date"], r["corrected_lines"], r["adjustment_usd"]) for r in B.billing_corrections(spark, tables).collect()}
    assert got == {("2026-03-03", 2, -7), ("2026-03-05", 1, -4)}
    for _ in range(2):
        mart = B.clean_delivery_mart(spark, tables, workdir).collect()
        assert [(r["impressions"], r["users"], r["billable_cost_usd"], r["campaign"]) for r in mart] == [(2, 1, 1, None)]
        bad = spark.read.parquet(f"{workdir}/quarantine").collect()
        assert [(r["file_date"], r["dbm_billable_cost_usd"], r["reasons"]) for r in bad] == [("2026-03-03", 8, ["event_time"])]
        assert set(schemas.IMPRESSION_COLUMNS) < set(bad[0].__fields__)
