import pytest

from adstar.plans import delivery as D
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (D.campaign_daily_delivery, D.CAMPAIGN_DAILY_DELIVERY_SQL),
    (D.placement_daily_delivery, D.PLACEMENT_DAILY_DELIVERY_SQL),
    (D.site_delivery_share, D.SITE_DELIVERY_SHARE_SQL),
    (D.creative_delivery, D.CREATIVE_DELIVERY_SQL),
    (D.geo_delivery, D.GEO_DELIVERY_SQL),
    (D.device_delivery, D.DEVICE_DELIVERY_SQL),
    (D.hourly_delivery_curve, D.HOURLY_DELIVERY_CURVE_SQL),
    (D.viewability_by_placement, D.VIEWABILITY_BY_PLACEMENT_SQL),
    (D.spend_by_line_item, D.SPEND_BY_LINE_ITEM_SQL),
    (D.supply_path_costs, D.SUPPLY_PATH_COSTS_SQL),
    (D.exchange_delivery, D.EXCHANGE_DELIVERY_SQL),
    (D.fee_breakdown_by_advertiser, D.FEE_BREAKDOWN_BY_ADVERTISER_SQL),
    (D.delivery_rollup, D.DELIVERY_ROLLUP_SQL),
    (D.device_type_pivot, D.DEVICE_TYPE_PIVOT_SQL),
    (D.invoice_billing_summary, D.INVOICE_BILLING_SUMMARY_SQL),
    (D.rolling_7day_campaign_delivery, D.ROLLING_7DAY_CAMPAIGN_DELIVERY_SQL),
    (D.day_over_day_change, D.DAY_OVER_DAY_CHANGE_SQL),
    (D.cumulative_spend_pacing, D.CUMULATIVE_SPEND_PACING_SQL),
    (D.local_hour_delivery, D.LOCAL_HOUR_DELIVERY_SQL),
    (D.flight_window_violations, D.FLIGHT_WINDOW_VIOLATIONS_SQL),
    (D.segment_reach, D.SEGMENT_REACH_SQL),
    (D.page_category_delivery, D.PAGE_CATEGORY_DELIVERY_SQL),
    (D.keyword_delivery, D.KEYWORD_DELIVERY_SQL),
    (D.url_domain_delivery, D.URL_DOMAIN_DELIVERY_SQL),
    (D.top_sites_per_advertiser, D.TOP_SITES_PER_ADVERTISER_SQL),
    (D.top_urls_per_campaign, D.TOP_URLS_PER_CAMPAIGN_SQL),
    (D.browser_major_version_share, D.BROWSER_MAJOR_VERSION_SHARE_SQL),
    (D.delivery_dimension_flatten, D.DELIVERY_DIMENSION_FLATTEN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


@pytest.mark.parametrize(
    "query,value_sql,probs",
    [
        (D.bid_price_percentiles, "dbm_bid_price_usd", {"p50": 0.5, "p90": 0.9, "p99": 0.99}),
        (D.serve_latency_percentiles, "event_time - dbm_request_time", {"p50": 0.5, "p95": 0.95, "p99": 0.99}),
    ],
)
def test_percentiles_within_rank_error(spark, sf001, query, value_sql, probs):
    """Each reported value v has a fraction of values <= v within 0.01 of its target."""
    got = {(r["client"], r["dbm_exchange_id"]): r for r in query(spark, sf001).collect()}
    filt = "dbm_exchange_id IS NOT NULL AND " + " AND ".join(
        f"{c} IS NOT NULL" for c in ("dbm_bid_price_usd",) if "bid" in value_sql
    ) if "bid" in value_sql else "dbm_exchange_id IS NOT NULL AND event_time IS NOT NULL AND dbm_request_time IS NOT NULL"
    _, rows = duckdb_rows(
        f"SELECT client, dbm_exchange_id, list({value_sql}) FROM impression WHERE {filt} GROUP BY ALL", sf001
    )
    assert len(rows) == len(got)
    for client, ex, values in rows:
        r = got[(client, ex)]
        assert r["rows"] == len(values)
        for name, p in probs.items():
            frac = sum(1 for v in values if v <= r[name]) / len(values)
            below = sum(1 for v in values if v < r[name]) / len(values)
            assert below - 0.01 <= p <= frac + 0.01, (client, ex, name, frac)
