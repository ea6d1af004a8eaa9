import pytest

from adstar.plans import partners as P
from adstar.sources.tables import Tables
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("least", [3, 50])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_export_matches_sql(spark, request, folder, least):
    path = request.getfixturevalue(folder)
    found = P.partner_delivery_export(spark, path, least_users=least)
    assert_matches_sql(found, P.PARTNER_DELIVERY_EXPORT_SQL.format(least=least), path)


def test_small_places_merge_upwards_and_the_rest_is_withheld(spark, workdir):
    # Users and places made up for the test: (campaign, country, area, user).
    rows = [(1, "US", 5, "a"), (1, " us", 5, "b"), (1, "US", 5, "a"), (1, "US", 6, "a"), (1, "US", 7, "c"), (1, "FR", None, "d")]
    rows += [(2, None, None, "a"), (2, "DE", 1, "b"), (2, "DE", 1, None), (3, "DE", 1, "a"), (3, "DE", 2, "a")]
    impression = spark.createDataFrame(
        [("c", *r, 1) for r in rows],
        "client string, campaign_id long, country_code string, designated_market_area_dma_id long, user_id string, "
        "active_view_viewable_impressions long",
    )
    for _ in range(2):  # a second run replaces the first
        found = P.partner_delivery_export(spark, Tables(spark, frames={"impression": impression}), workdir, least_users=2)
        assert {tuple(r)[1:] for r in found.collect()} == {
            (1, "market_area", "US", 5, 3, 2, 3),
            (1, "country", "US", None, 2, 2, 2),
            (2, "campaign", None, None, 2, 2, 2),
        }
        assert {tuple(r)[1:] for r in spark.read.parquet(f"{workdir}/withheld").collect()} == {(1, 1), (3, 2)}
