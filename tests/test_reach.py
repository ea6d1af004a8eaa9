"""Reach summaries: exact while they hold everyone, within their error beyond, and safe to merge again."""

import pytest
from pyspark.sql import functions as F

from adstar.plans import reach as R
from adstar.sources.tables import catalog
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_summaries_that_hold_everyone_are_exact(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(R.reach_of_any_combination(spark, path), R.EXACT_REACH_SQL, path)


def contents(spark, root):
    return {(r["client"], r["campaign_id"], r["event_date"]): r["hashes"] for r in R.read_summaries(spark, root).collect()}


def test_deliveries_merge_in_any_order_and_more_than_once(spark, sf0001, workdir):
    imp = catalog(spark, sf0001).impression.filter(F.col("file_date") <= "2026-03-06")
    R.add_deliveries(imp, f"{workdir}/once", size=20)
    for late in (True, False, True):
        R.add_deliveries(imp.filter((F.col("file_date") > "2026-03-04") == late), f"{workdir}/parts", size=20)
    assert contents(spark, f"{workdir}/parts") == contents(spark, f"{workdir}/once")


def test_estimates_and_set_operations_of_full_summaries(spark, workdir):
    """Made-up audiences: campaign 1 has users 0-39,999 over two days, campaign 2 has 20,000-79,999 on the second."""
    day = 86_400_000_000

    def seen(campaign, first, last, date):
        return spark.range(first, last).select(
            F.lit("c").alias("client"), F.lit(campaign).cast("long").alias("campaign_id"), F.col("id").cast("string").alias("user_id"), F.lit(date * day).alias("event_time")
        )

    imp = seen(1, 0, 30_000, 0).unionByName(seen(1, 20_000, 40_000, 1)).unionByName(seen(2, 20_000, 80_000, 1))
    R.add_deliveries(imp, f"{workdir}/s", size=4096)
    summaries = R.read_summaries(spark, f"{workdir}/s").cache()
    got = {(r["campaign_id"], r["event_date"].day): (r["approx_users"], r["approx_only_users"]) for r in R.cumulative_reach(summaries).collect()}
    exact = {(1, 1): (30_000, 30_000), (1, 2): (40_000, 20_000), (2, 2): (60_000, 40_000)}
    assert got.keys() == exact.keys()
    for key, numbers in exact.items():
        assert got[key] == pytest.approx(numbers, rel=0.08)
    one, two = F.col("campaign_id") == 1, F.col("campaign_id") == 2
    for wanted, unwanted, users in (([one], [two], 20_000), ([one, two], [], 20_000), ([one | two], [], 80_000), ([two], [one], 40_000)):
        assert R.reach(summaries, wanted, unwanted).first()["users"] == pytest.approx(users, rel=0.08)
