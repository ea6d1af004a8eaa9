import pytest

from adstar.operators.lookup import SITES
from adstar.plans import history as H
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_event_day_labels_match_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_matches_sql(H.labels_as_of_event_day(spark, path), H.LABELS_AS_OF_EVENT_DAY_SQL, path)


def test_a_listing_is_valid_until_the_next(spark):
    columns = "site_id_dcm long, site_dcm string, site_id_site_directory long, site_site_directory string, client string, file_date string"
    rows = [(1, "old", 1, "", "c", "2026-03-02"), (1, "new", 1, "", "c", "2026-03-04"), (2, "late", 1, "", "c", "2026-03-04"), (None, "none", 1, "", "c", "2026-03-02")]
    calendar = spark.createDataFrame([("c", [f"2026-03-0{d}" for d in range(1, 6)])], "client string, days array<string>")
    filled = H.filled_lookup(spark.createDataFrame(rows, columns), SITES, calendar).collect()
    names = {(r["site_id_dcm"], int(r["file_date"][-1])): r["site_dcm"] for r in filled}
    assert names == {(1, 1): "old", (1, 2): "old", (1, 3): "old", (1, 4): "new", (1, 5): "new"} | {(2, d): "late" for d in range(1, 6)}
    assert len(filled) == 10
