from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adstar.functions.time import utc_date
from adstar.operators.merge import VersionedTable
from adstar.plans import dimensions as M
from adstar.sources.tables import Tables
from tests.oracle import assert_matches_sql, normalized

CASES = [
    (M.campaign_history_scd2, M.CAMPAIGN_HISTORY_SQL),
    (M.placement_dimension_upsert, M.PLACEMENT_DIMENSION_SQL),
    (M.event_date_restatement, M.EVENT_DATE_RESTATEMENT_SQL),
    (M.user_activity_upsert, M.USER_ACTIVITY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replayed_table_matches_sql(spark, request, folder, query, sql, workdir):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path, output_root=workdir), sql, path)


def _rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_campaign_history_merge_equals_rebuild_and_is_idempotent(spark, sf001, workdir):
    campaigns = Tables(spark, sf001).lookup("campaigns")
    table = VersionedTable(spark, workdir, M.CAMPAIGN_HISTORY_SCHEMA)
    days = M.delivery_dates(campaigns)
    for day in days:
        table.commit(M.merge_campaign_day(table.current(), campaigns.filter(F.col("file_date") == day), day), day)
    merged = _rows(table.current())
    assert merged == _rows(M.rebuild_campaign_history(campaigns).select(*M.CAMPAIGN_HISTORY_SCHEMA.fieldNames()))
    again = M.merge_campaign_day(table.current(), campaigns.filter(F.col("file_date") == days[-1]), days[-1])
    assert _rows(again) == merged


def test_campaign_history_takes_in_a_late_day(spark, sf0001, workdir):
    campaigns = Tables(spark, sf0001).lookup("campaigns").filter(F.col("file_date") <= "2026-03-06")
    late = (F.col("client") == "bluefin_labs") & F.col("file_date").isin("2026-03-03", "2026-03-05")
    for part in (campaigns.filter(~late), campaigns):
        history = M.campaign_history_scd2(spark, Tables(spark, frames={"campaigns": part}), output_root=workdir)
        assert _rows(history) == _rows(M.rebuild_campaign_history(part).select(*history.columns))


def test_placement_upsert_reapplying_a_day_changes_nothing(spark, sf001, workdir):
    placements = Tables(spark, sf001).lookup("placements")
    current = M.placement_dimension_upsert(spark, sf001, output_root=workdir)
    before = _rows(current)
    for day in M.delivery_dates(placements)[:3]:
        after = M.merge_placement_day(current, placements.filter(F.col("file_date") == day), day)
        assert _rows(after.select(*current.columns)) == before


def test_user_activity_remerge_does_not_double(spark, sf001, workdir):
    imp = Tables(spark, sf001).impression
    final = M.user_activity_upsert(spark, sf001, output_root=workdir)
    table = VersionedTable(spark, workdir, M.USER_ACTIVITY_STATE_SCHEMA)
    day = M.delivery_dates(imp)[4]
    again = M.merge_user_delivery(table.current(), imp.filter(F.col("file_date") == day), day)
    assert _rows(M.user_activity_view(again)) == _rows(final)


def _files(folder):
    return {f.relative_to(folder): f.stat().st_mtime_ns for f in Path(folder).rglob("*.parquet")}


def test_event_date_remerge_rewrites_its_own_dates_only(spark, sf001, workdir):
    imp = Tables(spark, sf001).impression
    before = _rows(M.event_date_restatement(spark, sf001, output_root=workdir))
    files = _files(f"{workdir}/summary")
    day = imp.filter(F.col("file_date") == M.delivery_dates(imp)[2])
    M.merge_event_date_delivery(day, workdir)
    assert _rows(M.event_date_summary(spark, workdir)) == before
    kept = {f.parent.name for f, time in _files(f"{workdir}/summary").items() if files.get(f) == time}
    dates = {f.parent.name for f in files}
    touched = {f"event_date={r[0] or '__HIVE_DEFAULT_PARTITION__'}" for r in day.select(utc_date("event_time")).distinct().collect()}
    assert kept == dates - touched and kept and touched
