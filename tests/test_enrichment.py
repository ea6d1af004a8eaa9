import pytest

from adstar import schemas
from adstar.config import RECOMMENDED_CONF
from adstar.plans import enrichment as E
from adstar.sources.tables import Tables
from tests.oracle import assert_matches_sql

CASES = [
    (E.daily_impression_enrichment, E.DAILY_ENRICHMENT_SQL),
    (E.impression_backfill, E.BACKFILL_ENRICHMENT_SQL),
    (E.country_aware_enrichment, E.COUNTRY_AWARE_ENRICHMENT_SQL),
    (E.enrichment_latest_labels, E.LATEST_LABELS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_enrichment_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_days_in_folders_are_planned_without_dynamic_pruning(spark, sf0001, workdir):
    """A backfill from client=/file_date= folders runs in a session with Spark's own settings."""
    tuned = {name: spark.conf.get(name) for name in RECOMMENDED_CONF if spark.conf.isModifiable(name)}
    for name in tuned:
        spark.conf.unset(name)
    try:
        for table in schemas.ALL_TABLES:
            spark.read.parquet(f"{sf0001}/{table}.parquet").write.partitionBy("client", "file_date").parquet(f"{workdir}/{table}")
        feed = Tables(spark, workdir)
        lookups = {table: feed.lookup(table) for table in schemas.LOOKUP_TABLES}
        plan = E.enrich(feed.impression, lookups, broadcast=True)._jdf.queryExecution().optimizedPlan().toString()
        assert "dynamicpruning" not in plan.lower()
        assert_matches_sql(E.impression_backfill(spark, feed), E.BACKFILL_ENRICHMENT_SQL, sf0001)
    finally:
        for name, value in tuned.items():
            spark.conf.set(name, value)


def test_joins_pass_the_fact_columns_on_as_one_value(spark, sf0001):
    feed = Tables(spark, sf0001)
    lookups = {table: feed.lookup(table) for table in schemas.LOOKUP_TABLES}
    widths, nodes = [], [E.enrich(feed.impression, lookups, broadcast=True)._jdf.queryExecution().optimizedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Join":
            widths.append(node.output().size())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    assert len(widths) == len(schemas.LOOKUP_TABLES)
    assert max(widths) < len(schemas.IMPRESSION_COLUMNS) / 2
