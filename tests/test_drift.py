"""Column profiles against exact counts, and on a column that stops being filled."""

import pytest
from pyspark.sql import functions as F

from adstar import schemas
from adstar.plans.drift import delivery_column_drift
from adstar.sources.tables import catalog
from tests.oracle import duckdb_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_profiles_equal_exact_counts(spark, request, folder):
    path = request.getfixturevalue(folder)
    names = schemas.columns("impression")
    counts = ", ".join(f'count("{c}"), count(DISTINCT "{c}")' for c in names)
    _, rows = duckdb_rows(f"SELECT client, file_date, count(*), {counts} FROM impression GROUP BY ALL ORDER BY ALL", path)
    expected, before = {}, {}
    for client, day, n, *own in rows:
        for c, filled, distinct in zip(names, own[::2], own[1::2], strict=True):
            share, last = (n - filled) / n, before.get((client, c))
            change = None if last is None else pytest.approx(share - last)
            expected[client, day, c] = n, n - filled, pytest.approx(share), change, last is not None and share == 1 > last, distinct
            before[client, c] = share
    got = delivery_column_drift(spark, path).collect()
    assert len(got) == len(expected) == len(rows) * 103
    near = 0
    for r in got:
        *exact, distinct = expected[r["client"], r["file_date"], r["column_name"]]
        assert [r[c] for c in ("rows", "null_rows", "null_share", "null_share_change", "emptied")] == exact
        near += abs(r["approx_values"] - distinct) <= 0.05 * distinct
    assert near >= 0.95 * len(got)


def test_a_column_that_is_no_longer_filled(spark, sf0001, workdir):
    impression = catalog(spark, sf0001).impression
    last = impression.agg(F.max("file_date")).first()[0]
    # Made up for the test: the newest deliveries lose their site, and every text is empty.
    broken = impression.withColumn("site_id_dcm", F.when(F.col("file_date") < last, F.col("site_id_dcm")))
    broken.withColumn("u_value", F.lit("")).write.parquet(f"{workdir}/impression.parquet")
    found = delivery_column_drift(spark, workdir).cache()
    emptied = found.filter("emptied AND column_name = 'site_id_dcm'").collect()
    assert {r["file_date"] for r in emptied} == {last} and all(r["approx_values"] == 0 for r in emptied)
    assert {r["approx_values"] for r in found.filter("column_name = 'u_value'").collect()} == {1.0}
