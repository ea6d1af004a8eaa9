"""Labels as they were on the day of each event, for rows that arrive in later deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar import schemas
from adstar.functions.time import utc_date
from adstar.operators.lookup import DAILY_LOOKUPS, Lookup, star_join
from adstar.plans.enrichment import VIEW_SELECT_SQL, add_time_parts, lookup_joins_sql
from adstar.sources.tables import Tables, catalog


# The columns of an impression that the labels and the time parts come from.
FACT_COLUMNS = [c for c in schemas.ENRICHMENT_VIEW_COLUMNS if c in schemas.columns("impression")]

VALID_SPANS_SQL = """
SELECT *, CASE WHEN file_date = min(file_date) OVER (PARTITION BY client, k) THEN '' ELSE file_date END AS since,
       coalesce(first_value(file_date) OVER (PARTITION BY client, k ORDER BY file_date
                GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING), '9999') AS until
FROM ({body}) WHERE k IS NOT NULL"""


def filled_lookup(lookup: DataFrame, spec: Lookup, calendar: DataFrame) -> DataFrame:
    """``lookup`` as it stood on each day of ``calendar`` (client, days).

    A key that a day's snapshot leaves out has the rows of the last snapshot listing it;
    before its first listing, those of the first. A key that is listed every day is
    unchanged, so the result is little larger than the snapshots themselves.
    """
    keys = [f"__key{i}" for i in range(len(spec.lookup_key))]
    listed = lookup.withColumns({name: expr() for name, expr in zip(keys, spec.lookup_key, strict=True)}).dropna(subset=keys)
    listings = Window.partitionBy("client", *keys).orderBy("file_date")
    spans = listed.select("client", *keys, "file_date").distinct().withColumns(
        {"__first": F.lag("file_date").over(listings).isNull(), "__next": F.lead("file_date").over(listings)}
    )
    valid = F.filter(
        "days", lambda d: (F.col("__first") | (d >= F.col("file_date"))) & (F.col("__next").isNull() | (d < F.col("__next")))
    )
    days = spans.join(calendar, "client").select("client", *keys, "file_date", F.explode(valid).alias("__day"))
    rows = listed.join(days, ["client", *keys, "file_date"])
    return rows.select(*schemas.columns(spec.table), "client", F.col("__day").alias("file_date"))


def labels_as_of_event_day(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Impressions with the names that were valid on the UTC day of the event, not of the delivery.

    ``label_date`` is that day, moved into the span of the client's deliveries; an
    impression without event time has its delivery's day. An entity that the day's snapshot
    leaves out has the name of its last listing before, or else of its first. All else is as
    in the daily enrichment: a key listed twice gives two rows, an unknown one null labels.
    """
    tables = catalog(spark, source)
    span = tables.impression.groupBy("client").agg(F.min("file_date").alias("first"), F.max("file_date").alias("last"))
    days = F.sequence(F.to_date("first"), F.to_date("last"))
    calendar = span.select("client", "first", "last", F.transform(days, lambda d: d.cast("string")).alias("days"))
    lookups = {s.table: filled_lookup(tables.lookup(s.table), s, calendar.select("client", "days")) for s in DAILY_LOOKUPS}
    day = F.coalesce(utc_date("event_time").cast("string"), "file_date")
    dated = tables.impression.join(calendar.drop("days"), "client").select(
        *FACT_COLUMNS, "client", F.col("file_date").alias("delivery_date"), F.least(F.greatest(day, "first"), "last").alias("file_date")
    )
    joined = add_time_parts(star_join(dated, lookups))
    return joined.select(
        "client", F.col("delivery_date").alias("file_date"), F.col("file_date").alias("label_date"), *schemas.ENRICHMENT_VIEW_COLUMNS
    )


# Reference SQL (DuckDB dialect): every listing of a key is valid until the next one.
LABELS_AS_OF_EVENT_DAY_SQL = f"""
WITH span AS (SELECT client, min(file_date) AS first, max(file_date) AS last FROM impression GROUP BY client),
f AS (SELECT i.*, least(greatest(coalesce(CAST(DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER) AS VARCHAR),
             file_date), first), last) AS label_date
      FROM impression i JOIN span USING (client))
SELECT f.client, f.file_date, f.label_date, {VIEW_SELECT_SQL}
FROM f
{lookup_joins_sql("{a}.client = f.client AND f.label_date >= {a}.since AND f.label_date < {a}.until", wrap=VALID_SPANS_SQL)}
"""
