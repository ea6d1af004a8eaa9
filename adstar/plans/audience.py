"""Audience jobs: reach, frequency, sessions, overlap, robots, identities and samples.

Users are compared by exact ``user_id`` text and rows without a user are left out,
unless a job says otherwise. Jobs that look at one user's timeline split it into
time buckets first (see ``adstar.operators.sessions`` and ``adstar.operators.sliding``),
so the few robot users that carry a large share of the traffic never end up in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstar import schemas
from adstar.config import run_folder
from adstar.functions.time import MICROS_PER_MINUTE, utc_date
from adstar.operators.components import connected_components
from adstar.operators.sessions import THIRTY_MINUTES, sessionize
from adstar.operators.sketches import bottom_k, estimated_jaccard, frequent_items
from adstar.operators.sliding import max_events_in_window
from adstar.sources.sinks import overwrite_deliveries
from adstar.sources.tables import Tables, catalog

# Precision of the per-group distinct-count sketches: relative standard error
# about 1.04/sqrt(2^14), under 1%; below a few hundred users the sketch is exact.
HLL_LG_K = 14
# Summary size for the approximate audience overlap: standard error of the Jaccard
# estimate at most 0.5/sqrt(1000), about 0.016.
OVERLAP_SUMMARY_SIZE = 1000


def _users(spark: SparkSession, source: str | Tables) -> DataFrame:
    return catalog(spark, source).impression.filter(F.col("user_id").isNotNull())


def campaign_reach_exact(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Exact unique users, impressions and average frequency per campaign over the span."""
    agg = _users(spark, source).groupBy("client", "campaign_id").agg(
        F.countDistinct("user_id").alias("users"), F.count(F.lit(1)).alias("impressions")
    )
    return agg.withColumn("frequency", F.col("impressions") / F.col("users").cast("double"))


def campaign_reach_approx(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Approximate daily unique users per campaign from mergeable HLL sketches.

    Each (client, day, campaign) keeps a fixed-size sketch, so the cost does not grow
    with the number of users, and daily sketches can be unioned into any longer span. Ids
    get a prefix, as sketches leave out empty strings.
    """
    imp = _users(spark, source)
    agg = imp.groupBy("client", utc_date("event_time").alias("event_date"), "campaign_id").agg(
        F.hll_sketch_agg(F.concat(F.lit("u"), "user_id"), HLL_LG_K).alias("sketch"), F.count(F.lit(1)).alias("impressions")
    )
    return agg.select(
        "client",
        "event_date",
        "campaign_id",
        F.hll_sketch_estimate("sketch").cast("double").alias("approx_users"),
        "impressions",
    )


def frequency_distribution(spark: SparkSession, source: str | Tables) -> DataFrame:
    """How many users saw each campaign once, twice, ... over the span."""
    per_user = _users(spark, source).groupBy("client", "campaign_id", "user_id").agg(
        F.count(F.lit(1)).alias("frequency")
    )
    return per_user.groupBy("client", "campaign_id", "frequency").agg(F.count(F.lit(1)).alias("users"))


def frequency_cap_breaches(spark: SparkSession, source: str | Tables, cap: int = 20) -> DataFrame:
    """Users who saw a campaign more than ``cap`` times in one UTC day."""
    imp = _users(spark, source).filter(F.col("event_time").isNotNull() & F.col("campaign_id").isNotNull())
    per_day = imp.groupBy("client", "campaign_id", "user_id", utc_date("event_time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("impressions")
    )
    return per_day.filter(F.col("impressions") > cap)


def user_sessions(spark: SparkSession, source: str | Tables, gap: int = THIRTY_MINUTES) -> DataFrame:
    """Each user's sessions: runs of impressions with no gap over 30 minutes, across deliveries."""
    imp = _users(spark, source).filter(F.col("event_time").isNotNull())
    return sessionize(imp, ["client", "user_id"], "event_time", "campaign_id", gap=gap).select(
        "client", "user_id", "session_start", "session_end", "impressions", "campaigns"
    )


def new_vs_returning_users(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Per UTC day: active users, users seen for the first time, and returning users."""
    days = (
        _users(spark, source)
        .filter(F.col("event_time").isNotNull())
        .select("client", "user_id", utc_date("event_time").alias("event_date"))
        .distinct()
    )
    first = days.withColumn("first_date", F.min("event_date").over(Window.partitionBy("client", "user_id")))
    agg = first.groupBy("client", "event_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count(F.when(F.col("event_date") == F.col("first_date"), 1)).alias("new_users"),
    )
    return agg.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def campaign_audience_overlap(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Exact shared audience of every pair of a client's campaigns that share a user.

    Distinct (user, campaign) pairs are joined with themselves on the user, so only
    campaign pairs that actually share users are produced; adaptive execution splits the
    partitions of very active users.
    """
    aud = (
        _users(spark, source)
        .filter(F.col("campaign_id").isNotNull())
        .select("client", "campaign_id", "user_id")
        .distinct()
    )
    sizes = aud.groupBy("client", "campaign_id").agg(F.count(F.lit(1)).alias("users"))
    a = aud.select("client", "user_id", F.col("campaign_id").alias("campaign_a"))
    b = aud.select("client", "user_id", F.col("campaign_id").alias("campaign_b"))
    shared = (
        a.join(b, ["client", "user_id"])
        .filter(F.col("campaign_a") < F.col("campaign_b"))
        .groupBy("client", "campaign_a", "campaign_b")
        .agg(F.count(F.lit(1)).alias("shared_users"))
    )
    sa = sizes.select("client", F.col("campaign_id").alias("campaign_a"), F.col("users").alias("users_a"))
    sb = sizes.select("client", F.col("campaign_id").alias("campaign_b"), F.col("users").alias("users_b"))
    out = shared.join(sa, ["client", "campaign_a"]).join(sb, ["client", "campaign_b"])
    jaccard = F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users")).cast("double")
    return out.select("client", "campaign_a", "campaign_b", "shared_users", "users_a", "users_b", jaccard.alias("jaccard"))


def site_exclusive_reach(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Users each site reaches for a campaign, and those no other site of the campaign reaches.

    A null site or campaign counts as a value of its own. Rows fold to distinct (user, site)
    pairs first, so the window over one user holds at most one row per site.
    """
    pairs = _users(spark, source).select("client", "campaign_id", "user_id", "site_id_dcm").distinct()
    user = Window.partitionBy("client", "campaign_id", "user_id")
    marked = pairs.select(
        "client",
        "campaign_id",
        "site_id_dcm",
        F.count(F.lit(1)).over(user).alias("sites"),
        F.row_number().over(user.orderBy("site_id_dcm")).alias("nth"),
    )
    per_site = marked.groupBy("client", "campaign_id", "site_id_dcm").agg(
        F.count(F.lit(1)).alias("users"),
        F.count(F.when(F.col("sites") == 1, 1)).alias("exclusive_users"),
        F.count(F.when(F.col("nth") == 1, 1)).alias("counted_here"),
    )
    campaign = Window.partitionBy("client", "campaign_id")
    out = per_site.withColumn("campaign_users", F.sum("counted_here").over(campaign)).drop("counted_here")
    return out.withColumn("exclusive_share", F.col("exclusive_users") / F.col("campaign_users").cast("double"))


def campaign_overlap_approx(
    spark: SparkSession, source: str | Tables, summary_size: int = OVERLAP_SUMMARY_SIZE
) -> DataFrame:
    """Approximate audience overlap of campaign pairs from bottom-k user summaries.

    Each campaign keeps the ``summary_size`` smallest user hashes. Candidate pairs are
    the campaigns whose summaries share a hash; a pair sharing none has an estimate of 0
    and is left out. The Jaccard estimate is exact when both audiences fit the summary.
    """
    imp = _users(spark, source).filter(F.col("campaign_id").isNotNull())
    sketch = bottom_k(imp, ["client", "campaign_id"], "user_id", summary_size)
    summaries = run_folder(spark, "audience_summaries")  # written once, as they are read several times
    sketch.write.parquet(summaries)
    sketch = spark.read.schema(sketch.schema).parquet(summaries)
    entries = sketch.select("client", "campaign_id", F.posexplode("hashes").alias("place", "h"))
    # Pairs carry the places of the hashes that they share, never the summaries themselves.
    pairs = (
        entries.alias("a")
        .join(entries.alias("b"), ["client", "h"])
        .filter(F.col("a.campaign_id") < F.col("b.campaign_id"))
        .groupBy("client", F.col("a.campaign_id").alias("campaign_a"), F.col("b.campaign_id").alias("campaign_b"))
        .agg(F.collect_list(F.col("a.place") + F.col("b.place") + 2).alias("places"))
    )

    def sizes(side: str) -> DataFrame:
        return sketch.select(
            "client", F.col("campaign_id").alias(f"campaign_{side}"), F.col("members").alias(f"users_{side}"), F.size("hashes").alias(f"size_{side}")
        )

    out = pairs.join(sizes("a"), ["client", "campaign_a"]).join(sizes("b"), ["client", "campaign_b"])
    out = out.withColumn("approx_jaccard", estimated_jaccard("places", "size_a", "size_b", summary_size))
    shared = F.col("approx_jaccard") * (F.col("users_a") + F.col("users_b")) / (1 + F.col("approx_jaccard"))
    return out.select(
        "client", "campaign_a", "campaign_b", "users_a", "users_b", "approx_jaccard", shared.alias("approx_shared_users")
    ).filter(F.col("approx_jaccard") > 0)


def robot_user_detection(spark: SparkSession, source: str | Tables, limit: int = 60) -> DataFrame:
    """Users whose busiest one-minute window holds more than ``limit`` impressions."""
    imp = _users(spark, source).filter(F.col("event_time").isNotNull())
    peak = max_events_in_window(imp, ["client", "user_id"], "event_time", MICROS_PER_MINUTE, above=limit)
    flagged = peak.filter(F.col("max_in_window") > limit)
    totals = imp.groupBy("client", "user_id").agg(
        F.count(F.lit(1)).alias("impressions"), F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen")
    )
    return flagged.join(totals, ["client", "user_id"]).select(
        "client", "user_id", F.col("max_in_window").alias("max_per_minute"), "impressions", "first_seen", "last_seen"
    )


def user_identity_components(spark: SparkSession, source: str | Tables) -> DataFrame:
    """Link user ids that share partner ids into identities (connected components).

    The identity of a user is the smallest user id of its component; users without
    partner ids are their own identity.
    """
    imp = _users(spark, source)
    users = imp.select("client", "user_id").distinct()
    # Nodes sort users first, so a component's smallest node is its smallest user.
    node = lambda partner, name: F.struct("client", F.lit(partner).alias("partner"), name.alias("id"))
    partners = F.array(
        *(F.when(F.col(f"partner{k}_id").isNotNull(), F.concat(F.lit(f"p{k}:"), F.col(f"partner{k}_id"))) for k in (1, 2))
    )
    edges = imp.select("client", "user_id", F.explode(partners).alias("partner")).filter(F.col("partner").isNotNull())
    linked = connected_components(edges.select(node(False, F.col("user_id")).alias("a"), node(True, F.col("partner")).alias("b")))
    linked = linked.filter(~F.col("node.partner")).select(
        F.col("node.client").alias("client"), F.col("node.id").alias("user_id"), F.col("component.id").alias("identity")
    )
    labels = users.join(linked, ["client", "user_id"], "left").withColumn("identity", F.coalesce("identity", "user_id"))
    sizes = labels.groupBy("client", "identity").agg(F.count(F.lit(1)).alias("identity_users"))
    return labels.join(sizes, ["client", "identity"]).select("client", "user_id", "identity", "identity_users")


def heavy_hitter_users(
    spark: SparkSession, source: str | Tables, tracked: int = 10_000, report_fraction: float = 0.0015
) -> DataFrame:
    """The most active users per client from mergeable frequent-item summaries.

    With N rows of a client and ``tracked`` items, an estimate is within 0.0003 * N of the
    true count. Users whose estimate exceeds ``report_fraction`` * N are returned, which
    includes every user above 0.002 * N and no user at or below 0.001 * N; fewer than 1,000
    users can exceed that.
    """
    items = frequent_items(_users(spark, source), "client", "user_id", tracked, top=1_000)
    return items.filter(F.col("count") > F.lit(report_fraction) * F.col("total")).select(
        "client", "user_id", F.col("count").cast("double").alias("est_impressions")
    )


def impression_sample(
    spark: SparkSession, source: str | Tables, rate: float = 0.01, output_root: str | None = None, seed: int = 17
) -> DataFrame:
    """A user-consistent sample: each user kept with probability ``rate`` with all its rows.

    The decision is a hash of the user id, so it is the same in every run and every
    partition; rows without a user are sampled one by one. The sample is written with
    all 105 columns, partitioned by delivery.
    """
    imp = catalog(spark, source).impression
    buckets = 1_000_000
    by_user = F.pmod(F.xxhash64(F.lit("adstar-sample"), F.col("user_id")), F.lit(buckets)) < F.lit(int(rate * buckets))
    keep = F.when(F.col("user_id").isNotNull(), by_user).otherwise(F.rand(seed) < rate)
    sample = imp.filter(keep).select(*schemas.IMPRESSION_COLUMNS, "client", "file_date")
    root = output_root or run_folder(spark, "impression_sample")
    # The sample is small, so one extra shuffle is cheap; it sizes files by their rows.
    overwrite_deliveries(sample.hint("rebalance", F.col("client"), F.col("file_date")), root)
    out = spark.read.schema(schemas.schema(schemas.FACT_TABLE, with_delivery=True)).parquet(root)
    return out.select("user_id", "client", "file_date", "event_time", "advertiser_id", "campaign_id", "placement_id")


# Reference SQL (DuckDB dialect, one view per feed table) for the exact queries above.
_UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(event_time / 86400000000.0) AS INTEGER))"

CAMPAIGN_REACH_EXACT_SQL = """
SELECT client, campaign_id, count(DISTINCT user_id) AS users, count(*) AS impressions,
       count(*) / CAST(count(DISTINCT user_id) AS DOUBLE) AS frequency
FROM impression WHERE user_id IS NOT NULL GROUP BY ALL
"""

FREQUENCY_DISTRIBUTION_SQL = """
SELECT client, campaign_id, frequency, count(*) AS users
FROM (SELECT client, campaign_id, user_id, count(*) AS frequency FROM impression WHERE user_id IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

FREQUENCY_CAP_BREACHES_SQL = f"""
SELECT client, campaign_id, user_id, {_UTC_DATE_SQL} AS event_date, count(*) AS impressions
FROM impression
WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 20
"""

USER_SESSIONS_SQL = """
WITH e AS (
  SELECT client, user_id, event_time, campaign_id,
         CASE WHEN lag(event_time) OVER w IS NULL OR event_time - lag(event_time) OVER w > 1800000000 THEN 1 ELSE 0 END AS new
  FROM impression WHERE user_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY client, user_id ORDER BY event_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY client, user_id ORDER BY event_time, new DESC
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM e)
SELECT client, user_id, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS impressions, count(DISTINCT campaign_id) AS campaigns
FROM s GROUP BY client, user_id, sid
"""

NEW_VS_RETURNING_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT client, user_id, {_UTC_DATE_SQL} AS event_date FROM impression
           WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT *, min(event_date) OVER (PARTITION BY client, user_id) AS first_date FROM d)
SELECT client, event_date, count(*) AS active_users, count(*) FILTER (WHERE event_date = first_date) AS new_users,
       count(*) - count(*) FILTER (WHERE event_date = first_date) AS returning_users
FROM f GROUP BY ALL
"""

CAMPAIGN_AUDIENCE_OVERLAP_SQL = """
WITH a AS (SELECT DISTINCT client, campaign_id, user_id FROM impression WHERE user_id IS NOT NULL AND campaign_id IS NOT NULL),
s AS (SELECT client, campaign_id, count(*) AS users FROM a GROUP BY ALL),
p AS (SELECT x.client, x.campaign_id AS campaign_a, y.campaign_id AS campaign_b, count(*) AS shared_users
      FROM a x JOIN a y ON x.client = y.client AND x.user_id = y.user_id AND x.campaign_id < y.campaign_id GROUP BY ALL)
SELECT p.client, p.campaign_a, p.campaign_b, p.shared_users, sa.users AS users_a, sb.users AS users_b,
       p.shared_users / CAST(sa.users + sb.users - p.shared_users AS DOUBLE) AS jaccard
FROM p JOIN s sa ON sa.client = p.client AND sa.campaign_id = p.campaign_a
       JOIN s sb ON sb.client = p.client AND sb.campaign_id = p.campaign_b
"""

SITE_EXCLUSIVE_REACH_SQL = """
WITH p AS (SELECT DISTINCT client, campaign_id, user_id, site_id_dcm FROM impression WHERE user_id IS NOT NULL),
u AS (SELECT client, campaign_id, user_id, count(*) AS sites FROM p GROUP BY ALL),
c AS (SELECT client, campaign_id, count(*) AS campaign_users FROM u GROUP BY ALL)
SELECT p.client, p.campaign_id, p.site_id_dcm, count(*) AS users, count(*) FILTER (WHERE u.sites = 1) AS exclusive_users,
       c.campaign_users, count(*) FILTER (WHERE u.sites = 1) / CAST(c.campaign_users AS DOUBLE) AS exclusive_share
FROM p JOIN u ON p.client = u.client AND p.campaign_id IS NOT DISTINCT FROM u.campaign_id AND p.user_id = u.user_id
       JOIN c ON p.client = c.client AND p.campaign_id IS NOT DISTINCT FROM c.campaign_id
GROUP BY p.client, p.campaign_id, p.site_id_dcm, c.campaign_users
"""

ROBOT_USER_DETECTION_SQL = """
WITH e AS (SELECT client, user_id, event_time FROM impression WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
w AS (SELECT client, user_id, count(*) OVER (PARTITION BY client, user_id ORDER BY event_time
                                            RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS n FROM e)
SELECT m.client, m.user_id, m.max_per_minute, t.impressions, t.first_seen, t.last_seen
FROM (SELECT client, user_id, max(n) AS max_per_minute FROM w GROUP BY ALL HAVING max(n) > {limit}) m
JOIN (SELECT client, user_id, count(*) AS impressions, min(event_time) AS first_seen, max(event_time) AS last_seen
      FROM e GROUP BY ALL) t ON t.client = m.client AND t.user_id = m.user_id
"""
