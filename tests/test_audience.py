import collections

import pytest
from pyspark.sql import functions as F

from adstar.plans import audience as A
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (A.campaign_reach_exact, A.CAMPAIGN_REACH_EXACT_SQL),
    (A.frequency_distribution, A.FREQUENCY_DISTRIBUTION_SQL),
    (A.frequency_cap_breaches, A.FREQUENCY_CAP_BREACHES_SQL),
    (A.user_sessions, A.USER_SESSIONS_SQL),
    (A.new_vs_returning_users, A.NEW_VS_RETURNING_USERS_SQL),
    (A.campaign_audience_overlap, A.CAMPAIGN_AUDIENCE_OVERLAP_SQL),
    (A.site_exclusive_reach, A.SITE_EXCLUSIVE_REACH_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audience_query_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_matches_sql(query(spark, path), sql, path)


def test_frequency_cap_with_low_cap(spark, sf001):
    df = A.frequency_cap_breaches(spark, sf001, cap=1)
    assert_matches_sql(df, A.FREQUENCY_CAP_BREACHES_SQL.replace("> 20", "> 1"), sf001)


@pytest.mark.parametrize("limit", [1, 2, 60])
def test_robot_detection_matches_sliding_window_sql(spark, sf001, limit):
    df = A.robot_user_detection(spark, sf001, limit=limit)
    assert_matches_sql(df, A.ROBOT_USER_DETECTION_SQL.format(limit=limit), sf001)


def test_sessions_split_on_gaps_over_thirty_minutes(spark):
    m = 60_000_000
    rows = [
        ("c", "u", 0, 1), ("c", "u", 30 * m, 2), ("c", "u", 60 * m, 1),  # gaps of exactly 30 minutes join
        ("c", "u", 90 * m + 1, 3),  # a gap just over 30 minutes starts a session
        ("c", "u", 90 * m + 1, None),  # equal times share a session; null campaign not counted
        ("c", "v", 59 * m, 5), ("c", "v", 61 * m, 5),  # crosses an hour boundary
    ]
    df = spark.createDataFrame(rows, "client string, user_id string, event_time long, campaign_id long")
    out = sorted(tuple(r) for r in A.sessionize(df, ["client", "user_id"], "event_time", "campaign_id").collect())
    assert out == [("c", "u", 0, 60 * m, 3, 2), ("c", "u", 90 * m + 1, 90 * m + 1, 2, 1), ("c", "v", 59 * m, 61 * m, 2, 1)]


def test_reach_approx_is_exact_below_100_and_close_above(spark, sf001):
    approx = {
        (r["client"], r["event_date"], r["campaign_id"]): r for r in A.campaign_reach_approx(spark, sf001).collect()
    }
    _, rows = duckdb_rows(
        f"SELECT client, {A._UTC_DATE_SQL} AS d, campaign_id, count(DISTINCT user_id), count(*) FROM impression "
        "WHERE user_id IS NOT NULL GROUP BY ALL",
        sf001,
    )
    assert len(rows) == len(approx)
    for client, d, camp, users, n in rows:
        r = approx[(client, d, camp)]
        assert r["impressions"] == n
        assert r["approx_users"] == users if users < 100 else abs(r["approx_users"] - users) <= 0.05 * users


def test_reach_approx_relative_error_at_scale(spark):
    users = spark.range(0, 400_000).select((F.col("id") % 4).alias("g"), F.col("id").cast("string").alias("u"))
    est = users.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("u", A.HLL_LG_K)).alias("e")).collect()
    for r in est:
        assert abs(r["e"] - 100_000) <= 0.05 * 100_000


def test_overlap_approx_within_tolerance(spark, sf001):
    exact = {
        (r["client"], r["campaign_a"], r["campaign_b"]): r["jaccard"]
        for r in A.campaign_audience_overlap(spark, sf001).collect()
    }
    approx = {
        (r["client"], r["campaign_a"], r["campaign_b"]): r for r in A.campaign_overlap_approx(spark, sf001).collect()
    }
    keys = set(exact) | set(approx)
    good = sum(1 for k in keys if abs(exact.get(k, 0.0) - (approx[k]["approx_jaccard"] if k in approx else 0.0)) <= 0.05)
    assert good >= 0.95 * len(keys)


def test_overlap_approx_estimates_large_audiences(spark):
    # Two campaigns of 20,000 users sharing 10,000: Jaccard 1/3, beyond the summary size.
    a = spark.range(0, 20_000).select(F.lit("c").alias("client"), F.lit(1).cast("long").alias("campaign_id"), F.col("id").cast("string").alias("user_id"))
    b = spark.range(10_000, 30_000).select(F.lit("c").alias("client"), F.lit(2).cast("long").alias("campaign_id"), F.col("id").cast("string").alias("user_id"))
    from adstar.sources.tables import Tables
    imp = a.unionByName(b)
    r = A.campaign_overlap_approx(spark, Tables(spark, frames={"impression": imp})).collect()
    assert len(r) == 1 and abs(r[0]["approx_jaccard"] - 1 / 3) <= 0.05
    assert r[0]["users_a"] == 20_000 and r[0]["users_b"] == 20_000


def test_overlap_estimate_counts_the_smallest_hashes_of_the_union(spark, sf0001):
    """The places of shared hashes give the same estimate as the merged summaries themselves."""
    k = 10
    imp = spark.read.parquet(f"{sf0001}/impression.parquet").select("client", "campaign_id", F.xxhash64("user_id").alias("h"), "user_id")
    hashes = collections.defaultdict(set)
    for client, campaign, h, _ in imp.dropna().distinct().collect():
        hashes[client, campaign].add(h)
    want = {}
    for (client, a), ha in hashes.items():
        for (other, b), hb in hashes.items():
            if client == other and a < b:
                union = sorted(set(sorted(ha)[:k]) | set(sorted(hb)[:k]))[:k]
                if both := sum(h in ha and h in hb for h in union):
                    want[client, a, b] = both / len(union)
    got = {(r[0], r[1], r[2]): r["approx_jaccard"] for r in A.campaign_overlap_approx(spark, sf0001, k).collect()}
    assert max(map(len, hashes.values())) > k and got == pytest.approx(want)


def test_identity_components_match_union_find(spark, sf001):
    _, rows = duckdb_rows(
        "SELECT DISTINCT client, user_id, partner1_id, partner2_id FROM impression WHERE user_id IS NOT NULL", sf001
    )
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    users = set()
    for client, user, p1, p2 in rows:
        u = (client, "u", user)
        users.add(u)
        find(u)
        if p1 is not None:
            union(u, (client, "p1", p1))
        if p2 is not None:
            union(u, (client, "p2", p2))
    members = collections.defaultdict(list)
    for u in users:
        members[find(u)].append(u[2])
    expected = {}
    for u in users:
        group = members[find(u)]
        expected[(u[0], u[2])] = (min(group, key=lambda s: s.encode()), len(group))
    got = {(r["client"], r["user_id"]): (r["identity"], r["identity_users"]) for r in A.user_identity_components(spark, sf001).collect()}
    assert got == expected


def test_heavy_hitters_meet_bounds(spark, sf001):
    from adstar.sources.tables import Tables
    base = Tables(spark, sf001).impression
    # A made-up user with many rows on top of the real ones.
    heavy = base.filter(F.col("client") == "orchard_mills").limit(1).withColumn("user_id", F.lit("heavy-user"))
    imp = base.unionByName(spark.createDataFrame(heavy.collect() * 50, base.schema))
    got = {(r["client"], r["user_id"]): r["est_impressions"] for r in A.heavy_hitter_users(spark, Tables(spark, frames={"impression": imp})).collect()}
    counts = imp.filter(F.col("user_id").isNotNull()).groupBy("client", "user_id").count().collect()
    totals = collections.Counter()
    for r in counts:
        totals[r["client"]] += r["count"]
    truth = {(r["client"], r["user_id"]): r["count"] for r in counts}
    assert ("orchard_mills", "heavy-user") in got
    for key, true in truth.items():
        if true > 0.002 * totals[key[0]]:
            assert key in got
    for key, est in got.items():
        n = totals[key[0]]
        assert truth[key] > 0.001 * n
        assert abs(est - truth[key]) <= 0.0005 * n


def test_frequent_items_error_bound_with_few_tracked(spark):
    from adstar.operators.sketches import frequent_items
    # Skewed made-up items: item i occurs 1000 // (i + 1) times, spread over partitions.
    rows = [("k", f"i{i}") for i in range(200) for _ in range(1000 // (i + 1))]
    df = spark.createDataFrame(rows, "key string, item string").repartition(4)
    out = {r["item"]: r for r in frequent_items(df, "key", "item", tracked=48, top=20).collect()}
    truth = collections.Counter(item for _, item in rows)
    assert {"i0", "i1", "i2"} <= set(out)
    for r in out.values():
        assert r["total"] == len(rows)
        assert abs(r["count"] - truth[r["item"]]) <= 2.7 * len(rows) / 48


def test_sample_keeps_whole_users(spark, sf001, workdir):
    sample = A.impression_sample(spark, sf001, rate=0.2, output_root=workdir)
    kept = {r["user_id"] for r in sample.filter(F.col("user_id").isNotNull()).select("user_id").distinct().collect()}
    _, rows = duckdb_rows("SELECT user_id, count(*) FROM impression WHERE user_id IS NOT NULL GROUP BY ALL", sf001)
    per_user = dict(rows)
    got = collections.Counter(r["user_id"] for r in sample.filter(F.col("user_id").isNotNull()).collect())
    assert all(got[u] == per_user[u] for u in kept)
    assert 0.15 < len(kept) / len(per_user) < 0.25


def test_sample_rate_over_many_users(spark):
    from adstar.sources.tables import Tables
    from adstar import schemas
    ids = spark.range(0, 200_000).select(F.col("id").cast("string").alias("user_id"))
    cols = [F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.schema("impression").fields if f.name != "user_id"]
    imp = ids.select("user_id", *cols, F.lit("c").alias("client"), F.lit("2026-03-02").alias("file_date"))
    imp = imp.select(*schemas.schema("impression", with_delivery=True).fieldNames())
    kept = A.impression_sample(spark, Tables(spark, frames={"impression": imp})).count()
    assert 0.008 * 200_000 <= kept <= 0.012 * 200_000


def _skewed_events(spark):
    """Made-up events: one very active user over three days and a few light users."""
    rows = []
    t = 1_700_000_000_000_000
    for i in range(30_000):
        # Mostly seconds apart, with an occasional pause of 31-50 minutes.
        t += 1_000_000 * (1 + (i * 7919) % 13) + (60_000_000 * (31 + i % 20) if i % 997 == 0 else 0)
        rows.append(("c", "hot", t, i % 5))
    for u in range(5):
        for j in range(4):
            rows.append(("c", f"light{u}", 1_700_000_000_000_000 + j * 2_000_000_000 * (u + 1), None))
    return rows


def _brute_sessions(rows, gap=1_800_000_000):
    out = []
    by_user = collections.defaultdict(list)
    for client, user, t, camp in rows:
        by_user[(client, user)].append((t, camp))
    for (client, user), evs in by_user.items():
        evs.sort()
        cur = None
        for t, camp in evs:
            if cur is None or t - cur[1] > gap:
                if cur:
                    out.append((client, user, cur[0], cur[1], cur[2], len(cur[3])))
                cur = [t, t, 0, set()]
            cur[1] = t
            cur[2] += 1
            if camp is not None:
                cur[3].add(camp)
        out.append((client, user, cur[0], cur[1], cur[2], len(cur[3])))
    return sorted(out)


def test_sessions_of_a_skewed_user_match_brute_force(spark):
    from adstar.operators.sessions import sessionize

    rows = _skewed_events(spark)
    df = spark.createDataFrame(rows, "client string, user_id string, event_time long, campaign_id long")
    got = sorted(tuple(r) for r in sessionize(df, ["client", "user_id"], "event_time", "campaign_id").collect())
    assert got == _brute_sessions(rows)


def test_busiest_minute_of_a_skewed_user_matches_brute_force(spark):
    from adstar.operators.sliding import max_events_in_window

    rows = _skewed_events(spark)
    df = spark.createDataFrame(rows, "client string, user_id string, event_time long, campaign_id long")
    got = {r["user_id"]: r["max_in_window"] for r in max_events_in_window(df, ["client", "user_id"], "event_time", 60_000_000).collect()}
    for user in {r[1] for r in rows}:
        times = sorted(r[2] for r in rows if r[1] == user)
        best, lo = 0, 0
        for hi, t in enumerate(times):
            while times[lo] <= t - 60_000_000:
                lo += 1
            best = max(best, hi - lo + 1)
        assert got[user] == best


def test_per_user_windows_are_partitioned_by_time_bucket(spark):
    from adstar.operators.sessions import sessionize
    from adstar.operators.sliding import max_events_in_window

    df = spark.createDataFrame(_skewed_events(spark)[:100], "client string, user_id string, event_time long, campaign_id long")
    plan = sessionize(df, ["client", "user_id"], "event_time", "campaign_id")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(client" in plan and "__b" in plan
    plan = max_events_in_window(df, ["client", "user_id"], "event_time", 60_000_000)._jdf.queryExecution().executedPlan().toString()
    assert "__bucket" in plan
