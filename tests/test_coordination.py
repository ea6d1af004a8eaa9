"""Coordinated users: planted groups are found, busy loners are not, and the core equals plain peeling."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from adstar.plans.coordination import coordinated_robot_groups, dense_core
from adstar.sources.tables import Tables

MINUTE = 60_000_000
IMPRESSION = "client string, user_id string, site_id_dcm long, event_time long"


def test_planted_groups_are_found(spark):
    """Made-up traffic: two groups on fixed tours, busy users on one popular site, and casual users."""
    draw = random.Random(2)
    rows = []
    for group, size in (("x", 6), ("y", 4)):
        tour = [(draw.randrange(50), draw.randrange(10_000)) for _ in range(12)]
        for k in range(size):
            rows += [("c", f"{group}{k}", site, minute * MINUTE + draw.randrange(MINUTE)) for site, minute in tour]
            rows += [("c", f"{group}{k}", draw.randrange(50), draw.randrange(10_000) * MINUTE) for _ in range(4)]
    for k in range(5):
        rows += [("c", f"busy{k}", 1, draw.randrange(10_000) * MINUTE) for _ in range(2_000)]
    rows += [("c", f"user{draw.randrange(3_000)}", draw.randrange(50), draw.randrange(10_000) * MINUTE) for _ in range(9_000)]
    rows += [("c", f"fan{k}", 3, minute * MINUTE) for k in range(60) for minute in range(8)]  # a crowd
    rows += [("c", None, 1, 1), ("c", "x0", None, 1), ("c", "x0", 1, None), *rows[:40]]
    frames = {"impression": spark.createDataFrame(rows, IMPRESSION)}
    found = coordinated_robot_groups(spark, Tables(spark, frames=frames), crowd=50).collect()
    assert {(r["robot_group"], r["user_id"], r["group_users"]) for r in found} == {("x0", f"x{k}", 6) for k in range(6)} | {("y0", f"y{k}", 4) for k in range(4)}
    assert all(r["meetings"] >= 12 and 0.5 <= r["share"] <= 1 for r in found)


def test_core_equals_plain_peeling(spark):
    draw = random.Random(3)
    left = {(f"u{draw.randrange(40)}", draw.randrange(60)) for _ in range(330)}
    places = defaultdict(int)
    for user, _ in left:
        places[user] += 1
    df = spark.createDataFrame([("c", u, p, places[u]) for u, p in left], "client string, user_id string, place long, places long")
    while True:
        by_place, by_user = defaultdict(set), defaultdict(set)
        for u, p in left:
            by_place[p].add(u)
            by_user[u].add(p)
        weak = {(u, p) for u, p in left if len(by_place[p]) < 4 or len(by_user[u]) < 4 or len(by_user[u]) < 0.6 * places[u]}
        if not weak:
            break
        left -= weak
    found = {(r["user_id"], r["place"]) for r in dense_core(df, company=4, meetings=4, share=0.6).collect()}
    assert found == left and left


def test_no_impressions(spark):
    empty = Tables(spark, frames={"impression": spark.createDataFrame([], IMPRESSION)})
    assert coordinated_robot_groups(spark, empty).count() == 0
