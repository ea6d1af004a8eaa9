"""Delivery levels against trying every division of the days."""

import math
import random
from collections import defaultdict
from itertools import combinations

import pytest

from adstar.plans.shifts import delivery_change_points, level_ends
from tests.oracle import duckdb_rows


def best_division(counts, totals):
    n = len(counts)
    found = []
    for k in range(n):
        for inner in combinations(range(n - 1), k):
            ends, start, value = [*inner, n - 1], 0, -2 * math.log(n) * k
            for end in ends:
                c, t = sum(counts[start : end + 1]), sum(totals[start : end + 1])
                value += c * math.log(c / t) if c else 0
                start = end + 1
            found.append((value, ends))
    top = max(v for v, _ in found)
    return min((e for v, e in found if v >= top - 1e-6), key=lambda e: (len(e), e))


def test_levels_equal_the_best_of_all_divisions():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randint(1, 9)
        totals = [draw.randint(1, 300) for _ in range(n)]
        counts = [round(t * draw.choice([0, 0.1, 0.5, 1])) for t in totals]
        assert level_ends(counts, totals) == best_division(counts, totals)


def test_a_planted_shift_is_dated():
    assert level_ends([10] * 6 + [40] * 5, [100] * 11) == [5, 10]


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_levels_of_the_tables(spark, request, folder):
    path = request.getfixturevalue(folder)
    _, rows = duckdb_rows("SELECT client, campaign_id, file_date, count(*) FROM impression GROUP BY ALL", path)
    totals, own = defaultdict(lambda: defaultdict(int)), defaultdict(dict)
    for client, campaign, date, n in rows:
        totals[client][date] += n
        own[client, campaign][date] = n
    expected = {}
    for (client, campaign), counts in own.items():
        dates = sorted(totals[client])
        counts, whole = [counts.get(d, 0) for d in dates], [totals[client][d] for d in dates]
        start, before = 0, None
        for end in level_ends(counts, whole):
            n = sum(counts[start : end + 1])
            share = n / sum(whole[start : end + 1])
            expected[client, campaign, dates[start]] = (dates[end], n, share, None if before is None else pytest.approx(share - before))
            start, before = end + 1, share
    found = {tuple(r)[:3]: tuple(r)[3:] for r in delivery_change_points(spark, path).collect()}
    assert found == expected
