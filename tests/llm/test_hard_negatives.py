"""Hard negatives against comparing every anchor with every row."""

from fractions import Fraction
from math import floor, isfinite

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstar.llm import hard_negatives
from adstar.llm.hard_negatives import mine_hard_negatives, products
from adstar.llm.tables import read

SCHEMA = "vec_id long, embedding array<float>, label int, extra string, id string, row string"


def expected(rows, is_anchor):
    best = {}
    for i, vector, label, *_ in rows:
        if None in (i, label, vector) or any(x is None or not isfinite(x) for x in vector):
            continue
        whole = [floor(Fraction(float(np.float32(x))) * 256) for x in vector]
        best[i] = min(best.get(i, (label, vector, whole)), (label, vector, whole))
    out = set()
    for a, (label, _, v) in best.items():
        if not is_anchor(a):
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, own == label) for i, (own, _, w) in best.items() if i != a and len(w) == len(v))
        for p, positive, same in [s for s in scored if s[2]][:5]:
            hard = [(i, -s) for s, i, same in scored if not same and 30 * -p <= 100 * -s <= 90 * -p]
            out |= {(a, positive, k, i, -p, s) for k, (i, s) in enumerate(hard[:10], 1)}
    return out


def random_rows(n, size, seed, spread=1.0):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(4, size))
    vectors = centres[rng.integers(0, 4, n)] + spread * rng.normal(size=(n, size))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return [(k, [float(x) for x in np.float32(v)], int(rng.integers(0, 3)), "x", "y", "z") for k, v in enumerate(vectors)]


@pytest.mark.parametrize("spread", [0.1, 1.0])
def test_equals_comparing_all_rows(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 200)  # several blocks of anchors
    rows = random_rows(700, 8, 3, spread)
    rows += rows[:60]  # repeated rows
    rows += [(1000 + k, rows[k][1], 1, None, None, None) for k in range(50)]  # ties
    rows += [(2000, None, 1, "", "", ""), (2010, [1.0, None] * 4, 1, "", "", ""), (2020, [float("nan")] * 8, 1, "", "", "")]
    rows += [(2030, [float("inf")] * 8, 1, "", "", ""), (2040, rows[0][1], None, "", "", ""), (None, rows[0][1], 1, "", "", "")]
    rows += [(2050, [0.0] * 8, 1, "", "", ""), (2060, [], 1, "", "", ""), (2070, [0.5, 0.5], 1, "", "", ""), (2080, [0.5, 0.4], 2, "", "", "")]
    rows += [(10, [0.1] * 8, 2, "", "", "")]  # a second row under one id
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = [tuple(r) for r in mine_hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows, lambda i: i % 10 == 0)


def test_empty_table(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_products_are_exact_at_any_size():
    for scale in (1, 1 << 20, 1 << 40):
        a = np.floor(np.random.default_rng(1).normal(size=(3, 4)) * scale)
        want = [[max(-(1 << 63), min((1 << 63) - 1, sum(int(x) * int(y) for x, y in zip(r, s)))) for s in a] for r in a]
        assert products(a, a).tolist() == want


def test_embeddings_table(spark, odd):
    table = read(spark, odd, "embeddings")
    rows = [tuple(r) for r in table.select("vec_id", "embedding", "label").collect()]
    found = {tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 50 == 0).collect()}
    assert found == expected(rows, lambda i: i % 50 == 0)
