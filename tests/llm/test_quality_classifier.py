"""Quality classifier: held-out accuracy, updates against their formula, and odd rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from adstar.llm import quality_classifier as Q
from adstar.llm.tables import read

GOOD = "the river runs past a quiet mill and on to the sea where boats wait for wind".split()
BAD = "click here buy now !!! free $$$ offer win cash ### limited deal".split()


def made_up(n, seed=1):
    """(id, text, label) with a few words of the other kind; made up for the test."""
    draw = random.Random(seed)
    rows = []
    for k in range(n):
        label = int(draw.random() < 0.7)
        own, other = (GOOD, BAD) if label else (BAD, GOOD)
        rows.append((k, " ".join(draw.choice(own if draw.random() < 0.8 else other) for _ in range(draw.randint(5, 60))), label))
    return rows


def test_held_out_documents_are_told_apart(spark):
    df = spark.createDataFrame(made_up(1500), "doc_id long, text string, label int").repartition(7)
    weights = Q.train(df.filter(~Q.held_out()), shard=300)
    tested = Q.score(df.filter(Q.held_out()), weights).join(df, "doc_id").collect()
    right = sum((r["score"] >= 0.5) == (r["label"] == 1) for r in tested)
    assert len(tested) > 200 and right >= 0.95 * len(tested)


def test_training_is_repeatable(spark):
    df = spark.createDataFrame(made_up(300), "doc_id long, text string, label int")
    first, second = (Q.train(df.repartition(k), shard=100) for k in (2, 5))
    assert (first == second).all()


def test_updates_follow_their_formula():
    examples = [(Q.n_grams(t.encode()), label) for _, t, label in made_up(20)]
    z, n = {}, {}

    def weight(g):
        if abs(z.get(g, 0.0)) <= Q.L1:
            return 0.0
        return -(z[g] - math.copysign(Q.L1, z[g])) / ((Q.BETA + math.sqrt(n[g])) / Q.ALPHA + Q.L2)

    for _ in range(2):
        for grams, label in examples:
            used = {int(g): weight(int(g)) for g in grams}
            x = 1 / math.sqrt(len(grams))
            slope = (1 / (1 + math.exp(-sum(used.values()) * x)) - label) * x
            for g, w in used.items():
                old = n.get(g, 0.0)
                n[g] = old + slope**2
                z[g] = z.get(g, 0.0) + slope - (math.sqrt(n[g]) - math.sqrt(old)) / Q.ALPHA * w
    learned = Q.learn(examples, passes=2)
    assert np.allclose([learned[g] for g in z], [weight(g) for g in z])
    assert set(np.flatnonzero(learned)) <= set(z)


def test_odd_rows(spark):
    texts = [(1, None), (2, ""), (3, " "), (4, "\x00"), (5, "word " * 100_000), (6, "twice"), (6, "twice"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "a", "b") for i, t in texts], "doc_id long, text string, score string, label string")
    weights = Q.train(spark.createDataFrame([*made_up(50), (99, None, 1), (98, "no label", None), (None, "no id", 0)], "doc_id long, text string, label int"))
    rows = Q.score(docs, weights).collect()
    assert len(rows) == len(texts) and all(0 <= r["score"] <= 1 for r in rows)
    assert len({r["score"] for r in rows if r["doc_id"] in (1, 2, 3)}) == 1
    assert Q.score(docs.limit(0), weights).count() == 0


def test_without_labels_every_text_scores_one_half(spark):
    none = spark.createDataFrame([], "doc_id long, text string, label int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert [r["score"] for r in Q.score(docs, Q.train(none)).collect()] == [0.5]


def test_number_of_labels_is_bounded(spark):
    df = spark.createDataFrame(made_up(90), "doc_id long, text string, label int")
    chosen = [sorted(map(tuple, Q.labelled_documents(df.repartition(k).drop("label"), df.repartition(k), most=40).collect())) for k in (1, 4)]
    assert len(chosen[0]) == 40 and chosen[0] == chosen[1]


def test_labelled_documents(spark, sf001):
    """Low-quality documents of the sample tables score below the others."""
    scored = Q.quality_scores(spark, sf001).filter("held_out").join(read(spark, sf001, "labels"), "doc_id").filter(F.col("quality").isNotNull())
    rows = [(r["score"], r["quality"]) for r in scored.collect()]
    good, bad = ([s for s, q in rows if q == k] for k in (1, 0))
    assert sum(g > b for g in good for b in bad) >= 0.95 * len(good) * len(bad)
