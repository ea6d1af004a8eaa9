"""Connected components of any graph given as a table of edges, by contraction.

Each round every node picks the neighbour (or itself) that comes first in an order, nodes
that picked the same one are merged, and the edges are redrawn between what is left. The
first order is that of the ids, which folds stars around their smallest node at once; later
orders are random, so that long chains lose a constant share of their nodes each round and
the number of rounds grows with the logarithm of the longest path. It has no fixed limit:
rounds end when no edge is left. Picking is a grouped minimum, so a node with very many
neighbours is folded before it is shuffled. Every round is written below the checkpoint
folder; a lost executor repeats its tasks of one round, not the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstar.config import run_folder


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node with an edge; the component is its smallest node.

    Edges with a null end and edges from a node to itself connect nothing; repeated edges
    and either direction count once.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    left = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).filter("a != b").distinct()
    kind = left.schema["a"].dataType
    picks: list[DataFrame] = []
    while True:
        left.write.parquet(path := f"{folder}/edges-{len(picks)}")
        left = spark.read.schema(left.schema).parquet(path)
        if left.isEmpty():
            break
        order = (lambda c: F.lit(0)) if not picks else (lambda c, n=len(picks): F.xxhash64(c, F.lit(n)))
        ends = left.union(left.select("b", "a")).select("a", F.struct(order("b").alias("o"), F.col("b").alias("node")).alias("to"))
        pick = ends.groupBy("a").agg(F.min("to").alias("to")).select(
            F.col("a").alias("node"),
            F.least("to", F.struct(order("a").alias("o"), F.col("a").alias("node")))["node"].alias("pick"),
        )
        pick.write.parquet(path := f"{folder}/picks-{len(picks)}")
        pick = spark.read.schema(pick.schema).parquet(path)
        picks.append(pick)
        left = (
            left.join(pick.select(F.col("node").alias("a"), F.col("pick").alias("pa")), "a")
            .join(pick.select(F.col("node").alias("b"), F.col("pick").alias("pb")), "b")
            .filter("pa != pb")
            .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
            .distinct()
        )
    if not picks:
        return spark.createDataFrame([], f"node {kind.simpleString()}, component {kind.simpleString()}")
    # Follow each node's picks; a node that no longer had edges in a round kept its label.
    labels = picks[0].withColumnRenamed("pick", "label")
    for pick in picks[1:]:
        labels = labels.join(pick.withColumnRenamed("node", "label"), "label", "left").select(
            "node", F.coalesce("pick", "label").alias("label")
        )
    labels.write.parquet(path := f"{folder}/labels")
    labels = spark.read.schema(labels.schema).parquet(path)
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")
