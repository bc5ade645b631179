"""Connected components: over a table of links in Spark, and over arrays inside one task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(vertex, component) of every vertex of ``links`` (long columns a and b).

    ``component`` is the smallest vertex of the component. Links of a vertex to itself and repeated
    links do no harm; a vertex without any other link isn't returned, and no links give no rows.

    In each round every vertex joins the first vertex among itself and its neighbours, and the
    links between the merged groups remain, until none is left. The order is by number at first,
    which merges stars at once, and random after that, which halves chains; so the rounds grow
    with the logarithm of the longest chain. Only sums and minimums gather at a vertex.
    """
    spark = links.sparkSession
    edges = _between(links.select("a", "b"), F.col("a"), F.col("b"))
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        def order(v, n=len(rounds)):
            return F.struct((F.xxhash64(F.lit(n), v) if n else v).alias("rank"), v.alias("v"))
        ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        joins = ends.groupBy("a").agg(F.min(order(F.col("b"))).alias("m")).select(
            F.col("a").alias("vertex"), F.least(F.col("m"), order(F.col("a")))["v"].alias("into"))
        joins = checkpointed(joins, spark)
        left, right = (joins.select(F.col("vertex").alias(c), F.col("into").alias(f"into_{c}")) for c in "ab")
        edges = _between(edges.join(left, "a").join(right, "b"), F.col("into_a"), F.col("into_b"))
        rounds.append(joins)
    if not rounds:
        return edges.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
    groups = rounds.pop()
    while rounds:  # follow each vertex through the rounds, from the last one back
        later = groups.select(F.col("vertex").alias("into"), F.col("into").alias("last"))
        groups = rounds.pop().join(later, "into", "left").select("vertex", F.coalesce("last", "into").alias("into"))
    groups = checkpointed(groups, spark)
    smallest = groups.groupBy("into").agg(F.min("vertex").alias("component"))
    return groups.join(smallest, "into").select("vertex", "component")


def _between(df: DataFrame, a, b) -> DataFrame:
    """The distinct links between different vertices, each once, kept in the shared folder."""
    pairs = df.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).filter("a < b").distinct()
    return checkpointed(pairs, df.sparkSession)


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join, in place, the groups of the rows a[i] and b[i]; a group's label is its first row.

    Every row's label must be the first row of its group, as after ``labels = np.arange(n)``.
    """
    while True:
        la, lb = labels[a], labels[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels[:] = up
