"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.session import checkpoint_root, tasks_for


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges (a, b)`` with the smallest node it reaches:
    ``id, component``. Nodes without an edge to another node are absent, and so
    are edges with a NULL end.

    Alternates two star contractions: each node hands its larger neighbours, then
    its smaller ones, to the smallest neighbour it knows. The number of rounds
    grows with the logarithm of the longest chain, and the edge table never grows,
    so its first size settles how many tasks a round takes. Each round is checkpointed,
    so a lost executor costs at most one round."""
    checkpoint_root(edges.sparkSession)
    stars = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .distinct().checkpoint()
    )
    tasks = tasks_for(stars)
    stars = stars.coalesce(tasks)
    while True:
        sides = stars.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            stars.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
        )
        smallest = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        raised = (
            sides.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct().coalesce(tasks)
        )
        roots = raised.groupBy("hi").agg(F.min("lo").alias("m")).coalesce(tasks)
        stars = (
            raised.join(roots, "hi").where(F.col("lo") != F.col("m"))
            .select(F.col("lo").alias("hi"), F.col("m").alias("lo"))
            .unionByName(roots.select("hi", F.col("m").alias("lo")))
            .distinct().coalesce(tasks).checkpoint()
        )
        inner = stars.join(stars.select(F.col("lo").alias("hi")).distinct(), "hi", "left_semi")
        if inner.isEmpty():
            break
    # Every edge now leads from a node to a root, and no root has a smaller neighbour.
    members = stars.select(F.col("hi").alias("id"), F.col("lo").alias("component"))
    return members.unionByName(members.select(F.col("component").alias("id"), "component").distinct())
