"""Connected components of a graph held as a table of links, without gathering any component in one task.

Links are rewritten by alternating "star" steps until every node points at the smallest node of its
component: each step takes the minimum over a node's neighbours with an aggregate that combines
map-side, then joins it back, so a node with very many links is never one group.  The number of steps
grows with the logarithm of a component's size, not with its diameter.  Every step is written to the
shared checkpoint folder, which cuts lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import materialize


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _star(pairs: DataFrame, keep_larger: bool) -> DataFrame:
    """Link the neighbours of each node ``u`` to the smallest of them and ``u``; ``pairs`` holds (u, v)."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = pairs.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")) if keep_larger else joined
    links = moved.select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not keep_larger:
        links = links.unionByName(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return links.where(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``links``.

    ``links`` has two columns of one orderable type, one row per link in either direction.  Rows with a
    null end are left out, and so are nodes linked to nothing but themselves.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges = materialize(edges.distinct(), "links")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
        )
        larger = _star(both, keep_larger=True)
        downward = larger.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        edges = materialize(_star(downward, keep_larger=False), "links")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
