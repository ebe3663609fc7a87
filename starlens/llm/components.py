"""Connected components of a graph in a DataFrame, by alternating stars.

Each round hangs every vertex on its smallest neighbour, first for larger
neighbours, then for smaller ones. Rounds grow with the logarithm of a
component's size, and no neighbourhood is ever gathered in one place. The
joins are merge joins, and each half round is stored: Spark's driver neither
collects tables to broadcast nor plans more than half a round at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.plans.workspace import materialize


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """One half round over edges (a, b) with a > b; returns edges of the same kind."""
    both = edges.union(edges.select("b", "a")) if larger else edges
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    moved = both.join(least.hint("merge"), "a").where((F.col("b") > F.col("a")) if larger else (F.col("b") != F.col("least")))
    hung = moved.select(F.col("b").alias("a"), F.col("least").alias("b"))
    return (hung if larger else hung.union(least.select("a", "least"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component): the smallest vertex each one reaches, for all with a neighbour.

    ``edges`` has two long columns; direction, repeats and loops don't matter.
    """
    a, b = edges.columns
    ordered = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b").distinct()
    now, before = materialize(ordered), None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, now = state, materialize(_hang(_hang(now, True), False))
    roots = now.select(F.col("b").alias("vertex"), F.col("b").alias("component"))
    return now.select(F.col("a").alias("vertex"), F.col("b").alias("component")).union(roots).distinct()
