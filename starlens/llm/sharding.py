"""Sharding by a k-d tree over document metadata.

A node is split at the weighted median of the dimension in which its documents
spread widest, until the leaves reach the wanted bytes. Documents with like
metadata thus lie together, and all shards weigh nearly the same. Ties, such as
one source with a third of all rows, are split by the kept columns, then by doc_id:
keep a checksum of the text, and equal texts with like metadata share a shard unless its end falls among them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.running import running_totals
from starlens.plans.workspace import materialize


def text_position(column: str) -> Column:
    """A short text as a number in the same order, by its first six bytes; null as -1."""
    six = F.rpad(F.hex(F.substring(F.col(column).cast("binary"), 1, 6)), 12, "0")
    return F.coalesce(F.conv(six, 16, 10).cast("double"), F.lit(-1.0))


def kd_shards(documents: DataFrame, dimensions: Mapping[str, Column], size: Column,
              shards: int | None = None, target_bytes: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, kept columns, shard, slot) of every document.

    Give the number of ``shards`` or the ``target_bytes`` of each. ``size`` is
    a document's weight, 1 or more; ``dimensions`` are numeric, nulls lowest. Slots
    count from 0 in each shard by doc_id. Rows with equal or null doc_id are
    placed like others; an empty table gives no rows.
    """
    axes = list(dimensions)
    placed = materialize(documents.select("doc_id", size.cast("long").alias("size"), *keep, F.lit(0).alias("shard"), *[
        F.coalesce(c.cast("double"), F.lit(-math.inf)).alias(f"_{a}") for a, c in dimensions.items()]))
    extent = [f(F.when(F.col(f"_{a}") > -math.inf, F.col(f"_{a}"))).alias(f"{n}_{a}")
              for a in axes for n, f in (("lo", F.min), ("hi", F.max))]
    whole = placed.agg(F.sum("size").alias("size"), *extent).first()
    if shards is None:
        shards = max(1, math.ceil((whole["size"] or 0) / target_bytes))

    def width(row, axis: str) -> float:
        span = (whole[f"hi_{axis}"] or 0) - (whole[f"lo_{axis}"] or 0)
        return ((row[f"hi_{axis}"] or 0) - (row[f"lo_{axis}"] or 0)) / span if span else 0.0

    leaves = {0: shards}  # a node is named by its first shard; how many shards it still holds
    while max(leaves.values()) > 1:
        # one row for each node, at most as many as shards
        nodes = placed.groupBy("shard").agg(F.sum("size").alias("size"), *extent).collect()
        split = {r["shard"]: r for r in nodes if leaves[r["shard"]] > 1}
        if not split:
            break
        axis, cut, right = F.lit(0.0), F.lit(math.inf), F.col("shard")
        for node, row in split.items():
            here, left = F.col("shard") == node, leaves[node] // 2
            axis = F.when(here, F.col(f"_{max(axes, key=lambda a: width(row, a))}")).otherwise(axis)
            cut = F.when(here, F.lit(row["size"] * left / leaves[node])).otherwise(cut)
            right = F.when(here, F.lit(node + left)).otherwise(right)
        ranked = running_totals(placed.withColumn("_axis", axis), ["shard"], ["_axis", *keep, "doc_id"], F.col("size"))
        beyond = F.col("before") + F.col("size") / 2 > cut
        placed = materialize(ranked.withColumn("shard", F.when(beyond, right).otherwise(F.col("shard")))
                             .drop("_axis", "before"))
        leaves = {k: v for n, m in leaves.items() for k, v in ((n, m // 2), (n + m // 2, m - m // 2)) if v}
    return running_totals(placed.select("doc_id", "size", *keep, "shard"), ["shard"], ["doc_id", *keep], name="slot")
