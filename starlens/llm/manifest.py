"""Merkle manifest of a dataset: one root hash for all rows, and a proof for each of them.

Rows form one tree for each group, and the groups' roots form the tree above
them. Every 16 nodes in a row have one parent. Aligned blocks of 256 nodes each
keep a level as one string of hex digests: substrings of fixed width hash into
the parents, and what flanks a node in its substring are its siblings. The tops
of the blocks are the nodes of the next stage, until each tree has one left. So
no task holds more than one block, however large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.operators.running import running_totals
from starlens.plans.workspace import materialize

#: Nodes with one parent, and nodes in a block: a block rises by two levels.
FAN = 16
BLOCK = FAN * FAN
DIGEST = 64
NO_SIBLINGS = "array<struct<left: string, right: string>>"


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256 in hex of a row's values, each written as its byte count, a colon and its text, or - for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _runs(level: Column) -> Column:
    """A level's digests in strings of 16, the last one shorter."""
    width = FAN * DIGEST
    return F.transform(F.sequence(F.lit(0), F.floor((F.length(level) - 1) / width)),
                       lambda i: F.substring(level, (i * width + 1).cast("int"), F.lit(width)))


def _parents(runs: Column) -> Column:
    return F.array_join(F.transform(runs, lambda r: F.sha2(r, 256)), "")


def build_levels(nodes: DataFrame) -> list[DataFrame]:
    """The stages of all trees from ``nodes`` (tree, place, digest, member) up, a row for each block.

    ``place`` counts a tree's nodes from 0. Each stage has (tree, block, members,
    runs, upper_runs, top); runs are null where a tree has no such level.
    """
    stages = []
    while True:
        members = F.array_sort(F.collect_list(F.struct("place", "digest", "member"))).alias("members")
        blocks = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block")).agg(members)
        # every block but a tree's first shows that the tree is larger than a block
        many = [(F.col("block") > 0) | (F.size("members") > n) for n in (1, FAN)]
        blocks = (blocks.withColumn("level", F.array_join(F.transform("members", lambda m: m["digest"]), ""))
                  .withColumn("runs", F.when(many[0], _runs(F.col("level"))))
                  .withColumn("upper", _parents(F.col("runs")))
                  .withColumn("upper_runs", F.when(many[1], _runs(F.col("upper"))))
                  .withColumn("top", F.coalesce(_parents(F.col("upper_runs")), "upper", "level")))
        blocks = materialize(blocks.select("tree", "block", "members", "runs", "upper_runs", "top"))
        stages.append(blocks)
        if blocks.where("block > 0").isEmpty():
            return stages
        nodes = blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("digest"),
                              F.lit(None).cast("string").alias("member"))


def _siblings(runs: Column, at: Column) -> Column:
    """What flanks node ``at`` in its run, as a list of one; an empty list without such a level."""
    run, before = runs[F.floor(at / FAN).cast("int")], ((at % FAN) * DIGEST).cast("int")
    sides = F.struct(F.substring(run, F.lit(1), before).alias("left"),
                     F.substring(run, before + DIGEST + 1, F.lit(FAN * DIGEST)).alias("right"))
    return F.when(runs.isNull(), F.array().cast(NO_SIBLINGS)).otherwise(F.array(sides))


def sibling_paths(stages: list[DataFrame], above: DataFrame) -> DataFrame:
    """(tree, place, digest, member, path, and what else ``above`` holds) of every node that the stages began with.

    ``path`` lists the siblings level by level. ``above`` gives each (tree, block 0) the path over the tree's root.
    """
    shared = [c for c in above.columns if c not in ("tree", "block", "path")]
    for blocks in reversed(stages):
        def with_path(member: Column) -> Column:
            at = member["place"] % BLOCK
            path = F.concat(_siblings(F.col("runs"), at), _siblings(F.col("upper_runs"), F.floor(at / FAN)), F.col("path"))
            return F.struct(member["place"].alias("block"), member["digest"].alias("digest"),
                            member["member"].alias("member"), path.alias("path"))

        found = blocks.join(above, ["tree", "block"]).select(
            "tree", *shared, F.explode(F.transform("members", with_path)).alias("node"))
        above = found.select("tree", "node.*", *shared)
    return above.withColumnRenamed("block", "place")


def fold(digest: Column, path: Column) -> Column:
    """The root that a node's digest and its siblings give."""
    return F.aggregate(path, digest, lambda node, s: F.sha2(F.concat(s["left"], node, s["right"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all siblings, in order."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def merkle_proofs(rows: DataFrame, group: str, order: str, digest: str, member: Sequence[str] = ()) -> DataFrame:
    """(``order``, ``member`` columns, leaf, subroot, root, path) of every row.

    Rows with equal ``group`` form a tree, in ascending ``order``; groups follow
    each other by their UTF-8 bytes, null first. Rows equal in ``order`` follow
    by ``digest``, and those without it come first. No rows give no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # '-' sorts before '='
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"),
                         F.struct(F.col(order), *member).alias("member"))
    stages = build_levels(running_totals(leaves, ["tree"], ["order", "digest"], 1, "place"))
    subroots = stages[-1].select(F.lit("").alias("tree"), F.col("tree").alias("member"), F.col("top").alias("digest"))
    over = build_levels(running_totals(subroots, [], ["member"], 1, "place"))
    start = over[-1].select("tree", "block", F.array().cast(NO_SIBLINGS).alias("path"), F.col("top").alias("root"))
    groups = sibling_paths(over, start).select(
        F.col("member").alias("tree"), F.lit(0).cast("long").alias("block"), "path", F.col("digest").alias("subroot"), "root")
    return sibling_paths(stages, groups).select("member.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
