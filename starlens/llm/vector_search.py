"""Nearest neighbours through learned partitions.

A bounded sample of the vectors becomes a neighbour graph, which is cut into
partitions of equal size with few neighbours apart. A softmax classifier learns
to tell a vector's partition; it places every vector in the index and sends each
query to its most probable partitions, as many as the wanted recall took on
sample vectors that the classifier had not seen. What lies there is ranked by
exact inner products.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors compared in one task: so many queries with so many candidates.
QUERY_BLOCK, CANDIDATE_BLOCK = 4096, 16_384


def usable(vector: Column) -> Column:
    """Whether a vector can take part: finite throughout and not zero."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Columns of each row's k largest scores, in no order."""
    return np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k]


def balanced_parts(neighbours: np.ndarray, vectors: np.ndarray, parts: int) -> np.ndarray:
    """Cut a neighbour graph into equal parts: halve along the widest direction, then swap vertices that gain by it."""
    part, todo = np.zeros(len(vectors), int), [(np.arange(len(vectors)), 0, parts)]
    rows = np.repeat(np.arange(len(vectors)), neighbours.shape[1])
    links = np.concatenate([np.stack([rows, neighbours.ravel()]), np.stack([neighbours.ravel(), rows])], axis=1)
    while todo:
        inside, first, count = todo.pop()
        if count == 1:
            part[inside] = first
            continue
        left = count // 2
        centred = vectors[inside] - vectors[inside].mean(axis=0)
        along = centred @ np.linalg.svd(centred, full_matrices=False)[2][0]
        side = np.zeros(len(vectors))
        side[inside] = -1.0
        side[inside[np.argsort(along)[len(inside) * left // count:]]] = 1.0
        a, b = links[:, (side[links[0]] != 0) & (side[links[1]] != 0)]
        for _ in range(20):
            pull = np.bincount(a, side[b], len(vectors))  # over 0: more neighbours on the right
            to_right, to_left = inside[side[inside] < 0], inside[side[inside] > 0]
            to_right, to_left = to_right[np.argsort(-pull[to_right])], to_left[np.argsort(pull[to_left])]
            n = min(len(to_right), len(to_left))
            swaps = np.count_nonzero(pull[to_right[:n]] - pull[to_left[:n]] > 2) // 2
            if not swaps:
                break
            side[to_right[:swaps]], side[to_left[:swaps]] = 1.0, -1.0
        todo += [(inside[side[inside] < 0], first, left), (inside[side[inside] > 0], first + left, count - left)]
    return part


@dataclasses.dataclass(frozen=True)
class Router:
    """The classifier, and to how many partitions a query goes."""

    weights: np.ndarray
    probes: int

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        logits = np.column_stack([vectors / np.linalg.norm(vectors, axis=1, keepdims=True), np.ones(len(vectors))])
        logits = logits @ self.weights
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def fit_router(sample: np.ndarray, parts: int, k: int, recall: float, steps: int = 300) -> Router:
    """Learn partitions from sample vectors; a tenth of them measure how many partitions the recall takes."""
    parts = max(1, min(parts, len(sample) // 50))
    held, rest = np.split(sample, [len(sample) // 10])
    if parts == 1:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1)
    near = np.concatenate([best(np.where(np.arange(len(rest)) == np.arange(lo, lo + len(b))[:, None], -np.inf, b @ rest.T), k)
                           for lo in range(0, len(rest), 1024) for b in [rest[lo:lo + 1024]]])
    part = balanced_parts(near, rest, parts)
    # a vector belongs with its neighbours: the target is how they and it spread over the partitions
    target = np.eye(parts)[part[near]].mean(axis=1) / 2 + np.eye(parts)[part] / 2
    x = np.column_stack([rest / np.linalg.norm(rest, axis=1, keepdims=True), np.ones(len(rest))])
    weights = np.zeros((x.shape[1], parts))
    speed, size = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = x.T @ (Router(weights, 1).chances(rest) - target) / len(rest)
        speed, size = 0.9 * speed + 0.1 * gradient, 0.99 * size + 0.01 * gradient ** 2
        weights = weights - 0.2 * (speed / (1 - 0.9 ** step)) / (np.sqrt(size / (1 - 0.99 ** step)) + 1e-8)
    router = Router(weights, parts)
    placed = router.chances(rest).argmax(axis=1)
    order = np.argsort(-router.chances(held), axis=1)
    turn = np.argsort(order, axis=1)  # when each partition's turn comes for a query
    needed = np.sort(np.take_along_axis(turn, placed[best(held @ rest.T, k)], axis=1).ravel())
    return Router(weights, int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1)


def nearest_in_block(queries: pd.DataFrame, candidates: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's k nearest candidates but itself, by inner product, ties to the smaller id."""
    names = ["query_id", "vec_id", "score"]
    if queries.empty or candidates.empty:
        return pd.DataFrame({n: [] for n in names})
    candidates = candidates.sort_values("vec_id", kind="stable")
    ids, vectors = candidates["vec_id"].to_numpy(), np.stack(candidates["vector"]).astype(float)
    # of equal vectors only the k + 1 smallest ids can be among a query's k nearest
    raw = np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, same = np.unique(raw, return_inverse=True)
    kept = pd.Series(same).groupby(same).cumcount().to_numpy() <= k
    ids, vectors = ids[kept], vectors[kept]
    found = []
    for lo in range(0, len(queries), 512):
        part = queries.iloc[lo:lo + 512]
        own, q = part["vec_id"].to_numpy(), np.stack(part["vector"]).astype(float)
        scores = np.where(ids == own[:, None], -np.inf, q @ vectors.T)
        least = np.partition(scores, -min(k, len(ids)), axis=1)[:, [-min(k, len(ids))]]
        row, col = np.nonzero((scores >= least - 1e-9 * np.abs(least)) & (scores > -np.inf))
        exact = np.einsum("ij,ij->i", q[row], vectors[col])  # rounds alike for equal vectors
        found.append(pd.DataFrame({"query_id": own[row], "vec_id": ids[col], "score": exact}))
    every = pd.concat(found).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return every.groupby("query_id").head(k)[names]


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, parts: int = 32, recall: float = 0.97,
                       sample_rows: int = 8192) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k nearest vectors found, itself left out.

    Both tables have (vec_id, vector). The router learns from at most
    ``sample_rows`` vectors, chosen by a hash of their id; every vector is indexed.
    Null and zero vectors, those with a null or non-finite component and those
    of another length than the sample's most frequent one take no part.
    """
    vectors, queries = (t.select("vec_id", "vector").where(usable(F.col("vector")) & F.col("vec_id").isNotNull())
                        for t in (vectors, queries))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()["vector"]
    width = int(sample.map(len).mode().iloc[0]) if len(sample) else 0
    vectors, queries = (t.where(F.size("vector") == width) for t in (vectors, queries))
    taken = [v for v in sample if len(v) == width]
    router = fit_router(np.stack(taken).astype(float), parts, k, recall) if taken else Router(np.zeros((1, 1)), 1)

    place = F.pandas_udf(lambda v: pd.Series(router.chances(np.stack(v)).argmax(axis=1)), "int")
    index = vectors.withColumn("part", place("vector"))
    # as many rows as partitions
    filled = {r["part"]: r["count"] for r in index.groupBy("part").count().collect()}
    sizes = np.array([filled.get(p, 0) for p in range(router.weights.shape[1])])

    def visit(v: pd.Series) -> pd.Series:
        order = np.argsort(-router.chances(np.stack(v)), axis=1)
        enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1  # a query and k others
        return pd.Series([o[:max(router.probes, n)] for o, n in zip(order, enough)])

    routed = queries.withColumn("part", F.explode(F.pandas_udf(visit, "array<int>")("vector")))
    asked = {r["part"]: r["count"] for r in routed.groupBy("part").count().collect()}

    def blocks(counts: dict[int, int], rows: int) -> Column:
        """How many blocks each partition's rows are dealt into."""
        known = [F.lit(x) for p, n in counts.items() for x in (p, -(-n // rows))]
        return F.coalesce(F.create_map(*known)[F.col("part")], F.lit(1)) if known else F.lit(1)

    def dealt(rows: DataFrame, own: str, own_blocks: Column, other: str, other_blocks: Column) -> DataFrame:
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), own_blocks).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), other_blocks - 1)))
                .groupBy("part", "asking", "answering"))

    asking, answering = blocks(asked, QUERY_BLOCK), blocks(filled, CANDIDATE_BLOCK)
    found = (dealt(routed, "asking", asking, "answering", answering)
             .cogroup(dealt(index, "answering", answering, "asking", asking))
             .applyInPandas(lambda q, c: nearest_in_block(q, c, k), "query_id long, vec_id long, score double"))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
