"""Packing: optimal length buckets with token-budget batches.

Sequences of like length are padded to the same bound and share a batch. The
bounds come from dynamic programming over the histogram of all lengths, so no
other choice of as many buckets pads less.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.running import running_totals
from starlens.plans.workspace import materialize


def best_bounds(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Ascending upper bounds of at most ``buckets`` buckets that need the least padding in total."""
    lengths = np.array(sorted(histogram), np.int64)
    count = np.cumsum([0, *(histogram[n] for n in lengths)])
    tokens = np.cumsum([0, *(histogram[n] * n for n in lengths)])
    least = np.where(np.arange(len(lengths) + 1) == 0, 0.0, np.inf)  # by how many lengths are covered
    choices = []
    for _ in range(min(buckets, len(lengths))):
        following, choice = np.full(len(least), np.inf), np.zeros(len(least), int)
        for end in range(1, len(least)):
            cost = least[:end] + lengths[end - 1] * (count[end] - count[:end]) - (tokens[end] - tokens[:end])
            choice[end] = cost.argmin()
            following[end] = cost[choice[end]]
        least = following
        choices.append(choice)
    bounds, end = [], len(lengths)
    for choice in reversed(choices):
        bounds.append(int(lengths[end - 1]))
        end = choice[end]
    return bounds[::-1]


def pack_by_length(lengths: DataFrame, max_length: int = 2048, buckets: int = 16,
                   token_budget: int = 65_536) -> DataFrame:
    """Deal sequences into batches of at most ``token_budget`` tokens, padding included.

    ``lengths`` has (doc_id, n_tokens). A document longer than ``max_length``
    becomes several sequences, none of its tokens left out. Returns (doc_id,
    part, start, length, padded_length, batch, slot): tokens ``start`` to
    ``start + length`` of the document are row ``slot`` of batch ``batch`` among
    those padded to ``padded_length``. Documents without tokens, null counts
    included, have one sequence of length 0; rows that repeat a doc_id, or have
    none, are packed like others.
    """
    if token_budget < max_length:
        raise ValueError("token_budget must hold a sequence of max_length")
    lengths = materialize(lengths.select("doc_id", "n_tokens"))  # counting tokens is dear, and three steps read them
    total = F.coalesce(F.col("n_tokens"), F.lit(0))
    last_part = F.greatest(F.ceil(total / max_length).cast("int") - 1, F.lit(0))
    sequences = (lengths.select("doc_id", total.alias("total"), F.explode(F.sequence(F.lit(0), last_part)).alias("part"))
                 .select("doc_id", "part", (F.col("part") * F.lit(max_length).cast("long")).alias("start"), "total")
                 .select("doc_id", "part", "start", F.least(F.col("total") - F.col("start"), F.lit(max_length))
                         .cast("int").alias("length")))
    # at most max_length + 1 rows
    histogram = {r["length"]: r["count"] for r in sequences.groupBy("length").count().collect()}
    bounds = best_bounds(histogram, buckets) or [0]
    padded = F.least(*[F.when(F.col("length") <= b, F.lit(b)) for b in bounds], F.lit(None).cast("int"))
    numbered = running_totals(sequences.withColumn("padded_length", padded)
                              .withColumn("_mixed", F.xxhash64("doc_id", "part")),
                              ["padded_length"], ["_mixed", "doc_id", "part"], name="_row")
    room = F.floor(F.lit(token_budget) / F.greatest("padded_length", F.lit(1)))
    return numbered.select("doc_id", "part", "start", "length", "padded_length",
                           F.floor(F.col("_row") / room).alias("batch"), (F.col("_row") % room).alias("slot"))
