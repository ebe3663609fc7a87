"""Exact quantiles and medians that scale.

A first pass counts how many values lie in each of a few thousand ranges of
size. That tells in which ranges the wanted ranks fall, and only the values there are
ranked, equal ones together. The ranking is spread over partitions whatever the
sizes of the groups, so one group with a third of all rows takes no other path than many small ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.operators.running import running_totals
from starlens.plans.workspace import materialize

# as many rows of ranges as every task can hold a copy of
SENT_TO_ALL = 100_000


def size_range(value: Column) -> Column:
    """A number for the range of about 1.6 % width that a double lies in; it never falls when the value rises."""
    return F.signum(value) * F.floor(F.log1p(F.abs(value)) * 64)


def grouped_quantiles(df: DataFrame, keys: Sequence[str], columns: Sequence[str],
                      probs: Sequence[float], prefix: str = "") -> DataFrame:
    """Exact, linearly interpolated quantiles of each value column per group.

    With n values sorted ascending and h = (n - 1) p, the quantile is
    x[floor h] + (h - floor h) (x[floor h + 1] - x[floor h]). Output: the keys,
    then for each column and p a double column named ``{prefix}{column}_{i}`` (i
    the index of p), null when the group has no value in that column. Groups
    without a value in any column, or with a null key, are absent.
    """
    # one row per (group, column index, value); the column is its position
    group = [*keys, "_column"]
    long = (df.select(*keys, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_column", "_value"))
            .where(F.col("_value").isNotNull()).withColumn("_range", size_range(F.col("_value"))))
    whole = Window.partitionBy(*group)
    ranges = (long.groupBy(*group, "_range").agg(F.count("*").alias("_in"))
              .withColumn("_total", F.sum("_in").over(whole))
              .withColumn("_lower", F.sum("_in").over(whole.orderBy("_range")) - F.col("_in")))
    at = [(F.col("_total") - 1) * F.lit(float(p)) for p in probs]
    ranks = [(F.floor(h), F.least(F.floor(h) + 1, F.col("_total") - 1)) for h in at]
    falls_in = [(F.col("_lower") <= rank) & (rank < F.col("_lower") + F.col("_in")) for pair in ranks for rank in pair]
    wanted = materialize(ranges.where(reduce(or_, falls_in)).drop("_in"))
    if wanted.count() <= SENT_TO_ALL:
        wanted = F.broadcast(wanted)
    counted = (long.join(wanted, [*group, "_range"])
               .groupBy(*group, "_range", "_lower", "_total", "_value").agg(F.count("*").alias("_n")))
    ranked = (running_totals(counted, [*group, "_range"], ["_value"], F.col("_n"), "_below")
              .withColumn("_below", F.col("_below") + F.col("_lower")))

    def value_at(rank: Column) -> Column:
        return F.min(F.when((F.col("_below") <= rank) & (rank < F.col("_below") + F.col("_n")), F.col("_value")))

    aggs = []
    for i, (h, (low, high)) in enumerate(zip(at, ranks)):
        aggs += [value_at(low).alias(f"_lo{i}"), value_at(high).alias(f"_hi{i}"), F.max(h - low).alias(f"_f{i}")]
    per_column = ranked.groupBy(*group).agg(*aggs)
    cut = [F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}")) for i in range(len(probs))]
    return per_column.groupBy(*keys).agg(*[
        F.max(F.when(F.col("_column") == j, cut[i])).alias(f"{prefix}{c}_{i}")
        for j, c in enumerate(columns) for i in range(len(probs))
    ])


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> dict[str, list[float | None]]:
    """``grouped_quantiles`` over the whole table; a column with no value gives None for every p."""
    row = grouped_quantiles(df, [], columns, probs).first()
    return {c: [row[f"{c}_{i}"] for i in range(len(probs))] for c in columns}


def grouped_median(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Exact median of each value column per group (mean of the two middle values).

    Groups without a value in any of the columns are absent from the result.
    """
    medians = grouped_quantiles(df, keys, columns, [0.5], prefix="_m_")
    return medians.select(*keys, *[F.col(f"_m_{c}_0").alias(c) for c in columns])
