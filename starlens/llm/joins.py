"""A join for tables in which one key may hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_spread(large: DataFrame, small: DataFrame, keys: Sequence[str], spread_by: str, copies: int = 32,
                how: str = "inner") -> DataFrame:
    """Join ``large`` with ``small`` (inner or left), whose rows are fewer and narrow; nulls among the keys match.

    Rows of ``large`` that share a key are dealt by a hash of ``spread_by`` over
    ``copies`` copies of the matching rows, so that no task gets all of them.
    The keys come back once.
    """
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(copies)).cast("int"))
    renamed = small.select(*[F.col(k).alias(f"_{k}") for k in keys], *[c for c in small.columns if c not in keys],
                           F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("_copy"))
    same = F.col("_salt") == F.col("_copy")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    return salted.join(renamed, same, how).drop("_salt", "_copy", *[f"_{k}" for k in keys])
