"""Running totals and latest values over a global order, without one task that sees every row.

Rows are dealt to partitions by range of (groups, order), a small table of what
each partition holds gives the ones after it their start, and a window inside
each partition does the rest. Any group, even one with a third of all rows, is spread over as many
partitions as its share needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.plans.workspace import materialize


def running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[str], amount: Column | int = 1,
                   name: str = "before") -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the row's group.

    ``order`` should tell the rows of a group apart; rows equal in it follow
    each other in an arbitrary order that is fixed once. Nulls come first. The
    rows are stored in the checkpoint folder, so pass only the columns needed.
    """
    part, own, offset = "_part", "_amount", "_offset"
    amount = F.lit(amount) if isinstance(amount, int) else amount
    keys = [*groups, *order]
    dealt = materialize(df.withColumn(own, amount).repartitionByRange(*keys)
                        .withColumn(part, F.spark_partition_id()))
    earlier_parts = (Window.partitionBy(*groups).orderBy(part)
                     .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (dealt.groupBy(*groups, part).agg(F.sum(own).alias("_sum"))
               .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col(part).alias("_p"),
                       F.coalesce(F.sum("_sum").over(earlier_parts), F.lit(0)).alias(offset)))
    earlier_rows = (Window.partitionBy(part, *groups).orderBy(*order)
                    .rowsBetween(Window.unboundedPreceding, -1))
    inside = dealt.withColumn(name, F.coalesce(F.sum(own).over(earlier_rows), F.lit(0)))
    same = F.col(part) == F.col("_p")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    return (inside.join(offsets, same)
            .withColumn(name, F.col(name) + F.col(offset))
            .select(*df.columns, name))


def latest_earlier(df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last non-null ``value`` among the earlier rows of the row's group.

    Null when there is none. Groups must not be null, and ``order`` should tell
    the rows of a group apart. The rows are stored in the checkpoint folder, so
    pass only the columns needed.
    """
    part, before, found = "_part", "_before", "_found"
    dealt = materialize(df.repartitionByRange(*groups, *order).withColumn(part, F.spark_partition_id()))
    earlier_parts = Window.partitionBy(*groups).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*groups, part)
              .agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.struct(*order))).alias(found))
              .select(*groups, part, F.last(found, ignorenulls=True).over(earlier_parts).alias(before)))
    earlier_rows = Window.partitionBy(*groups, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (dealt.withColumn(found, F.last(value, ignorenulls=True).over(earlier_rows))
            .join(starts, [*groups, part])
            .select(*df.columns, F.coalesce(found, before).alias(name)))
