"""What the product, store and employee dimensions are made of, kept apart by key.

Next to each of these dimensions the warehouse keeps the distinct facts that
decide its rows: which products and stores sold, which codes were stocked, and
the pay and department of every review. All of it is dealt into buckets by key. A
refresh adds what is new and works out again only the buckets that got something.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions import product_id_from_code
from starlens.operators import star
from starlens.plans.workspace import materialize
from starlens.sources.versions import Change, Snapshot, part_name

BUCKET = "bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    """The bucket of a key; rows without one go with key 0, the unknown member."""
    return F.pmod(F.xxhash64(F.coalesce(key.cast("long"), F.lit(0).cast("long"))), F.lit(buckets)).cast("int")


@dataclass(frozen=True)
class Evidence:
    """Facts kept from the staged rows of one domain."""

    domain: str
    columns: Sequence[str]
    key: Callable[[], Column]
    distinct: bool = True  # whether repeats mean nothing, so that each fact is kept once

    def of(self, staged: DataFrame) -> DataFrame:
        rows = staged.select(*self.columns).where(self.key().isNotNull())
        return rows.distinct() if self.distinct else rows


EVIDENCE = {
    "sold_products": Evidence("sales", ["product_id"], lambda: F.col("product_id")),
    "sold_stores": Evidence("sales", ["store_id"], lambda: F.col("store_id")),
    "stocked_codes": Evidence("inventory", ["product_code", "category_id"], lambda: product_id_from_code(F.col("product_code"))),
    "staff_pay": Evidence("hr", ["employee_id", "department_id", "salary", "bonus", *star.PROVENANCE_ORDER],
                          lambda: F.col("employee_id"), distinct=False),
}

# dimension -> its key, the evidence it needs and how its rows follow from that
DIMENSIONS: dict[str, tuple[str, list[str], Callable[..., DataFrame]]] = {
    "dim_product": ("product_key", ["sold_products", "stocked_codes"], star.dim_product),
    "dim_store": ("store_key", ["sold_stores"], star.dim_store),
    "dim_employee": ("employee_key", ["staff_pay"], star.dim_employee),
}


def _bucketed(rows: DataFrame, key: Column, buckets: int) -> DataFrame:
    return rows.withColumn(BUCKET, bucket_of(key, buckets))


def full_build(staged: Mapping[str, DataFrame], buckets: int) -> dict[str, Change]:
    """The three dimensions and their evidence from all staged rows of each domain."""
    changes = {name: Change(_bucketed(kept.of(staged[kept.domain]), kept.key(), buckets), BUCKET) for name, kept in EVIDENCE.items()}
    for name, (key, needed, build) in DIMENSIONS.items():
        rows = build(*[staged[EVIDENCE[e].domain] for e in needed])
        changes[name] = Change(_bucketed(rows, F.col(key), buckets), BUCKET)
    return changes


def _unseen(stored: Snapshot, name: str, new_rows: DataFrame, buckets: int) -> tuple[DataFrame, set[str]]:
    """The evidence in ``new_rows`` that is not kept yet, and the buckets it falls into."""
    kept = EVIDENCE[name]
    found = _bucketed(kept.of(new_rows), kept.key(), buckets)

    def parts(rows: DataFrame) -> set[str]:
        return {part_name(BUCKET, r[0]) for r in rows.select(BUCKET).distinct().collect()}  # at most one row a bucket

    found = materialize(found)
    if kept.distinct:
        old = stored.table(name, parts(found)).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in kept.columns]
        found = materialize(found.alias("new").join(old, same, "left_anti"))
    return found, parts(found)


def refresh(stored: Snapshot, new_rows: Mapping[str, DataFrame], buckets: int) -> dict[str, Change]:
    """What newly staged rows of each domain change in the three dimensions and their evidence.

    Only buckets with new evidence are read and written, and the one of key 0,
    where the unknown member gives way to a real one.
    """
    # a constant's bucket, worked out by the same expression as the rows'
    zero = part_name(BUCKET, stored.spark.range(1).select(bucket_of(F.lit(0), buckets)).first()[0])
    unseen = {name: _unseen(stored, name, new_rows[kept.domain], buckets) for name, kept in EVIDENCE.items()}
    changes = {name: Change(rows, BUCKET, keep="rows") for name, (rows, parts) in unseen.items() if parts}
    for name, (key, needed, build) in DIMENSIONS.items():
        touched = set().union(*[unseen[e][1] for e in needed])
        if not touched:
            continue
        touched.add(zero)
        # new evidence of one kind may fall into buckets where another kind has none: all kinds are read for all of them
        known = [stored.table(e, touched).unionByName(unseen[e][0].drop(BUCKET)) for e in needed]
        changes[name] = Change(_bucketed(build(*known), F.col(key), buckets), BUCKET, keep="other parts", replaced=touched)
    return changes
