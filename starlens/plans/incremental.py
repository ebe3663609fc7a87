"""Batches of newly landed workbooks: merged into staging, then into the warehouse.

Staging that receives batches is kept in parts by month, each row with a hash of its
data. A merge stages the batch alone, compares its hashes with those of the
months it touches and adds what is new to these months; no other month is read
or written. A refresh brings the new rows into the warehouse and works out again
only the dimension buckets that they change.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.config import DOMAINS, STAR_TABLES, Domain
from starlens.functions.dates import month_label
from starlens.operators import members, rfm, star
from starlens.operators.cleaning import row_hashes, stage_rows
from starlens.plans.workspace import materialize
from starlens.sources import staging, versions
from starlens.sources.versions import Change, Snapshot, part_name

log = logging.getLogger(__name__)

MONTH = "month"
HASHES = ["hash_1", "hash_2"]


@dataclass(frozen=True)
class Batch:
    """What identifies a batch: how many rows, a checksum of where they come from, and when they landed."""

    rows: int
    checksum: str
    first_landed: str
    last_landed: str

    @property
    def identity(self) -> str:
        return f"{self.rows}:{self.checksum}"


def describe_batch(rows: DataFrame) -> Batch:
    """Read only the provenance columns of a batch and describe it."""
    layout = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    checksum = F.sum(F.xxhash64("source_file", "source_row", "loaded_at").cast("decimal(38,0)")).cast("string")
    found = rows.agg(F.count("*"), F.coalesce(checksum, F.lit("0")), *[
        F.coalesce(F.date_format(edge("loaded_at"), layout), F.lit("")) for edge in (F.min, F.max)]).first()
    return Batch(*found)


def _landed(stamp: str):
    return F.lit(stamp).cast("timestamp_ntz")


# -- staging ------------------------------------------------------------------

def _with_hashes(staged: DataFrame, domain: Domain) -> DataFrame:
    data = [c for c in domain.staging_columns if c not in star.PROVENANCE_ORDER]
    return (staged.select(*domain.staging_columns, *[h.alias(n) for h, n in zip(row_hashes(staged, data), HASHES)])
            .withColumn(MONTH, month_label(F.col(domain.dates[0]))))


def open_staging(spark: SparkSession, path: str, domain: Domain) -> Snapshot:
    """The staging table at ``path`` as a set of months.

    A plainly written table is turned into one first, and where there is none an empty one begins.
    """
    stored = versions.snapshot(spark, path)
    if domain.staging_table in stored.tables:
        return stored
    rows = (staging.read_staging(spark, path, domain.staging_schema, domain.staging_table)
            if staging.is_staged(spark, path) else spark.createDataFrame([], domain.staging_schema))
    return versions.publish(stored, {domain.staging_table: Change(_with_hashes(rows, domain), MONTH)},
                            {"last_landed": describe_batch(rows).last_landed, "batches": {}})


def read_staged(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """A staging table, whether it was written plainly or receives batches."""
    stored = versions.snapshot(spark, path)
    if domain.staging_table in stored.tables:
        return stored.table(domain.staging_table).select(*domain.staging_columns)
    return staging.read_staging(spark, path, domain.staging_schema, domain.staging_table)


@dataclass(frozen=True)
class Merged:
    """A staging table after a merge, and the rows that the batch added to it."""

    rows: DataFrame
    added: DataFrame


def merge_batch(spark: SparkSession, path: str, batch_raw: DataFrame, mapping, domain: Domain) -> Merged:
    """Merge newly landed raw rows into the staging table at ``path``.

    Rows equal to one already staged add nothing, as earlier copies win.
    Batches must come in the order they landed; one that overlaps what is staged
    raises ValueError. The same batch again changes nothing and returns the same
    rows. The merged table appears at once, so a merge that stops midway can be repeated.
    """
    table = domain.staging_table
    stored, batch = open_staging(spark, path, domain), describe_batch(batch_raw)
    if batch.rows and batch.identity not in stored.notes["batches"]:
        if batch.first_landed <= stored.notes["last_landed"]:
            raise ValueError(f"a batch that landed from {batch.first_landed} on can't be merged into {table}, "
                             f"which holds rows landed up to {stored.notes['last_landed']}")
        fresh, months = _with_hashes(stage_rows(batch_raw, mapping, domain), domain), None
        if stored.parts(table):  # the first batch has nothing to be compared with: its rows go straight to their months
            staged = materialize(fresh)
            # one row for each month that the batch touches
            months = [part_name(MONTH, r[0]) for r in staged.select(MONTH).distinct().collect()]
            fresh = staged.join(stored.table(table, months).select(*HASHES), HASHES, "left_anti").select(*staged.columns)
        known = {**stored.notes["batches"], batch.identity: months}
        stored = versions.publish(stored, {table: Change(fresh, MONTH, keep="rows")},
                                  {"last_landed": batch.last_landed, "batches": known})
        log.info("merged %d raw rows into %s months of %s", batch.rows, "all" if months is None else len(months), table)
    added = (stored.table(table, stored.notes["batches"].get(batch.identity, []))
             .where(F.col("loaded_at").between(_landed(batch.first_landed), _landed(batch.last_landed)))
             if batch.rows else stored.table(table, []))
    return Merged(stored.table(table).select(*domain.staging_columns), added.select(*domain.staging_columns))


def compact_staging(spark: SparkSession, path: str, domain: Domain, most: int = 16) -> list[str]:
    """Gather the rows of months that more than ``most`` batches have added to; returns these months' names.

    Each batch leaves a folder in every month it touches. Other months stay as they are.
    """
    table, stored = domain.staging_table, open_staging(spark, path, domain)
    crowded = [month for month, folders in stored.parts(table).items() if len(folders) > most]
    if crowded:
        rows = stored.table(table, crowded).withColumn(MONTH, month_label(F.col(domain.dates[0])))
        versions.publish(stored, {table: Change(rows, MONTH, keep="other parts", replaced=crowded)})
    return crowded


# -- warehouse ----------------------------------------------------------------

def merge_totals(old: DataFrame, delta: DataFrame) -> DataFrame:
    """Customer totals of old rows plus new rows: latest sale, lines and exact spend add up."""
    return (old.unionByName(delta).groupBy("customer_id")
            .agg(F.max("last_sale").alias("last_sale"), F.sum("frequency").alias("frequency"),
                 F.sum("monetary_exact").alias("monetary_exact"),
                 F.sum("monetary_exact_rest").alias("monetary_exact_rest")))


def sale_bounds(sales: DataFrame) -> DataFrame:
    """One row: the earliest and latest non-null sale_date."""
    return sales.agg(F.min("sale_date").alias("first_sale"), F.max("sale_date").alias("last_sale"))


def refresh_star(spark: SparkSession, new_rows: Mapping[str, DataFrame], warehouse_dir: str) -> dict[str, int]:
    """Bring newly staged rows of each domain into the warehouse; returns every star table's row count.

    Facts gain the new rows. Products, stores and employees are worked out again
    in the buckets where something changed. Customers are scored again from their
    kept totals, as cuts and recency depend on all of them; no earlier sale is read. All of it
    appears at once, so a refresh that stops midway can be repeated. The same rows
    again change nothing; rows that overlap what the warehouse holds raise ValueError.
    """
    new_rows = {d.name: new_rows.get(d.name, spark.createDataFrame([], d.staging_schema)) for d in DOMAINS.values()}
    stored = versions.snapshot(spark, warehouse_dir)
    landed, batches = dict(stored.notes["landed"]), {d: describe_batch(rows) for d, rows in new_rows.items()}
    identity = " ".join(f"{d}={b.identity}" for d, b in sorted(batches.items()))
    if identity not in stored.notes["batches"] and any(b.rows for b in batches.values()):
        for domain, batch in batches.items():
            if batch.rows and batch.first_landed <= landed[domain]:
                raise ValueError(f"the warehouse already holds {domain} rows landed up to {landed[domain]}")
            landed[domain] = max(landed[domain], batch.last_landed)
        notes = {"landed": landed, "batches": [*stored.notes["batches"], identity]}
        stored = versions.publish(stored, _refreshed(stored, new_rows), notes)
    return {t: stored.table(t).count() for t in STAR_TABLES}


def _refreshed(stored: Snapshot, new_rows: Mapping[str, DataFrame]) -> dict[str, Change]:
    sales = new_rows["sales"]
    totals = materialize(merge_totals(stored.table("customer_totals"), rfm.customer_totals(sales)))
    bounds = materialize(stored.table("sale_bounds").unionByName(sale_bounds(sales))
                         .agg(F.min("first_sale").alias("first_sale"), F.max("last_sale").alias("last_sale")))
    today = bounds.select(F.col("last_sale") + F.expr("INTERVAL 1 DAY")).scalar()
    metrics = materialize(rfm.metrics_from_totals(totals, today))
    customers = star.add_unknown_row(rfm.segment_customers(metrics, rfm.quintile_cuts(metrics)), "customer_key", 0)
    calendar = bounds.select(F.explode(F.array("first_sale", "last_sale")).alias("sale_date"))
    return {"dim_date": Change(star.dim_date(calendar)), "dim_customer": Change(customers),
            "customer_totals": Change(totals), "sale_bounds": Change(bounds),
            "fact_sales": Change(star.fact_sales(sales), keep="rows"),
            "fact_inventory_snapshot": Change(star.fact_inventory_snapshot(new_rows["inventory"]), keep="rows"),
            **members.refresh(stored, new_rows, stored.notes["buckets"])}
