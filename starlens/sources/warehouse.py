"""The warehouse: the star tables as Parquet, published in versions.

``open_warehouse`` pins one version: everything read through it comes from one
run, whatever is published meanwhile.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.config import STAR_TABLES
from starlens.functions import date_from_key
from starlens.sources import versions
from starlens.sources.versions import Change, Snapshot

open_warehouse = versions.snapshot


def write_warehouse(spark: SparkSession, tables: Mapping[str, DataFrame], warehouse_dir: str,
                    more_rows: Mapping[str, DataFrame] | None = None) -> dict[str, int]:
    """Publish a version with ``tables`` replaced and ``more_rows`` added; returns the written tables' row counts.

    Other tables stay as they are.
    """
    changes = {**{t: Change(df) for t, df in tables.items()},
               **{t: Change(df, keep="rows") for t, df in (more_rows or {}).items()}}
    written = versions.publish(open_warehouse(spark, warehouse_dir), changes)
    return {t: written.table(t).count() for t in changes}


def read_warehouse(spark: SparkSession, warehouse_dir: str, table: str) -> DataFrame:
    """A table as the current version has it; to read several of one version, open the warehouse."""
    return open_warehouse(spark, warehouse_dir).table(table)


def publish_for_sql(spark: SparkSession, warehouse_dir: str) -> None:
    """Make the star tables available to SQL in this session under their own names.

    They replace earlier published ones. Tables that a catalog keeps under the
    same names stay as they are and are hidden while the session lasts.
    """
    stored = open_warehouse(spark, warehouse_dir)
    for table in STAR_TABLES:
        stored.table(table).createOrReplaceTempView(table)


# fact -> its four measures, in the order m1..m4
FACT_MEASURES = {
    "sales": ("fact_sales", ["quantity", "discount_percent", "sales_amount", "profit_margin"]),
    "inventory": ("fact_inventory_snapshot", ["stock_qty", "reorder_level", "unit_cost", "total_value"]),
}


def scan_warehouse(stored: Snapshot) -> DataFrame:
    """The measure columns of both facts of one version, with their date keys decoded.

    A projected scan of each fact (only the listed columns are read), no
    row filtered; a null date_id gives a null date.
    """
    parts = []
    for fact, (table, measures) in FACT_MEASURES.items():
        parts.append(stored.table(table).select(
            F.lit(fact).alias("fact"), "source_file", "source_row",
            date_from_key(F.col("date_id")).alias("date"),
            *[F.col(m).cast("double").alias(f"m{i + 1}") for i, m in enumerate(measures)]))
    return parts[0].unionByName(parts[1])
