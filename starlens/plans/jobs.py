"""End-to-end jobs: raw tables to staging, staging to the star schema, the
warehouse to monthly features and principal component reports.

Every job reads its inputs from paths, writes its outputs to paths and
returns DataFrames; the stages communicate only through written tables, so a
later stage can run in another application.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.config import DOMAINS, FEATURES, HR, SALES, STAR_TABLES, Domain
from starlens.operators import features as feat
from starlens.operators import customers, members, pca, rfm, star
from starlens.operators.cleaning import stage_rows
from starlens.operators.partner_sheets import stage_partner_sheets
from starlens.operators.sales_review import repair_misread_sales
from starlens.plans.incremental import describe_batch, read_staged, sale_bounds
from starlens.plans.workspace import materialize
from starlens.sources import raw, reports, staging, versions, warehouse
from starlens.sources.versions import Change

log = logging.getLogger(__name__)


def run_together(tasks: dict[str, Callable[[], object]], max_workers: int = 8) -> dict[str, object]:
    """Run independent Spark jobs from several threads so small ones share the cores.

    Results come back by name; the first failure is raised once all tasks end.
    """
    with ThreadPoolExecutor(max_workers=min(max_workers, max(1, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
    return {name: f.result() for name, f in futures.items()}


# -- staging ----------------------------------------------------------------

def staged_rows(spark: SparkSession, raw_dir: str, domain: Domain) -> DataFrame:
    """A domain's staged rows computed from its raw table (not written)."""
    mapping = raw.read_mapping(spark, raw_dir, domain.name)
    return stage_rows(raw.read_raw(spark, raw_dir, domain), mapping, domain)


@dataclass
class StageResult:
    domain: str
    path: str
    raw_rows: int
    staged_rows: int


def ingest_domain(spark: SparkSession, raw_dir: str, staging_dir: str, domain: Domain) -> StageResult:
    """Stage one domain: conform, coerce, drop repeats, write, count."""
    staged = staged_rows(raw.parsing_session(spark), raw_dir, domain)
    path = f"{staging_dir.rstrip('/')}/{domain.staging_table}"
    staging.write_staging(staged, path)
    written = staging.read_staging(spark, path, domain.staging_schema, domain.staging_table)
    raw_rows = raw.read_table(spark, raw_dir, domain.raw_table).count()  # a footer count, no parsing
    result = StageResult(domain.name, path, raw_rows, written.count())
    log.info("staged %s: %d raw rows, %d staged rows", domain.name, result.raw_rows, result.staged_rows)
    return result


def ingest(spark: SparkSession, raw_dir: str, staging_dir: str,
           supplied: Collection[str] = tuple(DOMAINS)) -> list[StageResult]:
    """Stage the supplied domains; a missing source stops the job naming its domain."""
    domains = [d for d in DOMAINS.values() if d.name in supplied]
    for d in domains:  # check every source before writing anything
        raw.read_raw(spark, raw_dir, d)
    done = run_together({d.name: (lambda d=d: ingest_domain(spark, raw_dir, staging_dir, d)) for d in domains})
    return [done[d.name] for d in domains]


def ingest_partner_sales(spark: SparkSession, raw_dir: str, staging_dir: str) -> DataFrame:
    """Stage partner shops' workbooks as sales; returns the staged rows as written."""
    # a few rows of configuration: which headers mean which column
    mapping = [tuple(r) for r in raw.read_table(spark, raw_dir, "partner_headers")
               .select("source_header", "column_name").distinct().collect()]
    path = f"{staging_dir.rstrip('/')}/stg_partner_sales"
    stage_partner_sheets(raw.read_raw_table(spark, raw_dir, "partner_sheets"), mapping).write.mode("overwrite").parquet(path)
    staged = spark.read.parquet(path)
    log.info("staged partner sales: %d rows", staged.count())
    return staged


def ingest_counts(spark: SparkSession, results: list[StageResult]) -> DataFrame:
    rows = [(r.domain, r.raw_rows, r.staged_rows, r.raw_rows - r.staged_rows) for r in results]
    return spark.createDataFrame(
        rows, "domain string, raw_rows bigint, staged_rows bigint, repeats_removed bigint")


def read_stage(spark: SparkSession, staging_dir: str, domain: Domain) -> DataFrame:
    return read_staged(spark, f"{staging_dir.rstrip('/')}/{domain.staging_table}", domain)


# -- star schema ------------------------------------------------------------

def star_tables(sales: DataFrame, inventory: DataFrame, hr: DataFrame) -> dict[str, DataFrame]:
    """The seven star tables from staged sales, inventory and HR rows."""
    return {
        "dim_date": star.dim_date(sales),
        "dim_product": star.dim_product(sales, inventory),
        "dim_customer": rfm.dim_customer(sales, reuse=materialize),
        "dim_store": star.dim_store(sales),
        "dim_employee": star.dim_employee(hr),
        "fact_sales": star.fact_sales(sales),
        "fact_inventory_snapshot": star.fact_inventory_snapshot(inventory),
    }


def build_star(spark: SparkSession, staging_dir: str, warehouse_dir: str,
               supplied: Collection[str] = tuple(DOMAINS), buckets: int = 16) -> dict[str, int]:
    """Staging to the seven star tables, each replaced; returns row counts.

    A domain that is not supplied counts as one without rows.

    Also keeps what a later refresh needs to work from new rows only: customer
    totals, the range of sale dates, and what decides the products, stores and
    employees. These three dimensions are kept in ``buckets`` by key; choose more
    of them when they have many millions of rows.
    """
    staged = {d.name: read_stage(spark, staging_dir, d) if d.name in supplied
              else spark.createDataFrame([], d.staging_schema) for d in DOMAINS.values()}
    return write_star(spark, staged, warehouse_dir, buckets)


def write_star(spark: SparkSession, staged: Mapping[str, DataFrame], warehouse_dir: str, buckets: int = 16) -> dict[str, int]:
    """As ``build_star``, from the staged rows of each domain."""
    sales = staged["sales"]
    changes = {
        "dim_date": Change(star.dim_date(sales)),
        "dim_customer": Change(rfm.dim_customer(sales, reuse=materialize)),
        "fact_sales": Change(star.fact_sales(sales)),
        "fact_inventory_snapshot": Change(star.fact_inventory_snapshot(staged["inventory"])),
        "customer_totals": Change(rfm.customer_totals(sales)),
        "sale_bounds": Change(sale_bounds(sales)),
        **members.full_build(staged, buckets),
    }
    landed = {name: describe_batch(rows).last_landed for name, rows in staged.items()}
    stored = versions.publish(versions.snapshot(spark, warehouse_dir), changes,
                              {"landed": landed, "batches": [], "buckets": buckets})
    return {t: stored.table(t).count() for t in STAR_TABLES}


def forget_customers(spark: SparkSession, staged: Mapping[str, DataFrame], keep_from: dt.datetime, new_dir: str) -> DataFrame:
    """Begin a store in ``new_dir`` that knows no customer last heard of before ``keep_from``; returns its staged sales.

    ``staged`` has the staged rows of each domain. The new folder receives
    ``staging/stg_sales`` and ``warehouse``, whose history starts with the rows
    that are left. Earlier staging and warehouse folders, with all their
    versions, still name the forgotten: remove them once every reader uses the new ones.
    """
    path = f"{new_dir.rstrip('/')}/staging/{SALES.staging_table}"
    staging.write_staging(customers.forget_customers(staged["sales"], keep_from), path)
    sales = staging.read_staging(spark, path, SALES.staging_schema, SALES.staging_table)
    empty = {d.name: spark.createDataFrame([], d.staging_schema) for d in DOMAINS.values()}
    write_star(spark, {**empty, **staged, "sales": sales}, f"{new_dir.rstrip('/')}/warehouse")
    return sales


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    return spark.createDataFrame([(t, counts[t]) for t in STAR_TABLES if t in counts],
                                 "table_name string, rows bigint")


# -- monthly features and PCA -----------------------------------------------

def features_from_tables(fact_sales: DataFrame, hr: DataFrame | None,
                         fact_inventory: DataFrame | None) -> DataFrame:
    return feat.monthly_features(
        feat.monthly_sales(fact_sales),
        None if hr is None else feat.monthly_hr(hr),
        None if fact_inventory is None else feat.monthly_inventory(fact_inventory),
    )


def warehouse_features(spark: SparkSession, warehouse_dir: str, staging_dir: str,
                       supplied: Collection[str] = tuple(DOMAINS)) -> DataFrame:
    """Monthly features: sales and inventory from one version of the warehouse, HR from staging.

    A domain that is not supplied is not read and its features are 0.
    """
    stored = warehouse.open_warehouse(spark, warehouse_dir)
    return features_from_tables(
        stored.table("fact_sales"), read_stage(spark, staging_dir, HR) if "hr" in supplied else None,
        stored.table("fact_inventory_snapshot") if "inventory" in supplied else None)


@dataclass
class PcaReport:
    features: DataFrame  # median-filled, unscaled
    standardized: DataFrame
    fit: pca.PcaFit
    variance: DataFrame
    loadings: DataFrame


def pca_report(spark: SparkSession, monthly: DataFrame, n_components: int = 5) -> PcaReport:
    """Median fill, standardize and fit principal components on monthly features."""
    monthly = materialize(monthly)
    if monthly.isEmpty():
        raise ValueError("no monthly features: there are no dated sales to analyse")
    filled = materialize(pca.impute_median(monthly, FEATURES))
    standardized = materialize(pca.standardize(filled, FEATURES))
    fit = pca.fit_pca(standardized, FEATURES, n_components)
    return PcaReport(filled, standardized, fit, pca.explained_variance(spark, fit),
                     pca.loadings_frame(spark, fit))


def run_pca(spark: SparkSession, warehouse_dir: str, staging_dir: str, report_dir: str,
            n_components: int = 5, supplied: Collection[str] = tuple(DOMAINS)) -> DataFrame:
    """Warehouse to the three CSV reports; returns the explained variance rows."""
    monthly = warehouse_features(spark, warehouse_dir, staging_dir, supplied)
    return write_pca_reports(spark, monthly, report_dir, n_components)


def write_pca_reports(spark: SparkSession, monthly: DataFrame, report_dir: str, n_components: int = 5) -> DataFrame:
    """Monthly features to the three CSV reports; returns the explained variance rows."""
    report = pca_report(spark, monthly, n_components)
    reports.write_reports(report.features, report.variance, report.loadings, report_dir)
    return report.variance


def run_all(spark: SparkSession, raw_dir: str, work_dir: str, n_components: int = 5,
            supplied: Collection[str] = tuple(DOMAINS)) -> DataFrame:
    """Raw tables to reports in one application: ingest, build_star, run_pca.

    Each stage reads what the previous one wrote; the first failure stops
    the run. ``supplied`` names the domains there are: always sales, and hr or
    inventory if the chain has them.
    """
    staging_dir = f"{work_dir}/staging"
    warehouse_dir = f"{work_dir}/warehouse"
    ingest(spark, raw_dir, staging_dir, supplied)
    build_star(spark, staging_dir, warehouse_dir, supplied)
    return run_pca(spark, warehouse_dir, staging_dir, f"{work_dir}/reports", n_components, supplied)


def stage_row_counts(spark: SparkSession, staged: dict[str, DataFrame],
                     tables: dict[str, DataFrame], features: DataFrame) -> DataFrame:
    """Row counts of staging and star tables, and the feature table's shape."""
    parts = [df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows",
                                                      F.lit(None).cast("int").alias("columns"))
             for name, df in [*staged.items(), *tables.items()]]
    parts.append(features.agg(F.count("*").alias("rows")).select(
        F.lit("features_monthly").alias("table_name"), "rows",
        F.lit(len(features.columns)).cast("int").alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- validation ---------------------------------------------------------------

def quarantine_bad_cells(spark: SparkSession, raw_dir: str, out_path: str) -> DataFrame:
    """Write every raw cell that staging turns into null to ``out_path`` and report counts.

    Returns the written cells; the count of bad cells per table and column
    is logged. Staging itself is not changed.
    """
    from starlens.operators.cleaning import bad_cells

    parts = []
    for d in DOMAINS.values():
        mapping = raw.read_mapping(spark, raw_dir, d.name)
        parts.append(bad_cells(raw.read_raw(spark, raw_dir, d), d.raw_table, mapping, d))
    cells = parts[0]
    for p in parts[1:]:
        cells = cells.unionByName(p)
    cells.write.mode("overwrite").parquet(out_path)
    written = spark.read.parquet(out_path)
    for r in (written.groupBy("table_name", "column_name", "problem").count()
              .orderBy("table_name", "column_name").collect()):
        log.info("bad cells in %s.%s (%s): %d", r.table_name, r.column_name, r.problem, r["count"])
    return written


def repair_sales(staged: DataFrame, out_path: str) -> DataFrame:
    """Write staged sales with misread numbers mended to ``out_path``; staging itself is not changed.

    Returns the written lines; the count of lines per status is logged.
    """
    repair_misread_sales(staged).write.mode("overwrite").parquet(out_path)
    written = staged.sparkSession.read.parquet(out_path)
    for r in written.groupBy("status").count().orderBy("status").collect():
        log.info("%s sales lines: %d", r.status, r["count"])
    return written
