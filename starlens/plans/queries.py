"""One function per published query, each taking (spark, raw_dir).

``raw_dir`` is a folder holding the raw tables (``sale_rows``,
``stock_snapshots``, ``staff_reviews`` and ``header_map``, one Parquet each).
Each function reads the whole tables and returns a DataFrame. Queries that
write (staging, warehouse, reports) use a fresh folder under the shared
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.config import DOMAINS, FEATURES, HR, HR_FEATURES, INVENTORY, SALES, STAR_TABLES, Domain
from starlens.functions import (
    date_from_key,
    date_key,
    month_floor,
    product_code_from_id,
    product_id_from_code,
)
from starlens.operators import cleaning, rfm, star
from starlens.operators import features as feat
from starlens.operators import pca as pca_ops
from starlens.operators import products, sales_review
from starlens.plans import incremental, jobs
from starlens.plans.workspace import materialize, run_folder
from starlens.sources import raw

# -- staging and cleaning -----------------------------------------------------


# (application, domain, its raw files) -> folder of the staging table written in this application
_STAGING_DIRS: dict[tuple, str] = {}


def _staging_dir(spark: SparkSession, raw_dir: str, domain: Domain) -> str:
    """A folder with ``domain`` staged from ``raw_dir``, once per application and raw-file state.

    The first query that needs a domain's staged rows stages that domain alone
    and writes it under the shared checkpoint folder; later queries read that
    Parquet (column pruning and filters reach the scan) instead of parsing
    and de-duplicating the raw rows again. A change to the raw file or
    the column mapping stages it afresh.
    """
    tables = [raw.table_path(raw_dir, t) for t in (domain.raw_table, "header_map")]
    key = (spark.sparkContext.applicationId, domain.name,
           tuple(raw.fingerprint(spark, p) if raw.path_exists(spark, p) else (p,) for p in tables))
    folder = _STAGING_DIRS.get(key)
    if folder is None or not raw.is_complete(spark, f"{folder}/{domain.staging_table}"):
        folder = run_folder(spark, f"staged-{domain.name}")
        jobs.ingest_domain(spark, raw_dir, folder, domain)
        _STAGING_DIRS[key] = folder
    return folder


def _staged(spark: SparkSession, raw_dir: str, domain: Domain) -> DataFrame:
    """A domain's staged rows, from its shared staging folder."""
    return jobs.read_stage(spark, _staging_dir(spark, raw_dir, domain), domain)


def _all_staged(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The staged rows of all domains, by name."""
    return jobs.run_together({d.name: (lambda d=d: _staged(spark, raw_dir, d)) for d in DOMAINS.values()})


def ingest_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage raw sales lines and return the staged rows as written."""
    result = jobs.ingest_domain(spark, raw_dir, run_folder(spark, "ingest_sales"), SALES)
    return jobs.read_stage(spark, result.path.rsplit("/", 1)[0], SALES)


def ingest_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage raw stock snapshots and return the staged rows as written."""
    result = jobs.ingest_domain(spark, raw_dir, run_folder(spark, "ingest_inventory"), INVENTORY)
    return jobs.read_stage(spark, result.path.rsplit("/", 1)[0], INVENTORY)


def ingest_hr(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage raw HR review records and return the staged rows as written."""
    result = jobs.ingest_domain(spark, raw_dir, run_folder(spark, "ingest_hr"), HR)
    return jobs.read_stage(spark, result.path.rsplit("/", 1)[0], HR)


def ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage all three domains; raw, staged and removed row counts per domain."""
    return jobs.ingest_counts(spark, jobs.ingest(spark, raw_dir, run_folder(spark, "ingest")))


def normalize_columns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw sales with canonical headers, unmapped columns kept, values untouched."""
    mapping = raw.read_mapping(spark, raw_dir, "sales")
    pad = {c: SALES.raw_type(c) for c in SALES.columns}
    return cleaning.normalize_columns(raw.read_raw(spark, raw_dir, SALES), mapping, pad)


def parse_decimal(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every text measure cell of the three raw tables read as a double."""
    text_measures = {
        "sale_rows": ["Unit_Price", "Discount_Percent", "Sales_Amount", "Profit_Margin"],
        "stock_snapshots": ["Stock_Quantity", "Unit_Cost", "Total_Value"],
        "staff_reviews": ["Overtime_Hours", "Salary", "Bonus"],
    }
    parts = [cleaning.decimal_cells(raw.read_raw_table(spark, raw_dir, t), t, cols)
             for t, cols in text_measures.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def coerce_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw date cell of the three sources parsed to a naive timestamp."""
    date_columns = {"sale_rows": "Sale_Date", "stock_snapshots": "Date", "staff_reviews": "Review_Date"}
    parts = [cleaning.date_cells(raw.read_raw_table(spark, raw_dir, t), t, c) for t, c in date_columns.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def coerce_numeric(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Conformed HR reviews with the five measures as doubles."""
    mapping = raw.read_mapping(spark, raw_dir, "hr")
    pad = {c: HR.raw_type(c) for c in HR.columns}
    conformed = cleaning.normalize_columns(raw.read_raw(spark, raw_dir, HR), mapping, pad)
    return (cleaning.coerce_numeric(conformed, HR.measures)
            .select("record_id", *HR.measures, "source_file", "source_row"))


def drop_duplicate_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Coerced stock snapshots with repeated rows removed, first copy kept."""
    mapping = raw.read_mapping(spark, raw_dir, "inventory")
    conformed = cleaning.conform(raw.read_raw(spark, raw_dir, INVENTORY), mapping, INVENTORY)
    return cleaning.drop_duplicate_rows(conformed.select(*INVENTORY.staging_columns))


def quarantine_bad_cells(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw cells that staging turns from a value into null, written to a quarantine table."""
    return jobs.quarantine_bad_cells(spark, raw_dir, f"{run_folder(spark, 'quarantine')}/bad_cells")


# -- scalar functions over staged rows ------------------------------------------


def month_floor_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First day of the month of each staged row's date, for the three domains."""
    parts = []
    for d in (SALES, INVENTORY, HR):
        parts.append(_staged(spark, raw_dir, d).select(
            F.lit(d.name).alias("domain"), "source_file", "source_row",
            month_floor(F.col(d.dates[0])).alias("month")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def date_key_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """YYYYMMDD key of each staged sale date."""
    return _staged(spark, raw_dir, SALES).select(
        "source_file", "source_row", date_key(F.col("sale_date")).alias("date_id"))


def date_from_key_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The distinct date keys of the sales fact decoded back into dates."""
    fact = star.fact_sales(_staged(spark, raw_dir, SALES))
    keys = fact.select("date_id").where(F.col("date_id").isNotNull()).distinct()
    return keys.select("date_id", date_from_key(F.col("date_id")).alias("date"))


def product_id_from_code_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Product id read from the trailing digits of each distinct staged code."""
    codes = (_staged(spark, raw_dir, INVENTORY).select("product_code")
             .where(F.col("product_code").isNotNull()).distinct())
    return codes.select("product_code", product_id_from_code(F.col("product_code")).alias("product_id"))


def product_code_from_id_query(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Generated codes for sold products that no stocked member names."""
    matched = star.match_products(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))
    unmatched = matched.where(F.col("product_code").isNull()).select("product_id").distinct()
    return unmatched.select("product_id", product_code_from_id(F.col("product_id")).alias("product_code"))


def default_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales ids as integer foreign keys, 0 where unknown."""
    return star.default_keys(_staged(spark, raw_dir, SALES))


# -- RFM ----------------------------------------------------------------------


def _metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return materialize(rfm.rfm_metrics(_staged(spark, raw_dir, SALES)))


def rfm_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per customer: recency in days, sale lines and money spent."""
    return rfm.rfm_metrics(_staged(spark, raw_dir, SALES))


def quintile_cuts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact 20/40/60/80% cut points of recency, frequency and monetary."""
    return rfm.cuts_frame(spark, rfm.quintile_cuts(_metrics(spark, raw_dir)))


def approx_quintile_cuts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Quintile cut points within a 1% rank error, from bounded sketches."""
    return rfm.cuts_frame(spark, rfm.approx_quintile_cuts(_metrics(spark, raw_dir)))


def quintile_score(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's recency, frequency and monetary scores, 1 to 5."""
    metrics = _metrics(spark, raw_dir)
    return (rfm.score_customers(metrics, rfm.quintile_cuts(metrics))
            .select("customer_id", "r_score", "f_score", "m_score"))


def segment_label(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each customer's total score and segment label."""
    metrics = _metrics(spark, raw_dir)
    scored = rfm.label_segments(rfm.score_customers(metrics, rfm.quintile_cuts(metrics)))
    return scored.select("customer_id", "segment_score", "segment_label")


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension with RFM scores and segments, plus the unknown member."""
    metrics = _metrics(spark, raw_dir)
    return star.add_unknown_row(rfm.segment_customers(metrics, rfm.quintile_cuts(metrics)),
                                "customer_key", 0)


def approx_rfm_segmentation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customer dimension scored against approximate quintile cuts."""
    metrics = _metrics(spark, raw_dir)
    return star.add_unknown_row(rfm.segment_customers(metrics, rfm.approx_quintile_cuts(metrics)),
                                "customer_key", 0)


# -- star schema --------------------------------------------------------------


def dim_date(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Calendar of every day between the first and last sale."""
    return star.dim_date(_staged(spark, raw_dir, SALES))


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sold products with their stocked codes and categories."""
    return star.dim_product(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))


def dim_store(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every store that sold, plus the unknown store."""
    return star.dim_store(_staged(spark, raw_dir, SALES))


def dim_employee(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employees with first known department and median pay."""
    return star.dim_employee(_staged(spark, raw_dir, HR))


def employee_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per employee: first known department and median salary and bonus."""
    return star.employee_profile(_staged(spark, raw_dir, HR))


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One fact row per staged sale."""
    return star.fact_sales(_staged(spark, raw_dir, SALES))


def fact_inventory_snapshot(spark: SparkSession, raw_dir: str) -> DataFrame:
    """One fact row per staged stock snapshot."""
    return star.fact_inventory_snapshot(_staged(spark, raw_dir, INVENTORY))


def match_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct sold products left-joined to distinct stocked members."""
    return star.match_products(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))


def distinct_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct stocked (product id, code, category) with no null."""
    return star.stocked_members(_staged(spark, raw_dir, INVENTORY))


def add_unknown_row(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stores that sold plus the unknown store, unless key 0 exists."""
    return star.dim_store(_staged(spark, raw_dir, SALES))


# -- monthly features -----------------------------------------------------------


def _facts(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    sales = star.fact_sales(_staged(spark, raw_dir, SALES))
    inventory = star.fact_inventory_snapshot(_staged(spark, raw_dir, INVENTORY))
    hr = _staged(spark, raw_dir, HR)
    return sales, hr, inventory


def monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales totals and average discount and margin."""
    return feat.monthly_sales(star.fact_sales(_staged(spark, raw_dir, SALES)))


def monthly_hr(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly HR averages and the overtime ratio."""
    return feat.monthly_hr(_staged(spark, raw_dir, HR))


def monthly_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly stock level, stockouts, reorder gap, unit cost and stock value."""
    return feat.monthly_inventory(star.fact_inventory_snapshot(_staged(spark, raw_dir, INVENTORY)))


def monthly_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fourteen features by month, before imputation."""
    return jobs.features_from_tables(*_facts(spark, raw_dir))


def align_months(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Which domains have rows in each month."""
    return feat.align_months(*_facts(spark, raw_dir))


def zero_fill_domain(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Zero HR features in every sales month, standing in for a missing HR source."""
    months = feat.monthly_sales(star.fact_sales(_staged(spark, raw_dir, SALES)))
    return feat.zero_fill_domain(months, HR_FEATURES)


# -- PCA ----------------------------------------------------------------------


def _monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    return materialize(jobs.features_from_tables(*_facts(spark, raw_dir)))


def impute_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly features with gaps filled by each feature's median."""
    return pca_ops.impute_median(_monthly(spark, raw_dir), FEATURES)


def approx_impute_median(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly features with gaps filled by an approximate median."""
    return pca_ops.approx_impute_median(_monthly(spark, raw_dir), FEATURES)


def standardize(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Median-filled monthly features as population z-scores."""
    return pca_ops.standardize(pca_ops.impute_median(_monthly(spark, raw_dir), FEATURES), FEATURES)


def _report(spark: SparkSession, raw_dir: str, n_components: int = 5) -> jobs.PcaReport:
    return jobs.pca_report(spark, jobs.features_from_tables(*_facts(spark, raw_dir)), n_components)


def pca_loadings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each feature's loadings on the principal components."""
    return _report(spark, raw_dir).loadings


def pca_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each month's standardized features projected on the components."""
    report = _report(spark, raw_dir)
    return pca_ops.pca_scores(report.standardized, report.fit)


def explained_variance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of total variance per component and the running total."""
    return _report(spark, raw_dir).variance


def top_loadings(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The eight features with the largest absolute loading per component."""
    return pca_ops.top_loadings(_report(spark, raw_dir).loadings, 8)


# -- storage round trips and end-to-end jobs ------------------------------------


def write_staging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales written to storage and read back unchanged."""
    from starlens.sources import staging

    path = f"{run_folder(spark, 'write_staging')}/{SALES.staging_table}"
    staging.write_staging(_staged(spark, raw_dir, SALES), path)
    return staging.read_staging(spark, path, SALES.staging_schema, SALES.staging_table)


def read_staging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The HR staging table read back (Parquet, else CSV with dates parsed)."""
    folder = run_folder(spark, "read_staging")
    jobs.ingest_domain(spark, raw_dir, folder, HR)
    return jobs.read_stage(spark, folder, HR)


def _warehouse(spark: SparkSession, raw_dir: str, job: str) -> tuple[str, dict[str, int]]:
    """Build the seven star tables from the staged rows into a fresh warehouse folder."""
    warehouse_dir = f"{run_folder(spark, job)}/warehouse"
    return warehouse_dir, jobs.write_star(spark, _all_staged(spark, raw_dir), warehouse_dir)


def build_star(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the raw tables, build the seven star tables and count their rows."""
    return jobs.counts_frame(spark, _warehouse(spark, raw_dir, "build_star")[1])


def write_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Publish the seven star tables; row counts read back from the warehouse."""
    from starlens.sources import warehouse

    tables = jobs.star_tables(*_all_staged(spark, raw_dir).values())
    counts = warehouse.write_warehouse(spark, tables, f"{run_folder(spark, 'write_warehouse')}/warehouse")
    return jobs.counts_frame(spark, counts)


def scan_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Measures of both facts with decoded dates, read from a built warehouse."""
    from starlens.sources import warehouse

    tables = {"fact_sales": star.fact_sales(_staged(spark, raw_dir, SALES)),
              "fact_inventory_snapshot": star.fact_inventory_snapshot(_staged(spark, raw_dir, INVENTORY))}
    warehouse_dir = f"{run_folder(spark, 'scan_warehouse')}/warehouse"
    warehouse.write_warehouse(spark, tables, warehouse_dir)
    return warehouse.scan_warehouse(warehouse.open_warehouse(spark, warehouse_dir))


def write_reports(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the three CSV reports; data rows read back from each."""
    from starlens.sources import reports

    report = _report(spark, raw_dir)
    paths = reports.write_reports(report.features, report.variance, report.loadings,
                                  f"{run_folder(spark, 'write_reports')}/reports")
    rows = [(name, reports.read_report(spark, path).count()) for name, path in paths.items()]
    return spark.createDataFrame(rows, "report string, rows bigint")


def stage_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rows of every staging and star table and the shape of the feature table."""
    staged = {d.staging_table: _staged(spark, raw_dir, d) for d in (SALES, INVENTORY, HR)}
    tables = jobs.star_tables(staged["stg_sales"], staged["stg_inventory"], staged["stg_hr"])
    features = jobs.features_from_tables(tables["fact_sales"], staged["stg_hr"],
                                         tables["fact_inventory_snapshot"])
    return jobs.stage_row_counts(spark, staged, tables, features)


def run_pca(spark: SparkSession, raw_dir: str) -> DataFrame:
    """From a built warehouse: monthly features, median fill, z-scores, PCA and reports."""
    warehouse_dir, _ = _warehouse(spark, raw_dir, "run_pca")
    report_dir = f"{warehouse_dir.rsplit('/', 1)[0]}/reports"
    return jobs.run_pca(spark, warehouse_dir, _staging_dir(spark, raw_dir, HR), report_dir, n_components=5)


def run_all(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw tables to staging, star schema and PCA reports in one application."""
    return jobs.run_all(spark, raw_dir, run_folder(spark, "run_all"), n_components=5)


def _default_cutoff(raw_sales: DataFrame):
    """A cutoff that leaves the last 90 days of landed workbooks as the new batch."""
    return raw_sales.agg(F.max("loaded_at") - F.expr("INTERVAL 90 DAYS")).first()[0]


def merge_sales_batch(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage workbooks landed up to a cutoff, then merge the later ones into that staging."""
    raw_sales = raw.read_raw(raw.parsing_session(spark), raw_dir, SALES)
    mapping = raw.read_mapping(spark, raw_dir, "sales")
    later = F.col("loaded_at") > F.lit(_default_cutoff(raw_sales))
    path = f"{run_folder(spark, 'merge_sales_batch')}/{SALES.staging_table}"
    incremental.merge_batch(spark, path, raw_sales.where(~later), mapping, SALES)
    return incremental.merge_batch(spark, path, raw_sales.where(later), mapping, SALES).rows


def refresh_star_incremental(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the warehouse up to a cutoff, then refresh it with the later workbooks."""
    folder = run_folder(spark, "refresh_star_incremental")
    later = F.col("loaded_at") > F.lit(_default_cutoff(raw.read_raw(spark, raw_dir, SALES)))

    def merge(landed) -> dict[str, DataFrame]:
        """Merge each domain's rows that landed then; returns the rows this added."""
        return jobs.run_together({d.name: (lambda d=d: incremental.merge_batch(
            spark, f"{folder}/staging/{d.staging_table}", raw.read_raw(raw.parsing_session(spark), raw_dir, d).where(landed),
            raw.read_mapping(spark, raw_dir, d.name), d).added) for d in DOMAINS.values()})

    merge(~later)
    jobs.build_star(spark, f"{folder}/staging", f"{folder}/warehouse")
    return jobs.counts_frame(spark, incremental.refresh_star(spark, merge(later), f"{folder}/warehouse"))


# -- reports ------------------------------------------------------------------


def _dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    metrics = _metrics(spark, raw_dir)
    return star.add_unknown_row(rfm.segment_customers(metrics, rfm.quintile_cuts(metrics)), "customer_key", 0)


def segment_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, spend and mean recency per RFM segment."""
    from starlens.operators import analytics

    return analytics.segment_summary(_dim_customer(spark, raw_dir))


def monthly_sales_by_segment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly lines and amount per customer segment."""
    from starlens.operators import analytics

    return analytics.monthly_sales_by_segment(star.fact_sales(_staged(spark, raw_dir, SALES)),
                                              _dim_customer(spark, raw_dir))


def store_monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales per store."""
    from starlens.operators import analytics

    return analytics.store_monthly_sales(star.fact_sales(_staged(spark, raw_dir, SALES)))


def warehouse_monthly_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly inventory features per warehouse."""
    from starlens.operators import analytics

    return analytics.warehouse_monthly_inventory(
        star.fact_inventory_snapshot(_staged(spark, raw_dir, INVENTORY)))


def department_monthly_hr(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly HR features per department."""
    from starlens.operators import analytics

    return analytics.department_monthly_hr(_staged(spark, raw_dir, HR))


def top_products_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The ten best-selling products of each month."""
    from starlens.operators import analytics

    return analytics.top_products_monthly(star.fact_sales(_staged(spark, raw_dir, SALES)), 10)


def approx_monthly_distinct_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    from starlens.operators import analytics

    return analytics.approx_monthly_distinct_customers(star.fact_sales(_staged(spark, raw_dir, SALES)))


def sales_arrival_lag(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales lines by sale month and landing month."""
    from starlens.operators import analytics

    return analytics.sales_arrival_lag(_staged(spark, raw_dir, SALES))


def repeat_rows_by_file(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per workbook, raw rows and the repeats staging dropped."""
    from starlens.operators import analytics

    parts = [analytics.repeat_rows_by_file(d.name, raw.read_raw(spark, raw_dir, d), _staged(spark, raw_dir, d))
             for d in (SALES, INVENTORY, HR)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def product_inventory_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Share of sold products that appear in inventory."""
    from starlens.operators import analytics

    return analytics.product_inventory_coverage(_staged(spark, raw_dir, SALES),
                                                _staged(spark, raw_dir, INVENTORY))


def fact_key_orphans(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fact rows whose foreign key has no dimension row, and null keys."""
    from starlens.operators import analytics
    from starlens.sources import warehouse

    stored = warehouse.open_warehouse(spark, _warehouse(spark, raw_dir, "fact_key_orphans")[0])
    return analytics.fact_key_orphans({t: stored.table(t) for t in STAR_TABLES})


def rfm_monthly_snapshots(spark: SparkSession, raw_dir: str) -> DataFrame:
    """RFM segmentation at every month end."""
    return rfm.rfm_monthly_snapshots(_staged(spark, raw_dir, SALES), reuse=materialize)


def segment_migration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers moving between segments from one month end to the next."""
    return rfm.segment_migration(rfm_monthly_snapshots(spark, raw_dir))


def customer_cohorts(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers by first-purchase month, followed month by month."""
    from starlens.operators import analytics

    return analytics.customer_cohorts(_staged(spark, raw_dir, SALES))


def stock_cover_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days of sales that each product's latest stock covers, per month."""
    return products.stock_cover_days(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))


def product_category_monthly(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly sales per stocked product category."""
    return products.product_category_monthly(fact_sales(spark, raw_dir), dim_product(spark, raw_dir))


def product_pairs(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of products that share receipts."""
    return products.product_pairs(_staged(spark, raw_dir, SALES))


def monthly_gross_profit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue, cost at the time of sale, and gross profit."""
    return products.monthly_gross_profit(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))


def forecast_product_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Expected unit sales of each product in the next three months, and the stock left after them."""
    return products.forecast_product_demand(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))


def dim_employee_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Employees' stays in departments, with validity dates and median pay."""
    return star.dim_employee_history(_staged(spark, raw_dir, HR))


def ingest_partner_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage partner shops' workbooks, each with its own headers, and return the rows as written."""
    return jobs.ingest_partner_sales(spark, raw_dir, run_folder(spark, "ingest_partner_sales"))


def profile_staging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Nulls, distinct values and range of every staged column."""
    from starlens.operators import analytics

    parts = [analytics.profile_columns(_staged(spark, raw_dir, d), d.staging_table) for d in (SALES, INVENTORY, HR)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def run_pca_partial_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Explained variance for a chain with sales only, with HR too, and with inventory too.

    Each case reads the sources it is given and no other, and writes its reports.
    """
    folder = run_folder(spark, "run_pca_partial_sources")
    facts = star.fact_sales(_staged(spark, raw_dir, SALES))
    parts = []
    for supplied in ("sales", "sales+hr", "sales+inventory"):
        hr = _staged(spark, raw_dir, HR) if "hr" in supplied else None
        inventory = star.fact_inventory_snapshot(_staged(spark, raw_dir, INVENTORY)) if "inventory" in supplied else None
        variance = jobs.write_pca_reports(spark, jobs.features_from_tables(facts, hr, inventory), f"{folder}/{supplied}")
        # what rounding leaves of a component without variance counts as none
        ratio = F.when(F.col("explained_variance_ratio") >= 1e-12, F.col("explained_variance_ratio")).otherwise(0.0)
        parts.append(variance.withColumn("explained_variance_ratio", ratio)
                     .select(F.lit(supplied).alias("supplied"), *variance.columns))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def star_sql_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales by quarter and customer segment with subtotals, by SQL over the published star tables."""
    from starlens.operators import analytics
    from starlens.sources import warehouse

    warehouse.publish_for_sql(spark, _warehouse(spark, raw_dir, "star_sql_report")[0])
    return spark.sql(analytics.SALES_BY_QUARTER_AND_SEGMENT)


def repair_misread_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales with numbers mended that were read a thousand times too large, as a table of their own."""
    return jobs.repair_sales(_staged(spark, raw_dir, SALES), f"{run_folder(spark, 'repair_misread_sales')}/sales_repaired")


def sales_change_drivers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each month's change in sales by prices, volumes, and products added or dropped."""
    return sales_review.sales_change_drivers(_staged(spark, raw_dir, SALES))


def stock_ledger(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per product and month: opening stock, units sold, closing stock and what was received or lost."""
    return products.stock_ledger(_staged(spark, raw_dir, SALES), _staged(spark, raw_dir, INVENTORY))


def forget_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Staged sales without the customers last heard of before 2025, stored with the star tables made from them.

    The rows come straight from the workbooks, so no copy with a forgotten customer is ever stored.
    """
    rows = jobs.staged_rows(raw.parsing_session(spark), raw_dir, SALES)
    return jobs.forget_customers(spark, {"sales": rows}, dt.datetime(2025, 1, 1), run_folder(spark, "forget_customers"))
