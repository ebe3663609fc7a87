"""Domain descriptions: raw tables, canonical columns and staging schemas.

Each of the three domains (sales, inventory, hr) arrives as a raw table of
spreadsheet rows with the workbook's headers and three provenance columns.
The column mapping (the ``header_map`` table) renames raw headers to the
canonical names listed here; the types below are what staging stores.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType, _parse_datatype_string

PROVENANCE = ["source_file", "source_row", "loaded_at"]
PROVENANCE_TYPES = {"source_file": "string", "source_row": "bigint", "loaded_at": "timestamp_ntz"}


@dataclass(frozen=True)
class Domain:
    """What the pipeline knows about one source domain."""

    name: str
    raw_table: str
    staging_table: str
    # canonical column -> staged type, in mapping position order
    columns: dict[str, str]
    measures: list[str]
    dates: list[str]
    # free-text columns that the mapping does not name but staging keeps
    extras: list[str] = field(default_factory=list)
    # type a canonical column has before coercion, where it differs from staging
    raw_types: dict[str, str] = field(default_factory=dict)

    def raw_type(self, column: str) -> str:
        return self.raw_types.get(column, self.columns[column])

    @property
    def staging_schema(self) -> StructType:
        fields = [StructField(c, _parse_datatype_string(t)) for c, t in self.columns.items()]
        fields += [StructField(c, _parse_datatype_string("string")) for c in self.extras]
        fields += [StructField(c, _parse_datatype_string(t)) for c, t in PROVENANCE_TYPES.items()]
        return StructType(fields)

    @property
    def staging_columns(self) -> list[str]:
        return [*self.columns, *self.extras, *PROVENANCE]


SALES = Domain(
    name="sales",
    raw_table="sale_rows",
    staging_table="stg_sales",
    columns={
        "sale_id": "bigint", "sale_date": "timestamp_ntz", "product_id": "bigint",
        "customer_id": "bigint", "store_id": "bigint", "quantity": "double",
        "unit_price": "double", "discount_percent": "double", "sales_amount": "double",
        "profit_margin": "double",
    },
    measures=["quantity", "unit_price", "discount_percent", "sales_amount", "profit_margin"],
    dates=["sale_date"],
    extras=["Notes"],
    raw_types={"sale_date": "string", "unit_price": "string", "discount_percent": "string",
               "sales_amount": "string", "profit_margin": "string"},
)

INVENTORY = Domain(
    name="inventory",
    raw_table="stock_snapshots",
    staging_table="stg_inventory",
    columns={
        "inventory_id": "bigint", "snapshot_date": "timestamp_ntz", "warehouse_id": "bigint",
        "category_id": "bigint", "product_code": "string", "stock_qty": "double",
        "reorder_level": "double", "unit_cost": "double", "total_value": "double",
    },
    measures=["stock_qty", "reorder_level", "unit_cost", "total_value"],
    dates=["snapshot_date"],
    extras=["Bin_Location"],
    raw_types={"snapshot_date": "string", "stock_qty": "string", "unit_cost": "string",
               "total_value": "string"},
)

HR = Domain(
    name="hr",
    raw_table="staff_reviews",
    staging_table="stg_hr",
    columns={
        "record_id": "bigint", "employee_id": "bigint", "review_date": "timestamp_ntz",
        "department_id": "bigint", "performance_score": "double", "hours_worked": "double",
        "overtime_hours": "double", "salary": "double", "bonus": "double",
    },
    measures=["performance_score", "hours_worked", "overtime_hours", "salary", "bonus"],
    dates=["review_date"],
    extras=["Comments"],
    raw_types={"review_date": "string", "overtime_hours": "string", "salary": "string",
               "bonus": "string"},
)

DOMAINS = {d.name: d for d in (SALES, INVENTORY, HR)}

# The monthly feature columns, in report order.
SALES_FEATURES = ["sales_amount_total", "sales_qty_total", "avg_discount", "avg_profit_margin"]
HR_FEATURES = ["perf_score_avg", "hours_worked_avg", "overtime_ratio", "salary_avg", "bonus_avg"]
INVENTORY_FEATURES = ["inv_stock_avg", "inv_stockouts", "inv_reorder_gap_avg", "unit_cost_avg",
                      "inv_value_total"]
FEATURES = SALES_FEATURES + HR_FEATURES + INVENTORY_FEATURES

STAR_TABLES = ["dim_date", "dim_product", "dim_customer", "dim_store", "dim_employee",
               "fact_sales", "fact_inventory_snapshot"]
