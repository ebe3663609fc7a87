"""A chain that supplies only some of the sources, and partner workbooks with headers of their own."""

import pytest

from starlens.operators.partner_sheets import stage_partner_sheets
from starlens.plans import jobs


def test_all_jobs_run_without_hr_and_inventory(spark, data_root, scratch):
    for table in ("sale_rows", "header_map"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{scratch}/raw/{table}.parquet")
    variance = jobs.run_all(spark, f"{scratch}/raw", f"{scratch}/work", supplied=["sales"]).collect()
    assert abs(variance[-1].cumulative_variance - 1) < 1e-9
    features = jobs.warehouse_features(spark, f"{scratch}/work/warehouse", f"{scratch}/work/staging", ["sales"])
    assert features.where("salary_avg <> 0 or inv_stock_avg <> 0 or salary_avg is null").isEmpty()
    with pytest.raises(FileNotFoundError, match="inventory source"):
        jobs.ingest(spark, f"{scratch}/raw", f"{scratch}/other")


def test_partner_columns_are_found_by_their_header(spark):
    rows = [("a", 1, ["Item", "Till", "Item", None, "ITEM"]), ("a", 2, [" 7 ", "x", "8", "lost", "é"]), ("a", 3, ["7", "x", "8", None, "é"]),
            ("a", 4, ["7.0"]), ("b", 1, ["Price"]), ("b", 2, ["1.234,50", "beyond"]), ("c", 5, ["no header"])]
    sheets = spark.createDataFrame(rows, "source_file string, source_row long, cells array<string>").selectExpr(
        "*", "timestamp_ntz'2024-01-01' loaded_at")
    staged = stage_partner_sheets(sheets, [("Item", "product_id"), ("Price", "unit_price")])
    got = {(r.source_file, r.source_row): (r.product_id, r.unit_price, r.extras) for r in staged.collect()}
    assert got == {("a", 2): (7, None, ["ITEM=é", "Item=8", "Till=x"]), ("a", 4): (None, None, []),
                   ("b", 2): (None, 1234.5, [])}  # c's row holds as little as a's fourth
