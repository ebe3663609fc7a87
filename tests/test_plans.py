"""Physical plan checks: no Python evaluation, no needless shuffles, bounded windows."""

import pytest

from starlens.config import INVENTORY, SALES
from starlens.operators import star
from starlens.plans import queries as q


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def staged(spark, data_root, tmp_path_factory):
    base = tmp_path_factory.mktemp("staged")
    out = {}
    for d in (SALES, INVENTORY):
        path = f"{base}/{d.staging_table}"
        q.jobs.staged_rows(spark, f"{data_root}/sf0.001", d).write.parquet(path)
        out[d.name] = spark.read.parquet(path)
    return out


def test_facts_are_single_projections(staged):
    for df in (star.fact_sales(staged["sales"]), star.fact_inventory_snapshot(staged["inventory"])):
        plan = _plan(df)
        assert "Exchange" not in plan and "Sort" not in plan


@pytest.mark.parametrize("name", ["ingest_sales", "dim_customer", "monthly_features", "rfm_monthly_snapshots",
                                  "top_products_monthly", "parse_decimal", "employee_profile"])
def test_no_python_in_plans(spark, data_root, name):
    plan = _plan(getattr(q, name)(spark, f"{data_root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert node not in plan


def test_windows_are_partitioned(spark, data_root):
    for name in ["rfm_monthly_snapshots", "segment_migration", "top_products_monthly", "employee_profile"]:
        plan = _plan(getattr(q, name)(spark, f"{data_root}/sf0.001"))
        for line in plan.splitlines():
            if "Window [" in line:
                assert "windowspecdefinition(" in line and "SinglePartition" not in line
                # every window here names a partition key before its ordering
                spec = line.split("windowspecdefinition(", 1)[1]
                assert not spec.lstrip().startswith(("specifiedwindowframe", "ASC", "DESC")), line


def test_staged_scan_prunes_columns(staged):
    plan = _plan(star.fact_sales(staged["sales"]).select("date_id", "sales_amount"))
    assert "ReadSchema: struct<sale_date:timestamp_ntz,sales_amount:double>" in plan
