"""Merges, refreshes and versions: results equal full builds, and only what a batch touches is read or written."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from starlens.config import DOMAINS, SALES, STAR_TABLES
from starlens.operators.cleaning import row_hashes, stage_rows
from starlens.plans import incremental, jobs
from starlens.sources import raw, staging, versions, warehouse
from starlens.sources.versions import Change


def rows(df):
    return sorted(df.collect(), key=str)


def sale(number, date, note="n", landed=1, customer=5, store=2, product=7):
    """A raw sales line made up for the test, in a workbook that landed on that day of May."""
    return (number, date, product, customer, store, 1.0, "2.5", None, "1.234,5", None, note, f"w{landed}.xlsx", number, dt.datetime(2024, 5, landed))


@pytest.fixture()
def raw_sales(spark, data_root):
    schema = spark.read.parquet(f"{data_root}/sf0.001/sale_rows.parquet").schema
    return lambda *lines: spark.createDataFrame(lines, schema)


@pytest.fixture()
def mapping(spark, data_root):
    return raw.read_mapping(spark, f"{data_root}/sf0.001", "sales")


@pytest.mark.parametrize("start", ["plain table", "first batch"])
def test_merged_batches_equal_a_full_ingest(spark, data_root, scratch, mapping, start):
    landed = raw.read_raw(spark, f"{data_root}/odd", SALES)
    first, second = landed.agg(F.percentile_approx("loaded_at", [0.5, 0.8])).first()[0]
    batches = [landed.where(F.col("loaded_at") <= first), landed.where((F.col("loaded_at") > first) & (F.col("loaded_at") <= second)),
               landed.where(F.col("loaded_at") > second)]
    if start == "plain table":
        staging.write_staging(stage_rows(batches[0], mapping, SALES), scratch)
    else:
        incremental.merge_batch(spark, scratch, batches[0], mapping, SALES)
    merged = [incremental.merge_batch(spark, scratch, b, mapping, SALES) for b in batches[1:]]
    full = rows(stage_rows(landed, mapping, SALES))
    assert rows(merged[1].rows) == full == rows(incremental.read_staged(spark, scratch, SALES))
    assert rows(merged[1].added) == [r for r in full if r.loaded_at > second]
    again = incremental.merge_batch(spark, scratch, batches[1], mapping, SALES)
    assert rows(again.rows) == full and rows(again.added) == [r for r in full if first < r.loaded_at <= second]
    with pytest.raises(ValueError, match="can't be merged"):  # a larger batch that holds rows merged before
        incremental.merge_batch(spark, scratch, landed.where(F.col("loaded_at") > first), mapping, SALES)
    assert incremental.merge_batch(spark, scratch, landed.limit(0), mapping, SALES).added.count() == 0


def test_a_merge_opens_no_other_month(spark, scratch, mapping, raw_sales):
    merge = lambda *lines: incremental.merge_batch(spark, scratch, raw_sales(*lines), mapping, SALES)
    merge(sale(1, "2024-01-05"), sale(2, "2024-02-05"), sale(3, "n/a"))
    before = versions.snapshot(spark, scratch).parts("stg_sales")
    assert set(before) == {"month=2024-01", "month=2024-02", "month=none"}
    for path in glob.glob(f"{scratch}/*/stg_sales/month=2024-01/*.parquet"):
        with open(path, "wb") as file:
            file.write(b"made unreadable by the test")
    added = merge(sale(2, "2024-02-05", landed=2), sale(4, "05/02/2024", landed=2), sale(5, "2024-03-01", landed=2)).added
    assert sorted(r.sale_id for r in added.collect()) == [4, 5]
    after = versions.snapshot(spark, scratch).parts("stg_sales")
    assert after["month=2024-01"] == before["month=2024-01"] and after["month=none"] == before["month=none"]
    assert len(after["month=2024-02"]) == 2


def test_a_first_batch_goes_straight_to_its_months(spark, scratch, mapping, raw_sales, monkeypatch):
    monkeypatch.setattr(incremental, "materialize", None)  # there is nothing to compare it with, so no copy to keep for that
    batch = raw_sales(sale(1, "2024-01-05"), sale(2, "2024-02-05"), sale(2, "2024-02-05"))
    assert sorted(r.sale_id for r in incremental.merge_batch(spark, scratch, batch, mapping, SALES).added.collect()) == [1, 2]
    assert incremental.merge_batch(spark, scratch, batch, mapping, SALES).added.count() == 2


def test_crowded_months_are_gathered(spark, scratch, mapping, raw_sales):
    for day in (1, 2, 3):
        merged = incremental.merge_batch(spark, scratch, raw_sales(sale(day, "2024-01-05", landed=day)), mapping, SALES)
    want = rows(merged.rows)
    assert incremental.compact_staging(spark, scratch, SALES, most=5) == []
    assert incremental.compact_staging(spark, scratch, SALES, most=2) == ["month=2024-01"]
    assert len(versions.snapshot(spark, scratch).parts("stg_sales")["month=2024-01"]) == 1
    assert rows(incremental.read_staged(spark, scratch, SALES)) == want
    again = incremental.merge_batch(spark, scratch, raw_sales(sale(2, "2024-01-05", landed=2)), mapping, SALES)
    assert [r.sale_id for r in again.added.collect()] == [2]


def test_hashes_tell_apart_what_comparison_does(spark):
    df = spark.createDataFrame([(None, 5, 0.0), (5, None, 0.0), (5, None, -0.0), (5, 5, None), (None, None, 5.0)], "a long, b long, c double")
    pairs = [tuple(r) for r in df.select(*row_hashes(df, df.columns)).collect()]
    assert pairs[1] == pairs[2] and len({h for p in pairs for h in p}) == 8


def test_two_refreshes_equal_a_full_build_and_rerun_cleanly(spark, data_root, scratch):
    raw_dir = f"{data_root}/odd"
    first, second = raw.read_raw(spark, raw_dir, SALES).agg(F.percentile_approx("loaded_at", [0.5, 0.8])).first()[0]

    def merge(since, until):
        landed = (F.col("loaded_at") > since) & (F.col("loaded_at") <= until)
        return {d.name: incremental.merge_batch(spark, f"{scratch}/staging/{d.staging_table}", raw.read_raw(spark, raw_dir, d).where(landed),
                                                raw.read_mapping(spark, raw_dir, d.name), d).added for d in DOMAINS.values()}

    merge(dt.datetime(1900, 1, 1), first)
    jobs.build_star(spark, f"{scratch}/staging", f"{scratch}/wh")
    incremental.refresh_star(spark, merge(first, second), f"{scratch}/wh")
    new_rows = merge(second, dt.datetime(9999, 1, 1))
    counts = incremental.refresh_star(spark, new_rows, f"{scratch}/wh")
    version = versions.snapshot(spark, f"{scratch}/wh").number
    assert incremental.refresh_star(spark, new_rows, f"{scratch}/wh") == counts
    assert versions.snapshot(spark, f"{scratch}/wh").number == version
    with pytest.raises(ValueError, match="already holds"):
        incremental.refresh_star(spark, {"sales": new_rows["sales"].limit(3)}, f"{scratch}/wh")
    jobs.ingest(spark, raw_dir, f"{scratch}/full")
    assert counts == jobs.build_star(spark, f"{scratch}/full", f"{scratch}/wh_full")
    for table in STAR_TABLES:
        assert rows(warehouse.read_warehouse(spark, f"{scratch}/wh", table)) == rows(warehouse.read_warehouse(spark, f"{scratch}/wh_full", table)), table


def test_a_refresh_rewrites_only_buckets_that_change(spark, scratch, mapping, raw_sales):
    def add(*lines):
        return {"sales": incremental.merge_batch(spark, f"{scratch}/staging/stg_sales", raw_sales(*lines), mapping, SALES).added}

    add(*[sale(i, "2024-01-05", store=i, product=i) for i in range(1, 60)])
    jobs.build_star(spark, f"{scratch}/staging", f"{scratch}/wh", supplied=["sales"])
    before = versions.snapshot(spark, f"{scratch}/wh")
    incremental.refresh_star(spark, add(sale(90, "2024-01-06", store=3, product=3, landed=2)), f"{scratch}/wh")
    known = versions.snapshot(spark, f"{scratch}/wh")  # no store or product is new
    assert all(known.parts(t) == before.parts(t) for t in ("dim_store", "dim_product", "dim_employee", "sold_stores"))
    incremental.refresh_star(spark, add(sale(91, "2024-01-06", store=0, product=77, landed=3)), f"{scratch}/wh")
    after = versions.snapshot(spark, f"{scratch}/wh")
    for table, most in (("dim_store", 1), ("dim_product", 2)):  # a new key's bucket, and that of key 0
        changed = {p for p, folders in after.parts(table).items() if before.parts(table).get(p) != folders}
        assert 1 <= len(changed) <= most < len(after.parts(table))
    stores = {r.store_key: r.store_name for r in after.table("dim_store").collect()}
    assert len(stores) == 60 and stores[0] == "Store 0"  # a real store 0 takes the unknown one's place
    assert before.table("dim_store").where("store_key = 0").first().store_name == "UNKNOWN"


def test_a_reader_keeps_its_version_and_writers_notice_each_other(spark, scratch):
    tables = lambda n: {"a": Change(spark.range(n).toDF("k")), "b": Change(spark.range(n).toDF("k"))}
    empty = versions.snapshot(spark, scratch)
    first = versions.publish(empty, tables(3))
    reader = versions.snapshot(spark, scratch)
    seen = reader.table("a").count()
    versions.publish(first, tables(5))  # between the two reads
    assert (seen, reader.table("b").count()) == (3, 3)
    with pytest.raises(versions.CompetingWriteError):
        versions.publish(first, tables(9))
    assert [versions.snapshot(spark, scratch).table(t).count() for t in "ab"] == [5, 5]
    with pytest.raises(FileNotFoundError, match="table c"):
        reader.table("c")
