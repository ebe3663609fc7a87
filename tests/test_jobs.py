"""Storage round trips and end-to-end jobs on the smallest tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.config import HR, SALES, STAR_TABLES
from starlens.plans import jobs
from starlens.sources import reports, staging, warehouse


def test_staging_round_trip_parquet_and_csv(spark, scratch):
    # made-up rows: long text with accents and CJK, quotes and a line break
    rows = [(1, dt.datetime(2024, 1, 2, 3, 4, 5, 678901), None, 2, 3, 1.5, 2.25, None, 3.0, 4.0,
             'très "long"\n' + "文字" * 2000, "f", 1, dt.datetime(2024, 2, 1, 0, 0, 0, 1)),
            (None, None, 7, None, None, None, None, None, None, None, None, "f", 2,
             dt.datetime(2024, 2, 1))]
    df = spark.createDataFrame(rows, SALES.staging_schema)
    path = f"{scratch}/stg_sales"
    assert staging.write_staging(df, path) == "parquet"
    back = staging.read_staging(spark, path, SALES.staging_schema, "stg_sales")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
    # when the Parquet writer fails, the same rows come back from CSV
    odd = df.unionByName(df.limit(1).withColumn("Notes", F.lit(" blanks ")).withColumn("source_file", F.lit("")))
    codec = spark.conf.get("spark.sql.parquet.compression.codec")
    try:
        spark.conf.set("spark.sql.parquet.compression.codec", "lzo")  # not installed
        assert staging.write_staging(odd, path) == "csv"
    finally:
        spark.conf.set("spark.sql.parquet.compression.codec", codec)
    back_csv = staging.read_staging(spark, path, SALES.staging_schema, "stg_sales")
    assert sorted(back_csv.collect(), key=str) == sorted(odd.collect(), key=str)
    assert staging.write_staging(df, path) == "parquet"
    assert staging.read_staging(spark, path, SALES.staging_schema).count() == 2  # Parquet comes before any CSV
    with pytest.raises(FileExistsError):
        staging.write_staging(odd, path, fmt="csv")
    broken = df.select(F.raise_error(F.lit("bad row")).cast("long").alias("sale_id"))
    with pytest.raises(Exception, match="bad row"):
        staging.write_staging(broken, f"{scratch}/broken")
    with pytest.raises(FileNotFoundError, match="stg_hr"):
        staging.read_staging(spark, f"{scratch}/missing", HR.staging_schema, "stg_hr")


def test_run_all_writes_everything(spark, data_root, scratch):
    raw_dir = f"{data_root}/sf0.001"
    variance = jobs.run_all(spark, raw_dir, scratch, n_components=5).collect()
    assert [r.component for r in variance] == ["PC1", "PC2", "PC3", "PC4", "PC5"]
    for table in STAR_TABLES:
        assert not warehouse.read_warehouse(spark, f"{scratch}/warehouse", table).isEmpty()
    feats = reports.read_report(spark, f"{scratch}/reports/features_monthly")
    assert feats.columns[0] == "month" and len(feats.columns) == 15
    assert feats.where(F.col("sales_amount_total").isNull()).count() == 0
    loadings = reports.read_report(spark, f"{scratch}/reports/pca_loadings")
    assert loadings.count() == 14
    scanned = warehouse.scan_warehouse(warehouse.open_warehouse(spark, f"{scratch}/warehouse"))
    assert scanned.columns == ["fact", "source_file", "source_row", "date", "m1", "m2", "m3", "m4"]


def test_a_stopped_write_leaves_the_warehouse_as_it_was(spark, scratch):
    first = {"dim_store": spark.range(3).toDF("k"), "fact_sales": spark.range(5).toDF("k")}
    warehouse.write_warehouse(spark, first, scratch)
    with pytest.raises(Exception, match="made up"):
        broken = spark.range(9).select(F.raise_error(F.lit("made up")).cast("long").alias("k"))
        warehouse.write_warehouse(spark, {"dim_store": spark.range(7).toDF("k"), "fact_sales": broken}, scratch)
    assert [warehouse.read_warehouse(spark, scratch, t).count() for t in first] == [3, 5]
    counts = warehouse.write_warehouse(spark, {"dim_store": spark.range(1).toDF("k")}, scratch, {"fact_sales": first["fact_sales"]})
    assert counts == {"dim_store": 1, "fact_sales": 10}


def test_empty_sources(spark, data_root, scratch):
    from starlens.config import DOMAINS
    from starlens.plans import queries as q

    raw_dir = f"{scratch}/raw"
    for t in [d.raw_table for d in DOMAINS.values()]:
        src = spark.read.parquet(f"{data_root}/sf0.001/{t}.parquet")
        src.limit(0).write.parquet(f"{raw_dir}/{t}.parquet")
    spark.read.parquet(f"{data_root}/sf0.001/header_map.parquet").write.parquet(f"{raw_dir}/header_map.parquet")
    counts = {r.domain: (r.raw_rows, r.staged_rows) for r in q.ingest(spark, raw_dir).collect()}
    assert counts == {"sales": (0, 0), "inventory": (0, 0), "hr": (0, 0)}
    built = {r.table_name: r.rows for r in q.build_star(spark, raw_dir).collect()}
    assert built["dim_date"] == 0 and built["fact_sales"] == 0
    assert built["dim_customer"] == 1 and built["dim_store"] == 1  # the unknown members
    assert q.monthly_features(spark, raw_dir).count() == 0
    with pytest.raises(ValueError, match="no monthly features"):
        q.run_pca(spark, raw_dir)
