"""Staging and what builds on it reads large inputs once, in parts that fit into memory."""

import datetime as dt

from starlens.config import SALES
from starlens.operators.cleaning import drop_duplicate_rows, new_rows_only
from starlens.plans import jobs
from starlens.sources import raw


def _sales(spark, *rows):
    """Made-up sales: (sale_id, customer_id, amount, landing year)."""
    schema = SALES.staging_schema
    return spark.createDataFrame([tuple({"sale_id": sale, "customer_id": customer, "sales_amount": amount, "Notes": "by phone",
                                         "source_file": "made-up.xlsx", "source_row": n, "loaded_at": dt.datetime(year, 1, 2)}.get(f)
                                        for f in schema.names) for n, (sale, customer, amount, year) in enumerate(rows)], schema)


def test_sheets_are_parsed_in_small_parts(spark, data_root, scratch, monkeypatch):
    read = []
    monkeypatch.setattr(jobs, "stage_rows", lambda df, *args: read.append(df) or df.limit(1))
    before = spark.conf.get(raw.SPLIT_SIZE)
    spark.conf.set("spark.sql.shuffle.partitions", 7)
    try:
        jobs.ingest_domain(spark, f"{data_root}/sf0.001", scratch, SALES)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    settings = read[0].sparkSession.conf
    assert int(settings.get(raw.SPLIT_SIZE).removesuffix("b")) <= 16 << 20
    assert settings.get("spark.sql.shuffle.partitions") == "7"
    assert spark.conf.get(raw.SPLIT_SIZE) == before


def test_a_batch_is_compared_with_hashes_of_earlier_rows(spark, capsys):
    earlier = _sales(spark, (1, None, 0.0, 2020), (2, 6, None, 2020))
    fresh = new_rows_only(_sales(spark, (1, None, -0.0, 2021), (2, None, 6.0, 2021), (2, 6, None, 2021)), earlier, SALES)
    assert [(r.sale_id, r.customer_id, r.sales_amount) for r in fresh.collect()] == [(2, None, 6.0)]
    fresh.explain("simple")
    assert "LeftAnti" in (plan := capsys.readouterr().out) and "coalesce(Notes" not in plan
