"""Number and date parsing, keys and scores on hand-written cells."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens.functions import (
    date_from_key,
    date_key,
    parse_decimal_text,
    parse_timestamp,
    product_code_from_id,
    product_id_from_code,
    quintile_score,
    segment_label,
    whole_days_between,
)
from starlens.operators.cleaning import coerce_numeric

DECIMAL_CASES = [
    ("1.234,56", 1234.56), ("1,234.56", 1234.56), ("1234,56", 1234.56), ("1 234,56", 1234.56),
    (None, None), ("abc", None), ("1.234", 1234.0), ("1,234", 1234.0),
    ("1.234.567", 1234567.0), ("1,234,567", 1234567.0), ("1.234,567", 1234567.0),
    ("0.125", 125.0), (".125", 0.125), ("1.2345", 1.2345), ("1,234,56", 1234.56),
    ("-1.234,5", -1234.5), ("1e3", 1000.0), ("1_000", 1000.0), ("", None), ("$5", None),
    ("5%", None), ("12,34,56", None), ("1d", None), ("nan", None), ("7.500", 7500.0),
    (" \t12,5\u00a0", 12.5), ("1\u00a0234,56", None), ("n/a", None), ("-", None), ("#VALUE!", None),
    ("1__000", None), ("_1", None), ("1_", None), ("+.5e-1", 0.05), ("5.", 5.0),
    ("12,5", 12.5), ("-12.50", -12.5), ("+7", 7.0), ("12,5\n", 12.5), ("12.5\u2028", 12.5), ("0012", 12.0), ("1,2,", None),
]


def test_parse_decimal_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DECIMAL_CASES)], "i int, s string")
    single = {r.i: r.v for r in df.select("i", parse_decimal_text(F.col("s")).alias("v")).collect()}
    staged = {r.i: r.s for r in coerce_numeric(df, ["s"]).collect()}
    for i, (text, want) in enumerate(DECIMAL_CASES):
        for got in (single[i], staged[i]):
            if want is None:
                assert got is None, text
            else:
                assert got == pytest.approx(want), text


def test_numeric_column_keeps_values(spark):
    df = spark.createDataFrame([(12.5,), (1000.0,), (float("nan"),), (None,), (0.125,)], "x double")
    assert [r.x for r in coerce_numeric(df, ["x", "absent"]).collect()] == [12.5, 1000.0, None, None, 0.125]


DATE_CASES = [
    ("2023-05-06 07:08:09", dt.datetime(2023, 5, 6, 7, 8, 9)),
    ("2023-05-06T07:08:09", dt.datetime(2023, 5, 6, 7, 8, 9)),
    ("2022-09-16 20:03:27.997200", dt.datetime(2022, 9, 16, 20, 3, 27, 997200)),
    ("2023-05-06", dt.datetime(2023, 5, 6)), ("06/05/2023", dt.datetime(2023, 5, 6)),
    ("2023/05/06", dt.datetime(2023, 5, 6)), (" 2022-05-06 ", dt.datetime(2022, 5, 6)),
    ("31/02/2023", None), ("2023-13-01", None), ("45123", None), ("n/a", None), ("", None),
    (None, None), ("00/00/0000", None), ("2023-5-6", None), ("2023-05-06 24:00:00", None),
    ("2023-05-06 23:59:60", None), ("2024-02-29", dt.datetime(2024, 2, 29)), ("see note", None),
    # the day the clocks go forward in much of Europe; no zone applies to naive times
    ("2023-03-26 02:30:00", dt.datetime(2023, 3, 26, 2, 30)),
]


def test_dates_are_rearranged_without_regular_expressions(spark):
    parsed = spark.range(1).select(parse_timestamp(F.col("id").cast("string")).alias("t"))
    plan = parsed._jdf.queryExecution().analyzed().toString()
    assert "RLIKE" in plan and "regexp_replace" not in plan


def test_parse_timestamp_cases(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(DATE_CASES)], "i int, s string")
    got = {r.i: r.t for r in df.select("i", parse_timestamp(F.col("s")).alias("t")).collect()}
    for i, (text, want) in enumerate(DATE_CASES):
        assert got[i] == want, text


def test_date_keys_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 2, 29, 23, 59),), (None,)], "d timestamp_ntz")
    rows = df.select(date_key(F.col("d")).alias("k")).select(
        "k", date_from_key(F.col("k")).alias("back")).collect()
    assert rows[0].k == 20240229 and rows[0].back == dt.date(2024, 2, 29)
    assert rows[1].k is None and rows[1].back is None
    bad = spark.createDataFrame([(20230231,), (20231301,)], "k int").select(date_from_key(F.col("k")).alias("d"))
    assert [r.d for r in bad.collect()] == [None, None]


def test_product_codes(spark):
    df = spark.createDataFrame([("PRD_0084",), ("prd-84",), ("PRD_0084 ",), ("PRD_NEW",), (None,)], "c string")
    assert [r.i for r in df.select(product_id_from_code(F.col("c")).alias("i")).collect()] == [84, 84, None, None, None]
    ids = spark.createDataFrame([(84,), (12345,), (None,)], "i long")
    assert [r.c for r in ids.select(product_code_from_id(F.col("i")).alias("c")).collect()] == [
        "PRD_0084", "PRD_12345", None]


def test_scores_and_labels(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    cuts = [1.6, 2.2, 2.8, 5.8]
    up = [r.s for r in df.select(quintile_score(F.col("x"), cuts).alias("s")).collect()]
    down = [r.s for r in df.select(quintile_score(F.col("x"), cuts, descending=True).alias("s")).collect()]
    assert up == [1, 2, 4, 5, 5] and down == [5, 4, 2, 1, 1]
    totals = spark.createDataFrame([(5,), (6,), (9,), (12,)], "t int")
    assert [r.l for r in totals.select(segment_label(F.col("t")).alias("l")).collect()] == [
        "At Risk", "Regular", "Loyal", "VIP"]


def test_whole_days_are_floored(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 1, 23), dt.datetime(2023, 1, 3, 1)),
                                (dt.datetime(2023, 1, 3, 1), dt.datetime(2023, 1, 1, 23))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r.d for r in df.select(whole_days_between(F.col("a"), F.col("b")).alias("d")).collect()] == [1, -2]
