"""Properties: staged parsing equals the single expression, keys round-trip, and
de-duplication is idempotent and does not depend on partitioning."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starlens.functions import date_from_key, date_key, parse_decimal_text
from starlens.operators import cleaning

SETTINGS = settings(max_examples=10, deadline=None)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.,- _eE", max_size=12)), min_size=1,
                max_size=30))
def test_parsing_matches_single_expression(spark, cells):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, s string")
    staged = {r.i: r.s for r in cleaning.coerce_numeric(df, ["s"]).collect()}
    single = {r.i: r.v for r in df.select("i", parse_decimal_text(F.col("s")).alias("v")).collect()}
    assert staged == single


@SETTINGS
@given(st.lists(st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2200, 12, 31)), min_size=1,
                max_size=20))
def test_date_key_round_trip(spark, dates):
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    rows = df.select("d", date_from_key(date_key(F.col("d"))).alias("back")).collect()
    assert all(r.d == r.back for r in rows)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 3), st.integers(0, 5)),
                min_size=1, max_size=40), st.integers(1, 7))
def test_dedupe_does_not_depend_on_partitioning(spark, rows, parts):
    data = [(v, w, f"f{i % 3}", i, dt.datetime(2024, 1, 1 + n)) for i, (v, w, n) in enumerate(rows)]
    df = spark.createDataFrame(data, "v string, w long, source_file string, source_row long, "
                                     "loaded_at timestamp_ntz")
    one = sorted(cleaning.drop_duplicate_rows(df.coalesce(1)).collect(), key=str)
    many = sorted(cleaning.drop_duplicate_rows(df.repartition(parts)).collect(), key=str)
    assert one == many
    twice = cleaning.drop_duplicate_rows(cleaning.drop_duplicate_rows(df))
    assert sorted(twice.collect(), key=str) == one
