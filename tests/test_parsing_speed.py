"""Parsing whole tables: the loop over the rows stays small enough for machine code, and short cuts change no value."""

import contextlib
import io
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from starlens.config import SALES
from starlens.functions.dates import parse_timestamp
from starlens.functions.numbers import total_parts
from starlens.operators.cleaning import coerce_dates, conform

# Java runs longer methods without compiling them, which takes several times as long
LONGEST_COMPILED = 8000


def test_generated_loops_are_compiled(spark):
    texts = {*SALES.measures, *SALES.dates}
    raw = spark.range(3).select(*[F.col("id").cast("string" if c in texts else SALES.columns[c]).alias(c) for c in SALES.columns],
                                F.lit("made-up.xlsx").alias("source_file"), F.col("id").alias("source_row"))
    mapping = [(c, c, i) for i, c in enumerate(SALES.columns)]
    shown = io.StringIO()
    with contextlib.redirect_stdout(shown):
        conform(raw, mapping, SALES).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", shown.getvalue())]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_dates_are_read_the_same_with_and_without_the_short_cut(spark):
    texts = ["2024-02-29", "2023-02-29", " 2024-01-02 ", "31/12/2023", "31/02/2023", "2023/07/09", "2023/13/09", "2024-01-02 03:04:05",
             "2024-01-02T03:04:05.123456", "2024-01-02T03:04:05.1234567", "2024-01-02 24:00:00", "2024-01-02\n", " 2023/07/09",
             "2024-01", "45000", "n/a", "", " ", None, "02/01/24", "2024-01-02 03:04", "0000-01-01", "9999-12-31", "2024-01-02Z"]
    rows = spark.createDataFrame([(t, t) for t in texts], "text string, day string")
    got = coerce_dates(rows, ["day"]).withColumn("expected", parse_timestamp(F.col("text")))
    assert got.where(~F.col("day").eqNullSafe(F.col("expected"))).count() == 0
    assert got.where("day is not null").count() == 10


def test_totals_of_whole_hundredths_are_exact(spark):
    values = [0.1, 0.2, 0.3, -0.07, 45.95, 1.005, 1 / 3, 1e-9, 999_999.99, 1_000_000.01, 1e14 + 0.5, 3e15, -0.0, None]
    rows = spark.createDataFrame([(g, v) for g in range(3) for v in values * (g + 1)] + [(9, None)], "g int, v double")
    got = {r.g: (r.t, r.t_rest) for r in rows.groupBy("g").agg(*total_parts(F.col("v"), "t")).collect()}
    held = [Decimal(repr(v)).quantize(Decimal("1e-12"), ROUND_HALF_UP) for v in values if v is not None and abs(v) < 1e15]
    assert {g: got[g][0] for g in range(3)} == {g: sum(held) * (g + 1) for g in range(3)}
    assert [round(got[g][1]) for g in range(3)] == [3e15, 6e15, 9e15] and got[9] == (None, None)
