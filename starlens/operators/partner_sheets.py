"""Partner shops' sales workbooks, each with headers of its own, in the layout of staged sales."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.config import PROVENANCE, SALES
from starlens.functions.numbers import strip_white_space
from starlens.operators.cleaning import coerce_dates, coerce_numeric, drop_duplicate_rows


def _whole_number(cell: Column) -> Column:
    trimmed = strip_white_space(cell)
    return F.when(trimmed.rlike(r"\A[0-9]+\z"), trimmed.try_cast("long"))


def stage_partner_sheets(sheets: DataFrame, mapping: Iterable[tuple[str, str]]) -> DataFrame:
    """Rows of (source_file, source_row, loaded_at, cells) as staged sales, without repeats.

    Row 1 of a workbook is its header. ``mapping`` holds (header, canonical name)
    pairs; headers must equal one exactly, and of several columns with the same
    name the leftmost counts. A name without a column gives nulls. Filled cells
    of all other columns that have a header are kept in ``extras`` as
    'header=cell'. A workbook without a header row gives nulls and no extras.
    """
    headers_of = {name: [h for h, n in mapping if n == name] for name in SALES.columns}

    def position(name: str) -> Column:
        """The 1-based column that holds ``name``; 0 when there is none."""
        found = F.transform("header", lambda h: F.coalesce(h.isin(headers_of[name]), F.lit(False)))
        return F.array_position(found, True).cast("int")

    layouts = (sheets.where("source_row = 1").groupBy("source_file")
               .agg(F.min_by("cells", "loaded_at").alias("header"))
               .withColumn("at", F.array(*[position(name) for name in SALES.columns])))
    rows = sheets.where("source_row <> 1").join(layouts, "source_file", "left")
    others = F.filter(
        F.transform("cells", lambda cell, i: F.when(
            ~F.array_contains("at", i + 1), F.concat(F.get("header", i), F.lit("="), cell))),
        lambda extra: extra.isNotNull())
    named = rows.select(
        *[F.get("cells", F.get("at", F.lit(i)) - 1).alias(name) for i, name in enumerate(SALES.columns)],
        F.coalesce(F.sort_array(others), F.array().cast("array<string>")).alias("extras"), *PROVENANCE)
    typed = coerce_dates(coerce_numeric(named, SALES.measures), SALES.dates)
    ids = [name for name, kind in SALES.columns.items() if kind == "bigint"]
    return drop_duplicate_rows(typed.withColumns({name: _whole_number(F.col(name)) for name in ids}))
