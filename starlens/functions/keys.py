"""Key derivation as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def product_id_from_code(code: Column) -> Column:
    """Integer formed by the ASCII digits at the very end of a product code.

    'PRD_0084' and 'prd-84' give 84; a code that does not end in a digit,
    such as 'PRD_NEW' or 'PRD_0084 ' with a trailing blank, gives null.
    """
    return F.regexp_extract(code, r"([0-9]+)\z", 1).try_cast("long")


def product_code_from_id(product_id: Column) -> Column:
    """'PRD_' and the id left-padded with zeros to at least four digits."""
    return F.when(product_id.isNotNull(), F.format_string("PRD_%04d", product_id.cast("long")))


def default_key(col: Column) -> Column:
    """An id as an integer foreign key: fractions truncated, null becomes 0."""
    return F.coalesce(col.cast("long"), F.lit(0).cast("long"))
