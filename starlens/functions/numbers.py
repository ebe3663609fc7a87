"""Number cleaning as Column expressions.

Spreadsheet exports write the same amount in several locales (``1.234,56``,
``1,234.56``, ``1 234,56``). ``parse_decimal`` reads such text as a double
entirely with built-in Spark expressions, so it runs inside whole-stage
codegen on every executor instead of in a Python worker.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Characters that count as white space when trimming a cell: ASCII controls
# \t \n \v \f \r, the separators \x1c-\x1f, space, NEL, no-break space and the
# Unicode space separators, line and paragraph separators.
WHITE_SPACE_CLASS = (
    "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
    "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
)

# A plain decimal literal: sign, ASCII digits with single underscores between
# digits, at most one point, optional exponent.
_DIGITS = "[0-9](?:_?[0-9])*"
DECIMAL_LITERAL = (
    f"^[+-]?(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
)

# A point that follows a digit and precedes exactly three digits ending a word
# is a thousands separator.
THOUSANDS_POINT = "(?<=[0-9])\\.(?=[0-9]{3}\\b)"


# The same white space as WHITE_SPACE_CLASS, as the characters themselves.
WHITE_SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
                     + "".join(chr(c) for c in range(0x2000, 0x200B))
                     + "\u2028\u2029\u202f\u205f\u3000")


def strip_white_space(col: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.btrim(col, F.lit(WHITE_SPACE_CHARS))


def squeeze_text(col: Column) -> Column:
    """Trim surrounding white space, then delete every ASCII space."""
    return F.translate(strip_white_space(col), " ", "")


def mark_decimal_point(s: Column) -> Column:
    """Write the decimal mark as '.' and drop the other mark.

    When both ',' and '.' occur, the one occurring last is the decimal mark;
    otherwise every ',' is a decimal point.
    """
    backwards = F.reverse(s)
    last_comma = F.instr(backwards, ",")  # 0 when absent, else distance from the end
    last_point = F.instr(backwards, ".")
    both = (last_comma > 0) & (last_point > 0)
    return (F.when(both & (last_comma < last_point), F.translate(s, ",.", "."))
            .when(both, F.translate(s, ",", ""))
            .otherwise(F.translate(s, ",", ".")))


def drop_thousands_points(s: Column) -> Column:
    """Delete each point that follows a digit and precedes three digits ending a word."""
    return F.regexp_replace(s, THOUSANDS_POINT, "")


# What nearly every cell holds: digits and at most one mark, which can't be a thousands mark before one or two digits.
PLAIN_NUMBER = "^[+-]?[0-9]+(?:[.,][0-9]{1,2})?\\z"


def plain_to_double(s: Column) -> Column:
    """A number without white space or thousands marks as a double, null for any other text.

    It equals what ``parse_decimal_text`` reads from such text, in a fraction of the time.
    """
    return F.when(s.rlike(PLAIN_NUMBER), F.replace(s, F.lit(","), F.lit(".")).try_cast("double"))


def literal_to_double(s: Column) -> Column:
    """A plain decimal literal as a double; anything else is null."""
    return F.when(s.rlike(DECIMAL_LITERAL), F.translate(s, "_", "").try_cast("double"))


def parse_decimal_text(col: Column) -> Column:
    """Read mixed-locale number text as a double; unreadable text gives null.

    Steps: trim white space and drop ASCII spaces; when both ',' and '.'
    occur the later one is the decimal mark and the other is removed,
    otherwise every ',' is a decimal point; a point followed by exactly three
    digits that end a word is a thousands mark; what remains must be a plain
    decimal literal. Table-wide cleaning should prefer
    ``starlens.operators.cleaning.coerce_numeric``, which runs the same steps
    as separate projections so no step is evaluated twice.
    """
    return literal_to_double(drop_thousands_points(mark_decimal_point(squeeze_text(col))))


def nan_to_null(col: Column) -> Column:
    """Numeric cell as a double, with NaN read as missing."""
    d = col.cast("double")
    return F.when(~F.isnan(d), d)


def to_double(col: Column, data_type: DataType) -> Column:
    """Dispatch on the column's type: text is parsed, numbers are kept."""
    if isinstance(data_type, StringType):
        return parse_decimal_text(col)
    if isinstance(data_type, NumericType):
        return nan_to_null(col)
    return F.lit(None).cast("double")


# Amounts, rates and hours below this size are summed as decimals with twelve places, more than any cell carries.
DECIMAL_BELOW = 1e15
# Below this size the hundredths of tens of billions of rows fit an integer.
WHOLE_BELOW = 1e6


def total_parts(col: Column, name: str) -> list[Column]:
    """Two sums, ``name`` and ``name``_rest, that together hold the total of a double column.

    Doubles added in a different order differ in their last bits, so totals
    would change with partitioning. Values are therefore summed as decimals;
    what a decimal can't hold (very large values, places beyond the twelfth) is
    summed apart, so that nothing is left out. Both sums can be merged.
    """
    # nearly all cells have at most two places: whole hundredths add up exactly as integers, many times as fast as decimals
    hundredths = F.rint(col * 100)
    whole = (F.abs(col) < WHOLE_BELOW) & (hundredths / 100 == col)
    held = F.when(~whole & (F.abs(col) < DECIMAL_BELOW), col.cast("decimal(38,12)"))
    of_whole = (F.sum(F.when(whole, hundredths.cast("long"))).cast("decimal(20,0)") * F.lit(Decimal("0.01"))).cast("decimal(37,12)")
    of_held = F.sum(held).cast("decimal(37,12)")
    rest = F.when(whole, F.lit(0.0)).otherwise(col - F.coalesce(held.cast("double"), F.lit(0.0)))
    return [F.coalesce(of_whole + of_held, of_whole, of_held).cast("decimal(38,12)").alias(name), F.sum(rest).alias(f"{name}_rest")]


def merged_total(name: str) -> Column:
    """The total that ``total_parts`` holds in two columns, 0 when both are null."""
    return F.coalesce(F.col(name).cast("double"), F.lit(0.0)) + F.coalesce(F.col(f"{name}_rest"), F.lit(0.0))


def total_of_parts(name: str) -> Column:
    """The total over rows that each hold a ``total_parts`` pair."""
    return F.coalesce(F.sum(name).cast("double"), F.lit(0.0)) + F.coalesce(F.sum(f"{name}_rest"), F.lit(0.0))


def exact_total(col: Column) -> Column:
    """Sum of a double column that does not depend on the order of the rows, 0 when empty."""
    held, rest = total_parts(col, "total")
    return F.coalesce(held.cast("double"), F.lit(0.0)) + F.coalesce(rest, F.lit(0.0))


def exact_mean(col: Column) -> Column:
    """Mean of the non-null values from an order-independent sum; null when there are none."""
    n = F.count(col)
    return F.when(n > 0, exact_total(col) / n)
