"""Date parsing and calendar keys as Column expressions.

All timestamps are naive (``timestamp_ntz``): no session time zone is read
or applied, so results are the same on every cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlens.functions.numbers import strip_white_space

MICROS_PER_DAY = 86_400_000_000

# Accepted date layouts, tried in this order: the layout name, a regular
# expression over the trimmed text, and how to write a match as the ISO text
# that a cast reads. The two date-time layouts also take an optional fraction of
# a second of one to six digits, which spreadsheet exports append to date-time
# cells. Text is rearranged by position: replacing it by a regular expression
# takes many times as long as the rest of the parsing.
DATE_LAYOUTS = [
    ("yyyy-MM-dd HH:mm:ss",
     r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$", lambda text: text),
    ("yyyy-MM-ddTHH:mm:ss",
     r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?$", lambda text: text),
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", lambda text: text),
    ("dd/MM/yyyy", r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$",
     lambda text: F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2))),
    ("yyyy/MM/dd", r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$", lambda text: F.replace(text, F.lit("/"), F.lit("-"))),
]


def parse_trimmed_timestamp(text: Column, layouts: list | None = None) -> Column:
    """Parse already-trimmed date text by the first layout that matches in full.

    The matched text is written as ISO text and cast; the cast rejects
    dates and times that do not exist (31/02/2023, hour 24, second 60).
    """
    expr = None
    for _, pattern, iso in layouts or DATE_LAYOUTS:
        value = iso(text).try_cast("timestamp_ntz")
        expr = (F.when(text.rlike(pattern), value) if expr is None
                else expr.when(text.rlike(pattern), value))
    return expr


# The layouts above in three forms: ISO text, which a cast reads as it is, and the two with slashes.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)?\z"
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
YEAR_FIRST = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}\z"


def plain_to_timestamp(text: Column) -> Column:
    """A date without surrounding white space as ``parse_timestamp`` reads it, null for any other text.

    It takes a fraction of the time, as at most three patterns are tried.
    """
    day_first = F.concat(F.substring(text, 7, 4), F.lit("-"), F.substring(text, 4, 2), F.lit("-"), F.substring(text, 1, 2))
    iso = (F.when(text.rlike(ISO_DATE), text).when(text.rlike(DAY_FIRST), day_first)
           .when(text.rlike(YEAR_FIRST), F.translate(text, "/", "-")))
    return iso.try_cast("timestamp_ntz")


def parse_timestamp(col: Column, layouts: list | None = None) -> Column:
    """Parse date text to ``timestamp_ntz`` by the first layout that matches.

    The text is trimmed of surrounding white space and must match a layout in
    full and name a real calendar date and time; anything else is null.
    A date alone means midnight. No time zone is read or applied.
    """
    return parse_trimmed_timestamp(strip_white_space(col.cast("string")), layouts)


def to_timestamp_ntz(col: Column, data_type) -> Column:
    """Dispatch on the column type: text is parsed, timestamps are kept."""
    name = data_type.typeName()
    if name == "string":
        return parse_timestamp(col)
    if name in ("timestamp_ntz", "date"):
        return col.cast("timestamp_ntz")
    return F.lit(None).cast("timestamp_ntz")


def month_floor(col: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(col.cast("date"), "month")


def month_label(col: Column) -> Column:
    """The month of a date or timestamp as text, yyyy-MM; 'none' without a date."""
    return F.coalesce(F.date_format(col, "yyyy-MM"), F.lit("none"))


def date_key(col: Column) -> Column:
    """Encode a date or timestamp as the integer YYYYMMDD; null stays null."""
    d = col.cast("date")
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(col: Column) -> Column:
    """Decode a YYYYMMDD integer into a date; a key naming no date gives null."""
    k = col.cast("long")
    return F.try_make_timestamp_ntz(
        F.floor(k / 10000).cast("int"),
        (F.floor(k / 100) % 100).cast("int"),
        (k % 100).cast("int"),
        F.lit(0), F.lit(0), F.lit(0).cast("decimal(8,6)"),
    ).cast("date")


def month_from_key(col: Column) -> Column:
    """First day of the month named by a YYYYMMDD key."""
    return F.trunc(date_from_key(col), "month")


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days elapsed from ``start`` to ``end``, floored (26 hours is 1)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("long")
