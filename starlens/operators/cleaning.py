"""Cleaning operators: conform headers, coerce numbers and dates, drop repeats.

Every operator here is ``DataFrame -> DataFrame`` and narrow (a projection)
except ``drop_duplicate_rows``, which is one aggregation with map-side
combine, so a group of copies that holds a large share of the rows is
collapsed before it is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType

from starlens.config import PROVENANCE, Domain
from starlens.functions import to_double, to_timestamp_ntz
from starlens.functions.dates import parse_trimmed_timestamp, plain_to_timestamp
from starlens.functions.numbers import (
    drop_thousands_points,
    literal_to_double,
    mark_decimal_point,
    plain_to_double,
    squeeze_text,
    strip_white_space,
)


def _col(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def normalize_columns(df: DataFrame, mapping: Sequence[tuple[str, str, int]],
                      pad_types: dict[str, str] | None = None) -> DataFrame:
    """Rename raw headers to canonical names, all at once and case-sensitively.

    A column whose name equals a ``source_header`` exactly takes its
    ``column_name``; other columns keep name and value; a mapped name that no
    column provides is added as nulls (of ``pad_types[name]``, default
    string). Output: canonical columns in mapping position order, then the
    unmapped columns in input order. An unmapped column gets the suffix ``_raw``
    when its name is a canonical one that another column takes, or differs from a canonical one only by case.
    """
    rename = {src: dst for src, dst, _ in mapping}
    taken = {dst.lower() for _, dst, _ in mapping}
    provided = {rename[c] for c in df.columns if c in rename}
    free = set(rename.values()) - provided

    def new_name(column: str) -> str:
        if column in rename:
            return rename[column]
        while column.lower() in taken and column not in free:
            column += "_raw"
        return column

    new_names = [new_name(c) for c in df.columns]
    # toDF renames by position: exact and simultaneous, unlike name lookup,
    # which ignores case and applies renames one after another
    renamed = df.toDF(*new_names)
    canonical = [dst for _, dst, _ in sorted(mapping, key=lambda m: m[2])]
    present = set(new_names)
    mapped_targets = set(rename.values())
    out = []
    for name in canonical:
        if name in present:
            out.append(_col(name))
        else:
            out.append(F.lit(None).cast((pad_types or {}).get(name, "string")).alias(name))
    out += [_col(c) for c, orig in zip(new_names, df.columns)
            if orig not in rename and c not in mapped_targets]
    return renamed.select(out)


def _in_steps(col: Column, *steps: Callable[[Column], Column]) -> Column:
    """Apply ``steps`` one after another, each once, however often the next one refers to its result.

    Spark calls them for each cell instead of compiling them into the loop over
    the rows. Use them for the few cells that need them: left out of it, the loop
    stays small enough to be compiled to machine code.
    """
    cell = F.array(col)
    for step in steps:
        cell = F.transform(cell, lambda text: step(text))  # a step may have settings of its own
    return F.get(cell, F.lit(0))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Make the listed columns doubles: text is parsed, numbers keep their value.

    Text columns are read as ``parse_decimal_text`` defines; numeric columns
    keep their values with NaN read as null. Listed columns that are absent
    are skipped. Plain numbers are read at once; the steps see only the other texts.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def read(c: str) -> Column:
        if not isinstance(types[c], StringType):
            return to_double(_col(c), types[c])
        return F.coalesce(plain_to_double(_col(c)), _in_steps(_col(c), squeeze_text, mark_decimal_point,
                                                              drop_thousands_points, literal_to_double))

    final = {c: read(c) for c in columns if c in types}
    return df.withColumns(final) if final else df


def coerce_dates(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse the listed date columns to naive timestamps; bad values become null.

    Dates without surrounding white space are read at once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def read(c: str) -> Column:
        if not isinstance(types[c], StringType):
            return to_timestamp_ntz(_col(c), types[c])
        return F.coalesce(plain_to_timestamp(_col(c)), _in_steps(_col(c), strip_white_space, parse_trimmed_timestamp))

    final = {c: read(c) for c in columns if c in types}
    return df.withColumns(final) if final else df


# the first copy of a repeated row is the earliest landed, then by workbook and row
FIRST_COPY_ORDER = ("loaded_at", "source_file", "source_row")


def drop_duplicate_rows(df: DataFrame, ignore: Sequence[str] = tuple(PROVENANCE),
                        order: Sequence[str] = FIRST_COPY_ORDER) -> DataFrame:
    """Keep one row per group of rows equal in every column but ``ignore``.

    Nulls compare equal. The copy kept is the first by ``order`` (by default
    loaded_at, then source_file, then source_row), and its ``ignore`` columns
    are returned with it. Column order is preserved.
    """
    data = [c for c in df.columns if c not in ignore]
    first = F.min(F.struct(*[_col(c) for c in order])).alias("_first")
    # the hash comes first among the keys, so that sorting compares long texts only where hashes are equal
    kept = df.groupBy(F.xxhash64(*[_col(c) for c in data]).alias("_hash"), *[_col(c) for c in data]).agg(first)
    return kept.select([_col(c) if c in data else F.col("_first")[c].alias(c) for c in df.columns])


def conform(df: DataFrame, mapping: Sequence[tuple[str, str, int]], domain: Domain) -> DataFrame:
    """Rename, coerce numbers and dates and type ids as staging stores them."""
    pad = {c: domain.raw_type(c) for c in domain.columns}
    df = normalize_columns(df, mapping, pad)
    df = coerce_numeric(df, domain.measures)
    df = coerce_dates(df, domain.dates)
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    casts = {c: _col(c).try_cast(t) for c, t in domain.columns.items()
             if c in types and types[c] != t}
    return df.withColumns(casts) if casts else df


def stage_rows(df: DataFrame, mapping: Sequence[tuple[str, str, int]], domain: Domain) -> DataFrame:
    """Raw rows to staged rows: conform, then drop repeated rows.

    Output columns: the canonical columns, the domain's free-text columns and
    the provenance of the copy kept.
    """
    conformed = conform(df, mapping, domain)
    extras = [c for c in conformed.columns if c not in domain.columns and c not in PROVENANCE]
    ordered = conformed.select(*[_col(c) for c in [*domain.columns, *extras, *PROVENANCE]])
    return drop_duplicate_rows(ordered)


def new_rows_only(staged_batch: DataFrame, existing: DataFrame, domain: Domain) -> DataFrame:
    """Rows of a staged batch that equal no existing staged row (nulls equal).

    The batch landed after the existing rows, so an existing copy is always
    the earlier one and wins.
    """
    data = [c for c in domain.staging_columns if c not in PROVENANCE]
    hashes = ["_hash_1", "_hash_2"]
    # many times as many rows may exist as a batch brings, so only their hashes are shuffled
    known = existing.select(*[h.alias(n) for n, h in zip(hashes, row_hashes(existing, data))])
    batch = staged_batch.withColumns(dict(zip(hashes, row_hashes(staged_batch, data))))
    return batch.join(known, hashes, "left_anti").select(*[_col(c) for c in staged_batch.columns])


def row_hashes(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Two independent 64-bit hashes of the listed columns, together as good as equality of rows.

    Nulls count by their place, and zero and minus zero are one value, as in a comparison.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    # a hash passes over nulls, so their places are hashed too
    nulls = F.concat(*[F.when(_col(c).isNull(), "1").otherwise("0") for c in columns])
    values = [_col(c) + F.lit(0.0) if isinstance(types[c], DoubleType) else _col(c) for c in columns]
    return [F.xxhash64(nulls, *values), F.xxhash64(*reversed(values), nulls)]


# -- cell-level views --------------------------------------------------------

def decimal_cells(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Each listed text cell with the double ``parse_decimal_text`` reads from it."""
    raw = df.select("source_file", "source_row", *[_col(c).cast("string").alias(c) for c in columns])
    parsed = coerce_numeric(raw.select("source_file", "source_row",
                                       *[_col(c).alias(f"r_{c}") for c in columns],
                                       *[_col(c) for c in columns]), columns)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"r_{c}").alias("raw"), _col(c).alias("value"))
        for c in columns
    ])).alias("cell")
    return (parsed.select(F.lit(table).alias("table_name"), "source_file", "source_row", cells)
            .select("table_name", "source_file", "source_row", "cell.*"))


def date_cells(df: DataFrame, table: str, column: str) -> DataFrame:
    """Each cell of a raw date column with the naive timestamp read from it."""
    base = df.select(F.lit(table).alias("table_name"), "source_file", "source_row",
                     _col(column).cast("string").alias("raw"), _col(column).alias("parsed"))
    return coerce_dates(base, ["parsed"])


def bad_cells(df: DataFrame, table: str, mapping: Sequence[tuple[str, str, int]],
              domain: Domain) -> DataFrame:
    """Raw cells that hold a value staging turns into null.

    Text measures that do not parse are 'bad_number', date text that does not
    parse is 'bad_date', and NaN in a numeric measure is 'nan'. Empty or blank
    text counts as bad. ``column_name`` is the raw header.
    """
    header_of = {dst: src for src, dst, _ in mapping}
    types = {f.name: f.dataType for f in df.schema.fields}
    checked = []  # (raw header, kind)
    for canonical in [*domain.measures, *domain.dates]:
        header = header_of.get(canonical)
        if header is None or header not in types:
            continue
        t = types[header]
        if canonical in domain.dates and isinstance(t, StringType):
            checked.append((header, "bad_date"))
        elif canonical not in domain.dates and isinstance(t, StringType):
            checked.append((header, "bad_number"))
        elif canonical not in domain.dates and isinstance(t, NumericType):
            checked.append((header, "nan"))
    schema = ("table_name string, source_file string, source_row bigint, "
              "column_name string, raw string, problem string")
    if not checked:
        return df.sparkSession.createDataFrame([], schema)
    parsed_name = {h: f"p_{i}" for i, (h, _) in enumerate(checked)}
    base = df.select("source_file", "source_row",
                     *[_col(h) for h, _ in checked],
                     *[_col(h).alias(parsed_name[h]) for h, _ in checked])
    base = coerce_numeric(base, [parsed_name[h] for h, k in checked if k != "bad_date"])
    base = coerce_dates(base, [parsed_name[h] for h, k in checked if k == "bad_date"])
    cells = F.explode(F.array(*[
        F.struct(F.lit(h).alias("column_name"), _col(h).cast("string").alias("raw"),
                 F.when(_col(h).isNotNull() & F.col(parsed_name[h]).isNull(), F.lit(kind))
                 .alias("problem"))
        for h, kind in checked
    ])).alias("cell")
    return (base.select(F.lit(table).alias("table_name"), "source_file", "source_row", cells)
            .where(F.col("cell.problem").isNotNull())
            .select("table_name", "source_file", "source_row", "cell.*"))
