"""Staging tables: write, and read back with a CSV fallback."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starlens.sources.raw import is_complete

log = logging.getLogger(__name__)


# White space is kept; nulls and empty texts are told apart by marks that no sheet types.
EMPTY = "\u0001empty"
CSV_OPTIONS = {"header": True, "encoding": "UTF-8", "escape": '"', "nullValue": "\u0001null", "emptyValue": EMPTY,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_staging(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a staging table, replacing earlier contents; returns the format written.

    When Parquet can't be written, the table is written as UTF-8 CSV with a
    header row, under the same name with a ``.csv`` suffix; if the rows
    themselves are at fault, that fails too and raises their error. ``fmt="csv"``
    writes CSV directly, unless a Parquet table lies there, which readers would prefer.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown staging format {fmt!r}")
    if fmt == "parquet":
        try:
            df.write.mode("overwrite").parquet(path)
            return fmt
        except AnalysisException:
            raise
        except Exception as error:
            log.warning("Parquet can't be written to %s (%s); writing CSV instead", path, error)
    if is_complete(df.sparkSession, path):
        raise FileExistsError(f"a Parquet table lies at {path}; readers would not see the CSV beside it")
    (df.write.mode("overwrite").options(**CSV_OPTIONS)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(_csv_path(path)))
    return "csv"


def _csv_path(path: str) -> str:
    return path.rstrip("/") + ".csv"


def is_staged(spark: SparkSession, path: str) -> bool:
    """Whether a staging table was completely written to ``path`` in either format."""
    return is_complete(spark, path) or is_complete(spark, _csv_path(path))


def read_staging(spark: SparkSession, path: str, schema: StructType, name: str | None = None) -> DataFrame:
    """Read a staging table: Parquet, or the CSV when there is no Parquet.

    Only completely written tables count. The CSV is read with the declared
    ``schema``, so dates come back as naive timestamps. Neither present is an
    error naming the table.
    """
    if is_complete(spark, path):
        return spark.read.parquet(path)
    if not is_complete(spark, _csv_path(path)):
        raise FileNotFoundError(f"staging table {name or path} not found as Parquet or CSV at {path}")
    return (spark.read.schema(schema).options(**CSV_OPTIONS)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").option("multiLine", True)
            .csv(_csv_path(path)).replace(EMPTY, ""))
