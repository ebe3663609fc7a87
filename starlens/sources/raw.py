"""Raw spreadsheet tables and the column mapping.

Raw tables hold one row per sheet row with the workbook's own headers plus
``source_file``, ``source_row`` and ``loaded_at``. The column mapping table
(``header_map``: domain, source_header, column_name, position) says how each
domain's headers map to canonical names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.config import DOMAINS, Domain


class MissingSourceError(FileNotFoundError):
    """A domain's raw source is not where the job was told to look."""


def table_path(base_dir: str, table: str) -> str:
    return f"{base_dir.rstrip('/')}/{table}.parquet"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size and modification time of every file under ``path``, to detect changes."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(jpath, True)
    out = []
    while files.hasNext():
        status = files.next()
        out.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(out))


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the table at ``path`` was completely written."""
    return _exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or directory exists, on the file system the path names.

    Paths without a scheme resolve against the cluster's default file
    system, as Spark's readers and writers resolve them.
    """
    return _exists(spark, path)


# Compressed bytes of a raw file that one task parses. Sheets compress so well that their rows take ten times as much
# memory and more, and dropping repeats sorts all rows of a task.
PARSED_BY_A_TASK = 16 << 20
SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"


def parsing_session(spark: SparkSession) -> SparkSession:
    """A session set up like ``spark`` whose tasks read little enough of a file to sort its parsed rows in memory.

    It is one of its own, so that queries in ``spark`` go on reading in parts of the size set there.
    """
    parsing = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if parsing.conf.get(name, None) != value:
            parsing.conf.set(name, value)
    size = parsing.conf.get(SPLIT_SIZE).lower().removesuffix("b")
    if not size.isdigit() or int(size) > PARSED_BY_A_TASK:
        parsing.conf.set(SPLIT_SIZE, PARSED_BY_A_TASK)
    return parsing


def spread(df: DataFrame) -> DataFrame:
    """Deal an input that arrives in fewer partitions than there are cores over all of them.

    Parsing text cells is CPU-bound, and a file whose rows sit in one row group
    is read by one task however it is split. An input with a partition for
    every core is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def read_raw(spark: SparkSession, base_dir: str, domain: str | Domain) -> DataFrame:
    """Scan one domain's raw table; a missing source is an error naming the domain."""
    d = DOMAINS[domain] if isinstance(domain, str) else domain
    path = table_path(base_dir, d.raw_table)
    if not path_exists(spark, path):
        raise MissingSourceError(f"{d.name} source is missing: no {d.raw_table} table at {path}")
    return spread(spark.read.parquet(path))


def read_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    path = table_path(base_dir, table)
    if not path_exists(spark, path):
        raise MissingSourceError(f"table {table} is missing at {path}")
    return spark.read.parquet(path)


def read_raw_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """A raw table by name, spread over the cores for parsing."""
    return spread(read_table(spark, base_dir, table))


def column_mapping(header_map: DataFrame, domain: str) -> list[tuple[str, str, int]]:
    """The (source_header, column_name, position) rows of one domain, by position.

    The mapping is a handful of rows of configuration that decides the
    output schema, one row per column, so it is read to the driver.
    """
    rows = (header_map.where(F.col("domain") == domain)
            .select("source_header", "column_name", "position")
            .dropDuplicates(["source_header"])
            .collect())
    return sorted(((r.source_header, r.column_name, r.position) for r in rows),
                  key=lambda r: (r[2], r[1]))


def read_mapping(spark: SparkSession, base_dir: str, domain: str) -> list[tuple[str, str, int]]:
    return column_mapping(read_table(spark, base_dir, "header_map"), domain)
