"""Sets of Parquet tables that change together, published in versions.

A version is one small file that names the folders of every table. It appears
whole or not at all, so a reader sees one run's tables and a run that stops midway
changes nothing. A table may be kept in parts (months, or buckets of keys): a new
version then writes only the parts that change and names the old folders for the
rest. Folders of earlier versions stay for those who still read them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from typing import Any, Literal

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

VERSIONS = "_versions"
WHOLE = ""  # the only part of a table that is not kept in parts


class CompetingWriteError(RuntimeError):
    """Another writer published a version since this one read the tables it built on."""


def _hadoop(spark: SparkSession, path: str):
    """Hadoop's file classes, the file system that ``path`` names, and the path on it."""
    classes = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = classes.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return classes, files, files.makeQualified(classes.Path(path))


def _names(spark: SparkSession, folder: str) -> list[str]:
    _, files, path = _hadoop(spark, folder)
    return sorted(s.getPath().getName() for s in files.listStatus(path)) if files.exists(path) else []


def _read_text(spark: SparkSession, path: str) -> str:
    _, files, at = _hadoop(spark, path)
    stream = files.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a file that appears whole, or fail if there is one already."""
    classes, files, at = _hadoop(spark, path)
    draft = files.makeQualified(classes.Path(f"{path}.{uuid.uuid4().hex}.draft"))
    stream = files.create(draft, True)
    stream.write(bytearray(text.encode()))
    stream.close()
    options = getattr(classes, "Options$Rename")
    never_replace = spark.sparkContext._gateway.new_array(options, 1)
    never_replace[0] = options.NONE
    context = classes.FileContext.getFileContext(at.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(draft, at, never_replace)


def part_name(column: str, value: str | int) -> str:
    """The name of the part whose rows have ``value`` in ``column``."""
    return f"{column}={value}"


@dataclass(frozen=True)
class Snapshot:
    """One version of all tables. What it reads stays the same while others publish."""

    spark: SparkSession
    root: str
    number: int = 0
    #: table -> its schema and, for each part, the folders that hold the part's rows
    tables: Mapping[str, dict[str, Any]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)

    def parts(self, name: str) -> dict[str, list[str]]:
        """The folders of each part of a table; none for an unknown table."""
        return self.tables[name]["parts"] if name in self.tables else {}

    def table(self, name: str, parts: Collection[str] | None = None) -> DataFrame:
        """A table's rows, or those of some of its parts."""
        if name not in self.tables:
            raise FileNotFoundError(f"table {name} not found at {self.root}")
        schema = StructType.fromJson(self.tables[name]["schema"])
        folders = [f"{self.root}/{f}" for part, where in self.parts(name).items() if parts is None or part in parts for f in where]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)


def snapshot(spark: SparkSession, root: str) -> Snapshot:
    """The newest version of the tables under ``root``; one without tables if nothing was published."""
    root = root.rstrip("/")
    numbers = [n.removesuffix(".json") for n in _names(spark, f"{root}/{VERSIONS}") if n.endswith(".json")]
    if not numbers:
        return Snapshot(spark, root)
    stored = json.loads(_read_text(spark, f"{root}/{VERSIONS}/{numbers[-1]}.json"))
    return Snapshot(spark, root, int(numbers[-1]), stored["tables"], stored["notes"])


@dataclass(frozen=True)
class Change:
    """New rows for a table.

    ``keep`` says what stays of the earlier rows: nothing, all rows, or the other
    parts, meaning those not named in ``replaced`` (by default, those that the new rows don't fall
    into). ``part_by`` names the column whose values split the table into parts; readers don't see it.
    """

    rows: DataFrame
    part_by: str | None = None
    keep: Literal["nothing", "rows", "other parts"] = "nothing"
    replaced: Collection[str] | None = None


def publish(base: Snapshot, changes: Mapping[str, Change], notes: Mapping[str, Any] | None = None) -> Snapshot:
    """Write ``changes`` and publish them as the version after ``base``; tables not named stay as they are.

    The tables are written concurrently. When another writer has published
    since ``base`` was read, nothing changes and CompetingWriteError is raised:
    take a new snapshot and work the changes out again.
    """
    spark, number = base.spark, base.number + 1
    folder = f"{number:08}-{uuid.uuid4().hex[:8]}"

    def write(name: str) -> dict[str, Any]:
        change, path = changes[name], f"{folder}/{name}"
        if change.part_by is None:
            change.rows.write.parquet(f"{base.root}/{path}")
            written, schema = {WHOLE: [path]}, change.rows.schema
        else:
            # every part goes to as few tasks as its size needs, so parts are neither split into crumbs nor held in one task
            dealt = change.rows.hint("rebalance", change.part_by)
            dealt.write.partitionBy(change.part_by).parquet(f"{base.root}/{path}")
            found = [n for n in _names(spark, f"{base.root}/{path}") if "=" in n]
            written, schema = {n: [f"{path}/{n}"] for n in found}, change.rows.drop(change.part_by).schema
        before = base.parts(name) if change.keep != "nothing" else {}
        if change.keep == "rows":
            written = {**before, **{n: [*before.get(n, []), *where] for n, where in written.items()}}
        elif change.keep == "other parts":
            gone = written if change.replaced is None else change.replaced
            written = {**{n: where for n, where in before.items() if n not in gone}, **written}
        return {"schema": json.loads(schema.json()), "parts": written}

    with ThreadPoolExecutor(max_workers=max(1, min(16, len(changes)))) as pool:
        futures = {name: pool.submit(write, name) for name in changes}
    tables = {**base.tables, **{name: f.result() for name, f in futures.items()}}
    notes = {**base.notes, **(notes or {})}
    try:
        _create_text(spark, f"{base.root}/{VERSIONS}/{number:08}.json", json.dumps({"tables": tables, "notes": notes}))
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            raise CompetingWriteError(f"version {number} of {base.root} was published by another writer") from None
        raise
    return Snapshot(spark, base.root, number, tables, notes)
