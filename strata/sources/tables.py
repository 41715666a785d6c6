"""Reading layer tables.

A layer table is a folder of Parquet files (the format is a parameter).  Tables
that this library overwrites are *versioned*: each overwrite writes a new
sub-folder and then commits a small file naming it, so readers never see a
half-written table.  A commit may also name the folders of earlier versions: a
merge keeps the parts it did not touch, and a restored version keeps all.
:func:`read_table` resolves that indirection and reads a plain folder directly.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.versions import latest_per_key
from strata.sources import fs

COMMITS = "_commits"
# Data folders of a versioned table: v<version>-<unique suffix>.
VERSION_FOLDER = re.compile(r"^v\d{9}-")


class VersionNotFound(LookupError):
    """The table never had this version, or it has expired."""


@dataclass(frozen=True)
class Location:
    """Folders that hold the rows of one version of a table, and their format."""

    folders: list[str]
    fmt: str
    #: Where partitions written since the table was moved to another format go.
    added: str | None = None
    #: Keys and order of a table with changes that no merge has taken in yet: of the rows of a key only the last counts.
    latest: tuple[list[str], list[str]] | None = None


def is_versioned(spark: SparkSession, path: str) -> bool:
    """A versioned table has a commit or at least one version folder (committed or not)."""
    return bool(committed_versions(spark, path)) or any(VERSION_FOLDER.match(n) for n in fs.list_names(spark, path))


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Version numbers that can be read, ascending."""
    names = fs.list_names(spark, f"{path}/{COMMITS}")
    expired = {n.split(".")[0] for n in names if n.endswith(".expired")}
    return sorted(int(n.split(".")[0]) for n in names if n.endswith(".json") and n.split(".")[0] not in expired)


def commit_of(spark: SparkSession, path: str, version: int) -> dict:
    """The commit record of one version."""
    if version not in committed_versions(spark, path):
        raise VersionNotFound(f"{path} has no version {version}")
    return json.loads(fs.read_file(spark, f"{path}/{COMMITS}/{version:020d}.json")) | {"version": version}


def latest_commit(spark: SparkSession, path: str) -> dict | None:
    """The newest commit record of a versioned table, or None for a plain or missing folder."""
    versions = committed_versions(spark, path)
    return commit_of(spark, path, versions[-1]) if versions else None


def locate(spark: SparkSession, path: str, fmt: str = "parquet", version: int | None = None) -> Location | None:
    """Where the rows of the newest (or the given) version are; ``fmt`` counts where the commit names no format.

    None means a versioned table whose first overwrite never committed: it
    has no rows yet, and its uncommitted files must not be read.
    """
    commit = latest_commit(spark, path) if version is None else commit_of(spark, path, version)
    if commit is None:
        return None if is_versioned(spark, path) else Location([path], fmt)
    folders = list(commit["parts"].values()) if "parts" in commit else commit["folders"] if "folders" in commit else [commit["dir"]]
    added = commit.get("added")
    folders = [f"{path}/{f}" for f in [*folders, *commit.get("changes", [])]]
    return Location(folders, commit.get("format", fmt), added and f"{path}/{added}", commit.get("latest"))


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None, fmt: str = "parquet", version: int | None = None
) -> DataFrame:
    """Read a layer table with a declared schema: its current contents, or those of an earlier ``version``.

    Columns come back in the declared order, whatever the file or partition
    layout put first.  A version that never was or has expired raises :class:`VersionNotFound`.
    """
    found = locate(spark, path, fmt, version)
    if found is None or not found.folders:
        if schema is None:
            raise FileNotFoundError(f"{path} has no committed rows yet")
        return spark.createDataFrame([], schema)

    def read(folders: list[str]) -> DataFrame:
        reader = spark.read.format(found.fmt)
        return reader.load(folders) if schema is None else reader.schema(schema).load(folders).select(*schema.fieldNames())

    rows = latest_per_key(read(found.folders), *found.latest) if found.latest else read(found.folders)
    return rows.unionByName(read([found.added])) if found.added and fs.exists(spark, found.added) else rows


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet"
) -> DataFrame:
    """Like :func:`read_table`, but a folder that does not exist yet reads as an empty table.

    Any other failure (a corrupt or unreadable table) propagates: only absence
    means "nothing here yet".
    """
    if not fs.exists(spark, path):
        return spark.createDataFrame([], schema)
    return read_table(spark, path, schema, fmt)


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, column: str, values: Iterable[object], fmt: str = "parquet"
) -> DataFrame:
    """The rows of a few partitions of a table split by ``column``; partitions that do not exist have none.

    Only their own folders are listed, so the cost does not grow with the number of the other partitions.
    """
    wanted = [v for v in values if v is not None]
    found = locate(spark, path, fmt)
    if found is None or found.folders != [path]:
        return read_table(spark, path, schema, fmt).where(F.col(column).isin(wanted))
    folders = [f for v in wanted if fs.exists(spark, f := f"{path}/{column}={v}")]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.format(found.fmt).schema(schema).option("basePath", path).load(folders).select(*schema.fieldNames())


def source_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one of the input tables stored as ``<tables_dir>/<name>.parquet``."""
    return read_table(spark, f"{tables_dir.rstrip('/')}/{name}.parquet", schema)
