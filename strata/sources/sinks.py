"""Writing layer tables.

Three write disciplines cover every layer:

* :func:`append_table` adds rows (control table, logs).
* :func:`write_partitions` replaces only the partitions present in the data,
  so a retried batch write replaces its own earlier attempt instead of adding
  a copy (bronze, audit log, violation log).
* :func:`overwrite_table` replaces a whole table for readers in one step: the
  rows go to a new sub-folder and a commit file then points readers at it.  A
  stopped write leaves an uncommitted folder that no reader sees.
* :func:`merge_table` changes a table that is split into parts by its key, and
  writes only the parts that hold changed keys.
* :func:`add_changes` puts changed rows beside such a table, for changes that
  are much smaller than it is.

Superseded versions can still be read and restored until they expire.  Their
files stay: :func:`unused_folders` names those that no readable version needs,
and deleting them is left to the table's owner.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.sources import fs
from strata.sources.tables import COMMITS, VERSION_FOLDER, commit_of, committed_versions, latest_commit, locate, read_table

#: Parts of a table kept by merges; more parts make a merge of few keys cheaper.
MERGE_PARTS = 16
_PART = "_part"
#: Tasks that write many small partitions side by side.
WRITERS = 32


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    df.write.format(fmt).mode("append").save(path)


def write_partitions(df: DataFrame, path: str, partition_by: str | list[str], fmt: str = "parquet") -> None:
    """Replace exactly the partitions that ``df`` holds rows for; other partitions stay untouched.

    An empty ``df`` replaces nothing.  Partitions of a table that was moved to another format follow it there.
    """
    moved = locate(df.sparkSession, path, fmt)
    if moved is not None and moved.added:
        path, fmt = moved.added, moved.fmt
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (
        df.write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*cols)
        .save(path)
    )


def next_version(spark: SparkSession, path: str) -> int:
    """The number after all versions so far, expired ones included."""
    numbers = [int(n.split(".")[0]) for n in fs.list_names(spark, f"{path}/{COMMITS}") if n.endswith(".json")]
    return max(numbers, default=0) + 1


def commit_version(spark: SparkSession, path: str, version: int, record: dict) -> int:
    """Point readers at the folders that ``record`` names; fails if another writer took the version."""
    fs.create_file(spark, f"{path}/{COMMITS}/{version:020d}.json", json.dumps(record))
    return version


def _new_folder(version: int) -> str:
    return f"v{version:09d}-{uuid.uuid4().hex[:12]}"


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", tag: object = None, in_turn: tuple[str, Sequence] | None = None) -> int:
    """Publish ``df`` as the new contents of a versioned table and return the version number.

    ``tag`` is stored with the commit (for example the bronze batch the table
    was built from) so a job can tell whether it has already published a state.
    ``in_turn`` names a column and its values: ``df`` then holds one state of the table for each value.  They are written
    together and published one after the other, each as a version of its own with the value as its tag.
    """
    spark = df.sparkSession
    version = next_version(spark, path)
    folder = _new_folder(version)
    if in_turn is not None:
        column, tags = in_turn
        rows = df.withColumnRenamed(column, _PART).repartition(min(len(tags), WRITERS), _PART)
        rows.write.format(fmt).mode("errorifexists").partitionBy(_PART).save(f"{path}/{folder}")
        filled = set(fs.list_names(spark, f"{path}/{folder}"))
        for number, own in enumerate(tags, version):
            held = [f"{folder}/{_PART}={own}"] if f"{_PART}={own}" in filled else []
            commit_version(spark, path, number, {"folders": held, "tag": own, "format": fmt})
        return version + len(tags) - 1
    df.write.format(fmt).mode("errorifexists").save(f"{path}/{folder}")
    return commit_version(spark, path, version, {"dir": folder, "tag": tag, "format": fmt})


def merge_table(
    changes: DataFrame,
    path: str,
    schema: StructType,
    keys: Sequence[str],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    tag: object = None,
    parts: int = MERGE_PARTS,
    fmt: str = "parquet",
) -> int:
    """Merge ``changes`` into a versioned table, writing only the parts that hold one of their keys.

    Rows are dealt to ``parts`` parts by a hash of ``keys``.  ``merge`` gets the current rows of the parts concerned and the
    changes, and returns the new rows of these parts.  All other parts keep their files, also in the new version.  The
    number of parts is fixed by the first merge; a table written as a whole is split by its first merge.
    """
    spark = changes.sparkSession
    commit = latest_commit(spark, path) or {"parts": {}}
    # Changes that were only added can belong to any part.
    split = "parts" in commit and "latest" not in commit
    count = commit.get("count", parts)
    part = F.pmod(F.xxhash64(*keys), F.lit(count)).cast("int")
    touched = [str(r[0]) for r in changes.select(part).distinct().collect()] if split else []
    kept = {p: folder for p, folder in commit["parts"].items() if p not in touched} if split else {}
    version = next_version(spark, path)
    if touched or not split:
        if split:
            old = [f"{path}/{commit['parts'][p]}" for p in touched if p in commit["parts"]]
            reader = spark.read.format(commit.get("format", fmt)).schema(schema)
            current = reader.load(old).select(*schema.fieldNames()) if old else spark.createDataFrame([], schema)
        else:
            current = read_table(spark, path, schema, fmt)
        fmt = commit.get("format", fmt)
        folder = _new_folder(version)
        rows = merge(current, changes).select(*schema.fieldNames(), part.alias(_PART))
        rows.repartition(_PART).write.format(fmt).mode("errorifexists").partitionBy(_PART).save(f"{path}/{folder}")
        names = [n for n in fs.list_names(spark, f"{path}/{folder}") if n.startswith(f"{_PART}=")]
        kept |= {n.split("=")[1]: f"{folder}/{n}" for n in names}
    return commit_version(spark, path, version, {"parts": kept, "count": count, "tag": tag, "format": fmt})


def add_changes(changes: DataFrame, path: str, keys: Sequence[str], order: Sequence[str], tag: object = None) -> int:
    """Add changed rows to a versioned table in one step without rewriting it; the next merge takes them in.

    Until then readers pick the last row in ``order`` for each of the ``keys``.
    """
    spark = changes.sparkSession
    commit = latest_commit(spark, path)
    version = commit.pop("version") + 1
    folder = _new_folder(version)
    changes.write.format(commit["format"]).mode("errorifexists").save(f"{path}/{folder}")
    added = {"changes": [*commit.get("changes", []), folder], "latest": [list(keys), list(order)], "tag": tag}
    return commit_version(spark, path, version, commit | added)


def extend_table(df: DataFrame, path: str, fmt: str = "parquet", tag: object = None) -> int:
    """Add rows to a versioned table in one step: readers see all of them or none."""
    spark = df.sparkSession
    commit = latest_commit(spark, path) or {"folders": []}
    held = commit.get("folders") or list(commit.get("parts", {}).values()) or ([commit["dir"]] if "dir" in commit else [])
    held, rule = [*held, *commit.get("changes", [])], {"latest": commit["latest"]} if "latest" in commit else {}
    version = next_version(spark, path)
    fmt, folder = commit.get("format", fmt), _new_folder(version)
    df.write.format(fmt).mode("errorifexists").save(f"{path}/{folder}")
    return commit_version(spark, path, version, {"folders": [*held, folder], "tag": tag, "format": fmt} | rule)


def restore_version(spark: SparkSession, path: str, version: int) -> int:
    """Make the rows of an earlier version current again, as a new version that shares its files."""
    record = commit_of(spark, path, version)
    del record["version"]
    return commit_version(spark, path, next_version(spark, path), record)


def expire_versions(spark: SparkSession, path: str, keep: int) -> list[int]:
    """Leave only the newest ``keep`` versions readable and return the numbers of those that expired."""
    if keep < 1:
        raise ValueError("the current version cannot expire")
    expired = committed_versions(spark, path)[:-keep]
    for version in expired:
        fs.create_file(spark, f"{path}/{COMMITS}/{version:020d}.expired", "")
    return expired


def unused_folders(spark: SparkSession, path: str) -> list[str]:
    """Data folders of a versioned table that no readable version needs; a write that has not committed yet has one too."""
    used = {f for v in committed_versions(spark, path) for f in locate(spark, path, version=v).folders}
    folders = [f"{path}/{n}" for n in fs.list_names(spark, path) if VERSION_FOLDER.match(n)]
    inner = [f"{f}/{n}" for f in folders for n in fs.list_names(spark, f) if n.startswith(f"{_PART}=")]
    return sorted(f for f in folders + inner if f not in used and not any(u.startswith(f"{f}/") or f.startswith(f"{u}/") for u in used))


def committed_tag(df_or_spark, path: str) -> object:
    """Tag of the newest committed version of a versioned table, or None."""
    spark = getattr(df_or_spark, "sparkSession", df_or_spark)
    commit = latest_commit(spark, path)
    return commit.get("tag") if commit else None
