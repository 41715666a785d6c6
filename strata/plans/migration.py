"""Moving a table of batches to another format while other jobs go on reading and writing it.

The rows are first copied into few, large files beside the old ones, where no reader looks.  Only when both copies hold
the same rows does a commit point readers and writers to the new one, so everyone sees the old table or the new one in full.  A run that stops
before the commit leaves the old table as it was, and the next run makes a copy of its own.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators.compare import differing
from strata.sources import fs
from strata.sources.sinks import commit_version, next_version
from strata.sources.tables import is_versioned, latest_commit

#: About the size of the files that are written.
FILE_BYTES = 256 << 20
_MOVED = "_moved"


class TablesDiffer(RuntimeError):
    """The copy does not hold the rows of the original."""


def _pack(rows: DataFrame, files: int, batch: str) -> DataFrame:
    """Rows in order of their batches, in ``files`` parts of about the same size; a large batch may take several."""
    return rows.repartitionByRange(files, batch, F.xxhash64(*rows.columns)).sortWithinPartitions(batch)


def _add_new_batches(old: DataFrame, copied: DataFrame, added: str, fmt: str, batch: str) -> bool:
    """Copy the batches that landed since, each to a folder of its own; False where there are none."""
    found = differing(old, copied, batch)
    if changed := found.where(F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()).limit(5).collect():
        raise TablesDiffer(f"batches that are not the same in the copy: {[r[batch] for r in changed]}")
    missing = [r[batch] for r in found.where(F.col("rows_b").isNull()).select(batch).collect()]
    if missing:
        old.where(F.col(batch).isin(missing)).write.format(fmt).mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(batch).save(added)
    return bool(missing)


def migrate_batches(
    spark: SparkSession, path: str, schema: StructType, fmt: str, batch: str = "batch_id", old_fmt: str = "parquet", file_bytes: int = FILE_BYTES
) -> bool:
    """Move the table at ``path``, written batch by batch, to the format ``fmt``; False if it is there already.

    Later batches go to the new table as well.  Batches that land while the copy is made are copied before the switch,
    and those that were being written during the switch right after it.  A batch that was written anew meanwhile raises :class:`TablesDiffer`; run the
    move again then.  The old files stay where they are.
    """
    if (commit := latest_commit(spark, path)) is not None:
        if "added" in commit and commit["format"] == fmt:
            return False
        raise ValueError(f"{path} has versions already; write its next version in the new format instead")
    if is_versioned(spark, path):
        raise ValueError(f"{path} has no committed rows yet")

    def read(kind: str, *names: str) -> DataFrame:
        found = [f"{path}{n}" for n in names if fs.exists(spark, f"{path}{n}")]
        return reduce(DataFrame.unionByName, [spark.read.format(kind).schema(schema).load(f).select(*schema.fieldNames()) for f in found])

    folder = f"{_MOVED}/{uuid.uuid4().hex[:12]}"
    files = max(1, -(-fs.total_bytes(spark, path) // file_bytes))
    _pack(read(old_fmt, ""), files, batch).write.format(fmt).save(f"{path}/{folder}/packed")
    record = {"dir": f"{folder}/packed", "added": f"{folder}/added", "format": fmt, "tag": None}

    added = f"{path}/{folder}/added"
    copies = (f"/{folder}/packed", f"/{folder}/added")
    while _add_new_batches(read(old_fmt, ""), read(fmt, *copies), added, fmt, batch):
        pass
    commit_version(spark, path, next_version(spark, path), record)
    _add_new_batches(read(old_fmt, ""), read(fmt, *copies), added, fmt, batch)
    return True
