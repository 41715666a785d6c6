"""Record versions: latest row per key, batch-ordered merges and snapshots.

The latest row per key is ``row_number() == 1`` over the key, newest first.
Spark plans the rank filter as a per-task limit before the shuffle
(``WindowGroupLimit``), so a key holding a large share of all versions sends
one row per map task to its reducer instead of all of its versions.
Ordering columns sort descending with NULLs last: a NULL time is the oldest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bronze ordering for silver: newest updated_at (NULL oldest), then highest change number.
SILVER_ORDER = ("updated_at", "change_seq")

# Ordering of the batch-by-batch merge: on equal updated_at the later batch wins.
MERGE_ORDER = ("updated_at", "batch_id", "change_seq")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep exactly one row per key: the one with the greatest ``order`` tuple (NULLs lowest).

    The schema and column order are unchanged.  Rows tying on every ordering
    column must be interchangeable (exact copies), since any one of them may win.
    """
    newest_first = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    ranked = df.withColumn("_newest", F.row_number().over(newest_first))
    return ranked.where(F.col("_newest") == 1).drop("_newest")


def upsert_latest(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge ``changes`` into ``target``: new keys are inserted, older rows replaced, stale changes ignored.

    A change replaces the target row of its key unless its ``order`` tuple is
    smaller; on a full tie the change wins.  The result has ``target``'s columns.
    """
    columns = target.columns
    both = target.select(*columns, F.lit(0).alias("_incoming")).unionByName(
        changes.select(*columns, F.lit(1).alias("_incoming"))
    )
    merged = latest_per_key(both, keys, [*order, "_incoming"])
    return merged.select(*columns)


def snapshot_as_of(
    bronze: DataFrame, batch_id: int, keys: Sequence[str] = ("id",), order: Sequence[str] = SILVER_ORDER
) -> DataFrame:
    """Silver as it stood after ``batch_id``: the latest version per key among batches up to it.

    The batch filter prunes bronze partitions when bronze is partitioned by batch.
    """
    return latest_per_key(bronze.where(F.col("batch_id") <= F.lit(batch_id)), keys, order)


def latest_undeleted(versions: DataFrame, markers: DataFrame, deleted_at: str = "deleted_at") -> DataFrame:
    """The latest version per id, without the ids whose latest event is a delete marker.

    Markers compete with versions by time, then change number; on a full tie
    the marker wins.  A version newer than the marker brings its id back.
    """
    events = versions.withColumns({"_at": F.col("updated_at"), "_deleted": F.lit(0)}).unionByName(
        markers.select("id", "change_seq", F.col(deleted_at).alias("_at"), F.lit(1).alias("_deleted")), allowMissingColumns=True
    )
    latest = latest_per_key(events, ["id"], ["_at", "change_seq", "_deleted"])
    return latest.where(F.col("_deleted") == 0).select(*versions.columns)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """Collapse rows equal in every column (NULL equal to NULL) to one copy."""
    return df.distinct()
