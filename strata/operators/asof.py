"""As-of joins: events tied to the version of their key that was in force when they happened."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.time import micros

# Events and versions of one key meet in slices of an hour, so a key with a large share of all events is many small groups.
SLICE_MICROS = 3_600_000_000


def with_version_in_force(
    events: DataFrame, key: str, at: str, versions: DataFrame, version_key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``columns`` of the version in force at the time ``at`` to every event.

    Of the versions of the event's key whose time (the first of ``order``) is NULL or not after the event, the
    one with the greatest ``order`` tuple is in force, NULLs lowest.  Without such a version, or without a
    key, the columns are NULL.  Existing columns of these names are replaced.

    One row per key and slice carries the version in force when the slice begins; the versions and events
    of a slice are then ordered by time.
    """
    since, used = micros(F.col(order[0])), micros(F.col(at))
    changes = versions.where(F.col(version_key).isNotNull()).select(
        F.col(version_key).alias("_key"),
        F.floor(since / SLICE_MICROS).alias("_slice"),
        since.alias("_at"),
        F.struct(*dict.fromkeys([*order, *columns])).alias("_version"),
    )
    kept = [c for c in events.columns if c not in columns]
    uses = events.select(
        F.col(key).alias("_key"),
        # Events without a key meet no version, so they need not stay together.
        F.when(F.col(key).isNull(), used).otherwise(F.floor(used / SLICE_MICROS)).alias("_slice"),
        used.alias("_at"),
        F.struct(*kept).alias("_event"),
    )
    met = uses.where(F.col("_key").isNotNull()).select("_key", "_slice")
    newest = changes.drop("_at").unionByName(met, allowMissingColumns=True).groupBy("_key", "_slice").agg(F.max("_version").alias("_version"))
    earlier = Window.partitionBy("_key").orderBy(F.col("_slice").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    opening = newest.select("_key", "_slice", F.max("_version").over(earlier).alias("_version")).where(F.col("_version").isNotNull())

    rows = changes.unionByName(opening, allowMissingColumns=True).unionByName(uses, allowMissingColumns=True)
    by_time = Window.partitionBy("_key", "_slice").orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull())
    in_force = F.max("_version").over(by_time.rowsBetween(Window.unboundedPreceding, 0)).alias("_version")
    found = rows.select("_event", in_force).where(F.col("_event").isNotNull())
    return found.select(*[F.col("_event")[c].alias(c) for c in kept], *[F.col("_version")[c].alias(c) for c in columns])
