"""States of a record over time, from its single versions.

Consecutive versions with the same values form one state.  Versions are kept, each marked with whether it opens a state,
because a late version can fall inside a state and split it: then one of the versions behind it opens a state of its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ranking import HOT_GROUP_ROWS, with_successor

#: Added by :func:`with_states`: whether a version opens a state, when that state ends and whether it is the last.
STATE_COLUMNS = ("opens", "valid_to", "is_current")


def _differs(values: Sequence[str], previous: str) -> Column:
    changed = F.lit(False)
    for c in values:
        changed = changed | ~F.col(c).eqNullSafe(F.col(f"{previous}{c}"))
    return changed


def _in_windows(versions: DataFrame, key: str, values: Sequence[str], newest_first: list[Column]) -> DataFrame:
    window = Window.partitionBy(key).orderBy(*newest_first)
    older = versions.withColumns({f"_older_{c}": F.lead(c).over(window) for c in values} | {"_first": F.lead(F.lit(False), 1, True).over(window)})
    opened = older.withColumn("opens", F.col("_first") | _differs(values, "_older_"))
    # Seen from the newest version, the state opened last is the next one in time.
    later = F.last(F.when(F.col("opens"), F.struct("updated_at")), ignorenulls=True).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return opened.withColumn("_next", later).select(
        *versions.columns,
        "opens",
        F.when(F.col("opens"), F.col("_next.updated_at")).alias("valid_to"),
        (F.col("opens") & F.col("_next").isNull()).alias("is_current"),
    )


def _in_ranks(versions: DataFrame, key: str, values: Sequence[str], newest_first: list[Column], oldest_first: list[Column], hot_rows: int) -> DataFrame:
    older = with_successor(versions, [key], newest_first, values, "_older_", hot_rows)
    marked = older.withColumn("opens", F.col("is_last") | _differs(values, "_older_")).select(*versions.columns, "opens")
    opened = with_successor(marked.where("opens"), [key], oldest_first, ["updated_at"], "_next_", hot_rows)
    inside = marked.where(~F.col("opens")).withColumns({"valid_to": F.lit(None).cast("timestamp_ntz"), "is_current": F.lit(False)})
    return opened.select(*marked.columns, F.col("_next_updated_at").alias("valid_to"), F.col("is_last").alias("is_current")).unionByName(inside)


def with_states(versions: DataFrame, values: Sequence[str], key: str = "id", hot_rows: int = HOT_GROUP_ROWS) -> DataFrame:
    """Add :data:`STATE_COLUMNS` to distinct versions, ordered by ``updated_at`` (NULL first) and ``change_seq``.

    A state ends when the next one opens.  Keys with more than ``hot_rows`` versions are ranked across tasks.
    """
    newest_first = [F.col("updated_at").desc_nulls_last(), F.col("change_seq").desc()]
    oldest_first = [F.col("updated_at").asc_nulls_first(), F.col("change_seq").asc()]
    hot = versions.groupBy(key).count().where(F.col("count") > hot_rows).select(key)
    if hot.isEmpty():
        return _in_windows(versions, key, values, newest_first)
    few = F.broadcast(hot)
    ordinary = _in_windows(versions.join(few, key, "left_anti"), key, values, newest_first)
    return ordinary.unionByName(_in_ranks(versions.join(few, key, "left_semi"), key, values, newest_first, oldest_first, hot_rows))
