"""Cursors, filters, projections and counts.

These are thin on purpose: each states one piece of ingest or layer logic
declaratively so Catalyst can push filters and column pruning into the scan
(Parquet row groups or a JDBC ``WHERE``).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cursor_filter(df: DataFrame, cursor: str, after: int | None, upto: int | None = None) -> DataFrame:
    """Rows whose cursor lies in ``(after, upto]``; a None bound is open.

    Fixing ``upto`` before reading makes one ingest's data, count and offset
    agree even while the source keeps receiving rows.
    """
    cond = F.lit(True)
    if after is not None:
        cond = cond & (F.col(cursor) > F.lit(after))
    if upto is not None:
        cond = cond & (F.col(cursor) <= F.lit(upto))
    return df.where(cond)


def null_filter(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL; an empty string is a value and does not match."""
    return df.where(F.col(column).isNull())


def project_columns(
    df: DataFrame,
    add: Mapping[str, Column] | None = None,
    drop: Iterable[str] = (),
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Pass every column through, adding, dropping or renaming some."""
    out = df.withColumns(dict(add)) if add else df
    drop = list(drop)
    if drop:
        out = out.drop(*drop)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out


def row_count(df: DataFrame) -> DataFrame:
    """One row holding the number of rows, NULLs included; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def group_count(df: DataFrame, by: str | list[str], alias: str = "count") -> DataFrame:
    """Rows per group; NULL forms its own group. Partial counts are combined map-side before the shuffle."""
    cols = [by] if isinstance(by, str) else list(by)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(alias))


def batch_stats(df: DataFrame, cursor: str, after: int) -> DataFrame:
    """Size of the pending batch above ``after``: ``from_offset, max_id, rows, is_empty``.

    ``max_id`` is NULL and ``rows`` 0 when nothing is pending.
    """
    pending = cursor_filter(df.select(cursor), cursor, after)
    return pending.agg(
        F.lit(after).cast("long").alias("from_offset"),
        F.max(cursor).cast("long").alias("max_id"),
        F.count(F.lit(1)).alias("rows"),
    ).withColumn("is_empty", F.col("rows") == 0)


def keyset_page(df: DataFrame, cursor: str, after: int, size: int = 1000) -> DataFrame:
    """The ``size`` rows with the smallest cursor values above ``after``.

    Gaps in the cursor never shorten a page.  Planned as a map-side top-k
    (``TakeOrderedAndProject``), so no task sorts the whole input.
    """
    return cursor_filter(df, cursor, after).orderBy(F.col(cursor).asc()).limit(size)


def high_water_mark(control: DataFrame, initial: int | None = 0) -> DataFrame:
    """Resume point of the next ingest: the largest committed offset and batch id.

    The maximum is taken, not the last row in file order, so repeated or
    reordered control rows change nothing.  An empty control table gives
    ``(initial, 0)``; ``initial=None`` means no lower bound at all, so a first
    run also reads ids of 0 and below.
    """
    return control.agg(
        F.coalesce(F.max("last_offset"), F.lit(initial).cast("long")).cast("long").alias("last_offset"),
        F.coalesce(F.max("batch_id"), F.lit(0)).cast("long").alias("batch_id"),
    )


def resume_point(control: DataFrame, initial: int | None = 0) -> tuple[int | None, int]:
    """:func:`high_water_mark` as Python values (one tiny aggregate); the offset may be None."""
    row = high_water_mark(control, initial).first()
    last = row["last_offset"]
    return (None if last is None else int(last)), int(row["batch_id"])
