"""Exact ranks and row pairing without funnelling rows through one task.

``row_number()`` over a window with no partition key sends every row to a
single task, and ``lead()`` over a key sends all of a hot key's rows to one.
Three tools avoid that:

* :func:`with_global_rank` range-partitions rows by a total order (which also
  splits a hot key across tasks), numbers rows inside each partition and turns
  the numbers into global ranks with a tiny table of partition sizes.  The
  partition-tagged rows are written once to the shared checkpoint folder, so
  ranks stay stable if a task is retried.
* :func:`rank_unique_key` ranks unique integer keys by fixed-width key ranges;
  it is deterministic and needs no intermediate table.
* :func:`with_successor` is ``lead()`` that sends ordinary keys through a
  window and only the rows of hot keys through the global rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import scratch_path

# Bits monotonically_increasing_id() reserves for the row position inside a partition.
_ROW_BITS = 33


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` to a fresh table under the checkpoint root and read it back, cutting its lineage."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    # The declared schema keeps an empty result readable even when no data file was written.
    return spark.read.schema(df.schema).parquet(path)


def with_global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank") -> DataFrame:
    """Add the exact 1-based position of every row in ``order`` (ties broken arbitrarily but stably)."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "rank")
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    # One row per partition of the sort, so its size is bounded by the shuffle partition count.
    offsets = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_row") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), "_part").select(
        *[F.col(c) for c in df.columns], (F.col("_before") + position + 1).cast("long").alias(rank_col)
    )


# Groups with more rows than this are "hot": a window over one of them would be one oversized task.
HOT_GROUP_ROWS = 1_000_000


def _successor_by_rank(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], cols: Sequence[str], prefix: str
) -> DataFrame:
    full_order = [F.col(g).asc_nulls_first() for g in group] + list(order)
    ranked = with_global_rank(df, full_order, "_rank")
    following = ranked.select(
        (F.col("_rank") - 1).alias("_rank"),
        *[F.col(g).alias(f"_g_{g}") for g in group],
        *[F.col(c).alias(f"_n_{c}") for c in cols],
    )
    joined = ranked.join(following, "_rank", "left")
    same_group = F.lit(True)
    for g in group:
        same_group = same_group & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    same_group = F.coalesce(same_group, F.lit(False))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same_group, F.col(f"_n_{c}")).alias(f"{prefix}{c}") for c in cols],
        (~same_group).alias("is_last"),
    )


def _successor_by_window(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str], cols: Sequence[str], prefix: str
) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    last = F.row_number().over(w) == F.count(F.lit(1)).over(Window.partitionBy(*group))
    return df.select(
        *[F.col(c) for c in df.columns],
        *[F.lead(c).over(w).alias(f"{prefix}{c}") for c in cols],
        last.alias("is_last"),
    )


def with_successor(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    cols: Sequence[str],
    prefix: str = "next_",
    hot_rows: int = HOT_GROUP_ROWS,
    sizes_from: DataFrame | None = None,
) -> DataFrame:
    """Add, for each row, the values of the next row of the same group in ``order``.

    Adds ``<prefix><col>`` for each of ``cols`` (NULL for the last row of a
    group) and ``is_last``.  This is ``lead()`` over ``partitionBy(group)``
    without its weakness: a group holding a large share of the rows would be
    one task.  Group sizes are counted first (combined map-side); groups of
    at most ``hot_rows`` rows use the window, and rows of larger groups are
    instead paired with the row ranked right after them in a global,
    range-partitioned order, which spreads a hot group over many tasks.  At
    most ``rows / hot_rows`` groups can be hot, so their key list is small
    enough to broadcast.  ``order`` must be total within a group.

    ``sizes_from`` may give a cheaper input to count group sizes on, such as
    the raw rows ``df`` was de-duplicated from: any upper bound of the sizes
    picks the hot groups correctly enough, and ``df`` is then computed once.
    """
    sizes = (df if sizes_from is None else sizes_from).select(*group).groupBy(*group).agg(
        F.count(F.lit(1)).alias("_rows")
    )
    hot_keys = sizes.where(F.col("_rows") > hot_rows).select(*group)
    if hot_keys.isEmpty():
        return _successor_by_window(df, group, order, cols, prefix)
    hot = F.broadcast(hot_keys)
    hot_cond = None
    for g in group:
        c = df[g].eqNullSafe(hot[g])
        hot_cond = c if hot_cond is None else hot_cond & c
    cold_rows = df.join(hot, hot_cond, "left_anti")
    hot_part = df.join(hot, hot_cond, "left_semi")
    return _successor_by_window(cold_rows, group, order, cols, prefix).unionByName(
        _successor_by_rank(hot_part, group, order, cols, prefix)
    )


# Width of the key ranges used to rank unique integer keys: no range holds more rows than this.
KEY_BUCKET_WIDTH = 1 << 20


def rank_unique_key(df: DataFrame, key: str, rank_col: str = "rank", bucket_width: int = KEY_BUCKET_WIDTH) -> DataFrame:
    """Exact 1-based rank of a unique, non-null integer ``key``, computed in key ranges.

    Rows are grouped into ranges of ``bucket_width`` consecutive key values;
    since keys are unique no range holds more rows than that, so numbering
    rows within a range is a bounded per-task sort.  A table with one count
    per non-empty range (at most one row per ``bucket_width`` keys) turns the
    numbers into global ranks.  Unlike :func:`with_global_rank` this needs no
    intermediate table, because nothing depends on how tasks split the rows.
    """
    bucket = F.floor(F.col(key) / F.lit(bucket_width)).cast("long")
    tagged = df.withColumn("_bucket", bucket)
    sizes = tagged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_bucket", F.coalesce(before, F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_bucket").orderBy(F.col(key)))
    return tagged.join(offsets, "_bucket").select(
        *[F.col(c) for c in df.columns], (F.col("_before") + within).cast("long").alias(rank_col)
    )


def chunk_by_key(df: DataFrame, key: str, start_after: int | None, chunk_size: int) -> DataFrame:
    """Cut the rows, in ascending unique ``key``, into consecutive chunks of ``chunk_size`` rows.

    Returns ``chunk_no`` (from 0), ``start_offset`` (exclusive: ``start_after``
    for the first chunk, else the previous chunk's end), ``end_offset`` (the
    chunk's largest key) and ``row_count`` (counted, never derived from key
    differences, since keys have gaps).
    """
    ranked = rank_unique_key(df.select(key), key, "_rank")
    chunks = ranked.groupBy(F.expr(f"(_rank - 1) div {int(chunk_size)}").alias("chunk_no")).agg(
        F.max(key).cast("long").alias("end_offset"), F.count(F.lit(1)).alias("row_count")
    )
    previous = chunks.select((F.col("chunk_no") + 1).alias("chunk_no"), F.col("end_offset").alias("start_offset"))
    return chunks.join(previous, "chunk_no", "left").select(
        F.col("chunk_no").cast("long").alias("chunk_no"),
        F.coalesce(F.col("start_offset"), F.lit(start_after).cast("long")).alias("start_offset"),
        "end_offset",
        "row_count",
    )
