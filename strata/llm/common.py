"""Helpers shared by the text operators: bounded Arrow slices, hashed samples and exact ranks in groups."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# Text bytes a Python worker turns into objects at a time.
SLICE_BYTES = 4 << 20


def text_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that ``column`` holds about ``limit`` bytes in each; one longer text is a slice of its own."""
    for batch in batches:
        sizes = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_pylist()
        start = total = 0
        for i, size in enumerate(sizes):
            if total and total + size > limit:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)


def raw_texts(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The UTF-8 bytes of a text column, empty for nulls."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def map_texts(
    df: DataFrame, text: str, schema: str | T.StructType, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
) -> DataFrame:
    """``mapInArrow`` over slices of bounded text size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows(text_slices(batches, text))

    return df.mapInArrow(run, schema)


def with_text_columns(
    df: DataFrame, text: str, new: str, values: Callable[[list[bytes]], list], keep: Sequence[str] | None = None
) -> DataFrame:
    """Add columns computed from whole texts to the ``keep`` columns of ``df`` (default: all of them).

    ``values`` gets the texts of a slice as UTF-8 bytes (null: empty) and returns one sequence for each of
    the ``new`` columns.  New columns replace existing ones of the same name.
    """
    added = T.StructType.fromDDL(new)
    names = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    schema = T.StructType([df.schema[c] for c in names] + added.fields)
    kinds = to_arrow_schema(added).types
    inner = df.select(*[F.col(f"`{c}`") for c in names], F.col(text).alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = values(raw_texts(batch, "_text"))
            arrays = [batch.column(c) for c in names] + [pa.array(v, k) for v, k in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return map_texts(inner, "_text", schema, run)


def uniform(*cols: str | Column, seed: int = 0) -> Column:
    """A number in [0, 1) that depends only on the values of ``cols`` and ``seed``."""
    return (F.xxhash64(*cols, F.lit(seed)).bitwiseAND(F.lit((1 << 52) - 1)) / F.lit(float(1 << 52))).cast("double")


def hashed_sample(df: DataFrame, key: str, rows: int, seed: int = 0) -> DataFrame:
    """About ``rows`` rows of ``df``, chosen by the hash of ``key``; all of them when there are fewer."""
    total = df.select(key).count()
    return df if total <= rows else df.where(uniform(F.col(key), seed=seed) < rows / total)


def sample_every_label(df: DataFrame, key: str, label: str, rows: int, least: int, seed: int = 0) -> DataFrame:
    """Like :func:`hashed_sample`, but with about ``least`` rows of every label, or all of them where there are fewer.

    A label is a class to learn, so there are few; their counts go through the driver.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    total = sum(counts.values())
    shares = {name: max(rows / total, least / n) for name, n in counts.items() if max(rows / total, least / n) < 1}
    if not shares:
        return df
    share = F.try_element_at(F.create_map(*[F.lit(x) for pair in shares.items() for x in pair]), F.col(label))
    return df.where(uniform(F.col(key), seed=seed) < F.coalesce(share, F.lit(1.0)))


def ranked_in_groups(
    df: DataFrame,
    group: Sequence[str],
    position: Column,
    order: Sequence[Column | str],
    buckets: int,
    rank: str = "rank",
    size: str | None = None,
) -> DataFrame:
    """Add the exact 0-based rank of each row within its group (and the group's ``size``), without one task per group.

    ``position`` is a number in [0, 1) that the order within a group follows.  It cuts every group
    into ``buckets`` ranges; rows are numbered inside a range, and a small table of range sizes turns
    these numbers into ranks of the whole group.  ``order`` breaks ties inside a range and must start
    with what ``position`` is made of.
    """
    cell = F.least(F.floor(position * buckets), F.lit(buckets - 1)).cast("long")
    rows = df.withColumn("_cell", cell)
    keys = [*group, "_cell"]
    whole = Window.partitionBy(*group)
    before = F.coalesce(F.sum("_n").over(whole.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], before.alias("_before"), F.sum("_n").over(whole).alias("_all")
    )
    numbered = rows.withColumn("_row", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1)
    same = F.lit(True)
    for i, k in enumerate(keys):
        same = same & numbered[k].eqNullSafe(starts[f"_k{i}"])
    found = [(F.col("_before") + F.col("_row")).cast("long").alias(rank)] + ([F.col("_all").alias(size)] if size else [])
    return numbered.join(starts, same).select(*[numbered[c] for c in df.columns], *found)


def join_groups(rows: DataFrame, groups: DataFrame, keys: Sequence[str], size: str, owner: str | None = None) -> DataFrame:
    """Join every row to its group, where ``groups`` has one row per group and ``size`` counts the rows in it.

    Groups with more than a hundred-thousandth of all rows (and over 200) are broadcast; there can be no more than
    100,000 of them.  All others meet their rows in a shuffle by ``owner``, one of the keys, or by all keys.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    large = F.col(size) > max(200, total // 100_000)
    hot = F.broadcast(groups.where(large))
    rest, others = rows.join(F.broadcast(groups.where(large).select(*keys)), [*keys], "left_anti"), groups.where(~large)
    if owner is not None:
        rest, others = rest.repartition(owner), others.repartition(owner)
    return rows.join(hot, [*keys]).unionByName(rest.join(others, [*keys]))
