"""Comparing tables regardless of the order of their rows, without shuffling the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def contents(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """For each value of ``by``: how many rows there are, and two sums of 64-bit hashes of whole rows.

    Tables with the same rows, each as often, have the same contents, and others differ but for a chance of about one in 2^128.
    NULL, the empty string and values in neighbouring columns are told apart.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in df.columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *df.columns).cast("decimal(38,0)")).alias(f"hashes{seed}") for seed in (1, 2)]
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"), *sums)


def differing(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
    """Values of ``by`` whose rows are not the same in both tables, with the ``rows`` in each (NULL: none)."""
    one = contents(a, [by])
    other = contents(b.select(*a.columns), [by]).toDF(*[f"{c}_b" for c in one.columns])
    same = F.lit(True)
    for c in ("rows", "hashes1", "hashes2"):
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_b"))
    joined = one.join(other, F.col(by).eqNullSafe(F.col(f"{by}_b")), "full").where(~same)
    return joined.select(F.coalesce(by, f"{by}_b").alias(by), F.col("rows").alias("rows_a"), "rows_b")
