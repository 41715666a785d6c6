"""Gold summaries: counts per group, ranks and shares, and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.joins import small_side


def rank_with_share(summary: DataFrame, measure: str) -> DataFrame:
    """Add ``rank`` (1 + rows with a strictly larger measure) and ``share`` of the total.

    The window has no partition key, so it runs in one task; it is meant for
    aggregated gold tables (one row per country or region), never base rows.
    """
    everything = Window.partitionBy()
    return summary.select(
        *summary.columns,
        F.rank().over(Window.orderBy(F.col(measure).desc())).cast("long").alias("rank"),
        (F.col(measure) / F.sum(measure).over(everything)).cast("double").alias("share"),
    )


def attach_dimension(
    facts: DataFrame, dimension: DataFrame, fact_key: str, dim_key: str, dim_cols: Sequence[str]
) -> DataFrame:
    """Left-join a dimension's columns onto facts by exact key; unmatched or NULL keys get NULLs.

    The dimension is de-duplicated on its key so a repeated code can never
    multiply fact rows, and it is broadcast only after its size is checked.
    """
    dim = dimension.select(F.col(dim_key).alias("_dim_key"), *dim_cols).dropDuplicates(["_dim_key"])
    joined = facts.join(small_side(dim), F.col(fact_key) == F.col("_dim_key"), "left")
    return joined.drop("_dim_key")
