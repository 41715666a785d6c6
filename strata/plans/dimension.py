"""A type-2 account dimension: one row for every state an account was in, kept current batch by batch.

The stored table holds the distinct versions of every account with the states they open.  A batch is merged into the parts
that hold its accounts, and there the intervals are drawn anew, so a late change splits, extends or shortens states that are
already stored.  Batches may come in any order and more than once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.history import with_states
from strata.sources.sinks import merge_table
from strata.sources.tables import read_table_or_empty

#: Columns whose change opens a new state.
VALUES = ("name", "email", "country")


def _merged(current: DataFrame, changes: DataFrame) -> DataFrame:
    columns = ["id", *VALUES, "updated_at", "change_seq"]
    return with_states(current.select(*columns).unionByName(changes.select(*columns)).distinct(), VALUES)


def merge_dimension(changes: DataFrame, path: str, tag: object = None) -> int:
    """Merge account versions into the dimension at ``path`` and return its new table version."""
    return merge_table(changes, path, schemas.ACCOUNT_STATES, ["id"], _merged, tag)


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """The dimension: every state with the time it held and the change that opened it."""
    states = read_table_or_empty(spark, path, schemas.ACCOUNT_STATES).where("opens")
    return states.select("id", *VALUES, F.col("updated_at").alias("valid_from"), "valid_to", "is_current", "change_seq")
