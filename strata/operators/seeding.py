"""Insert-if-absent loads into a table with a unique column and a serial key.

The rule a database applies row by row (the first of several equal unique
values wins; NULLs never conflict; skipped inserts still advance nothing) is
restated as set operations: the first attempt per value, an anti-join against
values already present, and a distributed rank for the new serial keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ranking import with_global_rank

INSERTED = "inserted"
SKIPPED_EXISTING = "skipped_existing"
SKIPPED_REPEAT = "skipped_repeat"


def classify_attempts(target: DataFrame, attempts: DataFrame, unique: str, order_by: str) -> DataFrame:
    """Tag every attempt with ``outcome``: inserted, skipped_existing or skipped_repeat.

    An attempt is inserted when its value is NULL, or when no target row and
    no earlier inserted attempt holds exactly that value.  NULL-valued
    attempts never conflict, so they bypass the joins entirely: however many
    there are, they are never hashed into one shuffle partition.
    """
    present = target.select(unique).where(F.col(unique).isNotNull()).distinct().withColumn("_present", F.lit(True))
    valued = attempts.where(F.col(unique).isNotNull())
    firsts = valued.groupBy(unique).agg(F.min(order_by).alias("_first")).join(present, unique, "left")
    outcome = (
        F.when(F.col("_present"), F.lit(SKIPPED_EXISTING))
        .when(F.col(order_by) == F.col("_first"), F.lit(INSERTED))
        .otherwise(F.lit(SKIPPED_REPEAT))
    )
    tagged = valued.join(firsts, unique, "left").select(*attempts.columns, outcome.alias("outcome"))
    without_value = attempts.where(F.col(unique).isNull()).withColumn("outcome", F.lit(INSERTED))
    return tagged.unionByName(without_value)


def insert_if_absent(
    target: DataFrame, attempts: DataFrame, unique: str, order_by: str, key: str, key_start: int
) -> DataFrame:
    """The attempts that insert, each with ``key = key_start + k`` for the k-th insert in ``order_by``."""
    inserted = classify_attempts(target, attempts, unique, order_by).where(F.col("outcome") == INSERTED).drop("outcome")
    ranked = with_global_rank(inserted, [F.col(order_by).asc()], "_k")
    return ranked.withColumn(key, (F.lit(key_start) + F.col("_k")).cast("long")).drop("_k")
