"""Quarantine, violation counts and schema conformance.

Rules are named SQL predicates (:mod:`strata.functions.rules`).  Every check
here is a single pass: per-row rules become one filter, counts become one
aggregate with a ``count_if`` per rule, unpivoted into ``(check, count)`` rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StructType

from strata.functions.rules import Rule, TableRule
from strata.operators.ranking import with_global_rank


def any_broken(rules: Sequence[Rule]) -> Column:
    cond = F.lit(False)
    for rule in rules:
        cond = cond | F.coalesce(rule.column(), F.lit(False))
    return cond


def quarantine(df: DataFrame, rules: Sequence[Rule], with_rule_names: bool = False) -> DataFrame:
    """Rows breaking at least one rule, unchanged, optionally with ``broken_rules`` in rule order.

    Nothing is removed from ``df``: the quarantine is a copy set aside, and
    superseded versions and exact repeats appear as often as they occur.
    """
    bad = df.where(any_broken(rules))
    if not with_rule_names:
        return bad
    names = F.array(*[F.when(F.coalesce(r.column(), F.lit(False)), F.lit(r.name)) for r in rules])
    return bad.withColumn("broken_rules", F.filter(names, lambda x: x.isNotNull()))


def _unpivot_counts(counts: DataFrame, names: Sequence[str]) -> DataFrame:
    stacked = counts.unpivot([], list(names), "check", "count")
    return stacked.select(F.col("check"), F.col("count").cast("long").alias("count")).where(F.col("count") > 0)


def violation_counts(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``(check, count)`` per rule that at least one row breaks; a row breaking two rules counts for both."""
    counts = df.agg(*[F.count_if(F.coalesce(r.column(), F.lit(False))).alias(r.name) for r in rules])
    return _unpivot_counts(counts, [r.name for r in rules])


def table_rule_counts(df: DataFrame, rules: Sequence[TableRule]) -> DataFrame:
    """``(check, count)`` per table-level rule with a count above zero."""
    counts = df.agg(*[r.column().alias(r.name) for r in rules])
    return _unpivot_counts(counts, [r.name for r in rules])


class SchemaMismatch(ValueError):
    """The input has columns the target schema does not allow."""


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to ``schema``: order and cast columns, fill missing ones with NULL.

    A column outside the target raises :class:`SchemaMismatch` before anything
    runs.  A value that cannot be cast, or a number or time that a cast would change,
    fails the job with a clear error, and so does NULL in a column the target
    declares non-nullable.  Filling a missing column of that kind is also an error.
    """
    target = {f.name: f for f in schema.fields}
    extra = [c for c in df.columns if c not in target]
    if extra:
        raise SchemaMismatch(f"columns not in the target schema: {extra}")
    out = []
    for field in schema.fields:
        if field.name in df.columns:
            src = F.col(field.name)
            cast = src.try_cast(field.dataType)
            lost = src.isNotNull() & cast.isNull()
            if isinstance(df.schema[field.name].dataType, NumericType) and isinstance(field.dataType, NumericType):
                lost = lost | (cast.cast(df.schema[field.name].dataType) != src)
            if isinstance(field.dataType, DateType):
                lost = lost | (cast.cast(df.schema[field.name].dataType) != src)
            if not field.nullable:
                cast = F.coalesce(cast, F.raise_error(F.lit(f"NULL in non-nullable column {field.name}")).cast(field.dataType))
            checked = F.when(
                lost,
                F.raise_error(F.concat(F.lit(f"cannot cast column {field.name}: "), src.cast("string"))),
            ).otherwise(cast)
            out.append(checked.cast(field.dataType).alias(field.name))
        elif field.nullable:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
        else:
            raise SchemaMismatch(f"missing non-nullable column {field.name}")
    return df.select(*out)


def apply_defaults(
    df: DataFrame,
    defaults: Mapping[str, Column],
    key: str | None = None,
    key_start: int = 0,
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Fill values as a table's column defaults would, and optionally assign serial keys.

    A DataFrame cannot tell an omitted value from NULL, so NULLs are filled.
    With ``key``, rows get ``key_start + 1, key_start + 2, ...`` in
    ``order_by`` order, numbered by a distributed rank rather than one task.
    """
    out = df.withColumns({c: F.coalesce(F.col(c), value) for c, value in defaults.items()}) if defaults else df
    if key is None:
        return out
    ranked = with_global_rank(out, list(order_by), "_serial")
    return ranked.withColumn(key, (F.lit(key_start) + F.col("_serial")).cast("long")).drop("_serial")
