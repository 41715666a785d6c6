"""Gold aggregate: current customers per country, published over silver.

Countries are grouped as stored: no trimming or case folding, an empty string
is its own group and NULL forms one group.  The count is a partial plus final
hash aggregate, one shuffle of at most one row per country per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.operators.relational import group_count
from strata.plans.layout import Layout
from strata.sources.sinks import committed_tag, overwrite_table
from strata.sources.tables import latest_commit, read_table_or_empty


def customers_by_country(silver: DataFrame) -> DataFrame:
    return group_count(silver, "country", "customers")


def publish_gold(spark: SparkSession, layout: Layout, silver_schema=schemas.BRONZE_VERSIONS, force: bool = False) -> bool:
    """Overwrite the gold table from the current silver; returns False when gold was already current."""
    commit = latest_commit(spark, layout.silver)
    tag = commit["version"] if commit else None
    if not force and tag is not None and committed_tag(spark, layout.gold) == tag:
        return False
    silver = read_table_or_empty(spark, layout.silver, silver_schema, layout.fmt)
    overwrite_table(customers_by_country(silver), layout.gold, layout.fmt, tag=tag)
    return True


def read_gold(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table_or_empty(spark, layout.gold, schemas.GOLD_COUNTRY, layout.fmt)
