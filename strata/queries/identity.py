"""Which accounts belong to one customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import normalized_email
from strata.operators.components import connected_components
from strata.queries.common import versions

ACCOUNT_IDENTITY_GROUPS_SQL = r"""
WITH RECURSIVE e AS (
  SELECT DISTINCT id, lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS email FROM account_versions WHERE email IS NOT NULL
),
l AS (SELECT DISTINCT a.id AS a, b.id AS b FROM e a JOIN e b ON a.email = b.email WHERE a.email <> ''),
r AS (SELECT a, b FROM l UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b),
c AS (SELECT a AS id, min(b) AS customer_id FROM r GROUP BY a),
i AS (SELECT v.id, coalesce(c.customer_id, v.id) AS customer_id FROM (SELECT DISTINCT id FROM account_versions) v LEFT JOIN c ON c.id = v.id)
SELECT id, customer_id, count(*) OVER (PARTITION BY customer_id) AS accounts FROM i
"""


def identity_groups(held: DataFrame) -> DataFrame:
    """``id``, ``customer_id`` and ``accounts`` for all ids that ever held an email in common, directly or through others.

    Each id is linked to the smallest holder of an email, not to every other
    holder, so a much shared email gives one link per id.
    """
    emails = held.select("id", normalized_email("email").alias("email")).where(F.col("email") != "").distinct()
    shared = emails.groupBy("email").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    customers = connected_components(emails.join(shared, "email").select("id", "first"))
    sizes = customers.groupBy("component").agg(F.count(F.lit(1)).alias("accounts"))
    linked = customers.join(sizes, "component").withColumnRenamed("node", "id")
    return held.select("id").distinct().join(linked, "id", "left").select(
        "id", F.coalesce("component", "id").alias("customer_id"), F.coalesce("accounts", F.lit(1)).cast("long").alias("accounts")
    )


def account_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts resolved into customers over the whole version history."""
    return identity_groups(versions(spark, tables_dir))
