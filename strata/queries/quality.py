"""Data-quality queries: rule quarantine, violation counts, source constraints, schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.rules import bronze_rules, source_table_rules
from strata.functions.text import normalized_email
from strata.operators.quality import enforce_schema, quarantine, table_rule_counts, violation_counts
from strata.queries.common import accounts, versions
from strata.session import scratch_path
from strata.sources.sinks import overwrite_table, write_partitions
from strata.sources.tables import read_table

# The bronze rules as SQL, in rule order, for the SQL statements of results below.
_RULES_SQL = """[
  CASE WHEN email IS NULL THEN 'null_email' END,
  CASE WHEN name IS NULL THEN 'null_name' END,
  CASE WHEN country IS NULL THEN 'null_country' END,
  CASE WHEN updated_at IS NULL THEN 'null_updated_at' END,
  CASE WHEN length(name) > 100 THEN 'name_too_long' END,
  CASE WHEN length(email) > 100 THEN 'email_too_long' END,
  CASE WHEN length(country) > 10 THEN 'country_too_long' END,
  CASE WHEN email IS NOT NULL AND strpos(email, '@') = 0 THEN 'email_no_at' END
]"""

QUARANTINE_RULES_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter({_RULES_SQL}, lambda x: x IS NOT NULL) AS broken_rules FROM account_versions
) WHERE len(broken_rules) > 0
"""


def quarantine_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows breaking any source constraint rule, with the names of the rules each breaks.

    The quarantine table is replaced as a whole and read back.
    """
    bad = quarantine(versions(spark, tables_dir), bronze_rules(), with_rule_names=True)
    path = f"{scratch_path(spark, 'quarantine')}/bad_records"
    overwrite_table(bad, path)
    return read_table(spark, path).select(*schemas.BRONZE_VERSIONS.fieldNames(), "broken_rules")


DQ_VIOLATION_COUNTS_SQL = f"""
SELECT rule AS "check", count(*) AS "count"
FROM (SELECT unnest(list_filter({_RULES_SQL}, lambda x: x IS NOT NULL)) AS rule FROM account_versions)
GROUP BY rule
"""


def dq_violation_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze rows per broken rule, appended to a violation log keyed by the bronze batch read.

    The counts come from one aggregate with a ``count_if`` per rule; the log
    partition of the bronze batch is replaced, so a rerun adds no second row.
    """
    bronze = versions(spark, tables_dir)
    counts = violation_counts(bronze, bronze_rules())
    batch = bronze.agg(F.max("batch_id")).scalar()
    path = f"{scratch_path(spark, 'violations')}/dq_violations"
    write_partitions(counts.withColumn("batch_id", batch.cast("long")), path, "batch_id")
    return read_table(spark, path, schemas.VIOLATION_LOG).select("check", "count")


SOURCE_CONSTRAINT_CHECK_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE id IS NULL) AS id_null,
         count(id) - count(DISTINCT id) AS id_not_unique,
         count(*) FILTER (WHERE name IS NULL) AS name_null,
         count(*) FILTER (WHERE email IS NULL) AS email_null,
         count(email) - count(DISTINCT email) AS email_not_unique,
         count(*) FILTER (WHERE country IS NULL) AS country_null,
         count(*) FILTER (WHERE length(name) > 100) AS name_too_long,
         count(*) FILTER (WHERE length(email) > 100) AS email_too_long,
         count(*) FILTER (WHERE length(country) > 10) AS country_too_long
  FROM customer_accounts
)
SELECT "check", "count" FROM (UNPIVOT c ON COLUMNS(*) INTO NAME "check" VALUE "count") WHERE "count" > 0
"""


def source_constraint_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source table's declared constraints as (check, count) for every broken one."""
    return table_rule_counts(accounts(spark, tables_dir), source_table_rules())


SCHEMA_CONFORM_VERSIONS_SQL = """
SELECT batch_id, change_seq, id, updated_at, name, email, country, CAST(NULL AS VARCHAR) AS source
FROM account_versions
"""


def schema_conform_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze conformed to the downstream schema: reordered, cast, missing nullable columns filled."""
    return enforce_schema(versions(spark, tables_dir), schemas.CONFORMED_VERSIONS)


SOURCE_EMAIL_CASE_TWINS_SQL = """
SELECT lower(trim(email)) AS email_norm, count(*) AS accounts, list_sort(list(id)) AS ids
FROM customer_accounts WHERE email IS NOT NULL
GROUP BY 1 HAVING count(*) >= 2
"""


def source_email_case_twins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """E-mails a case-sensitive unique rule lets through: rows equal after trimming and lower-casing."""
    rows = accounts(spark, tables_dir).where(F.col("email").isNotNull())
    grouped = rows.groupBy(normalized_email("email").alias("email_norm")).agg(
        F.count(F.lit(1)).alias("accounts"), F.array_sort(F.collect_list("id")).alias("ids")
    )
    return grouped.where(F.col("accounts") >= 2)
