"""Input tables with their declared schemas, and derived inputs shared by queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.versions import SILVER_ORDER, latest_per_key
from strata.sources.tables import read_table_or_empty, source_table


def accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "customer_accounts", schemas.SOURCE_ACCOUNTS)


def versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "account_versions", schemas.BRONZE_VERSIONS)


def deletions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "account_deletions", schemas.ACCOUNT_DELETIONS)


def offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The control table; a missing one reads as empty (a first run), a corrupt one fails."""
    path = f"{tables_dir.rstrip('/')}/ingest_offsets.parquet"
    return read_table_or_empty(spark, path, schemas.CONTROL)


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "ingest_log", schemas.INGEST_LOG_TEXT)


def usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "account_usage", schemas.ACCOUNT_USAGE)


def country_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "country_codes", schemas.COUNTRY_CODES)


def signup_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "signup_attempts", schemas.SIGNUP_ATTEMPTS)


def landing_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source_table(spark, tables_dir, "landing_records", schemas.LANDING_LINES)


def silver_of(bronze: DataFrame) -> DataFrame:
    """Silver as the silver job builds it: the latest version per id, null-email rows kept."""
    return latest_per_key(bronze, ["id"], SILVER_ORDER)


def lower_median_batch(bronze: DataFrame) -> int:
    """Lower median of the distinct batch ids (a scalar from one small aggregate)."""
    row = bronze.select("batch_id").distinct().agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)").alias("m")
    ).first()
    if row["m"] is None:
        raise ValueError("bronze holds no batch")
    return int(row["m"])
