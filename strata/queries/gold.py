"""Gold-layer queries: customers per country and region, ranks, usage summaries, the full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import add_sums, exact_sum, to_double
from strata.operators.gold import attach_dimension, rank_with_share
from strata.operators.relational import group_count
from strata.operators.usage import per_account_metric, usage_events
from strata.plans import gold as gold_job
from strata.plans import silver as silver_job
from strata.plans.layout import Layout
from strata.plans.medallion import run_pipeline
from strata.queries.common import accounts, country_codes, silver_of, usage, versions
from strata.queries.silver import SILVER_CTE
from strata.session import scratch_path
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_table

# Usage columns the gold summaries need.
USAGE_COLUMNS = ("account_id", "metric", "quantity")

GOLD_CUSTOMERS_BY_COUNTRY_SQL = f"""
WITH {SILVER_CTE}
SELECT country, count(*) AS customers FROM silver GROUP BY country
"""


def gold_customers_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the silver and gold jobs over bronze into a fresh store and read the gold table back."""
    layout = Layout(scratch_path(spark, "gold"))
    silver_job.refresh_silver(spark, versions(spark, tables_dir), layout)
    gold_job.publish_gold(spark, layout)
    return gold_job.read_gold(spark, layout)


GOLD_COUNTRY_RANK_SQL = f"""
WITH {SILVER_CTE},
g AS (SELECT country, count(*) AS customers FROM silver GROUP BY country)
SELECT country, customers,
       CAST(rank() OVER (ORDER BY customers DESC) AS BIGINT) AS rank,
       customers / sum(customers) OVER () AS share
FROM g
"""


def gold_country_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold countries ranked by customers (ties share a rank) with their share of all customers."""
    gold = gold_job.customers_by_country(silver_of(versions(spark, tables_dir)))
    return rank_with_share(gold, "customers")


GOLD_CUSTOMERS_BY_REGION_SQL = f"""
WITH {SILVER_CTE}
SELECT c.region_name, count(*) AS customers
FROM silver s LEFT JOIN country_codes c ON c.code = s.country
GROUP BY c.region_name
"""


def gold_customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current customers per sales region; NULL or unmatched countries form the NULL region."""
    silver = silver_of(versions(spark, tables_dir)).select("id", "country")
    with_region = attach_dimension(silver, country_codes(spark, tables_dir), "country", "code", ["region_name"])
    return group_count(with_region, "region_name", "customers")


def usage_by_country(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Usage per (country, metric) of the account each event belongs to.

    Events are pre-aggregated per (account, metric) before the join, so the
    join moves one row per account and metric rather than every event, and an
    account producing much of the usage cannot skew it.  Each pre-aggregated
    row is one account, so counting non-null account ids counts distinct accounts.
    ``quantity`` stays an exact sum in parts here; callers turn it into a double for output.
    """
    per_account = per_account_metric(events)
    owners = silver.select(F.col("id").alias("account_id"), "country")
    joined = per_account.join(owners, "account_id", "left")
    return joined.groupBy("country", "metric").agg(
        F.sum("events").cast("long").alias("events"),
        add_sums("quantity").alias("quantity"),
        F.count("account_id").alias("accounts"),
    )


GOLD_USAGE_BY_COUNTRY_SQL = f"""
WITH {SILVER_CTE},
e AS (SELECT DISTINCT * FROM account_usage)
SELECT s.country, lower(trim(e.metric)) AS metric, count(*) AS events,
       CAST(sum(CAST(e.quantity AS DECIMAL(38,10))) AS DOUBLE) AS quantity, count(DISTINCT e.account_id) AS accounts
FROM e LEFT JOIN silver s ON s.id = e.account_id
GROUP BY 1, 2
"""

GOLD_USAGE_COLUMNS = ("country", "metric", "events", "quantity", "accounts")


def gold_usage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold usage summary: usage per customer country and metric, published to a gold table."""
    summary = usage_by_country(usage_events(usage(spark, tables_dir), USAGE_COLUMNS), silver_of(versions(spark, tables_dir)))
    path = f"{scratch_path(spark, 'gold-usage')}/usage_by_country"
    overwrite_table(summary.withColumn("quantity", to_double("quantity")), path)
    return read_table(spark, path).select(*GOLD_USAGE_COLUMNS)


GOLD_USAGE_BY_REGION_SQL = f"""
WITH {SILVER_CTE},
e AS (SELECT DISTINCT * FROM account_usage)
SELECT c.region_name, lower(trim(e.metric)) AS metric, count(*) AS events,
       CAST(sum(CAST(e.quantity AS DECIMAL(38,10))) AS DOUBLE) AS quantity
FROM e LEFT JOIN silver s ON s.id = e.account_id
LEFT JOIN country_codes c ON c.code = s.country
GROUP BY 1, 2
"""


def gold_usage_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per sales region and metric; NULL or unmatched countries form the NULL region."""
    by_country = usage_by_country(usage_events(usage(spark, tables_dir), USAGE_COLUMNS), silver_of(versions(spark, tables_dir)))
    with_region = attach_dimension(by_country, country_codes(spark, tables_dir), "country", "code", ["region_name"])
    return with_region.groupBy("region_name", "metric").agg(
        F.sum("events").cast("long").alias("events"), to_double(add_sums("quantity")).alias("quantity")
    )


MEDALLION_RUN_SQL = "SELECT country, count(*) AS customers FROM customer_accounts GROUP BY country"


def medallion_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First end-to-end run on an empty store: bronze ingest, silver refresh, gold; returns gold."""
    root = scratch_path(spark, "medallion")
    run_pipeline(spark, accounts(spark, tables_dir), root)
    return gold_job.read_gold(spark, Layout(root))


GOLD_USAGE_MONTHLY_BY_COUNTRY_SQL = f"""
WITH {SILVER_CTE},
e AS (SELECT DISTINCT * FROM account_usage)
SELECT s.country, CAST(date_trunc('month', e.used_at) AS DATE) AS month, lower(trim(e.metric)) AS metric,
       count(*) AS events, CAST(sum(CAST(e.quantity AS DECIMAL(38,10))) AS DOUBLE) AS quantity,
       count(DISTINCT e.account_id) AS accounts
FROM e LEFT JOIN silver s ON s.id = e.account_id
GROUP BY 1, 2, 3
"""


def gold_usage_monthly_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage per customer country and metric: the gold table behind monthly reporting.

    Events are pre-aggregated per (account, month, metric) before joining
    accounts, so the join moves one row per account and month, and each such
    row is one account for the distinct-account count.
    """
    events = usage_events(usage(spark, tables_dir), ["account_id", "used_at", "metric", "quantity"])
    per_account = events.groupBy("account_id", F.trunc("used_at", "month").alias("month"), "metric").agg(
        F.count(F.lit(1)).alias("events"), exact_sum("quantity").alias("quantity")
    )
    owners = silver_of(versions(spark, tables_dir)).select(F.col("id").alias("account_id"), "country")
    joined = per_account.join(owners, "account_id", "left")
    return joined.groupBy("country", "month", "metric").agg(
        F.sum("events").cast("long").alias("events"),
        to_double(add_sums("quantity")).alias("quantity"),
        F.count("account_id").alias("accounts"),
    )
