"""Usage analytics over metered, at-least-once usage facts.

Every query first reduces deliveries to events (one row per ``usage_id``) and
normalises metric names, then aggregates.  Aggregations are partial+final, so
the accounts that produce most of the usage are combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.numeric import add_sums, exact_sum, to_double
from strata.operators.asof import with_version_in_force
from strata.operators.usage import usage_events
from strata.operators.versions import SILVER_ORDER
from strata.queries.common import accounts, silver_of, usage, versions
from strata.session import scratch_path
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_table

# Size of the distinct-count sketch (2^16 slots): about 0.4% standard error once a day holds
# many accounts, and small days are counted from an exact list of hashed ids.
SKETCH_LG_K = 16
# Rank accuracy of the quantile sketch: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Accounts listed per metric by the top-usage report.
TOP_ACCOUNTS = 10

USAGE_EVENTS_ONCE_SQL = "SELECT DISTINCT * FROM account_usage"


def usage_events_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the deduplicated usage table (one row per event, columns unchanged) and read it back."""
    events = usage_events(usage(spark, tables_dir), normalize_metric=False)
    path = f"{scratch_path(spark, 'usage-events')}/usage_events"
    overwrite_table(events, path)
    return read_table(spark, path, schemas.ACCOUNT_USAGE)


USAGE_WITH_ACCOUNT_VERSION_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage),
m AS (
  SELECT e.usage_id, v.change_seq, v.country, row_number() OVER (
    PARTITION BY e.usage_id ORDER BY v.updated_at DESC NULLS LAST, v.change_seq DESC) AS rn
  FROM e JOIN account_versions v ON v.id = e.account_id AND (v.updated_at IS NULL OR v.updated_at <= e.used_at)
)
SELECT e.usage_id, e.account_id, e.used_at, lower(trim(e.metric)) AS metric, e.quantity, e.ingested_at, m.change_seq, m.country
FROM e LEFT JOIN m ON m.usage_id = e.usage_id AND m.rn = 1
"""


def usage_with_account_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every usage event with the account version in force when it happened, and read the table back.

    Reports over past usage then stay as they were when accounts change later.
    """
    events = usage_events(usage(spark, tables_dir))
    facts = with_version_in_force(
        events, "account_id", "used_at", versions(spark, tables_dir), "id", SILVER_ORDER, ["change_seq", "country"]
    )
    path = f"{scratch_path(spark, 'usage-facts')}/usage_facts"
    overwrite_table(facts, path)
    return read_table(spark, path)


GOLD_USAGE_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT account_id, CAST(date_trunc('month', used_at) AS DATE) AS month FROM account_usage WHERE account_id IS NOT NULL),
c AS (SELECT account_id, min(month) AS cohort_month FROM a GROUP BY account_id),
n AS (SELECT cohort_month, count(*) AS cohort_accounts FROM c GROUP BY cohort_month),
m AS (SELECT c.cohort_month, a.month, count(*) AS active_accounts FROM a JOIN c ON c.account_id = a.account_id GROUP BY 1, 2)
SELECT m.cohort_month, CAST(date_diff('month', m.cohort_month, m.month) AS INTEGER) AS months_since,
       n.cohort_accounts, m.active_accounts, m.active_accounts / n.cohort_accounts AS share
FROM m JOIN n ON n.cohort_month = m.cohort_month
"""


def usage_retention(events: DataFrame) -> DataFrame:
    """Accounts of each starting month that are active in each month from then on.

    One shuffle brings together the months of an account; they are combined
    before it, so an account with much usage sends few rows.
    """
    months = events.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.collect_set(F.trunc("used_at", "month")).alias("months")
    )
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counts = active.groupBy(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_accounts"))
    # Every account is active in its first month, which therefore has the largest count.
    cohort = F.max("active_accounts").over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", cohort.alias("cohort_accounts"), "active_accounts", (F.col("active_accounts") / cohort).alias("share")
    )


def gold_usage_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the monthly retention table and read it back."""
    retention = usage_retention(usage(spark, tables_dir))
    path = f"{scratch_path(spark, 'usage-retention')}/usage_retention"
    overwrite_table(retention, path)
    return read_table(spark, path, retention.schema)


# Exact counterpart of the approximate distinct count, for checking its error.
APPROX_DAILY_ACTIVE_ACCOUNTS_EXACT_SQL = """
SELECT CAST(used_at AS DATE) AS day, count(DISTINCT account_id) AS active_accounts
FROM account_usage WHERE account_id IS NOT NULL GROUP BY 1
"""


def approx_daily_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct accounts with usage per day.

    Each task builds a HyperLogLog sketch per day and only sketches cross the
    shuffle, so the cost does not grow with the number of accounts.  A sketch
    keeps exact hashed ids until it fills, so small days are counted exactly.
    """
    active = usage(spark, tables_dir).where(F.col("account_id").isNotNull())
    sketches = active.groupBy(F.to_date("used_at").alias("day")).agg(
        F.hll_sketch_agg("account_id", SKETCH_LG_K).alias("_sketch")
    )
    return sketches.select("day", F.round(F.hll_sketch_estimate("_sketch")).cast("long").alias("active_accounts"))


# Exact counterpart of the quantile sketch: each metric's quantities in order, for checking ranks.
APPROX_USAGE_QUANTILES_EXACT_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage)
SELECT lower(trim(metric)) AS metric, count(*) AS events,
       quantile_disc(quantity, 0.5) AS p50, quantile_disc(quantity, 0.95) AS p95
FROM e WHERE quantity IS NOT NULL GROUP BY 1
"""


def approx_usage_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact event counts and approximate median and 95th percentile of quantity per metric."""
    events = usage_events(usage(spark, tables_dir), ["metric", "quantity"]).where(F.col("quantity").isNotNull())
    summary = events.groupBy("metric").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("quantity", [0.5, 0.95], QUANTILE_ACCURACY).alias("_q"),
    )
    return summary.select(
        "metric", "events", F.col("_q")[0].cast("double").alias("p50"), F.col("_q")[1].cast("double").alias("p95")
    )


USAGE_LATENESS_PROFILE_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage),
b AS (
  SELECT lower(trim(metric)) AS metric,
         CASE WHEN ingested_at - used_at <= INTERVAL 5 MINUTE THEN 'le_5m'
              WHEN ingested_at - used_at <= INTERVAL 1 HOUR THEN 'le_1h'
              WHEN ingested_at - used_at <= INTERVAL 1 DAY THEN 'le_1d'
              WHEN ingested_at - used_at <= INTERVAL 7 DAY THEN 'le_7d'
              ELSE 'gt_7d' END AS bucket
  FROM e
)
SELECT metric, bucket, count(*) AS events FROM b GROUP BY 1, 2
"""

# Lateness buckets, each bound inclusive; an event falls in the first that fits.
LATENESS_BUCKETS = (
    ("le_5m", "INTERVAL 5 MINUTES"),
    ("le_1h", "INTERVAL 1 HOUR"),
    ("le_1d", "INTERVAL 1 DAY"),
    ("le_7d", "INTERVAL 7 DAYS"),
)
LATEST_BUCKET = "gt_7d"


def lateness_bucket(lateness) -> F.Column:
    out = None
    for name, bound in LATENESS_BUCKETS:
        cond = lateness <= F.expr(bound)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out.otherwise(F.lit(LATEST_BUCKET))


def usage_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per metric and arrival-delay bucket, to choose a streaming lateness bound."""
    events = usage_events(usage(spark, tables_dir), ["metric", "used_at", "ingested_at"])
    lateness = F.col("ingested_at") - F.col("used_at")
    return events.groupBy("metric", lateness_bucket(lateness).alias("bucket")).agg(
        F.count(F.lit(1)).alias("events")
    )


TOP_ACCOUNTS_BY_USAGE_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage),
t AS (
  SELECT lower(trim(metric)) AS metric, account_id, sum(CAST(quantity AS DECIMAL(38,10))) AS total
  FROM e WHERE account_id IS NOT NULL GROUP BY 1, 2 HAVING sum(quantity) IS NOT NULL
),
r AS (SELECT *, row_number() OVER (PARTITION BY metric ORDER BY total DESC, account_id ASC) AS rank FROM t)
SELECT metric, CAST(rank AS INTEGER) AS rank, account_id, CAST(total AS DOUBLE) AS total FROM r WHERE rank <= 10
"""


def top_accounts_by_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten accounts with the largest total quantity per metric, ties to the smaller id.

    The rank filter becomes a per-task top-10 before the shuffle
    (``WindowGroupLimit``), so no task sorts all accounts of a metric.
    """
    events = usage_events(usage(spark, tables_dir), ["account_id", "metric", "quantity"])
    events = events.where(F.col("account_id").isNotNull())
    # Exact totals, so equal totals tie exactly and the smaller account id always wins the tie.
    totals = events.groupBy("metric", "account_id").agg(exact_sum("quantity").alias("total"))
    totals = totals.where(F.col("total").isNotNull())
    order = Window.partitionBy("metric").orderBy(to_double("total").desc(), F.col("account_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TOP_ACCOUNTS)
    return ranked.select("metric", F.col("rank").cast("int").alias("rank"), "account_id", to_double("total").alias("total"))


USAGE_DAILY_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage)
SELECT CAST(used_at AS DATE) AS day, lower(trim(metric)) AS metric, count(*) AS events,
       CAST(sum(CAST(quantity AS DECIMAL(38,10))) AS DOUBLE) AS quantity, count(DISTINCT account_id) AS accounts
FROM e GROUP BY 1, 2
"""


def usage_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage per day of use and metric: events, quantity and distinct accounts."""
    events = usage_events(usage(spark, tables_dir), ["account_id", "used_at", "metric", "quantity"])
    return events.groupBy(F.to_date("used_at").alias("day"), "metric").agg(
        F.count(F.lit(1)).alias("events"),
        to_double(exact_sum("quantity")).alias("quantity"),
        F.count_distinct("account_id").alias("accounts"),
    )


USAGE_MONTHLY_BY_ACCOUNT_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage)
SELECT account_id, CAST(date_trunc('month', used_at) AS DATE) AS month, lower(trim(metric)) AS metric,
       count(*) AS events, CAST(sum(CAST(quantity AS DECIMAL(38,10))) AS DOUBLE) AS quantity, min(used_at) AS min_used_at, max(used_at) AS max_used_at
FROM e WHERE account_id IS NOT NULL GROUP BY 1, 2, 3
"""


def usage_monthly_by_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly usage per account and metric, the basis of usage statements."""
    events = usage_events(usage(spark, tables_dir), ["account_id", "used_at", "metric", "quantity"])
    events = events.where(F.col("account_id").isNotNull())
    return events.groupBy("account_id", F.trunc("used_at", "month").alias("month"), "metric").agg(
        F.count(F.lit(1)).alias("events"),
        to_double(exact_sum("quantity")).alias("quantity"),
        F.min("used_at").alias("min_used_at"),
        F.max("used_at").alias("max_used_at"),
    )


USAGE_RUNNING_TOTALS_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage),
d AS (
  SELECT account_id, lower(trim(metric)) AS metric, CAST(used_at AS DATE) AS day,
         coalesce(sum(CAST(quantity AS DECIMAL(38,10))), 0) AS daily
  FROM e WHERE account_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT account_id, metric, day, CAST(daily AS DOUBLE) AS daily,
       CAST(sum(daily) OVER (PARTITION BY account_id, metric ORDER BY day
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running
FROM d
"""


def usage_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily usage per account and metric with a running total over the days.

    Events are summed per day first, so the running window holds one row per
    day of one account and metric, however much usage the account produces.
    """
    events = usage_events(usage(spark, tables_dir), ["account_id", "used_at", "metric", "quantity"])
    events = events.where(F.col("account_id").isNotNull())
    daily = events.groupBy("account_id", "metric", F.to_date("used_at").alias("day")).agg(
        exact_sum("quantity").alias("daily")
    )
    upto = Window.partitionBy("account_id", "metric").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select(
        "account_id",
        "metric",
        "day",
        F.coalesce(to_double("daily"), F.lit(0.0)).alias("daily"),
        F.coalesce(to_double(add_sums("daily", upto)), F.lit(0.0)).alias("running"),
    )


USAGE_ORPHANS_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage),
k AS (SELECT id FROM customer_accounts UNION SELECT id FROM account_versions)
SELECT account_id, count(*) AS events, CAST(sum(CAST(quantity AS DECIMAL(38,10))) AS DOUBLE) AS quantity,
       min(used_at) AS first_used_at, max(used_at) AS last_used_at
FROM e WHERE account_id IS NULL OR account_id NOT IN (SELECT id FROM k)
GROUP BY account_id
"""


def usage_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage whose account id is NULL or known neither to the source nor to bronze, per account id."""
    events = usage_events(usage(spark, tables_dir), ["account_id", "used_at", "quantity"])
    per_account = events.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events"),
        to_double(exact_sum("quantity")).alias("quantity"),
        F.min("used_at").alias("first_used_at"),
        F.max("used_at").alias("last_used_at"),
    )
    known = (
        accounts(spark, tables_dir).select("id").unionByName(versions(spark, tables_dir).select("id")).distinct()
    )
    # A NULL account id matches nothing, so the anti-join keeps it as its own group.
    return per_account.join(known, per_account["account_id"] == known["id"], "left_anti")


ACCOUNTS_WITHOUT_USAGE_SQL = """
WITH silver AS (
  SELECT id, country, updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_seq DESC) AS rn
    FROM account_versions
  ) WHERE rn = 1
)
SELECT * FROM silver
WHERE id NOT IN (SELECT account_id FROM account_usage WHERE account_id IS NOT NULL)
"""


def accounts_without_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current accounts that never produced a usage event."""
    silver = silver_of(versions(spark, tables_dir)).select("id", "country", "updated_at")
    users = usage(spark, tables_dir).select(F.col("account_id").alias("id")).where(F.col("id").isNotNull()).distinct()
    return silver.join(users, "id", "left_anti")


USAGE_LATE_STATEMENT_EVENTS_SQL = """
WITH e AS (SELECT DISTINCT * FROM account_usage)
SELECT account_id, CAST(date_trunc('month', used_at) AS DATE) AS month, lower(trim(metric)) AS metric,
       count(*) AS late_events, CAST(sum(CAST(quantity AS DECIMAL(38,10))) AS DOUBLE) AS late_quantity, max(ingested_at) AS last_ingested_at
FROM e
WHERE account_id IS NOT NULL AND date_trunc('month', ingested_at) > date_trunc('month', used_at)
GROUP BY 1, 2, 3
"""


def usage_late_statement_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage delivered in a later calendar month than it happened, per account, month of use and metric.

    A monthly statement produced when its month closes misses these events;
    the totals size the corrections to issue.
    """
    events = usage_events(usage(spark, tables_dir), ["account_id", "used_at", "metric", "quantity", "ingested_at"])
    late = events.where(
        F.col("account_id").isNotNull() & (F.trunc("ingested_at", "month") > F.trunc("used_at", "month"))
    )
    return late.groupBy("account_id", F.trunc("used_at", "month").alias("month"), "metric").agg(
        F.count(F.lit(1)).alias("late_events"),
        to_double(exact_sum("quantity")).alias("late_quantity"),
        F.max("ingested_at").alias("last_ingested_at"),
    )
