"""Ingest-side queries: resume points, cursor pages and windows, pending work, missed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import relational
from strata.operators.ranking import chunk_by_key
from strata.operators.versions import snapshot_as_of
from strata.plans.changes import ingest_changes, read_changes
from strata.plans.layout import Layout
from strata.queries.common import accounts, offsets, versions
from strata.session import scratch_path

# Ids per cursor page.
PAGE_SIZE = 1000
# Width of the fixed cursor window one ingest takes.
WINDOW_WIDTH = 10_000


def _saved_offset(spark: SparkSession, tables_dir: str) -> int:
    return relational.resume_point(offsets(spark, tables_dir))[0]


HIGH_WATER_MARK_SQL = """
SELECT CAST(coalesce(max(last_offset), 0) AS BIGINT) AS last_offset,
       CAST(coalesce(max(batch_id), 0) AS BIGINT) AS batch_id
FROM ingest_offsets
"""


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resume point of the next ingest: the largest committed offset and batch id, (0, 0) when none."""
    return relational.high_water_mark(offsets(spark, tables_dir))


CURSOR_PAGE_SQL = """
SELECT * FROM customer_accounts
WHERE id > (SELECT coalesce(max(last_offset), 0) FROM ingest_offsets)
ORDER BY id
LIMIT 1000
"""


def cursor_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The next page: the 1,000 source rows with the smallest ids above the saved offset."""
    after = _saved_offset(spark, tables_dir)
    return relational.keyset_page(accounts(spark, tables_dir), "id", after, PAGE_SIZE)


CURSOR_WINDOW_SQL = """
WITH o AS (SELECT coalesce(max(last_offset), 0) AS after FROM ingest_offsets)
SELECT a.* FROM customer_accounts a, o
WHERE a.id > o.after AND a.id <= o.after + 10000
"""


def cursor_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows in the window (after, after + 10,000], the bound fixed before reading."""
    after = _saved_offset(spark, tables_dir)
    return relational.cursor_filter(accounts(spark, tables_dir), "id", after, after + WINDOW_WIDTH)


PENDING_BATCH_STATS_SQL = """
WITH o AS (SELECT coalesce(max(last_offset), 0) AS after FROM ingest_offsets)
SELECT CAST(o.after AS BIGINT) AS from_offset,
       CAST(max(a.id) AS BIGINT) AS max_id,
       count(a.id) AS rows,
       count(a.id) = 0 AS is_empty
FROM o LEFT JOIN customer_accounts a ON a.id > o.after
GROUP BY o.after
"""


def pending_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of the next ingest: offset, highest new id, row count and emptiness."""
    after = _saved_offset(spark, tables_dir)
    return relational.batch_stats(accounts(spark, tables_dir), "id", after)


DRAIN_IN_PAGES_SQL = """
WITH o AS (SELECT coalesce(max(last_offset), 0) AS after FROM ingest_offsets),
r AS (
  SELECT a.id, row_number() OVER (ORDER BY a.id) AS rn
  FROM customer_accounts a, o WHERE a.id > o.after
),
p AS (
  SELECT (rn - 1) // 1000 + 1 AS page_no, max(id) AS end_offset, count(*) AS rows
  FROM r GROUP BY 1
)
SELECT CAST(page_no AS BIGINT) AS page_no,
       CAST(coalesce(lag(end_offset) OVER (ORDER BY page_no), (SELECT after FROM o)) AS BIGINT) AS start_offset,
       CAST(end_offset AS BIGINT) AS end_offset,
       rows
FROM p
"""


def drain_in_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page a drain loop would read, computed at once.

    Paging 1,000 ids at a time after the previous page's last id, until an
    empty page, cuts the ids above the offset into consecutive runs of 1,000
    in id order; a distributed rank computes exactly those runs in one pass
    instead of one query per page.
    """
    after = _saved_offset(spark, tables_dir)
    pending = relational.cursor_filter(accounts(spark, tables_dir).select("id"), "id", after)
    pages = chunk_by_key(pending, "id", after, PAGE_SIZE)
    return pages.select(
        (F.col("chunk_no") + 1).cast("long").alias("page_no"),
        "start_offset",
        "end_offset",
        F.col("row_count").alias("rows"),
    )


CHANGED_SINCE_CURSOR_SQL = """
SELECT * FROM customer_accounts
WHERE updated_at > (SELECT max(updated_at) FROM account_versions)
"""


def changed_since_cursor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows updated strictly after the newest change bronze holds (a timestamp cursor).

    The cursor is a scalar subquery, so the whole query is one plan and the
    comparison is pushed into the source scan.
    """
    newest = versions(spark, tables_dir).agg(F.max("updated_at")).scalar()
    return accounts(spark, tables_dir).where(F.col("updated_at") > newest)


SKIPPED_BELOW_OFFSET_SQL = """
SELECT a.* FROM customer_accounts a
WHERE a.id <= (SELECT coalesce(max(last_offset), 0) FROM ingest_offsets)
  AND NOT EXISTS (SELECT 1 FROM account_versions v WHERE v.id = a.id)
"""


def skipped_below_offset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source rows at or below the committed offset that bronze never received.

    Bronze ids are reduced to distinct values first (combined map-side), so a
    hot id with many versions cannot skew the anti-join.
    """
    after = _saved_offset(spark, tables_dir)
    below = accounts(spark, tables_dir).where(F.col("id") <= F.lit(after))
    landed = versions(spark, tables_dir).select("id").distinct()
    return below.join(landed, "id", "left_anti")


BRONZE_INGEST_CHANGES_SQL = """
WITH b AS (SELECT DISTINCT batch_id FROM account_versions),
n AS (SELECT coalesce((SELECT batch_id FROM b ORDER BY batch_id DESC LIMIT 1 OFFSET 1), max(batch_id)) AS first, max(batch_id) AS last FROM b),
s1 AS (
  SELECT id, name, email, country, updated_at FROM (
    SELECT v.*, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_seq DESC) AS rn
    FROM account_versions v, n WHERE batch_id <= n.first) WHERE rn = 1
),
s2 AS (
  SELECT id, name, email, country, updated_at FROM (
    SELECT v.*, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC NULLS LAST, change_seq DESC) AS rn
    FROM account_versions v) WHERE rn = 1
)
SELECT *, CAST(1 AS BIGINT) AS batch_id FROM s1
UNION ALL
SELECT *, CAST(2 AS BIGINT) FROM (
  SELECT * FROM s2 WHERE updated_at IS NULL OR coalesce(updated_at > (SELECT max(updated_at) FROM s1) - INTERVAL 30 DAY, true)
  EXCEPT SELECT * FROM s1
)
"""


def bronze_ingest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze after two ingests of changed rows: the source as it was before the last batch of changes, and after it."""
    history, layout = versions(spark, tables_dir), Layout(scratch_path(spark, "changes"))
    last_two = history.select("batch_id").distinct().orderBy(F.desc("batch_id")).limit(2).collect()
    for batch_id in (last_two[-1][0], last_two[0][0]):
        ingest_changes(spark, snapshot_as_of(history, batch_id), layout)
    return read_changes(spark, layout)
