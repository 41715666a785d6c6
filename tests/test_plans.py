"""Physical plans: filters reach the scan, hot keys combine map-side, top-k stays per task, small sides broadcast."""

from strata.operators.relational import cursor_filter
from strata.queries import common, ingest, usage


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cursor_filter_is_pushed_to_parquet(spark, sf001):
    text = plan(cursor_filter(common.accounts(spark, sf001), "id", 100, 200))
    assert "GreaterThan(id,100)" in text and "LessThanOrEqual(id,200)" in text


def test_keyset_page_is_a_map_side_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(ingest.cursor_page(spark, sf001))


def test_latest_per_key_combines_before_the_shuffle(spark, sf001):
    text = plan(common.silver_of(common.versions(spark, sf001)))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_top_accounts_limits_each_task_before_the_shuffle(spark, sf001):
    text = plan(usage.top_accounts_by_usage(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_usage_scan_reads_only_needed_columns(spark, sf001):
    text = plan(usage.usage_daily_totals(spark, sf001))
    assert "ingested_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def _unaggregated_global_windows(text: str) -> list[str]:
    """Single-partition exchanges (as under a window with no partition key) fed by base rows.

    Walking the subtree in plan order, the first reducing node (an aggregate
    or a limit) must come before the first scan.
    """
    lines = text.splitlines()
    reducing = ("Aggregate", "Limit", "TakeOrdered", "WindowGroupLimit")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for nxt in lines[i + 1 :]:
            if len(nxt) - len(nxt.lstrip(" :+-")) <= depth:
                break
            if any(k in nxt for k in reducing) or "LocalTableScan" in nxt:
                break
            if "Scan" in nxt:
                bad.append(line.strip()[:120])
                break
    return bad


def test_global_window_check_detects_base_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = common.versions(spark, sf001)
    bad = rows.withColumn("n", F.row_number().over(Window.orderBy("change_seq")))
    assert _unaggregated_global_windows(plan(bad))
    fine = rows.groupBy("batch_id").count().withColumn("n", F.row_number().over(Window.orderBy("batch_id")))
    assert not _unaggregated_global_windows(plan(fine))


def test_one_shuffle_for_silver_and_one_for_gold(spark, sf001):
    from strata.operators.relational import group_count

    silver = common.silver_of(common.versions(spark, sf001))
    assert plan(silver).count("Exchange hashpartitioning") == 1
    gold = group_count(spark.read.parquet(f"{sf001}/account_versions.parquet"), "country", "customers")
    assert plan(gold).count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan(gold)
