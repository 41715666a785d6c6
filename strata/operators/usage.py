"""Usage facts: at-least-once deliveries reduced to events, and their pre-aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.numeric import exact_sum
from strata.functions.text import normalized_metric


def usage_events(usage: DataFrame, columns: Sequence[str] | None = None, normalize_metric: bool = True) -> DataFrame:
    """One row per ``usage_id``, keeping only ``columns`` (all by default; ``usage_id`` is always kept).

    Repeated deliveries are exact copies, so distinct rows of any projection
    that includes ``usage_id`` are exactly the events.  ``distinct`` plans as
    a hash aggregate combined map-side, and the projection keeps the scan to
    the columns a query needs.  With ``normalize_metric`` the metric name is
    trimmed and lower-cased.
    """
    cols = list(columns) if columns else list(usage.columns)
    if "usage_id" not in cols:
        cols.insert(0, "usage_id")
    events = usage.select(*cols).distinct()
    if normalize_metric and "metric" in cols:
        events = events.withColumn("metric", normalized_metric("metric"))
    return events


def per_account_metric(events: DataFrame) -> DataFrame:
    """Pre-aggregate events per ``(account_id, metric)`` before any join to accounts.

    Joining these few rows instead of raw events keeps the join small and
    immune to accounts that produce a large share of all usage.  ``quantity``
    is an exact decimal sum (see :mod:`strata.functions.numeric`).
    """
    return events.groupBy("account_id", "metric").agg(
        F.count(F.lit(1)).alias("events"), exact_sum("quantity").alias("quantity")
    )
