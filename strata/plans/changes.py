"""Ingest of edited source rows and of new rows with late, lower ids, which a cursor over ids never picks up.

The cursor is a time: the newest ``updated_at`` that bronze holds.  Each run reads again what the source changed up to 30
days before it, and appends the rows that bronze does not hold in exactly this form.  So a change that commits late arrives
too, and one that was read before is not added again.

As in the id ingest, a run writes its data, then its log row and commits its cursor last.  Until then no run sees its rows, and the next one
replaces them.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.plans.bronze import utc_now
from strata.plans.layout import Layout
from strata.sources.sinks import append_table, write_partitions
from strata.sources.tables import read_table_or_empty

#: How far behind the newest known change a late one may lie.
OVERLAP = dt.timedelta(days=30)


@dataclass(frozen=True)
class ChangeRun:
    batch_id: int
    rows: int


def read_cursor(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table_or_empty(spark, layout.change_cursor, schemas.CHANGE_CURSOR, layout.fmt)


def read_changes(spark: SparkSession, layout: Layout) -> DataFrame:
    """Bronze rows of all committed runs."""
    last = read_cursor(spark, layout).agg(F.coalesce(F.max("batch_id"), F.lit(0))).first()[0]
    return read_table_or_empty(spark, layout.bronze, schemas.BRONZE_INGESTED, layout.fmt).where(F.col("batch_id") <= F.lit(last))


def _not_in(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Rows that no known row equals in every column, NULL being equal to NULL."""
    renamed = known.toDF(*[f"_known_{c}" for c in known.columns])
    same = F.lit(True)
    for c in rows.columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_known_{c}"))
    return rows.join(renamed, same, "left_anti")


def ingest_changes(spark: SparkSession, source: DataFrame, layout: Layout, overlap: dt.timedelta = OVERLAP, run_ts: dt.datetime | None = None) -> ChangeRun:
    """Append the new and changed rows of ``source`` to bronze; without any, nothing is written at all.

    The filter on ``updated_at`` reaches the source, and bronze is read only from the same time on.
    """
    last, cursor = read_cursor(spark, layout).agg(F.coalesce(F.max("batch_id"), F.lit(0)), F.max("cursor")).first()
    columns = schemas.SOURCE_ACCOUNTS.fieldNames()
    rows, known = source.select(*columns), read_changes(spark, layout).select(*columns)
    if cursor is not None:
        recent = F.col("updated_at").isNull() | (F.col("updated_at") > F.lit(cursor - overlap).cast("timestamp_ntz"))
        rows, known = rows.where(recent), known.where(recent)
    changed, batch_id = _not_in(rows, known), int(last) + 1
    if changed.isEmpty():
        return ChangeRun(batch_id, 0)
    write_partitions(changed.withColumn("batch_id", F.lit(batch_id).cast("long")), layout.bronze, "batch_id", layout.fmt)
    written = read_table_or_empty(spark, layout.bronze, schemas.BRONZE_INGESTED, layout.fmt).where(F.col("batch_id") == F.lit(batch_id))
    count, newest = written.agg(F.count(F.lit(1)), F.max("updated_at")).first()
    now = run_ts or utc_now()
    log = spark.createDataFrame([(now, int(count), batch_id)], schemas.CHANGE_LOG)
    write_partitions(log.coalesce(1), layout.change_log, "batch_id", layout.fmt)
    reached = max((t for t in (cursor, newest) if t is not None), default=None)
    append_table(spark.createDataFrame([(batch_id, reached, now)], schemas.CHANGE_CURSOR).coalesce(1), layout.change_cursor, layout.fmt)
    return ChangeRun(batch_id, int(count))
