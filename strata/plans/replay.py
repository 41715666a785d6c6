"""Replay of quarantined landing lines: lines that lack only what the source's column defaults fill are repaired.

Repaired rows go to a table of their own, in one commit.  Bronze is read together with that table, and the quarantine
without the lines in it, so the commit takes a line out of one and puts it into the other at the same moment: wherever a run stops,
each line is in exactly one of them.  The quarantine itself is never rewritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import schemas
from strata.functions.landing import parse_repairable
from strata.operators.quality import apply_defaults
from strata.sources.sinks import extend_table
from strata.sources.tables import read_table_or_empty

LINE = ["file_name", "line_no"]


def read_repaired(spark: SparkSession, repaired_path: str) -> DataFrame:
    return read_table_or_empty(spark, repaired_path, schemas.REPAIRED_LINES)


def with_repaired(landed: DataFrame, repaired_path: str) -> DataFrame:
    """Landed bronze rows together with the repaired ones."""
    return landed.unionByName(read_repaired(landed.sparkSession, repaired_path).select(*landed.columns))


def still_quarantined(lines: DataFrame, repaired_path: str) -> DataFrame:
    """Quarantined lines that no replay has repaired."""
    return lines.join(read_repaired(lines.sparkSession, repaired_path).select(*LINE), LINE, "left_anti").select(*lines.columns)


def _serial_ids(missing: DataFrame, known: DataFrame, start: int) -> DataFrame:
    """An id for each distinct payload: the one it got before, or the next number in order of first appearance."""
    first = missing.groupBy("payload").agg(F.min(F.struct("landed_at", *LINE)).alias("_first"))
    new = apply_defaults(first.join(known, "payload", "left_anti"), {}, "_id", start, [F.col("_first")])
    return known.unionByName(new.select("payload", "_id"))


def replay_quarantine(lines: DataFrame, arrivals: DataFrame, repaired_path: str, largest_id: int, run_ts: dt.datetime) -> int:
    """Repair the quarantined ``lines`` that can be, add them to the table at ``repaired_path`` and return their number.

    A quoted number becomes the id.  A missing id becomes the next serial key after ``largest_id`` and all keys given
    out before; equal payloads share one key, so a line that is delivered again keeps its id, in later runs too.  A
    missing time becomes ``run_ts``.  ``arrivals`` has the time each file landed (``file_name``, ``landed_at``).
    """
    spark = lines.sparkSession
    parsed = still_quarantined(lines, repaired_path).withColumn("p", parse_repairable(F.col("payload"))).where("p.repairable")
    parsed = parsed.join(arrivals, "file_name", "left").select(*LINE, "landed_at", "payload", "p.*")
    given = read_repaired(spark, repaired_path).where("serial").select("payload", F.col("id").alias("_id")).distinct()
    start = max(largest_id, given.agg(F.max("_id")).first()[0] or 0)
    serial = _serial_ids(parsed.where(F.col("id").isNull()), given, start)
    fixed = parsed.withColumn("serial", F.col("id").isNull()).join(serial, "payload", "left")
    filled = apply_defaults(fixed, {"id": F.col("_id"), "updated_at": F.lit(run_ts).cast("timestamp_ntz")})
    repaired = filled.select(*schemas.REPAIRED_LINES.fieldNames())
    before = read_repaired(spark, repaired_path).count()
    if repaired.isEmpty():
        return 0
    extend_table(repaired, repaired_path)
    return read_repaired(spark, repaired_path).count() - before
