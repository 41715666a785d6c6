"""Ingest of changed rows: late, lower and edited rows arrive once, also after a stop; seeding adds to the source table."""

import datetime as dt
import os

import pytest

from strata import schemas
from strata.operators.quality import enforce_schema
from strata.plans import changes


def t(month, day):
    return dt.datetime(2025, month, day)


# Made-up source rows before and after some changes.
FIRST = [(1, "a", None, "DE", t(3, 1)), (5, "b", "", "FR", t(1, 1)), (9, "c", "c@x", None, None)]
SECOND = [
    (1, "a", None, "DE", t(3, 1)),
    (2, "late, lower id", None, "DE", t(2, 10)),
    (3, "too late", None, "DE", t(1, 2)),
    (5, "b", None, "FR", t(3, 2)),
    (9, "c", "c@y", None, None),
]


def _source(spark, rows):
    return spark.createDataFrame(rows, schemas.SOURCE_ACCOUNTS)


def _found(spark, layout):
    return sorted((r["batch_id"], r["id"], r["email"]) for r in changes.read_changes(spark, layout).collect())


EXPECTED = [(1, 1, None), (1, 5, ""), (1, 9, "c@x"), (2, 2, None), (2, 5, None), (2, 9, "c@y")]


def test_a_time_is_not_cut_to_a_date(spark):
    dates = spark.createDataFrame([], "d date").schema
    times = spark.sql("SELECT timestamp_ntz'2025-01-02 00:00:00' AS d")
    assert enforce_schema(times, dates).first()[0] == dt.date(2025, 1, 2)
    with pytest.raises(Exception, match="cannot cast column d"):
        enforce_schema(spark.sql("SELECT timestamp_ntz'2025-01-02 00:00:01' AS d"), dates).collect()
