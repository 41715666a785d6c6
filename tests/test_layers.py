"""The layer jobs on small hand-made tables: silver and gold, ingest, seeding, upserts and recovery."""

import datetime as dt
import os

import pytest

from strata import schemas
from strata.operators.seeding import insert_if_absent
from strata.operators.versions import upsert_latest
from strata.plans.medallion import run_pipeline


def day(d):
    return None if d is None else dt.datetime(2025, 1, d)


# (change_seq, id, email, country, day of January 2025)
VERSIONS = [
    (1, 1, "a@example.com", "DE", 1),
    (2, 1, "a@example.com", "FR", 2),
    (3, 2, "b@example.com", "FR", 1),
    (4, 2, None, "FR", 3),
    (5, 3, "c@example.com", "US", None),
    (6, 3, "c@example.com", "DE", 1),
    (7, 4, "d@example.com", "US", 1),
    (8, 4, "d@example.com", None, 1),
    (9, 5, None, "US", None),
]


@pytest.fixture()
def bronze(spark):
    rows = [(i, "n", e, c, day(d), s, 1) for s, i, e, c, d in VERSIONS]
    return spark.createDataFrame(rows, schemas.BRONZE_VERSIONS)


def seqs(df):
    return sorted(r["change_seq"] for r in df.collect())


def counts(df):
    return {r["country"]: r["customers"] for r in df.collect()}


def source(spark, ids):
    rows = [(i, f"name {i}", f"u{i}@example.com", "DE", dt.datetime(2025, 1, 1)) for i in ids]
    return spark.createDataFrame(rows, schemas.SOURCE_ACCOUNTS)


def test_insert_if_absent(spark):
    target = spark.createDataFrame([(1, "a"), (2, None)], "id long, email string")
    attempts = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "b"), (4, None), (5, None)], "attempt_id long, email string"
    )
    out = insert_if_absent(target, attempts, "email", "attempt_id", "id", 2).orderBy("attempt_id").collect()
    assert [(r["attempt_id"], r["email"], r["id"]) for r in out] == [(2, "b", 3), (4, None, 4), (5, None, 5)]


def test_upsert_latest(spark):
    target = spark.createDataFrame([(1, "DE", 2), (2, "FR", 2), (3, "FR", 2)], "id long, country string, day int")
    changes = spark.createDataFrame(
        [(1, "US", 3), (2, "US", 1), (3, "US", 2), (4, "IT", 1)], "id long, country string, day int"
    )
    out = upsert_latest(target, changes, ["id"], ["day"]).orderBy("id").collect()
    assert [tuple(r) for r in out] == [(1, "US", 3), (2, "FR", 2), (3, "US", 2), (4, "IT", 1)]
