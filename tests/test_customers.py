"""Closed accounts, shared identities and retention on small tables with results worked out by hand."""

from datetime import date, datetime

import pytest

from strata import schemas
from strata.operators.asof import with_version_in_force
from strata.operators.versions import latest_undeleted
from strata.queries.identity import identity_groups
from strata.queries.usage import usage_retention


def _day(n):
    return datetime(2026, 1, n)


def test_newer_versions_outlive_delete_markers(spark):
    rows = [(1, _day(1), 1), (1, _day(5), 4), (2, _day(1), 2), (3, _day(2), 7), (4, None, 9), (5, _day(3), 5), (5, _day(3), 5)]
    versions = spark.createDataFrame([(i, None, None, None, at, seq, 1) for i, at, seq in rows], schemas.BRONZE_VERSIONS)
    # 1 was changed after its marker; 3 ties in time and number; 4 has no time; 6 has no version.
    marks = [(3, 1, _day(4)), (8, 2, _day(2)), (8, 2, _day(2)), (7, 3, _day(2)), (1, 4, _day(1)), (4, 5, _day(3)), (9, 6, _day(1))]
    markers = spark.createDataFrame([(*m, 1) for m in marks], schemas.ACCOUNT_DELETIONS)
    kept = latest_undeleted(versions, markers)
    assert kept.columns == versions.columns
    assert sorted((r.id, r.change_seq) for r in kept.collect()) == [(1, 4), (5, 5)]
    assert latest_undeleted(versions, markers.limit(0)).count() == 5


def test_accounts_join_through_chains_of_emails(spark):
    # Made-up addresses: 5-3-9 are linked through two emails, blank and null ones link nothing.
    rows = [(5, "a@x"), (3, " A@X\t"), (3, "b@x"), (9, "B@x"), (9, "B@x"), (1, " "), (2, ""), (4, None)]
    groups = identity_groups(spark.createDataFrame(rows, "id long, email string"))
    assert sorted(map(tuple, groups.collect())) == [(1, 1, 1), (2, 2, 1), (3, 3, 3), (4, 4, 1), (5, 3, 3), (9, 3, 3)]


def test_retention_counts_months_since_the_first(spark):
    rows = [(1, datetime(2025, 12, 31)), (1, datetime(2026, 2, 1)), (1, datetime(2026, 2, 9)), (2, datetime(2025, 12, 1)),
            (3, datetime(2026, 2, 28)), (None, datetime(2025, 1, 1))]
    found = usage_retention(spark.createDataFrame(rows, "account_id long, used_at timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [
        (date(2025, 12, 1), 0, 2, 2, 1.0), (date(2025, 12, 1), 2, 2, 1, 0.5), (date(2026, 2, 1), 0, 1, 1, 1.0)
    ]


def test_usage_meets_the_version_in_force(spark):
    def at(day, hour=0):
        return datetime(2026, 1, day, hour)

    versions = spark.createDataFrame(
        [(1, None, 2, "AA"), (1, at(2), 5, "BB"), (1, at(2), 4, "XX"), (1, at(9, 5), 6, None), (2, at(3), 7, "CC"), (2, at(3), 7, "CC")],
        "id long, updated_at timestamp_ntz, change_seq long, country string",
    )
    events = spark.createDataFrame(
        [(1, 1, at(1)), (2, 1, at(2)), (3, 1, at(9, 4)), (4, 1, at(9, 6)), (5, 2, at(2, 23)), (6, 2, at(3)), (7, None, at(3)), (8, 3, at(3))],
        "usage_id long, account_id long, used_at timestamp_ntz",
    )
    found = with_version_in_force(events, "account_id", "used_at", versions, "id", ["updated_at", "change_seq"], ["change_seq", "country"])
    assert found.columns == ["usage_id", "account_id", "used_at", "change_seq", "country"]
    # Event 1 precedes all dated versions, 5 its account's first one; 7 has no account and 8 an unknown one.
    assert sorted((r.usage_id, r.change_seq, r.country) for r in found.collect()) == [
        (1, 2, "AA"), (2, 5, "BB"), (3, 5, "BB"), (4, 6, None), (5, None, None), (6, 7, "CC"), (7, None, None), (8, None, None)
    ]
