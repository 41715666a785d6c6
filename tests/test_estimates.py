"""Approximate and open-ended queries against exact brute-force answers and their stated laws."""

import math
import re

from strata.queries import usage
from tests.helpers import duck


def test_daily_active_accounts_within_five_percent(spark, sf001):
    got = {r["day"]: r["active_accounts"] for r in usage.approx_daily_active_accounts(spark, sf001).collect()}
    exact = dict(duck(sf001).execute(usage.APPROX_DAILY_ACTIVE_ACCOUNTS_EXACT_SQL).fetchall())
    assert set(got) == {d.date() if hasattr(d, "date") else d for d in exact} or set(got) == set(exact)
    for day, n in exact.items():
        key = day.date() if hasattr(day, "date") else day
        assert got[key] >= 1 and abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    rows = usage.approx_usage_quantiles(spark, sf001).collect()
    con = duck(sf001)
    for r in rows:
        values = [v for (v,) in con.execute(
            "SELECT quantity FROM (SELECT DISTINCT * FROM account_usage) "
            "WHERE lower(trim(metric)) = ? AND quantity IS NOT NULL ORDER BY quantity", [r["metric"]]
        ).fetchall()]
        n = len(values)
        assert r["events"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            assert got in values
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - exact_rank) for k in ranks) <= 0.01 * n
