"""Moving bronze to another format: same rows, fewer files, no reader or writer left behind."""

import datetime as dt
import os

import pytest
from strata.operators.compare import contents, differing
from strata.plans import gold
from strata.sources import sinks

# Made-up accounts with nulls, empty and padded text, non-Latin names and microseconds.
ROWS = [
    (1, "Ana ", "", None, dt.datetime(2025, 1, 1, 2, 3, 4, 567_891)),
    (2, "李 雷", None, "", None),
    (3, None, "c@x", "DE", dt.datetime(2025, 1, 2)),
]


def _rows(df):
    return sorted(map(repr, df.collect()))


def _files(folders):
    return [f for folder in folders for _, _, names in os.walk(folder) for f in names if f.startswith("part-")]


def test_contents_tell_rows_apart(spark):
    def table(*rows):
        return spark.createDataFrame([(1, *r) for r in rows], "k int, a string, b string")

    one = table(("x", None), ("y", "z"), ("y", "z"))
    assert contents(one).collect() == contents(table(("y", "z"), ("x", None), ("y", "z"))).collect()
    for other in (table((None, "x"), ("y", "z"), ("y", "z")), table(("x", ""), ("y", "z"), ("y", "z")), table(("x", None), ("x", None), ("y", "z"))):
        assert [tuple(r) for r in differing(one, other, "k").collect()] == [(1, 3, 3)]
    assert [tuple(r) for r in differing(one, one.limit(0), "k").collect()] == [(1, 3, None)]
    assert sinks.next_version(spark, "/nowhere") == 1
