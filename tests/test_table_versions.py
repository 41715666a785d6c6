"""Versioned tables: merges that keep untouched parts, earlier versions, and the dimension built on them."""

import datetime as dt
import itertools
import os
import random

import pytest
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.history import with_states
from strata.operators.versions import latest_per_key
from strata.plans.dimension import VALUES, merge_dimension, read_dimension
from strata.sources.sinks import expire_versions, merge_table, overwrite_table, restore_version, unused_folders
from strata.sources.tables import VersionNotFound, committed_versions, read_table


def _accounts(rng, count, batches=4):
    """Made-up versions with late changes, equal times, missing times and repeats."""
    rows = []
    for seq in range(count):
        at = None if rng.random() < 0.1 else dt.datetime(2025, 1, rng.randint(1, 6))
        rows.append((rng.randint(1, 12), rng.choice(["a", "b", None]), rng.choice(["x", ""]), "DE", at, seq, rng.randint(1, batches)))
    return rows + rows[:5]


def _ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_a_merge_can_empty_a_part_and_split_a_whole_table(spark, workdir):
    path, schema = os.path.join(workdir, "t"), spark.range(1).schema

    def without(current, changes):
        return current.join(changes, "id", "left_anti")

    overwrite_table(spark.range(50), path)
    merge_table(spark.range(10), path, schema, ["id"], without, parts=5)
    assert _ids(read_table(spark, path, schema)) == list(range(10, 50))
    merge_table(spark.range(50), path, schema, ["id"], without, parts=5)
    assert read_table(spark, path, schema).count() == 0


def test_versions_are_read_restored_and_expired(spark, workdir):
    path = os.path.join(workdir, "t")
    for n in (1, 2, 3):
        assert overwrite_table(spark.range(n), path, "orc" if n == 2 else "parquet") == n
    assert [read_table(spark, path, version=n).count() for n in (1, 2, 3)] == [1, 2, 3]
    assert restore_version(spark, path, 2) == 4
    assert _ids(read_table(spark, path)) == [0, 1]
    assert expire_versions(spark, path, keep=3) == [1]
    with pytest.raises(VersionNotFound):
        read_table(spark, path, version=1)
    with pytest.raises(VersionNotFound):
        restore_version(spark, path, 1)
    assert committed_versions(spark, path) == [2, 3, 4] and read_table(spark, path, version=3).count() == 3
    assert [os.path.basename(f)[:10] for f in unused_folders(spark, path)] == ["v000000001"]
    # The newest version and its number stay, whatever expired.
    assert expire_versions(spark, path, keep=1) == [2, 3] and overwrite_table(spark.range(9), path) == 5
    with pytest.raises(ValueError):
        expire_versions(spark, path, keep=0)


def _states(rows):
    """States of every account, version by version."""
    found = []
    oldest_first = sorted({r[:6] for r in rows}, key=lambda r: (r[0], r[4] is not None, r[4] or dt.datetime.min, r[5]))
    for own, versions in itertools.groupby(oldest_first, key=lambda r: r[0]):
        states = [next(group) for _, group in itertools.groupby(versions, key=lambda r: r[1:4])]
        ends = [s[4] for s in states[1:]] + [None]
        found += [(own, *s[1:5], end, s is states[-1], s[5]) for s, end in zip(states, ends)]
    return sorted(found, key=lambda r: r[-1])


@pytest.mark.parametrize("order", [[1, 2, 3, 4], [4, 2, 2, 1, 3]])
def test_the_dimension_is_the_same_in_any_order_of_batches(spark, workdir, order):
    rows, path = _accounts(random.Random(8), 150), os.path.join(workdir, "dimension")
    bronze = spark.createDataFrame(rows, schemas.BRONZE_VERSIONS)
    for batch in order:
        merge_dimension(bronze.where(F.col("batch_id") == batch), path)
    got = read_dimension(spark, path)
    assert sorted(map(tuple, got.collect()), key=lambda r: r[-1]) == _states(rows)
    current = latest_per_key(bronze, ["id"], ["updated_at", "change_seq"]).select("id", *VALUES)
    assert sorted(got.where("is_current").select("id", *VALUES).collect()) == sorted(current.collect())


def test_states_of_accounts_with_many_versions(spark):
    bronze = spark.createDataFrame(_accounts(random.Random(9), 200), schemas.BRONZE_VERSIONS).drop("batch_id").distinct()
    assert sorted(map(repr, with_states(bronze, VALUES, hot_rows=15).collect())) == sorted(map(repr, with_states(bronze, VALUES).collect()))
