"""What jobs do after a retry, a stop, a new checkpoint or changed input."""

import math
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from strata.functions.landing import parse_payload
from strata.functions.numeric import add_sums, exact_sum, to_double
from strata.operators.quality import enforce_schema
from strata.sources import fs
from strata.sources.sinks import overwrite_table
from strata.sources.tables import read_table
from strata.streaming.landing import read_landed, run_landing_ingest
from strata.streaming.usage import run_hourly
from tests.test_streams import USAGE, write_usage


def test_a_stop_during_the_commit_leaves_a_readable_table(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "table")
    overwrite_table(spark.range(3), path)

    class Stopped(Exception):
        pass

    def stop(*_):
        raise Stopped

    # The stop comes after the commit record is opened and before anything is in it.
    monkeypatch.setattr(fs, "bytearray", stop, raising=False)
    with pytest.raises(Stopped):
        overwrite_table(spark.range(5), path)
    assert read_table(spark, path).count() == 3
    monkeypatch.undo()
    overwrite_table(spark.range(7), path)
    assert read_table(spark, path).count() == 7


def test_only_one_writer_can_create_a_file(spark, workdir):
    path = os.path.join(workdir, "commits", "1.json")
    fs.create_file(spark, path, "first")
    with pytest.raises(Exception):
        fs.create_file(spark, path, "second")
    assert fs.read_file(spark, path) == "first"


def _land(root, name, lines):
    os.makedirs(root, exist_ok=True)
    with open(os.path.join(root, name), "w") as f:
        f.write("".join(line + "\n" for line in lines))


def test_two_landing_streams_keep_all_rows_of_one_table(spark, workdir):
    table, bad = os.path.join(workdir, "landed"), os.path.join(workdir, "bad")
    for i in (1, 2):
        root = os.path.join(workdir, f"landing{i}")
        _land(root, "a.json", [f'{{"id": {i}}}'])
        for _ in range(2):
            run_landing_ingest(spark, root, table, bad, os.path.join(workdir, f"checkpoint{i}"))
    assert sorted(r.id for r in read_landed(spark, table).collect()) == [1, 2]


def test_files_that_land_late_are_taken(spark, workdir):
    root, table, bad = (os.path.join(workdir, n) for n in ("landing", "landed", "bad"))
    for i, days in ((1, 0), (2, 10), (3, 400)):
        _land(root, f"{i}.json", [f'{{"id": {i}}}'])
        then = time.time() - days * 86400
        os.utime(os.path.join(root, f"{i}.json"), (then, then))
        run_landing_ingest(spark, root, table, bad, os.path.join(workdir, "checkpoint"))
    assert sorted(r.id for r in read_landed(spark, table).collect()) == [1, 2, 3]


def test_hourly_totals_refuse_the_folder_of_another_stream(spark, workdir):
    source, out = os.path.join(workdir, "usage"), os.path.join(workdir, "hourly")
    write_usage(spark, source, USAGE[:2], 1)
    run_hourly(spark, source, out, os.path.join(workdir, "first"))
    with pytest.raises(Exception, match="another stream"):
        run_hourly(spark, source, out, os.path.join(workdir, "second"))


@pytest.mark.parametrize(
    ("values", "total"),
    [
        ([4e-11, 4e-11, 4e-11], 1.2e-10), ([1e29, 1.0], 1e29), ([0.1] * 10, 1.0), ([None, 2.5], 2.5), ([None, None], None),
        ([1.0, math.nan], math.nan), ([9e16, -9e16, 0.5], 0.5),
    ],
)
def test_sums_lose_nothing(spark, values, total):
    rows = spark.createDataFrame([(i % 2, v) for i, v in enumerate(values)], "k int, v double")
    parts = rows.groupBy("k").agg(exact_sum("v").alias("s"))
    for got in (rows.select(to_double(exact_sum("v"))).first()[0], parts.select(to_double(add_sums("s"))).first()[0]):
        assert got == total or (total is not None and (math.isnan(total) and math.isnan(got) or math.isclose(got, total)))


def test_broken_landing_lines_are_not_valid(spark):
    # Made-up broken lines: text after the object, closed brackets, two values, a time ending in a line break.
    broken = ['{"id":12}] junk', '{"id":12}, "a"', '{"id":12}}', '{"id":12},"b":{"id":1}', '{"id":1,"updated_at":"2024-01-01T00:00:00\\n"}']
    rows = spark.createDataFrame([(b,) for b in [*broken, '{"id":12}']], "payload string")
    assert [r[0] for r in rows.select(parse_payload(F.col("payload")).valid).collect()] == [False] * len(broken) + [True]


def test_schema_conformance_refuses_changed_numbers_and_nulls(spark):
    whole, required = (StructType([StructField("a", IntegerType(), nullable)]) for nullable in (True, False))
    assert enforce_schema(spark.createDataFrame([(2.0,), (None,)], "a double"), whole).collect() == [(2,), (None,)]
    with pytest.raises(Exception):
        enforce_schema(spark.createDataFrame([(1.5,)], "a double"), whole).collect()
    with pytest.raises(Exception):
        enforce_schema(spark.createDataFrame([(None,)], "a int"), required).collect()
