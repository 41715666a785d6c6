"""Operators against brute-force versions on small generated tables, including odd rows."""

import datetime as dt

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata import schemas
from strata.operators.quality import SchemaMismatch, enforce_schema, quarantine
from strata.operators.ranking import chunk_by_key, with_global_rank, with_successor
from strata.operators.versions import SILVER_ORDER, latest_per_key

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

times = st.one_of(st.none(), st.integers(1, 4).map(lambda d: dt.datetime(2025, 1, d)))
version_rows = st.lists(
    st.tuples(st.integers(0, 4), st.sampled_from(["DE", "FR", None, "de "]), times, st.integers(1, 3)),
    min_size=0,
    max_size=25,
)


def bronze_of(spark, rows):
    data = [(i, "n", None if c is None else "e", c, t, seq, b) for seq, (i, c, t, b) in enumerate(rows, start=1)]
    return spark.createDataFrame(data, schemas.BRONZE_VERSIONS)


def key(t):
    return (t is not None, t or dt.datetime.min)


def brute_latest(rows, order):
    best = {}
    for seq, (i, c, t, b) in enumerate(rows, start=1):
        rank = {"updated_at": key(t), "change_seq": seq, "batch_id": b}
        r = tuple(rank[o] for o in order)
        if i not in best or r > best[i][0]:
            best[i] = (r, seq)
    return sorted(v[1] for v in best.values())


@SETTINGS
@given(rows=version_rows)
def test_latest_per_key_matches_brute_force(spark, rows):
    bronze = bronze_of(spark, rows)
    got = sorted(r["change_seq"] for r in latest_per_key(bronze, ["id"], SILVER_ORDER).collect())
    assert got == brute_latest(rows, SILVER_ORDER)
    again = latest_per_key(latest_per_key(bronze, ["id"], SILVER_ORDER), ["id"], SILVER_ORDER)
    assert sorted(r["change_seq"] for r in again.collect()) == got


@SETTINGS
@given(keys=st.lists(st.integers(-50, 10_000), unique=True, max_size=60), size=st.integers(1, 7))
def test_chunks_match_brute_force(spark, keys, size):
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = sorted((r["chunk_no"], r["start_offset"], r["end_offset"], r["row_count"]) for r in chunk_by_key(df, "id", -100, size).collect())
    ordered = sorted(keys)
    want, start = [], -100
    for n, i in enumerate(range(0, len(ordered), size)):
        chunk = ordered[i : i + size]
        want.append((n, start, chunk[-1], len(chunk)))
        start = chunk[-1]
    assert got == want


def test_global_rank_and_successor_over_many_partitions(spark):
    # One hot key holding most rows, spread over many range partitions.
    rows = [(1 if i % 3 else i, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g long, v long").repartition(13)
    ranked = with_global_rank(df, [F.col("g"), F.col("v")], "r").collect()
    assert sorted(r["r"] for r in ranked) == list(range(1, 501))
    assert [(r["g"], r["v"]) for r in sorted(ranked, key=lambda r: r["r"])] == sorted(rows)
    lead = df.withColumn("want", F.lead("v").over(Window.partitionBy("g").orderBy("v"))).collect()
    for hot_rows in (10, 1_000_000):
        nxt = with_successor(df, ["g"], [F.col("v").asc()], ["v"], hot_rows=hot_rows)
        got = {(r["g"], r["v"]): (r["next_v"], r["is_last"]) for r in nxt.collect()}
        assert len(got) == len(rows)
        for r in lead:
            assert got[(r["g"], r["v"])] == (r["want"], r["want"] is None)


def test_enforce_schema(spark):
    df = spark.createDataFrame([("1", 2, "x")], "id string, change_seq long, name string")
    target = schemas.CONFORMED_VERSIONS
    out = enforce_schema(df, target)
    assert out.columns == target.fieldNames()
    assert out.first()["id"] == 1 and out.first()["source"] is None
    with pytest.raises(SchemaMismatch):
        enforce_schema(df.withColumn("extra", F.lit(1)), target)
    with pytest.raises(Exception):
        enforce_schema(spark.createDataFrame([("abc",)], "id string"), target).collect()


def test_rank_unique_key_across_buckets(spark):
    from strata.operators.ranking import rank_unique_key

    keys = [-7, 0, 3, 4, 5, 1000, 1001, 5000, 123456]
    df = spark.createDataFrame([(k,) for k in keys], "id long")
    got = sorted((r["id"], r["r"]) for r in rank_unique_key(df, "id", "r", bucket_width=4).collect())
    assert got == [(k, n) for n, k in enumerate(sorted(keys), start=1)]


def test_relational_helpers(spark):
    from strata.operators import relational as R
    from strata.operators.quality import apply_defaults

    df = spark.createDataFrame([(0, None), (1, "a"), (2, ""), (5, None), (9, "b")], "id long, email string")
    assert [r["id"] for r in R.cursor_filter(df, "id", 0, 5).collect()] == [1, 2, 5]
    assert [r["id"] for r in R.null_filter(df, "email").collect()] == [0, 5]
    assert R.row_count(df.where("id > 100")).first()["rows"] == 0
    stats = R.batch_stats(df, "id", 5).first()
    assert (stats["from_offset"], stats["max_id"], stats["rows"], stats["is_empty"]) == (5, 9, 1, False)
    empty = R.batch_stats(df, "id", 9).first()
    assert (empty["max_id"], empty["rows"], empty["is_empty"]) == (None, 0, True)
    assert [r["id"] for r in R.keyset_page(df, "id", 0, 2).collect()] == [1, 2]
    projected = R.project_columns(df, add={"x": F.lit(1)}, drop=["email"], rename={"id": "key"})
    assert projected.columns == ["key", "x"]
    control = spark.createDataFrame([(1, 10, None), (2, 30, None), (2, 30, None)], schemas.CONTROL)
    assert R.resume_point(control) == (30, 2)
    assert R.resume_point(control.limit(0)) == (0, 0)
    filled = apply_defaults(df, {"email": F.lit("none")}, key="serial", key_start=100, order_by=[F.col("id").desc()])
    assert sorted((r["id"], r["email"], r["serial"]) for r in filled.collect()) == [
        (0, "none", 105), (1, "a", 104), (2, "", 103), (5, "none", 102), (9, "b", 101)
    ]


def test_ranking_empty_input(spark):
    from strata.operators.seeding import insert_if_absent

    empty = spark.createDataFrame([], "id long, email string")
    attempts = spark.createDataFrame([], "attempt_id long, email string")
    assert insert_if_absent(empty, attempts, "email", "attempt_id", "id", 0).count() == 0
    assert with_global_rank(empty, [F.col("id")]).count() == 0
    assert chunk_by_key(empty, "id", 0, 3).count() == 0


def test_email_case_twins_trim_white_space_and_fold_unicode_case(spark, workdir):
    import os

    from strata.queries.quality import source_email_case_twins

    # Made-up addresses: padding with spaces and tabs, non-Latin capitals, an exact-only pair and NULLs.
    rows = [
        (1, "n", " Ärger@Post.test", "DE", None),
        (2, "n", "ärger@post.test\t", "DE", None),
        (3, "n", "solo@post.test", "DE", None),
        (4, "n", None, "DE", None),
        (5, "n", None, "DE", None),
        (6, "n", "ΣOFIA@post.test", "GR", None),
        (7, "n", "σofia@post.test", "GR", None),
    ]
    spark.createDataFrame(rows, schemas.SOURCE_ACCOUNTS).write.parquet(os.path.join(workdir, "customer_accounts.parquet"))
    got = {r["email_norm"]: (r["accounts"], list(r["ids"])) for r in source_email_case_twins(spark, workdir).collect()}
    assert got == {"ärger@post.test": (2, [1, 2]), "σofia@post.test": (2, [6, 7])}
