"""Streams over bronze batches and usage deliveries, with restarts from their checkpoints."""

import datetime as dt
import os


from strata import schemas
from strata.streaming.usage import read_deduped, read_hourly, run_dedupe, run_hourly


def t(d, h=0):
    return dt.datetime(2025, 1, d, h)


BRONZE = [
    (1, "a", "a@x", "DE", t(1), 1, 1),
    (2, "b", None, "FR", t(1), 2, 1),
    (1, "a", "a@x", "FR", t(2), 3, 2),
    (2, "b", "b@x", "FR", None, 4, 2),
    (3, "c", None, "US", t(3), 5, 3),
    (1, "a", "a@x", "US", t(2), 6, 3),
]


def write_batch(spark, folder, batch):
    rows = [r for r in BRONZE if r[6] == batch]
    spark.createDataFrame(rows, schemas.BRONZE_VERSIONS).coalesce(1).write.mode("append").partitionBy("batch_id").parquet(folder)


USAGE = [
    # usage_id, account_id, used_at, metric, quantity, ingested_at
    (1, 10, t(1, 1), "api_calls", 5.0, t(1, 2)),
    (2, 10, t(1, 1), " API_CALLS", 1.0, t(1, 3)),
    (1, 10, t(1, 1), "api_calls", 5.0, t(2, 0)),
    (3, 11, t(1, 2), "seats", None, t(1, 2)),
    (4, 12, t(1, 1), "api_calls", 7.0, t(4, 0)),
    (5, 12, t(3, 5), "api_calls", 2.0, t(3, 6)),
    (4, 12, t(1, 1), "api_calls", 7.0, t(5, 0)),
]


def write_usage(spark, folder, rows, part):
    spark.createDataFrame(rows, schemas.ACCOUNT_USAGE).coalesce(1).write.parquet(os.path.join(folder, f"part={part}"))


def test_usage_streams(spark, workdir):
    src = os.path.join(workdir, "src")
    write_usage(spark, src, USAGE[:4], 1)
    run_dedupe(spark, src, os.path.join(workdir, "events"), os.path.join(workdir, "ck1"))
    run_hourly(spark, src, os.path.join(workdir, "hourly"), os.path.join(workdir, "ck2"))
    write_usage(spark, src, USAGE[4:], 2)
    run_dedupe(spark, src, os.path.join(workdir, "events"), os.path.join(workdir, "ck1"))
    run_hourly(spark, src, os.path.join(workdir, "hourly"), os.path.join(workdir, "ck2"))
    events = sorted(r["usage_id"] for r in read_deduped(spark, os.path.join(workdir, "events")).collect())
    assert events == [1, 2, 3, 4, 5]
    hourly = {(r["window_start"], r["metric"]): (r["events"], r["quantity"]) for r in read_hourly(spark, os.path.join(workdir, "hourly")).collect()}
    # Event 4 arrived three days late and is dropped; event 1's second delivery counts once.
    assert hourly == {
        (t(1, 1), "api_calls"): (2, 6.0),
        (t(1, 2), "seats"): (1, None),
        (t(3, 5), "api_calls"): (1, 2.0),
    }


def test_watermarked_hourly_without_delay_bound(spark, workdir):
    src = os.path.join(workdir, "src")
    # Made-up extra event: used in hour 00:00, delivered in a third file.
    straggler = (6, 13, t(1, 0), "api_calls", 1.0, t(4, 0))
    write_usage(spark, src, USAGE[:4], 1)
    write_usage(spark, src, USAGE[4:], 2)
    write_usage(spark, src, [straggler], 3)
    # A watermark wider than any delay keeps every event: each distinct event counts once.
    run_hourly(spark, src, os.path.join(workdir, "wide"), os.path.join(workdir, "ck1"), max_delay=None, watermark="1000 days")
    wide = {(r["window_start"], r["metric"]): r["events"] for r in read_hourly(spark, os.path.join(workdir, "wide")).collect()}
    assert wide == {
        (t(1, 0), "api_calls"): 1, (t(1, 1), "api_calls"): 3, (t(1, 2), "seats"): 1, (t(3, 5), "api_calls"): 1
    }
    # Input is checked against the previous micro-batch's watermark: 01:30 once two files are in,
    # so the third file's straggler from 00:00 is dropped, while event 4 (second file) still counts.
    run_hourly(spark, src, os.path.join(workdir, "tight"), os.path.join(workdir, "ck2"), max_delay=None, watermark="30 minutes")
    tight = {(r["window_start"], r["metric"]): r["events"] for r in read_hourly(spark, os.path.join(workdir, "tight")).collect()}
    assert tight == {(t(1, 1), "api_calls"): 3, (t(1, 2), "seats"): 1, (t(3, 5), "api_calls"): 1}


def test_future_stamped_event_does_not_drop_on_time_events(spark, workdir):
    src = os.path.join(workdir, "src")
    # Made-up deliveries: a device clock 30 days ahead, then ordinary events in later files.
    write_usage(spark, src, [(1, 10, t(31, 0), "seats", 1.0, t(1, 0))], 1)
    write_usage(spark, src, [(2, 11, t(1, 1), "seats", 1.0, t(1, 2))], 2)
    write_usage(spark, src, [(3, 12, t(1, 3), "seats", 1.0, t(1, 4)), (2, 11, t(1, 1), "seats", 1.0, t(1, 5))], 3)
    run_hourly(spark, src, os.path.join(workdir, "out"), os.path.join(workdir, "ck"))
    got = {(r["window_start"], r["metric"]): r["events"] for r in read_hourly(spark, os.path.join(workdir, "out")).collect()}
    assert got == {(t(31, 0), "seats"): 1, (t(1, 1), "seats"): 1, (t(1, 3), "seats"): 1}


def test_hourly_totals_add_up_over_micro_batches_without_a_state_of_their_own(spark, workdir):
    src, out, ck = (os.path.join(workdir, n) for n in ("src", "out", "ck"))
    # Made-up events of one hour in three files; doubles would add up to 0.30000000000000004.
    for i in (1, 2, 3):
        write_usage(spark, src, [(i, 10, t(1, 1), "seats", 0.1, t(1, 2)), (1, 10, t(1, 1), "seats", 0.1, t(1, 2))][: 1 + (i == 3)], i)
    run_hourly(spark, src, out, ck)
    assert [tuple(r) for r in read_hourly(spark, out).collect()] == [(t(1, 1), "seats", 3, 0.3)]
    assert [n for n in os.listdir(os.path.join(ck, "state")) if n.isdigit()] == ["0"]


def test_watermarked_totals_keep_only_the_state_of_seen_events(spark, workdir):
    src, out, ck = (os.path.join(workdir, n) for n in ("src", "out", "ck"))
    write_usage(spark, src, USAGE[:4], 1)
    write_usage(spark, src, USAGE[4:], 2)
    run_hourly(spark, src, out, ck, max_delay=None, watermark="1000 days")
    assert {(r["window_start"], r["metric"]): r["events"] for r in read_hourly(spark, out).collect()}[t(1, 1), "api_calls"] == 3
    assert [n for n in os.listdir(os.path.join(ck, "state")) if n.isdigit()] == ["0"]
