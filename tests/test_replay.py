"""Repair of quarantined landing lines: what is repaired, ids that stay, and where each line is after a stop."""

import datetime as dt
import os

import pytest

from strata import schemas
from strata.plans import replay
from strata.sources import sinks

RUN = dt.datetime(2026, 2, 1)

# Made-up landing lines that the landing stream refuses.
FIRST = [
    ("a.json", 1, '{"id":null,"name":"n1"}'),
    ("a.json", 2, '{"id":"007","updated_at":"2025-01-02 03:04:05.5"}'),
    ("a.json", 3, '{"name":"n2","email":""}'),
    ("a.json", 4, '{"id":"7x"}'),
    ("a.json", 5, '{"id":7,"updated_at":"2025-02-30T00:00:00"}'),
    ("a.json", 6, '{"id":"99999999999999999999"}'),
    ("a.json", 7, '{"id":null'),
    ("a.json", 8, '{"id":1.5}'),
    ("b.json", 1, '{"name":"n0"}'),
    ("b.json", 2, '{"id":null,"name":"n1"}'),
]
LATER = [("c.json", 1, '{"name":"n2","email":""}'), ("c.json", 2, '{"name":"n3"}')]


def _frames(spark, lines):
    # b.json landed first, so its lines get the first keys.
    arrivals = [("a.json", dt.datetime(2025, 1, 2)), ("b.json", dt.datetime(2025, 1, 1)), ("c.json", dt.datetime(2025, 1, 3))]
    return spark.createDataFrame(lines, schemas.LANDING_QUARANTINE), spark.createDataFrame(arrivals, "file_name string, landed_at timestamp_ntz")


def _ids(spark, path):
    return {(r["file_name"], r["line_no"]): r["id"] for r in replay.read_repaired(spark, path).collect()}


def test_lines_are_repaired_once_and_keep_their_ids(spark, workdir):
    path = os.path.join(workdir, "repaired")
    lines, arrivals = _frames(spark, FIRST)
    assert replay.replay_quarantine(lines, arrivals, path, 100, RUN) == 5
    first = {("b.json", 1): 101, ("b.json", 2): 102, ("a.json", 1): 102, ("a.json", 2): 7, ("a.json", 3): 103}
    assert _ids(spark, path) == first
    times = {r["line_no"]: r["updated_at"] for r in replay.read_repaired(spark, path).where("file_name = 'a.json'").collect()}
    assert times == {1: RUN, 2: dt.datetime(2025, 1, 2, 3, 4, 5, 500_000), 3: RUN}
    assert replay.replay_quarantine(lines, arrivals, path, 100, RUN) == 0
    # A redelivered line keeps its key; the next new one follows all keys given out.
    lines, _ = _frames(spark, FIRST + LATER)
    assert replay.replay_quarantine(lines, arrivals, path, 100, RUN) == 2
    assert _ids(spark, path) == first | {("c.json", 1): 103, ("c.json", 2): 104}
    left = {(r["file_name"], r["line_no"]) for r in replay.still_quarantined(lines, path).collect()}
    assert left == {("a.json", n) for n in (4, 5, 6, 7, 8)}


def test_a_stopped_replay_leaves_every_line_in_one_table(spark, workdir, monkeypatch):
    path = os.path.join(workdir, "repaired")
    lines, arrivals = _frames(spark, FIRST)
    landed = spark.createDataFrame([(1, "x", None, None, None, "z.json", 1)], schemas.LANDED_ACCOUNTS)

    def places():
        bronze = [(r["file_name"], r["line_no"]) for r in replay.with_repaired(landed, path).collect()]
        return sorted(bronze + [(r["file_name"], r["line_no"]) for r in replay.still_quarantined(lines, path).collect()])

    everything = sorted([("z.json", 1), *[r[:2] for r in FIRST]])

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(sinks, "commit_version", stop)
    with pytest.raises(KeyboardInterrupt):
        replay.replay_quarantine(lines, arrivals, path, 100, RUN)
    assert places() == everything and not _ids(spark, path)
    monkeypatch.undo()
    assert replay.replay_quarantine(lines, arrivals, path, 100, RUN) == 5
    assert places() == everything


def test_an_empty_quarantine(spark, workdir):
    lines, arrivals = _frames(spark, [])
    assert replay.replay_quarantine(lines, arrivals, os.path.join(workdir, "repaired"), 0, RUN) == 0
