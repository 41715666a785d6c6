"""Landing lines: validation rules, exact line numbers across file splits, and the landing stream."""

import os

from pyspark.sql import functions as F

from strata.functions.landing import parse_payload
from strata.sources.landing import read_landing_lines
from strata.streaming import landing as landing_stream
from strata.streaming.common import LISTING_TASKS
from strata.streaming.landing import read_landed, read_landing_quarantine, run_landing_ingest

# Made-up landing lines covering each validity rule.
CASES = [
    ('{"id":1,"name":"A","email":"a@x","country":"DE","updated_at":"2024-02-18T11:12:08.904111"}', True),
    ('{"id":2,"name":"B","updated_at":"2024-02-18 11:12:08"}', True),
    ('{"id":3,"name":"C","updated_at":null,"source":"import"}', True),
    ('{"id":4}', True),
    ('{"id":"7","name":"quoted id"}', False),
    ('{"id":null,"name":"null id"}', False),
    ('{"name":"no id"}', False),
    ('{"id":1.5}', False),
    ('{"id":5,"name":"trunc', False),
    ('{"id":6,"updated_at":"2024-01-01T00:00:00.1"', False),
    ('{"id":7,"updated_at":"2024-13-01 00:00:00"}', False),
    ('{"id":8,"updated_at":"2024-02-30 00:00:00"}', False),
    ('{"id":9,"updated_at":"2024-01-01T00:00:00.1234567"}', False),
    ('{"id":10,"updated_at":"2024-01-01"}', False),
    ('[1,2]', False),
    ("{'id':11}", False),
    ('{"id":12} {"id":13}', False),
    ('{"id":14,}', False),
    ('{"id":9223372036854775808}', False),
    ('{"id":15,"updated_at":"2024-01-01T24:00:00"}', False),
    ('{"id":16,"updated_at":"2024-02-29 23:59:59"}', True),
    ('{"id": 17 , "name": {"first": "nested"}}', True),
    ('  {"id":18}\t', True),
]


def test_validity_rules(spark):
    df = spark.createDataFrame([(p,) for p, _ in CASES] + [("",), ("   ",)], "payload string")
    out = df.select("payload", parse_payload(F.col("payload")).alias("p")).collect()
    outcome = {r["payload"]: (r["p"]["valid"], r["p"]["blank"]) for r in out}
    for payload, valid in CASES:
        assert outcome[payload] == (valid, False), payload
    assert outcome[""] == (False, True) and outcome["   "] == (False, True)
    first = [r for r in out if r["payload"] == CASES[0][0]][0]["p"]
    assert first["id"] == 1 and str(first["updated_at"]) == "2024-02-18 11:12:08.904111"


def write_files(root, files):
    for name, lines in files.items():
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in lines))


def test_line_numbers_survive_file_splits(spark, workdir):
    lines = [f'{{"id":{i},"name":"person {i} with a longer name"}}' if i % 7 else "" for i in range(1, 400)]
    write_files(workdir, {"landing/dt=2024-01-01/a.json": lines, "landing/dt=2024-01-02/b.json": lines[:5]})
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        got = read_landing_lines(spark, workdir).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    by_key = {(r["file_name"], r["line_no"]): r["payload"] for r in got}
    assert len(by_key) == len(got) == 404
    for n, line in enumerate(lines, start=1):
        assert by_key[("landing/dt=2024-01-01/a.json", n)] == line
    assert by_key[("landing/dt=2024-01-02/b.json", 5)] == lines[4]


def test_file_names_with_special_characters(spark, workdir):
    root = os.path.join(workdir, "root with space")
    write_files(root, {"landing/dt=2024-01-01/a b%c+d.json": ['{"id":1}', '{"id":2}']})
    got = sorted((r["file_name"], r["line_no"]) for r in read_landing_lines(spark, root).collect())
    assert got == [("landing/dt=2024-01-01/a b%c+d.json", 1), ("landing/dt=2024-01-01/a b%c+d.json", 2)]


def test_landing_stream_restart(spark, workdir):
    root, out = os.path.join(workdir, "in"), os.path.join(workdir, "out")
    ck, bronze, bad = os.path.join(out, "ck"), os.path.join(out, "bronze"), os.path.join(out, "bad")
    write_files(root, {"landing/d1/f1.json": [CASES[0][0], "", CASES[4][0]]})
    run_landing_ingest(spark, root, bronze, bad, ck)
    write_files(root, {"landing/d2/f2.json": [CASES[1][0], CASES[8][0]], "landing/d2/f2.r1.json": [CASES[1][0]]})
    run_landing_ingest(spark, root, bronze, bad, ck)
    run_landing_ingest(spark, root, bronze, bad, ck)
    landed = sorted((r["file_name"], r["line_no"], r["id"]) for r in read_landed(spark, bronze).collect())
    assert landed == [("landing/d1/f1.json", 1, 1), ("landing/d2/f2.json", 1, 2), ("landing/d2/f2.r1.json", 1, 2)]
    quarantined = sorted((r["file_name"], r["line_no"]) for r in read_landing_quarantine(spark, bad).collect())
    assert quarantined == [("landing/d1/f1.json", 3), ("landing/d2/f2.json", 2)]


def test_redeliveries_compare_with_their_originals(spark, workdir):
    import datetime as dt

    from strata import schemas
    from strata.queries.landing import landing_redeliveries

    t0, t1 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 15)
    # Made-up landing lines: one exact redelivery, one with a changed line, one whose original never landed.
    rows = [
        ("landing/a/x-1.json", 1, t0, '{"id":1}'), ("landing/a/x-1.json", 2, t0, '{"id":2}'),
        ("landing/a/x-1.r1.json", 1, t1, '{"id":1}'), ("landing/a/x-1.r1.json", 2, t1, '{"id":2}'),
        ("landing/a/x-2.json", 1, t0, '{"id":3}'), ("landing/a/x-2.r1.json", 1, t1, '{"id":4}'),
        ("landing/a/x-3.r2.json", 1, t1, '{"id":5}'),
    ]
    spark.createDataFrame(rows, schemas.LANDING_LINES).write.parquet(os.path.join(workdir, "landing_records.parquet"))
    got = {r["file_name"]: (r["original_file"], r["original_lines"], r["matching_lines"], r["identical"])
           for r in landing_redeliveries(spark, workdir).collect()}
    assert got == {
        "landing/a/x-1.r1.json": ("landing/a/x-1.json", 2, 2, True),
        "landing/a/x-2.r1.json": ("landing/a/x-2.json", 1, 0, False),
        "landing/a/x-3.r2.json": ("landing/a/x-3.json", None, 0, False),
    }


def test_many_small_files_share_a_micro_batch(spark, workdir):
    """Made-up landing files, far smaller together than the bound in bytes."""
    root, bronze, bad, ck = (os.path.join(workdir, n) for n in ("in", "bronze", "bad", "ck"))
    write_files(root, {f"landing/d{i % 3}/f{i}.json": [f'{{"id":{i}}}', "broken"] for i in range(12)})
    run_landing_ingest(spark, root, bronze, bad, ck, max_bytes_per_trigger=10_000)
    assert sorted(r["id"] for r in read_landed(spark, bronze).collect()) == list(range(12))
    assert read_landing_quarantine(spark, bad).count() == 12
    assert [n for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit()] == ["0"]


def test_micro_batches_bounded_in_bytes_take_every_file_once(spark, workdir):
    """Made-up landing files, of which two fit a micro-batch, and one that is larger than the bound."""
    root, bronze, bad, ck = (os.path.join(workdir, n) for n in ("in", "bronze", "bad", "ck"))
    write_files(root, {f"f{i}.json": [f'{{"id":{i}}}'] * (30 if i == 4 else 4) for i in range(7)})
    run_landing_ingest(spark, root, bronze, bad, ck, max_bytes_per_trigger=90)
    got = sorted((r["id"], r["line_no"]) for r in read_landed(spark, bronze).collect())
    assert got == [(i, n) for i in range(7) for n in range(1, 31 if i == 4 else 5)]
    assert len([n for n in os.listdir(os.path.join(ck, "commits")) if n.isdigit()]) > 2


def test_files_are_looked_up_by_few_tasks(spark, workdir, monkeypatch):
    root, bronze, bad, ck = (os.path.join(workdir, n) for n in ("in", "bronze", "bad", "ck"))
    write_files(root, {"f.json": ['{"id":1}']})
    seen, before = [], spark.conf.get(LISTING_TASKS)
    write = landing_stream.write_epoch
    monkeypatch.setattr(landing_stream, "write_epoch", lambda b, *a: (seen.append(b.sparkSession.conf.get(LISTING_TASKS)), write(b, *a)))
    run_landing_ingest(spark, root, bronze, bad, ck)
    assert set(seen) == {str(4 * spark.sparkContext.defaultParallelism)}
    assert spark.conf.get(LISTING_TASKS) == before


def test_the_stream_parses_every_line_once(spark, workdir, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(payload):
        parsed.add(1)
        return payload

    monkeypatch.setattr(landing_stream, "parse_payload", lambda payload: parse_payload(counted(payload)))
    write_files(f"{workdir}/landing", {"a.jsonl": [p for p, _ in CASES], "b c+d.jsonl": [p for p, _ in CASES]})
    run_landing_ingest(spark, f"{workdir}/landing", f"{workdir}/bronze", f"{workdir}/quarantine", f"{workdir}/checkpoint")
    assert read_landed(spark, f"{workdir}/bronze").count() == 2 * sum(valid for _, valid in CASES)
    assert parsed.value == 2 * len(CASES)
