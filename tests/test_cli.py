import os

from strata.__main__ import main
from strata.plans import gold


def test_stream_commands(spark, workdir):
    import datetime as dt

    from strata import schemas
    from strata.streaming.landing import read_landed
    from strata.streaming.usage import read_deduped

    landing = os.path.join(workdir, "landing")
    os.makedirs(os.path.join(landing, "dt=2024-01-01"))
    # Made-up landing lines: one valid, one blank, one truncated.
    with open(os.path.join(landing, "dt=2024-01-01", "a.json"), "w") as f:
        f.write('{"id":1,"name":"A"}\n\n{"id":2,"na\n')
    root = os.path.join(workdir, "lake")
    assert main(["landing-stream", "--root", root, "--landing", landing]) == 0
    assert [(r["id"], r["line_no"]) for r in read_landed(spark, f"{root}/bronze/landed_accounts").collect()] == [(1, 1)]
    usage_dir = os.path.join(workdir, "usage")
    t = dt.datetime(2025, 1, 1)
    rows = [(1, 5, t, "seats", 1.0, t), (1, 5, t, "seats", 1.0, t), (2, 5, t, "seats", 2.0, t)]
    spark.createDataFrame(rows, schemas.ACCOUNT_USAGE).write.parquet(os.path.join(usage_dir, "part=1"))
    assert main(["usage-stream", "--root", root, "--usage", usage_dir]) == 0
    assert sorted(r["usage_id"] for r in read_deduped(spark, f"{root}/silver/usage_events").collect()) == [1, 2]
