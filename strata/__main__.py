"""Command-line entry point for scheduled runs, e.g. ``spark-submit -m strata pipeline ...``.

    python -m strata ingest   --root s3a://lake/customers --source-parquet s3a://raw/customers
    python -m strata ingest   --root ... --jdbc-url jdbc:postgresql://db/app --jdbc-table customers
    python -m strata ingest-changes --root ... --source-parquet ...   (edited rows and late ids, into a store of its own)
    python -m strata silver   --root ... [--drop-invalid]
    python -m strata gold     --root ...
    python -m strata pipeline --root ... (source options as for ingest)
    python -m strata migrate  --root ... --format orc   (bronze into fewer files of another format)
    python -m strata landing-stream --root ... --landing s3a://landing/accounts
    python -m strata merge-stream   --root ...        (committed bronze batches into silver and gold)
    python -m strata usage-stream   --root ... --usage s3a://raw/usage [--hourly]

Each command is idempotent: rerunning after a failure or with no new source
rows leaves the tables as one clean run would.  Stream commands process what
has arrived since their checkpoint and stop, so a scheduler can run them
repeatedly.  JDBC credentials come from the
environment variables named by ``--jdbc-user-env`` and ``--jdbc-password-env``.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.plans import bronze, changes, gold, medallion, migration, silver
from strata.plans.layout import Layout
from strata.sources.jdbc import JdbcTable
from strata.sources.tables import read_table
from strata.streaming import bronze as bronze_streams
from strata.streaming import landing as landing_streams
from strata.streaming import usage as usage_streams


def _source(spark: SparkSession, args: argparse.Namespace):
    if args.source_parquet:
        return read_table(spark, args.source_parquet, schemas.SOURCE_ACCOUNTS)
    if args.jdbc_url:
        props = {"user": os.environ.get(args.jdbc_user_env, ""), "password": os.environ.get(args.jdbc_password_env, "")}
        return JdbcTable(spark, args.jdbc_url, args.jdbc_table, props, schemas.SOURCE_ACCOUNTS, partitions=args.partitions)
    raise SystemExit("give --source-parquet or --jdbc-url")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="strata")
    parser.add_argument(
        "command", choices=["ingest", "silver", "gold", "pipeline", "landing-stream", "merge-stream", "usage-stream", "migrate", "ingest-changes"]
    )
    parser.add_argument("--root", required=True, help="storage root of the layer tables")
    parser.add_argument("--format", default="parquet", help="format of the layer tables; migrate moves bronze to it")
    parser.add_argument("--source-parquet")
    parser.add_argument("--jdbc-url")
    parser.add_argument("--jdbc-table", default="customers")
    parser.add_argument("--jdbc-user-env", default="STRATA_JDBC_USER")
    parser.add_argument("--jdbc-password-env", default="STRATA_JDBC_PASSWORD")
    parser.add_argument("--partitions", type=int, default=8, help="parallel id ranges of a JDBC read")
    parser.add_argument("--chunk-size", type=int, default=bronze.CHUNK_SIZE)
    parser.add_argument("--drop-invalid", action="store_true")
    parser.add_argument("--landing", help="landing folder of JSON-lines files")
    parser.add_argument("--usage", help="folder of arriving usage files")
    parser.add_argument("--hourly", action="store_true", help="usage-stream: hourly totals instead of events")
    parser.add_argument("--max-files", type=int, default=100, help="files per micro-batch of a stream")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    layout = Layout(args.root, args.format)
    if args.command == "ingest":
        plan = bronze.run_ingest(spark, _source(spark, args), layout, chunk_size=args.chunk_size)
        print(f"batch {plan.batch_id}: {plan.rows} rows in ({plan.after}, {plan.upto}]")
    elif args.command == "silver":
        run = silver.refresh_silver(
            spark, bronze.read_committed_bronze(spark, layout), layout,
            order=medallion.INGESTED_ORDER, drop_invalid=args.drop_invalid,
        )
        print(f"silver from batch {run.batch_id}: violations {run.violations}")
    elif args.command == "gold":
        published = gold.publish_gold(spark, layout, silver_schema=schemas.BRONZE_INGESTED)
        print(f"gold published={published}")
    elif args.command == "pipeline":
        run = medallion.run_pipeline(spark, _source(spark, args), args.root, args.chunk_size, args.format)
        print(f"batch {run.ingest.batch_id}: {run.ingest.rows} rows; gold published={run.gold_published}")
    elif args.command == "ingest-changes":
        source = _source(spark, args)
        run = changes.ingest_changes(spark, source if isinstance(source, DataFrame) else source.rows(), layout)
        print(f"batch {run.batch_id}: {run.rows} new or changed rows")
    elif args.command == "migrate":
        moved = migration.migrate_batches(spark, layout.bronze, schemas.BRONZE_INGESTED, args.format)
        print(f"bronze moved to {args.format}={moved}")
    elif args.command == "landing-stream":
        root = args.root.rstrip("/")
        landing_streams.run_landing_ingest(
            spark, args.landing, f"{root}/bronze/landed_accounts", f"{root}/silver/landing_quarantine",
            f"{root}/_checkpoints/landing", args.max_files,
        )
    elif args.command == "merge-stream":
        root = args.root.rstrip("/")
        bronze_streams.run_committed_merge(
            spark, layout.bronze, layout.control, f"{root}/silver/merged_customers", f"{root}/_checkpoints/committed",
            f"{root}/gold/merged_customers_summary", max_files_per_trigger=args.max_files,
        )
    else:
        root = args.root.rstrip("/")
        if args.hourly:
            usage_streams.run_hourly(
                spark, args.usage, f"{root}/gold/usage_hourly", f"{root}/_checkpoints/usage_hourly",
                max_files_per_trigger=args.max_files,
            )
        else:
            usage_streams.run_dedupe(
                spark, args.usage, f"{root}/silver/usage_events", f"{root}/_checkpoints/usage_dedupe", args.max_files
            )
    return 0


if __name__ == "__main__":
    sys.exit(main())
