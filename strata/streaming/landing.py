"""Landing ingest as a stream: JSON-lines files into bronze, invalid lines into quarantine.

Files are picked up in arrival order with Spark's file source, whose
checkpoint records which files were processed, so a restart neither reads a
file twice nor skips one.  Each micro-batch numbers its lines (see
:mod:`strata.sources.landing`), validates them against the declared schema
(:mod:`strata.functions.landing`) and writes valid rows and invalid lines to
partitions of its own micro-batch id.  Blank lines are skipped.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from strata import schemas
from strata.functions.landing import parse_payload
from strata.sources import fs
from strata.sources.landing import landing_reader, number_lines
from strata.sources.tables import read_table_or_empty
from strata.streaming.common import EPOCH, every_file, few_listing_tasks, run_available, write_epoch

LANDED_WITH_EPOCH = StructType([*schemas.LANDED_ACCOUNTS.fields, StructField(EPOCH, LongType())])
QUARANTINE_WITH_EPOCH = StructType([*schemas.LANDING_QUARANTINE.fields, StructField(EPOCH, LongType())])


def landing_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    raw = every_file(landing_reader(spark, streaming=True), max_files_per_trigger, max_bytes_per_trigger).load(landing_root)
    return raw.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
    )


def _split_lines(root_uri: str, bronze_path: str, quarantine_path: str, checkpoint: str):
    def handle(batch: DataFrame, epoch_id: int) -> None:
        # Parsing costs the most by far, so parsed lines are kept: both writes below select by what it finds.
        parsed = batch.withColumn("_row", F.monotonically_increasing_id()).withColumn("p", parse_payload(F.col("payload")))
        parsed = parsed.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            lines = number_lines(parsed, root_uri)
            valid = lines.where(F.col("p.valid")).select(
                F.col("p.id").alias("id"), F.col("p.name").alias("name"), F.col("p.email").alias("email"),
                F.col("p.country").alias("country"), F.col("p.updated_at").alias("updated_at"),
                "file_name", "line_no",
            )
            invalid = lines.where(~F.col("p.valid") & ~F.col("p.blank")).select("file_name", "line_no", "payload")
            write_epoch(valid, bronze_path, checkpoint, epoch_id)
            write_epoch(invalid, quarantine_path, checkpoint, epoch_id)
        finally:
            parsed.unpersist()

    return handle


def run_landing_ingest(
    spark: SparkSession,
    landing_root: str,
    bronze_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> None:
    """Ingest every landing file not yet processed, then stop.

    Landing files are often small and many.  A bound in bytes then keeps micro-batches as large as the cluster can use,
    while a bound in files makes their number, and what each costs beside its rows, grow with the files.
    """
    root_uri = fs.qualify(spark, landing_root)
    with few_listing_tasks(spark):
        writer = landing_stream(spark, landing_root, max_files_per_trigger, max_bytes_per_trigger).writeStream.foreachBatch(
            _split_lines(root_uri, bronze_path, quarantine_path, checkpoint)
        )
        run_available(writer, checkpoint)


def read_landed(spark: SparkSession, bronze_path: str) -> DataFrame:
    rows = read_table_or_empty(spark, bronze_path, LANDED_WITH_EPOCH)
    return rows.select(*schemas.LANDED_ACCOUNTS.fieldNames())


def read_landing_quarantine(spark: SparkSession, quarantine_path: str) -> DataFrame:
    rows = read_table_or_empty(spark, quarantine_path, QUARANTINE_WITH_EPOCH)
    return rows.select(*schemas.LANDING_QUARANTINE.fieldNames())
