"""Usage streams: exactly-once delivery of events and hourly totals per metric.

Usage arrives at least once and partly late.  Deduplication keeps each
``usage_id`` in keyed state (RocksDB, so it may exceed memory).  Hourly totals
either drop events whose delivery delay exceeds a bound (an exact rule, see
:func:`hourly_totals`) or close hours with an event-time watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from strata import schemas
from strata.schemas import nullable_schema
from strata.functions.numeric import SUM_SCALE, add_sums, exact_sum, to_double
from strata.functions.text import normalized_metric
from strata.functions.time import from_instant, to_instant
from strata.sources.tables import read_table_or_empty
from strata.streaming.common import every_file, refuse_other_streams, run_available, use_rocksdb_state, write_epoch

# What a micro-batch adds to its hours; quantities stay in the parts that exact sums are made of.
HOURLY_PARTS = nullable_schema(
    ("window_start", TimestampNTZType()),
    ("metric", StringType()),
    ("events", LongType()),
    ("quantity", StructType([StructField("exact", DecimalType(38, SUM_SCALE)), StructField("rest", DoubleType())])),
)
#: Tasks that sum up the hours of a micro-batch: few rows, however many events.
HOURLY_TASKS = 8


def usage_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    reader = every_file(spark.readStream.schema(schemas.ACCOUNT_USAGE), max_files_per_trigger)
    return reader.parquet(source_dir).select(*schemas.ACCOUNT_USAGE.fieldNames())


def run_dedupe(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str, max_files_per_trigger: int | None = 1
) -> None:
    """Append each usage event once to ``out_dir``, however late a repeated delivery arrives."""
    use_rocksdb_state(spark)
    events = usage_stream(spark, source_dir, max_files_per_trigger).dropDuplicates(["usage_id"])
    writer = events.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    run_available(writer, checkpoint)


def read_deduped(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_table_or_empty(spark, out_dir, schemas.ACCOUNT_USAGE)


def events_once(events: DataFrame, max_delay: str | None, watermark: str) -> DataFrame:
    """The events that count in hourly totals, each once.

    With ``max_delay`` (an interval such as ``'48 hours'``) the result is
    exact: events delivered later than that after their use are dropped by a
    plain filter, and a repeated delivery is dropped while its ``usage_id``
    is remembered, for ``watermark`` of delivery time after the first one.
    A repeat that still passes the delay filter arrives within ``max_delay``
    of its use, so a ``watermark`` a little wider than ``max_delay`` catches
    every counted repeat.  No use time ever feeds a watermark, so an event
    stamped far in the future cannot make on-time events look late.

    With ``max_delay=None`` the ``watermark`` is on use time instead: events
    that the stream has left behind by more than that are dropped.  Spark
    checks arriving rows against the previous micro-batch's watermark, so this
    dropping lags one batch.
    """
    if max_delay is not None:
        events = events.where((F.col("ingested_at") - F.col("used_at")) <= F.expr(f"INTERVAL {max_delay}"))
        events = events.withColumn("_arrival", to_instant(F.col("ingested_at")))
        return events.withWatermark("_arrival", watermark).dropDuplicatesWithinWatermark(["usage_id"])
    # Watermarks need zoned times; the instant of a zoneless time is taken as if it were UTC.
    events = events.withColumn("_event_time", to_instant(F.col("used_at")))
    return events.withWatermark("_event_time", watermark).dropDuplicates(["usage_id", "_event_time"])


def _by_hour(events: DataFrame) -> DataFrame:
    """Events and exact quantity per hour and normalised metric of what :func:`events_once` returns."""
    by_use_time = "_event_time" in events.columns
    hour = F.window("_event_time", "1 hour") if by_use_time else F.date_trunc("hour", F.col("used_at"))
    hourly = events.groupBy(hour.alias("w"), normalized_metric("metric").alias("metric")).agg(
        F.count(F.lit(1)).alias("events"), exact_sum("quantity").alias("quantity")
    )
    start = from_instant(F.col("w.start")) if by_use_time else F.col("w").cast("timestamp_ntz")
    return hourly.select(start.alias("window_start"), "metric", "events", "quantity")


def hourly_totals(events: DataFrame, max_delay: str | None, watermark: str) -> DataFrame:
    """Streaming hourly events and quantity per normalised metric, over :func:`events_once`.

    They keep one state row per hour and metric, small at any data size; with ``max_delay=None`` the watermark closes hours.
    """
    return _by_hour(events_once(events, max_delay, watermark)).withColumn("quantity", to_double("quantity"))


def run_hourly(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint: str,
    max_delay: str | None = "48 hours",
    watermark: str = "49 hours",
    max_files_per_trigger: int | None = 1,
) -> None:
    """Maintain hourly totals; each micro-batch stores under its own id what it adds to them.

    So only the events seen are kept as state, and not the totals too.  A folder with another stream's totals is refused.
    """
    use_rocksdb_state(spark)
    events = events_once(usage_stream(spark, source_dir, max_files_per_trigger), max_delay, watermark)

    def handle(batch: DataFrame, epoch_id: int) -> None:
        refuse_other_streams(spark, out_dir, checkpoint)
        write_epoch(_by_hour(batch).coalesce(HOURLY_TASKS), out_dir, checkpoint, epoch_id)

    run_available(events.writeStream.outputMode("append").foreachBatch(handle), checkpoint)


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final hourly totals: for every hour and metric, the sum of what all micro-batches added."""
    parts = read_table_or_empty(spark, out_dir, HOURLY_PARTS)
    totals = parts.groupBy("window_start", "metric").agg(F.sum("events").alias("events"), add_sums("quantity").alias("quantity"))
    return totals.withColumn("quantity", to_double("quantity"))
