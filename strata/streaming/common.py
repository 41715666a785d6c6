"""Running and reading back micro-batch streams."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from strata.sources import fs
from strata.sources.sinks import write_partitions

# Columns holding the stream and its micro-batch in tables written by foreachBatch: numbers of
# micro-batches start anew with every checkpoint, so only both together name a write.
STREAM = "stream_id"
EPOCH = "stream_epoch"

# Keyed state is kept in RocksDB so state larger than memory spills to local disk and the checkpoint.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# By default Spark skips files that are a week older than the newest one it has seen.
NEVER = "36500d"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def every_file(reader: DataStreamReader, max_files_per_trigger: int | None, max_bytes_per_trigger: int | None = None) -> DataStreamReader:
    """Let a file stream take every file once, however late it arrives; a micro-batch is bounded by files or by bytes."""
    reader = reader.option("maxFileAge", NEVER)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger)) if max_files_per_trigger else reader


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """For streams started here, the files of a micro-batch are looked up by a few tasks instead of one task for each file."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, str(4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


def use_rocksdb_state(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    # Counting the rows of a store would read every key once more before it is written.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every input available now in micro-batches, then stop; raises if the stream failed."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a started stream keeps in its checkpoint, through all restarts."""
    return json.loads(fs.read_file(spark, f"{checkpoint}/metadata"))["id"]


def write_epoch(batch: DataFrame, path: str, checkpoint: str, epoch_id: int) -> None:
    """Store what a micro-batch made, replacing only what an earlier try of the same micro-batch stored."""
    stream = F.lit(stream_id(batch.sparkSession, checkpoint))
    write_partitions(batch.withColumn(STREAM, stream).withColumn(EPOCH, F.lit(epoch_id).cast("long")), path, [STREAM, EPOCH])


def refuse_other_streams(spark: SparkSession, path: str, checkpoint: str) -> None:
    """Fail if ``path`` holds another stream's output, for tables whose readers add up all micro-batches."""
    own = f"{STREAM}={stream_id(spark, checkpoint)}"
    if others := [n for n in fs.list_names(spark, path) if n.startswith(f"{STREAM}=") and n != own]:
        raise ValueError(f"{path} holds totals of another stream: {others[0]}")
