"""Landing folders of JSON-lines files, read with exact file names and line numbers.

Spark's text source yields one row per line but no line number.  Lines are
numbered here without reading any file whole: each row carries its file and
the start of the file split it came from, and its position inside that split
follows from ``monotonically_increasing_id`` (consecutive within a task).
Counting lines per split and summing the counts of earlier splits of the same
file (a table with one row per split) gives every line its 1-based number.
Large files are therefore still read in parallel splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.ranking import materialize
from strata.sources import fs


def landing_reader(spark: SparkSession, streaming: bool = False):
    reader = spark.readStream if streaming else spark.read
    # recursiveFileLookup keeps folder names such as dt=2024-01-01 from turning into columns;
    # lines end at "\n" only, so a stray carriage return inside a line cannot shift line numbers.
    return reader.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")


def with_file_position(raw: DataFrame) -> DataFrame:
    """Select ``value`` plus the file path, split start and a row id, before any filter or shuffle."""
    return raw.select(
        F.col("value").alias("payload"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_row"),
    )


def number_lines(positioned: DataFrame, root_uri: str) -> DataFrame:
    """``file_name`` (relative to the landing root), 1-based ``line_no`` and all but the position columns of every line.

    ``positioned`` must have the columns of :func:`with_file_position` and be evaluated
    once (persisted or written), so row ids are stable.
    """
    splits = positioned.groupBy("_path", "_split").agg(
        F.count(F.lit(1)).alias("_lines"), F.min("_row").alias("_first_row")
    )
    earlier = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    prefix_len = len(root_uri.rstrip("/")) + 2
    # Spark reports file paths URL-encoded; a literal "+" is escaped first so decoding keeps it.
    decoded = F.url_decode(F.regexp_replace(F.col("_path"), r"\+", "%2B"))
    splits = splits.withColumn("file_name", F.substring(decoded, prefix_len, 1 << 30))
    joined = positioned.join(splits, ["_path", "_split"])
    return joined.select(
        "file_name",
        (F.col("_before") + F.col("_row") - F.col("_first_row") + 1).cast("int").alias("line_no"),
        *[c for c in positioned.columns if c not in ("_path", "_split", "_row")],
    )


def read_landing_lines(spark: SparkSession, root: str) -> DataFrame:
    """Batch read of every line under a landing folder (see :func:`number_lines`)."""
    positioned = with_file_position(landing_reader(spark).load(root))
    return number_lines(materialize(positioned, "landing-lines"), fs.qualify(spark, root))
