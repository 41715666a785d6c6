"""Exact duplicates, found through an extendible-hash index of all distinct texts on shared files.

The index has one entry for each distinct text: its key (a 64-bit hash), its SHA-256, the largest id and the number
of its copies.  Copies are counted where they are read and only then shuffled, so a text that fills a third of the
table arrives as one row from each task.  Grouping compares whole texts, so different texts with the same key stay apart and are chained under it.

Keys lie in buckets, and a bucket is a range of keys.  The directory names the bucket of every range; where a
bucket holds too many entries it doubles, and the next bit of the keys splits that bucket.  Documents then find their
entry in the task that owns their bucket.  Everything runs in DataFrame operations.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import join_groups
from strata.operators.ranking import materialize

#: The directory has at most two to this power ranges of keys.
DIRECTORY_BITS = 16
#: Entries of a bucket, unless that takes more buckets than the directory has room for.
BUCKET_ENTRIES = 500


def fold_case(text: Column) -> Column:
    """The text with A to Z in lower case and all other characters as they are; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def _slot(key: Column) -> Column:
    """The range of keys that a key belongs to, from its leading bits."""
    return F.shiftrightunsigned(key, 64 - DIRECTORY_BITS)


def grow_directory(keys: DataFrame, capacity: int) -> DataFrame:
    """The bucket of every range of keys: ``slot`` and ``bucket``, the first slot of its bucket.

    All keys start in one bucket.  Each doubling of the directory splits the buckets that hold more than ``capacity`` of
    the ``key`` values, until none does or all bits are used.  The directory has 65,536 rows whatever the table's size.
    """
    depths = F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS - 1))).alias("depth")
    prefix = F.expr(f"shiftright(slot, {DIRECTORY_BITS} - depth)")
    held = keys.groupBy(_slot(F.col("key")).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    overfull = (
        held.select("slot", "n", depths).groupBy("depth", prefix.alias("prefix")).agg(F.sum("n").alias("n")).where(F.col("n") > capacity)
    )
    ranges = keys.sparkSession.range(1 << DIRECTORY_BITS).select(F.col("id").alias("slot"), depths).withColumn("prefix", prefix)
    # Every bucket that holds an overfull one is overfull too, so their number is how often a range was split.
    splits = ranges.join(overfull.withColumn("split", F.lit(1)), ["depth", "prefix"], "left").groupBy("slot").agg(F.count("split").alias("splits"))
    width = F.expr(f"{DIRECTORY_BITS} - cast(splits AS int)")
    return splits.select("slot", F.call_function("shiftleft", F.call_function("shiftright", "slot", width), width).alias("bucket"))


def index_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", hashed: Callable[[Column], Column] = F.xxhash64) -> tuple[DataFrame, DataFrame]:
    """Write the index of all distinct texts and its directory to shared files, and return both.

    The index holds ``bucket``, ``key``, ``digest``, ``keep_id`` and ``group_size``.
    """
    folded = docs.select(F.col(key).cast("long").alias("id"), fold_case(F.col(text)).alias("folded"))
    copies = folded.groupBy(hashed(F.col("folded")).alias("key"), "folded").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    entries = materialize(copies.select("key", F.sha2("folded", 256).alias("digest"), "keep_id", "group_size"), "text-entries")
    capacity = max(BUCKET_ENTRIES, entries.count() >> (DIRECTORY_BITS - 2))
    directory = materialize(grow_directory(entries, capacity), "text-directory")
    dealt = in_buckets(entries, directory).repartition("bucket").sortWithinPartitions("bucket", "key")
    return materialize(dealt, "text-index"), directory


def in_buckets(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add the ``bucket`` of each row's ``key``."""
    return rows.withColumn("slot", _slot(F.col("key"))).join(F.broadcast(directory), "slot").drop("slot")


def mark_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", hashed: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """For every row its ``doc_id``, the ``keep_id`` of its group of equal texts, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical after A to Z are put in lower case; null counts as empty.  The row with the
    largest id stays.  Rows that share this id all stay, and so do all rows of a group without any id.
    """
    index, directory = index_texts(docs, key, text, hashed)
    folded = docs.select(F.col(key).cast("long").alias("doc_id"), fold_case(F.col(text)).alias("folded"))
    asked = in_buckets(folded.select("doc_id", hashed(F.col("folded")).alias("key"), F.sha2("folded", 256).alias("digest")), directory)
    found = join_groups(asked, index, ["bucket", "key", "digest"], "group_size", owner="bucket")
    return found.select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256")
    )
