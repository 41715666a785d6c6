"""Proportional stratified interleaving: shards that all hold the same mixture of sources.

Rows are shuffled by a seeded hash within their source and take the rank they get there as a fraction of
the source's size, moved by a seeded offset of less than one row.  Sorted by that fraction, any stretch of rows holds every source in proportion; cutting
the order into equal parts gives the shards.  Ranks are counted in hash ranges, so a source with most of
the rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import ranked_in_groups, uniform

# Rows numbered by one task at a time, about.
_RANGE_ROWS = 5_000


def interleave_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id", seed: int = 7) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 without gaps) to every row.

    Shards differ by at most one row in size, and by at most one row in what they hold of a source beyond
    its share.  Rows with a null source form a source of their own.  Rows with equal keys are told apart by
    their other columns; full repeats are interchangeable.  Existing columns ``shard`` and ``slot`` are replaced.
    """
    rows = rows.drop("shard", "slot")
    total = rows.count()
    ranges = max(1, total // _RANGE_ROWS)
    others = [F.xxhash64(*rows.columns)]
    ranked = ranked_in_groups(rows, [source], uniform(key, seed=seed), [uniform(key, seed=seed), key, *others], ranges, "_rank", "_size")
    # Without an offset of its own, every source with one row would put it in the middle.
    part = ranked.withColumn("_part", (F.col("_rank") + uniform(source, seed=seed + 1)) / F.col("_size"))
    placed = ranked_in_groups(part, [], F.col("_part"), ["_part", source, key, *others], ranges, "_place")
    shard = F.expr(f"_place * {shards} div {total}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("_place") - first)
        .select(*rows.columns, "shard", "slot")
    )
