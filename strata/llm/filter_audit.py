"""How filters interact: what each removes in every order of applying them, and what others would have removed anyway.

Every filter has a table of the ids that fail it.  A document that fails a filter is removed by it unless a filter
applied earlier removed it already, so for each set of earlier filters a left-anti join of failing ids with those of the
earlier filters gives the removals, and a left-semi join the redundant failures.  Only documents that fail
something are joined.  What a filter removes depends on which filters came before it, not on their
order: five filters have 120 orders but only 80 such steps.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import join_groups
from strata.operators.ranking import materialize
from strata.session import scratch_path

_SPACE = r"[ \t-\r]+"


def text_rules(text: Column) -> dict[str, Column]:
    """What makes a text fail: few words, repeated words, many capitals, odd characters; no value is null."""
    words = F.array_remove(F.split(text, _SPACE), "")
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def store_failing_ids(
    docs: DataFrame, rules: Mapping[str, Column], repeats: str | None, text: Column, keep: Mapping[str, Column], key: str = "doc_id"
) -> tuple[DataFrame, DataFrame]:
    """Write one table of failing ids per filter, and return them with a table of all documents.

    ``rules`` are conditions on a row.  The filter named by ``repeats`` fails a document whose text a smaller id has
    too.  The first table holds ``id`` and ``filter``, the second ``id`` and the columns of ``keep``.
    """
    spark = docs.sparkSession
    failed = F.filter(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]), lambda x: x.isNotNull())
    rows = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), *[c.alias(n) for n, c in keep.items()], failed.alias("_failed"), F.sha2(text, 256).alias("_digest"))
    rows = materialize(rows, "audited")
    failing = rows.select("id", F.explode("_failed").alias("filter"))
    if repeats is not None:
        groups = rows.groupBy("_digest").agg(F.min("id").alias("_first"), F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
        copies = join_groups(rows, materialize(groups, "copied-texts"), ["_digest"], "_copies").where(F.col("id") > F.col("_first"))
        failing = failing.unionByName(copies.select("id", F.lit(repeats).alias("filter")))
    path = scratch_path(spark, "failing-ids")
    failing.write.partitionBy("filter").parquet(path)
    return spark.read.schema(failing.schema).parquet(path), rows.select("id", *keep)


def audit_filters(failing: DataFrame, docs: DataFrame, filters: Sequence[str], part: str = "part", lost: Sequence[str] = ()) -> DataFrame:
    """One row for every part, order of ``filters`` and step.

    Returns ``part``, ``filter_order``, ``step`` (from 1), ``kept`` (documents left after it), ``removed``, ``redundant``
    (failing, but removed earlier), ``unique_fails`` (failing this filter only), the removed documents where each flag
    of ``lost`` holds, and ``shapley``: what the filter removes, summed over all orders.

    ``failing`` and ``docs`` are what :func:`store_failing_ids` returns; ``docs`` may have got further flags since.  A part without failures has rows of zeros.
    Documents that share an id fail together: what one of them fails, all do.
    """
    sets = 1 << len(filters)
    number = F.element_at(F.create_map(*[x for i, f in enumerate(filters) for x in (F.lit(f), F.lit(i))]), F.col("filter"))
    fails = failing.select("id", number.alias("_filter")).distinct()
    bit = F.expr("shiftleft(1, _filter)")
    before = F.explode(F.filter(F.sequence(F.lit(0), F.lit(sets - 1)), lambda s: s.bitwiseAND(bit) == 0)).alias("_before")
    # Dealt by id first, so that an id is shuffled once and not once for each set of earlier filters.
    steps = docs.join(fails, "id").repartition("id").select("*", before)
    earlier = fails.select(F.col("id").alias("_id"), bit.alias("_earlier"))
    applied = (F.col("id") == F.col("_id")) & (F.col("_before").bitwiseAND(F.col("_earlier")) != 0)
    place = (F.col("_filter") * sets + F.col("_before")).alias("_place")
    none, count = F.lit(0).cast("long"), F.count(F.lit(1))
    removed = steps.join(earlier, applied, "left_anti").groupBy(part, place).agg(
        count.alias("removed"), none.alias("redundant"), *[F.count_if(F.col(c)).alias(c) for c in lost]
    )
    redundant = steps.join(earlier, applied, "left_semi").groupBy(part, place).agg(none.alias("removed"), count.alias("redundant"), *[none.alias(c) for c in lost])

    # Zeros for all places make the list of a part complete, so a step is found by its place.
    parts = docs.groupBy(part).agg(count.alias("_all"))
    names = ["removed", "redundant", *lost]
    zeros = parts.select(part, F.explode(F.sequence(F.lit(0), F.lit(len(filters) * sets - 1))).alias("_place"), *[none.alias(c) for c in names])
    counted = removed.unionByName(redundant).unionByName(zeros).groupBy(part, "_place").agg(*[F.sum(c).alias(c) for c in names])
    lists = counted.groupBy(part).agg(F.array_sort(F.collect_list(F.struct("_place", *names))).alias("_steps"))
    lists = lists.withColumnRenamed(part, "_part")
    found = parts.join(lists, F.col(part).eqNullSafe(F.col("_part")))

    def at(own: Column, earlier_ones: Column) -> Column:
        return F.get("_steps", own * sets + earlier_ones)

    # How many orders have a given set of filters before a filter; sets that hold the filter itself have no removals.
    ways = F.array(*[F.lit(math.factorial(s.bit_count()) * math.factorial(max(len(filters) - 1 - s.bit_count(), 0))) for s in range(sets)])
    over_orders = F.transform(
        F.sequence(F.lit(0), F.lit(len(filters) - 1)),
        lambda own: F.aggregate(F.sequence(F.lit(0), F.lit(sets - 1)), none, lambda a, s: a + at(own, s)["removed"] * F.get(ways, s)),
    )
    orders = F.explode(F.array(*[F.array(*map(F.lit, order)) for order in permutations(range(len(filters)))])).alias("_order")
    rows = found.select("*", over_orders.alias("_shapley")).select("*", orders).select("*", F.posexplode("_order").alias("_at", "_own"))
    start = F.struct(F.lit(0).alias("before"), F.col("_all").alias("left"))
    one = F.lit(1)

    def apply_next(state: Column, own: Column) -> Column:
        bits = F.call_function("shiftleft", one, own)
        return F.struct((state["before"] + bits).alias("before"), (state["left"] - at(own, state["before"])["removed"]).alias("left"))

    rows = rows.select("*", F.aggregate(F.slice("_order", 1, F.col("_at")), start, apply_next).alias("_state"))
    step, own = at(F.col("_own"), F.col("_state.before")), F.col("_own")
    others = F.lit(sets - 1) - F.call_function("shiftleft", one, own)
    letters = F.array(*map(F.lit, filters))
    return rows.select(
        part, F.array_join(F.transform("_order", lambda i: F.get(letters, i)), "").alias("filter_order"), (F.col("_at") + 1).alias("step"),
        (F.col("_state.left") - step["removed"]).alias("kept"), step["removed"].alias("removed"), step["redundant"].alias("redundant"),
        at(own, others)["removed"].alias("unique_fails"), *[step[c].alias(c) for c in lost], F.get("_shapley", own).alias("shapley"),
    )
