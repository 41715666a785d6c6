"""Gold customer counts kept by what each batch changes, with a report of who joined, moved and left.

One small row per account holds its latest event.  What a batch changed follows from these rows and its own events, and the
counts per country from the counts before and these flows, so no run counts all accounts again.

Batches that wait are applied together, so that the rows per account are read and written once for all of them; every batch
still has its own flows and its own version of gold.  This takes three steps: report, gold, accounts.  A run that was stopped
goes on after the last batch that gold holds; the report of a batch is replaced, never added to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import schemas
from strata.plans.layout import Layout
from strata.sources.sinks import WRITERS, committed_tag, merge_table, overwrite_table, write_partitions
from strata.sources.tables import read_table_or_empty

_LATEST = ("at", "change_seq", "deleted", "country")
FLOWS = ("joined", "moved_in", "moved_out", "closed")


def _events(versions: DataFrame, markers: DataFrame) -> DataFrame:
    """Versions and delete markers as events; on equal times and numbers the marker is the later one."""
    changed = versions.select("id", F.col("updated_at").alias("at"), "change_seq", F.lit(False).alias("deleted"), "country", "batch_id")
    closed = markers.select("id", F.col("deleted_at").alias("at"), "change_seq", F.lit(True).alias("deleted"), F.lit(None).cast("string").alias("country"), "batch_id")
    return changed.unionByName(closed)


def _latest(current: DataFrame, events: DataFrame) -> DataFrame:
    both = current.unionByName(events.select(*current.columns))
    return both.groupBy("id").agg(F.max(F.struct(*_LATEST)).alias("now")).select("id", "now.*")


def _changed(state: DataFrame, events: DataFrame) -> DataFrame:
    """What every account was before and after each batch that has events of it."""
    latest = F.struct(*_LATEST)
    own = events.groupBy("id", "batch_id").agg(F.max(latest).alias("event"))
    rows = own.unionByName(state.select("id", F.lit(None).cast("long").alias("batch_id"), latest.alias("event")))
    # The stored row has no batch and comes first.
    by_id = Window.partitionBy("id").orderBy(F.col("batch_id").asc_nulls_first())
    after = rows.select("id", "batch_id", F.max("event").over(by_id.rowsBetween(Window.unboundedPreceding, 0)).alias("now"))
    return after.withColumn("old", F.lag("now").over(by_id)).where(F.col("batch_id").isNotNull()).select(
        "batch_id", "now.deleted", "now.country", F.coalesce(~F.col("old.deleted"), F.lit(False)).alias("was_customer"), F.col("old.country").alias("was_country")
    )


def _flows(changed: DataFrame) -> DataFrame:
    """Per batch and country how many of the changed accounts joined, moved in, moved out and closed."""
    was, now = F.col("was_customer"), ~F.col("deleted")
    stayed = F.col("country").eqNullSafe(F.col("was_country"))
    kinds = {"joined": ~was & now, "moved_in": was & now & ~stayed, "moved_out": was & now & ~stayed, "closed": was & ~now}

    def side(country: str, own: set[str]) -> DataFrame:
        return changed.select("batch_id", F.col(country).alias("country"), *[(k if n in own else F.lit(False)).alias(n) for n, k in kinds.items()])

    both = side("country", {"joined", "moved_in"}).unionByName(side("was_country", {"moved_out", "closed"}))
    some = F.greatest(*FLOWS)
    return both.where(some).groupBy("batch_id", "country").agg(*[F.count_if(F.col(c)).alias(c) for c in FLOWS])


def _in_turn(before: DataFrame, report: DataFrame, batches: Sequence[int]) -> DataFrame:
    """The counts per country after each of the batches: those of a country hold until a batch changes them."""
    numbered = F.broadcast(before.sparkSession.createDataFrame(list(enumerate(batches, 1)), "n int, batch_id long"))
    found = before.select("country", "customers", F.lit(0).alias("n")).unionByName(report.join(numbered, "batch_id").select("country", "customers", "n"))
    until = F.lead("n", 1, len(batches) + 1).over(Window.partitionBy("country").orderBy("n"))
    held = found.withColumns({"until": until, "n": F.greatest("n", F.lit(1))}).where((F.col("customers") > 0) & (F.col("n") < F.col("until")))
    return held.select("country", "customers", F.explode(F.sequence("n", F.col("until") - 1)).alias("n")).join(numbered, "n").drop("n")


def apply_batches(spark: SparkSession, layout: Layout, batches: Sequence[int], versions: DataFrame, markers: DataFrame) -> None:
    """Apply the account versions and delete markers of ``batches``, which ascend from call to call; a repeated batch changes nothing."""
    counted, applied = (committed_tag(spark, path) for path in (layout.gold, layout.account_state))
    batches = [b for b in batches if applied is None or b > applied]
    if not batches:
        return
    events = _events(versions, markers).where(F.col("batch_id").between(batches[0], batches[-1]))
    if new := [b for b in batches if counted is None or b > counted]:
        own = F.col("batch_id").between(new[0], new[-1])
        state = read_table_or_empty(spark, layout.account_state, schemas.ACCOUNT_LATEST, layout.fmt)
        before = read_table_or_empty(spark, layout.gold, schemas.GOLD_COUNTRY, layout.fmt)
        flows = _flows(_changed(state, events).where(own))
        change = F.col("joined") + F.col("moved_in") - F.col("moved_out") - F.col("closed")
        upto = F.sum(change).over(Window.partitionBy("country").orderBy("batch_id"))
        held = before.select(F.col("country").alias("_country"), F.col("customers").alias("_customers"))
        report = flows.withColumn("_change", upto).join(held, F.col("country").eqNullSafe(F.col("_country")), "left").select(
            "batch_id", "country", *FLOWS, (F.coalesce("_customers", F.lit(0)) + F.col("_change")).cast("long").alias("customers")
        )
        write_partitions(report.repartition(min(len(new), WRITERS), "batch_id"), layout.flows, "batch_id", layout.fmt)
        overwrite_table(_in_turn(before, read_flows(spark, layout).where(own), new), layout.gold, layout.fmt, in_turn=("batch_id", new))
    merge_table(events, layout.account_state, schemas.ACCOUNT_LATEST, ["id"], _latest, batches[-1], fmt=layout.fmt)


def apply_batch(spark: SparkSession, layout: Layout, batch_id: int, versions: DataFrame, markers: DataFrame) -> None:
    """Apply one batch; see :func:`apply_batches`."""
    apply_batches(spark, layout, [batch_id], versions, markers)


def read_flows(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table_or_empty(spark, layout.flows, schemas.CUSTOMER_FLOWS, layout.fmt)
