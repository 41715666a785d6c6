"""The end-to-end pipeline: bronze ingest, silver refresh, gold aggregate, in one session.

Stages run in order and the first failure stops the run (its exception
propagates).  Each stage is idempotent, so a second run with no new source
rows writes no bronze, control or log rows and finds silver and gold current.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from strata import schemas
from strata.plans.bronze import CHUNK_SIZE, IngestPlan, read_committed_bronze, run_ingest
from strata.plans.gold import publish_gold
from strata.plans.layout import Layout
from strata.plans.silver import SilverRun, refresh_silver

# Ingested bronze has no change number; ids are unique per batch, so the later batch breaks time ties.
INGESTED_ORDER = ("updated_at", "batch_id")


@dataclass(frozen=True)
class PipelineRun:
    ingest: IngestPlan
    silver: SilverRun
    gold_published: bool


def run_pipeline(spark: SparkSession, source: DataFrame, root: str, chunk_size: int = CHUNK_SIZE, fmt: str = "parquet") -> PipelineRun:
    layout = Layout(root, fmt)
    ingest = run_ingest(spark, source, layout, chunk_size=chunk_size)
    silver = refresh_silver(spark, read_committed_bronze(spark, layout), layout, order=INGESTED_ORDER)
    gold = publish_gold(spark, layout, silver_schema=schemas.BRONZE_INGESTED)
    return PipelineRun(ingest, silver, gold)
