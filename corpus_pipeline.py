"""From raw documents to packed training sequences: a pipeline of five stages over the documents table.

Each stage takes (spark, docs, tables_dir) and works on all that the stage before it kept.  Its result is
written and read again before the next stage starts, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, language_id, packing, repeats, simhash_dedup
from strata.operators.ranking import materialize


def identified(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language can be told; those that identification rejects go."""
    model = language_id.train_language_model(docs)
    marked = language_id.identify_language(docs.withColumn("_text", F.col("text")), model, "_text", [*docs.columns])
    return marked.where(~F.col("rejected")).select(*docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle=3, distance=2)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the 200-byte strings that occur elsewhere too; documents of which nothing is left go."""
    cut = repeats.remove_repeats(docs, 200)
    return cut.where(F.trim("text") != "").withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenized documents packed into sequences of 2048 tokens, one row per piece."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", identified),
    ("near-duplicate removal", distinct),
    ("repeat removal", without_repeats),
    ("benchmark decontamination", decontaminated),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents of ``tables_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
