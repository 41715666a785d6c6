"""Ready-made queries of the text operators: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    html_text,
    language_id,
    lm_scoring,
    neighbours,
    packing,
    quality,
    repeats,
    sharding,
    simhash_dedup,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _fold(folds: int):
    """The fold of a document, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; the model learns from the documents outside fold 2 of 4."""
    docs = _table(spark, tables_dir, "documents")
    model = language_id.train_language_model(docs.where(_fold(4) != 2))
    found = language_id.identify_language(docs, model, keep=["doc_id"])
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of every document; the model learns from labels outside fold 0 of 5."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").where(_fold(5) != 0)
    found = quality.score_quality(docs, quality.train_quality_model(docs, labels), keep=["doc_id"])
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 8 shards of equal row counts that hold the same mixture of sources."""
    docs = _table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    found = sharding.interleave_shards(rows, 8)
    return found.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents, tokenized and packed into sequences of 2048 tokens; one row per piece."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: SimHash over 3-word shingles, linked at 2 or fewer differing bits."""
    found = simhash_dedup.label_near_duplicates(_table(spark, tables_dir, "documents"), shingle=3, distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that also occur elsewhere, as a checksum with counts."""
    found = repeats.cut_repeats(_table(spark, tables_dir, "documents"), 200, keep=["doc_id"])
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every 20th embedding, by inner product."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item, their similarity and where it starts."""
    return decontamination.benchmark_passages(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the corpus makes every document: log-probabilities of all its tokens given both neighbours."""
    docs = _table(spark, tables_dir, "documents")
    return lm_scoring.score_documents(docs, lm_scoring.train_language_model(docs), keep=["doc_id"])


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, tables_dir, "pages"), keep=["page_id", "url"])


def distinct_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the one that stays of all with the same text, and how many there are."""
    return exact_dedup.mark_copies(_table(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in every order of applying them, and which labelled documents go."""
    docs = _table(spark, tables_dir, "documents")
    labels = _table(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    rules = filter_audit.text_rules(text)
    failing, audited = filter_audit.store_failing_ids(docs, rules, "E", text, {"part": F.coalesce("source", F.lit(""))})
    # Labels meet the ids, not the texts.
    labelled = audited.join(labels, "id", "left").select(
        "id", "part", F.col("quality").eqNullSafe(1).alias("good_lost"), F.col("toxic").eqNullSafe(1).alias("toxic_lost")
    )
    return filter_audit.audit_filters(failing, labelled, [*rules, "E"], lost=["good_lost", "toxic_lost"])
