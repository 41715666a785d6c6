import pytest

import corpus_pipeline
from tests.llm.texts import no_documents, odd_documents

DOCUMENTS = ("doc_id", "text", "lang", "source", "n_chars")


@pytest.mark.parametrize("make", [odd_documents, no_documents])
def test_stages_run_on_odd_and_empty_tables(spark, sf0001, make):
    docs = make(spark)
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, sf0001))
        assert docs.columns == make(spark).columns
        assert docs.count() <= before
        before = docs.count()
    assert before > 40 or make is no_documents
    assert corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).count() >= before


def test_run_packs_what_the_stages_keep(spark, sf0001):
    packed = corpus_pipeline.run(spark, sf0001)
    kept = packed.select("doc_id").distinct().count()
    assert 0 < kept < spark.read.parquet(f"{sf0001}/documents.parquet").count()
