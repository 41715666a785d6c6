import random

from strata.llm import language_id, quality, subword
from tests.llm.texts import no_documents, odd_documents, prose


def test_languages_are_learned_and_texts_without_letters_rejected(spark):
    train, test = odd_documents(spark, 200, seed=1), odd_documents(spark, 100, seed=2)
    found = language_id.identify_language(test, language_id.train_language_model(train))
    assert found.columns == [*(c for c in test.columns if c != "score"), "lang_pred", "score", "rejected"]
    rows = found.collect()
    assert len(rows) == test.count()
    for r in rows:
        if not any(c.isalpha() for c in r.text or ""):
            assert (r.lang_pred, r.score, r.rejected) == ("und", 0.0, True)
        else:
            assert 0 < r.score <= 1
    told = [r.lang_pred == r.lang for r in rows if r.lang_pred != "und" and r.n_chars > 30]
    assert sum(told) >= 0.95 * len(told)


def test_a_rare_language_is_learned(spark):
    rng = random.Random(3)
    langs = ["xc" if i % 150 == 7 else rng.choice(["xa", "xb"]) for i in range(3000)]
    docs = spark.createDataFrame([(i, prose(rng, 40, lang), lang) for i, lang in enumerate(langs)], "doc_id long, text string, lang string")
    model = language_id.train_language_model(docs.where("doc_id < 2000"), rows=100)
    assert model.classes == ["xa", "xb", "xc"]
    found = language_id.identify_language(docs.where("doc_id >= 2000"), model).collect()
    rare = [r.lang_pred == "xc" for r in found if r.lang == "xc"]
    assert len(rare) > 5 and all(rare)
    assert sum(r.lang_pred == r.lang for r in found) > 0.98 * len(found)


def test_no_labelled_text_leaves_every_language_undetermined(spark):
    model = language_id.train_language_model(no_documents(spark))
    assert {r.lang_pred for r in language_id.identify_language(odd_documents(spark), model).collect()} == {"und"}
    assert language_id.identify_language(no_documents(spark), model).count() == 0


def test_quality_separates_held_out_texts(spark):
    rng = random.Random(4)

    # Made-up low-quality text: every word is followed by symbols.
    def text(good: bool) -> str:
        return prose(rng, 60) if good else " ".join(w + "###" for w in prose(rng, 60).split())

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0)) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2], 7) for r in rows[:200]] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    model = quality.train_quality_model(docs, labels)
    found = {r.doc_id: r for r in quality.score_quality(docs, model).collect()}
    assert all(found[i].predicted == good for i, _, good in rows[200:])
    odd = quality.score_quality(odd_documents(spark), model).collect()
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in odd)


def test_a_quality_model_without_labels_scores_one_half(spark):
    docs = odd_documents(spark)
    model = quality.train_quality_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert all(abs(r.score - 0.5) < 0.2 for r in quality.score_quality(docs, model).collect())


def test_training_happens_in_a_task_and_not_on_the_driver(spark, monkeypatch):
    def refused(*args):
        raise AssertionError("the driver trains")

    monkeypatch.setattr(subword, "train", refused)
    assert language_id.train_language_model(odd_documents(spark, 200)).classes == ["xa", "xb"]
