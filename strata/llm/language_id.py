"""Language identification by averaged subword embeddings, with calibrated rejection."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from strata.llm.common import with_text_columns
from strata.llm.subword import SubwordModel, fit, softmax

#: Documents the model is trained and calibrated on, at most (give or take the spread of a hashed sample).
SAMPLE_ROWS = 4000
UNDETERMINED = "und"
#: Share of correctly identified documents that rejection may cost.
REJECTED_SHARE = 0.001
_LETTER = re.compile(r"[^\W\d_]")


def train_language_model(labelled: DataFrame, label: str = "lang", rows: int = SAMPLE_ROWS) -> SubwordModel:
    """Learn the languages named in ``label`` from ``text``; rows without a label are left out.

    Held-out documents calibrate the model: a temperature makes its probabilities match how often it is
    right, and predictions less probable than nearly all correct ones are to be rejected.  Without labelled
    rows the model knows no language and every text is undetermined.
    """
    model, logits, truth = fit(labelled, label, None, rows)
    if len(truth):
        own = np.arange(len(truth))
        scales = np.geomspace(0.25, 8, 26)
        loss = [-np.log(softmax(logits / s)[own, truth] + 1e-12).mean() for s in scales]
        model.temperature = float(scales[int(np.argmin(loss))])
        calibrated = softmax(logits / model.temperature)
        right = calibrated.max(1)[calibrated.argmax(1) == truth]
        model.threshold = min(0.5, float(np.quantile(right, REJECTED_SHARE))) if len(right) else 0.0
    return model


def identify_language(docs: DataFrame, model: SubwordModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (the calibrated probability) and ``rejected`` to every row of ``docs``.

    Whole texts are read.  Null texts and texts without a letter are ``und`` with score 0 and are rejected,
    as are predictions below the model's threshold.  Existing columns of these names are replaced.
    """

    def predict(texts: list[bytes]) -> list:
        decoded = [t.decode("utf-8", "replace") for t in texts]
        if not model.classes:
            return [[UNDETERMINED] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        found = model.probabilities(decoded)
        known = np.array([_LETTER.search(t) is not None for t in decoded], bool)
        score = np.where(known, found.max(1), 0.0)
        names = [model.classes[k] if ok else UNDETERMINED for k, ok in zip(found.argmax(1), known, strict=True)]
        return [names, score, ~known | (score < model.threshold)]

    return with_text_columns(docs, text, "lang_pred string, score double, rejected boolean", predict, keep)
