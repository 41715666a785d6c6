"""Document quality by supervised subword embeddings: the probability that a text is worth keeping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.common import hashed_sample, with_text_columns
from strata.llm.subword import SubwordModel, fit

#: Labelled documents the model is trained on, at most (give or take the spread of a hashed sample).
SAMPLE_ROWS = 6000
#: Documents scoring at least this much are predicted good.
THRESHOLD = 0.3


def train_quality_model(
    docs: DataFrame, labels: DataFrame, label: str = "quality", key: str = "doc_id", rows: int = SAMPLE_ROWS
) -> SubwordModel:
    """Learn from the texts of ``docs`` whose ``key`` has a 0 or 1 in ``labels``; other labels are left out.

    The sample is drawn from the labels, so the documents are joined with a table of about ``rows`` keys.
    Without labelled rows every text scores one half.
    """
    usable = labels.select(F.col(key), F.col(label).alias("_label")).where(F.col("_label").isin(0, 1) & F.col(key).isNotNull())
    chosen = F.broadcast(hashed_sample(usable, key, rows))
    model, _, _ = fit(docs.select(key, "text").join(chosen, key), "_label", [0, 1], 2 * rows)
    return model


def score_quality(
    docs: DataFrame, model: SubwordModel, text: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1, higher is better) and ``predicted`` (1 from ``threshold`` on) to every row.

    Whole texts are read.  Null texts and texts without words get the score of the model's bias alone.
    Existing columns of these names are replaced.
    """

    def predict(texts: list[bytes]) -> list:
        good = model.probabilities([t.decode("utf-8", "replace") for t in texts])[:, 1]
        return [good, (good >= threshold).astype("int32")]

    return with_text_columns(docs, text, "score double, predicted int", predict, keep)
