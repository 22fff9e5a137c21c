"""Document quality classifier: an additive model over text metrics.

Training and scoring both take the output of ``measurements.add_text_metrics``, so they can run on
stored quality rule results without rereading the text. Scores depend only on the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.llm import additive_model, ragged
from ticklab.llm.additive_model import AdditiveModel, BoostingConfig
from ticklab.llm.frames import bounded_sample, apply_sliced_udf, materialize

FEATURES = {
    "log_words": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "line_length": "ln(1 + try_divide(n_words, n_lines))",
    "symbols_per_word": "try_divide(n_symbols, n_words)",
    "duplicate_line_share": "try_divide(n_dup_lines, n_lines)",
    "repeat_word_share": "try_divide(n_repeat_words, n_words)",
    "vocabulary_growth": "try_divide(ln(1 + n_distinct_words), ln(1 + n_words))",
    "letter_word_share": "try_divide(n_letter_words, n_words)",
    "short_word_share": "try_divide(n_short_words, n_words)",
    "letter_share": "try_divide(n_letters, word_chars)",
    "capital_share": "try_divide(n_capitals, n_letters)",
    "digit_share": "try_divide(n_digits, word_chars)",
    "stops_per_word": "try_divide(n_stops, n_words)",
    "exclamations_per_word": "try_divide(n_exclamations, n_words)",
}
"""Feature expressions, in the order the model indexes them. Division by zero yields zero."""

SAMPLE_ROWS = 100_000


def _feature_array() -> Column:
    return F.array(
        *(F.coalesce(F.expr(formula), F.lit(0.0)) for formula in FEATURES.values())
    )


def _to_feature_matrix(features: pa.ListArray) -> np.ndarray:
    return ragged.from_lists(features)[0].reshape(-1, len(FEATURES))


def train(
    metrics_df: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Fit the model on a hash-based sample of at most ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``. Null ids and labels other than 0 or 1 are ignored.
    Labels and documents are deduplicated; a document with both labels counts once for each class.
    With no labels, the model predicts 0.5 for every document.
    """
    valid_labels = (
        labels.where("quality IN (0, 1)").select("doc_id", "quality").distinct()
    )
    features_df = metrics_df.select("doc_id", _feature_array().alias("features"))
    examples = materialize(features_df.join(valid_labels, "doc_id").distinct())
    sample = bounded_sample(examples, sample_rows, *examples.frame.columns).toArrow()
    feature_matrix = _to_feature_matrix(sample["features"].combine_chunks())
    return additive_model.fit(
        feature_matrix, sample["quality"].to_numpy().astype(float), config
    )


def score(
    metrics_df: DataFrame, model: AdditiveModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (the probability of quality 1) and ``predicted`` (1 if ``score >= threshold``).

    Every row is scored, including duplicates and rows with a null id or text; null text is treated
    as empty. Existing output columns are overwritten, and empty input gives empty output.
    """

    def predict_proba(features: pa.ListArray) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(features)))

    scored = metrics_df.withColumn(
        "score", apply_sliced_udf(predict_proba, "double", _feature_array())
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
