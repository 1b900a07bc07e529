"""Language identification by multinomial naive Bayes over hashed character n-grams.

Fitting counts the n-grams of every labelled document. Prediction broadcasts the matrix of log
probabilities and multiplies each batch's sparse counts by it, so no text is ever shuffled.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import with_struct_fields, temp_column_name
from tillstream.llm.tasks import as_struct, count_by_label, map_texts
from tillstream.llm.text import (
    Ragged,
    SparseRows,
    hash_bucket,
    to_code_points,
    folded_alphabet,
    hash_ngrams,
)

UNDETERMINED = "und"

# Maximum of languages times hash buckets, which caps the broadcast matrix at 128 MB.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    longest_gram: int
    hash_bits: int

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        counts = SparseRows.counting(
            _char_ngrams(texts, self.longest_gram), self.hash_bits
        )
        log_joint = np.column_stack(
            [counts.times(row) for row in self.log_probabilities]
        )
        log_joint += self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        predictions = np.array(self.languages)[log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), posterior * has_letter


def fit_languages(
    docs: DataFrame, max_ngram: int = 3, hash_bits: int = 17, smoothing: float = 0.1
) -> LanguageModel:
    """Fit a model on the ``text`` of all documents with a non-null ``lang``.

    Rows are not deduplicated, and a null text counts only towards its language's prior. N-grams
    not seen in training do not affect predictions. Without labelled documents the model has no
    languages.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("label"), "text"
    ).dropna(subset="label")
    max_languages = MAX_MODEL_CELLS >> hash_bits
    doc_counts = dict(
        sorted(labelled_df.groupBy("label").count().take(max_languages + 1))
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"More than {max_languages} languages need fewer hash_bits")

    def count_ngrams(bucket_counts: np.ndarray, texts: list[str]) -> None:
        for hashes in _char_ngrams(texts, max_ngram):
            np.add.at(bucket_counts, hash_bucket(hashes.values, hash_bits), 1)

    ngram_counts = count_by_label(labelled_df, 1 << hash_bits, count_ngrams)
    seen_buckets = np.flatnonzero(sum(ngram_counts.values()))
    log_probabilities = np.zeros((len(doc_counts), 1 << hash_bits), np.float32)
    for row, language in zip(log_probabilities, doc_counts):
        smoothed = ngram_counts[language][seen_buckets] + smoothing
        row[seen_buckets] = np.log(smoothed / smoothed.sum())
    log_priors = np.log(
        [count / sum(doc_counts.values()) for count in doc_counts.values()]
    )
    return LanguageModel(
        tuple(doc_counts), log_priors, log_probabilities, max_ngram, hash_bits
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, predicted from each row's full ``text``.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first.
    """
    return with_struct_fields(docs, _prediction_column(docs, model))


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    accepted: Collection[str] | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Keep the rows, unchanged, in an ``accepted`` language with a score of at least ``min_score``.

    All of the model's languages are accepted by default. ``und`` is always rejected.
    """
    languages = sorted(
        set(model.languages if accepted is None else accepted) - {UNDETERMINED}
    )
    prediction_col = temp_column_name()
    is_accepted = F.col(prediction_col).lang_pred.isin(languages) & (
        F.col(prediction_col).score >= min_score
    )
    return (
        docs.withColumn(prediction_col, _prediction_column(docs, model))
        .where(is_accepted)
        .drop(prediction_col)
    )


def _prediction_column(docs: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_batch(texts: list[str]) -> pa.Array:
        languages, scores = broadcast_model.value.predict(texts)
        return as_struct(lang_pred=languages, score=scores)

    return map_texts(
        docs.sparkSession, "text", predict_batch, "lang_pred string, score double"
    )


def _char_ngrams(texts: list[str], max_ngram: int) -> list[Ragged]:
    """Hash lowercase character n-grams of each length, with one separator around every word."""
    code_points = to_code_points([f" {text} " for text in texts])
    case_folded = folded_alphabet().take(code_points.values)
    keep_mask = case_folded > 0
    keep_mask[1:] |= case_folded[:-1] > 0
    keep_mask[code_points.offsets[:-1]] = True
    normalized = Ragged(case_folded, code_points.offsets).where(keep_mask)
    return [
        hash_ngrams(normalized, range(length)) for length in range(1, max_ngram + 1)
    ]
