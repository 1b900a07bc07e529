"""Toxicity severity scoring using cumulative-link ordinal regression on sparse word counts.

A shared weight vector gives each document a latent score ``s``, and ordered thresholds map it to
grades: ``P(grade > k) = sigmoid(s - thresholds[k])``. Grade 0 is clean.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import with_struct_fields
from tillstream.llm.learning import Adam, collect_examples, labelled_sample, sigmoid
from tillstream.llm.tasks import as_struct, count_by_label, map_texts
from tillstream.llm.text import Ragged, SparseRows, folded_alphabet, words

_HASH_BITS = 22

# Critical value of the G-test at a significance level of about 0.001.
_MIN_ASSOCIATION = 10.8

_TRAINING_STEPS = 600
_LASSO_PENALTY = 0.5

_SCORE_SCHEMA = (
    "toxic boolean, toxic_probability double, expected_severity double, grade int"
)


@dataclass(frozen=True)
class TermCounts:
    """Per-document counts of the model's terms, along with each document's total word count."""

    uses: SparseRows
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: list[str], terms: np.ndarray) -> "TermCounts":
        hashes = words(texts, folded_alphabet())
        counts = SparseRows.counting([hashes], _HASH_BITS)
        is_term = np.isin(counts.columns.values, terms, kind="table")
        matched = counts.columns.where(is_term)
        columns = Ragged(np.searchsorted(terms, matched.values), matched.offsets)
        return cls(SparseRows(columns, counts.values[is_term]), hashes.lengths)

    def features(self) -> SparseRows:
        """Return log counts, normalized by length because long texts have more chance matches."""
        length_norm = np.log(np.e + self.n_words / 100)[self.uses.columns.rows]
        return SparseRows(self.uses.columns, np.log1p(self.uses.values) / length_norm)


@dataclass(frozen=True)
class ToxicityModel:
    terms: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def exceedances(self, texts: list[str]) -> np.ndarray:
        """Return ``P(grade > k)`` for each text and each threshold ``k``."""
        latent = TermCounts.of(texts, self.terms).features().times(self.weights)
        return sigmoid(latent[:, None] - self.thresholds)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "grade",
    split_flag_into: int = 1,
    max_labelled_rows: int = 50_000,
    max_terms: int = 1024,
) -> ToxicityModel:
    """Fit a model to the grades 0, 1, 2, ... in ``label_col``, sampling up to ``max_labelled_rows``.

    The features are the ``max_terms`` hashed words most associated with a grade above 0. Only their
    counts are collected to the driver. For binary labels, ``split_flag_into`` bins the positive
    documents into that many grades by their weighted counts of predictive terms. Rows with a null
    id or label are ignored, and negative grades are clipped to 0. A model trained without toxic
    examples predicts every document as clean.
    """
    sample = labelled_sample(docs, labels, label_col, max_labelled_rows)
    terms = _select_associated_terms(sample, max_terms)

    def count_terms(texts: list[str]) -> pa.Array:
        counts = TermCounts.of(texts, terms)
        freqs = Ragged(counts.uses.values, counts.uses.columns.offsets)
        return as_struct(
            terms=counts.uses.columns.to_arrow(),
            times=freqs.to_arrow(),
            n_words=counts.n_words,
        )

    schema = "terms array<long>, times array<long>, n_words long"
    examples, grades = collect_examples(
        sample, map_texts(docs.sparkSession, "text", count_terms, schema)
    )
    columns, freqs = (
        Ragged.from_arrow(examples.field(name)) for name in ("terms", "times")
    )
    counts = TermCounts(
        SparseRows(columns, freqs.values), examples.field("n_words").to_numpy()
    )

    grades = np.maximum(grades, 0)
    weights, thresholds = fit_cumulative_link(counts.features(), grades, len(terms))
    if split_flag_into > 1 and grades.any():
        toxic_scores = counts.uses.times(weights)[grades > 0]
        bin_edges = np.quantile(
            toxic_scores, np.arange(1, split_flag_into) / split_flag_into
        )
        grades[grades > 0] = 1 + np.searchsorted(bin_edges, toxic_scores)
        weights, thresholds = fit_cumulative_link(counts.features(), grades, len(terms))
    return ToxicityModel(terms, weights, thresholds)


def grade_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add toxicity score columns to every row, based only on its full ``text``.

    ``expected_severity`` is the mean predicted grade and ``grade`` is the median.
    ``toxic_probability`` is ``P(grade > 0)``, and ``toxic`` is true when that exceeds 0.5. Null or
    empty text gets the lowest scores, as does any text containing none of the model's terms.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        exceedance_probs = model.exceedances(texts)
        return as_struct(
            toxic=exceedance_probs[:, 0] > 0.5,
            toxic_probability=exceedance_probs[:, 0],
            expected_severity=exceedance_probs.sum(axis=1),
            grade=(exceedance_probs > 0.5).sum(axis=1, dtype=np.int32),
        )

    return with_struct_fields(
        docs, map_texts(docs.sparkSession, "text", score_batch, _SCORE_SCHEMA)
    )


def fit_cumulative_link(
    features: SparseRows, grades: np.ndarray, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and ascending thresholds by maximum likelihood with a lasso penalty.

    Weights are constrained to be non-negative so that benign words cannot offset toxic ones.
    """
    weights = np.zeros(n_features)
    if not grades.any():
        return weights, np.array([np.inf])
    n_grades = grades.max() + 1
    rows = features.columns.rows
    gaps = np.ones(n_grades - 1)
    optimizer = Adam((weights, gaps))
    for learning_rate in np.linspace(0.4, 0.005, _TRAINING_STEPS):
        bounds = np.concatenate(([-np.inf], np.cumsum(gaps), [np.inf]))
        latent = features.times(weights)
        p_below = sigmoid(bounds[grades] - latent)
        p_above = sigmoid(latent - bounds[grades + 1])
        # P(grade) = (1 - p_below) * (1 - p_above) * (1 - exp(-width of the grade's interval)).
        width_grad = (1 / np.expm1(np.diff(bounds)))[grades]
        threshold_grad = (
            np.bincount(grades, p_below + width_grad, n_grades)[1:]
            - np.bincount(grades, p_above + width_grad, n_grades)[:-1]
        )
        entry_grad = (p_above - p_below)[rows] * features.values
        weight_grad = (
            np.bincount(features.columns.values, entry_grad, n_features)
            + _LASSO_PENALTY
        )
        optimizer.step(
            (weight_grad, np.cumsum(threshold_grad[::-1])[::-1]), learning_rate
        )
        np.maximum(weights, 0, out=weights)
        np.maximum(gaps[1:], 0.01, out=gaps[1:])
    return weights, np.cumsum(gaps)


def _select_associated_terms(sample: DataFrame, max_terms: int) -> np.ndarray:
    """Return sorted hashes of the words significantly more common in toxic documents (G-test)."""

    def update_counts(table: np.ndarray, texts: list[str]) -> None:
        word_counts = SparseRows.counting([words(texts, folded_alphabet())], _HASH_BITS)
        np.add.at(table, word_counts.columns.values, 1)
        table[-1] += len(texts)

    binarized = sample.withColumn(
        "label", F.when(F.col("label") > 0, "toxic").otherwise("clean")
    )
    counts = count_by_label(binarized, (1 << _HASH_BITS) + 1, update_counts)
    terms = np.flatnonzero(counts["toxic"][:-1] > 1)
    doc_freqs = np.array([counts["toxic"][terms], counts["clean"][terms]])
    class_sizes = np.array([counts["toxic"][-1:], counts["clean"][-1:]])
    observed = np.array([doc_freqs, class_sizes - doc_freqs])
    expected = (
        observed.sum(axis=1, keepdims=True) * class_sizes / max(class_sizes.sum(), 1)
    )
    log_ratio = np.log(np.maximum(observed, 1) / np.maximum(expected, 1e-9))
    g_statistic = (
        2 * (observed * log_ratio).sum(axis=(0, 1)) * (doc_freqs[0] > expected[0, 0])
    )
    top_indices = np.argsort(-g_statistic, kind="stable")[:max_terms]
    return np.sort(terms[top_indices[g_statistic[top_indices] >= _MIN_ASSOCIATION]])
