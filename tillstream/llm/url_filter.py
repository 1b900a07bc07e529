"""Rule-based URL filtering that falls back to character language models for unmatched URLs.

One variable-order Markov model is fitted to accepted URLs and one to rejected URLs. A URL's score
is its per-character log-likelihood ratio under the two models. Platt scaling converts that score
into the probability that the URL should be allowed.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.frames import with_struct_fields, text_or_empty
from tillstream.llm.learning import sigmoid
from tillstream.llm.tasks import count_by_label, map_texts
from tillstream.llm.text import Ragged, hash_bucket, to_code_points, mix64

ALLOW, BLOCK = "allow", "block"

# The model vocabulary; all other characters map to one unknown symbol. Newline is the padding
# symbol, and digits are normalized to 0 because the numbers in URLs are mostly arbitrary.
_URL_ALPHABET = "\n0" + string.ascii_lowercase + "-._~:/?#[]@!$&'()*+,;=%"
_VOCAB_SIZE = len(_URL_ALPHABET) + 1
_ASCII_TO_SYMBOL_ID = np.array(
    [
        _URL_ALPHABET.find("0" if char.isdigit() else char.lower()) + 1
        for char in map(chr, range(128))
    ]
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MarkovModel:
    """A Markov model with Witten-Bell interpolation over all context lengths up to the order.

    ``shares`` holds the probability mass of the symbols observed after a context, and ``escapes``
    holds the backoff weight given to the next shorter context. An unseen context backs off fully,
    so the effective order varies by character. Both are indexed by context length and hash.
    """

    shares: np.ndarray
    escapes: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "MarkovModel":
        n_distinct = np.maximum(np.count_nonzero(counts, axis=2), 1)
        normalizer = counts.sum(axis=2) + n_distinct
        return cls(
            (counts / normalizer[..., None]).astype(np.float32), n_distinct / normalizer
        )

    def log_probabilities(
        self, contexts: Sequence[np.ndarray], symbols: np.ndarray
    ) -> np.ndarray:
        probabilities = np.full(len(symbols), 1 / _VOCAB_SIZE)
        for shares, escapes, context in zip(self.shares, self.escapes, contexts):
            probabilities = shares[context, symbols] + escapes[context] * probabilities
        return np.log(probabilities)


@dataclass(frozen=True)
class UrlModel:
    accepted: MarkovModel
    rejected: MarkovModel
    order: int
    context_bits: int
    slope: float = 1.0
    intercept: float = 0.0

    def log_ratios(self, urls: list[str]) -> np.ndarray:
        """Return each URL's per-character log-likelihood ratio of accepted to rejected."""
        contexts, symbols = _extract_transitions(urls, self.order, self.context_bits)
        char_log_ratios = self.accepted.log_probabilities(contexts, symbols.values)
        char_log_ratios -= self.rejected.log_probabilities(contexts, symbols.values)
        return np.add.reduceat(char_log_ratios, symbols.offsets[:-1]) / symbols.lengths


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each URL's ``host``, ``path``, longest matching ``rule`` and that rule's ``verdict``.

    The host follows the first ``://``, with ASCII letters lowercased. Host and path are empty if
    ``url`` is null or lacks ``://``. Rule and verdict are null if no rule matches. Block rules take
    precedence over allow rules of equal length.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    rule_matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host.lower()}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
        )
    ]
    no_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    return with_struct_fields(
        pages.withColumns({"host": host, "path": path}),
        F.coalesce(*rule_matches, no_match),
    )


def fit_url_model(
    labelled_urls: DataFrame, order: int = 4, context_bits: int = 13
) -> UrlModel:
    """Fit a model to every ``url`` whose ``verdict`` is allow or block, without deduplicating.

    A fifth of the URLs, selected by hash, is held out for calibration. Model size depends only on
    ``order`` and ``context_bits`` (17 MB by default). With no examples, the model predicts 0.5.
    """
    examples = labelled_urls.select(
        F.col("verdict").cast("string").alias("label"),
        text_or_empty("url").alias("text"),
    ).where(F.col("label").isin(ALLOW, BLOCK))
    is_held_out = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    shape = (order + 1, 1 << context_bits, _VOCAB_SIZE)

    def update_counts(table: np.ndarray, urls: list[str]) -> None:
        contexts, symbols = _extract_transitions(urls, order, context_bits)
        for ngram_counts, context in zip(table.reshape(order + 1, -1), contexts):
            np.add.at(ngram_counts, context * _VOCAB_SIZE + symbols.values, 1)

    counts = count_by_label(
        examples.where(~is_held_out), int(np.prod(shape)), update_counts
    )
    chains = (
        MarkovModel.from_counts(counts[label].reshape(shape))
        for label in (ALLOW, BLOCK)
    )
    model = UrlModel(*chains, order, context_bits)

    # Each ratio is a mean of bounded logs, so rounding bounds the size of the collected histogram.
    ratio = F.round(_log_ratio(labelled_urls.sparkSession, "text", model), 3)
    histogram = (
        examples.where(is_held_out)
        .select(ratio.alias("ratio"), "label")
        .groupBy("ratio")
        .agg(*(F.count_if(F.col("label") == label) for label in (ALLOW, BLOCK)))
    )
    slope, intercept = _calibrate(
        *np.array(sorted(histogram.collect())).reshape(-1, 3).T
    )
    return replace(model, slope=slope, intercept=intercept)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the columns of :func:`apply_rules`, ``log_ratio`` and ``allow_probability`` to every row.

    A URL that matches no rule is allowed if its probability is at least ``min_probability``. If no
    ``model`` is given, one is fitted to the URLs that match a rule. Null URLs are treated as empty.
    """
    with_verdicts = apply_rules(pages, rules)
    model = model or fit_url_model(with_verdicts)
    logit = model.slope * F.col("log_ratio") + model.intercept
    model_verdict = F.when(
        F.col("allow_probability") >= min_probability, ALLOW
    ).otherwise(BLOCK)
    return (
        with_verdicts.withColumn(
            "log_ratio", _log_ratio(pages.sparkSession, "url", model)
        )
        .withColumn("allow_probability", 1 / (1 + F.exp(-logit)))
        .withColumn("verdict", F.coalesce("verdict", model_verdict))
    )


def _log_ratio(spark: SparkSession, url_col: str, model: UrlModel) -> Column:
    model_bc = spark.sparkContext.broadcast(model)
    return map_texts(
        spark, url_col, lambda urls: pa.array(model_bc.value.log_ratios(urls)), "double"
    )


def _extract_transitions(
    urls: list[str], order: int, bits: int
) -> tuple[list[np.ndarray], Ragged]:
    """Return context hashes of length 0 to ``order`` and each URL's symbols, with an end marker."""
    code_points = to_code_points(["\n" * order + url + "\n" for url in urls])
    padded = _ASCII_TO_SYMBOL_ID.take(code_points.values, mode="clip")
    positions = np.flatnonzero(
        np.arange(len(padded)) - code_points.offsets[code_points.rows] >= order
    )
    context_hash = np.zeros(len(positions), np.uint64)
    contexts = [hash_bucket(context_hash, bits)]
    for lag in range(1, order + 1):
        context_hash = mix64(context_hash + padded[positions - lag].view(np.uint64))
        contexts.append(hash_bucket(context_hash, bits))
    return contexts, Ragged.of_lengths(padded[positions], code_points.lengths - order)


def _calibrate(
    ratios: np.ndarray, allowed: np.ndarray, blocked: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept by Newton's method, using smoothed targets."""
    if not (allowed.sum() and blocked.sum()):
        return 1.0, 0.0
    bin_counts = allowed + blocked
    targets = allowed * (1 - 1 / (allowed.sum() + 2)) + blocked / (blocked.sum() + 2)
    design = np.column_stack((ratios, np.ones(len(ratios))))
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = sigmoid(design @ coefficients)
        hessian = (
            design.T * bin_counts * fitted * (1 - fitted)
        ) @ design + 1e-6 * np.eye(2)
        coefficients -= np.linalg.solve(
            hessian, design.T @ (bin_counts * fitted - targets)
        )
    return float(coefficients[0]), float(coefficients[1])
