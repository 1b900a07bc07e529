"""Document quality classifier using random-indexing word vectors and a two-layer neural network.

Each word is assigned a sparse random index vector. Its word vector is the sum of the index vectors
of its context words across the corpus, so words with similar contexts get similar vectors. Each
document is represented by its pooled word vectors, which the network maps to a calibrated
probability.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.learning import Adam, collect_examples, labelled_sample, sigmoid
from tillstream.llm.tasks import count_by_label, map_texts
from tillstream.llm.text import (
    Ragged,
    SparseRows,
    hash_bucket,
    verbatim_alphabet,
    words,
)

# The non-zero entries of an index vector.
_INDEX_SIGNS = (1, -1, 1, -1)

_TRAINING_STEPS = 3000
_BATCH_ROWS = 128
_WEIGHT_DECAY = 1e-3
_CALIBRATION_FOLDS = 5
_TEMPERATURES = np.geomspace(0.25, 16, 121)


@dataclass(frozen=True)
class WordVectors:
    """L2-normalised vectors indexed by word hash; words with no context have a zero vector."""

    vectors: np.ndarray
    hash_bits: int

    @property
    def pooled_width(self) -> int:
        return 2 * self.vectors.shape[1] + 3

    def pool(self, texts: list[str]) -> np.ndarray:
        """Pool each text's word vectors into their mean, standard deviation and three statistics.

        The statistics are the L2 norm of the mean (lower for more varied text), the fraction of
        tokens that repeat the previous token, and ``log1p`` of the token count.
        """
        hashes = words(texts, verbatim_alphabet())
        counts = SparseRows.counting([hashes], self.hash_bits)
        term_freqs = Ragged(counts.values.astype(np.float32), counts.columns.offsets)
        pooled = np.zeros((len(texts), self.pooled_width), np.float32)
        for row, tokens, buckets, freqs in zip(
            pooled, hashes, counts.columns, term_freqs
        ):
            if num_tokens := len(tokens):
                vectors = self.vectors.take(buckets, axis=0)
                mean = freqs @ vectors / num_tokens
                std = np.sqrt(freqs @ (vectors - mean) ** 2 / num_tokens)
                repeat_ratio = np.count_nonzero(tokens[1:] == tokens[:-1]) / num_tokens
                stats = np.sqrt(mean @ mean), repeat_ratio, np.log1p(num_tokens)
                row[:] = np.concatenate((mean, std, stats))
        return pooled


@dataclass(frozen=True)
class Network:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a sigmoid output."""

    centre: np.ndarray
    scale: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def forward(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the standardised inputs, hidden activations and uncalibrated logits."""
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return inputs, hidden, hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(features)[2] / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    words: WordVectors
    network: Network


def fit_word_vectors(
    docs: DataFrame,
    dimensions: int = 64,
    window: int = 2,
    hash_bits: int = 15,
    seed: int = 0,
) -> WordVectors:
    """Fit word vectors by random indexing over the full ``text`` of every document.

    The context is ``window`` words on each side. Case and runs of punctuation are preserved because
    they help distinguish prose from low-quality text. The size of the result depends only on the
    parameters (8 MB by default).
    """
    rng = np.random.default_rng(seed)
    index_positions = rng.integers(
        dimensions, size=(len(_INDEX_SIGNS), 1 << hash_bits), dtype="i2"
    )

    def accumulate(acc: np.ndarray, texts: list[str]) -> None:
        hashes = words(texts, verbatim_alphabet())
        buckets = hash_bucket(hashes.values, hash_bits)
        row_ids = hashes.rows
        for distance in range(1, window + 1):
            same_doc = row_ids[distance:] == row_ids[:-distance]
            left = buckets[:-distance][same_doc]
            right = buckets[distance:][same_doc]
            for word, context in ((left, right), (right, left)):
                for positions, sign in zip(index_positions, _INDEX_SIGNS):
                    np.add.at(acc, word * dimensions + positions.take(context), sign)

    corpus = docs.select(F.lit("corpus").alias("label"), "text")
    sums = count_by_label(corpus, dimensions << hash_bits, accumulate)[
        "corpus"
    ].reshape(-1, dimensions)
    norms = np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1)
    return WordVectors((sums / norms).astype(np.float32), hash_bits)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_labelled_rows: int = 50_000,
    hidden_units: int = 32,
    word_vectors: WordVectors | None = None,
) -> QualityModel:
    """Train a binary quality classifier, with ``label_col`` > 0 as the positive class.

    Word vectors are fitted on all documents unless provided. The network is trained on a sample of
    at most ``max_labelled_rows`` labelled rows, collecting pooled vectors rather than text to the
    driver. Rows with a null id or label are excluded. With no labels, every score is 0.5.
    """
    spark = docs.sparkSession
    word_vectors = word_vectors or fit_word_vectors(docs)
    bc_vectors = spark.sparkContext.broadcast(word_vectors)
    dim = word_vectors.pooled_width

    def pool(texts: list[str]) -> pa.Array:
        return Ragged.of_lengths(
            bc_vectors.value.pool(texts).ravel(), [dim] * len(texts)
        ).to_arrow()

    sample = labelled_sample(docs, labels, label_col, max_labelled_rows)
    pooled, label_values = collect_examples(
        sample, map_texts(spark, "text", pool, "array<float>")
    )
    bc_vectors.unpersist()
    features = Ragged.from_arrow(pooled).values.reshape(-1, dim)
    return QualityModel(
        word_vectors, train_network(features, label_values > 0, hidden_units)
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if score >= ``threshold``).

    Every row is scored using only its full ``text``. Null or empty text is scored as an all-zero
    feature vector.
    """
    bc_model = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: list[str]) -> pa.Array:
        return pa.array(
            bc_model.value.network.probabilities(bc_model.value.words.pool(texts))
        )

    scored = docs.withColumn(
        "score", map_texts(docs.sparkSession, "text", score, "double")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def train_network(
    features: np.ndarray, targets: np.ndarray, hidden_units: int, seed: int = 0
) -> Network:
    """Minimise log loss on 80% of the examples and calibrate the temperature on the rest."""
    rng = np.random.default_rng(seed)
    num_examples, num_features = features.shape
    scaling_data = features if num_examples else np.zeros((1, num_features))
    weights = (
        rng.normal(0, num_features**-0.5, (num_features, hidden_units)),
        np.zeros(hidden_units),
        np.zeros(hidden_units),
        np.zeros(1),
    )
    network = Network(
        scaling_data.mean(axis=0), scaling_data.std(axis=0) + 1e-3, *weights
    )
    if not num_examples:
        return network

    calibration_mask = np.arange(1, num_examples + 1) % _CALIBRATION_FOLDS == 0
    train_indices = np.flatnonzero(~calibration_mask)
    optimiser = Adam(weights)
    for learning_rate in np.linspace(5e-3, 1e-4, _TRAINING_STEPS):
        batch = rng.choice(train_indices, _BATCH_ROWS)
        inputs, hidden, logits = network.forward(features[batch])
        errors = (sigmoid(logits) - targets[batch]) / _BATCH_ROWS
        hidden_errors = np.outer(errors, network.output_weights) * (hidden > 0)
        gradients = (
            inputs.T @ hidden_errors + _WEIGHT_DECAY * network.hidden_weights,
            hidden_errors.sum(axis=0),
            hidden.T @ errors + _WEIGHT_DECAY * network.output_weights,
            errors.sum(keepdims=True),
        )
        optimiser.step(gradients, learning_rate)
    logits = network.forward(features[calibration_mask])[2]
    return replace(
        network, temperature=best_temperature(logits, targets[calibration_mask])
    )


def best_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimises log loss on the scaled logits.

    Label smoothing prevents overconfidence on a small, perfectly classified calibration set.
    """
    if not len(logits):
        return 1.0
    smoothed_targets = (targets * len(targets) + 1) / (len(targets) + 2)
    scaled_logits = (logits / temperature for temperature in _TEMPERATURES)
    losses = [(np.logaddexp(0, z) - smoothed_targets * z).sum() for z in scaled_logits]
    return float(_TEMPERATURES[np.argmin(losses)])
