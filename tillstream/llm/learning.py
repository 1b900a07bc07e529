"""Shared classifier utilities: fold assignment, bounded training samples and gradient descent."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import store

_SAMPLING_BUCKETS = 1 << 40


def assign_fold(key_col: str, n_folds: int) -> Column:
    """Assign each row a fold by CRC-32 of its key as a string, so other tools can reproduce it."""
    return F.crc32(F.col(key_col).cast("string").cast("binary")) % n_folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` ids, sampled by id hash.

    Null ids and null labels are dropped. If an id has multiple labels, the highest is used.
    """
    labelled_ids = (
        labels.select("doc_id", F.col(label_col).cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
    )
    # Downsample first to keep the final sort small, regardless of the number of partitions.
    fraction = min(1.0, (2 * max_rows + 100) / max(labelled_ids.count(), 1))
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLING_BUCKETS))
    sampled_ids = store(
        labelled_ids.where(bucket < fraction * _SAMPLING_BUCKETS)
        .orderBy(bucket, "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(sampled_ids), "doc_id")


def collect_examples(
    sample_df: DataFrame, features: Column
) -> tuple[pa.Array, np.ndarray]:
    """Collect the features and labels of a :func:`labelled_sample`, one row per id, in id order."""
    examples = (
        sample_df.select("doc_id", "label", features.alias("features"))
        .groupBy("doc_id", "label")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    return examples["features"].combine_chunks(), examples["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer with per-parameter step sizes. Updates the parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(param) for param in parameters]
        self._squares = [np.zeros_like(param) for param in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for param, first_moment, second_moment, gradient in zip(
            self._parameters, self._means, self._squares, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
