"""Broadcast and salting helpers for joins on skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 32 << 20

# Salting spreads the rows of one key across at most this many tasks.
SALT_BUCKETS = 1024

# Regardless of table size, any key outside the N most frequent has less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's rows, serialized as JSON, fit in ``max_bytes``.

    Broadcasting avoids shuffling the other side of the join, however skewed its keys. A larger
    DataFrame is returned unchanged, for a shuffle join in which Spark splits skewed partitions.
    Measuring the size triggers a job, so materialize an expensive DataFrame first.
    """
    (size_bytes,) = lookup_df.agg(
        F.sum(F.octet_length(F.to_json(F.struct("*"))))
    ).first()
    return F.broadcast(lookup_df) if (size_bytes or 0) <= max_bytes else lookup_df


def find_hot_key_hashes(
    df: DataFrame, key_cols: Sequence[str], threshold: int
) -> list[int]:
    """Return the hashes of the most frequent non-null keys with more than ``threshold`` rows."""
    key_counts = (
        df.dropna(subset=list(key_cols))
        .groupBy(F.xxhash64(*key_cols).alias("hash"))
        .count()
    )
    hot_keys = key_counts.where(F.col("count") > threshold).orderBy(F.desc("count"))
    return [row.hash for row in hot_keys.take(_MAX_HOT_KEYS)]


def is_hot_key(key_cols: Sequence[str], hot_key_hashes: Sequence[int]) -> Column:
    """Return whether a row's key hash is among those from :func:`find_hot_key_hashes`."""
    return F.xxhash64(*key_cols).isin(list(hot_key_hashes))


def compute_salt(*id_cols: Column | str, num_buckets: int = SALT_BUCKETS) -> Column:
    """Compute a deterministic salt from columns that distinguish rows with the same key."""
    return F.pmod(F.xxhash64(*id_cols), F.lit(num_buckets))


def salted_join(
    salted_df: DataFrame,
    lookup_df: DataFrame,
    key_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join rows salted in ``lane`` to a one-row-per-key lookup that lists its salts in ``lanes``.

    Each lookup row is replicated only for the listed salts. A typical key therefore needs just a
    row or two, while a hot key is still spread across many tasks.
    """
    replicated = lookup_df.withColumn("lane", F.explode("lanes")).drop("lanes")
    return salted_df.join(replicated, [*key_cols, "lane"], how).drop("lane")
