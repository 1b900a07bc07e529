"""Exact per-group ranks and quantiles that avoid shuffling an entire group to one task."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), Spark applies the
    limit before the shuffle, so each task emits at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(F.col(rank_col) <= limit)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group according to ``order_by``, with all its columns."""
    return top_per_group(df, group_cols, order_by, 1, "_rank").drop("_rank")


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    bucket_width: int,
) -> DataFrame:
    """Return one row per group with non-null values, with a column for each entry in ``quantiles``.

    Uses the nearest-rank method: quantile q of n sorted non-null values is the value at rank
    ceil(q * n). A histogram locates the bucket containing that rank, and only that bucket's
    distinct values are sorted. ``bucket_width`` affects performance, not the result.
    """
    value_counts = df.groupBy(*group_cols, value_col).agg(
        F.count(value_col).alias("_count")
    )
    value_counts = value_counts.withColumn(
        "_bucket", F.floor(F.col(value_col).cast("double") / bucket_width)
    )

    group_window = Window.partitionBy(*group_cols)
    histogram = value_counts.groupBy(*group_cols, "_bucket").agg(
        F.sum("_count").alias("_count")
    )
    histogram = histogram.withColumns(
        {
            "_size": F.sum("_count").over(group_window),
            "_below": F.sum("_count").over(group_window.orderBy("_bucket"))
            - F.col("_count"),
        }
    )
    ranks_in_bucket = [
        F.struct(
            F.lit(name).alias("_name"),
            (_quantile_rank(quantile) - F.col("_below")).alias("_place"),
        )
        for name, quantile in quantiles.items()
    ]
    targets = histogram.select("*", F.inline(F.array(*ranks_in_bucket)))
    targets = targets.where(F.col("_place").between(1, F.col("_count")))

    # A struct join key is never null, so null groups match and Spark infers no null filter. Both
    # uses of value_counts therefore have the same plan, and Spark computes it only once.
    join_key = F.struct(*group_cols, "_bucket").alias("_cell")
    candidates = value_counts.select("*", join_key).join(
        targets.select(join_key, "_name", "_place"), "_cell"
    )
    running_count = F.sum("_count").over(
        Window.partitionBy(*group_cols, "_bucket", "_name").orderBy(value_col)
    )
    at_or_above_rank = candidates.withColumn("_reached", running_count).where(
        "_reached >= _place"
    )
    return at_or_above_rank.groupBy(*group_cols).agg(
        *[
            F.min(F.when(F.col("_name") == name, F.col(value_col))).alias(name)
            for name in quantiles
        ]
    )


def _quantile_rank(quantile: float) -> Column:
    # Use Decimal: in floating point, 0.07 * 100 is slightly above 7 and would round up to 8.
    fractional_rank = F.col("_size") * F.lit(Decimal(str(quantile)))
    return F.greatest(F.ceil(fractional_rank).cast("long"), F.lit(1))
