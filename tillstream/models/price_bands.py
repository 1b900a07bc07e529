"""Price bands learned from the data by sigma clipping."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.money import finite_or_null
from tillstream.operators.joins import broadcast_if_small
from tillstream.sources.files import materialize


def fit_price_bands(events: DataFrame, max_deviations: float = 3.0) -> DataFrame:
    """Return each category's expected price range, using the ``price_bands`` table schema.

    Log prices more than ``max_deviations`` standard deviations from the mean are dropped
    iteratively until no outliers remain. Events are scanned once: each iteration uses a table of
    distinct prices and their counts, and processes only the categories that have not converged.
    """
    priced = events.where(
        F.isnotnull("product_category") & (finite_or_null(F.col("unit_price")) > 0)
    )
    price_counts = materialize(priced.groupBy("product_category", "unit_price").count())

    # The initial band includes every price, so the first iteration is not counted in ``rounds``.
    unconverged = price_counts.groupBy("product_category").agg(
        F.lit(-1).alias("rounds"),
        F.sum("count").alias("price_count"),
        F.avg(F.log("unit_price")).alias("centre"),
        F.lit(float("inf")).alias("reach"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
    )
    converged = []
    while not converged or not unconverged.isEmpty():
        bands = materialize(_trim_outliers(price_counts, unconverged, max_deviations))
        has_converged = _is_within_band("min_price") & _is_within_band("max_price")
        converged.append(bands.where(has_converged))
        unconverged = bands.where(~has_converged)

    return reduce(DataFrame.unionByName, converged).select(
        "product_category",
        "rounds",
        "kept_count",
        (F.col("price_count") - F.col("kept_count")).alias("dropped_count"),
        "min_price",
        "max_price",
        "mean_price",
    )


def _is_within_band(price_col: str) -> Column:
    return F.abs(F.log(price_col) - F.col("centre")) <= F.col("reach")


def _trim_outliers(
    price_counts: DataFrame, bands: DataFrame, max_deviations: float
) -> DataFrame:
    """Drop the prices outside each band and recompute the band from the remaining prices."""
    candidates = price_counts.join(broadcast_if_small(bands), "product_category")
    in_previous_range = F.col("unit_price").between(
        F.col("min_price"), F.col("max_price")
    )
    inliers = candidates.where(in_previous_range & _is_within_band("unit_price"))

    # Subtract the previous centre before squaring to avoid cancellation when the variance is small.
    weight = F.col("count")
    offset = F.log("unit_price") - F.col("centre")
    n = F.sum(weight)
    offset_sum = F.sum(weight * offset)
    variance = F.try_divide(
        F.sum(weight * offset * offset) - offset_sum * offset_sum / n, n - 1
    )
    has_variance = (F.min("unit_price") < F.max("unit_price")) & (variance > 0)
    return inliers.groupBy("product_category").agg(
        (F.first("rounds") + 1).alias("rounds"),
        F.first("price_count").alias("price_count"),
        (F.first("centre") + offset_sum / n).alias("centre"),
        F.when(has_variance, F.sqrt(variance) * max_deviations)
        .otherwise(float("inf"))
        .alias("reach"),
        n.alias("kept_count"),
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        (F.sum(weight * F.col("unit_price")) / n).alias("mean_price"),
    )
