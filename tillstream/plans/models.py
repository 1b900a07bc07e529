"""Queries that fit a model to the stored events and apply it."""

from pyspark.sql import DataFrame, SparkSession

from tillstream.functions.money import cast_money_columns_to_double
from tillstream.models.clusters import cluster_customers
from tillstream.models.forecast import forecast_revenue
from tillstream.models.price_bands import fit_price_bands
from tillstream.models.recommendations import recommend_and_backtest
from tillstream.models.segments import classify_segments
from tillstream.plans.inputs import read_dated_purchases, read_purchases
from tillstream.sources.tables import read_table


def price_band_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price band per category by iteratively removing outliers until none remain."""
    return fit_price_bands(read_table(spark, data_dir, "purchase_events"))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three customer clusters on purchase behaviour to compare with the recorded segments."""
    return cluster_customers(read_purchases(spark, data_dir))


def segment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recorded segment and the segment predicted from their purchases."""
    return classify_segments(read_table(spark, data_dir, "purchase_events"))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily revenue per known category one week ahead and backtest on the last week."""
    categories = read_table(spark, data_dir, "price_bands")
    return cast_money_columns_to_double(
        forecast_revenue(read_dated_purchases(spark, data_dir), categories)
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten previously unpurchased products per customer and backtest on the last week."""
    return recommend_and_backtest(read_dated_purchases(spark, data_dir))
