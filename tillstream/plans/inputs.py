"""Shared query inputs."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillstream.operators.events import as_dated_purchases, as_purchases
from tillstream.sources.tables import read_table

# A fixed report time keeps reruns deterministic. Pass None to a query to use the current time.
REPORT_TIME = datetime(2026, 4, 6, tzinfo=UTC)


def read_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_purchases(read_table(spark, data_dir, "purchase_events"))


def read_dated_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_dated_purchases(read_table(spark, data_dir, "purchase_events"))
