"""Input table readers. Each table is a ``<name>.parquet`` file or directory in ``data_dir``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillstream import schema
from tillstream.sources.files import Folder

SCHEMAS = {
    "purchase_events": schema.STORED_EVENT_SCHEMA,
    "pending_purchases": schema.PENDING_PURCHASE_SCHEMA,
    "topic_records": schema.TOPIC_RECORD_SCHEMA,
    "publish_log": schema.PUBLISH_LOG_SCHEMA,
    "consumer_offsets": schema.CONSUMER_COMMIT_SCHEMA,
    "price_bands": schema.PRICE_BAND_SCHEMA,
    "allowed_values": schema.ALLOWED_VALUE_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_parquet(spark, table_path(data_dir, name), SCHEMAS[name])


def stream_parquet(
    spark: SparkSession,
    path: str,
    table_schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet data from a directory (recursively) or from a single file."""
    source = Folder(spark, path)
    reader = spark.readStream.schema(table_schema).option("recursiveFileLookup", True)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if source.is_file():
        # The streaming source rejects a file path, but accepts a glob matching only that file.
        parent_dir, file_name = posixpath.split(source.path)
        return reader.parquet(f"{parent_dir}/{{{file_name}}}")
    return reader.parquet(source.path)
