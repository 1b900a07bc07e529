"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillstream.session import session_options
from tillstream.sources.files import Folder, materialize

# Upstream shuffle files are no longer needed once a result is written to shared storage.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty(col_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, used as a join key to avoid shuffling or comparing it."""
    return F.substring(F.unhex(F.sha2(text_or_empty(), 256)), 1, 16)


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def temp_column_name() -> str:
    """Return a unique temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def join_by_text_digest(docs: DataFrame, lookup_df: DataFrame) -> tuple[DataFrame, str]:
    """Left join documents to ``lookup_df`` on the ``digest`` of their text.

    Return the joined DataFrame and the name of the struct column holding the matched row, which is
    null if there is no match. ``lookup_df`` should be materialized so that Spark can split skewed
    partitions caused by heavily duplicated texts.
    """
    digest_col = temp_column_name()
    match_col = temp_column_name()
    struct_df = lookup_df.select(
        F.col("digest").alias(digest_col), F.struct("*").alias(match_col)
    )
    return (
        docs.withColumn(digest_col, text_digest())
        .join(struct_df, digest_col, "left")
        .drop(digest_col),
        match_col,
    )


def store(df: DataFrame, folder: Folder | None = None) -> DataFrame:
    """Materialize an intermediate result to shared storage so that it survives executor loss."""
    with session_options(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, folder)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    count: int


def materialize_with_count(
    df: DataFrame, folder: Folder | None = None
) -> MaterializedTable:
    observation = Observation()
    materialized_df = store(df.observe(observation, F.count("*").alias("rows")), folder)
    return MaterializedTable(materialized_df, observation.get["rows"])
