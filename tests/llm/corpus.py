"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [None, "", " \n\t", "x", "12 + 34 = 46!", "\x00 😀 ẞİ 漢字かな   é"]


def prose(seed: int, n_words: int, letters: str = string.ascii_lowercase) -> str:
    """Generate a text of random words. Different seeds produce unrelated texts."""
    rng = random.Random(seed)
    words = (rng.choices(letters, k=rng.randint(3, 8)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_words(text: str, positions: Iterable[int], seed: int = 0) -> str:
    """Replace the words at the given positions with placeholders."""
    words = text.split(" ")
    for pos in positions:
        words[pos] = f"other{seed}at{pos}"
    return " ".join(words)


def make_docs_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_docs_df_with_ids(spark, list(enumerate(texts)))


def make_docs_df_with_ids(
    spark: SparkSession, rows: Sequence[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the given columns and ``odd.name``, each set to its own name, to test name collisions."""
    return df.withColumns({name: F.lit(name) for name in (*names, "odd.name")})


def conflicting_columns_preserved(rows: Iterable[Row], *names: str) -> bool:
    return all(row[name] == name for row in rows for name in (*names, "odd.name"))


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[Row]:
    """Collect rows in ascending key order, nulls first."""
    assert len(set(df.columns)) == len(df.columns)
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
