"""Avoid evaluating an expensive expression more than once per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def prevent_filter_pushdown(expr: Column) -> Column:
    """Return the same value, wrapped so that downstream filters do not re-evaluate it.

    Predicate pushdown inlines the referenced column expressions into the filter, and Spark then
    evaluates them again for the rows that pass. Generators are never inlined, so the value is
    wrapped in a single-element array and exploded. Use this only as a top-level column, not
    nested in another expression.
    """
    return F.explode(F.array(expr))
