"""Named, ready-to-run queries over a data directory. Each is a function of ``(spark, data_dir)``.

A query reads its tables, applies operators, models or jobs, and casts money columns to double.
Intermediate output goes to scratch space in the shared directory, or to the new directory given by
``table`` if the query accepts one. Queries expressible in plain SQL are paired with a DuckDB
reference statement named ``<QUERY>_SQL``, and the tests check that their results match.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillstream.plans import (
    batches,
    customers,
    delivery,
    events,
    jobs,
    models,
    quality,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (
        jobs,
        streams,
        events,
        batches,
        sales,
        customers,
        quality,
        delivery,
        models,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
