"""Running aggregates over sequences too large for a single task.

A window function processes an entire sequence in one task, whether that is all batches, one topic
partition or one hot customer. This module uses a parallel prefix scan instead: it splits the
sequence into blocks of adjacent positions, aggregates each block to one row, derives each block's
initial values from those rows, and then processes the blocks in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillstream.functions import money


@dataclass(frozen=True)
class Running:
    """A running aggregate through the current position, or excluding it if ``before`` is set.

    ``combine`` aggregates a column, in a group or over a window, and must also be able to merge
    its own partial results. Aggregating zero rows yields null.
    """

    combine: Callable[[str, WindowSpec | None], Column]
    value: Column | str
    before: bool = False

    @classmethod
    def total(cls, value: Column | str, before: bool = False) -> "Running":
        return cls(partial(_apply_aggregate, F.sum), value, before)

    @classmethod
    def amount(cls, value: Column | str, before: bool = False) -> "Running":
        """Return a running sum of monetary amounts."""
        return cls(money.total, value, before)

    @classmethod
    def highest(cls, value: Column | str, before: bool = False) -> "Running":
        return cls(partial(_apply_aggregate, F.max), value, before)

    @classmethod
    def lowest(cls, value: Column | str, before: bool = False) -> "Running":
        return cls(partial(_apply_aggregate, F.min), value, before)

    @classmethod
    def previous(cls, value: Column | str) -> "Running":
        """Select the value at the nearest preceding position, which must have only one row."""
        latest_value = partial(
            _apply_aggregate, lambda values: F.max_by(values, "_position")
        )
        return cls(latest_value, value, before=True)


def _apply_aggregate(
    function: Callable[[str], Column], values: str, over: WindowSpec | None
) -> Column:
    return function(values) if over is None else function(values).over(over)


def with_running_aggregates(
    df: DataFrame,
    position: Column | str,
    aggregates: Mapping[str, Running],
    by: Sequence[str] = (),
    block_bits: Sequence[int] = (10,),
) -> DataFrame:
    """Add running ``aggregates``, ordered by an integer ``position`` within each ``by`` group.

    Positions must not be null. Rows with the same position get the same results and are processed
    in the same task, so pre-aggregate if many rows could share a position.

    A block spans ``2 ** block_bits[0]`` positions. Each additional entry groups the blocks
    recursively, for sequences where even one row per block is too much for a single task.
    """
    input_columns = {
        name: _as_column(aggregate.value) for name, aggregate in aggregates.items()
    }
    with_inputs = df.withColumns(
        {**input_columns, "_position": _as_column(position).cast("long")}
    )
    return _accumulate_by_block(with_inputs, aggregates, list(by), block_bits).drop(
        "_position"
    )


def _accumulate_by_block(
    df: DataFrame,
    aggregates: Mapping[str, Running],
    by: list[str],
    block_bits: Sequence[int],
) -> DataFrame:
    if not block_bits:
        return _accumulate_over_window(df, aggregates, by)
    bits, *remaining_bits = block_bits
    block_id = F.shiftright("_position", bits)

    # Pass the other columns through only so that both branches require the same input. Spark
    # can then reuse the upstream shuffle exchange instead of scanning the source twice.
    passthrough_columns = [
        name for name in df.columns if name not in (*by, *aggregates, "_position")
    ]
    block_summaries = df.groupBy(*by, block_id.alias("_position")).agg(
        *[
            aggregate.combine(name, None).alias(name)
            for name, aggregate in aggregates.items()
        ],
        *[F.first(name).alias(name) for name in passthrough_columns],
    )
    exclusive_aggregates = {
        name: replace(aggregate, before=True) for name, aggregate in aggregates.items()
    }
    block_prefixes = _accumulate_by_block(
        block_summaries, exclusive_aggregates, by, remaining_bits
    ).withColumns(
        {"_block": F.col("_position"), "_position": F.shiftleft("_position", bits) - 1}
    )
    with_prefixes = df.withColumn("_block", block_id).unionByName(block_prefixes)
    accumulated = _accumulate_over_window(with_prefixes, aggregates, [*by, "_block"])
    # Use null-safe equality, or Spark would infer a not-null filter on only one branch's input.
    return accumulated.where(block_id.eqNullSafe(F.col("_block"))).drop("_block")


def _accumulate_over_window(
    df: DataFrame, aggregates: Mapping[str, Running], by: list[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy("_position")
    columns = {}
    for name, aggregate in aggregates.items():
        running_window = window.rangeBetween(
            Window.unboundedPreceding, -1 if aggregate.before else 0
        )
        columns[name] = aggregate.combine(name, running_window)
    return df.withColumns(columns)


def _as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
