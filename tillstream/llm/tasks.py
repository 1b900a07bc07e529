"""Helpers for processing text with numpy inside Spark tasks, in bounded-size chunks."""

import ctypes
import io
import sys
import zipfile
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache
from itertools import chain
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillstream
from tillstream.llm.text import Ragged
from tillstream.sources.files import work_folder

# Working memory is a small multiple of this or of the longest text, since texts are never split.
CHUNK_BYTES = 1 << 17
_ROW_BYTES = 64

_SLICE_CELLS = 1 << 14
_TASKS_PER_SUBTOTAL = 256
_SLICE_SCHEMA = "name string, slice int, cells array<short>, counts array<long>"

_library_shipped_to = WeakSet()

Batch = pa.Array | pa.RecordBatch
Counts = Mapping[str, np.ndarray]


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they need not install it."""
    if spark.sparkContext in _library_shipped_to:
        return
    package = Path(tillstream.__file__).parent
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        target = work_folder(spark, "library") / f"{package.name}-modules.zip"
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.path)
    _library_shipped_to.add(spark.sparkContext)


def release_memory() -> None:
    """Release memory freed by Arrow and numpy to the operating system.

    Spark reuses Python workers in rotation, and their allocators retain freed memory. Without
    this, each idle worker would stay at the peak memory usage of its largest task.
    """
    pa.default_memory_pool().release_unused()
    if malloc_trim := _load_malloc_trim():
        malloc_trim(ctypes.c_size_t(0))


@cache
def _load_malloc_trim() -> Callable | None:
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def flat_map(
    func: Callable[[Batch], Iterable],
    batches: Iterable[Batch],
    cleanup: Callable[[], None] | None = None,
) -> Iterator:
    """Flat-map ``func`` over a task's batches, then call ``cleanup`` and release memory."""
    yield from chain.from_iterable(map(func, batches))
    if cleanup:
        cleanup()
    release_memory()


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into chunks of whole texts that start within ``max_bytes`` of each other."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    _, starts = np.unique((np.cumsum(sizes) - sizes) // max_bytes, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(texts)])


def as_strings(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    """Decode texts, mapping nulls to empty strings and invalid UTF-8 to replacement characters."""
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]


def map_texts(
    spark: SparkSession,
    text: Column | str,
    func: Callable[[list[str]], pa.Array],
    return_type: str,
    cleanup: Callable[[], None] | None = None,
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF, producing a ``return_type`` column.

    ``cleanup`` is called at the end of each task to free anything ``func`` has cached.
    """
    ship_library(spark)

    def process_batch(texts: pa.Array) -> Iterator[pa.Array]:
        return (func(as_strings(texts[chunk])) for chunk in chunk_slices(texts))

    def process_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return flat_map(process_batch, batches, cleanup)

    # Spark would inline a deterministic UDF into each filter on its result and re-evaluate it.
    udf = F.arrow_udf(process_partition, return_type).asNondeterministic()
    return udf((F.col(text) if isinstance(text, str) else text).cast("string"))


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def count_by_label(
    df: DataFrame, n_cells: int, accumulate: Callable[[np.ndarray, list[str]], None]
) -> Counts:
    """Aggregate counts over ``text`` into one table of ``n_cells`` integers per ``label``.

    ``accumulate(table, texts)`` updates a table in place. Each task builds partial tables, which
    are summed by slice in a two-stage aggregation, so neither many partitions nor label skew can
    overload one task. Only totals are collected; callers must bound the number of labels. Labels
    are cast to strings, and a label with no rows maps to a table of zeros.
    """
    ship_library(df.sparkSession)

    def build_partial_counts(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tables = defaultdict(lambda: np.zeros(n_cells, np.int64))
        for batch in batches:
            for label in batch["label"].unique().drop_null():
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in chunk_slices(texts):
                    accumulate(tables[label.as_py()], as_strings(texts[chunk]))
        for label, table in tables.items():
            for start in range(0, n_cells, _SLICE_CELLS):
                yield from _pack_slice(
                    label, start, table[start : start + _SLICE_CELLS]
                )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from build_partial_counts(batches)
        release_memory()

    labelled = df.select(F.col("label").cast("string"), F.col("text").cast("string"))
    slices = (
        labelled.mapInArrow(count_partition, _SLICE_SCHEMA)
        .withColumn("subtotal", F.floor(F.spark_partition_id() / _TASKS_PER_SUBTOTAL))
        .repartition("name", "slice", "subtotal")
        .mapInArrow(_sum_slices, _SLICE_SCHEMA)
        .repartition("name", "slice")
        .mapInArrow(_sum_slices, _SLICE_SCHEMA)
    )
    totals = defaultdict(lambda: np.zeros(n_cells, np.int64))
    for label, start, indices, counts in _unpack_slices(slices.toArrow().to_batches()):
        totals[label][start : start + _SLICE_CELLS][indices] = counts
    return totals


def _sum_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(lambda: np.zeros(_SLICE_CELLS, np.int64))
    for label, start, indices, counts in _unpack_slices(batches):
        sums[label, start][indices] += counts
    for (label, start), counts in sums.items():
        yield from _pack_slice(label, start, counts)


def _pack_slice(label: str, start: int, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    indices = np.flatnonzero(counts)
    if len(indices):
        yield pa.record_batch(
            {
                "name": [label],
                "slice": pa.array([start], pa.int32()),
                "cells": Ragged.of_lengths(
                    indices.astype(np.int16), [len(indices)]
                ).to_arrow(),
                "counts": Ragged.of_lengths(counts[indices], [len(indices)]).to_arrow(),
            }
        )


def _unpack_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            batch["name"].to_pylist(),
            batch["slice"].to_pylist(),
            Ragged.from_arrow(batch["cells"]),
            Ragged.from_arrow(batch["counts"]),
        )
