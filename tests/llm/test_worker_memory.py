"""Tests for a Python worker's peak memory during a task and retained memory afterwards."""

import multiprocessing
import re
import tracemalloc
from collections import Counter
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from tests.llm.corpus import make_docs_df, prose
from tillstream.llm import jaccard_join
from tillstream.llm.bpe import encode_texts
from tillstream.llm.queries import read_vocabulary
from tillstream.llm.tasks import map_texts
from tillstream.llm.text import Ragged

MB = 1 << 20


@pytest.fixture
def task_functions(monkeypatch):
    """Capture the functions passed to ``F.arrow_udf``, which Spark runs over a task's batches."""
    captured_funcs = []
    original_arrow_udf = F.arrow_udf

    def spy_arrow_udf(func, return_type):
        captured_funcs.append(func)
        return original_arrow_udf(func, return_type)

    monkeypatch.setattr(F, "arrow_udf", spy_arrow_udf)
    return captured_funcs


def run_in_subprocess(func, *args):
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func, *args).result()


def resident_bytes():
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        << 10
    )


def kept_after(pickled_task):
    task = cloudpickle.loads(pickled_task)
    texts = pa.array(["a text"])
    baseline_bytes = resident_bytes()
    results = list(task(iter([texts])))
    return resident_bytes() - baseline_bytes, pa.concat_arrays(results).to_pylist()


def make_column_block(shingles, counts):
    lengths = [shingles.shape[1]] * len(shingles)
    list_arrays = (
        Ragged.of_lengths(matrix.ravel(), lengths).to_arrow()
        for matrix in (shingles, counts)
    )
    return pa.table(
        [np.arange(len(shingles)), *list_arrays], ["row_block", "shingles", "counts"]
    )


def peak_of_adding_up(block):
    pa.array(
        [0]
    )  # Trigger Arrow's lazy pandas import so it is excluded from the measurement.
    tracemalloc.start()
    jaccard_join.sum_shared_shingle_counts(block)
    return tracemalloc.get_traced_memory()[1] + pa.default_memory_pool().max_memory()


def test_task_releases_working_memory(spark, task_functions):
    def allocate_buffers(texts):
        buffers = [pa.repeat(1, MB) for _ in range(16)]
        return pa.array([len(buffers)] * len(texts))

    map_texts(spark, "text", allocate_buffers, "long")
    retained_bytes, results = run_in_subprocess(
        kept_after, cloudpickle.dumps(*task_functions)
    )
    assert results == [16]
    assert retained_bytes < 32 * MB


def test_bpe_cache_is_released_after_task(spark, task_functions):
    vocabulary = read_vocabulary()
    text = prose(1, 20_000)
    expected = read_vocabulary().encode([text]).to_arrow()
    encode_texts(make_docs_df(spark, []), vocabulary)
    (task,) = task_functions
    list(task(iter([pa.array(["a first task loads the vocabulary"])])))

    tracemalloc.start()
    try:
        assert list(task(iter([pa.array([text])]))) == [expected]
        assert tracemalloc.get_traced_memory()[0] < MB
    finally:
        tracemalloc.stop()


def test_shingle_count_aggregation_is_exact():
    rng = np.random.default_rng(1)
    shingle_ids = np.append(rng.integers(-(2**63), 2**63, 398), [-(2**63), 2**63 - 1])
    shingles = np.sort([rng.choice(shingle_ids, 100, replace=False) for _ in range(5)])
    counts = rng.choice([1, 1, 1, 3], shingles.shape)
    totals = Counter(np.repeat(shingles.ravel(), counts.ravel()).tolist())

    actual = jaccard_join.sum_shared_shingle_counts(
        make_column_block(shingles, counts)
    ).to_pylist()
    assert [list(zip(row["shingles"], row["counts"])) for row in actual] == [
        [(shingle, totals[shingle]) for shingle in row if totals[shingle] > 1]
        for row in shingles.tolist()
    ]
    unshared_block = make_column_block(shingles[:1], np.ones_like(counts[:1]))
    assert jaccard_join.sum_shared_shingle_counts(unshared_block).num_rows == 0


def test_shingle_count_aggregation_peak_memory_is_under_3x_block_size():
    shingles = np.sort(np.random.default_rng(1).integers(0, 1 << 24, (10, 100_000)))
    block = make_column_block(shingles, np.ones_like(shingles))
    assert run_in_subprocess(peak_of_adding_up, block) < 3 * block.nbytes
