"""Tests for every named query, checked against its reference SQL where available."""

import os
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import QUERIES, STATEMENTS, assert_same_table, run_sql
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="module")
def data_dirs(data_root, tmp_path_factory) -> dict[str, str]:
    return {
        "sample": os.path.join(data_root, "sf0.01"),
        "odd": write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows()),
        "empty": write_tables(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def run_query(name: str, data: str):
        return QUERIES[name](spark, data_dirs[data]).toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(results, data_dirs, name, data):
    assert_same_table(
        results[name, data].result(), run_sql(STATEMENTS[name], data_dirs[data])
    )


@pytest.mark.parametrize("data", ["odd", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_returns_rows_unless_input_is_empty(results, name, data):
    """Check only whether rows are returned; the model and job tests verify their values."""
    assert (results[name, data].result().num_rows == 0) == (data == "empty")
