"""Tests for the physical plan properties that determine query performance on large tables."""

import os
import re

import pytest

from tests.comparison import QUERIES
from tillstream.operators.joins import broadcast_if_small
from tillstream.operators.report import build_stored_reports
from tillstream.plans.inputs import read_purchases
from tillstream.session import session_options


def executed_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan")[0]


@pytest.fixture(scope="module")
def plan_of(spark, data_root):
    return lambda name: executed_plan(
        QUERIES[name](spark, os.path.join(data_root, "sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "running_total",
        "batch_daily_summary",
        "day_to_date_totals",
        "leading_category",
        "trigger_replay",
        "late_event_audit",
        "location_rollup",
        "cohort_retention",
        "partition_balance",
    ],
)
def test_query_scans_table_once(plan_of, name):
    assert plan_of(name).count("FileScan") == 1


def test_stored_reports_scan_table_twice(spark, data_root):
    report_df = build_stored_reports(
        read_purchases(spark, os.path.join(data_root, "sf0.001"))
    )
    assert executed_plan(report_df).count("FileScan") == 2


def test_schema_drift_avoids_sort(plan_of):
    assert "Sort" not in plan_of("schema_drift")


def test_recommendations_avoid_python_udfs_and_cross_joins(plan_of):
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian", plan_of("product_recommendations")
    )


@pytest.mark.parametrize("name", ["batch_preview", "top_products", "category_ranking"])
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(name))


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    assert "ReadSchema: struct<batch_id:bigint,total_amount:double>" in plan_of(
        "batch_totals"
    )
    assert "PushedFilters: [IsNotNull(customer_id)]" in plan_of("new_customer_mix")


@pytest.mark.parametrize(
    "name", ["decode_events", "encode_events", "price_events", "type_check"]
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    assert not re.search("Exchange|Python|Arrow", plan_of(name))


def test_filter_on_decoded_fields_does_not_reparse_json(plan_of):
    assert plan_of("type_check").count("from_json(") == plan_of("decode_events").count(
        "from_json("
    )


@pytest.mark.parametrize(
    "max_bytes, join", [(1000, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_threshold(spark, capsys, max_bytes, join):
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        spark.range(100).join(
            broadcast_if_small(spark.range(5), max_bytes), "id"
        ).explain()
    assert join in capsys.readouterr().out
