"""Tests for models and approximate aggregates, using brute-force references or held-out data."""

import math
import os
import random
import statistics
from collections import Counter
from datetime import date, timedelta
from itertools import islice, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    INFINITY,
    NAN,
    make_event,
    make_df,
    make_purchases_df,
    make_sale,
    make_stored_events_df,
    values,
)
from tests.comparison import QUERIES, assert_matches_sql, run_sql
from tests.odd_tables import generate_edge_case_rows, write_tables
from tillstream.models.clusters import cluster_customers
from tillstream.models.forecast import forecast_revenue
from tillstream.models.price_bands import fit_price_bands
from tillstream.models.recommendations import recommend
from tillstream.models.segments import SEGMENTS, classify_segments, held_out_accuracy
from tillstream.operators.sketches import customer_sketches, estimate_customers_between
from tillstream.plans.sql import STORED_CTE
from tillstream.schema import STORED_EVENT_SCHEMA


@pytest.fixture(scope="module")
def sample_data(data_root) -> str:
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module", params=["sample", "odd"])
def any_data(request, sample_data, tmp_path_factory) -> str:
    if request.param == "sample":
        return sample_data
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


def sql_rows(statement: str, data_dir: str) -> list[tuple]:
    table = run_sql(f"WITH {STORED_CTE} {statement}", data_dir)
    return [tuple(row.values()) for row in table.to_pylist()]


def reference_clip_stats(prices: list[float]) -> tuple:
    inliers, iterations = prices, 0
    while len(set(inliers)) > 1:
        log_prices = [math.log(price) for price in inliers]
        log_mean, threshold = statistics.fmean(log_prices), 3 * statistics.stdev(
            log_prices
        )
        next_inliers = [
            price
            for price, log_price in zip(inliers, log_prices)
            if abs(log_price - log_mean) <= threshold
        ]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    mean = pytest.approx(statistics.fmean(inliers))
    return (
        iterations,
        len(inliers),
        len(prices) - len(inliers),
        min(inliers),
        max(inliers),
        mean,
    )


def test_price_bands_match_per_category_sigma_clipping(spark):
    rng = random.Random(4)
    prices_by_category = {
        "equal": [9.99] * 30,
        "single": [5.0],
        "one off": [20.0] * 40 + [20.01],
        "layered": [rng.uniform(10, 20) for _ in range(200)]
        + [1e9, 1e5, 300.0, 40.0, 1e-3],
        "long tail": [math.exp(rng.paretovariate(3)) for _ in range(300)],
    }
    events = [
        make_event(product_category=category, unit_price=price)
        for category, prices in [*prices_by_category.items(), (None, [1.0])]
        for price in [*prices, None, NAN, INFINITY, 0.0, -1.0]
    ]
    expected = [
        (category, *reference_clip_stats(prices))
        for category, prices in sorted(prices_by_category.items())
    ]
    assert values(fit_price_bands(make_stored_events_df(spark, *events))) == expected


def test_clusters_are_compact_and_match_nearest_centroid(spark, any_data):
    clusters_df = QUERIES["customer_clusters"](spark, any_data)
    features_sql = f"""WITH {STORED_CTE}
        SELECT customer_id, count(*) AS purchase_count,
               sum(amount)::DOUBLE / count(*) AS avg_amount,
               count(*) FILTER (isfinite(discount_percentage) AND discount_percentage > 0)
                   / count(*) AS discounted_share
        FROM stored WHERE customer_id IS NOT NULL AND amount > 0 GROUP BY customer_id"""
    assert_matches_sql(clusters_df.drop("cluster_id"), features_sql, any_data)

    _, purchase_count, avg_amount, discounted_share, labels = map(
        np.array, zip(*values(clusters_df))
    )
    features = np.column_stack(
        [np.log(purchase_count), np.log(avg_amount), discounted_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[labels == cluster_id].mean(axis=0) for cluster_id in range(3)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.7 * (features**2).sum()


def test_customers_with_identical_features_share_a_cluster(spark):
    purchases_df = make_purchases_df(
        spark, make_event(customer_id="a"), make_event(customer_id="b")
    )
    assert values(cluster_customers(purchases_df), "cluster_id") == [(0,), (0,)]


def test_segment_classifier_beats_majority_class_baseline(spark, sample_data):
    segments_df = QUERIES["segment_classifier"](spark, sample_data)
    labels_sql = f"""WITH votes AS (
            SELECT customer_id, customer_segment, count(*) AS n FROM purchase_events GROUP BY ALL)
        SELECT customer_id, first(customer_segment ORDER BY n DESC, customer_segment)
                            FILTER (customer_segment IN {SEGMENTS}) AS recorded_segment
        FROM votes WHERE customer_id IS NOT NULL GROUP BY customer_id"""
    assert_matches_sql(segments_df.drop("predicted_segment"), labels_sql, sample_data)
    metrics = held_out_accuracy(segments_df).first()
    assert metrics.accuracy >= metrics.commonest_share + 0.15


def test_segment_classifier_has_no_label_leakage(spark):
    regular_events = [
        {**row, "customer_segment": "Regular"}
        for row in generate_edge_case_rows()["purchase_events"]
    ]
    premium_event = make_event(
        batch_id=0, customer_id="unique", customer_segment="Premium", unit_price=1e6
    )
    blank_event = {"batch_id": 0, "customer_id": "blank"}
    segments_df = classify_segments(
        make_df(
            spark, [*regular_events, premium_event, blank_event], STORED_EVENT_SCHEMA
        )
    )
    assert values(segments_df.where("customer_id IN ('unique', 'blank')")) == [
        ("blank", None, "Regular"),
        ("unique", "Premium", "Regular"),
    ]


def test_segment_classifier_handles_single_customer(spark):
    [(_, recorded, predicted)] = values(
        classify_segments(make_stored_events_df(spark, make_event()))
    )
    assert recorded == "Regular" and predicted in SEGMENTS


def test_forecast_beats_mean_baseline(spark, sample_data):
    forecast_df = QUERIES["revenue_forecast"](spark, sample_data)
    error_exprs = [
        F.sum(F.abs(F.col(name) - F.col("actual_total")))
        for name in forecast_df.columns[-2:]
    ]
    baseline_error, forecast_error = forecast_df.agg(*error_exprs).first()
    assert forecast_error <= 0.8 * baseline_error


def test_forecast_covers_two_weeks_for_each_known_category(spark, any_data):
    forecast_df = QUERIES["revenue_forecast"](spark, any_data)
    expected_sql = f"""WITH {STORED_CTE},
        known AS (SELECT *, (SELECT max(event_date) FROM stored) AS last FROM price_bands),
        days AS (SELECT *, last + unnest(range(-6, 8))::INTEGER AS day FROM known)
        SELECT product_category, day AS event_date,
               CASE WHEN day <= last
                    THEN coalesce(sum(amount) FILTER (stored.event_date = day), 0)::DOUBLE
               END AS actual_total,
               coalesce(sum(amount) FILTER (stored.event_date BETWEEN last - 34 AND last - 7), 0)
                   ::DOUBLE / 28 AS baseline_total
        FROM days LEFT JOIN stored USING (product_category) GROUP BY product_category, day, last"""
    assert_matches_sql(forecast_df.drop("forecast_total"), expected_sql, any_data)
    assert all(
        0 <= total < INFINITY for (total,) in values(forecast_df, "forecast_total")
    )


def test_backtest_excludes_held_out_week_from_training(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(56)]
    seasonal_totals = {day: 300.0 if day.weekday() >= 5 else 100.0 for day in days}
    events = [
        make_sale(9999.0 if day in days[-7:] else seasonal_totals[day], day=str(day))
        for day in days
    ]
    forecast_df = forecast_revenue(
        make_purchases_df(spark, *events), make_stored_events_df(spark, make_event())
    )
    backtest = values(
        forecast_df.dropna(subset="actual_total"), "event_date", "forecast_total"
    )
    assert backtest == [(day, pytest.approx(seasonal_totals[day])) for day in days[-7:]]


def test_old_observations_have_small_nonzero_effect_on_forecast(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(84)]
    events = [
        make_sale(110.0 if day in days[:21] else 100.0, day=str(day)) for day in days
    ]
    forecast_df = forecast_revenue(
        make_purchases_df(spark, *events), make_stored_events_df(spark, make_event())
    )
    assert all(95 < total < 99.9 for (total,) in values(forecast_df, "forecast_total"))


def test_recommendations_exclude_purchased_products_and_beat_popularity_baseline(
    spark, sample_data
):
    history = sql_rows(
        """SELECT DISTINCT customer_id, product_id, event_date > max(event_date) OVER () - 7
           FROM stored WHERE customer_id || product_id || event_date IS NOT NULL""",
        sample_data,
    )
    held_out_pairs = {
        (customer, product) for customer, product, held_out in history if held_out
    }
    products_by_customer, buyer_counts = {}, Counter()
    for customer, product, held_out in history:
        if not held_out:
            products_by_customer.setdefault(customer, set()).add(product)
            buyer_counts[product] += 1
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_seller_hits = sum(
        (customer, product) in held_out_pairs
        for customer, products in products_by_customer.items()
        for product in islice((p for p in best_sellers if p not in products), 10)
    )

    recommendations = values(QUERIES["product_recommendations"](spark, sample_data))
    assert [row[:2] for row in recommendations] == [
        (c, n) for c in sorted(products_by_customer) for n in range(1, 11)
    ]
    assert len(
        {(customer, product) for customer, _, product, _, _ in recommendations}
    ) == len(recommendations)
    for customer, _, product, _, bought_later in recommendations:
        assert product in buyer_counts and product not in products_by_customer[customer]
        assert bought_later == ((customer, product) in held_out_pairs)
    assert all(a[3] >= b[3] for a, b in pairwise(recommendations) if a[0] == b[0])
    assert sum(row[-1] for row in recommendations) > best_seller_hits


def test_recommendations_are_partition_independent_and_limited_to_available_candidates(
    spark,
):
    rng = random.Random(5)
    interactions = {
        (f"c{rng.randrange(30)}", f"p{rng.randrange(12)}") for _ in range(150)
    }
    interactions |= {("has all", f"p{index}") for index in range(13)}
    interactions |= {("lacks one", f"p{index}") for index in range(12)}
    interactions_df = make_df(
        spark, sorted(interactions), "customer_id string, product_id string"
    )
    interactions_df = interactions_df.withColumn(
        "first_bought", F.lit(date(2024, 1, 1))
    )
    single_partition_rows, multi_partition_rows = (
        values(recommend(interactions_df.repartition(n), 3)) for n in (1, 7)
    )
    assert multi_partition_rows == single_partition_rows
    assert [row[:3] for row in single_partition_rows if " " in row[0]] == [
        ("lacks one", 1, "p12")
    ]


def test_approx_distinct_customers_are_within_tolerance(spark, any_data):
    exact_rows = sql_rows(
        """, visits AS (SELECT event_date, customer_id, count(*) AS n FROM stored
                        WHERE customer_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL)
           SELECT day, sum(n) FILTER (event_date = day), count(*) FILTER (event_date = day),
                  count(DISTINCT customer_id)
           FROM (SELECT DISTINCT event_date AS day FROM visits)
           JOIN visits ON event_date BETWEEN day - 6 AND day GROUP BY day ORDER BY day""",
        any_data,
    )
    assert values(QUERIES["approx_distinct_customers"](spark, any_data)) == [
        (
            day,
            event_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in customer_counts),
        )
        for day, event_count, *customer_counts in exact_rows
    ]


def test_sketches_estimate_distinct_customers_over_date_range(spark):
    visits = [("", 1), ("a", 1), ("a", 2), ("b", 2), ("c", 9)]
    events = [
        make_sale(1.0, day=f"2024-01-0{day}", customer_id=customer)
        for customer, day in visits
    ]
    sketches_df = customer_sketches(make_purchases_df(spark, *events))
    assert values(
        estimate_customers_between(sketches_df, date(2024, 1, 1), date(2024, 1, 8))
    ) == [(3,)]


def test_approx_percentiles_are_within_rank_tolerance(spark, any_data):
    groups = sql_rows(
        """SELECT event_date, product_category, list(amount::DOUBLE ORDER BY amount)
           FROM stored WHERE amount IS NOT NULL GROUP BY ALL""",
        any_data,
    )
    amounts_by_group = {(day, category): amounts for day, category, amounts in groups}
    estimates = values(QUERIES["approx_amount_percentiles"](spark, any_data))
    assert len(estimates) == len(amounts_by_group)
    for day, category, count, *percentiles in estimates:
        amounts = amounts_by_group[day, category]
        assert count == len(amounts)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            rank_tolerance = count / 1000 + 1
            within_tolerance = [
                a
                for rank, a in enumerate(amounts, 1)
                if abs(rank - quantile * count) <= rank_tolerance
            ]
            assert within_tolerance[0] <= estimate <= within_tolerance[-1]
