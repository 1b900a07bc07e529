import random

import numpy as np
import pytest

from tests.llm.corpus import (
    collect_sorted,
    conflicting_columns_preserved,
    with_conflicting_columns,
)
from tillstream.llm.queries import URL_RULES, url_verdicts
from tillstream.llm.url_filter import (
    _VOCAB_SIZE,
    ALLOW,
    BLOCK,
    MarkovModel,
    Rule,
    apply_rules,
    fit_url_model,
    classify_urls,
)

# All URLs are synthetic test data.
URL_RULE_CASES = [
    (
        "https://WWW.Example.com/en/a?b/c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    (
        "http://awww.example.com/en/#x",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        BLOCK,
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
    ("://net/es/\nx", "net", "/es/\nx", "net/es/", BLOCK),
    ("http://example.com?/en/", "example.com", "", None, None),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, None),
    ("a://É.org/b://c.com/", "É.org", "/b://c.com/", None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def make_pages_df(spark, urls):
    return spark.createDataFrame(
        list(enumerate(urls)), "page_id long, url string"
    ).coalesce(2)


def test_longest_matching_rule_takes_precedence(spark):
    result_df = apply_rules(
        make_pages_df(spark, [url for url, *_ in URL_RULE_CASES]), URL_RULES
    )
    assert [row[1:] for row in collect_sorted(result_df, "page_id")] == URL_RULE_CASES


def test_block_rule_wins_ties_and_invalid_verdict_raises(spark):
    rules = [Rule(ALLOW, "org"), Rule(BLOCK, "org")]
    assert (
        apply_rules(make_pages_df(spark, ["http://a.org/"]), rules).first().verdict
        == BLOCK
    )
    with pytest.raises(ValueError, match="maybe"):
        Rule("maybe", "org")


def test_markov_probabilities_sum_to_one_for_every_context():
    counts = np.random.default_rng(0).poisson(0.05, (3, 4, _VOCAB_SIZE))
    counts[2, 1] = 0
    model = MarkovModel.from_counts(counts)
    for context in range(4):
        log_probs = model.log_probabilities(
            [np.full(_VOCAB_SIZE, context)] * 3, np.arange(_VOCAB_SIZE)
        )
        assert np.exp(log_probs).sum() == pytest.approx(1)


def test_model_is_accurate_and_calibrated_on_unseen_urls(spark):
    rng = random.Random(1)
    keywords = {
        ALLOW: ["library", "garden", "school", "museum"],
        BLOCK: ["casino", "pills", "bets"],
    }

    def make_url(verdict):
        site = "-".join(rng.sample(keywords[verdict], 2))
        return f"https://{site}{rng.randrange(999)}.example/{rng.randrange(9999)}"

    # With 10% label noise, a calibrated model should be about 90% confident.
    true_labels = rng.choices([ALLOW, BLOCK], k=4000)
    training_rows = [
        (make_url(label), label if rng.random() < 0.8 else rng.choice([ALLOW, BLOCK]))
        for label in true_labels
    ]
    model = fit_url_model(
        spark.createDataFrame(training_rows, "url string, verdict string")
    )
    actual = collect_sorted(
        classify_urls(
            make_pages_df(spark, map(make_url, true_labels[:500])), [], model
        ),
        "page_id",
    )
    assert (
        np.mean([row.verdict == label for row, label in zip(actual, true_labels)])
        >= 0.98
    )
    mean_confidence = np.mean(
        [max(row.allow_probability, 1 - row.allow_probability) for row in actual]
    )
    assert mean_confidence == pytest.approx(0.9, abs=0.04)


def test_handles_edge_case_rows(spark):
    urls = [*(url for url, *_ in URL_RULE_CASES), "", "http://a.org/" + "漢x" * 200_000]
    classified_df = classify_urls(
        with_conflicting_columns(make_pages_df(spark, urls), "verdict", "host", "text"),
        URL_RULES,
    )
    actual = collect_sorted(classified_df, "page_id")
    assert all(
        row.verdict == rule_case[-1]
        for row, rule_case in zip(actual, URL_RULE_CASES)
        if row.rule
    )
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.allow_probability <= 1
        for row in actual
    )
    assert len({row.log_ratio for row in actual if not row.url}) == 1
    assert len(actual) == len(urls) and conflicting_columns_preserved(actual, "text")


def test_model_defaults_to_allow_without_training_data(spark):
    [row] = classify_urls(make_pages_df(spark, ["http://a.org/"]), []).collect()
    assert (row.verdict, row.allow_probability) == (ALLOW, 0.5)
    assert classify_urls(make_pages_df(spark, []), URL_RULES).collect() == []


def test_query_model_agrees_with_rule_verdicts(spark, data_root):
    matched_rows = url_verdicts(spark, f"{data_root}/sf0.1").dropna().collect()
    agrees_with_rule = [
        (row.allow_probability >= 0.5) == (row.verdict == ALLOW) for row in matched_rows
    ]
    assert np.mean(agrees_with_rule) > 0.95
