import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    conflicting_columns_preserved,
    make_docs_df_with_ids,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.learning import labelled_sample, sigmoid
from tillstream.llm.quality import (
    best_temperature,
    fit_quality,
    fit_word_vectors,
    score_quality,
    train_network,
)
from tillstream.llm.queries import quality_scores, read_corpus_table


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, quality int").coalesce(1)


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = quality_scores(spark, data_dir).where("held_out")
    actual = scored_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    for label, min_recall in ((0, 0.9), (1, 0.99)):
        assert (
            np.mean([row.predicted == label for row in actual if row.quality == label])
            >= min_recall
        )


def test_words_with_same_context_get_same_vector(spark):
    texts = [f"the small {pet} sleeps here" for pet in ("cat", "dog")] + [
        "we paid tax last year"
    ]
    vectors = fit_word_vectors(make_docs_df(spark, texts))
    cat, dog, tax = vectors.pool(["cat", "dog", "tax"])[:, :64]
    assert cat @ dog == pytest.approx(1) and abs(cat @ tax) < 0.5


def test_hidden_layer_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(2000, 2))
    targets = features[:, 0] * features[:, 1] > 0
    network = train_network(features[:1500], targets[:1500], hidden_units=16)
    assert (
        np.mean((network.probabilities(features[1500:]) > 0.5) == targets[1500:]) > 0.95
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = rng.random(len(logits)) < sigmoid(logits)
    assert best_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "'text' AS text", "1 AS quality"
    )
    single_partition_sample, multi_partition_sample = (
        collect_sorted(labelled_sample(docs_df, docs_df.repartition(n), "quality", 40))
        for n in (1, 5)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and len(single_partition_sample) == 40
    )


def test_handles_edge_case_rows(spark):
    high_quality = [(doc_id, prose(doc_id, 40, "abc")) for doc_id in range(30)]
    spam = [(doc_id, "BUY $$$ " * doc_id) for doc_id in range(30, 60)]
    edge_cases = [
        (None, "no id"),
        high_quality[0],
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000, "abc")], 60),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df_with_ids(spark, high_quality + spam + edge_cases),
        "score",
        "label",
        "features",
    )
    label_rows = [(doc_id, int(doc_id < 30)) for doc_id in range(61)]
    labels_df = make_labels_df(
        spark, [*label_rows, label_rows[0], (None, 1), (61, None), (999, 0)]
    )

    actual = collect_sorted(score_quality(docs_df, fit_quality(docs_df, labels_df)))
    assert [row.predicted for row in actual[1:62]] == [1] * 31 + [0] * 30
    assert all(0 <= row.score <= 1 for row in actual) and len(actual) == 60 + len(
        edge_cases
    )
    assert (
        len({round(row.score, 9) for row in actual if not (row.text or "").strip()})
        == 1
    )
    assert conflicting_columns_preserved(actual, "label", "features")


def test_handles_empty_tables(spark):
    model = fit_quality(make_docs_df(spark, []), make_labels_df(spark, []))
    assert score_quality(make_docs_df(spark, ["any text"]), model).first().score == 0.5
    assert score_quality(make_docs_df(spark, []), model).collect() == []
