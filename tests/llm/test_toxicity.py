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
from tillstream.llm.learning import assign_fold
from tillstream.llm.queries import read_corpus_table, toxicity_grades
from tillstream.llm.text import Ragged, SparseRows
from tillstream.llm.toxicity import fit_cumulative_link, fit_toxicity, grade_toxicity

# Synthetic insults, indexed by toxicity grade.
INSULTS = ["", "blorp", "snarg", "vrexx"]


def make_grades_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, grade int").coalesce(1)


def test_cumulative_link_fit_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.exponential(size=(8000, 3))
    latent = features @ [2.0, 0.7, 0.0] + rng.logistic(size=len(features))
    grades = np.searchsorted([1.0, 2.5, 5.0], latent)
    column_indices = Ragged.of_lengths(
        np.tile(np.arange(3), len(features)), [3] * len(features)
    )
    weights, thresholds = fit_cumulative_link(
        SparseRows(column_indices, features.ravel()), grades, 3
    )
    assert weights == pytest.approx([2.0, 0.7, 0.0], abs=0.1)
    assert thresholds == pytest.approx([1.0, 2.5, 5.0], abs=0.2)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    docs_df, labels_df = (
        read_corpus_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    is_held_out = assign_fold("doc_id", 4) == 0
    model = fit_toxicity(
        docs_df, labels_df.where(~is_held_out), "toxic", split_flag_into=2
    )
    held_out_df = docs_df.join(
        labels_df.where(is_held_out).withColumnRenamed("toxic", "truth"), "doc_id"
    )
    actual = grade_toxicity(held_out_df, model).select("toxic", "truth").collect()
    assert np.mean([row.toxic for row in actual if row.truth]) >= 0.8
    assert np.mean([row.toxic for row in actual if not row.truth]) <= 0.01


def test_query_assigns_every_grade_in_severity_order(spark, data_root):
    actual = toxicity_grades(spark, f"{data_root}/sf0.01").collect()
    grades_by_severity = [
        row.grade for row in sorted(actual, key=lambda row: row.expected_severity)
    ]
    assert grades_by_severity == sorted(grades_by_severity) and set(
        grades_by_severity
    ) == {0, 1, 2}


def test_learns_grades_despite_edge_case_rows(spark):
    rows = [
        (doc_id, f"{prose(doc_id, 20)} {INSULTS[doc_id % 4]}") for doc_id in range(200)
    ]
    edge_cases = [rows[1], (None, "no id"), *enumerate(EDGE_CASE_TEXTS, 200)]
    label_rows = [(doc_id, doc_id % 4) for doc_id in range(201)]
    labels_df = make_grades_df(
        spark, [*label_rows, (1, 0), (None, 3), (201, None), (202, -1)]
    )
    model = fit_toxicity(
        with_conflicting_columns(
            make_docs_df_with_ids(spark, rows + edge_cases), "grade", "label"
        ),
        labels_df,
    )

    texts = [*(f"You {insult.upper()}!" for insult in INSULTS), *EDGE_CASE_TEXTS]
    texts.append(prose(1, 100_000, "ab") + " vrexx" * 500)
    actual = collect_sorted(
        grade_toxicity(
            with_conflicting_columns(make_docs_df(spark, texts), "toxic", "label"),
            model,
        )
    )
    assert [row.grade for row in actual] == [0, 1, 2, 3, *[0] * len(EDGE_CASE_TEXTS), 3]
    assert [row.expected_severity for row in actual[:4]] == pytest.approx(
        [0, 1, 2, 3], abs=0.3
    )
    assert all(
        row.toxic == (row.grade > 0) for row in actual
    ) and conflicting_columns_preserved(actual, "label")


def test_handles_empty_tables(spark):
    model = fit_toxicity(
        make_docs_df(spark, []), make_grades_df(spark, []), split_flag_into=2
    )
    assert grade_toxicity(make_docs_df(spark, ["vrexx"]), model).first()[2:] == (
        False,
        0.0,
        0.0,
        0,
    )
    assert grade_toxicity(make_docs_df(spark, []), model).collect() == []
