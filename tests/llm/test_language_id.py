import math
import zlib
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.language_id import (
    fit_languages,
    identify_languages,
    filter_by_language,
)
from tillstream.llm.queries import document_languages, read_corpus_table


def make_labelled_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string").coalesce(2)


def char_ngrams(text):
    padded = f" {text} "
    return [padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)]


def test_posterior_matches_reference_naive_bayes(spark):
    rows = [("x", "abba cab"), ("x", "bac"), ("y", "cab cc bb")]
    vocabulary = {ngram for _, text in rows for ngram in char_ngrams(text)}
    joint_probs = {}
    for language, prior in (("x", 2 / 3), ("y", 1 / 3)):
        counts = Counter(
            ngram
            for lang, text in rows
            if lang == language
            for ngram in char_ngrams(text)
        )
        smoothed_counts = (
            counts[ngram] + 0.1
            for ngram in char_ngrams("cab bz")
            if ngram in vocabulary
        )
        joint_probs[language] = prior * math.prod(
            n / (counts.total() + 0.1 * len(vocabulary)) for n in smoothed_counts
        )

    [language], [score] = fit_languages(make_labelled_df(spark, rows)).predict(
        ["Cab,  BZ!"]
    )
    assert language == max(joint_probs, key=joint_probs.get)
    assert score == pytest.approx(
        joint_probs[language] / sum(joint_probs.values()), rel=1e-5
    )


def test_classifies_held_out_documents_accurately(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    labels = dict(
        read_corpus_table(spark, data_dir, "documents")["doc_id", "lang"].collect()
    )
    actual = document_languages(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in actual
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        > 0.99
    )


def test_handles_edge_case_rows(spark):
    rows = [
        ("x", prose(1, 50, "xyz")),
        ("a", prose(2, 50, "abcé")),
        ("a", None),
        (None, "xyz"),
    ]
    model = fit_languages(
        with_conflicting_columns(make_labelled_df(spark, rows + rows), "label")
    )
    mostly_x = f"{prose(3, 20_000, 'abc')} {prose(4, 100_000, 'xyz')}"
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [*EDGE_CASE_TEXTS, mostly_x]), "score", "lang"
    )

    actual = collect_sorted(identify_languages(docs_df, model))
    assert [row.lang_pred for row in actual] == [
        "und",
        "und",
        "und",
        "x",
        "und",
        "a",
        "x",
    ]
    assert all(
        (row.score == 0) == (row.lang_pred == "und") and row.score <= 1
        for row in actual
    )
    assert conflicting_columns_preserved(actual, "lang")
    assert [
        row.doc_id for row in collect_sorted(filter_by_language(docs_df, model))
    ] == [3, 5, 6]
    filtered_rows = collect_sorted(
        filter_by_language(docs_df, model, accepted=["a", "und"])
    )
    assert [row.doc_id for row in filtered_rows] == [
        5
    ] and conflicting_columns_preserved(filtered_rows, "score")


def test_breaks_ties_alphabetically(spark):
    model = fit_languages(make_labelled_df(spark, [("b", "same"), ("a", "same")]))
    assert identify_languages(make_docs_df(spark, ["same"]), model).first()[2:] == (
        "a",
        0.5,
    )


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="hash_bits"):
        fit_languages(
            make_labelled_df(spark, [(lang, "text") for lang in "abc"]), hash_bits=24
        )


def test_handles_empty_inputs(spark):
    model = fit_languages(make_labelled_df(spark, []))
    assert identify_languages(make_docs_df(spark, ["text"]), model).first()[2:] == (
        "und",
        0.0,
    )
    assert identify_languages(make_docs_df(spark, []), model).collect() == []
