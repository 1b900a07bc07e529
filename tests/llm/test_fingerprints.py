import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.fingerprints import (
    delete_paragraphs,
    fingerprint,
    fingerprint_documents,
    insert_paragraphs,
    fingerprint_similarity,
)


def reference_fingerprint(text):
    sums = [0] * 64
    for paragraph in filter(None, (text or "").split("\n")):
        digest = hashlib.sha512(paragraph.encode()).digest()
        sums = [total + 2 * byte - 255 for total, byte in zip(sums, digest)]
    return "".join(f"{total % 2**32:08x}" for total in sums)


def evaluate_on_pairs(spark, pairs, column_fn):
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    return [
        value
        for (value,) in pairs_df.select(
            column_fn(F.col("one"), F.col("other"))
        ).collect()
    ]


def likeness_of_texts(one, other):
    return fingerprint_similarity(fingerprint(one), fingerprint(other))


def test_edge_case_rows_match_reference_fingerprint(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "a\nb",
        prose(1, 200_000),
        prose(2, 5000).replace(" ", "\n"),
    ]
    fingerprinted_df = fingerprint_documents(
        with_conflicting_columns(make_docs_df(spark, texts), "fingerprint", "x")
    )
    actual = collect_sorted(fingerprinted_df)
    assert [row.fingerprint for row in actual] == [
        reference_fingerprint(text) for text in texts
    ]
    assert conflicting_columns_preserved(actual, "x")


def test_fingerprint_ignores_paragraph_order_but_counts_duplicates(spark):
    pairs = [
        ("a\nb\nc", "c\n\na\nb\n"),
        ("a\nb", "a\nb\na"),
        ("a\nb", "ab"),
        (None, "\n"),
    ]
    matches = evaluate_on_pairs(
        spark, pairs, lambda one, other: fingerprint(one) == fingerprint(other)
    )
    assert matches == [True, False, False, True]


def test_insert_and_delete_paragraphs_update_fingerprint_incrementally(spark):
    insertions = [
        (reference_fingerprint("a\nb"), "c\na"),
        (None, "a"),
        (reference_fingerprint("a"), None),
    ]
    expected = [
        reference_fingerprint("a\na\nb\nc"),
        reference_fingerprint("a"),
        reference_fingerprint("a"),
    ]
    assert evaluate_on_pairs(spark, insertions, insert_paragraphs) == expected
    deletions = [
        (reference_fingerprint("a\nb\na"), "a"),
        (reference_fingerprint("a\nb"), "b\na"),
    ]
    assert evaluate_on_pairs(spark, deletions, delete_paragraphs) == [
        reference_fingerprint("b\na"),
        reference_fingerprint(""),
    ]


@pytest.mark.parametrize("common", [0, 5, 9])
def test_similarity_estimates_fraction_of_shared_paragraphs(spark, common):
    pools = [prose(seed, 20).split() for seed in range(60)]
    pairs = [
        ("\n".join(pool[:10]), "\n".join(pool[10 - common : 20 - common]))
        for pool in pools
    ]
    estimates = evaluate_on_pairs(spark, pairs, likeness_of_texts)
    assert np.mean(estimates) == pytest.approx(common / 10, abs=0.08)


def test_similarity_of_equivalent_and_empty_texts(spark):
    pairs = [("a\nb", "b\na"), (None, ""), ("", "a")]
    assert evaluate_on_pairs(spark, pairs, likeness_of_texts) == [1.0, 1.0, 0.0]


def test_handles_empty_input(spark):
    assert fingerprint_documents(make_docs_df(spark, [])).collect() == []
