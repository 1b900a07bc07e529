import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tillstream.llm.tasks import as_strings, count_by_label, chunk_slices
from tillstream.llm.text import (
    SparseRows,
    hash_bucket,
    to_code_points,
    folded_alphabet,
    hash_ngrams,
    spaced_alphabet,
    verbatim_alphabet,
    words,
)

TEXTS = st.lists(
    st.text("abAB é\n\x0b\x00\xa0漢😀.", max_size=20), min_size=1, max_size=6
)


def hashes_match_items(hashes, items) -> bool:
    """Assert that row lengths match, then return whether hashes and items map one-to-one."""
    assert [len(row) for row in hashes] == [len(row) for row in items]
    pairs = set(zip(hashes.values.tolist(), (item for row in items for item in row)))
    return len(pairs) == len(dict(pairs)) == len({item for _, item in pairs})


@settings(deadline=None)
@given(TEXTS)
def test_spaced_alphabet_splits_on_ascii_whitespace(texts):
    lowercased = [text.replace("A", "a").replace("B", "b") for text in texts]
    expected = [re.findall("[^ \t-\r]+", text) for text in lowercased]
    assert hashes_match_items(words(texts, spaced_alphabet()), expected)


def test_tokenizes_with_folded_and_verbatim_alphabets():
    text = "Été, ÉTÉ!! 漢字漢 x1"
    assert hashes_match_items(
        words([text], folded_alphabet()), ["été été 漢 字 漢 x1".split()]
    )
    assert hashes_match_items(
        words([text], verbatim_alphabet()), ["Été , ÉTÉ !! 漢 字 漢 x1".split()]
    )


@given(TEXTS, st.sampled_from([(0,), (0, 1, 2), (0, 1, 4)]))
def test_ngrams_do_not_cross_row_boundaries(texts, offsets):
    expected = [
        [
            "".join(text[start + offset] for offset in offsets)
            for start in range(len(text) - offsets[-1])
        ]
        for text in texts
    ]
    assert hashes_match_items(hash_ngrams(to_code_points(texts), offsets), expected)


@given(TEXTS)
def test_sparse_product_matches_naive_sum(texts):
    hashes = hash_ngrams(to_code_points(texts), range(2))
    weights = np.arange(32.0) ** 2
    expected = [weights[hash_bucket(row, 5)].sum() for row in hashes]
    assert SparseRows.counting([hashes], 5).times(weights).tolist() == expected


def test_chunking_does_not_split_texts():
    texts = pa.array(["a" * 500, None, "b", "c" * 100, "d"])
    assert [as_strings(texts[chunk]) for chunk in chunk_slices(texts, 400)] == [
        ["a" * 500],
        ["", "b", "c" * 100],
        ["d"],
    ]


def test_count_by_label_sums_across_partitions(spark):
    def update_counts(counts, texts):
        np.add.at(counts, [int(text) for text in texts], 1)

    ids_df = spark.range(3000, numPartitions=5)
    labelled_df = ids_df.selectExpr(
        "nullif(id % 3, 2) AS label", "string(id * id % 40000) AS text"
    )
    totals = count_by_label(labelled_df, 40_000, update_counts)
    actual = {
        (int(label), bucket): n
        for label in totals
        for bucket, n in enumerate(totals[label])
        if n
    }
    assert actual == Counter((n % 3, n * n % 40_000) for n in range(3000) if n % 3 < 2)
