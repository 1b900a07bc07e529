import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    make_docs_df,
    collect_sorted,
    conflicting_columns_preserved,
    reference_components,
    make_docs_df_with_ids,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tillstream.llm import jaccard_join
from tillstream.llm.jaccard_join import (
    drop_near_duplicates,
    cluster_near_duplicates,
    overlap_counts,
    spanning_forest_edges,
)
from tillstream.llm.queries import read_corpus_table, similar_documents
from tillstream.llm.text import Ragged

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts, shingle_size, threshold_pct):
    """Compare all pairs sharing a shingle; return (shingle count, component, degree) per text."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for doc_id, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(LOWER))
        starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidates
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = reference_components(range(len(texts)), edges)
    degrees = Counter(doc_id for edge in edges for doc_id in edge)
    return [
        (len(shingles), components[n], degrees[n])
        for n, shingles in enumerate(shingle_sets)
    ]


def test_similar_documents_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = [
        row.text
        for row in collect_sorted(read_corpus_table(spark, data_dir, "documents"))
    ]
    actual = [row[1:] for row in collect_sorted(similar_documents(spark, data_dir))]
    assert actual == [row[:2] for row in brute_force(texts, 4, 85)]


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 70)])
def test_near_threshold_clusters_match_brute_force_with_small_blocks(
    spark, monkeypatch, width, percent
):
    monkeypatch.setattr(jaccard_join, "_ROW_BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard_join, "_COLUMN_BLOCK_BYTES", 30_000)
    monkeypatch.setattr(jaccard_join, "_TILE_WEIGHT", 12_000)
    rng = random.Random(width)
    texts = [prose(seed, 70) for seed in range(4)]
    for seed in range(300):
        base_text = rng.choice(texts)
        n_words = len(base_text.split())
        edited = replace_words(
            base_text, rng.sample(range(n_words), rng.choice((1, 1, 2, 7))), seed
        )
        texts.append(" ".join(edited.split()[rng.choice((0, 0, 3)) :]))
    texts += [*texts[::9], None, None]
    rng.shuffle(texts)

    expected = brute_force(texts, width, percent)
    assert 10 < len({component for _, component, _ in expected}) < 250
    clustered_df = cluster_near_duplicates(
        make_docs_df(spark, texts), width, percent / 100, count_links=True
    )
    assert [row[2:] for row in collect_sorted(clustered_df)] == expected


def test_handles_edge_case_rows(spark):
    long_text = prose(1, 150_000)
    words = prose(2, 23).split()
    rows = [
        (None, "two words"),
        (1, None),
        (2, ""),
        (3, " \t\x0b"),
        (4, "Two\nWORDS"),
        (4, "Two\nWORDS"),
        (5, "É a"),
        (6, "é a"),
        (7, "é\xa0a"),
        (8, long_text),
        (9, replace_words(long_text, [149_990])),
        (10, " ".join(words)),
        (11, " ".join(words[3:])),
        (12, " ".join(words[:-4])),
    ]
    conflicting_cols = "digest", "row", "size", "root"
    docs_df = with_conflicting_columns(
        make_docs_df_with_ids(spark, rows), "component_id", *conflicting_cols
    )
    actual = collect_sorted(cluster_near_duplicates(docs_df, 4, 0.85))
    assert [row.component_id for row in actual] == [
        4,
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
        12,
    ]
    assert [row.n_shingles for row in actual] == [
        1,
        0,
        0,
        0,
        *[1] * 5,
        *[149_997] * 2,
        20,
        17,
        16,
    ]
    assert conflicting_columns_preserved(actual, *conflicting_cols)


def test_keeps_one_document_per_cluster(spark):
    text = prose(1, 200)
    near_duplicates = [
        (10 + seed, replace_words(text, [seed % 200], seed)) for seed in range(1500)
    ]
    rows = [
        (3, text),
        (3, text),
        (4, text),
        (5, None),
        (6, None),
        (7, prose(2, 9)),
        *near_duplicates,
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df_with_ids(spark, rows))
    assert [tuple(row) for row in collect_sorted(deduplicated_df)] == [
        rows[0],
        *rows[3:6],
    ]


def test_handles_empty_input(spark):
    assert cluster_near_duplicates(make_docs_df(spark, [])).collect() == []


MATRICES = st.lists(st.sets(st.integers(-20, 20)), min_size=1, max_size=6)


def as_ragged(rows):
    values = np.array([value for row in rows for value in row], np.int64)
    return Ragged.of_lengths(values, [len(row) for row in rows])


@given(MATRICES, MATRICES)
def test_overlap_counts_match_intersection_sizes(left, right):
    expected = [[len(left_row & right_row) for right_row in right] for left_row in left]
    assert overlap_counts(as_ragged(left), as_ragged(right)).tolist() == expected


def test_fully_connected_tile_reduces_to_spanning_tree():
    assert len(list(spanning_forest_edges(np.ones((40, 50), bool)))) == 40 + 50 - 1
