import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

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
from tillstream.llm import line_dedup
from tillstream.llm.frames import materialize_with_count
from tillstream.llm.line_dedup import (
    LineDedupConfig,
    deduplicate_lines,
    drop_repeated_lines,
)


def shingles(line):
    return {line[start : start + 8] for start in range(max(len(line) - 7, 1))}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def brute_force(texts):
    shingle_sets = {
        (doc_id, pos): shingles(line)
        for doc_id, text in enumerate(texts)
        for pos, line in enumerate(text.split("\n"))
    }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if jaccard_similarity(shingle_sets[a], shingle_sets[b]) >= 0.8
    ]
    first_occurrences = set(reference_components(shingle_sets, edges).values())
    return [
        "\n".join(
            line
            for pos, line in enumerate(text.split("\n"))
            if (doc_id, pos) in first_occurrences
        )
        for doc_id, text in enumerate(texts)
    ]


def test_near_duplicate_line_removal_matches_brute_force(spark):
    rng = random.Random(1)
    lines = [prose(seed, 30, "abcdefgäß漢😀") for seed in range(6)]
    for seed in range(240):
        positions = rng.sample(range(30), rng.choice((0, 1, 1, 2, 3)))
        lines.append(replace_words(rng.choice(lines), positions, seed))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]

    high_recall_config = LineDedupConfig(bands=20, band_rows=2)
    actual = collect_sorted(
        deduplicate_lines(make_docs_df(spark, texts), high_recall_config)
    )
    assert [row.text for row in actual] == brute_force(texts)
    assert 100 < sum(row.n_removed_lines for row in actual) < 220


def test_default_lsh_bands_have_high_recall_just_above_threshold(spark):
    lines = [prose(seed, 6 + seed % 60) for seed in range(1000)]
    pairs = [(line, line[: len(line) - (len(line) - 7) // 5]) for line in lines]
    assert all(0.8 <= jaccard_similarity(*map(shingles, pair)) < 0.85 for pair in pairs)
    actual = deduplicate_lines(
        make_docs_df(spark, ["\n".join(pair) for pair in pairs])
    ).collect()
    assert sum(row.text == lines[row.doc_id] for row in actual) >= 985


def test_handles_edge_case_rows(spark):
    long_line = prose(1, 60_000)
    many_lines = "\n".join(f"{i % 20_000}" for i in range(60_000))
    rows = [
        (None, "Home"),
        (1, None),
        (2, ""),
        (3, "Home\n\nOnly here\n \nhome\nOnly here\n"),
        (3, "Home\n\nOnly here\n \nhome\nOnly here\n"),
        (4, "Home"),
        (5, long_line),
        (6, f"{long_line} and a tail\nStays"),
        (7, many_lines),
    ]
    conflicting_cols = "place", "places", "line", "text_hash"
    actual = collect_sorted(
        deduplicate_lines(
            with_conflicting_columns(
                make_docs_df_with_ids(spark, rows), "n_lines", *conflicting_cols
            )
        )
    )
    assert [(row.text, row.n_lines, row.n_removed_lines) for row in actual] == [
        ("Home", 1, 0),
        (None, 0, 0),
        ("", 0, 0),
        ("\nOnly here\n \nhome\n", 7, 2),
        ("\nOnly here\n \nhome\n", 7, 2),
        ("", 1, 1),
        (long_line, 1, 0),
        ("Stays", 2, 1),
        ("\n".join(map(str, range(20_000))), 60_000, 40_000),
    ]
    assert conflicting_columns_preserved(actual, *conflicting_cols)


def test_drops_documents_with_all_lines_removed(spark):
    line = prose(1, 80)
    texts = [
        line,
        None,
        "",
        *(replace_words(line, [seed % 80], seed) + "\n" for seed in range(1000)),
    ]
    deduplicated_df = drop_repeated_lines(make_docs_df(spark, texts))
    assert [tuple(row) for row in collect_sorted(deduplicated_df)] == [
        (0, line),
        (1, None),
        (2, ""),
    ]


def test_skips_further_comparison_for_buckets_resolved_by_pivots(spark, monkeypatch):
    row_counts = []
    original_fn = line_dedup._still_apart

    def row_count_spy(rooted_df, matching):
        row_counts.append(rooted_df.count())
        return original_fn(rooted_df, matching)

    monkeypatch.setattr(line_dedup, "_still_apart", row_count_spy)
    lines = [prose(seed, 40) for seed in range(30)]
    texts = [f"{line}\n{line}.\n{line}!" for line in lines]
    assert [
        row.text
        for row in collect_sorted(deduplicate_lines(make_docs_df(spark, texts)))
    ] == lines
    assert row_counts == [0]


@pytest.mark.parametrize("most_cells", [1, 1000])
def test_bloom_filter_join_keeps_all_matches_at_any_saturation(
    spark, monkeypatch, most_cells
):
    monkeypatch.setattr(line_dedup, "_MOST_CELLS", most_cells)
    df = spark.range(5000).withColumn("key", F.xxhash64(F.col("id") % 2500))
    lookup_keys = materialize_with_count(df.where("id < 300").select("key"))
    actual = collect_sorted(
        line_dedup._bloom_filter_join(df, lookup_keys, ["key"]), "id"
    )
    assert [row.id for row in actual] == [*range(300), *range(2500, 2800)]


def test_batched_shingle_binning_matches_per_shingle_binning(spark):
    n_bins = 70
    text = prose(1, 100, "abcdefgäß漢😀")
    rows = [(length, 0, text[:length]) for length in (*range(1, 21), 400)]
    lines_df = spark.createDataFrame(
        rows, "line_hash long, line_check long, line string"
    )
    expected = {length: [line_dedup._EMPTY_BIN] * n_bins for length, _, _ in rows}
    for length, hashes in lines_df.select(
        "line_hash", line_dedup._all_shingle_hashes("line", 8)
    ).collect():
        for shingle_hash in sorted(hashes, reverse=True):
            expected[length][(shingle_hash & 65535) * n_bins >> 16] = shingle_hash >> 32

    grouped = line_dedup._bin_shingles(lines_df, 8, n_bins).groupBy("line_hash")
    assert (
        dict(grouped.agg(F.array(*map(line_dedup._min_rank, range(n_bins)))).collect())
        == expected
    )


def test_handles_empty_input(spark):
    assert deduplicate_lines(make_docs_df(spark, [])).collect() == []
