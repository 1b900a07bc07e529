import math
import random
import re
from itertools import combinations

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    conflicting_columns_preserved,
    make_docs_df_with_ids,
    prose,
    replace_words,
    with_conflicting_columns,
)
from tillstream.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    flag_contaminated,
)
from tillstream.llm.queries import benchmark_overlaps, read_corpus_table


def items(spark, rows):
    return spark.createDataFrame(list(rows), "item_id long, text string")


def tokenize(text):
    return re.findall(r"[^\W_]+", text.lower())


def min_matching_words(window_size):
    return max(8, math.ceil(0.75 * window_size))


def overlaps(text, item):
    """Check for overlap by brute force, trying every window at every item-to-text alignment."""
    text, item = dict(enumerate(tokenize(text))), tokenize(item)
    window_size = min(16, len(item))
    for offset in range(-len(item), len(text)):
        matches = [text.get(offset + pos) == word for pos, word in enumerate(item)]
        if any(
            sum(matches[i : i + window_size]) >= min_matching_words(window_size)
            for i in range(len(item))
        ):
            return True
    return False


def test_masks_cover_all_allowed_substitution_patterns():
    mask_regex = re.compile(
        "|".join(mask.replace("0", ".") for mask in OverlapConfig().masks)
    )
    for window_size in range(8, 17):
        for match_positions in combinations(
            range(window_size), min_matching_words(window_size)
        ):
            assert mask_regex.search(
                "".join("01"[pos in match_positions] for pos in range(window_size))
            )


def test_edited_passage_detection_matches_brute_force(spark):
    rng = random.Random(1)
    benchmark = [prose(-length, length) for length in (7, 8, 11, 16, 25, 40)]
    texts = []
    for seed in range(150):
        item = rng.choice(benchmark)
        edit_rate = rng.choice((0, 0.15, 0.3, 0.4))
        edit_positions = [
            pos for pos in range(len(item.split())) if rng.random() < edit_rate
        ]
        passage = replace_words(item, edit_positions, seed).split()[
            rng.choice((0, 0, 2, 9)) :
        ]
        prefix, suffix = (
            prose(seed + offset, rng.choice((0, 12))) for offset in (100, 500)
        )
        texts.append(f"{prefix} {' '.join(passage[: rng.choice((13, 99))])} {suffix}")

    expected = [
        [n for n, item in enumerate(benchmark) if overlaps(text, item)]
        for text in texts
    ]
    actual = collect_sorted(
        flag_contaminated(
            make_docs_df(spark, texts), items(spark, enumerate(benchmark))
        )
    )
    assert [row.item_ids for row in actual] == expected
    assert 30 < sum(row.contaminated for row in actual) < 120


def test_benchmark_overlaps_flags_documents_containing_an_item(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    tables = [
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    ]
    texts, passages = (
        {row[0]: " ".join(tokenize(row.text)) for row in table.collect()}
        for table in tables
    )
    exact_match_ids = {
        n
        for n, text in texts.items()
        if any(item in text for item in passages.values())
    }
    flagged = {
        row.doc_id: row
        for row in benchmark_overlaps(spark, data_dir).collect()
        if row[1]
    }
    assert exact_match_ids and exact_match_ids <= flagged.keys()
    for doc_id in flagged.keys() - exact_match_ids:
        assert overlaps(texts[doc_id], passages[flagged[doc_id].item_ids[0]])


def test_handles_edge_case_rows(spark):
    item = prose(1, 20)
    null_id_item = prose(2, 20)
    cjk_item = "天地玄黄宇宙洪荒日月盈昃"
    edge_case_items = [(None, null_id_item), (3, None), (4, ""), (5, cjk_item)]
    benchmark_df = items(spark, [(1, item), (1, item), (2, item), *edge_case_items])
    reformatted_item = item.upper().replace(" ", ",\n")
    rows = [
        (None, item),
        (1, reformatted_item),
        (1, reformatted_item),
        (2, f"{prose(3, 200_000)} {item}"),
    ]
    rows += [
        (3, null_id_item),
        (4, f"前言：{cjk_item}。"),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    docs_df = with_conflicting_columns(
        make_docs_df_with_ids(spark, rows), "contaminated", "digest", "words", "item_id"
    )

    actual = collect_sorted(flag_contaminated(docs_df, benchmark_df))
    assert [(row.contaminated, row.item_ids, row.matched_words) for row in actual] == [
        *[(True, [1, 2], 20)] * 4,
        (True, [], 20),
        (True, [5], 12),
        *[(False, [], 0)] * len(EDGE_CASE_TEXTS),
    ]
    assert conflicting_columns_preserved(actual, "digest", "words", "item_id")
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert [row.text for row in collect_sorted(clean_df)] == EDGE_CASE_TEXTS


def test_handles_empty_inputs(spark):
    text = prose(1, 20)
    assert (
        flag_contaminated(make_docs_df(spark, []), items(spark, [(1, text)])).collect()
        == []
    )
    assert drop_contaminated(make_docs_df(spark, [text]), items(spark, [])).count() == 1
