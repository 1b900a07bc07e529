import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_sorted,
    conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.queries import read_vocabulary

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
CONFLICTING_COLUMNS = "score", "component_id", "contaminated", "n_lines", "digest"


@pytest.fixture
def corpus_of(spark, tmp_path):
    def write_corpus(rows, benchmark_texts) -> str:
        docs_df = with_conflicting_columns(
            spark.createDataFrame(rows, DOCUMENTS_SCHEMA), *CONFLICTING_COLUMNS
        )
        docs_df.coalesce(2).write.parquet(f"{tmp_path}/documents.parquet")
        benchmark_df = spark.createDataFrame(
            list(enumerate(benchmark_texts)), "item_id long, text string"
        )
        benchmark_df.coalesce(1).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_every_stage(spark, corpus_of):
    first_text, second_text, boilerplate, benchmark_text, long_text = map(
        prose, range(5), (90, 60, 12, 30, 40_000)
    )
    words = first_text.split()
    rewrapped_text = "\n".join(
        " ".join(words[start : start + 9]) for start in range(0, 90, 9)
    )
    texts = {
        1: f"{first_text}\n{boilerplate}",
        2: "12345 ...",
        3: None,
        4: "",
        5: f"{boilerplate}.\n{second_text}",
        6: f"{first_text}\n{boilerplate}",
        7: rewrapped_text,
        8: f"{prose(8, 40)} {benchmark_text} {prose(9, 40)}",
        9: long_text,
        None: "a text without an id",
    }
    rows = [
        (doc_id, text, None if doc_id == 5 else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    actual = collect_sorted(
        corpus_pipeline.run(spark, corpus_of([*rows, rows[0]], [benchmark_text]))
    )

    expected = {None: texts[None], 1: texts[1], 5: second_text, 9: long_text}
    assert [(row.doc_id, row.text) for row in actual] == list(expected.items())
    expected_token_ids = read_vocabulary().encode(list(expected.values()))
    assert [row.token_ids for row in actual] == [
        row.tolist() for row in expected_token_ids
    ]
    assert all(row.lossless and row.n_chars == len(row.text) for row in actual)
    assert conflicting_columns_preserved(actual, *CONFLICTING_COLUMNS)


def test_handles_empty_tables(spark, corpus_of):
    assert corpus_pipeline.run(spark, corpus_of([], [])).collect() == []
