import hashlib
import os
import struct
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted,
    conflicting_columns_preserved,
    prose,
    with_conflicting_columns,
)
from tillstream.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tillstream.llm.queries import (
    VOCABULARY_FILE,
    read_corpus_table,
    read_vocabulary,
    token_round_trip,
)

EDGE_CASE_CHARS = " \n\t\r\x1c\x85\xa0\u2028'a1é漢😀\u088f\U00011de0"
FRAGMENTS = [*EDGE_CASE_CHARS, "  ", "'s", "'LL", "the", "<|endoftext|>", "<|"]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="module")
def published():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def reference_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join))
def test_encode_matches_tokenizers_library(vocabulary, published, text):
    encoded = vocabulary.encode([text])
    assert encoded.values.tolist() == reference_token_ids(published, text)
    assert vocabulary.decode(encoded.to_arrow()) == [text]


def test_character_classes_match_tokenizers_library(vocabulary, published):
    code_points = [n for n in range(0x40000) if unicodedata.category(chr(n)) != "Cs"]
    texts = [
        "".join(f"{chr(cp)}'s" for cp in code_points[offset::97])
        for offset in range(97)
    ]
    actual = [ids.tolist() for ids in vocabulary.encode(texts)]
    assert (
        sum(
            ids != reference_token_ids(published, text)
            for ids, text in zip(actual, texts)
        )
        == 0
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260)))
def test_decode_matches_tokenizers_library(vocabulary, published, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded == [published.decode(ids, skip_special_tokens=False)]


def test_special_token_can_be_encoded_as_plain_text(vocabulary):
    assert vocabulary.encode(["<|endoftext|>"]).values.tolist() == [50256]
    encoded = vocabulary.encode(["<|endoftext|>"], match_special_tokens=False)
    assert 50256 not in encoded.values and vocabulary.decode(encoded.to_arrow()) == [
        "<|endoftext|>"
    ]


def test_token_round_trip_digests_match_reference(spark, data_root, published):
    data_dir = f"{data_root}/sf0.001"
    expected = []
    for doc in collect_sorted(read_corpus_table(spark, data_dir, "documents")):
        ids = reference_token_ids(published, doc.text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), doc.text.encode()
        expected.append(
            (doc.doc_id, len(ids), *(hashlib.sha256(x).hexdigest() for x in payloads))
        )
    assert collect_sorted(token_round_trip(spark, data_dir)) == expected


def test_handles_edge_case_rows(spark, published):
    vocabulary = read_vocabulary()
    texts = [*EDGE_CASE_TEXTS, "x", "a" * 100_001, prose(1, 30_000)]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts), "token_ids", "decoded_text", "ids"
    )
    actual = collect_sorted(
        decode_tokens(encode_texts(docs_df, vocabulary), vocabulary)
    )
    assert [row.token_ids for row in actual] == [
        reference_token_ids(published, text) for text in texts
    ]
    assert all(row.decoded_text == (row.text or "") for row in actual)
    assert all(row.n_tokens == len(row.token_ids) for row in actual)
    assert conflicting_columns_preserved(actual, "ids")

    tokens_df = spark.createDataFrame(
        [(None,), ([64, None, -5, 99_999, 65],)], "token_ids array<int>"
    )
    assert [
        row.decoded_text for row in decode_tokens(tokens_df, vocabulary).collect()
    ] == ["", "ab"]
    assert decode_tokens(
        encode_texts(make_docs_df(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
