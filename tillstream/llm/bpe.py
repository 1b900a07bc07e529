"""Byte-level byte-pair encoding (BPE) and decoding with a pretrained vocabulary.

Text is split into word-like pretokens. The bytes of each pretoken form a doubly linked list, and a
priority queue applies the vocabulary's merges in rank order. Encoding and decoding each take a
single pass over the rows, without a shuffle.
"""

import json
import re
import sys
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import as_strings, flat_map, map_texts, ship_library
from tillstream.llm.text import Ragged

# Byte-level pretokenization pattern: contractions, letters, digits, other symbols, whitespace.
_PRETOKEN_TEMPLATE = r"""'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{digit}+| ?[^\s{letter}{digit}]+|\s+(?!\S)|\s+"""

# Letters and digits added after Unicode 16. The tokenizers library treats them as other symbols.
_RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_RECENT_CHAR_RANGES = "".join(
    "-".join(chr(int(bound, 16)) for bound in span.split("-"))
    for span in _RECENT_CODE_POINTS.split()
)

# Excluding these characters is slower, so the compat pattern is used only for texts containing one.
_RECENT_CHAR_PATTERN = re.compile(
    f"[{_RECENT_CHAR_RANGES[0]}-{_RECENT_CHAR_RANGES[-1]}](?<=[{_RECENT_CHAR_RANGES}])"
)
_PRETOKEN_PATTERN = regex.compile(
    _PRETOKEN_TEMPLATE.format(letter=r"\p{L}", digit=r"\p{N}")
)
_PRETOKEN_COMPAT_PATTERN = regex.compile(
    _PRETOKEN_TEMPLATE.format(
        letter=rf"[\p{{L}}--[{_RECENT_CHAR_RANGES}]]",
        digit=rf"[\p{{N}}--[{_RECENT_CHAR_RANGES}]]",
    ),
    regex.V1,
)

# Bytes that represent themselves in vocabulary files. The rest map to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

_MAX_CACHE_SIZE = 500_000
_MAX_CACHED_PRETOKEN_LENGTH = 32
_DECODE_BATCH_SIZE = 256
_TOMBSTONE = -1


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level BPE vocabulary and its merge rules.

    ``ranks[left][right]`` is the merge rank of two token ids, and ``merged[rank]`` is the id of the
    resulting token.
    """

    tokens: list[bytes]
    byte_ids: list[int]
    ranks: list[dict[int, int]]
    merged: list[int]
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library.

        Only the driver needs the file. Truncation and padding settings are ignored.
        """
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        _validate_byte_level_bpe(config)
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {
            chr(0x100 + offset): byte for offset, byte in enumerate(unprintable)
        }
        tokens = [b""] * (max((vocab | special_ids).values()) + 1)
        for token, token_id in (vocab | special_ids).items():
            is_special = token in special_ids
            tokens[token_id] = (
                token.encode() if is_special else bytes(map(char_to_byte.get, token))
            )

        # The extra empty entry at the end handles lookups of _TOMBSTONE (index -1).
        ranks = [{} for _ in range(len(tokens) + 1)]
        merged = []
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            ranks[vocab[left]][vocab[right]] = rank
            merged.append(vocab[left + right])
        byte_ids = [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        return cls(tokens, byte_ids, ranks, merged, special_ids)

    def merge(self, pretoken: bytes) -> list[int]:
        """Apply BPE merges to a pretoken and return its token ids, in O(n log n).

        Merges of equal rank are applied left to right.
        """
        ranks, merged = self.ranks, self.merged
        symbols = [*map(self.byte_ids.__getitem__, pretoken), _TOMBSTONE]
        next_pos = list(range(1, len(symbols) + 1))
        prev_pos = list(range(-1, len(pretoken)))
        queue = [
            (rank, pos)
            for pos in range(len(pretoken) - 1)
            if (rank := ranks[symbols[pos]].get(symbols[pos + 1])) is not None
        ]
        heapify(queue)
        while queue:
            rank, pos = heappop(queue)
            right_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[right_pos]) != rank:
                continue  # Stale entry: one of the symbols was merged after it was queued.
            symbols[pos] = symbol = merged[rank]
            symbols[right_pos] = _TOMBSTONE
            before, after = prev_pos[pos], next_pos[right_pos]
            next_pos[pos], prev_pos[after] = after, pos
            if (rank := ranks[symbols[before]].get(symbol)) is not None:
                heappush(queue, (rank, before))
            if (rank := ranks[symbol].get(symbols[after])) is not None:
                heappush(queue, (rank, pos))
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    def encode(self, texts: list[str], match_special_tokens: bool = True) -> Ragged:
        packed = [self._encode(text, match_special_tokens) for text in texts]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return Ragged.of_lengths(ids, [len(row) // ids.itemsize for row in packed])

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Concatenate each row's token bytes and decode them as UTF-8."""
        flat_ids = ids.flatten().fill_null(_TOMBSTONE).to_numpy()
        indices = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.tokens)), flat_ids, len(self.tokens)
        )
        rows = Ragged.of_lengths(
            indices, ids.value_lengths().fill_null(0).to_numpy()
        ).to_arrow()
        tokens = pa.ListArray.from_arrays(
            rows.offsets, self._token_array.take(rows.values)
        )
        return as_strings(pc.binary_join(tokens, b""))

    def forget_pieces(self) -> None:
        """Clear the pretoken cache to free memory."""
        vars(self).pop("_remembered", None)

    def _encode(self, text: str, match_special_tokens: bool) -> bytes:
        encode_pretoken = self._remembered.__getitem__
        parts = (
            self._special.split(text)
            if match_special_tokens and self.special_ids
            else [text]
        )
        return b"".join(
            (
                self.special_ids[part].to_bytes(4, sys.byteorder)
                if i % 2
                else b"".join(map(encode_pretoken, _pretokenize(part)))
            )
            for i, part in enumerate(parts)
        )

    @cached_property
    def _special(self) -> regex.Pattern:
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        return regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")

    @cached_property
    def _remembered(self) -> "_RememberedPieces":
        return _RememberedPieces(self)

    @cached_property
    def _token_array(self) -> pa.Array:
        return pa.array([*self.tokens, b""], pa.binary())


class _RememberedPieces(dict):
    """Bounded cache of packed token ids, keyed by pretoken. Most lookups are cache hits."""

    def __init__(self, vocabulary: Vocabulary):
        self._merge = vocabulary.merge

    def __missing__(self, pretoken: str) -> bytes:
        ids = array("i", self._merge(pretoken.encode())).tobytes()
        if len(pretoken) <= _MAX_CACHED_PRETOKEN_LENGTH:
            if len(self) >= _MAX_CACHE_SIZE:
                self.clear()
            self[pretoken] = ids
        return ids


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, match_special_tokens: bool = True
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``token_ids`` and ``n_tokens`` columns.

    Null or empty text yields no tokens. No special tokens are inserted. A special token that
    appears in the text gets its own id, unless ``match_special_tokens`` is false, in which case it
    is encoded as ordinary text.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(texts: list[str]) -> pa.Array:
        return broadcast_vocab.value.encode(texts, match_special_tokens).to_arrow()

    def clear_cache() -> None:
        broadcast_vocab.value.forget_pieces()

    ids = map_texts(docs.sparkSession, "text", encode, "array<int>", clear_cache)
    return docs.withColumn("token_ids", ids).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded_text`` column.

    Null lists, null ids and unknown ids decode to the empty string. Invalid UTF-8, such as at the
    end of a truncated sequence, decodes to replacement characters.
    """
    ship_library(df.sparkSession)
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_slices(ids: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(ids), _DECODE_BATCH_SIZE):
            yield pa.array(
                broadcast_vocab.value.decode(ids.slice(start, _DECODE_BATCH_SIZE)),
                pa.string(),
            )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return flat_map(decode_slices, batches)

    return df.withColumn("decoded_text", decode("token_ids"))


def _pretokenize(text: str) -> list[str]:
    has_recent_chars = not text.isascii() and _RECENT_CHAR_PATTERN.search(text)
    return (
        _PRETOKEN_COMPAT_PATTERN if has_recent_chars else _PRETOKEN_PATTERN
    ).findall(text, concurrent=False)


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    if (
        model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(model.get(option) for option in unsupported_model_options)
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    ):
        raise ValueError("Only plain byte-level BPE tokenizers are supported")
