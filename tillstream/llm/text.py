"""Vectorised text processing on flat numpy arrays: characters, words, n-grams and sparse counts."""

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

# An alphabet is a lookup table from code point to character class (high bits) and normalised
# character. A word is a run of characters of one class, except that each ideograph is its own word.
_SEPARATOR, _LETTER, _SYMBOL, _IDEOGRAPH = (char_class << 21 for char_class in range(4))
_IDEOGRAPH_RANGES = (range(0x3040, 0xA000), range(0x20000, 0x32400))


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows. Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, np.concatenate(([0], np.cumsum(lengths, dtype=np.int64))))

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build from a numeric Arrow list array. Null lists become empty rows."""
        if isinstance(lists, pa.ChunkedArray):
            lists = lists.combine_chunks()
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_lengths(lists.flatten().to_numpy(), lengths)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array, viewing uint64 as int64 as Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))


@dataclass(frozen=True)
class SparseRows:
    """A CSR sparse matrix: the column indices and values of each row's non-zero entries."""

    columns: Ragged
    values: np.ndarray

    @classmethod
    def counting(cls, hashes: Sequence[Ragged], bits: int) -> "SparseRows":
        """Count each row's hashed features from all input arrays into ``2**bits`` columns."""
        n_rows = len(hashes[0])
        cells = np.concatenate(
            [part.rows << bits | hash_bucket(part.values, bits) for part in hashes]
        )
        downcast = cells.astype(np.min_scalar_type(n_rows << bits))
        cells, counts = np.unique(downcast, return_counts=True)
        cells = cells.astype(np.int64)
        offsets = np.searchsorted(cells, np.arange(n_rows + 1) << bits)
        return cls(Ragged(cells & (1 << bits) - 1, offsets), counts)

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``, which has one entry per column."""
        non_empty = self.columns.lengths > 0
        products = weights[self.columns.values] * self.values.astype(np.float64)
        sums = np.zeros(len(self.columns))
        sums[non_empty] = np.add.reduceat(
            products, self.columns.offsets[:-1][non_empty]
        )
        return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def hash_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map each hash to a bucket index in ``[0, 2**bits)``."""
    return (hashes >> (64 - bits)).view(np.int64)


def to_code_points(texts: Sequence[str]) -> Ragged:
    """Return the Unicode code points of each text."""
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    return Ragged.of_lengths(points, [len(text) for text in texts])


def words(texts: Sequence[str], alphabet: np.ndarray) -> Ragged:
    """Tokenize each text using ``alphabet`` and return a 64-bit hash per word."""
    points = to_code_points([f" {text}" for text in texts])
    chars = alphabet.take(points.values)
    classes = (chars >> 21).astype(np.uint8)
    in_word = classes > 0
    boundaries = (
        np.flatnonzero((classes[1:] != classes[:-1]) | (chars[1:] >= _IDEOGRAPH)) + 1
    )
    is_start = in_word[boundaries]
    starts = boundaries[is_start]
    lengths = np.diff(boundaries, append=len(chars))[is_start]
    word_offsets = np.cumsum(lengths) - lengths
    positions = np.arange(lengths.sum()) - np.repeat(word_offsets, lengths)
    char_hashes = mix64((positions << 23 | chars[in_word]).view(np.uint64))
    return Ragged(
        mix64(np.add.reduceat(char_hashes, word_offsets)),
        np.searchsorted(starts, points.offsets),
    )


def hash_ngrams(items: Ragged, positions: Sequence[int]) -> Ragged:
    """Hash the items at the given ascending ``positions`` of a sliding window over each row.

    ``range(n)`` gives contiguous n-grams. Rows shorter than the window produce no hashes.
    """
    max_pos = positions[-1]
    n_windows = max(len(items.values) - max_pos, 0)
    hashes = np.repeat(
        mix64(np.array([sum(1 << pos for pos in positions)], np.uint64)), n_windows
    )
    for pos in positions:
        hashes ^= items.values[pos : pos + n_windows]
        hashes *= 0x9E3779B97F4A7C15
        hashes ^= hashes >> 32
    in_bounds = np.ones(len(items.values), bool)
    for from_end in range(1, max_pos + 1):
        in_bounds[items.offsets[1:][items.lengths >= from_end] - from_end] = False
    return Ragged.of_lengths(
        hashes[in_bounds[:n_windows]], np.maximum(items.lengths - max_pos, 0)
    )


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and lowercases only A-Z."""
    alphabet = np.arange(sys.maxunicode + 1, dtype=np.uint32) | _LETTER
    alphabet[ord("A") : ord("Z") + 1] += ord("a") - ord("A")
    alphabet[list(b" \t\n\v\f\r")] = _SEPARATOR
    return alphabet


@cache
def folded_alphabet() -> np.ndarray:
    """Return an alphabet whose words are lowercased runs of letters and digits in any script."""
    return _build_char_table(
        lambda letter: ord(letter.lower()[0]), lambda symbol: _SEPARATOR
    )


@cache
def verbatim_alphabet() -> np.ndarray:
    """Return a case-preserving alphabet where runs of punctuation or symbols are also words."""
    return _build_char_table(
        ord, lambda symbol: _SEPARATOR if symbol.isspace() else _SYMBOL | ord(symbol)
    )


def _build_char_table(
    map_letter: Callable[[str], int], map_other: Callable[[str], int]
) -> np.ndarray:
    alphabet = np.full(
        sys.maxunicode + 1, map_other("\N{REPLACEMENT CHARACTER}"), np.uint32
    )
    assigned_end = _IDEOGRAPH_RANGES[-1].stop
    alphabet[:assigned_end] = [
        (
            _LETTER | map_letter(char)
            if unicodedata.category(char)[0] in "LMN"
            else map_other(char)
        )
        for char in map(chr, range(assigned_end))
    ]
    for points in _IDEOGRAPH_RANGES:
        alphabet[points.start : points.stop] = np.array(points) | _IDEOGRAPH
    return alphabet
