"""Benchmark decontamination using spaced seeds, which tolerate word substitutions.

A seed is a hash of the words at a mask's 1 positions; words at its 0 positions may differ. Document
seeds are joined with benchmark seeds. Each hit gives a candidate alignment between a benchmark item
and a document, which is then verified word by word.

Documents are prefiltered with a Bloom filter of the benchmark seeds. It has no false negatives and
removes nearly all of the corpus before the join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    join_by_text_digest,
    compute_once,
    store,
    materialize_with_count,
    text_digest,
)
from tillstream.llm.tasks import as_struct, map_texts
from tillstream.llm.text import Ragged, hash_bucket, folded_alphabet, hash_ngrams, words
from tillstream.sources.files import Folder, scratch_space

# Each seed sets six bits in one 64-bit block of the Bloom filter, which takes from 2 MB to 64 MB.
_PROBE_SHIFTS = range(0, 36, 6)
_BLOOM_SIZE_BITS = range(18, 24)

_SEEDED_SCHEMA = "words array<long>, seeds array<struct<seed: long, place: int>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Overlap thresholds and the spaced-seed masks used to find candidates.

    A document overlaps an item if, within some ``window`` of the item's words (the whole item if it
    is shorter), at least a ``min_identity`` fraction and at least ``min_words`` words appear in the
    document at the same relative positions. With the default thresholds, one of the default masks
    matches wherever the substitutions fall, so there are no false negatives. Looser thresholds
    require custom masks.
    """

    window: int = 16
    min_identity: float = 0.75
    min_words: int = 8
    masks: tuple[str, ...] = ("11111", "110111", "110001011", "11000100011")


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Flag documents that overlap a benchmark item.

    Adds ``contaminated``, ``item_ids`` (the overlapping items, in ascending order) and
    ``matched_words`` (the maximum across all overlaps).

    ``benchmark`` has ``item_id`` and ``text`` columns. Case, punctuation and whitespace are
    ignored. Text on either side that is null or shorter than ``min_words`` never matches. All
    documents are returned, including duplicates. An item with a null id still flags a document, but
    is omitted from ``item_ids``.
    """
    with scratch_space(docs.sparkSession) as scratch:
        overlaps = _find_overlaps(docs, benchmark, config, scratch)
        matches = store(
            overlaps.groupBy("digest").agg(
                F.array_sort(F.collect_set("item_id")).alias("item_ids"),
                F.max("matched_words").alias("matched_words"),
            )
        )
    joined, match_col = join_by_text_digest(docs, matches)
    match = F.col(match_col)
    output_columns = {
        "contaminated": match.isNotNull(),
        "item_ids": F.coalesce(match.item_ids, F.array()),
        "matched_words": F.coalesce(match.matched_words, F.lit(0)),
    }
    return joined.withColumns(output_columns).drop(match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that :func:`flag_contaminated` would flag, leaving the rest unchanged."""
    with scratch_space(docs.sparkSession) as scratch:
        matches = store(
            _find_overlaps(docs, benchmark, config, scratch).select("digest").distinct()
        )
    joined, match_col = join_by_text_digest(docs, matches)
    return joined.where(F.col(match_col).isNull()).drop(match_col)


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig, scratch: Folder
) -> DataFrame:
    """Return ``digest``, ``item_id`` and ``matched_words`` for each verified alignment."""
    items = _with_seeds(benchmark.select("item_id", "text").distinct(), config.masks)
    items = store(
        items.drop("text").withColumn("item", F.monotonically_increasing_id()), scratch
    )
    item_seeds = items.select(
        "item", F.size("words").alias("length"), F.inline("seeds")
    )
    item_seeds = materialize_with_count(
        item_seeds.withColumnRenamed("place", "item_place"), scratch
    )

    bloom_filter = _build_bloom_filter(item_seeds.rows, item_seeds.count)
    candidates = _with_seeds(docs.select("text"), config.masks, bloom_filter)
    candidates = candidates.select(text_digest().alias("digest"), "words", "seeds")
    candidates = store(candidates.dropDuplicates(["digest"]), scratch)

    hits = candidates.select("digest", F.inline("seeds")).join(item_seeds.rows, "seed")
    shift = (F.col("place") - F.col("item_place")).alias("shift")
    alignments = store(
        hits.select("digest", "item", "length", shift).distinct(), scratch
    )
    passage = F.slice(
        "words", F.greatest("shift", F.lit(0)) + 1, F.col("length")
    ).alias("passage")
    passages = alignments.join(candidates, "digest").select(
        "digest", "item", "shift", passage
    )
    return _verify_alignments(passages.join(items.drop("seeds"), "item"), config)


def _with_seeds(
    df: DataFrame, masks: tuple[str, ...], bloom_filter: np.ndarray | None = None
) -> DataFrame:
    """Add hashed ``words`` and the ``seeds`` that pass ``bloom_filter``; drop rows with no seeds."""
    broadcast_filter = df.sparkSession.sparkContext.broadcast(bloom_filter)

    def extract_seeds(texts: list[str]) -> pa.Array:
        word_hashes = words(texts, folded_alphabet())
        mask_results = []
        for mask in masks:
            seeds = hash_ngrams(
                word_hashes, [pos for pos, bit in enumerate(mask) if bit == "1"]
            )
            hit_indices = _probe_bloom_filter(seeds.values, broadcast_filter.value)
            row_indices = np.searchsorted(seeds.offsets, hit_indices, side="right") - 1
            mask_results.append(
                (
                    row_indices,
                    seeds.values[hit_indices],
                    hit_indices - seeds.offsets[row_indices],
                )
            )
        row_indices, seeds, positions = map(np.concatenate, zip(*mask_results))
        order = np.argsort(row_indices, kind="stable")
        by_text = Ragged.of_lengths(
            order, np.bincount(row_indices, minlength=len(texts))
        )
        entries = as_struct(
            seed=seeds[order].view(np.int64), place=positions[order].astype(np.int32)
        )
        return as_struct(
            words=word_hashes.where((by_text.lengths > 0)[word_hashes.rows]).to_arrow(),
            seeds=pa.ListArray.from_arrays(
                pa.array(by_text.offsets, pa.int32()), entries
            ),
        )

    seeded = df.withColumn(
        "seeded", map_texts(df.sparkSession, "text", extract_seeds, _SEEDED_SCHEMA)
    )
    return seeded.select(*df.columns, "seeded.*").where(F.size("seeds") > 0)


def _build_bloom_filter(seeds: DataFrame, num_seeds: int) -> np.ndarray:
    """Build a blocked Bloom filter of the seeds as an array of 64-bit blocks.

    Once the filter reaches its maximum size, more seeds only raise the false positive rate.
    """
    index_bits = next(
        (bits for bits in _BLOOM_SIZE_BITS if 4 * num_seeds <= 1 << bits),
        _BLOOM_SIZE_BITS[-1],
    )
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _PROBE_SHIFTS
    )
    blocks = seeds.groupBy(F.shiftrightunsigned("seed", 64 - index_bits)).agg(
        F.bit_or(F.expr(bitmask_sql))
    )
    block_indices, block_values = (
        column.to_numpy() for column in blocks.toArrow().columns
    )
    bloom_filter = np.zeros(1 << index_bits, np.uint64)
    bloom_filter[block_indices] = block_values.view(np.uint64)
    return bloom_filter


def _probe_bloom_filter(
    seeds: np.ndarray, bloom_filter: np.ndarray | None
) -> np.ndarray:
    """Return the indices of the seeds that may be in the filter, or all indices if it is None."""
    if bloom_filter is None:
        return np.arange(len(seeds))
    blocks = bloom_filter.take(hash_bucket(seeds, len(bloom_filter).bit_length() - 1))
    hit_indices = np.flatnonzero(blocks != 0)
    for shift in _PROBE_SHIFTS:
        hit_indices = hit_indices[
            (blocks[hit_indices] >> (seeds[hit_indices] >> shift & 63) & 1) == 1
        ]
    return hit_indices


def _verify_alignments(alignments: DataFrame, config: OverlapConfig) -> DataFrame:
    """Keep the alignments that meet the overlap thresholds.

    Each ``passage`` is compared with the item's ``words``, which start at document offset ``shift``.
    """
    length = F.size("words")
    aligned_words = F.slice("words", F.greatest(-F.col("shift"), F.lit(0)) + 1, length)
    match_flags = F.zip_with(
        "passage", aligned_words, lambda doc_word, item_word: doc_word == item_word
    )
    match_positions = F.array_compact(
        F.transform(match_flags, lambda is_match, pos: F.when(is_match, pos))
    )
    window = F.least(length, F.lit(config.window))
    min_matches = F.greatest(
        F.ceil(window * config.min_identity).cast("int"), F.lit(config.min_words)
    )

    def count_matches_if_overlap(positions: Column) -> Column:
        spans = F.transform(
            positions, lambda pos, i: F.get(positions, i + min_matches - 1) - pos + 1
        )
        return F.when(F.array_min(spans) <= window, F.size(positions))

    matched_words = compute_once(match_positions, count_matches_if_overlap).alias(
        "matched_words"
    )
    return alignments.select("digest", "item_id", matched_words).dropna(
        subset="matched_words"
    )
