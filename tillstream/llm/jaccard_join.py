"""Exact Jaccard self-join of documents on word shingles, as a blocked sparse matrix product.

Let ``A`` be the incidence matrix with a row for each distinct text and a column for each shingle.
The pairwise overlaps are ``A @ A.T``. Only the tiles that can contain a match are computed:

1. Document frequencies are counted per column block. Columns with a single entry are pruned, as
   they add to no overlap, and so are rows with too few remaining entries to reach the threshold.
2. Prefix filtering: with columns sorted rarest first, matching rows must share a column within a
   prefix determined by their sizes. A row is only multiplied with the blocks its prefix overlaps.
3. Each tile accumulates overlaps panel by panel and discards the pairs below the threshold.

Each tile emits a spanning forest of its matches rather than every edge. The first pass probes with
one pivot row per column, which merges a large cluster of near-duplicates at linear cost. The second
pass probes with every row that may still have a match in another component, so none is missed.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Observation
from pyspark.sql import functions as F

from tillstream.llm.components import find_roots, with_root
from tillstream.llm.frames import (
    join_by_text_digest,
    store,
    materialize_with_count,
    text_digest,
    temp_column_name,
    text_or_empty,
)
from tillstream.llm.tasks import (
    as_strings,
    flat_map,
    chunk_slices,
    release_memory,
    ship_library,
)
from tillstream.llm.text import Ragged, hash_ngrams, spaced_alphabet, words
from tillstream.sources.files import Folder, scratch_space

# Blocks are limited by the size of their source text, and each side of a tile by its weight
# (shared shingles plus a fixed overhead per row).
_ROW_BLOCK_BYTES = 8 << 20
_COLUMN_BLOCK_BYTES = 12 << 20
_TILE_WEIGHT = 1 << 19
_ROW_WEIGHT = 1 << 10
_PANEL_COLUMNS = 4096


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest ``doc_id`` in the connected component.

    Documents match if the Jaccard similarity of their shingle sets is at least ``threshold``.
    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than ``shingle_words``
    forms a single shingle. A text that is null or has no words matches nothing, not even its exact
    duplicates. All rows are returned, including duplicates; ``component_id`` is null only if every
    id in the component is null.

    ``count_links`` also adds ``n_links``, the number of other rows that each row matches. This
    computes every tile of a near-duplicate cluster, so its cost is quadratic in the size of the
    largest cluster.
    """
    joined_df, component_col = join_by_text_digest(
        docs, _find_components(docs, shingle_words, threshold, count_links)
    )
    component = F.col(component_col)
    has_words = component["size"] > 0
    output_columns = {
        "n_shingles": component["size"],
        "component_id": F.when(has_words, component.component_id).otherwise(
            F.col("doc_id")
        ),
    }
    if count_links:
        output_columns["n_links"] = F.when(has_words, component.n_links).otherwise(0)
    return joined_df.withColumns(output_columns).drop(component_col)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row with the smallest id, unchanged, per :func:`cluster_near_duplicates` cluster."""
    joined_df, component_col = join_by_text_digest(
        docs, _find_components(docs, shingle_words, threshold)
    )
    has_no_words = F.col(component_col)["size"] == 0
    root_col = temp_column_name()
    return (
        joined_df.where(
            has_no_words | F.col("doc_id").eqNullSafe(F.col(component_col).component_id)
        )
        .withColumn(root_col, F.col(component_col).root)
        .drop(component_col)
        .dropDuplicates([root_col, "doc_id"])
        .drop(root_col)
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> Ragged:
    """Return the distinct 64-bit shingle hashes of each text."""
    sets = []
    for chunk in chunk_slices(texts):
        word_hashes = words(as_strings(texts[chunk]), spaced_alphabet())
        for tokens, shingles in zip(
            word_hashes, hash_ngrams(word_hashes, range(shingle_words))
        ):
            if 0 < len(tokens) < shingle_words:
                single_row = Ragged.of_lengths(tokens, [len(tokens)])
                shingles = hash_ngrams(single_row, range(len(tokens))).values
            ordered = np.sort(shingles)
            sets.append(
                np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))
            )
    return Ragged.of_lengths(
        np.concatenate(sets).view(np.int64), [len(row) for row in sets]
    )


def sum_shared_shingle_counts(block: pa.Table) -> pa.Table:
    """Sum ``counts`` per shingle and return each ``row_block``'s ``shingles`` with a total above 1.

    Uses a sort, because a hash table of all shingles would need many times the block's memory.
    """
    shingles, counts = (
        Ragged.from_arrow(block[name]) for name in ("shingles", "counts")
    )
    order = np.argsort(shingles.values, kind="stable")
    is_repeat = np.append(False, np.diff(shingles.values[order]) == 0)
    is_shared = is_repeat | np.roll(is_repeat, -1) | (counts.values > 1)[order]
    order = order[is_shared]
    columns = np.cumsum(~is_repeat[is_shared]) - 1
    totals = np.zeros_like(counts.values)
    totals[order] = np.bincount(columns, counts.values[order])[columns]
    shared = shingles.where(totals > 1)
    output_columns = {
        "row_block": block["row_block"],
        "shingles": shared.to_arrow(),
        "counts": Ragged(totals[totals > 1], shared.offsets).to_arrow(),
    }
    return pa.table(output_columns).filter(shared.lengths > 0)


def overlap_counts(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute ``left @ right.T`` for two sparse binary matrices, given as column labels per row.

    Only columns present on both sides contribute. They are multiplied one dense panel at a time.
    """
    labels, columns = np.unique(
        np.concatenate((left.values, right.values)), return_inverse=True
    )
    sides = np.split(columns, [len(left.values)])
    is_shared = np.logical_and(
        *(np.bincount(side, minlength=len(labels)) for side in sides)
    )
    shared_index = np.where(is_shared, np.cumsum(is_shared) - 1, -1)
    entries = [
        (matrix.rows, shared_index[side]) for matrix, side in zip((left, right), sides)
    ]

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_shared := int(is_shared.sum()), _PANEL_COLUMNS):
        width = min(_PANEL_COLUMNS, n_shared - start)
        panels = [np.zeros((height, width), np.float32) for height in overlaps.shape]
        for panel, (row_indices, col_indices) in zip(panels, entries):
            in_panel = (col_indices >= start) & (col_indices < start + width)
            panel[row_indices[in_panel], col_indices[in_panel] - start] = 1
        overlaps += (panels[0] @ panels[1].T).astype(np.int64)
    return overlaps


def spanning_forest_edges(adjacency: np.ndarray) -> Iterator[tuple[int, int]]:
    """Yield the ``(row, column)`` edges of a spanning forest of a bipartite adjacency matrix."""
    component_ids = np.arange(adjacency.shape[1])
    for row, neighbor_mask in enumerate(adjacency):
        columns = np.flatnonzero(neighbor_mask)
        adjacent_components, first_indices = np.unique(
            component_ids[columns], return_index=True
        )
        yield from ((row, column) for column in columns[first_indices].tolist())
        if len(adjacent_components) > 1:
            component_ids[np.isin(component_ids, adjacent_components)] = (
                adjacent_components[0]
            )


def _find_components(
    docs: DataFrame, shingle_words: int, threshold: float, count_links: bool = False
) -> DataFrame:
    """Return each text's ``digest``, ``size``, ``root``, ``component_id`` and optional ``n_links``."""
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    min_jaccard = Fraction(threshold).limit_denominator(1_000_000)
    ship_library(docs.sparkSession)
    with scratch_space(docs.sparkSession) as scratch:
        with scratch_space(docs.sparkSession) as staging:
            matrix = store(
                _build_incidence_matrix(docs, shingle_words, min_jaccard, staging),
                scratch,
            )
        product = _BlockedProduct(
            matrix.where(F.col("shared") > 0), min_jaccard, scratch
        )
        texts = with_root(
            matrix.drop("shared", "shingles"), product.roots(), "row", "root"
        )
        component_ids = store(
            texts.groupBy("root").agg(F.min("doc_id").alias("component_id")), scratch
        )
        if count_links:
            texts = texts.join(product.partners(), "row", "left")
            texts = texts.withColumn(
                "n_links", F.expr("coalesce(partners, 0) + copies - 1")
            )
        return store(
            texts.join(component_ids, "root").drop(
                "row", "doc_id", "copies", "partners"
            )
        )


def _build_incidence_matrix(
    docs: DataFrame, shingle_words: int, min_jaccard: Fraction, scratch: Folder
) -> DataFrame:
    """Build one ``row`` per distinct text, with its ``size`` and its ``shared`` ``shingles``.

    Shared shingles are those that also occur in other rows, sorted rarest first. The list is empty
    if there are too few to reach the threshold.
    """
    texts, total_bytes = _assign_row_blocks(docs, scratch)
    frequencies = store(
        _find_shared_shingles(texts, shingle_words, total_bytes), scratch
    )

    def prune_block(block: pa.Table, shingle_counts: pa.Table) -> pa.Table:
        sets = shingle_sets(block["text"].combine_chunks(), shingle_words)
        hashes = Ragged.from_arrow(shingle_counts["shingles"]).values
        counts = Ragged.from_arrow(shingle_counts["counts"]).values
        rarest_first = hashes[np.lexsort((hashes, counts))]
        ranks = (
            pc.index_in(sets.values, pa.array(rarest_first)).fill_null(-1).to_numpy()
        )
        shared = Ragged(ranks, sets.offsets).where(ranks >= 0)
        can_match = (
            shared.lengths * min_jaccard.denominator
            >= sets.lengths * min_jaccard.numerator
        )
        shared = shared.where(can_match[shared.rows])
        sorted_ranks = np.sort(shared.rows << 32 | shared.values) & 0xFFFFFFFF
        passthrough = {
            name: block[name] for name in ("row", "digest", "doc_id", "copies")
        }
        sizes = {"size": sets.lengths, "shared": shared.lengths}
        shingles = Ragged(rarest_first[sorted_ranks], shared.offsets).to_arrow()
        return pa.table({**passthrough, **sizes, "shingles": shingles})

    schema = (
        "row long, digest binary, doc_id long, copies long, "
        "size long, shared long, shingles array<long>"
    )
    blocks = texts.groupBy("row_block").cogroup(frequencies.groupBy("row_block"))
    return blocks.applyInArrow(
        lambda block, counts: _release_working_memory(prune_block(block, counts)),
        schema,
    )


def _assign_row_blocks(docs: DataFrame, scratch: Folder) -> tuple[DataFrame, int]:
    """Return the distinct texts with row and block ids, and their total size in bytes.

    Each block holds texts of similar length from a row id range small enough to guarantee they fit.
    """
    length = F.octet_length("text")
    range_bits = F.greatest(
        F.floor(F.log2(_ROW_BLOCK_BYTES / (length + 256))), F.lit(0)
    ).cast("int")
    range_id = F.call_function("shiftright", "row", range_bits)
    observation = Observation()
    texts = (
        docs.groupBy(text_or_empty().alias("text"))
        .agg(
            F.min(F.col("doc_id").cast("long")).alias("doc_id"),
            F.count("*").alias("copies"),
        )
        .withColumns({"digest": text_digest(), "row": F.monotonically_increasing_id()})
        .withColumn("row_block", F.xxhash64(range_bits, range_id))
        .observe(observation, F.sum(length).alias("bytes"))
    )
    return store(texts, scratch), observation.get["bytes"] or 0


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, total_bytes: int
) -> DataFrame:
    """Return each row block's ``shingles`` that occur in multiple rows, with their ``counts``.

    Counts are pre-aggregated per row block, so even very frequent shingles do not cause skew.
    """
    n_column_blocks = total_bytes // _COLUMN_BLOCK_BYTES + 1
    schema = "row_block long, shingles array<long>, counts array<long>"

    def partition_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row_block in batch["row_block"].unique():
            block_texts = batch["text"].filter(pc.equal(batch["row_block"], row_block))
            shingles, counts = np.unique(
                shingle_sets(block_texts, shingle_words).values, return_counts=True
            )
            hash_ranges = (shingles >> 32) * n_column_blocks >> 32
            range_ids, lengths = np.unique(hash_ranges, return_counts=True)
            yield pa.record_batch(
                {
                    "column_block": range_ids % n_column_blocks,
                    "row_block": pa.repeat(row_block, len(range_ids)),
                    "shingles": Ragged.of_lengths(shingles, lengths).to_arrow(),
                    "counts": Ragged.of_lengths(counts, lengths).to_arrow(),
                }
            )

    partial_counts = texts.select("row_block", "text").mapInArrow(
        lambda batches: flat_map(partition_shingles, batches),
        f"column_block long, {schema}",
    )
    return partial_counts.groupBy("column_block").applyInArrow(
        lambda block: _release_working_memory(sum_shared_shingle_counts(block)), schema
    )


def _release_working_memory(result: pa.Table) -> pa.Table:
    """Release the working memory used to compute a block and return its result unchanged."""
    release_memory()
    return result


class _BlockedProduct:
    """The product of the matrix and its transpose, computed only for the tiles a query needs.

    Each row is assigned to one block. A tile is the product of a block with the rows that probe it.
    """

    def __init__(self, matrix: DataFrame, min_jaccard: Fraction, scratch: Folder):
        self._matrix = matrix
        self._bound = min_jaccard
        self._scratch = scratch
        # Similar rows are likely to have the same MinHash, and therefore to share a block.
        min_hashes = matrix.select(
            "row", "shared", F.array_min("shingles").alias("anchor")
        )
        block_assignments = self._in_lanes(min_hashes, "anchor").select(
            "row", F.xxhash64("anchor", "lane")
        )
        self._homes = store(block_assignments.toDF("row", "block"), scratch)
        self._entries = store(
            _prefix_entries(matrix, min_jaccard).join(self._homes, "row"), scratch
        )

    def roots(self) -> DataFrame:
        """Return the union-find roots of the graph of matching rows."""
        entries, scratch = self._entries, self._scratch
        max_reach_row = F.max(F.struct("reach", "row", "shared")).alias("pivot")
        pivots = entries.groupBy("column").agg(max_reach_row)
        pivots = store(pivots.select("column", "pivot.row", "pivot.shared"), scratch)
        candidates = (
            entries.select("column", "block")
            .join(pivots, "column")
            .drop("column")
            .distinct()
        )
        roots = find_roots(self._forests(store(candidates, scratch)), scratch)

        # If two rows share a column but not a component, at least one is outside the pivot's
        # component, so only rows outside it need to probe.
        rooted_entries = with_root(entries, roots, "row", "root")
        pivot_roots = with_root(pivots, roots, "row", "host").select("column", "host")
        unmerged_entries = rooted_entries.join(pivot_roots, "column").where(
            F.col("root") != F.col("host")
        )
        candidates = materialize_with_count(
            _find_candidate_blocks(unmerged_entries, rooted_entries), scratch
        )
        return (
            find_roots(self._forests(candidates.rows), scratch, roots)
            if candidates.count
            else roots
        )

    def partners(self) -> DataFrame:
        """Count the matching documents for each ``row``, excluding exact duplicates."""
        min_jaccard = self._bound

        def count_matches(tile: pa.Table) -> pa.Table:
            probe_rows, block_rows, adjacency = _multiply_tile(tile, min_jaccard)
            match_counts = adjacency @ block_rows["copies"].to_numpy()
            return pa.table({"row": probe_rows["row"], "partners": match_counts})

        singletons = self._entries.withColumn("root", F.col("row"))
        tiles = self._tiles(
            store(_find_candidate_blocks(singletons, singletons), self._scratch)
        )
        counts = tiles.applyInArrow(count_matches, "row long, partners long").groupBy(
            "row"
        )
        return counts.agg(F.sum("partners").alias("partners"))

    def _forests(self, candidates: DataFrame) -> DataFrame:
        min_jaccard = self._bound

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            probe_rows, block_rows, adjacency = _multiply_tile(tile, min_jaccard)
            left, right = (
                np.array(list(spanning_forest_edges(adjacency)), np.int64)
                .reshape(-1, 2)
                .T
            )
            edges = {
                "left": probe_rows["row"].take(left),
                "right": block_rows["row"].take(right),
            }
            return pa.table(edges)

        return self._tiles(candidates).applyInArrow(
            build_spanning_forest, "left long, right long"
        )

    def _tiles(self, candidates: DataFrame) -> GroupedData:
        probe_rows = self._in_lanes(candidates, "block").select("block", "lane", "row")
        block_rows = (
            probe_rows.select("block", "lane").distinct().join(self._homes, "block")
        )
        tile_assignments = probe_rows.withColumn("visiting", F.lit(True)).unionByName(
            block_rows.withColumn("visiting", F.lit(False))
        )
        matrix_rows = self._matrix.select("row", "copies", "size", "shingles")
        return tile_assignments.join(matrix_rows, "row").groupBy("block", "lane")

    def _in_lanes(self, df: DataFrame, key: str) -> DataFrame:
        """Add a ``lane`` salt that splits skewed keys into groups that fit one side of a tile."""
        n_salts = F.ceil(F.sum(F.col("shared") + _ROW_WEIGHT) / _TILE_WEIGHT).alias(
            "lanes"
        )
        skewed_keys = store(
            df.groupBy(key).agg(n_salts).where(F.col("lanes") > 1), self._scratch
        )
        salt = F.pmod(F.xxhash64("row"), F.coalesce("lanes", F.lit(1)))
        return df.join(skewed_keys, key, "left").withColumn("lane", salt).drop("lanes")


def _prefix_entries(matrix: DataFrame, min_jaccard: Fraction) -> DataFrame:
    """Explode each row's prefix: every ``column`` that could be the first it shares with a match.

    The overlap is then at most the row's remaining shingles, which gives ``reach``, an upper bound
    on the size of the matching row.
    """
    numerator = min_jaccard.numerator
    denominator = min_jaccard.denominator
    prefix_length = F.expr(
        f"shared - (size * {numerator} + {denominator - 1}) div {denominator} + 1"
    ).cast("int")
    prefix = F.posexplode(F.slice("shingles", 1, prefix_length)).alias(
        "place", "column"
    )
    max_match_size = F.expr(
        f"(shared - place) * {numerator + denominator} div {numerator} - size"
    )
    return (
        matrix.select("row", "size", "shared", prefix)
        .withColumn("reach", max_match_size)
        .drop("place")
    )


def _find_candidate_blocks(probe_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the blocks in which each probe row may have a match with a different ``root``."""
    postings = entries.groupBy("column", "block").agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.when(F.min("root") == F.max("root"), F.min("root")).alias("only_root"),
    )
    is_candidate = (
        (F.col("least_size") <= F.col("reach"))
        & (F.col("size") <= F.col("most_reach"))
        & ~F.col("root").eqNullSafe(F.col("only_root"))
    )
    candidates = (
        probe_entries.drop("block").join(postings, "column").where(is_candidate)
    )
    return candidates.select("block", "row", "shared").distinct()


def _multiply_tile(
    tile: pa.Table, min_jaccard: Fraction
) -> tuple[pa.Table, pa.Table, np.ndarray]:
    """Return a tile's probe rows, its block rows and a mask of the pairs meeting the threshold."""
    sides = tile.filter(tile["visiting"]), tile.filter(pc.invert(tile["visiting"]))
    overlaps = overlap_counts(*(Ragged.from_arrow(side["shingles"]) for side in sides))
    union_sizes = np.add.outer(*(side["size"].to_numpy() for side in sides)) - overlaps
    is_distinct_pair = np.not_equal.outer(*(side["row"].to_numpy() for side in sides))
    return *sides, is_distinct_pair & (
        overlaps * min_jaccard.denominator >= union_sizes * min_jaccard.numerator
    )
