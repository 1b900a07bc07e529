"""Exact and near-duplicate line removal for a corpus, using only built-in Spark functions.

1. Compute a MinHash signature of each distinct line's character shingles and split it into bands.
2. Lines that match in a band share an LSH bucket and become candidate pairs.
3. Add an edge for each candidate pair whose exact shingle Jaccard similarity meets the threshold.
4. Find connected components with union-find and keep the first line of each component.

Buckets are not expanded into all pairs. Each line is first compared with its bucket's pivot, which
merges a large cluster of near duplicates with one comparison per line. Only pairs still in
different components are compared next, so the result matches an all-pairs comparison per bucket.
A bitmap filter prunes most pairs below the threshold without reading their text.
"""

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.functions.evaluation import prevent_filter_pushdown
from tillstream.llm.components import find_roots, with_root
from tillstream.llm.frames import (
    MaterializedTable,
    with_struct_fields,
    compute_once,
    store,
    materialize_with_count,
    temp_column_name,
    text_or_empty,
)
from tillstream.session import session_options
from tillstream.sources.files import Folder, scratch_space

# A pair of 64-bit hashes identifies the text of a line.
_LINE_KEY = ["line_hash", "line_check"]

_LENDERS = 4
_OUTLINE_WORDS = 32
_LINES_PER_LANE = 2048
_SHINGLES_PER_ROW = 4
_EMPTY_BIN = (1 << 31) - 1

# The Bloom filter is broadcast, so its size is capped at about 40 MB.
_KEYS_PER_CELL = 8
_MOST_CELLS = 1 << 20

# Size Spark's fast aggregation hash map to hold all of a task's lines.
_LARGE_FAST_AGGREGATE = {"spark.sql.codegen.aggregate.fastHashMap.capacityBit": "19"}

# Intermediate tables hold hashes, for which Parquet would build dictionaries only to discard them.
_NO_DICTIONARIES = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class LineDedupConfig:
    """Similarity threshold and MinHash LSH parameters for line deduplication.

    Lines with similarity ``s`` are candidates with probability ``1 - (1 - s**band_rows)**bands``:
    by default 0.995 at the threshold and 0.99998 at 0.9, slightly lower for very short lines. Keep
    ``bands * band_rows`` below ``spark.sql.codegen.maxFields``, or signatures are much slower.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    band_rows: int = 4


def deduplicate_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove lines from ``text`` that are exact or near duplicates of an earlier line.

    Adds ``n_lines`` (the original count) and ``n_removed_lines``. Lines are ordered by ``doc_id``,
    nulls first, then by position. Blank lines are always kept, and lines shorter than a shingle
    match only exact duplicates. Null and empty texts have no lines and are unchanged. Every row is
    returned, with empty text if all its lines were removed. Rows with the same id and text are
    treated as one document.
    """
    marked, removals_col = _mark_removals(docs, matching)
    positions = F.col(removals_col).places
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    result = F.struct(
        _remove_lines_at(positions).alias("text"),
        F.when(text_or_empty() == "", 0).otherwise(n_newlines + 1).alias("n_lines"),
        F.coalesce(F.array_size(positions), F.lit(0)).alias("n_removed_lines"),
    )
    return with_struct_fields(marked, result).drop(removals_col)


def drop_repeated_lines(
    docs: DataFrame, matching: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Like :func:`deduplicate_lines`, but add no columns and drop rows that become blank."""
    marked, removals_col = _mark_removals(docs, matching)
    cleaned = marked.withColumn(
        "text", prevent_filter_pushdown(_remove_lines_at(F.col(removals_col).places))
    )
    return cleaned.where(F.col(removals_col).isNull() | _has_content("text")).drop(
        removals_col
    )


def _mark_removals(docs: DataFrame, matching: LineDedupConfig) -> tuple[DataFrame, str]:
    """Return ``docs`` with a struct of line positions to remove (``places``), and its name."""
    spark = docs.sparkSession
    with scratch_space(spark) as scratch, session_options(spark, _NO_DICTIONARIES):
        with session_options(spark, _LARGE_FAST_AGGREGATE):
            signatures = store(
                _compute_minhash_signatures(_lines(docs), matching), scratch
            )
        members = _find_shared_buckets(signatures, scratch)
        candidates = materialize_with_count(
            _find_candidate_lines(signatures, members), scratch
        )
        occurrences = store(_find_occurrences(docs, candidates), scratch)
        texts = store(occurrences.select("node", "line").dropna().distinct(), scratch)
        members_with_pivots = _with_pivots(members, candidates.rows, scratch)
        roots = _cluster_near_duplicates(members_with_pivots, texts, matching, scratch)
        removals = store(_find_removal_positions(occurrences, roots, scratch))
    removals_col = temp_column_name()
    removal = F.col(removals_col)
    same_document = F.col("doc_id").eqNullSafe(removal.doc_id) & (
        _text_hash() == removal.text_hash
    )
    removal_structs = removals.select(F.struct("*").alias(removals_col))
    return (
        docs.join(_hint_shuffle_hash(removal_structs), same_document, "left"),
        removals_col,
    )


def _hint_shuffle_hash(side: DataFrame) -> DataFrame:
    """Hint a shuffle hash join with this as the build side, to avoid sorting the large side."""
    return side.hint("shuffle_hash")


def _bloom_filter_join(
    df: DataFrame, lookup: MaterializedTable, join_keys: list[str]
) -> DataFrame:
    """Run a selective inner join on hash keys without shuffling most unmatched rows of ``df``.

    Rows are prefiltered with a Bloom filter on the first join key. It has no false negatives; once
    it reaches its maximum size, extra keys only raise the false positive rate.
    """
    key = join_keys[0]
    n_cells = min(lookup.count // _KEYS_PER_CELL + 1, _MOST_CELLS)
    cell = F.shiftrightunsigned(key, 12) % n_cells
    bitmask = F.expr(
        f"shiftleft(1L, int({key} & 63)) | shiftleft(1L, int(({key} >> 6) & 63))"
    )
    bloom_filter = lookup.rows.groupBy(cell.alias("cell")).agg(
        F.bit_or(bitmask).alias("seen")
    )
    might_match = (cell == F.col("cell")) & (
        F.col("seen").bitwiseAND(bitmask) == bitmask
    )
    prefiltered = df.join(F.broadcast(bloom_filter), might_match).drop("cell", "seen")
    return prefiltered.join(_hint_shuffle_hash(lookup.rows), join_keys)


def _has_content(text_col: str) -> Column:
    """Check for non-blank text. Testing the first character usually avoids the costlier regex."""
    return (F.ascii(text_col) > ord(" ")) | F.col(text_col).rlike(r"\S")


def _text_hash() -> Column:
    return F.xxhash64(text_or_empty())


def _lines(docs: DataFrame) -> DataFrame:
    """Explode documents into non-blank lines, each with its key and position."""
    document = F.struct(
        "doc_id", _text_hash().alias("text_hash"), text_or_empty().alias("text")
    )
    return (
        _project_before_explode(docs, document)
        .select(
            "doc_id",
            "text_hash",
            F.posexplode(F.split("text", "\n")).alias("place", "line"),
        )
        .where(_has_content("line"))
        .withColumns(
            {
                "line_hash": F.xxhash64("line"),
                "line_check": F.xxhash64(F.lit(1), "line"),
            }
        )
    )


def _project_before_explode(df: DataFrame, fields: Column) -> DataFrame:
    """Project a struct's fields so that a later ``explode`` cannot recompute them per element."""
    return df.select(F.inline(F.array(fields)))


def _force_codegen_split(name: str) -> Column:
    """Wrap a column in an identity lambda to split a projection too large for the JVM to compile.

    When a projection contains a lambda, Spark generates many short methods instead of a single one.
    """
    return compute_once(F.col(name), lambda x: x).alias(name)


def _find_shared_buckets(signatures: DataFrame, scratch: Folder) -> DataFrame:
    """Return each ``node`` of every multi-node ``bucket``, with the bucket size as ``crowd``."""
    node_buckets = signatures.select("node", F.explode_outer("buckets").alias("bucket"))
    bucket_sizes = node_buckets.groupBy("bucket").agg(F.count("*").alias("crowd"))
    shared_buckets = materialize_with_count(
        bucket_sizes.where(F.col("crowd") > 1), scratch
    )
    return store(_bloom_filter_join(node_buckets, shared_buckets, ["bucket"]), scratch)


def _find_candidate_lines(signatures: DataFrame, members: DataFrame) -> DataFrame:
    """Return lines that repeat or share a bucket. ``company`` sums their shared bucket sizes."""
    candidates = members.groupBy("node").agg(F.sum("crowd").alias("company"))
    joined = signatures.drop("buckets").join(
        _hint_shuffle_hash(candidates), "node", "left"
    )
    return joined.where("company > 0 OR copies > 1")


def _find_occurrences(docs: DataFrame, candidates: MaterializedTable) -> DataFrame:
    """Return every position of each candidate line, with text only for lines to be compared."""
    text = F.when(F.col("company") > 0, F.col("line")).alias("line")
    position = F.struct("doc_id", "text_hash", "place").alias("at")
    return _bloom_filter_join(_lines(docs), candidates, _LINE_KEY).select(
        "node", position, text
    )


def _with_pivots(
    members: DataFrame, candidates: DataFrame, scratch: Folder
) -> DataFrame:
    """Add each bucket's ``pivot``, a representative line likely to match most of its members.

    The pivot is the line with the most collisions across all bands, with ties broken by copy count.
    """
    pivot_expr = F.max(F.struct("company", "copies", "node")).node.alias("pivot")
    pivots = store(
        members.join(candidates, "node").groupBy("bucket").agg(pivot_expr), scratch
    )
    return store(members.join(pivots, "bucket"), scratch)


def _cluster_near_duplicates(
    members: DataFrame, texts: DataFrame, matching: LineDedupConfig, scratch: Folder
) -> DataFrame:
    """Cluster near-duplicate lines that share a bucket and return their union-find roots."""
    bitmaps = store(_build_shingle_bitmaps(texts, matching), scratch)

    non_pivots = members.where(F.col("node") != F.col("pivot"))
    pivot_pairs = (
        non_pivots.select(F.col("pivot").alias("left"), F.col("node").alias("right"))
        .distinct()
        .join(_as_join_side("left", bitmaps), "left")
        .join(_as_join_side("right", bitmaps), "right")
        .where(_passes_bitmap_filter(matching))
    )
    roots = find_roots(_verify_pairs(pivot_pairs, texts, matching), scratch)

    unresolved = store(
        _find_unresolved_buckets(non_pivots, roots, scratch).join(bitmaps, "node"),
        scratch,
    )
    return find_roots(
        _verify_pairs(_still_apart(unresolved, matching), texts, matching),
        scratch,
        roots,
    )


def _find_unresolved_buckets(
    non_pivots: DataFrame, roots: DataFrame, scratch: Folder
) -> DataFrame:
    """Return non-pivots of buckets where they differ in ``root``, mapping ``pivot`` to its root."""
    pairable = non_pivots.where(F.col("crowd") > 2)
    with_roots = with_root(
        with_root(pairable, roots, "node", "root"), roots, "pivot", "pivot"
    )
    with_roots = store(with_roots, scratch)
    buckets = with_roots.groupBy("bucket").agg(
        (F.min("root") < F.max("root")).alias("divided")
    )
    unresolved = store(buckets.where("divided").select("bucket"), scratch)
    return store(with_roots.join(unresolved, "bucket"), scratch)


def _still_apart(rooted: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return pairs that share a bucket but not a component and that pass the bitmap filter.

    At least one line of each pair is outside the pivot's component. Large buckets are salted
    (``lane``) to handle skew, and these unmatched lines are replicated to every salt value.
    """
    n_salts = F.ceil(F.col("crowd") / _LINES_PER_LANE)
    unmatched = rooted.where(F.col("root") != F.col("pivot"))
    unmatched = unmatched.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    salted = rooted.withColumn("lane", F.pmod(F.xxhash64("node"), n_salts))
    join_condition = F.expr(
        "left_bucket = right_bucket AND left_lane = right_lane AND left_root <> right_root "
        "AND (`left` < `right` OR right_root = right_pivot)"
    )
    left = _as_join_side("left", unmatched)
    right = _as_join_side("right", salted)
    return left.join(right, join_condition & _passes_bitmap_filter(matching))


def _as_join_side(side: str, lines: DataFrame) -> DataFrame:
    """Alias columns for one side of a join. Non-nullable bitmaps keep the generated code small."""
    exprs = {
        name: f"coalesce({name}, 0)" if "bits" in name else name
        for name in lines.columns
    }
    renamed = (
        f"{expr} AS {side}_{name}" for name, expr in exprs.items() if name != "node"
    )
    return lines.selectExpr(f"node AS `{side}`", *renamed)


def _compute_minhash_signatures(
    lines: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return each distinct line's key, ``node`` id, count (``copies``) and one bucket per band.

    Uses one-permutation MinHash (Li, Owen and Zhang, 2012): each shingle is hashed once and
    contributes to one bin's minimum. Shingle rows exist only inside the generated aggregation loop.
    Each row holds several shingles, since looking up a line's bins costs more than hashing one.
    """
    n_bins = matching.bands * matching.band_rows
    shingles = _bin_shingles(lines, matching.shingle_chars, n_bins)
    min_ranks = [
        _min_rank(bin_index).alias(f"bin{bin_index}") for bin_index in range(n_bins)
    ]
    copies = F.expr("count(*) FILTER (WHERE start = 1) AS copies")
    signature = [_first_filled_bin(bin_index, n_bins) for bin_index in range(n_bins)]
    buckets = [
        F.xxhash64(F.lit(band), *signature[band :: matching.bands])
        for band in range(matching.bands)
    ]
    return (
        shingles.groupBy(*_LINE_KEY)
        .agg(copies, *min_ranks)
        .withColumn(
            "least", F.least(*(f"bin{n}" for n in range(n_bins)), F.lit(_EMPTY_BIN))
        )
        .select(
            *_LINE_KEY,
            _force_codegen_split("copies"),
            F.array(*buckets).alias("buckets"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _bin_shingles(lines: DataFrame, width: int, n_bins: int) -> DataFrame:
    """Return the ranks, target bins and bin bitmask for the group of shingles at each ``start``.

    A line's last group is padded with its last shingle, which does not affect any minimum.
    """
    points = F.col("points")
    slots = range(_SHINGLES_PER_ROW)
    starts = F.sequence(F.lit(1), F.col("last"), F.lit(4 * _SHINGLES_PER_ROW))
    positions = (F.least(F.col("start") + 4 * slot, "last") for slot in slots)
    hashes = (
        _shingle_hash(points, pos, width).alias(f"hash{n}")
        for n, pos in enumerate(positions)
    )
    ranks = (f"int(hash{n} >> 32) AS rank{n}" for n in slots)
    target_bins = (
        f"int((hash{n} & 65535) * {n_bins} >> 16) AS target{n}" for n in slots
    )
    return (
        _project_before_explode(
            lines, F.struct(*_LINE_KEY, _code_points("line").alias("points"))
        )
        .withColumn("last", _last_shingle_start(points, width))
        .withColumn("start", F.explode(starts))
        .select(*_LINE_KEY, "start", *hashes)
        .selectExpr(*_LINE_KEY, "start", *ranks, *target_bins)
        .withColumn(
            "hit", F.expr(" | ".join(f"shiftleft(1L, target{n})" for n in slots))
        )
    )


def _min_rank(number: int) -> Column:
    ranks = (
        f"if(target{n} = {number}, rank{n}, {_EMPTY_BIN})"
        for n in range(_SHINGLES_PER_ROW)
    )
    min_expr = f"min(least({', '.join(ranks)})) FILTER (WHERE (hit & shiftleft(1L, {number})) <> 0)"
    return F.expr(f"coalesce({min_expr}, {_EMPTY_BIN})")


def _first_filled_bin(number: int, n_bins: int) -> Column:
    """Densify a bin left empty by a short line, trying the same fallback bins for every line."""
    fallback_bins = random.Random(number).choices(range(n_bins), k=_LENDERS)
    expr = "least"
    for n in reversed((number, *fallback_bins)):
        expr = f"if(bin{n} < {_EMPTY_BIN}, bin{n}, {expr})"
    return F.expr(expr)


def _code_points(line_col: str) -> Column:
    """Encode a line as fixed-width UTF-32, so shingles can be sliced without scanning."""
    return F.encode(line_col, "UTF-32")


def _last_shingle_start(points: Column, width: int) -> Column:
    return F.greatest(F.length(points) - (4 * width - 1), F.lit(1))


def _shingle_hash(points: Column, start: Column, width: int) -> Column:
    return F.xxhash64(F.substring(points, start, 4 * width))


def _all_shingle_hashes(line_col: str, width: int) -> Column:
    def hash_shingles(points: Column) -> Column:
        starts = F.sequence(F.lit(1), _last_shingle_start(points, width), F.lit(4))
        return F.transform(starts, lambda pos: _shingle_hash(points, pos, width))

    return compute_once(_code_points(line_col), hash_shingles)


def _build_shingle_bitmaps(texts: DataFrame, matching: LineDedupConfig) -> DataFrame:
    """Return each line's distinct shingle count (``size``) and an XOR bitmap of those shingles."""
    hashes = _all_shingle_hashes("line", matching.shingle_chars)
    shingles = (
        texts.select("node", prevent_filter_pushdown(hashes).alias("shingles"))
        .select("node", F.explode_outer(F.array_distinct("shingles")).alias("shingle"))
        .selectExpr(
            "node",
            f"(shingle >>> 6) % {_OUTLINE_WORDS} AS word",
            "shiftleft(1L, int(shingle & 63)) AS bit",
        )
    )
    words = (
        f"bit_xor(bit) FILTER (WHERE word = {n}) AS bits{n}"
        for n in range(_OUTLINE_WORDS)
    )
    return shingles.groupBy("node").agg(F.count("*").alias("size"), *map(F.expr, words))


def _passes_bitmap_filter(matching: LineDedupConfig) -> Column:
    """Build a cheap filter that keeps all pairs meeting the threshold and rejects most others.

    The Hamming distance between two bitmaps is a lower bound on the size of the shingle sets'
    symmetric difference (the bitmap filter of Sandes, Teodoro and Melo, 2020).
    """
    bit_counts = (
        f"bit_count(left_bits{n} ^ right_bits{n})" for n in range(_OUTLINE_WORDS)
    )
    min_diff = F.greatest(
        F.expr(" + ".join(bit_counts)), F.expr("abs(left_size - right_size)")
    )
    return _reaches_threshold(min_diff, matching)


def _reaches_threshold(diff_size: Column, matching: LineDedupConfig) -> Column:
    total_size = F.col("left_size") + F.col("right_size")
    return diff_size * (1 + matching.threshold) <= total_size * (
        1 - matching.threshold + 1e-12
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, matching: LineDedupConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the threshold."""
    pairs = pairs.select("left", "right", "left_size", "right_size").distinct()
    for side in ("left", "right"):
        pairs = pairs.join(_as_join_side(side, texts.select("node", "line")), side)
    shingles = (
        _all_shingle_hashes(line_col, matching.shingle_chars)
        for line_col in ("left_line", "right_line")
    )
    diff_size = (
        F.col("left_size")
        + F.col("right_size")
        - 2 * F.size(F.array_intersect(*shingles))
    )
    return pairs.where(_reaches_threshold(diff_size, matching))


def _find_removal_positions(
    occurrences: DataFrame, roots: DataFrame, scratch: Folder
) -> DataFrame:
    """Return the line positions to remove (``places``) for each affected document."""
    with_roots = with_root(occurrences.drop("line"), roots, "node", "root")
    earliest = store(
        with_roots.groupBy("root").agg(F.min("at").alias("first")), scratch
    )
    duplicates = (
        with_roots.join(earliest, "root")
        .where(F.col("at") != F.col("first"))
        .select("at.*")
    )
    return duplicates.groupBy("doc_id", "text_hash").agg(
        F.collect_set("place").alias("places")
    )


def _remove_lines_at(places: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        kept_positions = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
        return F.array_join(F.transform(kept_positions, lambda pos: lines[pos]), "\n")

    cleaned_text = compute_once(F.split(text_or_empty(), "\n"), join_remaining_lines)
    return F.when(places.isNull(), F.col("text")).otherwise(cleaned_text)
