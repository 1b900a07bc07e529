"""Homomorphic multiset fingerprints of documents, using only built-in Spark functions.

Each paragraph is hashed to a vector of 64 lanes. A document's fingerprint is the hex-encoded sum of
its paragraph vectors modulo 2**32. The sum is order-independent but counts duplicates, and a
paragraph can be inserted or deleted without reading the rest of the document.

A paragraph's lanes are the bytes of its SHA-512 digest, centred on zero. This leaves headroom for
the sums, so the cosine similarity of two fingerprints estimates the fraction of shared paragraphs.
Accidental collisions are negligible, but the scheme is not designed to resist adversarial input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.llm.frames import compute_once

LANES = 64
_LANE_DIGITS = 8
_MODULUS = 16**_LANE_DIGITS


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add a column with the :func:`fingerprint` of each row's full ``text``."""
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def fingerprint(text: Column) -> Column:
    """Compute the fingerprint of a text's paragraphs (its non-empty lines, taken verbatim).

    Null or empty text has no paragraphs, so its fingerprint is all zeros.
    """
    return _written(_vector_sum(text))


def insert_paragraphs(before: Column, text: Column) -> Column:
    """Return the fingerprint ``before`` with the paragraphs of ``text`` added."""
    return _written(
        F.zip_with(_lanes(before), _vector_sum(text), lambda lane, delta: lane + delta)
    )


def delete_paragraphs(before: Column, text: Column) -> Column:
    """Return the fingerprint ``before`` with the paragraphs of ``text`` removed."""
    return _written(
        F.zip_with(_lanes(before), _vector_sum(text), lambda lane, delta: lane - delta)
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints, from 0 to 1; identical ones score exactly 1.

    This estimates the cosine similarity of the documents' paragraph count vectors, with a standard
    error of at most 1/8. As in the update functions, a null fingerprint is treated as an empty
    document.
    """

    def cosine_similarity(pair: Column) -> Column:
        u, v = pair[0], pair[1]
        estimate = F.try_divide(_dot(u, v), F.sqrt(_dot(u, u) * _dot(v, v)))
        clamped = F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0))
        return F.when(u == v, 1.0).otherwise(clamped)

    return compute_once(F.array(_lanes(left), _lanes(right)), cosine_similarity)


def _vector_sum(text: Column) -> Column:
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")
    digests = F.transform(
        F.array_remove(lines, ""), lambda line: F.sha2(line, 512).cast("binary")
    )

    def add_digest(acc: Column, digest: Column) -> Column:
        return F.transform(
            acc, lambda total, i: total + 2 * _parse_hex_at(digest, i, 2) - 255
        )

    return F.aggregate(
        digests, F.array_repeat(F.lit(0).cast("long"), LANES), add_digest
    )


def _written(lanes: Column) -> Column:
    hex_lanes = F.transform(
        lanes,
        lambda lane: F.lpad(F.hex(F.pmod(lane, F.lit(_MODULUS))), _LANE_DIGITS, "0"),
    )
    return F.lower(F.array_join(hex_lanes, ""))


def _lanes(fingerprint_hex: Column) -> Column:
    """Decode a hex fingerprint into its lanes as signed 32-bit values."""
    half = _MODULUS // 2

    def parse_lanes(hex_digits: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.lit(LANES - 1)),
            lambda i: (_parse_hex_at(hex_digits, i, _LANE_DIGITS) + half) % _MODULUS
            - half,
        )

    zeros = F.lit("0" * _LANE_DIGITS * LANES)
    return compute_once(F.coalesce(fingerprint_hex, zeros).cast("binary"), parse_lanes)


def _parse_hex_at(hex_digits: Column, index: Column, width: int) -> Column:
    """Parse the fixed-width hex number at ``index``. The input is binary to allow direct indexing."""
    return F.conv(
        F.substring(hex_digits, index * width + 1, width).cast("string"), 16, 10
    ).cast("long")


def _dot(left: Column, right: Column) -> Column:
    products = F.zip_with(left, right, lambda x, y: x.cast("double") * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)
