"""Ready-to-run queries for the corpus operators, each taking ``(spark, data_dir)``."""

import hashlib
import os
import posixpath
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import Vocabulary, decode_tokens, encode_texts
from tillstream.llm.decontamination import flag_contaminated
from tillstream.llm.html_extraction import extract_main_text
from tillstream.llm.jaccard_join import cluster_near_duplicates
from tillstream.llm.language_id import fit_languages, identify_languages
from tillstream.llm.learning import assign_fold
from tillstream.llm.line_dedup import deduplicate_lines
from tillstream.llm.quality import fit_quality, score_quality
from tillstream.llm.text import Ragged
from tillstream.llm.toxicity import fit_toxicity, grade_toxicity
from tillstream.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from tillstream.sources.tables import table_path

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the 50,000-token byte-level vocabulary from a folder (default: ``$TOKENIZER_DIR``)."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {VOCABULARY_FILE}"
        )
    return Vocabulary.from_file(posixpath.join(folder, VOCABULARY_FILE))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a model trained on rule-matched URLs."""
    classified = classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "allow_probability"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 5).eqNullSafe(0)
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_quality(docs, model, threshold=0.3)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines across documents, keeping the first occurrence."""
    cleaned = deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the matching items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    flagged = flag_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "matched_words", "item_ids")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 on four-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    clustered = cluster_near_duplicates(docs, shingle_words=4, threshold=0.85)
    return clustered.select("doc_id", "n_shingles", "component_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select("page_id", "url", "text", "n_chars")


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning digests to compare with another tokenizer's."""
    vocabulary = read_vocabulary(tokenizer_dir)
    encoded = encode_texts(read_corpus_table(spark, data_dir, "documents"), vocabulary)
    return decode_tokens(encoded, vocabulary).select(
        "doc_id",
        "n_tokens",
        F.arrow_udf(_digest_ids, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the toxic flags and grade each document as clean (0), mild (1) or severe (2)."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    graded = grade_toxicity(
        docs, fit_toxicity(docs, labels, "toxic", split_flag_into=2)
    )
    return graded.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = assign_fold("doc_id", 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_languages(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _digest_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Compute the SHA-256 of each id list, encoded as little-endian unsigned 32-bit integers."""
    for batch in batches:
        digests = (
            hashlib.sha256(ids.astype("<u4")) for ids in Ragged.from_arrow(batch)
        )
        yield pa.array([digest.hexdigest() for digest in digests], pa.string())
