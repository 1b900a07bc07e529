"""Corpus preprocessing pipeline: filter by language, deduplicate, decontaminate and tokenize.

Each stage writes its output as Parquet to shared storage for the next stage to read, so losing an
executor only requires recomputing its partitions of a single stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.bpe import decode_tokens, encode_texts
from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.frames import store, text_or_empty
from tillstream.llm.jaccard_join import drop_near_duplicates
from tillstream.llm.language_id import fit_languages, filter_by_language
from tillstream.llm.line_dedup import drop_repeated_lines
from tillstream.llm.queries import read_corpus_table, read_vocabulary
from tillstream.sources.files import scratch_space


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as one of the corpus's labelled languages.

    Drops texts that are null or contain no letters, and texts for which no language is more
    probable than all others combined. If no document has a ``lang`` label, the result is empty.
    """
    return filter_by_language(docs, fit_languages(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents that lose every line are dropped. Texts that were already null or blank are kept.
    """
    return drop_repeated_lines(docs).withColumn(
        "n_chars", F.length(text_or_empty()).cast("long")
    )


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles).

    Texts that are null or have no words never match and are kept. Duplicate rows are kept once.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``lossless`` (whether the IDs decode back to the text).

    Null text is encoded as an empty string.
    """
    vocabulary = read_vocabulary()
    decoded_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    is_lossless = F.col("decoded_text") == text_or_empty()
    return decoded_df.withColumn("lossless", is_lossless).drop("decoded_text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Only the final stage's output is retained."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch_space(spark) as scratch:
        for stage_number, (_, stage) in enumerate(STAGES, 1):
            docs = store(
                stage(spark, docs, sf_dir),
                scratch if stage_number < len(STAGES) else None,
            )
    return docs
