"""Corpus preprocessing pipeline: language ID, exact and near deduplication, decontamination, then BPE tokenization.

Each stage takes a session, the output of the previous stage, and the input table directory. All stages but the
last filter rows without modifying them. Null or duplicate ids and texts of any length are supported, extra
columns pass through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import byte_bpe, decontamination, exact_dedup, language_id, near_dedup
from tickloom.llm.columns import text_bytes
from tickloom.llm.queries import read_corpus_table, read_vocabulary
from tickloom.workspace import ScratchSpace, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a language labelled in ``documents``."""
    model = language_id.fit_language_model(
        read_corpus_table(spark, sf_dir, "documents")
    )
    return language_id.filter_by_language(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty texts are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near duplicates, linked by 80% overlap of five-word shingles.

    Texts without words are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts with at least 5% of their words in passages from ``benchmark``. Texts without words are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (empty for null text), token count, and whether decoding restores the text."""
    return byte_bpe.round_trip(docs, read_vocabulary()).select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == text_bytes()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is written as Parquet to the shared directory and read back, so losing an executor
    recomputes at most part of one stage. Each intermediate table is deleted as soon as the next one is written.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with ScratchSpace() as scratch:
        for _, stage in filter_stages:
            docs = scratch.only_table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir))
