"""Full-table queries for each operator. Each query takes a SparkSession and a directory of input tables.

Queries that can be expressed in SQL have an equivalent DuckDB file of the same name next to this module.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.functions.columns import is_true
from tickloom.llm import (
    byte_bpe,
    decontamination,
    exact_dedup,
    html_extraction,
    language_id,
    near_dedup,
    secret_scan,
    suffix_dedup,
    toxicity,
    url_filter,
)
from tickloom.llm.minhash import LSHForest
from tickloom.llm.url_filter import UrlRule
from tickloom.sources.tables import table_path

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_vocabulary(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the standard vocabulary's BPE ranks from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    return byte_bpe.read_ranks(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def duckdb_sql(query_name: str) -> str:
    return Path(__file__).with_name(f"{query_name}.sql").read_text(encoding="utf-8")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matching benchmark items."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    sorted_item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return decontamination.benchmark_overlap(docs, benchmark).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% holdout set (``held_out``) is excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language_id.fit_language_model(docs.where(~_is_holdout()))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_true(_is_holdout()).alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text, marking the largest id in each group as the one to keep."""
    groups = exact_dedup.exact_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing site boilerplate."""
    articles = html_extraction.extract_main_text(
        read_corpus_table(spark, data_dir, "pages")
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the fixed-pattern matches.

    Spans cover the whole regex match, so an assignment's span starts at its keyword.
    """
    docs = read_corpus_table(spark, data_dir, "documents")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column | str) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(
        docs, secret_scan.frequent_identifiers(docs), whole_matches=True
    ).select(
        "doc_id",
        *(
            _array_size(filter_by_kind(kind)).alias(f"n_{kind}")
            for kind in secret_scan.BASE_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans("secrets").alias("spans"),
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's expected severity on the ``labels.toxic`` scale and flag predicted grades above 0."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.fit_severity_model(
        docs, labels.select("doc_id", F.col("toxic").alias("grade"))
    )
    scored = toxicity.score_severity(docs, model)
    return scored.select(
        "doc_id",
        F.round("severity", 6).alias("severity"),
        (F.col("grade") > 0).alias("toxic"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once and summarize the result per document."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )
    return suffix_dedup.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of the token ids and the decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs, read_vocabulary(tokenizer_dir)).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its path template with suspect words as labels."""
    pages = read_corpus_table(spark, data_dir, "pages")
    verdicts = url_filter.filter_urls(pages, URL_RULES, url_filter.has_suspect_word())
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% five-word shingle similarity, marking each cluster's smallest id to keep."""
    return near_dedup.near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), LSHForest(threshold=0.85)
    )


def _is_holdout() -> Column:
    """Return whether a document is in the deterministic 25% evaluation holdout, or null if its id is null."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def _array_size(array_col: Column | str) -> Column:
    return F.size(array_col).cast("long")
