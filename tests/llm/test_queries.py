"""Tests for the named queries against the sample tables."""

import hashlib
import html
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, to_sorted_records
from tests.llm import test_near_dedup, test_secret_scan, test_suffix_dedup
from tickloom.llm import queries


@pytest.fixture(scope="module")
def tables(data_root) -> str:
    return str(data_root / "sf0.01")


def read_column_by_id(data_dir, table_name: str, column_name: str) -> dict:
    """Return a column's values keyed by ID, which is the table's first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.exact_copies]
)
def test_query_matches_duckdb_sql(spark, tables, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{tables}/{name}.parquet").create_view(name)
        expected = connection.sql(queries.duckdb_sql(query.__name__)).to_arrow_table()
    actual_df = query(spark, tables)
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected)


def test_language_id_accuracy_on_held_out_documents(spark, tables):
    true_langs = read_column_by_id(tables, "documents", "lang")
    held_out = [
        row
        for row in to_sorted_records(queries.document_languages(spark, tables))
        if row["held_out"]
    ]
    assert 0.2 < len(held_out) / len(true_langs) < 0.3
    assert sum(
        row["lang_pred"] == true_langs[row["doc_id"]] for row in held_out
    ) >= 0.98 * len(held_out)


def test_extracts_text_blocks_from_article_element(spark, tables):
    def extract_article_text(page_html: str) -> str:
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page_html)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        page_id: extract_article_text(page_html)
        for page_id, page_html in read_column_by_id(tables, "pages", "html").items()
    }
    actual_df = queries.page_articles(spark, tables).drop("url")
    assert_same_rows(
        actual_df, [(page_id, text, len(text)) for page_id, text in expected.items()]
    )


def test_secret_counts_and_digests(spark, tables):
    def summarize_spans(spans: list[tuple]) -> tuple:
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        return *counts, sha256(serialized.encode()), serialized

    texts = read_column_by_id(tables, "documents", "text")
    expected = [
        (doc_id, *summarize_spans(test_secret_scan.base_spans(text, assign_group=0)))
        for doc_id, text in texts.items()
    ]
    assert_same_rows(queries.leaked_secrets(spark, tables), expected)


def test_secret_assignment_span_includes_keyword_and_value(spark, tmp_path):
    # All keys and passwords here are synthetic test data.
    cases = [
        ("\U0001f600 Password = 'hunter22'", (1, 0, 0), "assign:2:22"),
        ('{"API_KEY": "AKIA' + "Z" * 16 + '"}', (1, 1, 0), "assign:2:33,access:13:33"),
        ("token=" + "a1" * 12, (1, 0, 1), "assign:0:30,hex:6:30"),
        ("0" * 23 + "apikey:sesame", (1, 0, 1), "hex:0:24,assign:23:36"),
        ("password = short", (0, 0, 0), ""),
        (None, (0, 0, 0), ""),
    ]
    documents = pa.table(
        {"doc_id": range(len(cases)), "text": [text for text, _, _ in cases]}
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    expected = [
        (doc_id, *counts, sha256(spans.encode()), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_same_rows(queries.leaked_secrets(spark, str(tmp_path)), expected)


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, data_root, tmp_path
):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    pq.write_table(labels.slice(1000), tmp_path / "labels.parquet")
    predictions = {
        row["doc_id"]: row["toxic"]
        for row in to_sorted_records(queries.toxicity_severity(spark, str(tmp_path)))
    }
    held_out = labels.slice(0, 1000).to_pylist()
    toxic_preds, clean_preds = (
        [predictions[row["doc_id"]] for row in held_out if row["toxic"] == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.9 * len(toxic_preds)
    assert sum(clean_preds) <= 0.005 * len(clean_preds)


def test_repeated_passages_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    results = test_suffix_dedup.brute_force(
        list(read_column_by_id(data_dir, "documents", "text").items()), 200
    )
    expected = [
        (doc_id, size, size - len(retained), len(spans), sha256(retained))
        for doc_id, size, spans, retained in results
    ]
    assert_same_rows(queries.repeated_passages(spark, str(data_dir)), expected)


def test_near_duplicates_match_brute_force(spark, tables):
    expected = test_near_dedup.brute_force(
        list(read_column_by_id(tables, "documents", "text").items()), 85
    )
    assert_same_rows(queries.near_copies(spark, tables), expected)


def test_tokens_decode_to_original_text(spark, tables):
    expected = [
        (doc_id, sha256(text.encode()))
        for doc_id, text in read_column_by_id(tables, "documents", "text").items()
    ]
    assert_same_rows(
        queries.token_round_trip(spark, tables).select("doc_id", "decoded_sha256"),
        expected,
    )


def test_all_pages_are_classified_and_rules_take_precedence(spark, tables):
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    actual = to_sorted_records(queries.url_verdicts(spark, tables))
    assert [row["page_id"] for row in actual] == sorted(
        read_column_by_id(tables, "pages", "url")
    )
    assert all(
        row["verdict"] == verdict_by_rule[row["rule"]] for row in actual if row["rule"]
    )
    assert all(
        row["verdict"] == ("block" if row["purity"] >= 0.8 else "allow")
        for row in actual
        if not row["rule"]
    )
