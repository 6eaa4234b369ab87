from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, rows
from tests.llm.corpora import make_corpus_df, edge_case_rows, random_text
from tickloom.llm.exact_dedup import drop_exact_duplicates, exact_duplicates

ROWS = [
    *((i, "a third of all rows") for i in range(40)),
    *((100 + i, random_text(i % 30, 20)) for i in range(70)),
    *(
        (200 + i, text)
        for i, text in enumerate(
            ["Case", "case", "case ", "x" * 2_000_000, "x" * 2_000_000]
        )
    ),
    (None, "case"),
    *edge_case_rows(),
]
DIGEST_FACTORIES = {
    "sha256": lambda: None,
    "colliding": lambda: F.coalesce(F.length("text"), F.lit(0)) % 3,
}


def expected_report() -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for text, ids in ids_by_text.items()
    }
    return [
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


@pytest.mark.parametrize("routing", DIGEST_FACTORIES)
@pytest.mark.parametrize("rows_per_salt", [2, 1000])
def test_groups_identical_texts_regardless_of_digest_and_salting(
    spark, routing, rows_per_salt
):
    docs = make_corpus_df(
        spark, ROWS, "digest", "salt", "content", "keep_id"
    ).repartition(5)
    assert_same_rows(
        exact_duplicates(docs, rows_per_salt, DIGEST_FACTORIES[routing]()).drop(
            "digest"
        ),
        expected_report(),
    )


@pytest.mark.parametrize("routing", DIGEST_FACTORIES)
def test_keeps_one_unchanged_row_per_text(spark, routing):
    docs = make_corpus_df(
        spark, ROWS, "rank", "others", "salts", "odd.name"
    ).repartition(5)
    deduplicated_df = drop_exact_duplicates(docs, 2, DIGEST_FACTORIES[routing]())
    sorted_rows = sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0))
    expected_by_text = {text or "": (doc_id, text) for doc_id, text in sorted_rows}
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df, [(*row, *["clash"] * 4) for row in expected_by_text.values()]
    )


def test_id_tie_break_is_independent_of_input_order(spark):
    tied_rows = [(1, "same", source) for source in "abcdef"]
    schema = "doc_id BIGINT, text STRING, source STRING"
    input_dfs = spark.createDataFrame(tied_rows, schema), spark.createDataFrame(
        tied_rows[::-1], schema
    )
    forward_result, reversed_result = (
        rows(drop_exact_duplicates(df)) for df in input_dfs
    )
    assert forward_result == reversed_result and len(forward_result) == 1


def test_empty_input_returns_empty_output(spark):
    assert exact_duplicates(make_corpus_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_corpus_df(spark, [])).isEmpty()
