from pathlib import Path

import corpus_pipeline
from tests.comparison import rows, values
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    SYLLABLES,
    replace_random_words,
    edge_case_rows,
    random_text,
)

CLEAN_DOCS = [
    (100 * n + seed, random_text(seed, 80, lang), lang)
    for n, lang in enumerate(SYLLABLES)
    for seed in range(20)
]
BENCHMARK_ITEM = random_text(777, 30)


def write_tables(spark, data_dir: Path, docs: list[tuple]) -> str:
    documents_df = spark.createDataFrame(
        [(*doc, None, None) for doc in docs], DOCUMENTS_SCHEMA
    )
    documents_df.selectExpr("*", "1 AS digest", "1 AS score", "1 AS row").write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, tmp_path):
    dropped_by_stage = {
        "language_id": [(1000, "12 34 ?!", "north"), (1001, None, None)],
        "exact_dedup": [(-1, CLEAN_DOCS[0][1], "north")],
        "near_dedup": [(1002, replace_random_words(CLEAN_DOCS[1][1], 1, 1), None)],
        "decontamination": [
            (1003, f"{random_text(778, 50)} {BENCHMARK_ITEM}", "north")
        ],
    }
    data_dir = write_tables(
        spark,
        tmp_path,
        CLEAN_DOCS + [doc for docs in dropped_by_stage.values() for doc in docs],
    )
    input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, input_df, data_dir).write.parquet(f"{data_dir}/{name}")
        output_df, dropped_ids = spark.read.parquet(f"{data_dir}/{name}"), {
            doc[0] for doc in dropped_by_stage[name]
        }
        assert output_df.dtypes == input_df.dtypes
        assert rows(output_df) == [
            row for row in rows(input_df) if row[0] not in dropped_ids
        ]
        input_df = output_df


def test_edge_case_rows_round_trip_through_tokenizer(spark, tmp_path):
    edge_case_docs = [(*row, None) for row in edge_case_rows()[:-1]]
    tokens_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, CLEAN_DOCS + edge_case_docs)
    )
    assert values(tokens_df, "doc_id") == [
        None,
        None,
        *sorted(doc[0] for doc in CLEAN_DOCS),
        9003,
        9004,
        9004,
    ]
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0
        for row in tokens_df.collect()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).isEmpty()
