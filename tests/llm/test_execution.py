"""Tests for operator execution: physical plans, shuffles and recovery from task failures."""

import re

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_corpus_df,
    replace_random_words,
    edge_case_rows,
    random_text,
)
from tickloom import workspace
from tickloom.llm import queries
from tickloom.llm.__main__ import main
from tickloom.llm.decontamination import benchmark_overlap, drop_contaminated
from tickloom.llm.exact_dedup import exact_duplicates
from tickloom.llm.near_dedup import drop_near_duplicates, near_duplicates
from tickloom.llm.suffix_dedup import remove_repeats
from tickloom.llm.url_filter import filter_urls


@pytest.fixture
def plans_of(spark, data_root, monkeypatch, capsys):
    """Return a function that runs a query and captures each intermediate table's physical plan, then the result's."""
    write_parquet = workspace.write_parquet

    def explain_and_write(df: DataFrame, path: str) -> None:
        df.explain()
        write_parquet(df, path)

    def capture_plans(query) -> list[str]:
        query(spark, str(data_root / "sf0.001")).explain()
        return capsys.readouterr().out.split("== Physical Plan ==")[1:]

    monkeypatch.setattr(workspace, "write_parquet", explain_and_write)
    return capture_plans


@pytest.mark.parametrize("query", [queries.exact_copies, queries.url_verdicts])
def test_plans_use_only_built_in_functions(plans_of, query):
    assert not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans_of(query))
    )


@pytest.mark.parametrize(
    "query",
    [queries.near_copies, queries.repeated_passages, queries.benchmark_contamination],
)
def test_all_joins_have_join_keys(plans_of, query):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition", "".join(plans_of(query))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_languages,
        queries.leaked_secrets,
        queries.toxicity_severity,
        queries.token_round_trip,
    ],
)
def test_scoring_uses_single_pruned_scan_without_shuffle(plans_of, query):
    plan = plans_of(query)[-1]
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def make_skewed_corpus(session: SparkSession) -> DataFrame:
    """Build a corpus skewed by exact duplicates, near duplicates and a repeated row, all sharing one URL pattern."""
    rows = [(doc_id, random_text(1, 150)) for doc_id in range(20)]
    rows += [
        (doc_id, replace_random_words(random_text(2, 150), doc_id, 1))
        for doc_id in range(20, 40)
    ]
    docs = make_corpus_df(
        session,
        [*rows, *[(40, random_text(3, 150))] * 12, *edge_case_rows()],
        "salt",
        "salts",
        "hashed_key",
    )
    return docs.withColumn(
        "url", F.format_string("https://made-up.test/post/%d", "doc_id")
    )


def leaks(docs: DataFrame, operator=benchmark_overlap) -> DataFrame:
    items = [(1, random_text(1, 20)), (2, random_text(2, 30))]
    return operator(
        docs, docs.sparkSession.createDataFrame(items, "item_id BIGINT, text STRING")
    )


def without_leaks(docs: DataFrame) -> DataFrame:
    return leaks(docs, drop_contaminated)


def judged_urls(docs: DataFrame) -> DataFrame:
    return filter_urls(docs, [], F.col("doc_id") < 30)


@pytest.mark.parametrize(
    "operator", [drop_near_duplicates, leaks, without_leaks, judged_urls]
)
def test_salted_joins_match_broadcast_joins(spark, no_broadcasts, operator):
    salted_df, broadcast_df = (
        operator(make_skewed_corpus(session)) for session in (no_broadcasts, spark)
    )
    assert salted_df.columns == broadcast_df.columns
    assert sorted(salted_df.collect(), key=repr) == sorted(
        broadcast_df.collect(), key=repr
    )


@pytest.mark.parametrize(
    "operator", [exact_duplicates, near_duplicates, remove_repeats]
)
def test_task_retries_do_not_change_results(spark, operator):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    docs = make_corpus_df(
        spark,
        [
            (doc_id, replace_random_words(random_text(doc_id % 5, 150), doc_id % 10, 1))
            for doc_id in range(30)
        ],
    )
    failing_df = docs.mapInArrow(fail_on_first_attempt, docs.schema)
    assert sorted(operator(failing_df).collect()) == sorted(operator(docs).collect())


def test_cli_writes_result(spark, data_root, tmp_path):
    main(["exact_copies", str(data_root / "sf0.001"), str(tmp_path / "copies")])
    docs = queries.read_corpus_table(spark, str(data_root / "sf0.001"), "documents")
    assert spark.read.parquet(str(tmp_path / "copies")).count() == docs.count()
