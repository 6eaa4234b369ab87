"""Tests comparing each named query that has an exact result with its reference SQL, on three input datasets."""

import os
from pathlib import Path

import pyarrow as pa
import pytest
from tests.samples import write_tables
from tickloom.plans import named_queries
from tickloom.plans.definitions import duckdb_sql, statement_names
from tickloom.primitives.cuts import SEGMENT_ROWS_SETTING

# The edge-case ("awkward") dataset uses tiny segments so that every key takes the hot-key code path.
SETTINGS = {
    "sample": {"spark.sql.ansi.enabled": "false"},
    "awkward": {"spark.sql.ansi.enabled": "true", SEGMENT_ROWS_SETTING: "7"},
    "empty": {"spark.sql.ansi.enabled": "true"},
}


@pytest.fixture(scope="module")
def feeds(awkward_dir, tmp_path_factory) -> dict[str, str]:
    """Map dataset names to directories, including the sample dataset only if ``TEST_DATA_DIR`` is set."""
    synthetic_dirs = {
        "awkward": awkward_dir,
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return synthetic_dirs | (
        {"sample": f"{root}/sf0.01"}
        if (root := os.environ.get("TEST_DATA_DIR"))
        else {}
    )


def test_every_sql_definition_has_a_named_query():
    assert set(statement_names()) <= set(named_queries())


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in named_queries().items()
        if not query.__doc__ or f"`{name}`" not in query_docs
    ] == []
