"""Tests for table versioning, schema evolution and safe cleanup. All rows are synthetic."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.comparison import rows, values
from tests.samples import at, make_df
from tickloom.folders import Folder
from tickloom.functions.clock import timestamp_literal
from tickloom.plans.common import create_output_lake
from tickloom.plans.ingestion import bronze_ingest_stream
from tickloom.session import default_settings, run_concurrently
from tickloom.sources.versioned import AppendTable, SnapshotTable
from tickloom.workspace import ScratchSpace, materialize, get_shared_root

DATED_SCHEMA = "n BIGINT, trade_date DATE"
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_append_table_supports_time_travel_by_version_or_timestamp(spark, lake):
    table = AppendTable(spark, lake.path("numbers"), "n BIGINT")
    assert table.read().isEmpty()
    written = [
        table.append(
            make_df(spark, "n BIGINT", [(n,)]), n, clock=timestamp_literal(at(n))
        )
        for n in (0, 1, 1, 2)
    ]
    assert written == [True, True, False, True]
    assert (
        values(table.as_of_version(1), "n")
        == values(table.as_of_time(at(1)), "n")
        == [0, 1]
    )


def test_multi_version_append_is_idempotent(spark, lake):
    table = AppendTable(spark, lake.path("numbers"), DATED_SCHEMA, ["trade_date"])
    for _ in range(2):
        table.append_each(
            make_df(spark, DATED_SCHEMA, [(70, None), (-5, MONDAY), (70, TUESDAY)]),
            F.col("n"),
        )
    assert rows(table.read().select("version_no", "trade_date")) == [
        (0, MONDAY),
        (1, None),
        (1, TUESDAY),
    ]


def test_failed_write_leaves_no_files(spark, lake):
    table = AppendTable(spark, lake.path("numbers"), "n BIGINT")
    failing_df = spark.range(4).select(
        F.when(F.col("id") < 3, 1).otherwise(F.raise_error("made-up fault")).alias("n")
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.append(failing_df)
    assert list(Path(table.folder.path).iterdir()) == []


def test_version_without_commit_marker_is_ignored_and_rewritten(
    spark, lake, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(Folder, "mark", lambda *_: None)
        AppendTable(spark, lake.path("numbers"), "id BIGINT").append(spark.range(1), 0)
    table = AppendTable(spark, lake.path("numbers"), "id BIGINT")
    assert table.read().isEmpty()
    assert table.append(spark.range(3), 0)
    assert values(table.read(), "id") == [0, 1, 2]


def test_snapshot_overwrites_only_partitions_present_in_input(spark, lake):
    table = SnapshotTable(spark, lake.path("numbers"), DATED_SCHEMA, ["trade_date"])
    table.write(make_df(spark, DATED_SCHEMA, [(1, MONDAY), (2, TUESDAY)]))
    table.write(make_df(spark, DATED_SCHEMA, [(3, TUESDAY)]))
    assert values(table.read(), "n") == [1, 3]
    assert values(table.read(version_no=0), "n") == [1, 2]
    assert table.changed_since(0) == [str(TUESDAY)]


def test_cleanup_deletes_only_files_from_current_run(spark, lake):
    SnapshotTable(spark, lake.path("numbers"), "id BIGINT").write(spark.range(1))
    reopened_table = SnapshotTable(spark, lake.path("numbers"), "id BIGINT")
    reopened_table.write(spark.range(2))
    reopened_table.write(spark.range(3))
    reopened_table.discard_superseded()
    assert reopened_table.versions() == [0, 2]
    assert reopened_table.superseded() == [lake.path("numbers/version_no=0")]


def test_added_columns_are_null_in_older_rows(spark, lake):
    layer = lake.layer("numbers", DATED_SCHEMA, ("trade_date",))
    layer.append(make_df(spark, DATED_SCHEMA, [(1, MONDAY)]))
    layer.append(
        make_df(spark, f"{DATED_SCHEMA}, currency STRING", [(2, TUESDAY, "XTS")])
    )
    assert rows(layer.read_evolved()) == [(1, MONDAY, None), (2, TUESDAY, "XTS")]
    assert rows(layer.read_evolved().where(F.col("trade_date") == MONDAY)) == [
        (1, MONDAY, None)
    ]


def test_existing_directory_contents_are_not_overwritten(spark, tmp_path):
    (tmp_path / "kept").mkdir()
    with pytest.raises(FileExistsError):
        create_output_lake(spark, str(tmp_path))
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).new_child("kept")


def test_missing_input_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="tick_messages"):
        bronze_ingest_stream(spark, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert values(materialized_df, "id") == [0, 1, 2, 3, 4]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_scratch_tables_are_deleted_on_replace_or_context_exit(spark):
    def is_stored(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    with ScratchSpace() as scratch:
        first_df = scratch.table(spark.range(5))
        second_df = scratch.only_table(first_df.where("id > 2"))
        assert values(second_df, "id") == [3, 4] and not is_stored(first_df)
    assert not is_stored(second_df)


def test_default_settings_persist_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        default_settings(spark, {"shared": "default"}) for _ in range(2)
    )
    with ExitStack() as stack:
        with first_context:
            stack.enter_context(second_context)
        assert spark.conf.get("shared", None) == "default"
    assert spark.conf.get("shared", None) is None


def test_cluster_requires_checkpoint_dir():
    cluster_session = Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(cluster_session)


def test_default_settings_preserve_user_config_and_are_unset_on_exit(spark):
    session = spark.newSession()
    session.conf.set("chosen", "by the user")
    with default_settings(session, {"chosen": "default", "open": "default"}):
        assert (session.conf.get("chosen"), session.conf.get("open")) == (
            "by the user",
            "default",
        )
    assert (session.conf.get("chosen"), session.conf.get("open", None)) == (
        "by the user",
        None,
    )


def test_run_concurrently_raises_after_all_steps_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
