"""Register data folders as catalog tables so they can be queried by name in SQL."""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickloom.folders import Folder
from tickloom.sources.layers import Layer, relative_file_path, is_streaming_sink

_DESCRIPTION = "Discovered by tickloom"


def register_layer(layer: Layer, table_name: str) -> None:
    """Discover a Parquet layer's schema and partitions from its files, and register it without copying data.

    Call again to pick up new files, partitions and columns. A layer that spans multiple folders after a
    backfill or compaction is registered as a view over one table per folder, excluding superseded files.
    """
    if not re.fullmatch(r"\w+(\.\w+)*", table_name, re.ASCII):
        raise ValueError(
            f"A table name must be made of letters, digits and underscores, not {table_name!r}"
        )
    spark = layer.spark
    Folder(spark, layer.path).make()
    schema = layer.read_evolved().schema
    if layer.compactions():
        filters = {
            folder: _file_filter_sql(files, layer)
            for folder, files in layer.files().items()
            if files
        }
    else:
        filters = dict.fromkeys(layer.locations() or [layer.path], "")
    if list(filters.values()) == [""]:
        _register_folder(Folder(spark, *filters), table_name, schema)
        return
    columns_sql = ", ".join(f"`{column}`" for column in schema.names)
    selects = []
    for index, (folder, where_clause) in enumerate(filters.items()):
        _register_folder(Folder(spark, folder), f"{table_name}_part{index}", schema)
        selects.append(
            f"SELECT {columns_sql} FROM {table_name}_part{index} {where_clause}"
        )
    _drop_registration(spark, table_name)
    union_sql = " UNION ALL ".join(selects)
    spark.sql(f"CREATE VIEW {table_name} COMMENT '{_DESCRIPTION}' AS {union_sql}")


def partition_columns(folder: Folder) -> list[str]:
    """Infer partition columns from Hive-style ``column=value`` subfolders, outermost first."""
    for name in folder.names():
        column, is_partition, _ = name.partition("=")
        if is_partition:
            return [column, *partition_columns(folder / name)]
    return []


def _file_filter_sql(files: list[str], layer: Layer) -> str:
    """Build a WHERE clause that prunes the scan to the given files."""
    paths_sql = ", ".join(repr(relative_file_path(path)) for path in files)
    return f"WHERE substring_index(_metadata.file_path, '/', {-2 if layer.partition_by else -1}) IN ({paths_sql})"


def _register_folder(folder: Folder, table_name: str, schema: StructType) -> None:
    spark, partition_cols = folder.spark, partition_columns(folder)
    if is_streaming_sink(folder):
        # Spark infers a streaming sink's partitions from its metadata log and adds their columns automatically.
        schema, partition_cols = (
            StructType([field for field in schema if field.name not in partition_cols]),
            [],
        )
    schema_ddl = schema.toDDL()
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    )
    _drop_registration(spark, table_name)
    spark.sql(
        f"CREATE TABLE {table_name} ({schema_ddl}) USING parquet {partition_clause} COMMENT '{_DESCRIPTION}' LOCATION :path",
        args={"path": folder.qualified_path()},
    )
    if partition_cols:
        spark.catalog.recoverPartitions(table_name)


def _drop_registration(spark: SparkSession, table_name: str) -> None:
    """Drop a previously registered external table or view, leaving its data files intact."""
    if not spark.catalog.tableExists(table_name):
        return
    table = spark.catalog.getTable(table_name)
    if table.tableType not in ("EXTERNAL", "VIEW") or table.description != _DESCRIPTION:
        raise ValueError(
            f"The name {table_name} belongs to a table that was not registered by discovery."
        )
    object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
    spark.sql(f"DROP {object_type} {table_name}")
