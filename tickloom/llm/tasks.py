"""Run vectorized code on executors over *blocks*: Arrow record batches with a bounded size in bytes.

A *kernel* is a generator that consumes one task's blocks and yields results as sequences of columns.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.columns import struct_of, unique_column_name

Blocks = Iterable[pa.RecordBatch]
Results = Iterator[Sequence]
Kernel = Callable[[Blocks], Results]

# Intermediate arrays take tens of times the block size. A text above this limit gets its own block.
BLOCK_BYTES = 512 * 1024

# Spark's default 64 MB batch is buffered several times off-heap, by the JVM and by each Python worker.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "3m"


def with_kernel_columns(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    block_bytes: int = BLOCK_BYTES,
    /,
    **inputs: Column | str,
) -> DataFrame:
    """Add the columns in ``schema`` using a kernel that yields one result per row. Only ``inputs`` leave the JVM."""
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(
            split_batches(map(pa.RecordBatch.from_struct_array, structs), block_bytes)
        ):
            yield _to_record_batch(columns, arrow_schema).to_struct_array()

    # The UDF must be marked nondeterministic, or the optimizer evaluates it again for a filter on its output.
    results = F.arrow_udf(run_kernel, spark_schema).asNondeterministic()(
        struct_of(**inputs)
    )
    temp_col = unique_column_name("results", df)
    output_columns = {name: F.col(temp_col)[name] for name in spark_schema.names}
    return df.withColumn(temp_col, results).withColumns(output_columns).drop(temp_col)


def map_batches(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel directly to Spark's Arrow batches. Each batch may produce any number of rows."""
    _set_default_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def run_kernel(batches: Blocks) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(columns, arrow_schema)
            for columns in kernel(batches)
            if len(columns) and len(columns[0])
        )

    return df.mapInArrow(run_kernel, spark_schema)


def map_blocks(df: DataFrame, kernel: Kernel, schema: str) -> DataFrame:
    """Apply a kernel to size-bounded blocks. Each block may produce any number of rows."""
    return map_batches(df, lambda batches: kernel(split_batches(batches)), schema)


def map_groups(df: DataFrame, key: str, kernel: Kernel, schema: str) -> DataFrame:
    """Like ``map_blocks``, but rows with the same integer key share a block. The caller must bound group sizes."""
    partitioned = df.repartition(key).sortWithinPartitions(key)
    return map_batches(
        partitioned,
        lambda batches: kernel(_align_batches_to_groups(batches, key)),
        schema,
    )


def split_batches(
    batches: Blocks, max_bytes: int = BLOCK_BYTES, row_overhead: int = 32
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks of up to ``max_bytes``, counting binary columns plus ``row_overhead`` bytes per row."""
    for batch in batches:
        row_sizes = np.full(batch.num_rows, row_overhead, np.int64)
        for column in batch.columns:
            if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        ends, start = np.cumsum(row_sizes), 0
        while start < batch.num_rows:
            stop = max(
                start + 1,
                np.searchsorted(
                    ends, ends[start] - row_sizes[start] + max_bytes, "right"
                ),
            )
            yield batch.slice(start, stop - start)
            start = stop


def iter_rows(block: pa.RecordBatch, *column_names: str) -> Iterator[tuple]:
    return zip(*(block[name].to_pylist() for name in column_names))


def rows_to_columns(rows: Iterable[tuple]) -> list[tuple]:
    return list(zip(*rows))


def _set_default_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size unless already configured. It stays set on the session because plans run lazily."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        pa.array(column, field.type)
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _align_batches_to_groups(batches: Blocks, key: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key`` so that no group is split across batches."""
    pending = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = np.searchsorted(keys, keys[-1])
        if last_group_start or (pending and pending[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
