"""Exact medians of groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.primitives.sequences import Sequences


def exact_median(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the ``median`` of non-null values per non-null key, averaging the middle two for even counts.

    Spark's built-in ``median`` buffers each group's values in memory, so this ranks the distinct values instead.
    """
    non_null_df = df.where(F.isnotnull(value_col))
    value_counts_df = non_null_df.groupBy(*keys, value_col).agg(
        F.count("*").alias("copies")
    )
    group_sizes_df = non_null_df.groupBy(*keys).agg(F.count("*").alias("size"))
    ranked_df = (
        Sequences.by_sample(value_counts_df, keys, [value_col], source=non_null_df)
        .running(last_rank=(F.sum, "copies"))
        .table()
    )
    middle_values_df = ranked_df.join(group_sizes_df, list(keys)).where(
        "2 * last_rank >= size AND 2 * (last_rank - copies) <= size"
    )
    return middle_values_df.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).alias("median")
    )
