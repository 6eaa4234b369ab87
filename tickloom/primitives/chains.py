"""Compute linked-list lengths using pointer doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.workspace import ScratchSpace, materialize


def chain_lengths(pointers_df: DataFrame, key_col: str) -> DataFrame:
    """Count the ``hops`` from each ``node`` along ``next`` until it is null, per key. Chains must be acyclic.

    Each iteration replaces a node's pointer with its successor's, so the longest chain takes O(log n) iterations.
    """
    with ScratchSpace() as scratch:
        paths_df = scratch.table(
            pointers_df.select(
                key_col, "node", "next", F.lit(1).cast("long").alias("hops")
            )
        )
        while not (active_df := paths_df.where("next IS NOT NULL")).isEmpty():
            joined_df = active_df.join(
                paths_df.toDF(key_col, "next", "further", "more_hops"),
                [key_col, "next"],
            )
            advanced_df = joined_df.select(
                key_col, "node", "further", F.col("hops") + F.col("more_hops")
            )
            paths_df = scratch.only_table(
                paths_df.where("next IS NULL").union(advanced_df)
            )
        return materialize(paths_df.drop("next"))
