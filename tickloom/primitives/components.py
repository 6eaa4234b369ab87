"""Connected components by randomised contraction.

See Boegeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import explode_structs, struct_of
from tickloom.primitives.skew import Join, choose_join_strategy
from tickloom.workspace import ScratchSpace, materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(one, other)`` with a representative node as its ``component``.

    Each iteration merges a node into the lowest-hash node among itself and its neighbours. This shrinks
    any graph by a constant fraction, so even a long chain takes O(log n) iterations. Labels are then
    propagated backwards from the last iteration, keeping the total cost to a small multiple of the first.
    """
    iterations: list[tuple[DataFrame, Join]] = []
    with ScratchSpace() as scratch:
        while not edges_df.isEmpty():
            merges_df = scratch.table(
                _choose_merge_targets(edges_df, seed=len(iterations))
            )
            join_fn = choose_join_strategy(merges_df)
            edges_df = scratch.table(_contract_edges(edges_df, merges_df, join_fn))
            iterations.append((merges_df, join_fn))
        if not iterations:
            return edges_df.selectExpr("one AS node", "one AS component").where("false")
        labels_df, join_fn = iterations.pop()
        for merges_df, next_join_fn in reversed(iterations):
            labels_df, join_fn = (
                _relabel_nodes(
                    merges_df, "component", labels_df, join_fn, spread_by="node"
                ),
                next_join_fn,
            )
        return materialize(labels_df)


def _choose_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        return struct_of(lot=F.xxhash64(F.lit(seed), node_col), name=node_col)

    directed_edges = explode_structs(
        struct_of(node="one", neighbour="other"),
        struct_of(node="other", neighbour="one"),
    )
    min_hash_node = F.least(F.min(build_sort_key("neighbour")), build_sort_key("node"))
    return (
        edges_df.select(directed_edges)
        .groupBy("node")
        .agg(min_hash_node["name"].alias("component"))
    )


def _contract_edges(
    edges_df: DataFrame, merges_df: DataFrame, join_fn: Join
) -> DataFrame:
    """Relabel edge endpoints with their merge targets, then drop self-loops and duplicate edges."""
    relabeled_df = edges_df
    for endpoint, opposite_endpoint in (("one", "other"), ("other", "one")):
        relabeled_df = _relabel_nodes(
            relabeled_df,
            endpoint,
            merges_df,
            join_fn,
            spread_by=opposite_endpoint,
            sizes=edges_df.select(endpoint, F.lit(1)),
        )
    sorted_endpoints = F.least("one", "other").alias("one"), F.greatest(
        "one", "other"
    ).alias("other")
    return relabeled_df.where("one != other").select(*sorted_endpoints).distinct()


def _relabel_nodes(
    df: DataFrame,
    node_col: str,
    merges_df: DataFrame,
    join_fn: Join,
    **salting_options: object
) -> DataFrame:
    """Replace each node in ``node_col`` with its merge target, if it has one."""
    mapping_df = merges_df.where("node != component").toDF(node_col, "merged_into")
    joined_df = join_fn(df, mapping_df, node_col, "left", **salting_options)
    return joined_df.withColumn(node_col, F.coalesce("merged_into", node_col)).select(
        df.columns
    )
