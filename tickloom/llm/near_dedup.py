"""Near-duplicate document clustering with a MinHash LSH forest.

Identical texts collapse into one *node*. Each tree of the forest sorts the nodes by a MinHash signature.
Candidate pairs are generated in two passes, each followed by verification on the full shingle sets:

1. *Neighbours.* A node is paired with those that share its longest signature prefix, using longer prefixes in
   denser regions (LSH buckets), and with the hub of a large region. The trees are range-partitioned, so a large
   region spans many tasks.
2. *Remaining pairs.* If a region still contains several groups, the nodes outside its largest group are compared
   with the whole region, in tiles. If they do not fit in one tile, an exact prefix filter first splits the region.
   It rules out pages that share only boilerplate, and variants too far from their original, in linear time.

The groups are therefore the connected components of all similar pairs that share a region, regardless of
partitioning. Text is fetched only for nodes that share a region, and sketches prune nearly all false positives
before they are emitted as rows. A single text, region, hub or group may cover much of the corpus, so every join
on these keys is either a size-checked broadcast join or a salted join.
"""

from collections.abc import Callable
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import struct_of
from tickloom.llm.columns import text_bytes, text_digest
from tickloom.llm.minhash import (
    ROUNDING_MARGIN,
    LSHForest,
    Leaf,
    Sketch,
    parity_bits,
    prefix_neighbours,
    spanning_pairs,
)
from tickloom.llm.tasks import (
    Blocks,
    Results,
    rows_to_columns,
    map_batches,
    map_blocks,
    map_groups,
    iter_rows,
    with_kernel_columns,
)
from tickloom.primitives.components import connected_components
from tickloom.primitives.joins import broadcast_if_small
from tickloom.primitives.skew import choose_join_strategy, lookup_join, salted_join
from tickloom.workspace import ScratchSpace, materialize

_PAIRS_SCHEMA = "one BIGINT, other BIGINT"
_TILE_NODES = 512


def near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A group is a connected
    component of similar pairs. A text that is null or has no words forms its own group. Duplicate rows are all
    returned with the same result, and rows that share only their id are separate documents. Null ids sort last.
    Other columns are ignored, and empty input gives empty output.
    """
    rows, labels = _cluster_documents(docs, forest)
    labelled = salted_join(
        rows, labels.drop("kept_digest"), "digest", "left", spread_by="doc_id"
    )
    labelled = labelled.withColumn("component_id", F.coalesce("component_id", "doc_id"))
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return labelled.select(
        "doc_id", "n_shingles", "component_id", is_representative.alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, forest: LSHForest = LSHForest()) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` group: the one with the smallest id, with all its columns.

    Ties on the id are broken by hashes of the text and the other columns.
    """
    rows, labels = _cluster_documents(docs, forest)
    key_counts = rows.groupBy("doc_id", "digest").agg(F.count("*").alias("repeats"))
    labelled = salted_join(
        key_counts,
        labels,
        "digest",
        spread_by="doc_id",
        sizes=rows.select("digest", F.lit(1)),
    )
    is_representative = F.col("doc_id").eqNullSafe(F.col("component_id")) & (
        F.col("digest") == F.col("kept_digest")
    )
    duplicates = labelled.withColumn("stays", is_representative).where(
        "NOT stays OR repeats > 1"
    )
    duplicate_keys = materialize(duplicates.select(_row_key(), "stays"))
    join = partial(
        choose_join_strategy(duplicate_keys), sizes=rows.select(_row_key(), F.lit(1))
    )
    keyed = docs.select(
        F.struct("*").alias("row"),
        struct_of(doc_id="doc_id", digest=text_digest()).alias("key"),
    )
    deduped = join(keyed, duplicate_keys, "key", "left_anti")
    if not duplicate_keys.where("stays").isEmpty():
        tied_rows = join(
            keyed, duplicate_keys.where("stays"), "key", "left_semi"
        ).groupBy("key")
        deduped = deduped.unionByName(
            tied_rows.agg(F.max_by("row", F.xxhash64(F.to_json("row"))).alias("row"))
        )
    return deduped.select("row.*")


def _cluster_documents(
    docs: DataFrame, forest: LSHForest
) -> tuple[DataFrame, DataFrame]:
    """Return every row's ``digest`` and shingle count, and the representative for each digest in a multi-row group."""
    keyed = docs.select(
        "doc_id", text_digest().alias("digest"), text_bytes().alias("text")
    )
    with ScratchSpace() as scratch:
        schema = "n_shingles BIGINT, regions ARRAY<BIGINT>, paths ARRAY<BIGINT>"
        signed = scratch.table(
            with_kernel_columns(
                keyed, partial(_compute_signatures, forest=forest), schema, text="text"
            ).drop("text")
        )
        nodes = scratch.table(
            signed.where("n_shingles > 0")
            .groupBy("digest", "regions", "paths")
            .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        leaves = scratch.table(_shared_region_members(nodes, scratch))
        texts = scratch.table(
            _sketched_texts(keyed, signed, nodes, leaves, forest, scratch)
        )
        members = scratch.table(leaves.join(texts.drop("text"), "node"))

        links = scratch.table(
            _verify_pairs(
                _neighbour_pairs(members, forest, scratch), texts, forest, scratch
            )
        )
        groups = scratch.table(
            _merge_groups(texts.select("node", F.col("node").alias("group")), links)
        )
        candidates = _remaining_pairs(members, texts, groups, forest, scratch)
        links = scratch.table(_verify_pairs(candidates, texts, forest, scratch))
        if not links.isEmpty():
            group_links = _join_endpoints(links, groups, "group").select(
                "one_group", "other_group"
            )
            groups = _merge_groups(
                groups, scratch.table(group_links.toDF("one", "other"))
            )
        rows = materialize(signed.select("doc_id", "digest", "n_shingles"))
        return rows, materialize(_group_representatives(nodes, groups, scratch))


def _row_key() -> Column:
    return F.struct("doc_id", "digest").alias("key")


def _compute_signatures(blocks: Blocks, forest: LSHForest) -> Results:
    for block in blocks:
        shingle_sets = forest.hashed_sets(block["text"].to_pylist())
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * forest.trees
        yield list(map(len, shingle_sets)), *(
            pa.ListArray.from_arrays(offsets, keys.ravel())
            for keys in forest.places(shingle_sets)
        )


def _shared_region_members(nodes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each node's ``region``, ``path`` and ``region_size`` for the regions with more than one node."""
    leaves = nodes.select(
        "node", F.inline(F.arrays_zip("regions", "paths")).alias("region", "path")
    )
    sizes = (
        nodes.select(F.explode("regions").alias("region"))
        .groupBy("region")
        .agg(F.count("*").alias("region_size"))
    )
    shared_regions = scratch.table(sizes.where("region_size > 1"))
    return lookup_join(
        leaves, shared_regions, "region", spread_by="node", sizes=shared_regions
    )


def _sketched_texts(
    keyed: DataFrame,
    signed: DataFrame,
    nodes: DataFrame,
    leaves: DataFrame,
    forest: LSHForest,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the text, sketch and total size of shared regions (``company``) for each node that shares a region."""

    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            shingle_sets = forest.hashed_sets(block["text"].to_pylist())
            yield list(map(len, shingle_sets)), list(map(parity_bits, shingle_sets))

    collision_counts = leaves.groupBy("node").agg(F.sum("region_size").alias("company"))
    candidates = scratch.table(
        nodes.join(collision_counts, "node").select(_row_key(), "node", "company")
    )
    texts = lookup_join(
        keyed.select(_row_key(), "text"),
        candidates,
        "key",
        sizes=signed.select(_row_key(), F.lit(1)),
    )
    return with_kernel_columns(
        texts.drop("key").distinct(), kernel, "size BIGINT, sketch BINARY", text="text"
    )


def _neighbour_pairs(
    members: DataFrame, forest: LSHForest, scratch: ScratchSpace
) -> DataFrame:
    def kernel(batches: Blocks) -> Results:
        for batch in batches:
            regions = groupby(
                iter_rows(batch, "region", "path", "node", "sketch", "size"),
                itemgetter(0),
            )
            leaves_by_region = (
                [
                    Leaf(path, node, Sketch(bits, size, forest.threshold))
                    for _, path, node, bits, size in rows
                ]
                for _, rows in regions
            )
            pairs = (
                pair
                for leaves in leaves_by_region
                for pair in prefix_neighbours(leaves, forest.leaf_size)
            )
            yield rows_to_columns(spanning_pairs(pairs))

    sort_keys = "region", "path", "node"
    trees = (
        members.select(*sort_keys, "sketch", "size")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    # Variants may be similar only to their original, which has the most LSH collisions, so use that node as the hub.
    dense_members = members.where(F.col("region_size") > forest.leaf_size)
    hubs = scratch.table(
        dense_members.groupBy("region").agg(
            F.max(F.struct("company", "node"))["node"].alias("hub")
        )
    )
    members_with_hub = lookup_join(dense_members, hubs, "region", spread_by="node")
    hub_pairs = _probe_candidate_pairs(
        members_with_hub, F.col("node") == F.col("hub"), F.lit(1), "node", forest
    )
    return map_batches(trees, kernel, _PAIRS_SCHEMA).union(hub_pairs)


def _remaining_pairs(
    members: DataFrame,
    texts: DataFrame,
    groups: DataFrame,
    forest: LSHForest,
    scratch: ScratchSpace,
) -> DataFrame:
    unresolved = _multi_group_region_members(
        members.select("region", "node", "sketch", "size"), groups, scratch
    )
    is_large = F.col("outsiders") > _TILE_NODES
    large_region_nodes = scratch.table(
        unresolved.where(is_large).select("node").distinct()
    )
    if not large_region_nodes.isEmpty():
        prefixes = _prefix_shingles(
            texts.join(broadcast_if_small(large_region_nodes), "node"), forest, scratch
        )
        by_shingle = scratch.table(
            prefixes.join(texts.select("node", "sketch", "size"), "node")
        )
        unresolved = unresolved.where(~is_large).unionByName(
            _multi_group_region_members(by_shingle, groups, scratch)
        )
    return _probe_candidate_pairs(
        unresolved,
        F.col("group") != F.col("largest"),
        F.col("outsiders"),
        "group",
        forest,
    )


def _multi_group_region_members(
    members: DataFrame, groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return members of multi-group regions, with the ``largest`` group and the count outside it (``outsiders``)."""
    labelled = members.join(broadcast_if_small(groups), "node")
    largest = F.max(F.struct("count", "group"))
    total = F.sum("count")
    by_region = labelled.groupBy("region", "group").count().groupBy("region")
    multi_group_regions = by_region.agg(
        total.alias("region_size"),
        largest["group"].alias("largest"),
        (total - largest["count"]).alias("outsiders"),
    ).where("outsiders > 0")
    sizes = members.select("region", F.lit(1))
    return lookup_join(
        labelled,
        scratch.table(multi_group_regions),
        "region",
        spread_by="node",
        sizes=sizes,
    )


def _prefix_shingles(
    texts: DataFrame, forest: LSHForest, scratch: ScratchSpace
) -> DataFrame:
    """Apply a prefix filter to each node's shingles and return those that pass, each as a ``region``.

    A shingle passes if it could be the rarest one that the node shares with a similar node. In rarest-first order,
    their whole overlap lies at or after that shingle, so the suffix starting there must reach the minimum overlap,
    both for the node itself and for a pair with the smallest set that contains the shingle.
    """

    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            shingle_sets = forest.hashed_sets(block["text"].to_pylist())
            sizes = block["size"].to_numpy()
            yield block["node"].to_numpy().repeat(sizes), sizes.repeat(
                sizes
            ), np.concatenate(shingle_sets).view(np.int64)

    shingles = map_blocks(
        texts.select("node", "size", "text"),
        kernel,
        "node BIGINT, size BIGINT, shingle BIGINT",
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("size").alias("least_size")
    )
    shared_stats = scratch.table(shingle_stats.where("holders > 1"))
    shared = lookup_join(
        shingles,
        shared_stats,
        "shingle",
        spread_by="node",
        sizes=shared_stats.select("shingle", "holders"),
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    min_match_size = F.greatest("least_size", F.col("size") * forest.threshold)
    min_overlap = (F.col("size") + min_match_size) * (
        forest.threshold / (1 + forest.threshold)
    ) - ROUNDING_MARGIN
    prefixes = shared.withColumn("remaining", suffix_length).where(
        F.col("remaining") >= min_overlap
    )
    return prefixes.select(F.col("shingle").alias("region"), "node")


def _probe_candidate_pairs(
    members: DataFrame,
    is_probe: Column,
    n_probes: Column,
    group: str,
    forest: LSHForest,
) -> DataFrame:
    """Pair each region's probes with its members from other groups, keeping the pairs that pass the sketch filter.

    Both sides are hash-partitioned into chunks of bounded size, and a tile holds one chunk from each side.
    """

    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            for _, rows in groupby(
                iter_rows(block, "tile", "probes", "node", "group", "sketch", "size"),
                itemgetter(0),
            ):
                tile = [
                    (*row, Sketch(bits, size, forest.threshold))
                    for _, *row, bits, size in rows
                ]
                yield rows_to_columns(
                    (left, right)
                    for _, left, left_group, left_sketch in filter(itemgetter(0), tile)
                    for right_is_probe, right, right_group, right_sketch in tile
                    if left_group != right_group
                    and (left < right or not right_is_probe)
                    and left_sketch.may_match(right_sketch)
                )

    def assign_tiles(
        own_chunks: Column,
        other_chunks: Column,
        tile_key: Callable[[Column, Column], Column],
    ) -> Column:
        own = F.pmod(F.xxhash64("node"), own_chunks)
        return F.transform(
            F.sequence(F.lit(0).cast("long"), other_chunks - 1),
            lambda other: tile_key(own, other),
        )

    probe_chunks = F.ceil(n_probes / _TILE_NODES)
    member_chunks = F.ceil(F.col("region_size") / _TILE_NODES)
    member_tiles = assign_tiles(
        member_chunks, probe_chunks, lambda own, other: F.xxhash64("region", other, own)
    )
    probe_tiles = assign_tiles(
        probe_chunks, member_chunks, lambda own, other: F.xxhash64("region", own, other)
    )
    active_probe_tiles = F.when(is_probe, probe_tiles).otherwise(F.array())
    tiled = members.select(
        F.posexplode(F.array_union(active_probe_tiles, member_tiles)).alias(
            "place", "tile"
        ),
        F.when(is_probe, member_chunks).otherwise(0).alias("probed_tiles"),
        "node",
        F.col(group).alias("group"),
        "sketch",
        "size",
    ).withColumn("probes", F.col("place") < F.col("probed_tiles"))
    return map_groups(tiled, "tile", kernel, _PAIRS_SCHEMA)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, forest: LSHForest, scratch: ScratchSpace
) -> DataFrame:
    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            rows = iter_rows(block, "one", "other", "one_text", "other_text")
            yield rows_to_columns(
                (left, right)
                for left, right, *text_pair in rows
                if forest.are_similar(*text_pair)
            )

    endpoints = F.least("one", "other").alias("one"), F.greatest("one", "other").alias(
        "other"
    )
    candidates = scratch.table(pairs.select(*endpoints).distinct())
    if candidates.isEmpty():
        return candidates
    return map_blocks(_join_endpoints(candidates, texts, "text"), kernel, _PAIRS_SCHEMA)


def _join_endpoints(pairs: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """Add a node column as ``one_<name>`` and ``other_<name>``. Joins are salted, as a hub may be in most pairs."""
    joined = pairs
    for join_key, salt_col in (("one", "other"), ("other", "one")):
        lookup = nodes.select("node", name).toDF(join_key, f"{join_key}_{name}")
        joined = salted_join(
            joined,
            lookup,
            join_key,
            spread_by=salt_col,
            sizes=pairs.select(join_key, F.lit(1)),
        )
    return joined


def _merge_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Return each node's ``group`` after merging the groups connected by ``links``."""
    components = connected_components(links).toDF("group", "component")
    merged = lookup_join(groups, components, "group", "left", spread_by="node")
    return merged.select("node", F.coalesce("component", "group").alias("group"))


def _group_representatives(
    nodes: DataFrame, groups: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    members = nodes.join(groups, "node", "left").where(
        "group IS NOT NULL OR copies > 1"
    )
    members = scratch.table(
        members.select("digest", "doc_id", F.coalesce("group", "node").alias("group"))
    )
    first = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest"))
    representatives = members.groupBy("group").agg(
        first["doc_id"].alias("component_id"), first["digest"].alias("kept_digest")
    )
    return lookup_join(
        members, scratch.table(representatives), "group", spread_by="digest"
    ).drop("group", "doc_id")
