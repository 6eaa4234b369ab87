"""Allow or block URLs by explicit rules, falling back to the labels of their path template.

Templates come from a tree of each host's paths, built one split at a time with built-in Spark functions only. The
tree uses counts per distinct path, so a large host is partitioned by path and never processed in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import struct_of, unique_column_name
from tickloom.llm.columns import url_host, url_path
from tickloom.primitives.skew import lookup_join, salted_join
from tickloom.workspace import ScratchSpace, materialize

# Patterns for the variable parts of a segment (UUIDs, hex ids, numbers), and the wildcards that replace them.
_VARIABLE_PATTERNS = {
    r"(?i)\b[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b": "{id}",
    r"(?i)\b(?=[a-f]*+[0-9])(?=[0-9]*+[a-f])[0-9a-f]{12,}+\b": "{id}",
    r"[0-9]+": "{n}",
}

# URL keywords that commonly indicate adult, gambling, spam and advertising sites.
SUSPECT_WORDS = tuple(
    "ads adult bets betting casino pills poker porn spam viagra warez xxx".split()
)


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for inferring and classifying path templates.

    A branch is treated as a variable segment if it has fewer than ``min_urls`` URLs, or if its unwanted rate is
    within ``max_z`` standard errors of its parent's. All such branches merge into ``*``. Other labelled siblings
    merge if their rates fall in the same one of ``purity_bands`` bands. This applies at every depth.

    A template is blocked if its purity, ``(unwanted + prior_weight * prior) / (labelled + prior_weight)``, is at
    least ``min_purity``. With the defaults, this takes six unwanted URLs and no wanted ones.
    """

    min_urls: int = 5
    max_z: float = 1.96
    purity_bands: int = 10
    prior: float = 0.2
    prior_weight: float = 2.0
    min_purity: float = 0.8


def matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the longest matching rule's ``name`` and ``verdict``, or null. Ties prefer the longer host, then block."""
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    cases = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct_of(name=F.lit(rule.host + rule.path), verdict=F.lit(rule.verdict)),
        )
        for rule in ranked
    ]
    return F.coalesce(*cases, F.lit(None).cast("struct<name: string, verdict: string>"))


def has_suspect_word(words: Sequence[str] = SUSPECT_WORDS) -> Column:
    """Return a weak label for unreviewed URLs: whether the host or path has any of ``words``. Null without a host."""
    url_words = F.split(F.lower(F.concat(url_host(), url_path())), "[^a-z]+")
    return F.when(
        url_host() != "",
        F.arrays_overlap(url_words, F.lit(list(words)).cast("array<string>")),
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    unwanted: Column,
    tree: TemplateTree = TemplateTree(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``template``, ``purity`` and ``verdict`` columns for each row's ``url``.

    The verdict comes from the longest matching rule. Without one, it is ``block`` if the template is blocked.
    ``unwanted`` labels the URLs that match no rule, with null for unknown; the others are labelled by their rule.

    A URL that is null or lacks ``://`` has an empty host and path. An unlabelled template's purity is the prior.
    Duplicate rows are preserved and each is counted. Paths may have any length, and empty input gives empty output.
    """
    rule_col, label_col, join_key = (
        unique_column_name(name, pages)
        for name in ("fitting_rule", "label", "shape_key")
    )
    parsed = pages.withColumns(
        {label_col: unwanted, "host": url_host(), "path": url_path()}
    )
    parsed = parsed.withColumn(
        rule_col, matching_rule(rules, F.col("host"), F.col("path"))
    )
    segments = _normalize_path_segments(F.col("path"))
    is_unwanted = F.coalesce(F.col(rule_col)["verdict"] == "block", label_col)
    path_counts = parsed.groupBy("host", segments.alias("segments")).agg(
        F.count("*").alias("urls"),
        F.count(is_unwanted).alias("labelled"),
        F.count_if(is_unwanted).alias("unwanted"),
    )
    scored = infer_path_templates(path_counts, tree).withColumn(
        join_key, F.struct("host", "segments")
    )
    keyed = parsed.drop("template", "purity").withColumn(
        join_key, struct_of(host="host", segments=segments)
    )
    template_verdict = F.when(F.col("purity") >= tree.min_purity, "block").otherwise(
        "allow"
    )
    return (
        salted_join(
            keyed,
            scored.select(join_key, "template", "purity"),
            join_key,
            "left",
            sizes=scored.select(join_key, "urls"),
        )
        .withColumns(
            {
                "rule": F.col(rule_col)["name"],
                "verdict": F.coalesce(F.col(rule_col)["verdict"], template_verdict),
            }
        )
        .drop(rule_col, label_col, join_key)
    )


def infer_path_templates(path_counts: DataFrame, tree: TemplateTree) -> DataFrame:
    """Infer the ``template`` and its ``purity`` for each ``host`` and ``segments`` pair from its URL counts.

    The counts are ``urls`` (the total, also returned), ``labelled`` and, among the labelled URLs, ``unwanted``.
    """
    with ScratchSpace() as scratch:
        initial_columns = {
            "shape": _node_key("host", "segments"),
            "template": F.lit(""),
            "depth": F.lit(0),
        }
        paths, finished = scratch.table(path_counts.withColumns(initial_columns)), []
        has_more_segments = F.size("segments") > F.col("depth")
        while not paths.where(has_more_segments).isEmpty():
            finished.append(paths.where(~has_more_segments))
            paths = scratch.table(
                _extend_templates(paths.where(has_more_segments), tree, scratch)
            )
        for finished_paths in finished:
            paths = paths.unionByName(finished_paths)
        leaves = paths.withColumn("node", _node_key("host", "template"))
        purity = (F.sum("unwanted") + tree.prior_weight * tree.prior) / (
            F.sum("labelled") + tree.prior_weight
        )
        purities = scratch.table(
            leaves.groupBy("node").agg(F.round(purity, 6).alias("purity"))
        )
        scored = lookup_join(leaves, purities, "node", spread_by="segments")
        return materialize(
            scored.select("host", "segments", "urls", "template", "purity")
        )


def _normalize_path_segments(path: Column) -> Column:
    """Split a path into its non-empty segments, replacing ids and numbers with wildcards."""
    for pattern, wildcard in _VARIABLE_PATTERNS.items():
        path = F.regexp_replace(path, pattern, wildcard)
    return F.array_remove(F.split(path, "/"), "")


def _node_key(*columns: Column | str) -> Column:
    """Hash the columns into a fixed-width key, so that a node table's row count also bounds its size in bytes."""
    return F.unhex(F.sha2(F.concat_ws("?", *columns), 256))


def _extend_templates(
    paths: DataFrame, tree: TemplateTree, scratch: ScratchSpace
) -> DataFrame:
    """Extend each path's template through its node's next split, or to the end of the path if there is none.

    A node's paths stay together until it splits, so all levels below it can be tested at once. The number of
    passes therefore depends on the number of splits along a path, not on its length.
    """
    remaining_segments = F.slice("segments", F.col("depth") + 1, F.size("segments"))
    nodes = paths.withColumns(
        {"node": _node_key("host", "template"), "rest": remaining_segments}
    )
    count_cols = "urls", "labelled", "unwanted"
    keyed = nodes.select(
        "shape", "node", *count_cols, F.posexplode("rest").alias("step", "segment")
    ).withColumns(
        {
            "parent": _node_key(F.hex("node"), "step"),
            "branch": _node_key(F.hex("node"), "step", "segment"),
        }
    )
    sums = [F.sum(column).alias(column) for column in count_cols]
    unwanted_rate = F.try_divide(F.sum("unwanted"), F.sum("labelled")).alias(
        "parent_share"
    )
    parents = scratch.table(
        keyed.groupBy("parent").agg(unwanted_rate, F.sum("urls").alias("parent_urls"))
    )
    frequent = (
        keyed.groupBy("node", "step", "parent", "branch")
        .agg(*sums)
        .where(F.col("urls") >= tree.min_urls)
    )

    expected = F.col("labelled") * F.col("parent_share")
    is_significant = (
        F.col("unwanted") - expected
    ) ** 2 > tree.max_z**2 * expected * (1 - F.col("parent_share"))
    band = F.least(
        F.floor(F.col("unwanted") * tree.purity_bands / F.col("labelled")),
        F.lit(tree.purity_bands - 1),
    )
    branches = scratch.table(
        lookup_join(scratch.table(frequent), parents, "parent", spread_by="branch")
        .where((F.col("labelled") == 0) | is_significant)
        .withColumn("band", F.when(F.col("labelled") > 0, band).otherwise(-1))
    )
    splits = (
        branches.where("urls < parent_urls")
        .groupBy("node")
        .agg(F.min("step").alias("split"))
    )
    steps = lookup_join(keyed, splits, "node", "left", spread_by="shape").where(
        "split IS NULL OR step <= split"
    )
    # Without labels there is no evidence that a branch resembles any other, so it keeps its literal segment.
    name = F.when(F.col("band") < 0, F.col("segment")).otherwise(
        F.concat(F.lit("{band "), "band", F.lit("}"))
    )
    names = F.sort_array(
        F.collect_list(struct_of(step="step", name=F.coalesce(name, F.lit("*"))))
    )["name"]
    banded_steps = lookup_join(
        steps, branches.select("branch", "band"), "branch", "left", spread_by="shape"
    )
    return (
        paths.join(banded_steps.groupBy("shape").agg(names.alias("names")), "shape")
        .withColumns(
            {
                "template": F.concat_ws("/", "template", "names"),
                "depth": F.col("depth") + F.size("names"),
            }
        )
        .select(paths.columns)
    )
