"""Extract the main text of web pages using wrapper induction over pages from the same host.

Pages are first reduced to deduplicated outlines, and Spark aggregates their votes per host (see ``outlines``).
Outlines with the same layout are then aligned in cohorts of bounded size to locate the article (see ``wrappers``),
while the host-level votes identify template content. Finally, each page is parsed again and joined to the block
selection for its outline, so the text is never persisted and is shuffled only once.
"""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import text_bytes, url_host
from tickloom.llm.dom import Node, parse
from tickloom.llm.outlines import HOST, LAYOUT, Outline, block_texts, pack_outline
from tickloom.llm.tasks import (
    Blocks,
    Results,
    rows_to_columns,
    map_blocks,
    iter_rows,
    with_kernel_columns,
)
from tickloom.llm.wrappers import Wrapper
from tickloom.primitives.skew import find_skewed_keys, lookup_join, salted_join
from tickloom.workspace import ScratchSpace, materialize

_COHORT_BYTES = 4 * 1024 * 1024


class _Page(NamedTuple):
    site: int
    layout: int
    salt: int | None
    reading: bytes
    outline: bytes
    votes: list[tuple[int, int]] | None


def extract_main_text(pages: DataFrame, cohort_pages: int = 32) -> DataFrame:
    """Extract the article from each row's ``html``, returning ``page_id``, ``url`` and ``text``.

    Blocks are joined with newlines in document order, with character references decoded and whitespace collapsed
    to single spaces; a ``<br>`` ends a block. The output excludes content shared across the host's pages, content
    outside the region where they vary most, and elements marked up as menus, ads, notices, forms or comments.

    Null, empty or textless HTML produces an empty string. Malformed markup is parsed much as in a browser, and
    pages are never truncated. A page with no host, or the only page on its host, is classified from its own
    structure. Duplicate rows are preserved. Other columns are ignored, and empty input produces empty output.
    """

    def kernel(batches: Blocks) -> Results:
        for batch in batches:
            yield rows_to_columns(
                (digest, block_texts(tree))
                for _, digest, _, tree in _parse_pages(batch)
            )

    site_pages = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        text_bytes("html").alias("html"),
    )
    site_pages = site_pages.withColumn(
        "site",
        F.when(url_host() != "", F.xxhash64(url_host())).otherwise(F.xxhash64("html")),
    )
    texts = with_kernel_columns(
        site_pages,
        kernel,
        "reading BINARY, texts ARRAY<STRING>",
        site="site",
        html="html",
    )
    with ScratchSpace() as scratch:
        outlines = scratch.table(_distinct_outlines(site_pages))
        classified = scratch.table(
            _classify_outlines(outlines, _host_votes(outlines, scratch), cohort_pages)
        )
        # Force a sort-merge join: the flags compress so well that file size cannot tell Spark if a broadcast would fit.
        content_masks = materialize(_select_content_blocks(classified, scratch)).hint(
            "merge"
        )
        page_counts = outlines.select("reading", "copies")
        joined = salted_join(
            texts,
            content_masks,
            "reading",
            "left",
            spread_by="page_id",
            sizes=page_counts,
        )
    content = F.filter("texts", lambda _, idx: F.col("is_content")[idx])
    return joined.select("page_id", "url", F.array_join(content, "\n").alias("text"))


def _parse_pages(batch: pa.RecordBatch) -> Iterator[tuple[int, bytes, bytes, Node]]:
    """Yield each row's site, outline digest (the ``reading`` key), packed outline and parsed tree."""
    for site, html in iter_rows(batch, "site", "html"):
        tree = parse(html.decode(errors="replace"))
        packed = pack_outline(tree, site)
        yield site, blake2b(packed, digest_size=16).digest(), packed, tree


def _distinct_outlines(site_pages: DataFrame) -> DataFrame:
    """Deduplicate outlines by digest (``reading``), recording each one's page count in ``copies``."""

    def kernel(batches: Blocks) -> Results:
        for batch in batches:
            pages = (
                (digest, site, packed, Outline(packed))
                for site, digest, packed, _ in _parse_pages(batch)
            )
            yield rows_to_columns(
                (*fields, outline.layout, outline.ballots())
                for *fields, outline in pages
            )

    schema = "reading BINARY, site BIGINT, outline BINARY, layout BIGINT, ballots ARRAY<BIGINT>"
    outlines = map_blocks(site_pages.select("site", "html"), kernel, schema)
    first_values = (F.first(name).alias(name) for name in outlines.columns[1:])
    return outlines.groupBy("reading").agg(*first_values, F.count("*").alias("copies"))


def _host_votes(outlines: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return a ``votes`` map per outline from vote key (``ballot``) to page count, for keys on multiple pages."""
    vote_keys = outlines.select("reading", F.explode("ballots").alias("ballot"))
    repeated_keys = scratch.table(
        vote_keys.groupBy("ballot").count().where("count > 1")
    )
    votes = F.map_from_entries(F.collect_list(F.struct("ballot", "count")))
    return (
        lookup_join(vote_keys, repeated_keys, "ballot", spread_by="reading")
        .groupBy("reading")
        .agg(votes.alias("votes"))
    )


def _classify_outlines(
    outlines: DataFrame, votes: DataFrame, cohort_pages: int
) -> DataFrame:
    """Compute the ``PageClassification`` of each outline. Skewed layouts are salted across multiple tasks."""

    def kernel(batches: Blocks) -> Results:
        rows = (
            _Page(*row) for batch in batches for row in iter_rows(batch, *_Page._fields)
        )
        for _, layout_pages in groupby(rows, lambda page: (page.layout, page.salt)):
            for cohort in _iter_cohorts(layout_pages, cohort_pages):
                trees = [Outline(page.outline) for page in cohort]
                wrapper = Wrapper(
                    trees, dict(vote for page in cohort for vote in page.votes or ())
                )
                yield rows_to_columns(
                    (page.reading, page.site, page.layout, *wrapper.judge(tree))
                    for page, tree in zip(cohort, trees)
                )

    partitioned = (
        outlines.join(votes, "reading", "left")
        .join(find_skewed_keys(outlines, "layout", 2 * cohort_pages), "layout", "left")
        .withColumn("salt", F.pmod(F.xxhash64("reading"), "salts"))
        .repartition("layout", "salt")
        .sortWithinPartitions("layout", "salt", "reading")
    )
    classification_schema = (
        "conditions ARRAY<TINYINT>, host_agreement BIGINT, layout_agreement BIGINT"
    )
    return map_blocks(
        partitioned.select(*_Page._fields),
        kernel,
        f"reading BINARY, site BIGINT, layout BIGINT, {classification_schema}",
    )


def _select_content_blocks(classified: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Flag each outline's content blocks, based on which hosts and layouts hold versions of a single article."""
    flagged = classified.withColumn("versions", F.lit(0))
    for scope, key, agreement_col in (
        (HOST, "site", "host_agreement"),
        (LAYOUT, "layout", "layout_agreement"),
    ):
        version_groups = scratch.table(
            classified.groupBy(key)
            .agg(F.sum(agreement_col).alias("total"))
            .where("total > 0")
        )
        flagged = lookup_join(flagged, version_groups, key, "left", spread_by="reading")
        version_mask = F.col("versions") + F.when(F.col("total") > 0, scope).otherwise(
            0
        )
        flagged = flagged.withColumn("versions", version_mask).drop("total")
    is_content = F.transform(
        "conditions",
        lambda condition: condition.bitwiseAND(F.col("versions")) == condition,
    )
    return flagged.select("reading", is_content.alias("is_content"))


def _iter_cohorts(pages: Iterable[_Page], cohort_size: int) -> Iterator[list[_Page]]:
    """Yield cohorts of ``cohort_size`` consecutive pages, or fewer at the byte limit. The last includes any remainder."""
    pending, current, current_bytes = [], [], 0
    for page in pages:
        current.append(page)
        current_bytes += len(page.outline)
        if len(current) >= cohort_size or current_bytes >= _COHORT_BYTES:
            if pending:
                yield pending
            pending, current, current_bytes = current, [], 0
    yield pending + current
