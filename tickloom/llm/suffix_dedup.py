"""Remove long duplicate substrings using a depth-limited radix sort of all suffixes.

Suffixes that are still tied after ``min_bytes`` bytes are exactly the duplicate windows. The sort starts
at the most significant digit, and each pass prunes the suffixes in singleton buckets:

1. The first digit is the hash of the window's anchor (see ``suffix_sort``). Adjacent suffixes share
   it, so this pass shuffles one small row per run of suffixes and no text.
2. Runs that share a digit are shuffled as text segments. Identical segments are aggregated before and after
   the shuffle, so even a passage found in a third of the documents produces only a few rows.
3. Buckets too large for one task are split on further digits from progressively wider anchors. The widest
   anchor is the whole window, at which point there is nothing left to split.
4. Tasks sort their buckets on the raw bytes. Hashes only partition the data, so collisions cannot affect results.

Only unique windows are mapped back to their document. All remaining windows are duplicates.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import text_bytes
from tickloom.llm.suffix_sort import find_anchor_runs, find_unique_windows
from tickloom.llm.tasks import (
    Blocks,
    Results,
    rows_to_columns,
    map_blocks,
    map_groups,
    iter_rows,
    with_kernel_columns,
)
from tickloom.primitives.joins import broadcast_if_small
from tickloom.workspace import ScratchSpace, materialize

# Anchor width for each radix digit, as a fraction of the window size.
_ANCHOR_SHARES = (1 / 3, 3 / 4, 15 / 16, 1)

# Document join key. Rows that match on both columns are duplicates, so they have no unique windows to join back.
_OWNER_COLUMNS = ["owner_id", "owner_hash"]
_RANGES_SCHEMA = "owner_id BIGINT, owner_hash BIGINT, start INT, end INT"
_SEGMENTS_SCHEMA = "owner_id BIGINT, owner_hash BIGINT, start INT, copies BIGINT, content BINARY, digit BIGINT"

Span = tuple[int, int]


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, bucket_suffixes: int = 65_536
) -> DataFrame:
    """Remove duplicate substrings, returning ``doc_id``, ``n_bytes``, ``removed`` spans and ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it lies in a ``min_bytes``-byte substring that also occurs at another
    position, in the same document or any other. All occurrences are removed, so a duplicate row loses its whole
    text. Spans are maximal and end-exclusive, and may split a multibyte character.

    Texts shorter than ``min_bytes`` are unchanged, null is treated as empty, and long texts are never truncated.
    Ids may be null or duplicated. Other columns are ignored, and empty input produces empty output.
    ``bucket_suffixes`` limits how many suffixes a task must sort at once and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = docs.select("doc_id", text_bytes().alias("content")).withColumns(
        {
            "owner_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
            "owner_hash": F.xxhash64("content"),
        }
    )
    widths = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _ANCHOR_SHARES}
    )
    with ScratchSpace() as scratch:
        singletons = scratch.table(
            _merge_ranges_by_document(
                _singleton_anchor_runs(texts, min_bytes, widths[0])
            )
        )
        segment_kernel = partial(
            _segment_unresolved_spans, depth=min_bytes, anchor_bytes=widths[0]
        )
        segments = map_blocks(
            _join_ranges(texts.drop("doc_id"), singletons),
            segment_kernel,
            _SEGMENTS_SCHEMA,
        )
        buckets = reduce(
            DataFrame.union,
            _split_into_bounded_buckets(
                segments, min_bytes, widths[1:], bucket_suffixes, scratch
            ),
        )
        bucket_ranges = map_groups(
            buckets,
            "digit",
            partial(_find_unique_ranges, depth=min_bytes),
            _RANGES_SCHEMA,
        )
        singleton_ranges = singletons.select(
            *_OWNER_COLUMNS, F.inline(F.arrays_zip("starts", "ends"))
        )
        unique_ranges = materialize(
            _merge_ranges_by_document(bucket_ranges.union(singleton_ranges))
        )
    cleaned = with_kernel_columns(
        _join_ranges(texts, unique_ranges),
        partial(_remove_spans, depth=min_bytes),
        "removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY",
        content="content",
        starts="starts",
        ends="ends",
    )
    return cleaned.select(
        "doc_id", F.length("content").cast("long").alias("n_bytes"), "removed", "kept"
    )


def _singleton_anchor_runs(
    texts: DataFrame, depth: int, anchor_bytes: int
) -> DataFrame:
    """Return the runs whose first digit (anchor hash) is not shared with any other run."""

    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            runs = find_anchor_runs(block["content"].to_pylist(), depth, anchor_bytes)
            digits, first_idx, counts = np.unique(
                runs.digit, return_index=True, return_counts=True
            )
            owners = (
                block[name].take(runs.text_no[first_idx]) for name in _OWNER_COLUMNS
            )
            yield *owners, runs.start[first_idx], runs.end[first_idx], digits, counts

    runs = map_blocks(
        texts.select(*_OWNER_COLUMNS, "content"),
        kernel,
        f"{_RANGES_SCHEMA}, digit BIGINT, runs BIGINT",
    )
    location_aggs = [
        F.min(name).alias(name) for name in (*_OWNER_COLUMNS, "start", "end")
    ]
    return (
        runs.groupBy("digit")
        .agg(F.sum("runs").alias("runs"), *location_aggs)
        .where("runs = 1")
    )


def _merge_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Merge each document's adjacent ranges and collect them into sorted ``starts`` and ``ends`` arrays."""
    starts = F.collect_list("start")
    ends = F.collect_list("end")
    grouped = ranges.repartition(*_OWNER_COLUMNS).groupBy(*_OWNER_COLUMNS)
    return grouped.agg(
        F.sort_array(F.array_except(starts, ends)).alias("starts"),
        F.sort_array(F.array_except(ends, starts)).alias("ends"),
    )


def _join_ranges(texts: DataFrame, ranges: DataFrame) -> DataFrame:
    """Left-join ranges onto texts with a shuffle hash join, since a sort-merge join would sort the texts."""
    return texts.join(ranges.hint("shuffle_hash"), _OWNER_COLUMNS, "left")


def _split_into_bounded_buckets(
    segments: DataFrame,
    depth: int,
    anchor_widths: list[int],
    bucket_suffixes: int,
    scratch: ScratchSpace,
) -> Iterator[DataFrame]:
    """Yield DataFrames of distinct segments, rebucketed so that at most ``bucket_suffixes`` suffixes share a digit."""
    segments = scratch.table(_deduplicate_segments(segments, depth))
    for anchor_bytes in anchor_widths:
        bucket_sizes = segments.groupBy("digit").agg(
            F.sum("suffixes").alias("suffixes")
        )
        skewed_keys = scratch.table(
            bucket_sizes.where(F.col("suffixes") > bucket_suffixes).select("digit")
        )
        if skewed_keys.isEmpty():
            break
        skewed_keys = broadcast_if_small(skewed_keys)
        yield segments.join(skewed_keys, "digit", "left_anti")
        segment_kernel = partial(
            _segment_blocks, depth=depth, anchor_bytes=anchor_bytes
        )
        rebucketed = map_blocks(
            segments.join(skewed_keys, "digit", "left_semi"),
            segment_kernel,
            _SEGMENTS_SCHEMA,
        )
        segments = scratch.table(_deduplicate_segments(rebucketed, depth))
    yield segments


def _deduplicate_segments(segments: DataFrame, depth: int) -> DataFrame:
    """Return one row per distinct segment. Its source location is only valid, and only needed, if ``copies`` is 1."""
    location_aggs = [F.min(name).alias(name) for name in (*_OWNER_COLUMNS, "start")]
    deduplicated = segments.groupBy("digit", "content").agg(
        F.sum("copies").alias("copies"), *location_aggs
    )
    return deduplicated.withColumn("suffixes", F.length("content") - depth + 1)


def _segment_unresolved_spans(blocks: Blocks, depth: int, anchor_bytes: int) -> Results:
    """Yield segments for the spans that the first pass did not prove unique."""
    for block in blocks:
        fragments = [
            (owner_id, owner_hash, start, 1, content[start : end + depth - 1])
            for owner_id, owner_hash, content, starts, ends in iter_rows(
                block, *_OWNER_COLUMNS, "content", "starts", "ends"
            )
            for start, end in _uncovered_spans(
                zip(starts or (), ends or ()), len(content) - depth + 1
            )
        ]
        yield _extract_segments(fragments, depth, anchor_bytes)


def _segment_blocks(blocks: Blocks, depth: int, anchor_bytes: int) -> Results:
    for block in blocks:
        yield _extract_segments(
            list(iter_rows(block, *_OWNER_COLUMNS, "start", "copies", "content")),
            depth,
            anchor_bytes,
        )


def _extract_segments(
    fragments: list[tuple], depth: int, anchor_bytes: int
) -> list[tuple]:
    """Extract the bytes covered by each anchor run's windows, summing the copy counts of identical segments."""
    runs = find_anchor_runs(
        [fragment[-1] for fragment in fragments], depth, anchor_bytes
    )
    segments: dict[bytes, list] = {}
    for fragment_idx, start, end, digit in zip(*map(memoryview, runs)):
        owner_id, owner_hash, offset, copies, text = fragments[fragment_idx]
        content = text[start : end + depth - 1]
        segments.setdefault(
            content, [owner_id, owner_hash, offset + start, 0, content, digit]
        )[3] += copies
    return rows_to_columns(segments.values())


def _find_unique_ranges(blocks: Blocks, depth: int) -> Results:
    """Yield ranges of unique windows. Duplicate segments have none, but can reveal duplicates in other segments."""
    for block in blocks:
        bucket_ids = np.unique(block["digit"].to_numpy(), return_inverse=True)[1]
        needs_sort = (
            np.bincount(bucket_ids, block["copies"].to_numpy() == 1)[bucket_ids] > 0
        )
        block = block.filter(pa.array(needs_sort))
        segment_idx, starts, ends = find_unique_windows(
            block["content"].to_pylist(), bucket_ids[needs_sort], depth
        )
        is_unique = block["copies"].to_numpy()[segment_idx] == 1
        locations = block.select([*_OWNER_COLUMNS, "start"]).take(
            segment_idx[is_unique]
        )
        offsets = locations["start"].to_numpy()
        yield locations["owner_id"], locations["owner_hash"], offsets + starts[
            is_unique
        ], offsets + ends[is_unique]


def _remove_spans(blocks: Blocks, depth: int) -> Results:
    def clean_text(
        content: bytes, starts: list[int] | None, ends: list[int] | None
    ) -> tuple[list[Span], bytes]:
        duplicate_ranges = _uncovered_spans(
            zip(starts or (), ends or ()), len(content) - depth + 1
        )
        kept_spans = list(
            _uncovered_spans(
                ((start, end + depth - 1) for start, end in duplicate_ranges),
                len(content),
            )
        )
        return list(_uncovered_spans(kept_spans, len(content))), b"".join(
            content[start:end] for start, end in kept_spans
        )

    for block in blocks:
        yield rows_to_columns(
            clean_text(*row) for row in iter_rows(block, "content", "starts", "ends")
        )


def _uncovered_spans(spans: Iterable[Span], length: int) -> Iterator[Span]:
    """Yield the gaps in ``[0, length)`` not covered by ``spans``, which must be ascending but may overlap."""
    prev_end = 0
    for start, end in (*spans, (length, length)):
        if prev_end < start:
            yield prev_end, start
        prev_end = end
