"""Detect benchmark contamination in a corpus using a prefix-filtered set join.

A window of a benchmark item can only occur in a document that contains *all* its shingles. Under any shingle
ordering, a prefix of one shingle per window is therefore enough, and ascending corpus frequency prunes the most.

1. Scan the corpus to count the occurrences of each benchmark shingle.
2. Select each window's rarest shingle as its prefix token. Overlapping windows usually share the same token.
3. Scan the corpus again and join document shingles to the prefix tokens, salting skewed tokens.
4. Apply length and positional filters to prune candidate pairs that cannot align over a full window.
5. Verify the remaining candidates word by word, extending outwards from the token.

Full document texts are never shuffled, and the benchmark is never collected to the driver. A fixed-size Bloom
filter of the tokens prunes most shingles before they become rows; saturation only sends more rows to the join.
"""

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.columns import bitset_bit_mask, struct_of, unique_column_name
from tickloom.llm.columns import text_bytes, text_digest
from tickloom.llm.tasks import Blocks, Results, rows_to_columns, map_blocks
from tickloom.llm.words import (
    PUNCTUATION_TABLE,
    TokenizedTexts,
    lengths_to_offsets,
    concat_ranges,
)
from tickloom.primitives.skew import lookup_join, salted_join
from tickloom.workspace import ScratchSpace, materialize

_MAX_FILTER_WORDS = 1 << 22
_CHUNK_ROWS = 10_000
_CONTEXT_SCHEMA = "n_words BIGINT, position INT, token BIGINT, before ARRAY<BINARY>, onward ARRAY<BINARY>"


def benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
    shingle_words: int = 4,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated`` for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    ``window_words`` consecutive words of a benchmark ``text``, or the whole text if it is shorter. ``hit_words``
    holds the zero-based positions of the words covered by any matching window, and ``item_ids`` the distinct
    matching items. A document is contaminated if it has a match and at least ``min_share`` of its words are covered.

    Null texts have no words and never match. Texts are never truncated. An item with a null id produces matches
    but is omitted from ``item_ids``, and duplicate items are listed once. Duplicate documents each get an output
    row, and their ids may be null. Other columns are ignored; either DataFrame may be empty.
    """
    word_counts, hits = _compute_overlap(
        docs, benchmark, window_words, min_share, shingle_words
    )
    return salted_join(word_counts, hits, "digest", "left", spread_by="doc_id").select(
        "doc_id",
        "n_words",
        F.coalesce("hit_words", F.array()).alias("hit_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("contaminated", F.lit(False)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_share: float = 0.05,
    shingle_words: int = 4,
) -> DataFrame:
    """Drop the rows that ``benchmark_overlap`` flags as contaminated, preserving all columns."""
    word_counts, hits = _compute_overlap(
        docs, benchmark, window_words, min_share, shingle_words
    )
    digest_col = unique_column_name("digest", docs)
    keyed = docs.withColumn(digest_col, text_digest())
    contaminated = hits.where("contaminated").select("digest")
    row_counts = word_counts.select("digest", F.lit(1))
    return lookup_join(
        keyed, contaminated.toDF(digest_col), digest_col, "left_anti", sizes=row_counts
    ).drop(digest_col)


class _TokenFilter(NamedTuple):
    """The shingle widths in use and a blocked Bloom filter that sets two bits in one 64-bit word per token."""

    widths: list[int]
    bits: np.ndarray

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the text indices, positions and hashes of the shingles that pass the filter, for each width."""
        for width in self.widths:
            counts = np.maximum(words.counts - width + 1, 0)
            hashes = words.shingles(width, counts).view(np.int64)
            offsets = lengths_to_offsets(counts)
            filter_bits = self.bits.take(hashes & len(self.bits) - 1)
            candidates = np.flatnonzero(
                filter_bits >> (hashes >> 32 & 63)
                & filter_bits >> (hashes >> 40 & 63)
                & 1
            )
            text_idx = np.searchsorted(offsets, candidates, "right") - 1
            yield text_idx, candidates - offsets[text_idx], hashes[candidates]


def _build_token_filter(tokens: DataFrame) -> _TokenFilter:
    count, widths = tokens.select(F.count("*"), F.collect_set("width")).first()
    bits = np.zeros(min(4 << count.bit_length(), _MAX_FILTER_WORDS), np.int64)
    mask = bitset_bit_mask(F.shiftright("token", 32)).bitwiseOR(
        bitset_bit_mask(F.shiftright("token", 40))
    )
    word_idx = F.col("token").bitwiseAND(len(bits) - 1).alias("word")
    word_masks = tokens.groupBy(word_idx).agg(F.bit_or(mask).alias("mask")).toArrow()
    bits[word_masks["word"].to_numpy()] = word_masks["mask"].to_numpy()
    return _TokenFilter(sorted(widths), bits)


def _compute_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    min_share: float,
    shingle_words: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the word count per row and the hits per distinct matching text, both keyed by ``digest``."""
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    with ScratchSpace() as scratch:
        distinct_items = benchmark.select(
            "item_id", text_bytes().alias("text")
        ).distinct()
        items = scratch.table(
            distinct_items.withColumn("item_no", F.monotonically_increasing_id())
        )
        shingles = scratch.table(
            _item_shingles(items, window_words, min(shingle_words, window_words))
        )
        shingle_counts = shingles.join(
            _corpus_counts(texts, _build_token_filter(shingles)), "token", "left"
        )
        prefixes = scratch.table(
            _prefix_tokens(shingle_counts, window_words).join(
                items.drop("text"), "item_no"
            )
        )
        probes = scratch.table(
            _probe_shingles(texts, _build_token_filter(prefixes), window_words)
        )
        matches = _verify_matches(
            probes.where("token IS NOT NULL"), prefixes, window_words
        )
        word_counts = probes.where("token IS NULL").select(
            "doc_id", "digest", "n_words"
        )
        return materialize(word_counts), materialize(
            _aggregate_hits(matches, min_share)
        )


def _shingle_context(
    words: TokenizedTexts, text_idx: int, position: int, token: int, window_words: int
) -> tuple:
    """Return a shingle and the context within one window of its first word. ``before`` is in reverse order."""
    text_start, text_end = words.offsets[text_idx : text_idx + 2]
    offset = text_start + position
    before = words.spelled(max(text_start, offset - window_words + 1), offset)
    return (
        text_end - text_start,
        position,
        token,
        before[::-1],
        words.spelled(offset, min(text_end, offset + window_words)),
    )


def _iter_chunks(*columns: np.ndarray) -> Iterator[list[list[int]]]:
    """Yield integer rows in bounded chunks so their contexts fit in memory regardless of text length."""
    rows = np.column_stack(columns)
    return (
        rows[start : start + _CHUNK_ROWS].tolist()
        for start in range(0, len(rows), _CHUNK_ROWS)
    )


def _item_shingles(
    items: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return all shingles of each item. An item shorter than ``shingle_words`` yields one of smaller ``width``."""

    def kernel(batches: Blocks) -> Results:
        for batch in batches:
            words, item_numbers = (
                TokenizedTexts(batch["text"].to_pylist(), PUNCTUATION_TABLE),
                batch["item_no"].to_pylist(),
            )
            for width in range(1, shingle_words + 1):
                counts = np.where(
                    np.minimum(words.counts, shingle_words) == width,
                    words.counts - width + 1,
                    0,
                )
                tokens = words.shingles(width, counts).view(np.int64)
                locations = np.repeat(np.arange(len(counts)), counts), concat_ranges(
                    np.zeros_like(counts), counts
                )
                for chunk in _iter_chunks(*locations, tokens):
                    yield rows_to_columns(
                        (
                            item_numbers[row[0]],
                            width,
                            *_shingle_context(words, *row, window_words),
                        )
                        for row in chunk
                    )

    return map_blocks(
        items.select("item_no", "text"),
        kernel,
        f"item_no BIGINT, width INT, {_CONTEXT_SCHEMA}",
    )


def _corpus_counts(texts: DataFrame, token_filter: _TokenFilter) -> DataFrame:
    def kernel(batches: Blocks) -> Results:
        for batch in batches:
            for _, _, tokens in token_filter.matches(
                TokenizedTexts(batch["text"].to_pylist(), PUNCTUATION_TABLE)
            ):
                yield np.unique(tokens, return_counts=True)

    counts = map_blocks(
        texts.select("text"), kernel, "token BIGINT, occurrences BIGINT"
    )
    return counts.groupBy("token").agg(F.sum("occurrences").alias("occurrences"))


def _prefix_tokens(shingles: DataFrame, window_words: int) -> DataFrame:
    """Select the rarest shingle of each window, skipping windows with a shingle that is absent from the corpus."""
    window_length = F.least("n_words", F.lit(window_words))
    window_spec = (
        Window.partitionBy("item_no")
        .orderBy("position")
        .rowsBetween(0, window_words - 1)
    )
    sort_key = struct_of(
        occurrences=F.coalesce("occurrences", F.lit(0)),
        token="token",
        position="position",
    )
    shingles_per_window = (window_length - F.col("width") + 1).cast("int")
    rarest = F.array_min(
        F.slice(F.collect_list(sort_key).over(window_spec), 1, shingles_per_window)
    )
    prefix_positions = (
        shingles.withColumn("rarest", rarest)
        .where(
            (F.col("position") + window_length <= F.col("n_words"))
            & (F.col("rarest.occurrences") > 0)
        )
        .select("item_no", "rarest.position")
    )
    return shingles.drop("occurrences").join(
        prefix_positions, ["item_no", "position"], "left_semi"
    )


def _probe_shingles(
    texts: DataFrame, token_filter: _TokenFilter, window_words: int
) -> DataFrame:
    """Return the shingles that may be prefix tokens, plus one null-token row per document with its word count."""

    def kernel(batches: Blocks) -> Results:
        for batch in batches:
            contents = batch["text"].to_pylist()
            words, digests = TokenizedTexts(contents, PUNCTUATION_TABLE), [
                hashlib.sha256(text).digest() for text in contents
            ]
            yield batch["doc_id"], digests, words.counts, *[[None] * len(batch)] * 4
            for candidates in token_filter.matches(words):
                for chunk in _iter_chunks(*candidates):
                    yield rows_to_columns(
                        (
                            None,
                            digests[row[0]],
                            *_shingle_context(words, *row, window_words),
                        )
                        for row in chunk
                    )

    return map_blocks(texts, kernel, f"doc_id BIGINT, digest BINARY, {_CONTEXT_SCHEMA}")


def _verify_matches(
    probes: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Verify candidates and return the word span, ``first`` to ``last``, of the matching windows around each token."""
    doc = probes.alias("doc")
    item = prefixes.alias("item")
    window_length = F.least(F.col("item.n_words"), F.lit(window_words))
    max_overlap = {
        side: F.least(F.size(f"doc.{side}"), F.size(f"item.{side}"))
        for side in ("before", "onward")
    }
    length_filter = F.col("doc.n_words") >= window_length
    positional_filter = max_overlap["before"] + max_overlap["onward"] >= window_length

    def common_prefix_length(side: str) -> Column:
        is_equal = F.zip_with(
            f"doc.{side}",
            f"item.{side}",
            lambda doc_word, item_word: doc_word.eqNullSafe(item_word),
        )
        return (F.array_position(F.array_append(is_equal, False), False) - 1).cast(
            "int"
        )

    return (
        salted_join(doc, item, "token", spread_by="digest")
        .where(length_filter & positional_filter)
        .select(
            "digest",
            "doc.n_words",
            "item_id",
            window_length.alias("length"),
            (F.col("doc.position") - common_prefix_length("before")).alias("first"),
            (F.col("doc.position") + common_prefix_length("onward") - 1).alias("last"),
        )
        .where("last - first + 1 >= length")
    )


def _aggregate_hits(matches: DataFrame, min_share: float) -> DataFrame:
    longest_spans = matches.groupBy("digest", "n_words", "first").agg(
        F.max("last").alias("last"), F.collect_set("item_id").alias("item_ids")
    )

    def collect_sorted_union(arrays: Column | str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_list(arrays))))

    hits = longest_spans.groupBy("digest", "n_words").agg(
        collect_sorted_union(F.sequence("first", "last")).alias("hit_words"),
        collect_sorted_union("item_ids").alias("item_ids"),
    )
    threshold = F.lit(min_share).cast("decimal(10, 9)")
    return hits.withColumn(
        "contaminated", F.size("hit_words") >= threshold * F.col("n_words")
    ).drop("n_words")
