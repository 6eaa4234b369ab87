"""Toxicity scoring: the expected grade under a cumulative-link model over a text's words and stems.

Each term has four binary features: present, repeated, dense in its text, and both repeated and dense. This keeps
an insult from being diluted in a long text, while a word with harmless uses can count only where it is frequent.
Spark selects the terms associated with the grade. All of them are fitted on a bounded sample (see ``ordinal``),
with gradients aggregated on the executors if the sample has too many features to collect.
Scoring is a single scan with no shuffle.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.llm.columns import text_bytes
from tickloom.llm.minhash import LSHForest
from tickloom.llm.ordinal import (
    Design,
    Examples,
    LocalDesign,
    exceedance_probabilities,
    fit_design,
)
from tickloom.llm.tasks import (
    Blocks,
    Results,
    map_batches,
    map_blocks,
    with_kernel_columns,
)
from tickloom.llm.words import PUNCTUATION_TABLE, TokenizedTexts, lengths_to_offsets
from tickloom.workspace import ScratchSpace

_HASH_BITS = 22
# Stems let the inflections of a word share a weight.
_STEM_BYTES = (4, 5, 6, 8, None)
_DENSE_TERM_FRACTION = 1 / 200
_FEATURES_PER_TERM = 4
# Feature selection: a term needs this z-score for its association with the grade, and this document frequency.
_MIN_EVIDENCE = 2.0
_MIN_TEXTS = 3
_NEAR_DUPLICATE_FOREST = LSHForest(threshold=0.8, miss_rate=0.01, region_depth=3)
# Each feature collected to the driver takes four bytes.
_COLLECTED_FEATURES = 32_000_000
_PART_ROWS = 1024


@dataclass(frozen=True)
class SeverityModel:
    """Model parameters: ascending ``grades``, thresholds between adjacent grades, and weights for the hashed ``terms``."""

    grades: np.ndarray
    thresholds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def fit_severity_model(
    docs: DataFrame, grades: DataFrame, max_rows: int = 30_000, lasso: float = 1.0
) -> SeverityModel:
    """Fit a model that predicts the integer ``grade`` of each ``doc_id`` from its text. Higher is more severe.

    At most ``max_rows`` graded documents are sampled by id hash. Every term associated with the grade is fitted,
    and the lasso selects among them. Rows with a null id, grade or text are ignored. Duplicate ids and texts count
    once, with their highest grade, and near-duplicates are removed within each grade. With fewer than two distinct
    grades, the model always predicts the only grade, or 0 if there is none.
    """
    grades_by_doc = grades.where("doc_id IS NOT NULL AND grade IS NOT NULL").groupBy(
        "doc_id"
    )
    sampled = (
        grades_by_doc.agg(F.max("grade").cast("int").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_rows)
    )
    texts = docs.where("text IS NOT NULL").select("doc_id", text_bytes().alias("text"))
    with ScratchSpace() as scratch:
        distinct = (
            texts.join(F.broadcast(sampled), "doc_id")
            .groupBy("text")
            .agg(F.max("grade").alias("grade"))
        )
        examples = scratch.table(distinct.withColumn("lot", F.xxhash64("text")))
        examples = examples.join(
            F.broadcast(
                scratch.table(_sample_deduplicated_examples(examples, max_rows))
            ),
            "lot",
        )
        counts = dict(examples.groupBy("grade").count().collect())
        if len(counts) < 2:
            return SeverityModel(
                np.array(list(counts) or [0]),
                np.zeros(0),
                np.zeros(0, np.int64),
                np.zeros(0),
            )
        sorted_grades = np.array(sorted(counts))
        terms = _select_informative_terms(examples, counts)
        level = F.array_position(F.lit(sorted_grades.tolist()), F.col("grade")) - 1
        rows = _build_feature_rows(examples, terms).select(
            "lot", level.alias("level"), "columns"
        )
        level_counts = np.array([counts[grade] for grade in sorted_grades])
        weights, thresholds = fit_design(
            _materialize_design(
                rows, level_counts, len(terms) * _FEATURES_PER_TERM, scratch
            ),
            lasso,
        )
    return SeverityModel(sorted_grades, thresholds, terms, weights)


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (the expected grade), ``grade`` (the median grade) and the ``probabilities`` of all grades.

    Texts are never truncated. A null or empty text has no features, so it gets the model's base rates.
    Ties resolve to the lower grade. Rows are scored independently, so duplicates are preserved and empty input
    gives empty output.
    """

    def kernel(blocks: Blocks) -> Results:
        term_index = _build_term_index(model.terms)
        for block in blocks:
            rows, columns = _features(block["text"].to_pylist(), term_index)
            exceedance = exceedance_probabilities(
                np.bincount(rows, model.weights[columns], len(block)), model.thresholds
            )
            probabilities = -np.diff(exceedance, prepend=1, append=0)
            yield probabilities @ model.grades, model.grades[
                (exceedance > 0.5).sum(axis=1)
            ], list(probabilities)

    return with_kernel_columns(
        docs,
        kernel,
        "severity DOUBLE, grade INT, probabilities ARRAY<DOUBLE>",
        text=text_bytes(),
    )


def _count_terms(
    texts: Sequence[bytes], term_index: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, term, term count and text's word count for each distinct (text, term) pair.

    If given, ``term_index`` maps term hashes to vocabulary indices. Terms mapped to -1 are dropped.
    """
    words = TokenizedTexts(
        [text.decode(errors="replace").lower().encode() for text in texts],
        PUNCTUATION_TABLE,
    )
    rows = np.repeat(np.arange(len(texts)), words.counts)
    lengths = words.ends - words.starts
    pairs = []
    for prev_stem_bytes, stem_bytes in pairwise((0, *_STEM_BYTES)):
        terms = (words.hashes(stem_bytes) >> 64 - _HASH_BITS).view(np.int64)
        terms = terms if term_index is None else term_index.take(terms)
        mask = (terms >= 0) & (lengths > prev_stem_bytes)
        pairs.append(rows[mask] << _HASH_BITS | terms[mask])
    keys, counts = np.unique(np.concatenate(pairs), return_counts=True)
    return (
        keys >> _HASH_BITS,
        keys & (1 << _HASH_BITS) - 1,
        counts,
        words.counts[keys >> _HASH_BITS],
    )


def _features(
    texts: Sequence[bytes], term_index: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted (text, feature) indices of the nonzero features."""
    rows, terms, counts, n_words = _count_terms(texts, term_index)
    repeated = counts > 1
    dense = counts >= _DENSE_TERM_FRACTION * n_words
    pair_indices, feature_offsets = np.nonzero(
        np.column_stack((counts > 0, repeated, dense, repeated & dense))
    )
    return (
        rows[pair_indices],
        terms[pair_indices] * _FEATURES_PER_TERM + feature_offsets,
    )


def _build_term_index(terms: np.ndarray) -> np.ndarray:
    term_index = np.full(1 << _HASH_BITS, -1, np.int32)
    term_index[terms] = np.arange(len(terms))
    return term_index


def _sample_deduplicated_examples(examples: DataFrame, max_rows: int) -> DataFrame:
    """Drop near-duplicates per grade and return at most ``max_rows`` example keys, even if an id has many texts.

    Without deduplication, every word of a toxic text with many near-duplicates would look toxic.
    """

    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            regions, _ = _NEAR_DUPLICATE_FOREST.places(
                _NEAR_DUPLICATE_FOREST.hashed_sets(block["text"].to_pylist())
            )
            yield [list(regions)]

    with_regions = with_kernel_columns(
        examples, kernel, "regions ARRAY<BIGINT>", text="text"
    )
    exploded = with_regions.withColumn("region", F.explode("regions"))
    representatives = exploded.groupBy("region", "grade").agg(F.min("lot").alias("lot"))
    deduplicated = (
        representatives.groupBy("lot")
        .count()
        .where(F.col("count") == _NEAR_DUPLICATE_FOREST.trees)
    )
    return deduplicated.select("lot").orderBy("lot").limit(max_rows)


def _select_informative_terms(
    examples: DataFrame, grade_counts: dict[int, int]
) -> np.ndarray:
    """Return the terms whose texts exceed some grade significantly more or less often than the base rate."""
    grades, counts = np.array(sorted(grade_counts.items())).T
    exceedance_rates = 1 - np.cumsum(counts)[:-1] / counts.sum()

    def kernel(blocks: Blocks) -> Results:
        for block in blocks:
            rows, terms, _, _ = _count_terms(block["text"].to_pylist())
            row_grades = block["grade"].to_numpy().astype(np.int64)[rows]
            keys, text_counts = np.unique(
                row_grades << _HASH_BITS | terms, return_counts=True
            )
            yield *np.divmod(keys, 1 << _HASH_BITS), text_counts

    def abs_z_score(grade: int, rate: float) -> Column:
        count_above = F.sum(F.when(F.col("grade") > grade, F.col("texts")).otherwise(0))
        return F.abs(count_above - F.sum("texts") * rate) / F.sqrt(
            F.sum("texts") * rate * (1 - rate)
        )

    partial_sums = map_blocks(
        examples.select("text", "grade"), kernel, "grade INT, term INT, texts INT"
    )
    max_z_score = F.array_max(
        F.array(*map(abs_z_score, grades.tolist(), exceedance_rates.tolist()))
    )
    term_stats = partial_sums.groupBy("term").agg(
        max_z_score.alias("evidence"), F.sum("texts").alias("support")
    )
    informative = term_stats.where(
        (F.col("evidence") >= _MIN_EVIDENCE) & (F.col("support") >= _MIN_TEXTS)
    )
    return np.sort(informative.select("term").toArrow()["term"].to_numpy()).astype(
        np.int64
    )


def _build_feature_rows(examples: DataFrame, terms: np.ndarray) -> DataFrame:
    """Replace each example's ``text`` with ``columns``, the indices of its nonzero features."""

    def kernel(blocks: Blocks) -> Results:
        term_index = _build_term_index(terms)
        for block in blocks:
            rows, columns = _features(block["text"].to_pylist(), term_index)
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(block)))
            yield [
                pa.ListArray.from_arrays(
                    offsets.astype(np.int32), columns.astype(np.int32)
                )
            ]

    return with_kernel_columns(
        examples, kernel, "columns ARRAY<INT>", text="text"
    ).drop("text")


def _materialize_design(
    rows: DataFrame, level_counts: np.ndarray, n_columns: int, scratch: ScratchSpace
) -> Design:
    """Build a design matrix from ``lot``, ``level`` and ``columns``, collecting it to the driver only if it is small."""
    rows = scratch.table(rows)
    if rows.select(F.sum(F.size("columns"))).first()[0] > _COLLECTED_FEATURES:
        return _DistributedDesign(rows, level_counts, n_columns, scratch)
    return LocalDesign(
        list(
            map(
                _batch_to_examples, rows.toArrow().sort_by("lot").to_batches(_PART_ROWS)
            )
        ),
        n_columns,
    )


def _batch_to_examples(batch: pa.RecordBatch) -> Examples:
    features = batch["columns"]
    return Examples(
        batch["level"].to_numpy(),
        features.value_lengths().to_numpy(),
        features.flatten().to_numpy(),
    )


class _DistributedDesign:
    """A ``Design`` backed by a table. Each aggregation takes one pass over it on the executors."""

    def __init__(
        self,
        rows: DataFrame,
        level_counts: np.ndarray,
        n_columns: int,
        scratch: ScratchSpace,
    ):
        self._rows = rows
        self._scratch = scratch
        self.level_counts = level_counts
        self.column_counts = self._total(
            lambda examples: np.bincount(examples.columns, minlength=n_columns),
            n_columns,
        )

    def sums(self, weights: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        return self._total(
            lambda examples: examples.sums(weights, thresholds),
            1 + len(weights) + len(thresholds),
        )

    def only(self, active_columns: np.ndarray) -> Design:
        def kernel(batches: Blocks) -> Results:
            for batch in batches:
                levels, sizes, columns = _batch_to_examples(batch).only(active_columns)
                yield batch["lot"], levels, pa.ListArray.from_arrays(
                    lengths_to_offsets(sizes).astype(np.int32), columns
                )

        rows = map_batches(
            self._rows, kernel, "lot BIGINT, level BIGINT, columns ARRAY<INT>"
        )
        return _materialize_design(
            rows, self.level_counts, len(active_columns), self._scratch
        )

    def _total(
        self, aggregate_batch: Callable[[Examples], np.ndarray], size: int
    ) -> np.ndarray:
        def kernel(batches: Blocks) -> Results:
            sums = sum(
                (aggregate_batch(_batch_to_examples(batch)) for batch in batches),
                np.zeros(size),
            )
            yield np.flatnonzero(sums), sums[sums != 0]

        partial_sums = map_batches(self._rows, kernel, "cell INT, total DOUBLE")
        totals = (
            partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
        )
        dense_totals = np.zeros(size)
        dense_totals[totals["cell"].to_numpy()] = totals["total"].to_numpy()
        return dense_totals
