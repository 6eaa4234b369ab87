"""Language identification by kernel ridge regression on a blended-spectrum string kernel.

The kernel of two texts is the number of character n-grams, of all lengths up to ``max_order``, that both
contain, normalized so that a text's kernel with itself is 1. The Nystrom method represents each text by its kernel
values against a few landmark texts, and a one-vs-rest ridge regression is fitted for each language.

Training aggregates the normal equations on the executors, so only those and the landmarks are collected. Since the
kernel is an inner product of presence vectors, the landmark coefficients reduce to one weight per n-gram and
language, and a block of texts is scored by a single matrix product. Scoring requires no shuffle.
"""

import sys
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.llm.columns import text_bytes
from tickloom.llm.tasks import (
    Blocks,
    Results,
    split_batches,
    map_blocks,
    with_kernel_columns,
)
from tickloom.workspace import ScratchSpace

UNDETERMINED = "und"

_SPACE = ord(" ")
_UNSEEN = np.uint32(0xFFFFFFFF)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Presence matrices are dense, so limit each block to 64 texts and 64 KiB.
_BLOCK_BYTES, _ROW_BYTES = 64 * 1024, 1024
_CHARS_PER_BATCH = 1 << 20
# Augment each training text with an excerpt of this size, so that short texts get reliable scores.
_EXCERPT_BYTES = 48
# Oversample small quotas by this many texts, so that no language gets an empty sample by chance.
_SPARE_TEXTS = 32


class NgramVectorizer:
    """Converts texts to presence vectors of hashed n-grams, ignoring case and treating non-letters as word breaks."""

    def __init__(self, max_order: int, hash_bits: int):
        self._max_order = max_order
        self._shift = np.uint32(32 - hash_bits)
        self._column = np.zeros(1 << hash_bits, np.int32)
        self._folded = np.full(sys.maxunicode + 1, _UNSEEN)

    def vectors(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams found in any text, and one L2-normalized (or all-zero) vector over them per text."""
        chars, text_ids = self._letters(texts)
        batches = [
            self._grams(chars, text_ids, start)
            for start in range(0, len(chars), _CHARS_PER_BATCH)
        ]
        seen = np.zeros(len(self._column), bool)
        for batch in batches:
            seen[batch] = True
        seen[0] = True
        ngrams = np.flatnonzero(seen)
        self._column[ngrams] = np.arange(len(ngrams))
        presence = np.zeros((len(texts), len(ngrams)), bool)
        for start, batch in zip(range(0, len(chars), _CHARS_PER_BATCH), batches):
            presence.ravel()[
                self._column.take(batch)
                + text_ids[start : start + batch.shape[1]] * len(ngrams)
            ] = True
        vectors = presence[:, 1:].astype(np.float32)
        vectors /= np.sqrt(np.maximum(vectors.sum(axis=1, keepdims=True), 1))
        return ngrams[1:], vectors

    def _letters(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the lowercased characters, with one space around each word, and each character's text index."""
        code_points = np.frombuffer(
            "".join(f" {text} " for text in texts).encode("utf-32-le"), np.uint32
        )
        chars = self._folded.take(code_points)
        if len(unseen := code_points[chars == _UNSEEN]):
            for code_point in np.unique(unseen).tolist():
                is_letter = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_letter else _SPACE
                )
            chars = self._folded.take(code_points)
        text_ids = np.repeat(
            np.arange(len(texts), dtype=np.int32), [len(text) + 2 for text in texts]
        )
        keep_mask = chars != _SPACE
        keep_mask[1:] |= keep_mask[:-1] | (text_ids[1:] != text_ids[:-1])
        keep_mask[0] = True
        return chars[keep_mask], text_ids[keep_mask]

    def _grams(self, chars: np.ndarray, text_ids: np.ndarray, start: int) -> np.ndarray:
        """Return n-gram hashes from ``start`` by (order, position). Lone spaces and n-grams spanning texts are 0."""
        stop = start + _CHARS_PER_BATCH + self._max_order - 1
        chars = chars[start:stop]
        text_ids = text_ids[start:stop]
        ngrams = np.zeros((self._max_order, len(chars)), np.int32)
        hashes = chars * _HASH_MULTIPLIER
        ngrams[0] = (hashes >> self._shift) * (chars != _SPACE)
        for offset in range(1, min(self._max_order, len(chars))):
            hashes = (
                hashes[:-1] ^ hashes[:-1] >> 15 ^ chars[offset:]
            ) * _HASH_MULTIPLIER
            ngrams[offset, :-offset] = (hashes >> self._shift) * (
                text_ids[:-offset] == text_ids[offset:]
            )
        return ngrams


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. ``weights`` has a row per hashed n-gram and a column per language."""

    languages: list[str]
    weights: np.ndarray
    max_order: int
    hash_bits: int


def fit_language_model(
    labelled: DataFrame,
    max_rows: int = 8000,
    landmarks: int = 256,
    ridge: float = 1e-5,
    max_order: int = 4,
    hash_bits: int = 18,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang`` of at most ``max_rows`` distinct texts, with an equal quota per language.

    The sample and the landmarks are selected by text hash, so the model does not depend on partitioning.
    Rows with no label or no letters are ignored, and duplicate rows count once. Every label is included, and
    more labels than ``max_rows`` raise a ``ValueError``. If there are no valid rows, the model has no languages.
    """
    with ScratchSpace() as scratch:
        sample = scratch.table(_stratified_sample(labelled, max_rows))
        languages = sorted(
            row.lang for row in sample.select("lang").distinct().collect()
        )
        weights = np.zeros((1 << hash_bits, len(languages)), np.float32)
        if languages:
            ngram_sets = _landmark_ngrams(
                sample, max(2, landmarks // len(languages)), max_order, hash_bits
            )
            bitmaps = np.zeros((1 << hash_bits, (len(ngram_sets) + 7) // 8), np.uint8)
            for i, ngrams in enumerate(ngram_sets):
                bitmaps[ngrams, i // 8] |= 0x80 >> i % 8
            scale = 1 / np.sqrt([max(len(ngrams), 1) for ngrams in ngram_sets])
            overlaps = np.array(
                [
                    np.unpackbits(bitmaps[ngrams], axis=1, count=len(ngram_sets)).sum(
                        axis=0
                    )
                    for ngrams in ngram_sets
                ]
            )
            products = _mean_kernel_products(
                sample, languages, bitmaps, scale, max_order, hash_bits
            )
            solution = _solve_ridge(overlaps * np.outer(scale, scale), products, ridge)
            for ngrams, coefficients in zip(ngram_sets, solution * scale[:, None]):
                weights[ngrams] += coefficients
    return LanguageModel(languages, weights, max_order, hash_bits)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1, predicted from the full ``text`` only.

    The score is the top language's share of the positive regression outputs, and ties are broken alphabetically.
    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Rows are scored independently, so duplicates are preserved and empty input gives empty output.
    """

    def kernel(blocks: Blocks) -> Results:
        vectorizer = NgramVectorizer(model.max_order, model.hash_bits)
        labels = np.array([*model.languages, UNDETERMINED], object)
        for block in split_batches(blocks, _BLOCK_BYTES, _ROW_BYTES):
            texts = _decode_texts(block["text"].to_pylist())
            predictions = np.full(len(texts), -1)
            scores = np.zeros(len(texts))
            if model.languages:
                ngrams, vectors = vectorizer.vectors(texts)
                outputs = vectors @ model.weights.take(ngrams, axis=0)
                has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
                predictions[has_letter] = outputs[has_letter].argmax(axis=1)
                scores[has_letter] = _confidence_scores(outputs[has_letter])
            yield labels[predictions], scores.round(4)

    return with_kernel_columns(
        docs, kernel, "lang_pred STRING, score DOUBLE", text=text_bytes()
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows identified with at least ``min_score``, optionally restricted to ``languages``."""
    scored = identify_languages(docs.select(F.struct("*").alias("row"), "text"), model)
    allowed = set(model.languages if languages is None else languages) - {UNDETERMINED}
    return scored.where(
        F.col("lang_pred").isin(sorted(allowed)) & (F.col("score") >= min_score)
    ).select("row.*")


def _confidence_scores(outputs: np.ndarray) -> np.ndarray:
    """Return the top language's share of each row's positive outputs.

    Outputs sum to about 1 for a known language and about 0 for an unknown script, so the denominator has a
    lower bound that keeps unknown scripts from scoring high.
    """
    clipped = np.maximum(outputs, 0)
    return clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), 0.25)


def _decode_texts(texts: list[bytes]) -> list[str]:
    return [text.decode(errors="replace") for text in texts]


def _stratified_sample(labelled: DataFrame, max_rows: int) -> DataFrame:
    """Sample distinct texts per language, with their ``lang`` and their ``rank`` within that language."""
    rows = labelled.select(F.col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    valid_rows = rows.where(F.col("text").rlike(r"\p{L}")).withColumn(
        "lot", F.xxhash64("text")
    )
    lang_counts = valid_rows.groupBy("lang").agg(
        F.approx_count_distinct("lot").alias("texts")
    )
    labels = lang_counts.orderBy("lang").take(max_rows + 1)
    if len(labels) > max_rows:
        raise ValueError(
            f"There are more than {max_rows} languages, so max_rows leaves some without a text."
        )
    quota = max_rows // max(len(labels), 1)
    # Downsample first so the window sorts little more than the quota, however common a language is.
    target_size = max(1.25 * quota, quota + _SPARE_TEXTS)
    rates = F.create_map(
        *(
            F.lit(value)
            for row in labels
            for value in (row.lang, target_size / max(row.texts, 1))
        )
    )
    is_sampled = F.pmod("lot", F.lit(1 << 40)) / (1 << 40) < F.try_element_at(
        rates.cast("map<string, double>"), "lang"
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    ranked = (
        valid_rows.where(is_sampled)
        .distinct()
        .select("lang", text_bytes().alias("text"), rank.alias("rank"))
    )
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    return ranked.where(F.col("rank") <= quota).repartition(num_partitions, "rank")


def _landmark_ngrams(
    sample: DataFrame, per_language: int, max_order: int, hash_bits: int
) -> list[np.ndarray]:
    """Collect the hashed n-grams of each landmark text."""

    def kernel(blocks: Blocks) -> Results:
        vectorizer = NgramVectorizer(max_order, hash_bits)
        for block in blocks:
            yield [
                [
                    vectorizer.vectors([text])[0].astype(np.int32)
                    for text in _decode_texts(block["text"].to_pylist())
                ]
            ]

    landmarks = with_kernel_columns(
        sample.where(F.col("rank") <= per_language),
        kernel,
        "grams ARRAY<INT>",
        text="text",
    )
    table = (
        landmarks.select("lang", "rank", "grams")
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    return [ngrams.values.to_numpy() for ngrams in table["grams"]]


def _mean_kernel_products(
    sample: DataFrame,
    languages: list[str],
    bitmaps: np.ndarray,
    scale: np.ndarray,
    max_order: int,
    hash_bits: int,
) -> np.ndarray:
    """Compute ``K'[K Y] / n``, where K is the example-by-landmark kernel matrix and Y holds the one-hot labels.

    ``bitmaps`` has one row per n-gram, with a bit set for each landmark that contains it.
    """
    shape = len(scale), len(scale) + len(languages)

    def kernel(blocks: Blocks) -> Results:
        vectorizer = NgramVectorizer(max_order, hash_bits)
        sums = np.zeros(shape)
        for block in split_batches(blocks, _BLOCK_BYTES, 2 * _ROW_BYTES):
            texts = block["text"].to_pylist()
            excerpts = [
                text[max(0, len(text) - _EXCERPT_BYTES) // 2 :][:_EXCERPT_BYTES]
                for text in texts
            ]
            ngrams, vectors = vectorizer.vectors(_decode_texts(texts + excerpts))
            kernel_matrix = (
                vectors
                @ np.unpackbits(bitmaps[ngrams], axis=1, count=len(scale)).astype(
                    np.float32
                )
                * scale
            )
            targets = np.array(block["lang"].to_pylist() * 2, object)[
                :, None
            ] == np.array(languages, object)
            sums += kernel_matrix.T @ np.hstack((kernel_matrix, targets))
        if sums.any():
            yield np.arange(sums.size), sums.ravel()

    partial_sums = map_blocks(
        sample.select("lang", "text"), kernel, "cell INT, total DOUBLE"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(shape)
    sums.ravel()[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return sums / (2 * sample.count())


def _solve_ridge(
    landmark_kernels: np.ndarray, products: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve for the landmark coefficients by ridge regression on the whitened Nystrom features."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernels)
    nonzero = eigenvalues > 1e-8
    whitener = eigenvectors[:, nonzero] / np.sqrt(eigenvalues[nonzero])
    gram, moments = np.hsplit(products, [len(landmark_kernels)])
    return whitener @ np.linalg.solve(
        whitener.T @ gram @ whitener + ridge * np.eye(nonzero.sum()),
        whitener.T @ moments,
    )
