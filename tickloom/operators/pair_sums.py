"""Per-task correlation kernel: accumulates matrix products between two blocks of symbols, one day at a time."""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# When the variance is this small relative to the sum of squares, catastrophic cancellation makes the result unreliable.
_NEAR_CONSTANT_TOLERANCE = 1e-4


class _BlockDay(NamedTuple):
    """One block's returns for one day, as parallel arrays of symbol index (into ``tickers``), minute and value."""

    pair: tuple[int, int]
    day_no: int
    tickers: np.ndarray
    symbols: np.ndarray
    minutes: np.ndarray
    returns: np.ndarray


def correlate_blocks(
    batches: Iterable[pa.RecordBatch], min_common: int, min_strength: float
) -> Iterator[pa.RecordBatch]:
    """Yield the strongly correlated symbol pairs per block pair. Rows must be sorted by block pair, day and block.

    Pairs whose correlation cannot be computed reliably from the sums are emitted with a null correlation.
    """
    for (left_block, right_block), days in groupby(
        _iter_block_days(batches), attrgetter("pair")
    ):
        left_symbols, right_symbols, sums = {}, {}, np.zeros((6, 0, 0))
        for _, day_group in groupby(days, attrgetter("day_no")):
            day_blocks = list(day_group)
            left, right = day_blocks[0], day_blocks[-1]
            rows = [
                left_symbols.setdefault(ticker, len(left_symbols))
                for ticker in left.tickers
            ]
            columns = [
                right_symbols.setdefault(ticker, len(right_symbols))
                for ticker in right.tickers
            ]
            sums = _pad_sums(sums, len(left_symbols), len(right_symbols))
            for total, product in zip(sums, _pairwise_sums(left, right)):
                total[np.ix_(rows, columns)] += product
        if left_block == right_block:
            sums[0] = np.triu(sums[0], 1)
        yield _select_correlated_pairs(
            sums, list(left_symbols), list(right_symbols), min_common, min_strength
        )


def _iter_block_days(batches: Iterable[pa.RecordBatch]) -> Iterator[_BlockDay]:
    for batch in batches:
        keys = (
            batch[name].to_pylist() for name in ("left_block", "right_block", "day_no")
        )
        for left, right, day_no, series in zip(*keys, batch["series"]):
            tickers, minutes, returns = series.values.flatten()
            symbol_indices = np.repeat(np.arange(len(tickers)), minutes.value_lengths())
            observations = (
                symbol_indices,
                minutes.flatten().to_numpy(),
                returns.flatten().to_numpy(),
            )
            yield _BlockDay(
                (left, right),
                day_no,
                tickers.to_numpy(zero_copy_only=False),
                *observations
            )


def _pad_sums(sums: np.ndarray, rows: int, columns: int) -> np.ndarray:
    if sums.shape[1:] == (rows, columns):
        return sums
    return np.pad(
        sums, [(0, 0), (0, rows - sums.shape[1]), (0, columns - sums.shape[2])]
    )


def _pairwise_sums(left: _BlockDay, right: _BlockDay) -> list[np.ndarray]:
    """Compute the count and the sums of x, y, xx, yy and xy for each symbol pair over its common minutes."""
    minutes = np.union1d(left.minutes, right.minutes)
    (x, has_x), (y, has_y) = _to_dense_matrices(left, minutes), _to_dense_matrices(
        right, minutes
    )
    return [
        has_x @ has_y.T,
        x @ has_y.T,
        has_x @ y.T,
        (x * x) @ has_y.T,
        has_x @ (y * y).T,
        x @ y.T,
    ]


def _to_dense_matrices(
    block_day: _BlockDay, minutes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build two symbol-by-minute matrices: the returns, zero-filled where missing, and a presence mask."""
    columns = np.searchsorted(minutes, block_day.minutes)
    values, present = np.zeros((2, len(block_day.tickers), len(minutes)))
    values[block_day.symbols, columns] = block_day.returns
    present[block_day.symbols, columns] = 1
    return values, present


def _select_correlated_pairs(
    sums: np.ndarray, left: list, right: list, min_common: int, min_strength: float
) -> pa.RecordBatch:
    rows, columns = np.nonzero((sums[0] >= min_common) & (sums[3] > 0) & (sums[4] > 0))
    n, x, y, xx, yy, xy = sums[:, rows, columns]
    centered_xx = xx - x * x / n
    centered_yy = yy - y * y / n
    is_unstable = (centered_xx <= _NEAR_CONSTANT_TOLERANCE * xx) | (
        centered_yy <= _NEAR_CONSTANT_TOLERANCE * yy
    )
    correlation = (xy - x * y / n) / np.sqrt(
        np.where(is_unstable, np.inf, centered_xx * centered_yy)
    )
    is_selected = is_unstable | (np.abs(correlation) >= min_strength)
    return pa.record_batch(
        {
            "one": pa.array(left, pa.string()).take(rows[is_selected]),
            "other": pa.array(right, pa.string()).take(columns[is_selected]),
            "common_minutes": n[is_selected].astype(np.int64),
            "correlation": pa.array(
                np.clip(correlation[is_selected], -1, 1), mask=is_unstable[is_selected]
            ),
        }
    )
