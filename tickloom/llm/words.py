"""Tokenize a block of texts into words and word shingles, represented as arrays of 64-bit hashes."""

from collections.abc import Iterable, Sequence

import numpy as np
import xxhash

_SPACE = ord(" ")
_LONG_WORD_BYTES = 32
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The multipliers and increment of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def make_separator_table(separators: Iterable[int]) -> bytes:
    """Build a byte translation table that maps the separators to spaces and A-Z to a-z."""
    separator_set = set(separators)
    return bytes(
        _SPACE if byte in separator_set else byte for byte in range(256)
    ).lower()


WHITESPACE_TABLE = make_separator_table(b" \t\n\v\f\r")
PUNCTUATION_TABLE = make_separator_table(
    byte for byte in range(128) if not chr(byte).isalnum()
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - np.cumsum(lengths) + lengths, lengths
    )


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def sliding_uint64(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the eight-byte window at each offset as a uint64, zero-padded past the end of the data."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=(1,))


def sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


class TokenizedTexts:
    """The words of several texts, indexed consecutively. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: Sequence[bytes], translation_table: bytes):
        self.data = b" ".join((b"", *texts, b"")).translate(translation_table)
        in_word = np.frombuffer(self.data, np.uint8) != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(
            self.starts, lengths_to_offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.offsets)

    def spelled(self, start: int, stop: int) -> list[bytes]:
        """Return the words from index ``start`` up to but excluding ``stop``."""
        return (
            self.data[self.starts[start] : self.ends[stop - 1]].split()
            if start < stop
            else []
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``max_bytes`` bytes if given."""
        lengths = (
            self.ends - self.starts
            if max_bytes is None
            else np.minimum(self.ends - self.starts, max_bytes)
        )
        windows = sliding_uint64(self.data)
        hashes = mix64(
            (windows[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)])
            + lengths.view(np.uint64) * _GOLDEN_GAMMA
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ windows[self.starts[pending] + offset]
                & _LOW_BYTES[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for word_index, start in zip(pending, self.starts[pending]):
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[start : start + lengths[word_index]]
            )
        return hashes

    def shingles(self, width: int, counts: np.ndarray) -> np.ndarray:
        """Hash the first ``counts[i]`` shingles of ``width`` words in each text ``i``. Shingles never span texts."""
        pad_offsets = np.arange(len(self.counts)) * (width - 1)
        padded = np.zeros(
            self.offsets[-1] + (len(self.counts) + 1) * (width - 1), np.uint64
        )
        padded[concat_ranges(self.offsets[:-1] + pad_offsets, self.counts)] = (
            self.hashes()
        )
        hashes = padded[width - 1 :].copy()
        for position in reversed(range(width - 1)):
            hashes *= _GOLDEN_GAMMA
            hashes += padded[position : position + len(hashes)]
        return mix64(hashes[concat_ranges(self.offsets[:-1] + pad_offsets, counts)])
