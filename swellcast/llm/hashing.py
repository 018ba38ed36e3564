"""Executor-side NumPy helpers: 64-bit hashes of words and n-grams, and Arrow conversions."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Odd multipliers with well-distributed bits, from the public SplitMix64 generator.
MULTIPLIERS = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def iter_utf8_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each value of an Arrow column as UTF-8 bytes, treating null as empty."""
    for text in column.cast(pa.large_binary()):
        yield text.as_py() or b""


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of 64-bit hashes to an Arrow column that Spark reads as ``array<long>``."""
    offsets = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(
        [np.empty(0, np.int64), *(array.view(np.int64) for array in arrays)]
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values bijectively, so that each output bit depends on all input bits."""
    for shift, multiplier in zip((30, 27), MULTIPLIERS[1:]):
        hashes = (hashes ^ (hashes >> shift)) * np.uint64(multiplier)
    return hashes ^ (hashes >> 31)


def word_hashes(text: bytes) -> np.ndarray:
    """Hash each word of a UTF-8 text."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def rolling_hashes(hashes: np.ndarray, width: int, family: int = 0) -> np.ndarray:
    """Hash each sliding window of ``width`` word hashes. The runtime is independent of the width.

    The hash is a polynomial modulo 2**64, computed from prefix sums. Each ``family`` (0 to 2) has
    its own base, so two families can be combined into a wider hash.
    """
    window_count = len(hashes) - width + 1
    if window_count <= 0:
        return hashes[:0]
    powers = np.full(len(hashes), MULTIPLIERS[family], np.uint64).cumprod()
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers, out=prefix_sums[1:])
    return mix_hashes(
        (prefix_sums[width:] - prefix_sums[:window_count])
        * _inverse_powers(MULTIPLIERS[family], window_count)
    )


def _inverse_powers(base: int, count: int) -> np.ndarray:
    return np.full(count, pow(base, -1, 1 << 64), np.uint64).cumprod()
