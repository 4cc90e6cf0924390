"""NumPy and Arrow helpers shared by operators that run on executors."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_HASH_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)

Positions = np.ndarray | slice


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    stops = lengths.cumsum()
    return (starts - stops + lengths).repeat(lengths) + np.arange(
        stops[-1] if len(stops) else 0
    )


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    boundaries = is_boundary.nonzero()[0]
    return boundaries[:-1], boundaries[1:] - boundaries[:-1]


def chunk_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each smaller than ``chunk_bytes`` when its last text is excluded.

    Spark sizes batches by row count, so chunking by bytes keeps task memory independent of text length.
    Unused Arrow pool memory is released to the OS after each chunk, since idle workers would otherwise retain it.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, n_texts in zip(*runs((sizes.cumsum() - sizes) // chunk_bytes)):
        yield slice(start, start + n_texts)
        pa.default_memory_pool().release_unused()


def to_code_points(text: str) -> np.ndarray:
    """Convert a string to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def all_characters() -> np.ndarray:
    """Return all Unicode characters indexed by code point, for building lookup tables."""
    return np.arange(0x110000, dtype=np.uint32).view("U1")


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit hashes so that the high bits depend on all input bits."""
    return (hashes ^ (hashes >> np.uint64(32))) * _MIX_MULTIPLIER


class RollingHash:
    """Polynomial 64-bit rolling hash that hashes any slice of a sequence in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def over(self, symbols: np.ndarray) -> Callable[[Positions, Positions], np.ndarray]:
        """Return a function that hashes slices of the unsigned ``symbols``, given their start and stop offsets."""
        if len(self._powers) <= len(symbols):
            self._powers = np.full(len(symbols) + 1, _HASH_BASE, np.uint64).cumprod()
            self._inverses = np.full(
                len(symbols) + 1, pow(_HASH_BASE, -1, 2**64), np.uint64
            ).cumprod()
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.cumsum(symbols * self._powers[: len(symbols)], out=prefix_sums[1:])
        inverses = self._inverses[: len(prefix_sums)]
        return lambda starts, stops: mix_hashes(
            (prefix_sums[stops] - prefix_sums[starts]) * inverses[starts]
        )
