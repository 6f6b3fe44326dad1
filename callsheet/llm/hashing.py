"""Array helpers for 64-bit hashes."""

import numpy as np

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, returning unsigned values. The mapping is bijective."""
    values = values.view(np.uint64)
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def unpack_bits(hashes: np.ndarray) -> np.ndarray:
    """Unpack each hash into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        hashes.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, 64)


def pack_bits(bits: np.ndarray) -> np.uint64:
    """Pack one row of :func:`unpack_bits` output back into a hash."""
    return np.packbits(bits, bitorder="little").view("<u8")[0]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into (range index, value) arrays with one entry per value."""
    sizes = ends - starts
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(sizes))[range_indices],
    )


class KeyTable:
    """Lookup table for 64-bit keys, optimized for queries that mostly miss. Allows duplicate keys."""

    def __init__(self, keys: np.ndarray):
        self._rows = np.argsort(keys, kind="stable")
        self._keys = keys[self._rows]
        self._slot_bits = min(len(keys).bit_length() + 6, 26)
        self._taken = np.zeros(2**self._slot_bits, bool)
        self._taken[self._slots(keys)] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * GOLDEN_RATIO_64) >> (64 - self._slot_bits)).view(np.int64)

    def find(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all matches as (index in ``queries``, index in the original keys) arrays."""
        candidates = np.flatnonzero(self._taken[self._slots(queries)])
        bounds = (
            np.searchsorted(self._keys, queries[candidates], side)
            for side in ("left", "right")
        )
        candidate_indices, sorted_positions = expand_ranges(*bounds)
        return candidates[candidate_indices], self._rows[sorted_positions]
