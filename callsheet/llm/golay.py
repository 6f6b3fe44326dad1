"""Fuzzy hashing with the perfect (23, 12) Golay code.

Every 23-bit word is within Hamming distance 3 of exactly one codeword, whose 12 data bits are its
index. Nearby words decode to the same or to adjacent codewords.
"""

import functools
from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_MAX_INDICES = 6


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


@functools.cache
def _build_error_table() -> np.ndarray:
    """Build the lookup table from syndrome to error pattern (a word XOR its codeword)."""
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in error_positions])
    return patterns[np.argsort(_compute_syndromes(patterns))]


def decode(words: np.ndarray) -> np.ndarray:
    """Return the nearest codeword for each word."""
    return words ^ _build_error_table()[_compute_syndromes(words)]


@functools.cache
def _build_index_delta_table() -> np.ndarray:
    """Map each syndrome to the index XOR deltas of one-bit flips. First and unused entries are 0."""
    flipped = _build_error_table()[:, None] ^ (1 << np.arange(WORD_BITS))
    deltas = np.zeros((len(flipped), _MAX_INDICES), np.int64)
    for row, unique_deltas in zip(
        deltas, map(np.unique, decode(flipped) >> _CHECK_BITS)
    ):
        row[: len(unique_deltas)] = unique_deltas
    return deltas


def fuzzy_indices(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one or six indices per word, as (word position, index) arrays.

    Two words that differ in at most one bit share an index. If they decode differently, their
    codewords are seven bits apart, so exactly one has odd weight. Only words with an odd-weight
    codeword therefore need to also emit the indices of the five codewords reached by one bit flip.
    """
    codewords = decode(words)
    deltas = _build_index_delta_table()[_compute_syndromes(words)]
    mask = (deltas != 0) & (np.bitwise_count(codewords) % 2 == 1)[:, None]
    mask[:, 0] = True
    return np.nonzero(mask)[0], ((codewords >> _CHECK_BITS)[:, None] ^ deltas)[mask]
