"""Vectorized word splitting and hashing for batches of texts."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from callsheet.llm.batches import to_utf8_bytes
from callsheet.llm.hashing import GOLDEN_RATIO_64, expand_ranges, mix64

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_OTHER_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))


class Words:
    """Words split on ASCII whitespace and indexed consecutively across a list of texts.

    Text ``i`` contains the words from ``offsets[i]`` up to, but excluding, ``offsets[i + 1]``.
    """

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes = _NOT_SPACE):
        # Pad the buffer so that eight bytes can be read from the start of any word.
        self._data = b" ".join([b"", *texts, b" " * 8])
        self._in_word = np.frombuffer(self._data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.lengths = self._ends - self._starts
        text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        self.offsets = np.searchsorted(self._starts, text_starts)
        self.counts = np.diff(self.offsets)

    @classmethod
    def normalized(cls, texts: pa.Array) -> "Words":
        """Split texts into lowercase alphanumeric words."""
        cleaned = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_PUNCTUATION, " "
        )
        return cls(to_utf8_bytes(cleaned), _ALPHANUMERIC)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def between(self, start_index: int, end_index: int) -> list[bytes]:
        """Return the words in the range ``[start_index, end_index)``."""
        bounds = zip(
            self._starts[start_index:end_index].tolist(),
            self._ends[start_index:end_index].tolist(),
        )
        return [self._data[start:stop] for start, stop in bounds]

    def to_arrow(self) -> pa.Array:
        """Return all words as an Arrow string array."""
        offsets = np.append(0, np.cumsum(self.lengths)).astype(np.int32)
        data = np.frombuffer(self._data, np.uint8)[self._in_word]
        return pa.StringArray.from_buffers(
            len(self.lengths), *map(pa.py_buffer, (offsets, data))
        )

    def _read(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=(1,))
        return uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def heads(self) -> np.ndarray:
        """The first eight bytes of each word as a little-endian integer."""
        return self._read(self._starts, self.lengths)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word."""
        sums = self.heads + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        long_words = np.flatnonzero(self.lengths > 8)
        word_idx, chunk_idx = expand_ranges(
            np.ones_like(long_words), (self.lengths[long_words] + 7) // 8
        )
        word_idx = long_words[word_idx]
        chunks = self._read(
            self._starts[word_idx] + 8 * chunk_idx,
            self.lengths[word_idx] - 8 * chunk_idx,
        )
        np.add.at(
            sums, word_idx, mix64(chunks + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64)
        )
        return mix64(sums)

    def run_hashes(self, ngram_size: int) -> np.ndarray:
        """Return a rolling hash of every word n-gram, including those that cross text boundaries."""
        word_count = len(self.lengths)
        prefix_sums = np.zeros(word_count + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(word_count, GOLDEN_RATIO_64)),
            out=prefix_sums[1:],
        )
        ngram_sums = prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]
        return mix64(
            ngram_sums * np.cumprod(np.full(len(ngram_sums), _GOLDEN_RATIO_64_INVERSE))
        )

    def run_is_whole(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the n-grams from :meth:`run_hashes` that lie within a single text."""
        end_text_indices = self.owners[ngram_size - 1 :]
        return end_text_indices == self.owners[: len(end_text_indices)]
