"""Tokenization and word shape features for sequence labelling."""

from collections.abc import Sequence

import numpy as np

from callsheet.llm.hashing import GOLDEN_RATIO_64

_SLOT_BITS = 16
FEATURE_SLOTS = 2 * 2**_SLOT_BITS
_LOWER, _UPPER, _DIGIT, _SIGN = 1, 2, 4, 8
_LINE_BREAK, _BEYOND_ASCII = ord("\n"), 128
_MAX_SHAPE_LENGTH = 20
# Separate texts with two line breaks so that no feature's context window spans two texts.
_SEPARATOR = "\n\n"
# Feature templates: the relative token offsets whose shapes or spellings combine into one feature.
_SHAPE_FEATURES = (
    (-2,),
    (-1,),
    (0,),
    (1,),
    (2,),
    (-1, 0),
    (0, 1),
    (0, 1, 2),
    (-2, -1, 0),
)
_SPELLING_FEATURES = ((-2,), (-1,), (0,), (1,))


def _classify_character(code: int) -> int:
    character = bytes([code])
    if code == _BEYOND_ASCII or character.islower():
        return _LOWER
    if character.isalnum():
        return _DIGIT if character.isdigit() else _UPPER
    return _SIGN if code == _LINE_BREAK or not character.isspace() else 0


_CHARACTER_CLASSES = bytes(map(_classify_character, range(256)))


def _slots(
    values: np.ndarray, templates: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    padded = np.pad(values, 2, "edge")
    slots = []
    for template_index, offsets in enumerate(templates):
        hashes = np.uint64(template_index << 56)
        for offset in offsets:
            hashes = (hashes + padded[2 + offset :][: len(values)]) * GOLDEN_RATIO_64
        slots.append((hashes >> (64 - _SLOT_BITS)).view(np.int64))
    return slots


class Tokens:
    """Texts tokenized into alphanumeric runs and single symbols. Each line is one sequence.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, which begin at
    ``text_starts``. All non-ASCII characters are treated as lowercase letters.
    """

    def __init__(self, texts: Sequence[str]):
        joined = _SEPARATOR.join(["", *texts, " " * 8]).encode("utf-32-le")
        self._codes = np.minimum(np.frombuffer(joined, "<u4"), _BEYOND_ASCII).astype(
            np.uint8
        )
        self._classes = np.frombuffer(
            self._codes.tobytes().translate(_CHARACTER_CLASSES), np.uint8
        )
        in_word = self._classes % _SIGN > 0
        is_symbol = self._classes == _SIGN
        self.starts = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, 1))
        self.ends = np.flatnonzero(is_symbol | in_word & ~np.roll(in_word, -1)) + 1
        self.text_starts = np.cumsum(np.array([0, *map(len, texts)]) + len(_SEPARATOR))
        line_ends = np.flatnonzero(self._codes[self.starts] == _LINE_BREAK)
        self.line_lengths = np.diff(line_ends, prepend=-1)

    def features(self) -> np.ndarray:
        """Return a matrix of hashed features, with one column per token.

        A symbol's shape is the symbol itself. A word's shape is its character classes, plus its
        length if it contains digits. Shapes also record whether the token is directly adjacent to
        the previous one. Short words additionally get spelling features.
        """
        lengths = self.ends - self.starts
        class_masks = np.bitwise_or.reduceat(self._classes, self.starts).astype(
            np.int64
        )
        length_bins = np.where(
            class_masks & _DIGIT, np.minimum(lengths, _MAX_SHAPE_LENGTH), lengths > 4
        )
        symbol_or_length = np.where(
            class_masks == _SIGN, self._codes[self.starts], length_bins
        )
        is_adjacent = self.starts == np.roll(self.ends, 1)
        shapes = (symbol_or_length << 5 | class_masks << 1 | is_adjacent).view(
            np.uint64
        )

        lowercased = self._codes.tobytes().lower()
        prefixes = np.ndarray(len(lowercased) - 7, "<u8", lowercased, strides=(1,))[
            self.starts
        ]
        unused_bits = (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
        spellings = (prefixes << unused_bits >> unused_bits) * (
            (class_masks < _DIGIT) & (lengths < 8)
        )
        spelling_slots = [
            slot + 2**_SLOT_BITS for slot in _slots(spellings, _SPELLING_FEATURES)
        ]
        return np.array([*_slots(shapes, _SHAPE_FEATURES), *spelling_slots])
