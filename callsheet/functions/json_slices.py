"""Verbatim extraction of JSON array elements.

Spark's JSON functions re-serialize their output, which rounds long decimals, converts very large
numbers to strings and drops whitespace.
"""

import json
import re
from collections.abc import Iterator

_WHITESPACE = re.compile(r"[ \t\n\r]*")


def _reject_constant(name: str) -> None:
    raise json.JSONDecodeError("Not a JSON value", name, 0)


_DECODER = json.JSONDecoder(parse_constant=_reject_constant)


class _JsonCursor:
    """A cursor over JSON text that automatically skips whitespace."""

    def __init__(self, text: str):
        self.text = text
        self._move_to(0)

    def _move_to(self, position: int) -> None:
        self.position = _WHITESPACE.match(self.text, position).end()

    def is_at(self, token: str) -> bool:
        return self.text.startswith(token, self.position)

    def require(self, condition: bool) -> None:
        if not condition:
            raise json.JSONDecodeError("Unexpected character", self.text, self.position)

    def skip(self, token: str) -> None:
        self.require(self.is_at(token))
        self._move_to(self.position + 1)

    def value(self) -> tuple[object, str]:
        start = self.position
        value, end = _DECODER.raw_decode(self.text, start)
        self._move_to(end)
        return value, self.text[start:end]

    def items(self, open_token: str, close_token: str) -> Iterator[None]:
        """Yield at the start of each array or object item. The caller must consume the item."""
        self.skip(open_token)
        if not self.is_at(close_token):
            yield
            while not self.is_at(close_token):
                self.skip(",")
                yield
        self.skip(close_token)


def extract_array_elements(text: str, key: str) -> list[tuple[object, str]]:
    """Return ``(parsed value, raw text)`` for each element of the array at the top-level ``key``.

    Invalid or differently structured JSON returns an empty list. For duplicate keys, the last value
    is used. Excessive nesting or a number with thousands of digits raises an error.
    """
    cursor, elements = _JsonCursor(text), []
    try:
        for _ in cursor.items("{", "}"):
            cursor.require(cursor.is_at('"'))
            name, _ = cursor.value()
            cursor.skip(":")
            if name == key and cursor.is_at("["):
                elements = [cursor.value() for _ in cursor.items("[", "]")]
            else:
                cursor.value()
                elements = [] if name == key else elements
        cursor.require(cursor.position == len(text))
    except json.JSONDecodeError:
        return []
    return elements
