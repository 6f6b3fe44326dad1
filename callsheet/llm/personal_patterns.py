"""Linear-time regex detection of PII in standard formats."""

import re
import string
from collections.abc import Iterator

PII_KINDS = ("email", "ip", "card", "phone")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_EMAIL_MARKERS = (re.compile(r"(?i)@|\bat\b"), re.compile(r"(?i)\.|\bdot\b"))
_DOTTED_QUAD = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGITS = re.compile(r"[^0-9]+")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number has a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _is_valid_ipv4(address: str) -> bool:
    octets = (octet.lstrip("0") for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def passes_validation(kind: str, value: str) -> bool:
    """Return whether a value is valid for its PII kind.

    An email must contain an at sign and a dot, either of which may be spelled out. A card number
    must pass the Luhn check, and a dotted-quad IP address must have no octet over 255.
    """
    if kind == "email":
        return all(marker.search(value) for marker in _EMAIL_MARKERS)
    if kind == "card":
        return passes_luhn(_NOT_DIGITS.sub("", value))
    return kind != "ip" or not _DOTTED_QUAD.fullmatch(value) or _is_valid_ipv4(value)


def _find_email_spans(text: str) -> Iterator[Span]:
    # Scan backwards from the domain to avoid trying every position of a long word as a start.
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        min_start = domain.start()
        if start < domain.start():
            min_start = domain.end()
            yield "email", start, domain.end()


def pattern_spans(text: str) -> list[Span]:
    """Return the ``(kind, start, end)`` matches in ``PII_KINDS`` order, then by start.

    Spans of the same kind never overlap. A card number has 16 to 19 digits, and a phone number has
    a plus sign and 8 to 15 digits. A match that fails validation is discarded without searching
    for a shorter match inside it.
    """
    spans = list(_find_email_spans(text))
    if not any(digit in text for digit in string.digits):
        return spans
    for kind, pattern, min_digits, max_digits in (
        ("ip", _DOTTED_QUAD, 4, len(text)),
        ("card", _DIGIT_GROUPS, 16, 19),
        ("phone", _INTERNATIONAL_PHONE, 8, 15),
    ):
        for match in pattern.finditer(text):
            if min_digits <= len(
                _NOT_DIGITS.sub("", match[0])
            ) <= max_digits and passes_validation(kind, match[0]):
                spans.append((kind, *match.span()))
    return spans
