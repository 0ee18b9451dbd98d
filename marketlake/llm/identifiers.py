"""Pattern-based PII detection for email addresses, IP addresses, card and phone numbers."""

from __future__ import annotations

import re
from typing import NamedTuple

# Matches part of every identifier, so texts without a match can be skipped cheaply.
PREFILTER_PATTERN = r"@|[0-9]\.[0-9]+\.[0-9]|[0-9]([ -]?[0-9]){13}|\+[0-9]"


class Span(NamedTuple):
    """A matched text span. ``value`` is normalized, so all formats of an entity share it."""

    kind: str
    start: int
    end: int
    value: str


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _parse_ip_address(text: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(text: str) -> str | None:
    digits = _extract_digits(text)
    if not 14 <= len(digits) <= 19:
        return None
    luhn_terms = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return (
        digits
        if sum(value // 10 + value % 10 for value in luhn_terms) % 10 == 0
        else None
    )


def _parse_phone_number(text: str) -> str | None:
    digits = _extract_digits(text)
    return digits if 10 <= len(digits) <= 15 else None


# Maps each kind to a regex capturing the identifier and a function to validate and normalize it.
# If a run of characters does not start a match, a second alternative consumes the whole run: no
# later position in it could match either, and retrying each one would take quadratic time.
_DETECTORS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        str.lower,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _parse_ip_address),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), _parse_card_number),
    "phone": (re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"), _parse_phone_number),
}
IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's valid leftmost matches, sorted by start, then ``IDENTIFIER_KINDS`` order.

    Matches of the same kind never overlap. A match that fails validation is not searched for
    shorter matches.
    """
    spans = [
        Span(kind, *match.span(), value)
        for kind, (pattern, normalize) in _DETECTORS.items()
        if kind != "email" or "@" in text
        for match in pattern.finditer(text)
        if match[1] and (value := normalize(match[1]))
    ]
    return sorted(spans, key=lambda span: span.start)
