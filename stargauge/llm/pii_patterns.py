"""Regex-based detection of fixed-format PII that does not require a model."""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id_number", "secret", "name", "address", "birth_date")

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# The lookbehind does not change the matches; it avoids retrying at every digit of a long run.
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def base_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    Spans of different kinds may overlap.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, _is_ip),
        ("card", _CARD_PATTERN, _is_card),
        ("phone", _PHONE_PATTERN, _is_phone),
    ):
        matches = pattern.finditer(text)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return sort_spans(spans)


def sort_spans(spans: list[Span]) -> list[Span]:
    """Sort spans by start offset, breaking ties by the order of ``KINDS``."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 if the check digit is valid."""
    values = [int(digit) for digit in reversed(_NON_DIGIT_PATTERN.sub("", number))]
    return (
        sum(values[::2]) + sum(sum(divmod(2 * value, 10)) for value in values[1::2])
    ) % 10


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching the domain first and extending left to guarantee linear time."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = domain.start()
        if start < domain.start():
            cursor = domain.end()
            yield Span("email", start, cursor)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in found.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    return (
        14 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 19
        and luhn_remainder(found) == 0
    )


def _is_phone(found: str) -> bool:
    return 10 <= len(_NON_DIGIT_PATTERN.sub("", found)) <= 15
