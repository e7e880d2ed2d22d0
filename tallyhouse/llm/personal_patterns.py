"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*PATTERN_KINDS, "name")


class Span(NamedTuple):
    """A PII span, with offsets in code points and an exclusive end."""

    kind: str
    start: int
    end: int


# The email and IP patterns also match incomplete prefixes, leaving their capture group unset.
# This finds the same addresses, but scans a long run once instead of once per character.
_EMAIL_PATTERN = re.compile(
    r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
)
_IP_PATTERN = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_STRIP_SEPARATORS = str.maketrans("", "", "+ ().-")


def passes_luhn(digits: str) -> bool:
    """Return whether the number ends in a valid Luhn check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _extract_digits(found: re.Match) -> str:
    return found[0].translate(_STRIP_SEPARATORS)


def _is_ip(found: re.Match) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in found[0].split("."))
    return bool(found[1]) and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def _is_card(found: re.Match) -> bool:
    return 13 <= len(digits := _extract_digits(found)) <= 19 and passes_luhn(digits)


_PATTERN_RULES = (
    ("email", _EMAIL_PATTERN, lambda found: found[1]),
    ("ip", _IP_PATTERN, _is_ip),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, lambda found: 9 <= len(_extract_digits(found)) <= 15),
)


def find_pattern_spans(text: str) -> list[Span]:
    """Return, for each kind, the leftmost non-overlapping matches that pass its validation."""
    return [
        Span(kind, *found.span())
        for kind, pattern, is_valid in _PATTERN_RULES
        if kind != "email" or "@" in text
        for found in pattern.finditer(text)
        if is_valid(found)
    ]
