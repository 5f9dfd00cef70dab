"""Pattern-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex


class Span(NamedTuple):
    """A text span in code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


class IdentifierRule(NamedTuple):
    """A detection rule for one kind of PII.

    `hint` prefilters the texts to search with `pattern`. `value` normalizes a match, or returns
    None if it is invalid.
    """

    kind: str
    hint: str
    pattern: "regex.Pattern"
    value: Callable[[str], str | None]


def _extract_digits(match: str) -> str:
    return "".join(filter(str.isdigit, match))


def _parse_ip_address(match: str) -> str | None:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return (
        ".".join(octets)
        if all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)
        else None
    )


def _parse_card_number(match: str) -> str | None:
    digits = _extract_digits(match)
    if not 16 <= len(digits) <= 19:
        return None
    luhn_doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (
        digits if (sum(map(int, digits[::-2])) + sum(luhn_doubled)) % 10 == 0 else None
    )


def _parse_phone_number(match: str) -> str | None:
    digits = _extract_digits(match)
    return digits if 8 <= len(digits) <= 15 else None


# The lookbehinds do not affect the matches; they avoid retrying at every character of a long run.
IDENTIFIER_RULES = (
    IdentifierRule(
        "email",
        "@",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        str.lower,
    ),
    IdentifierRule(
        "ip",
        r"[0-9]\.[0-9]",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        _parse_ip_address,
    ),
    IdentifierRule(
        "card",
        "[0-9][ -]?[0-9]",
        regex.compile(r"[0-9](?:[ -]?[0-9])++"),
        _parse_card_number,
    ),
    IdentifierRule(
        "phone",
        r"\+[0-9]",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        _parse_phone_number,
    ),
)

KINDS = tuple(rule.kind for rule in IDENTIFIER_RULES)


def find_identifiers(text: str, rule: IdentifierRule) -> Iterator[tuple[Span, str]]:
    """Yield the span and normalized value of each valid, non-overlapping match, left to right."""
    for match in rule.pattern.finditer(text):
        if value := rule.value(match[0]):
            yield Span(rule.kind, *match.span()), f"{rule.kind}:{value}"
