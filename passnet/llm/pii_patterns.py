"""Rule-based detection of PII in standard formats, using regex patterns and check digits."""

from collections.abc import Callable, Iterator

import regex

from passnet.llm.tagger import Span

PII_KINDS = ("email", "ip", "card", "phone")

# If no match begins at the start of a character run, none begins inside it. (*SKIP) skips the run to keep the search linear.
_PATTERNS = {
    "email": regex.compile(
        r"[A-Za-z0-9._%+-]+(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
    ),
    "ip": regex.compile(r"[0-9]+(*SKIP)(?:\.[0-9]+){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

# A match requires at least one of these characters, and checking for them is much faster than a regex search.
_PREFILTER_CHARS = {
    "email": "@",
    "ip": "0123456789",
    "card": "0123456789",
    "phone": "+",
}

_AT_SIGN_PATTERN = regex.compile(r"(?i)@|\bat\b")
_MAX_EMAIL_LENGTH = 254

_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: True,
    "ip": lambda value: list(map(_is_octet, regex.findall("[0-9]+", value)))
    == [True] * 4,
    "card": lambda value: 13 <= len(_extract_digits(value)) <= 19
    and passes_luhn(value),
    "phone": lambda value: 9 <= len(_extract_digits(value)) <= 15,
}

# Minimum requirements for a value in any format. National phone numbers are shorter than international ones.
_LENIENT_VALIDATORS = _VALIDATORS | {
    "email": lambda value: len(value) <= _MAX_EMAIL_LENGTH
    and _AT_SIGN_PATTERN.search(value) is not None,
    "phone": lambda value: 7 <= len(_extract_digits(value)) <= 15,
}


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not rescanned."""
    for kind in PII_KINDS:
        if any(character in text for character in _PREFILTER_CHARS[kind]):
            matches = _PATTERNS[kind].finditer(text)
            yield from (
                Span(kind, *match.span())
                for match in matches
                if _VALIDATORS[kind](match[0])
            )


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` passes format-independent validation for ``kind``. Kinds with no validator always pass."""
    return kind not in _LENIENT_VALIDATORS or _LENIENT_VALIDATORS[kind](value)


def passes_luhn(number: str) -> bool:
    digits = _extract_digits(number)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _is_octet(digits: str) -> bool:
    return int(digits.lstrip("0")[:4] or 0) <= 255


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]
