"""Parsers that expand an anchor in a text into a PII span and validate it.

Each parser takes the ASCII-lowercased `text`, the anchor's `start` and `stop`, and `floor`, the end
of its previous match. A new match must not start before `floor`. A parser returns None if the
pattern does not match. A match that fails validation still consumes its characters.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable
from typing import NamedTuple


class Match(NamedTuple):
    start: int
    end: int
    is_valid: bool = True


Parser = Callable[[str, int, int, int], Match | None]

_MAILBOX_CHARACTERS = frozenset(string.ascii_lowercase + string.digits + "._%+-")

# Patterns matched at or immediately after an anchor.
_DOMAIN = re.compile(r"[a-z0-9-]+(?:\.[a-z0-9-]+)+")
_OBFUSCATED_DOMAIN = re.compile(r" ?[\w-]+(?:(?:\.| ?\[dot\] ?| ?\(dot\) ?)[\w-]+)+")
_DOTTED_QUAD = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGITS = re.compile(r"[0-9]+")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_INTERNATIONAL_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_AND_PASSWORD = re.compile(r"([^\s/:@]+:[^\s/@]+)@")
_IBAN = re.compile(r"[ :]{0,3}([a-z]{2}[0-9]{2}(?: ?[a-z0-9]){11,30})")
_NUMBER_LABEL = r"(?: (?:number|no\.?|id))?(?: is)?[ :#=]{0,3}"
_SSN = re.compile(_NUMBER_LABEL + r"(([0-9]{3})[ -]?([0-9]{2})[ -]?([0-9]{4}))\b")
_ACCOUNT = re.compile(_NUMBER_LABEL + r"\b([a-z]{0,3}[0-9][0-9-]{3,24}[0-9])\b")
_LOCAL_PHONE = re.compile(_NUMBER_LABEL + r"(\(?[0-9][ ().0-9-]{5,20}[0-9])\b")
_ASSIGNED_VALUE = re.compile(r"""["']? ?[:=] ?["']?([^\s"',;]{6,})""")
_ACCESS_KEY = re.compile(r"akia[a-z0-9]{16}\b|ghp_[a-z0-9]{36}\b")

# A street type must be preceded by a house number and up to three words.
_STREET_PREFIX = re.compile(r"\b[0-9]{1,6}[a-z]?(?: [^\W_][\w'.-]{0,20}){1,3}\Z")
_MAX_STREET_PREFIX_LENGTH = 80


def email(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match an email address with an ASCII local part and a dotted domain."""
    domain = _DOMAIN.match(text, stop)
    span_start = (
        _find_run_start(text, start, floor, _MAILBOX_CHARACTERS.__contains__)
        if domain
        else start
    )
    return Match(span_start, domain.end()) if span_start < start else None


def unusual_email(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match an email address that has non-ASCII letters or is obfuscated with `[at]` or `(at)`."""
    is_obfuscated = text[start] != "@"
    domain = _OBFUSCATED_DOMAIN.match(text, stop)
    if not domain or (not is_obfuscated and domain[0].startswith(" ")):
        return None
    if is_obfuscated and text.endswith(" ", floor, start):
        start -= 1
    span_start = _find_run_start(
        text, start, floor, lambda c: c.isalnum() or c in _MAILBOX_CHARACTERS
    )
    if span_start == start:
        return None
    return Match(
        span_start,
        domain.end(),
        is_obfuscated or not text[span_start : domain.end()].isascii(),
    )


def ip(text: str, start: int, stop: int, floor: int) -> Match:
    """Match an IPv4 address with octets up to 255. Any other digit run is consumed as invalid."""
    quad = _DOTTED_QUAD.match(text, start)
    if not quad:
        return Match(start, _DIGITS.match(text, start).end(), False)
    octets = [octet.lstrip("0") or "0" for octet in quad[0].split(".")]
    return Match(
        start,
        quad.end(),
        all(len(octet) <= 3 and int(octet) <= 255 for octet in octets),
    )


def card(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match 13 to 19 digits, optionally grouped by spaces or hyphens, that pass the Luhn check."""
    match = _GROUPED_DIGITS.match(text, start)
    if not match:
        return None
    digits = _extract_digits(match[0])
    return Match(start, match.end(), 13 <= len(digits) <= 19 and _passes_luhn(digits))


def phone(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match a plus sign followed by 9 to 15 digits with optional separators."""
    match = _INTERNATIONAL_PHONE.match(text, start)
    return match and Match(
        start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15
    )


def local_phone(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match 7 to 15 digits without a country code, after a keyword or the `tel:` scheme."""
    match = _match_after_keyword(_LOCAL_PHONE, text, start, stop)
    return match and Match(*match.span(1), 7 <= len(_extract_digits(match[1])) <= 15)


def login(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match the username and password between a URL's scheme and its host."""
    match = _USER_AND_PASSWORD.match(text, stop)
    return match and Match(*match.span(1))


def iban(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match the longest IBAN after the keyword that ends at a word boundary and passes mod-97."""
    match = _match_after_keyword(_IBAN, text, start, stop)
    if not match:
        return None
    span_start, max_end = match.span(1)
    for end in range(max_end, span_start, -1):
        candidate = text[span_start:end].replace(" ", "")
        at_word_end = text[end - 1] != " " and not text[end : end + 1].isalnum()
        if (
            at_word_end
            and len(candidate) >= 15
            and _mod_97(candidate[4:] + candidate[:4]) == 1
        ):
            return Match(span_start, end)
    return None


def ssn(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match a US Social Security number after a keyword. Never-issued ranges are invalid."""
    match = _match_after_keyword(_SSN, text, start, stop)
    if not match:
        return None
    area, group, serial = map(int, match.groups()[1:])
    return Match(
        *match.span(1), 0 < area < 900 and area != 666 and group > 0 and serial > 0
    )


def account(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match an account, policy or record number of at least five digits after a keyword."""
    match = _match_after_keyword(_ACCOUNT, text, start, stop)
    return match and Match(*match.span(1), len(_extract_digits(match[1])) >= 5)


def password(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match the value assigned to a name ending in the keyword."""
    match = _ASSIGNED_VALUE.match(text, stop)
    return match and Match(*match.span(1))


def access_key(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match a whole word with the prefix and length of an AWS access key ID or GitHub token."""
    match = _match_after_keyword(_ACCESS_KEY, text, start, start)
    return match and Match(*match.span())


def address(text: str, start: int, stop: int, floor: int) -> Match | None:
    """Match a house number and street name followed by a street type."""
    if text[stop : stop + 1].isalnum():
        return None
    match = _STREET_PREFIX.search(
        text, max(floor, start - _MAX_STREET_PREFIX_LENGTH), start
    )
    return match and Match(match.start(), stop)


def _find_run_start(
    text: str, end: int, floor: int, predicate: Callable[[str], bool]
) -> int:
    while end > floor and predicate(text[end - 1]):
        end -= 1
    return end


def _match_after_keyword(
    pattern: re.Pattern, text: str, start: int, stop: int
) -> re.Match | None:
    at_word_start = start == 0 or not text[start - 1].isalnum()
    return pattern.match(text, stop) if at_word_start else None


def _extract_digits(value: str) -> str:
    return "".join(_DIGITS.findall(value))


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _mod_97(characters: str) -> int:
    return int("".join(str(int(character, 36)) for character in characters)) % 97
