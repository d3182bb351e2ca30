"""Detect and mask personal data (PII) by expanding around anchor matches.

A single Aho-Corasick pass finds the anchors: at-signs, number prefixes, URL schemes and context keywords. At each
anchor, a small parser scans outwards to the value's boundaries and validates it. Text without anchors needs no
Python-level iteration, and a parser never rescans input it has already consumed.
"""

import ipaddress
import re
import string
from collections import defaultdict
from collections.abc import Callable
from itertools import product
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pitwall.llm import spans
from pitwall.llm.arrays import sliced_udf, iter_strings

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *PATTERN_KINDS,
    "login",
    "ipv6",
    "local_phone",
    "iban",
    "ssn",
    "account",
    "street",
)

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = _DIGITS | frozenset(string.ascii_letters)
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_USER_INFO_CHARS = _ALPHANUMERIC | frozenset("._~%!$&*+=:-")
_IPV6_CHARS = frozenset(string.hexdigits + ":")
_IBAN_CHARS = _DIGITS | frozenset(string.ascii_uppercase)

_STREET_TYPES = (
    "Street",
    "Avenue",
    "Road",
    "Lane",
    "Boulevard",
    "Drive",
    "St",
    "Ave",
    "Rd",
    "Blvd",
)
_STREET_PREFIX_PATTERN = re.compile(
    r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][a-z]+| [0-9]+(?:st|nd|rd|th)){1,3}\Z"
)
_MAX_STREET_LENGTH = 80
_MAX_IBAN_LENGTH = 42
_KEYWORD_SUFFIX_PATTERN = re.compile(
    r"(?: (?:number|no|nr))?[ :=#.\"']{1,4}", re.IGNORECASE
)
_SSN_PATTERN = re.compile(
    r"(?!000|666|9)[0-9]{3}([ -]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}"
)


class _Anchor(NamedTuple):
    """An anchor match in `text`. Its parser must not scan left of `floor`, the end of its previous parse."""

    text: str
    start: int
    end: int
    floor: int


class _ParseResult(NamedTuple):
    """The span a parser consumed, and whether it passed validation as personal data."""

    start: int
    end: int
    is_valid: bool


def find_personal_data_spans(text: Column) -> Column:
    """Return a (kind, start, end) span for each finding in the full text, sorted by start and then by `KINDS` order.

    Detected by pattern: an `email` address, an `ip` address with octets up to 255, a `card` number of 14 to 19 digits
    that passes the Luhn check, and a `phone` number of 10 to 15 digits after a plus sign. Detected by context, such
    as a URL scheme or keyword: the `login` in a URL, an `ipv6` address, a `local_phone` number, an `iban`, a social
    security number (`ssn`), an `account` number and a `street` address.

    Offsets are in code points. Spans of different kinds may overlap. Null or empty text yields no spans.
    """
    return sliced_udf(_scan_texts, "array<struct<kind: string, start: int, end: int>>")(
        text
    )


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Add or replace the `personal_data` column with the result of `find_personal_data_spans`.

    Rows are processed independently, so missing ids, duplicates and empty input need no special handling. Texts are
    never truncated.
    """
    return docs.withColumn("personal_data", find_personal_data_spans(docs["text"]))


def mask_personal_data(text: Column, replacement: str = "[PRIVATE]") -> Column:
    """Replace each finding in `text` with `replacement`, merging overlapping spans. Nulls are preserved."""
    return spans.mask_spans(text, find_personal_data_spans(text), replacement)


def _scan_texts(texts: pa.Array) -> pa.Array:
    automaton = ahocorasick.Automaton()
    for kind, parser, anchors in _RULES:
        for anchor in anchors:
            automaton.add_word(anchor, (KINDS.index(kind), parser, len(anchor)))
    automaton.make_automaton()
    span_type = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
    return pa.array(
        [_scan_text(text, automaton) for text in iter_strings(texts)],
        pa.list_(span_type),
    )


def _scan_text(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    findings, consumed_until = [], defaultdict(int)
    for last_index, (kind_index, parser, length) in automaton.iter(text):
        start = last_index + 1 - length
        if start >= consumed_until[kind_index] and (
            result := parser(
                _Anchor(text, start, last_index + 1, consumed_until[kind_index])
            )
        ):
            consumed_until[kind_index] = result.end
            if result.is_valid:
                findings.append((result.start, kind_index, result.end))
    return [
        (KINDS[kind_index], start, end) for start, kind_index, end in sorted(findings)
    ]


def _parse_email(at: _Anchor) -> _ParseResult | None:
    start = _scan_left(at, _EMAIL_LOCAL_CHARS)
    end, labels = _scan_groups(at.text, at.end, _DOMAIN_LABEL_CHARS, ".")
    return (
        _ParseResult(start, end, True) if start < at.start and len(labels) > 1 else None
    )


def _parse_ipv4(at: _Anchor) -> _ParseResult | None:
    start = _scan_left(at, _DIGITS)
    end, octets = _scan_groups(at.text, start, _DIGITS, ".", most=4)
    octets_in_range = all(
        not octet[:-3].strip("0") and int(octet[-3:]) <= 255 for octet in octets
    )
    return _ParseResult(start, end, octets_in_range) if len(octets) == 4 else None


def _parse_card(at: _Anchor) -> _ParseResult:
    end, groups = _scan_groups(at.text, at.start, _DIGITS, " -")
    digits = "".join(groups)
    return _ParseResult(at.start, end, 14 <= len(digits) <= 19 and _passes_luhn(digits))


def _parse_phone(at: _Anchor) -> _ParseResult:
    end, digit_count = _scan_phone_digits(at.text, at.start + 1)
    return _ParseResult(at.start, end, 10 <= digit_count <= 15)


def _parse_login(at: _Anchor) -> _ParseResult:
    end = _scan_right(at.text, at.end, _USER_INFO_CHARS)
    return _ParseResult(at.end, end, end > at.end and at.text.startswith("@", end))


def _parse_compressed_ipv6(at: _Anchor) -> _ParseResult:
    return _parse_ipv6(at.text, _scan_left(at, _IPV6_CHARS))


def _parse_street(at: _Anchor) -> _ParseResult | None:
    prefix = _STREET_PREFIX_PATTERN.search(
        at.text, max(at.floor, at.start - _MAX_STREET_LENGTH), at.start
    )
    return (
        _ParseResult(prefix.start(), at.end, True)
        if prefix and _has_word_boundaries(at.text, prefix.start(), at.end)
        else None
    )


def _make_keyword_parser(
    value_parser: Callable[[str, int], _ParseResult],
) -> Callable[[_Anchor], _ParseResult | None]:
    """Build a parser for the value that follows a keyword. The keyword must match as a whole word."""

    def parse(at: _Anchor) -> _ParseResult | None:
        suffix = _KEYWORD_SUFFIX_PATTERN.match(at.text, at.end)
        return (
            value_parser(at.text, suffix.end())
            if suffix and _has_word_boundaries(at.text, at.start, at.end)
            else None
        )

    return parse


def _parse_ipv6(text: str, start: int) -> _ParseResult:
    end = _scan_right(text, start, _IPV6_CHARS)
    try:
        # Device addresses are in 2000::/3 or at or above fc00::. This excludes loopback and code such as `a::b`.
        first_group = int(ipaddress.IPv6Address(text[start:end])) >> 112
    except ValueError:
        return _ParseResult(start, end, False)
    return _ParseResult(
        start,
        end,
        (first_group >> 13 == 1 or first_group >= 0xFC00)
        and _has_word_boundaries(text, start, end),
    )


def _parse_local_phone(text: str, start: int) -> _ParseResult:
    end, digit_count = _scan_phone_digits(text, start)
    return _ParseResult(start, end, 7 <= digit_count <= 15)


def _parse_iban(text: str, start: int) -> _ParseResult:
    """Parse the longest run of groups that is a valid IBAN, as trailing capitals or digits can look like groups."""
    _, groups = _scan_groups(
        text[start : start + _MAX_IBAN_LENGTH + 1], 0, _IBAN_CHARS, " "
    )
    while groups and not _is_iban("".join(groups)):
        groups.pop()
    return _ParseResult(start, start + len(" ".join(groups)), bool(groups))


def _parse_ssn(text: str, start: int) -> _ParseResult:
    end, _ = _scan_groups(text, start, _DIGITS, " -", most=3)
    return _ParseResult(start, end, bool(_SSN_PATTERN.fullmatch(text, start, end)))


def _parse_account(text: str, start: int) -> _ParseResult:
    end, groups = _scan_groups(text, start, _DIGITS, " -")
    return _ParseResult(start, end, 8 <= sum(map(len, groups)) <= 17)


def _scan_left(at: _Anchor, allowed: frozenset[str]) -> int:
    start = at.start
    while start > at.floor and at.text[start - 1] in allowed:
        start -= 1
    return start


def _scan_right(text: str, end: int, allowed: frozenset[str]) -> int:
    while end < len(text) and text[end] in allowed:
        end += 1
    return end


def _scan_groups(
    text: str, start: int, allowed: frozenset[str], separators: str, most: int = -1
) -> tuple[int, list[str]]:
    """Scan groups of `allowed` characters delimited by single `separators`. Return the end offset and the groups."""
    end, groups = start, []
    while (
        len(groups) != most and (group_end := _scan_right(text, start, allowed)) > start
    ):
        groups.append(text[start:group_end])
        end, start = group_end, group_end + 1
        if not text.startswith(tuple(separators), end):
            break
    return end, groups


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return the offset just past a phone number's last digit, and its digit count."""
    number = text[start : _scan_right(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return start + len(number), sum(char in _DIGITS for char in number)


def _has_word_boundaries(text: str, start: int, end: int) -> bool:
    return not (
        text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()
    )


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_iban(code: str) -> bool:
    has_valid_format = (
        15 <= len(code) <= 34 and code[:2].isalpha() and code[2:4].isdigit()
    )
    return (
        has_valid_format
        and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    )


def _digit_pair_anchors(*separators: str) -> list[str]:
    return [
        "".join(parts) for parts in product(string.digits, separators, string.digits)
    ]


def _spellings(*keywords: str) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (
            word,
            word.lower(),
            word.upper(),
            word.title(),
            word.capitalize(),
        )
    }


# Detection rules: (kind, parser, anchors that trigger the parser).
_RULES = (
    ("email", _parse_email, ["@"]),
    ("ip", _parse_ipv4, _digit_pair_anchors(".")),
    ("card", _parse_card, _digit_pair_anchors("", " ", "-")),
    ("phone", _parse_phone, [f"+{digit}" for digit in string.digits]),
    ("login", _parse_login, ["://"]),
    ("ipv6", _parse_compressed_ipv6, ["::"]),
    ("ipv6", _make_keyword_parser(_parse_ipv6), _spellings("IPv6", "inet6")),
    (
        "local_phone",
        _make_keyword_parser(_parse_local_phone),
        _spellings("tel", "sms", "fax", "phone", "telephone", "mobile"),
    ),
    ("iban", _make_keyword_parser(_parse_iban), _spellings("iban")),
    ("ssn", _make_keyword_parser(_parse_ssn), _spellings("ssn", "social security")),
    ("account", _make_keyword_parser(_parse_account), _spellings("account", "acct")),
    ("street", _parse_street, [f" {street_type}" for street_type in _STREET_TYPES]),
)
