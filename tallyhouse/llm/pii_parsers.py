"""PII kind definitions: the anchor strings for each kind and the parser that expands an anchor to a span.

A parser takes the text, the anchor's start (``at``) and exclusive end (``after``), and ``floor``, the
end of the previous candidate of the same kind. It inspects only the text around the anchor and
returns ``(start, end, is_valid)``, or ``None`` if the anchor is not part of a candidate.
"""

import ipaddress
import re
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

ParseResult = tuple[int, int, bool] | None
Parser = Callable[[str, int, int, int], ParseResult]

_LOCAL_PART_CHARS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_OBFUSCATED_DOMAIN_RE = re.compile(
    r"(?ai) ?[a-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[a-z0-9-]++)+"
)
_IPV4_SUFFIX_RE = re.compile(r"(?:\.[0-9]++){3}")
_IPV6_RE = re.compile(r"[0-9A-Fa-f:]+")
_URL_SUFFIX_RE = re.compile(r"""[^\s<>"']*[^\s<>"'.,;:!?)\]]""")
_IDENTIFYING_URL_RE = re.compile(
    r"(?i)^[^/?#@]+@|[?&](?:e?mail|user(?:_?name|_?id)?|session(?:_?id)?|token|password)=."
)
_STREET_PREFIX_RE = re.compile(r"\b[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]{1,24}){1,3}\Z")
_MAX_STREET_PREFIX_CHARS = 90
# Separator allowed between a keyword and its value, as in "account no.: 123".
_KEYWORD_SEPARATOR_PATTERN = r"(?i:\.? ?(?:number|num|no)\b\.?)?(?: is)?[ \t:#=]{0,4}"
# Next to other digits, a card number is identified by its format: ungrouped, 4-6-4, 4-6-5, or groups of four.
_CARD_PATTERN = r"[0-9]{14,}+|[0-9]{4}([ -])(?:[0-9]{6}\1[0-9]{4,5}|[0-9]{4}(?:\1[0-9]{4}(?![0-9]))*+)"
_ADJACENT_CARD_PATTERN = rf"(?<![0-9])(?<![0-9][.-])(?:{_CARD_PATTERN})(?![0-9])"
# A phone number followed by other digits ends at the last space that gives it 10 to 15 digits.
_ADJACENT_PHONE_PATTERN = r"\+[0-9](?:[ ().-]{0,2}[0-9]){9,14}(?=\.? \(?[0-9])"


class PiiKind(NamedTuple):
    """The anchors and parser for one kind of PII.

    If ``backs_up`` names an earlier kind, this kind is a fallback and reports only spans that the other missed.
    """

    anchors: tuple[str, ...]
    parse: Parser
    backs_up: str | None = None


def _find_run_start(text: str, end: int, floor: int, allowed_chars) -> int:
    while end > floor and text[end - 1] in allowed_chars:
        end -= 1
    return end


def _extract_digits(value: str) -> list[int]:
    return [int(char) for char in value if char in digits]


def _parse_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, floor, _LOCAL_PART_CHARS)
    domain = _DOMAIN_RE.match(text, after)
    return (start, domain.end(), True) if domain and start < at else None


def _parse_obfuscated_email(text: str, at: int, after: int, floor: int) -> ParseResult:
    end = at - text.endswith(" ", floor, at)
    start = _find_run_start(text, end, floor, _LOCAL_PART_CHARS)
    domain = _OBFUSCATED_DOMAIN_RE.match(text, after)
    return (start, domain.end(), True) if domain and start < end else None


def _parse_ipv4(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, floor, digits)
    suffix = _IPV4_SUFFIX_RE.match(text, at)
    if not suffix or start == at:
        return None
    octets = (octet.lstrip("0") for octet in text[start : suffix.end()].split("."))
    return (
        start,
        suffix.end(),
        all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets),
    )


def _parse_ipv6(text: str, at: int, after: int, floor: int) -> ParseResult:
    start = _find_run_start(text, at, floor, hexdigits + ":")
    end = _IPV6_RE.match(text, at).end()
    is_standalone = not (
        text[start - 1 : start].isalnum() or text[end : end + 1].isalnum()
    )
    # Slices and scope operators in source code ("a::b") are also valid addresses, so require at least three groups.
    if not is_standalone or sum(map(bool, text[start:end].split(":"))) < 3:
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_url(text: str, at: int, after: int, floor: int) -> ParseResult:
    suffix = _URL_SUFFIX_RE.match(text, after)
    return suffix and (at, suffix.end(), bool(_IDENTIFYING_URL_RE.search(suffix[0])))


def _parse_street_address(text: str, at: int, after: int, floor: int) -> ParseResult:
    if text[after : after + 1].isalnum() or not text[at + 1].isupper():
        return None
    prefix = _STREET_PREFIX_RE.search(
        text, max(floor, at - _MAX_STREET_PREFIX_CHARS), at
    )
    return prefix and (prefix.start(), after, True)


def _make_anchor_parser(
    pattern: str, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value that starts with its anchor."""
    regex = re.compile(pattern)

    def parse(text: str, at: int, after: int, floor: int) -> ParseResult:
        match = regex.match(text, at)
        return match and (at, match.end(), validator(match[0]))

    return parse


def _make_keyword_parser(
    pattern: str, validator: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for a value (capture group 1) that follows a keyword at the start of a word."""
    regex = re.compile(pattern)

    def parse(text: str, at: int, after: int, floor: int) -> ParseResult:
        match = None if text[at - 1 : at].isalpha() else regex.match(text, after)
        return match and (*match.span(1), validator(match[1]))

    return parse


def _is_card(value: str) -> bool:
    reversed_digits = _extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_iban(value: str) -> bool:
    iban = value.replace(" ", "")
    return (
        len(iban) >= 15
        and int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    )


def _make_digit_count_validator(least: int, most: int) -> Callable[[str], bool]:
    return lambda value: least <= len(_extract_digits(value)) <= most


def _has_letters_and_digits(value: str) -> bool:
    return any(map(str.isdigit, value)) and any(map(str.isalpha, value))


# Anchors are lowercase and matched case-insensitively. Spans with the same start are sorted in this order.
PII_KINDS = {
    "email": PiiKind(("@",), _parse_email),
    "ip": PiiKind(tuple(f".{digit}" for digit in digits), _parse_ipv4),
    "card": PiiKind(
        tuple(digits), _make_anchor_parser(r"[0-9](?:[ -]?[0-9])++", _is_card)
    ),
    "phone": PiiKind(
        ("+",),
        _make_anchor_parser(
            r"\+[0-9][ ().0-9-]+[0-9]", _make_digit_count_validator(10, 15)
        ),
    ),
    "joined_card": PiiKind(
        tuple(digits),
        _make_anchor_parser(_ADJACENT_CARD_PATTERN, _is_card),
        backs_up="card",
    ),
    "joined_phone": PiiKind(
        ("+",), _make_anchor_parser(_ADJACENT_PHONE_PATTERN), backs_up="phone"
    ),
    "masked_email": PiiKind(("[at]", "(at)"), _parse_obfuscated_email),
    "ipv6": PiiKind(tuple(f":{digit}" for digit in hexdigits[:16]), _parse_ipv6),
    "url": PiiKind(
        (
            "http://",
            "https://",
            "ftp://",
            "ssh://",
            "postgresql://",
            "mysql://",
            "redis://",
        ),
        _parse_url,
    ),
    "address": PiiKind(
        (" street", " avenue", " road", " lane", " boulevard", " drive", " square"),
        _parse_street_address,
    ),
    "local_phone": PiiKind(
        ("tel", "telephone", "phone", "mobile", "fax"),
        _make_keyword_parser(
            _KEYWORD_SEPARATOR_PATTERN + r"(\(?[0-9][ ().0-9-]{5,22}[0-9])",
            _make_digit_count_validator(7, 15),
        ),
    ),
    "iban": PiiKind(
        ("iban", "account"),
        _make_keyword_parser(
            _KEYWORD_SEPARATOR_PATTERN
            + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b",
            _is_iban,
        ),
    ),
    "account": PiiKind(
        ("account", "acct", "a/c"),
        _make_keyword_parser(
            _KEYWORD_SEPARATOR_PATTERN + r"([0-9](?:[ -]?[0-9])++)",
            _make_digit_count_validator(6, 20),
        ),
    ),
    "ssn": PiiKind(
        ("ssn", "social security"),
        _make_keyword_parser(
            _KEYWORD_SEPARATOR_PATTERN
            + r"((?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4})\b"
        ),
    ),
    "secret": PiiKind(
        (
            "password",
            "passwd",
            "secret",
            "token",
            "api_key",
            "api-key",
            "apikey",
            "access_key",
        ),
        _make_keyword_parser(
            r"""["']? {0,3}[:=] {0,3}["']?([A-Za-z0-9_+/~-](?:[!.@#$%^&*]?[\w+/~=-]){7,})""",
            _has_letters_and_digits,
        ),
    ),
    "access_key": PiiKind(
        ("akia", "ghp_"),
        _make_anchor_parser(r"\b(?:AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36})\b"),
    ),
}
