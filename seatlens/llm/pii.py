"""Detect and redact PII using anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, plus signs, digits, URL schemes and
keywords. A parser for each PII type then expands the anchor to the value's boundaries and
validates it, so text without anchors is scanned only once.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.llm.columns import sanitize_text, with_struct_fields
from seatlens.llm.tasks import apply_struct_udf

EMAIL_LOCAL_PART_CHARS = frozenset(string.ascii_letters + string.digits + "._%+-")

# These patterns are matched at a fixed position relative to an anchor, never used for searching.
DOMAIN_PATTERN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IPV4_PATTERN = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
DIGIT_GROUPS_PATTERN = re.compile(r"[0-9]+(?:[ -][0-9]+)*")
INTERNATIONAL_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
CARD_FORMAT_PATTERN = re.compile(
    r"(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})(?![0-9])"
)
PHONE_FORMAT_PATTERN = re.compile(r"\+[0-9](?:[ ().-]{0,2}[0-9]){8,14}(?=\.? )")
URL_CREDENTIALS_PATTERN = re.compile(r"([^\s/?#@:]{1,128}:[^\s/?#@]{1,256})@")
LOCAL_PHONE_PATTERN = re.compile(r" ?(\(?[0-9](?:[ ().-]{0,2}[0-9]){6,14})(?![0-9])")
SECRET_ASSIGNMENT_PATTERN = re.compile(r"""["']? {0,3}[=:] {0,3}["']?([^\s"',;]{6,})""")
ACCESS_KEY_BODY_PATTERN = re.compile(r"[A-Z0-9]{16}(?![A-Za-z0-9])")
IBAN = re.compile(
    r":? {0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
)
ACCOUNT_NUMBER_PATTERN = re.compile(
    r"(?: (?:number|no\.?|id))?[ :#]{1,4}([A-Z]{0,2}[0-9](?:-?[0-9]){5,19})\b",
    re.IGNORECASE,
)

# Keywords that precede a sensitive value, and cloud access key prefixes.
SECRET_KEYWORDS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "apikey",
    "api-key",
)
ACCOUNT_KEYWORDS = ("account", "acct", "ssn", "passport")
ACCESS_KEY_PREFIXES = ("AKIA", "ASIA")

LUHN_DOUBLED = str.maketrans("0123456789", "0246813579")


class Span(NamedTuple):
    """A PII match with its type and zero-based code point offsets (end exclusive)."""

    kind: str
    start: int
    end: int


class Anchor(NamedTuple):
    """An anchor's position in a text. Its detector has already consumed the text before `floor`."""

    text: str
    start: int
    end: int
    floor: int


# Parsers return (start, end, is_valid), or None if there is no match.
ParseResult = tuple[int, int, bool] | None
Parser = Callable[[Anchor], ParseResult]


def _parse_email(anchor: Anchor) -> ParseResult:
    start = anchor.start
    while start > anchor.floor and anchor.text[start - 1] in EMAIL_LOCAL_PART_CHARS:
        start -= 1
    domain = DOMAIN_PATTERN.match(anchor.text, anchor.end)
    return (start, domain.end(), True) if domain and start < anchor.start else None


def _parse_access_key(anchor: Anchor) -> ParseResult:
    body = ACCESS_KEY_BODY_PATTERN.match(anchor.text, anchor.end)
    return (anchor.start, body.end(), _is_word_start(anchor)) if body else None


def _make_anchored_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for values that start with their anchor."""

    def parse(anchor: Anchor) -> ParseResult:
        match = pattern.match(anchor.text, anchor.start)
        return (*match.span(), is_valid(match[0])) if match else None

    return parse


def _make_keyword_parser(
    pattern: re.Pattern, is_valid: Callable[[str], bool] = bool
) -> Parser:
    """Build a parser for values after a keyword, unless it is the suffix of a longer word."""

    def parse(anchor: Anchor) -> ParseResult:
        match = _is_word_start(anchor) and pattern.match(anchor.text, anchor.end)
        return (*match.span(1), is_valid(match[1])) if match else None

    return parse


def _is_word_start(anchor: Anchor) -> bool:
    prev = anchor.text[anchor.start - 1 : anchor.start]
    first = anchor.text[anchor.start]
    return not (prev.isalpha() and first.isalpha()) or (
        prev.islower() and first.isupper()
    )


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ipv4_address(value: str) -> bool:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(value: str) -> bool:
    digits = _extract_digits(value)
    luhn_digits = digits[-1::-2] + digits[-2::-2].translate(LUHN_DOUBLED)
    return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


def _is_secret(value: str) -> bool:
    return not value.rstrip(".!?)").isalpha()


def _case_variants(keywords: Iterable[str]) -> set[str]:
    return {
        variant
        for word in keywords
        for variant in (word, word.upper(), word.capitalize())
    }


# Maps each PII type to its anchors and parser. Spans are reported in this order.
# The two "embedded" types match numbers that run into an adjacent group of digits.
PII_DETECTORS: dict[str, tuple[Iterable[str], Parser]] = {
    "email": ("@", _parse_email),
    "ip": (string.digits, _make_anchored_parser(IPV4_PATTERN, _is_ipv4_address)),
    "card": (string.digits, _make_anchored_parser(DIGIT_GROUPS_PATTERN, _is_card)),
    "phone": ("+", _make_anchored_parser(INTERNATIONAL_PHONE_PATTERN, _is_phone)),
    "embedded_card": (
        string.digits,
        _make_anchored_parser(CARD_FORMAT_PATTERN, _is_card),
    ),
    "embedded_phone": ("+", _make_anchored_parser(PHONE_FORMAT_PATTERN)),
    "local_phone": (
        _case_variants(["tel:", "phone:", "fax:"]),
        _make_keyword_parser(LOCAL_PHONE_PATTERN),
    ),
    "login": (["://"], _make_keyword_parser(URL_CREDENTIALS_PATTERN)),
    "secret": (
        _case_variants(SECRET_KEYWORDS),
        _make_keyword_parser(SECRET_ASSIGNMENT_PATTERN, _is_secret),
    ),
    "access_key": (ACCESS_KEY_PREFIXES, _parse_access_key),
    "iban": (_case_variants(["iban"]), _make_keyword_parser(IBAN, _is_iban)),
    "account": (
        _case_variants(ACCOUNT_KEYWORDS),
        _make_keyword_parser(ACCOUNT_NUMBER_PATTERN),
    ),
}
BASE_KINDS = ("email", "ip", "card", "phone")


class PiiScanner:
    """Single-pass scanner for all supported PII types."""

    def __init__(self):
        detectors_by_anchor = defaultdict(list)
        for kind, (anchors, parse) in PII_DETECTORS.items():
            for anchor in anchors:
                detectors_by_anchor[anchor].append((kind, parse))
        self._kinds_of = dict(detectors_by_anchor)
        self._anchors = ahocorasick.Automaton()
        for anchor in detectors_by_anchor:
            self._anchors.add_word(anchor, anchor)
        self._anchors.make_automaton()

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans in `text`, ordered by type and then by start offset.

        Spans of the same type are leftmost, non-overlapping matches, and a range that fails
        validation is not retried. A range matched by several types is reported under the first.
        """
        matches = defaultdict(list)
        consumed = defaultdict(int)
        for last_index, anchor in self._anchors.iter(text):
            start = last_index + 1 - len(anchor)
            if anchor.isdigit() and start and text[start - 1] in string.digits:
                continue
            for kind, parse in self._kinds_of[anchor]:
                floor = consumed[kind]
                if start >= floor and (
                    result := parse(Anchor(text, start, last_index + 1, floor))
                ):
                    match_start, consumed[kind], is_valid = result
                    if is_valid:
                        matches[kind].append((match_start, consumed[kind]))
        kind_by_offsets = {}
        for kind in PII_DETECTORS:
            for offsets in matches.get(kind, ()):
                kind_by_offsets.setdefault(offsets, kind)
        return [Span(kind, *offsets) for offsets, kind in kind_by_offsets.items()]

    def redact(self, text: str) -> str:
        """Replace each PII span with a tag such as [EMAIL]. Overlapping spans share one tag."""
        parts, cursor = [], 0
        for span in sorted(self.spans(text), key=lambda span: (span.start, -span.end)):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])


def detect_pii(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a `spans` column with the (kind, start, end) of every PII match.

    Runtime is linear in the text length. Null or empty text has no spans. Duplicate rows are
    scanned independently, empty input gives empty output, and an existing `spans` column is
    overwritten.
    """
    scanner = PiiScanner()
    schema = "spans array<struct<kind: string, start: long, end: long>>"
    return with_struct_fields(
        docs,
        apply_struct_udf(sanitize_text(text), schema, lambda x: (scanner.spans(x),)),
    )


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace PII in the `text` column with tags, preserving nulls and all other content."""
    scanner = PiiScanner()
    sanitized = F.when(F.isnotnull(text), sanitize_text(text))
    redacted = apply_struct_udf(
        sanitized, "text string", lambda x: (x and scanner.redact(x),)
    )
    return docs.withColumn(text, redacted["text"])
