"""Regex detection of definite and candidate PII spans, and features for classifying candidates."""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

PII_KINDS = ("email", "ip", "card", "phone", "iban", "national_id", "birth_date")


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int


# High-confidence patterns. The email domain is optional here and enforced in ``is_valid``, and an
# IP address must start at the beginning of a digit run. Neither changes the matches, but both avoid
# rescanning long runs.
_STRICT_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
# High-recall patterns. Each is tried at every word start, so candidates may overlap.
_CANDIDATE_PATTERNS = [
    (kind, re.compile(rf"(?<!\w)(?=({pattern})(?!\w))", re.IGNORECASE))
    for kind, pattern in [
        (
            "email",
            rf"(?<![.%+-])[\w.%+-]{{1,64}}{_AT_PATTERN}[\w-]{{1,63}}(?:{_DOT_PATTERN}[\w-]{{1,63}}){{1,5}}",
        ),
        ("ip", r"[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}"),
        ("ip", r"(?<!:)[0-9a-f]{1,4}(?:::?[0-9a-f]{1,4}){1,7}"),
        (
            "card",
            r"[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{5}",
        ),
        (
            "phone",
            r"(?=[0-9 ()+./-]{8})\+?\(?[0-9]{1,5}\)?(?:[ ./-]\(?[0-9]{2,8}\)?){1,5}(?<!\))",
        ),
        ("phone", r"[0-9]{9,13}"),
        ("iban", r"(?-i:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)"),
        ("national_id", r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}"),
        (
            "birth_date",
            r"[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2}",
        ),
    ]
]
# Only lines matching this pattern can contain a strict or candidate span. It is RE2-compatible.
PREFILTER_PATTERN = r"[0-9@]|[\[( ][aA][tT][\])]| [aA][tT] \S+[.(\[]\S|[\[( ][dD][oO][tT][\]) ]|:[0-9a-fA-F:]"
_TRIGGER = re.compile(PREFILTER_PATTERN)
_LINE = re.compile(r"[^\n]+")

# Context keywords that indicate each PII kind or a non-PII number, in four languages.
PII_KEYWORDS = {
    "email": "email mail contact write reach courriel correo",
    "ip": "ip host server address client login adresse",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone tel call mobile cell fax telefon handy téléphone teléfono",
    "iban": "iban account bank transfer konto compte cuenta",
    "national_id": "ssn social security taxpayer insurance",
    "birth_date": "born birth birthday dob geboren né née naissance nacimiento",
}
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn version release build page pages total price item part "
    "reference ticket published updated dated score rechnung commande pedido"
)
_PII_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in PII_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_CONTEXT_CHARS = 32
_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"[0-9]+")
_NUMBER_BEFORE = re.compile(r"(?:[0-9]\)?[ .,:/-]?\(?|[+(])$")
_NUMBER_AFTER = re.compile(r"\W?\d")


def find_candidate_lines(text: str) -> list[tuple[int, int]]:
    """Return the (start, end) offsets of lines that may contain a span. Spans never cross lines."""
    lines = (line.span() for line in _LINE.finditer(text))
    return [line for line in lines if _TRIGGER.search(text, *line)]


def find_strict_spans(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield each strict pattern's leftmost non-overlapping matches that pass validation."""
    for kind, pattern in _STRICT_PATTERNS.items():
        for line in lines:
            if kind != "email" or text.find("@", *line) >= 0:
                matches = pattern.finditer(text, *line)
                yield from (
                    Span(kind, *m.span()) for m in matches if is_valid(kind, m[0])
                )


def find_candidate_spans(text: str, lines: list[tuple[int, int]]) -> Iterator[Span]:
    """Yield all possible PII spans found by the candidate patterns."""
    for line in lines:
        for kind, pattern in _CANDIDATE_PATTERNS:
            for match in pattern.finditer(text, *line):
                start, end = match.span(1)
                yield Span(kind, start, end)
                # Also yield prefixes, as trailing groups may belong to the text that follows.
                while (
                    kind in ("phone", "iban")
                    and (end := text.rfind(" ", start + 8, end)) > 0
                ):
                    yield Span(kind, start, end)


def is_valid(kind: str, value: str) -> bool:
    """Return whether ``value`` passes the range or checksum validation for ``kind``."""
    if kind == "email":
        return "@" in value
    groups = _DIGITS.findall(value)
    digits = "".join(groups)
    if kind == "ip":
        parts = (group.lstrip("0").zfill(3) for group in groups)
        return (
            _is_ipv6(value)
            if ":" in value
            else all(len(p) == 3 and p <= "255" for p in parts)
        )
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "iban":
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == "national_id":
        return (
            "000" < digits[:3] < "900" and digits[3:5] != "00" and digits[5:] != "0000"
        )
    lowest, middle, year = sorted(map(int, groups))
    return 1 <= lowest <= 12 and middle <= 31 and 1900 <= year <= 2100


def luhn_sum(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(doubled)


def iban_remainder(iban: str) -> int:
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def span_features(text: str, span: Span) -> list[int]:
    """Return count and boolean features describing a span's format and surrounding context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
    after = text[span.end : span.end + _CONTEXT_CHARS].lower()
    groups = _DIGITS.findall(value) or [""]
    preceding_words = _LETTERS.findall(before)
    keywords = _PII_KEYWORD_SETS[span.kind]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        is_valid(span.kind, value),
        len(value),
        sum(map(len, groups)),
        len(groups),
        len(groups[0]),
        len(groups[-1]),
        max(map(len, groups)),
        min(map(len, groups)),
        int(groups[0][:1] or -1),
        *map(value.count, " -./:([+"),
        "dot" in value.lower(),
        bool(_NUMBER_BEFORE.search(before[-4:])),
        bool(_NUMBER_AFTER.match(after)),
        before[-1:].isspace(),
        after[:1].isspace(),
        len(before[:-1].rpartition(" ")[2]),
        len(after[1:].partition(" ")[0]),
        len(value.rpartition(" ")[2]),
        not keywords.isdisjoint(preceding_words[-3:]),
        not keywords.isdisjoint(_LETTERS.findall(after)[:2]),
        not _NON_PII_KEYWORD_SET.isdisjoint(preceding_words[-2:]),
    ]


def _is_ipv6(value: str) -> bool:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return False
    return True
