"""Find strict PII matches and candidate spans in a text, and extract features for the candidates.

Every search is anchored on a rare character and has bounded lookbehind, so run time is linear in the text length.
"""

import re
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
EMAIL, IP, CARD, PHONE, SSN, IBAN = range(len(KINDS))
# Text that does not match this pattern cannot contain a span.
PREFILTER_PATTERN = r"[0-9@]|[\[(](?i:at)[\])]|:[a-fA-F]{0,4}:"
FEATURE_COUNT = 24

_LOCAL_CHARACTERS = frozenset(ascii_letters + digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NUMBER_RUN = re.compile(r"[+(0-9][+0-9 ().-]*+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_GROUP = re.compile("[+(]?([0-9]++)")

_DOT = r"(?:\.| ?[\[(]dot[\])] ?)"
_LOOSE_DOMAIN = re.compile(
    rf"[@\[(](?:(?<=@)|at[\])] ?)[\w-]{{1,63}}+(?:{_DOT}[\w-]{{1,63}}+){{0,8}}+",
    re.IGNORECASE,
)
_LOOSE_LOCAL = re.compile(r"[\w.%+-]+ ?\Z")
_IP6_PREFILTER = re.compile(":[0-9a-fA-F]{0,4}:")
_IP6 = re.compile(r"(?<![\w:])(?:[0-9a-fA-F]{0,4}:){2,7}[0-9a-fA-F]{1,4}(?![\w:])")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?")
_MAX_GROUPS = 6
_DIGIT_COUNTS_BY_KIND = {CARD: range(13, 20), PHONE: range(7, 16), SSN: range(9, 10)}

# Keywords preceding a span that suggest a particular PII kind, or suggest that it is not PII.
_CONTEXT_KEYWORDS = {
    EMAIL: "mail|contact|write",
    IP: r"\bip|host|server",
    CARD: "card|visa|amex|pay",
    PHONE: "phone|tel|call|fax|mobile",
    SSN: "ssn|social",
    IBAN: "iban",
}
_NEGATIVE_KEYWORDS = r"order|invoice|isbn|serial|version|build|ticket|sku|total|price|\bid\b|\bref|\bno\.|[$€£#]"
_CONTEXT_CHARS = 24


class Span(NamedTuple):
    """Code point range from ``start`` to ``end`` (exclusive). Spans sort by start, then by kind in ``KINDS`` order."""

    start: int
    kind: int
    end: int


def find_strict_spans(text: str) -> list[Span]:
    """Find plain email addresses, IPv4 addresses, card numbers and international phone numbers.

    For each kind, take the leftmost non-overlapping matches, then drop those that fail validation.
    """
    spans, last_end = [], 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last_end and text[start - 1] in _LOCAL_CHARACTERS:
            start -= 1
        if start < domain.start():
            spans.append(Span(start, EMAIL, last_end := domain.end()))
    for run in _NUMBER_RUN.finditer(text):
        for kind, pattern in ((IP, _IP), (CARD, _CARD), (PHONE, _PHONE)):
            matches = pattern.finditer(text, *run.span())
            spans += [
                Span(match.start(), kind, match.end())
                for match in matches
                if _is_strict_match(kind, match[0])
            ]
    return sorted(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield every span that could be PII. Candidates may overlap, and most are false positives."""
    for domain in _LOOSE_DOMAIN.finditer(text):
        if local_part := _LOOSE_LOCAL.search(
            text, max(0, domain.start() - 65), domain.start()
        ):
            yield Span(local_part.start(), EMAIL, domain.end())
    if _IP6_PREFILTER.search(text):
        yield from (
            Span(match.start(), IP, match.end()) for match in _IP6.finditer(text)
        )
    for run in _NUMBER_RUN.finditer(text):
        if iban_match := _IBAN.match(text, max(0, run.start() - 2)):
            yield Span(iban_match.start(), IBAN, iban_match.end())
        groups = list(_GROUP.finditer(text, *run.span()))
        for index, first in enumerate(groups):
            digit_count = 0
            for last in groups[index : index + _MAX_GROUPS]:
                digit_count += len(last[1])
                yield from (
                    Span(first.start(), kind, last.end())
                    for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items()
                    if digit_count in valid_counts
                )
            if ip_match := _IP.match(text, first.start(1), run.end()):
                yield Span(ip_match.start(), IP, ip_match.end())


def features(text: str, span: Span) -> list[float]:
    """Extract format and context features for a candidate span."""
    value = text[span.start : span.end]
    before = text[max(0, span.start - _CONTEXT_CHARS) : span.start].lower()
    after = text[span.end : span.end + 3]
    groups = _GROUP.findall(value) or [""]
    sizes = [len(group) for group in groups]
    return [
        span.kind,
        len(value),
        *(len(sizes), sum(sizes), sizes[0], sizes[-1], min(sizes), max(sizes)),
        *map(value.count, ("+", ".", "-", " ", "(")),
        value.count("(") != value.count(")"),
        int(groups[0][:1] or -1),
        _is_well_formed(span.kind, value),
        bool(
            re.search(
                r"\b(?:19|20)\d\d[ .-]+(?:[01]\d\b|(?:19|20)\d\d\b)|\b[01]\d[.-](?:19|20)\d\d\b",
                value,
            )
        ),
        bool(re.search(r"(?:\w|[0-9][.-])\Z", before)),
        bool(re.search(r"[0-9]\)? \Z", before)),
        bool(re.match(r"\w|[.-][0-9]", after)),
        bool(re.match(r"\)? [0-9]", after)),
        bool(re.match("[:/]", after)),
        bool(re.search(_CONTEXT_KEYWORDS[span.kind], before)),
        bool(re.search(_NEGATIVE_KEYWORDS, before)),
    ]


def luhn_remainder(number: str) -> int:
    """Return the Luhn checksum of a digit string, which is 0 if the check digit is valid."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(number))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN without spaces, which is 1 if the check digits are valid."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _is_strict_match(kind: int, value: str) -> bool:
    digit_count = sum(map(len, _GROUP.findall(value)))
    return (
        10 <= digit_count <= 15
        if kind == PHONE
        else (kind == IP or 14 <= digit_count <= 19) and _is_well_formed(kind, value)
    )


def _is_well_formed(kind: int, value: str) -> bool:
    if kind == EMAIL:
        return bool(
            re.search(
                rf"(?i)(?:\S@|at[\])]).*{_DOT}(?!(?:png|jpe?g|gif|svg|js|css)\Z)[^\W\d_]{{2,}}\Z",
                value,
            )
        )
    if kind == IP and ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    if kind == IP:
        return all(
            len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
            for octet in value.split(".")
        )
    if kind == CARD:
        return not luhn_remainder("".join(_GROUP.findall(value)))
    if kind == IBAN:
        return iban_remainder(value.replace(" ", "")) == 1
    if kind == SSN:
        return bool(re.fullmatch(r"(?!000|666|9)\d{3}[ -]\d\d[ -]\d{4}", value))
    return bool(
        re.fullmatch(r"(?:\+?1[ .-])?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}", value)
    )
