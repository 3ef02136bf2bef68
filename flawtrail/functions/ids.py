"""Regex patterns for vulnerability IDs, and expressions that extract and normalize IDs from any text column."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from flawtrail.functions.text import SPACE_CLASS

# Accepted ID formats, by family. Matching is case-insensitive and ignores word boundaries.
ID_REGEXES = (
    r"CVE[-_][0-9]{4}[-_][0-9]+",
    r"CVE.?,\s+.?[0-9]{4}-[0-9]+",
    r"CVE\s+:\s+[0-9]{4}-[0-9]+",
    r"VU#[0-9]{2,}",
    r"(?:EUVD|GSD)[-_][0-9]{4}[-_][0-9]+",
    r"(?:BID|OSVDB)-\d+",
    r"(?:BID|OSVDB).?,\s+.?[0-9]+",
    r"ICSA-[0-9]{2}-[0-9]+-[0-9]+[a-z]",
    r"(?:UVI|ZSL)-[0-9]{4}-[0-9]+",
    r"(?:MS|ZDI-)[0-9]{2}-[0-9]+",
    r"ZDI-CAN-[0-9]+",
    r"CNVD[-_](?:\d|C[-_])[0-9]{4}[-_][0-9]+",
    r"CNNVD[-_][0-9]{6}[-_][0-9]+",
    r"GHSA(?:[-_][a-z0-9]{4}){3}",
)
# Advisory URLs, each of which maps to an ID.
ADVISORY_LINK_REGEXES = (
    r"securityfocus\.com/bid/\d+",
    r"kb\.cert\.org/vuls/id/\d+",
    r"bugs\.chromium\.org/p/project-zero/issues/detail\?id=\d+",
    r"code.google.com/p/google-security-research/issues/detail\?id=\d+",
)

# Regex replacements, keyed by the first two letters of the uppercased ID.
# Families that are not listed only match in their normalized form.
_NORMALIZATION_RULES = {
    ("CV", "CN"): [(r"\A(CVE|CNN?VD)\D+(\d+)\D+(\d+)\z", "$1-$2-$3")],
    ("BI", "OS"): [(r"\A(BID|OSVDB)\D+(\d+)\z", "$1-$2")],
    ("EU", "GS"): [
        (r"\A(EUVD|GSD)\D+(\d+)\D+(\d+)\z", "$1-$2-000$3"),
        (r"-0*(\d{4,})\z", "-$1"),
    ],
    ("GH",): [("_", "-")],
    ("SE",): [(r"\ASECURITYFOCUS\.COM/BID/", "BID-")],
    ("KB",): [(r"\AKB\.CERT\.ORG/VULS/ID/", "VU#")],
    ("BU", "CO"): [(r"\A(?:BUGS\.CHROMIUM\.ORG|CODE\.GOOGLE\.COM)/.*\?ID=", "GPZ-")],
}
# Normalized IDs have a dash between the family prefix and the numbers, except in these families.
_FAMILY_SEPARATORS = {"VU": "#", "MS": ""}
# A normalized CNVD candidate ID, the only normalized form that is not also an accepted input format.
_NORMALIZED_ONLY_REGEX = r"\ACNVD-[0-9]{4}-[0-9]+\z"

# Java's regex engine tries every alternative at every position, so two cheap prefilters run first, making a scan
# about seven times faster. Both skip only text that cannot match, and any new ID pattern must pass both.
# _PREFIX_LOOKAHEAD covers each pattern's first two letters, plus a range for non-ASCII letters that case-fold to them.
# _PREFILTER_REGEX looks for a separator before a digit, or for the start of the two patterns that have none.
_PREFIX_LOOKAHEAD = (
    r"(?=[BCEGIKMOSUVZbcegikmosuvz\u0130-\u212a][BCDEHINOSUVbcdehinosuv\u0130-\u212a])"
)
_PREFILTER_REGEX = (
    rf"[-_#/=,](?iUd:\d|(?={SPACE_CLASS}+.?\d)(?<=(?:BID|OSVDB).{{0,2}},)|(?<=GHSA.))"
)
_WORD_CHARACTER = "[A-Za-z0-9]"


def _build_alternation(patterns: tuple[str, ...]) -> str:
    return "(?iUd:" + "|".join(patterns).replace(r"\s", SPACE_CLASS) + ")"


_COMBINED_ID_REGEX = _build_alternation(ID_REGEXES + ADVISORY_LINK_REGEXES)


def _apply_rewrites(text: Column, rewrites: Sequence[tuple[str, str]]) -> Column:
    for pattern, replacement in rewrites:
        text = F.regexp_replace(text, f"(?U){pattern}", replacement)
    return text


def normalize_id(raw_id: Column) -> Column:
    """Normalize a matched ID: ``cve_2020_1`` becomes ``CVE-2020-1``, and an advisory URL becomes its ID.

    A match with no applicable rule, such as ``BID1, 234``, is only uppercased.
    """
    upper = F.upper(raw_id)
    prefix = F.substring(upper, 1, 2)
    by_family = (
        F.when(prefix.isin(*prefixes), _apply_rewrites(upper, rules))
        for prefixes, rules in _NORMALIZATION_RULES.items()
    )
    return F.coalesce(*by_family, upper)


def respell_id(written: Column) -> Column:
    """Normalize an ID from an external source, which may use nonstandard separators.

    The text is split into alphanumeric tokens and rejoined in the format of the family named by the first token.
    If the result is not a recognized ID, the text is only uppercased.
    """
    tokens = F.regexp_extract_all(F.upper(written), F.lit(r"[\p{L}\p{N}]+"), 0)
    family = F.get(tokens, 0)
    numbers = F.array_join(F.slice(tokens, 2, F.size(tokens)), "-")
    separator = F.coalesce(
        *(F.when(family == name, sep) for name, sep in _FAMILY_SEPARATORS.items()),
        F.lit("-"),
    )
    candidates = F.array(written, F.concat(family, separator, numbers))
    valid_ids = F.filter(
        candidates,
        lambda candidate: is_id(candidate) | candidate.rlike(_NORMALIZED_ONLY_REGEX),
    )
    return F.coalesce(F.get(F.transform(valid_ids, normalize_id), 0), F.upper(written))


@dataclass(frozen=True)
class IdPattern:
    """An ID regex with an optional normalizer and prefilter.

    Attributes:
        regex: A Java regular expression; its leftmost, non-overlapping matches are extracted.
        normalizer: Maps a match to its normalized form. If omitted, matches are returned unchanged.
        hint: A cheaper prefilter regex that must match any text that ``regex`` matches; other texts are skipped.
    """

    regex: str
    normalizer: Callable[[Column], Column] | None = None
    hint: str | None = None

    def may_occur_in(self, text: Column) -> Column:
        """Apply the prefilter; false or null means the text cannot contain a match."""
        return text.rlike(self.hint) if self.hint else text.isNotNull()

    def occurs_in(self, text: Column) -> Column:
        """Return whether the text contains a match."""
        return self.may_occur_in(text) & text.rlike(self.regex)

    def extract(self, text: Column) -> Column:
        """Extract all raw matches in order, including duplicates; null for null input."""
        return F.regexp_extract_all(text, F.lit(self.regex), 0)

    def normalize(self, match: Column) -> Column:
        """Normalize a single match."""
        return self.normalizer(match) if self.normalizer else match

    def find_in_each(self, texts: Column) -> Column:
        """Return the sorted, distinct normalized IDs in an array of strings, each searched separately; never null."""
        matches = F.flatten(
            F.transform(F.filter(texts, self.may_occur_in), self.extract)
        )
        return F.coalesce(
            F.sort_array(F.array_distinct(F.transform(matches, self.normalize))),
            F.array(),
        )

    def find(self, text: Column) -> Column:
        """Return the sorted, distinct normalized IDs in a string; never null."""
        return self.find_in_each(F.array(text))


VULNERABILITY_IDS = IdPattern(
    _PREFIX_LOOKAHEAD + _COMBINED_ID_REGEX, normalize_id, _PREFILTER_REGEX
)

# Like VULNERABILITY_IDS, but excludes matches adjacent to an ASCII letter or digit, as in ``FORBID-12``.
WHOLE_WORD_IDS = IdPattern(
    f"{_PREFIX_LOOKAHEAD}(?<!{_WORD_CHARACTER})(?>{_COMBINED_ID_REGEX})(?!{_WORD_CHARACTER})",
    normalize_id,
    _PREFILTER_REGEX,
)

WEAKNESS_CLASSES = IdPattern(
    regex="[Cc][Ww][Ee][-_ ]?[0-9]+",
    normalizer=lambda match: F.regexp_replace(match, "^[^0-9]+0*(?=[0-9])", "CWE-"),
)

# Text that looks like an ID, whether or not it is in an accepted format.
ID_LOOKALIKES = IdPattern(
    regex="(?iu)(?:CVE|CNVD|ICSA)[-_: –]+[0-9]+(?:[-_–][0-9]++)++[a-z]?",
    normalizer=F.upper,
    hint="[-_–][0-9]",
)


def extract_ids_with_context(text: Column) -> Column:
    """Extract each ID as a struct of ``raw_id`` and the ASCII letter or digit ``before`` and ``after`` it, or ''."""
    # Both groups always participate in the match, because Java retains lookbehind captures from failed attempts.
    lookbehind = f"(?<=({_WORD_CHARACTER}|(?<!{_WORD_CHARACTER})))"
    regex = F.lit(
        f"{_PREFIX_LOOKAHEAD}{lookbehind}{_COMBINED_ID_REGEX}(?=({_WORD_CHARACTER}?))"
    )
    groups = enumerate(("raw_id", "before", "after"))
    return F.arrays_zip(
        *(
            F.regexp_extract_all(text, regex, group).alias(name)
            for group, name in groups
        )
    )


def is_id(text: Column) -> Column:
    """Return whether the entire text is a single ID in any accepted format."""
    return text.rlike(rf"\A{_COMBINED_ID_REGEX}\z")


def is_advisory_link(raw_id: Column) -> Column:
    """Return whether a match is an advisory URL rather than a literal ID."""
    return raw_id.rlike(rf"\A{_build_alternation(ADVISORY_LINK_REGEXES)}\z")


def is_cve(reference: Column | str) -> Column:
    """Return whether a normalized ID is a CVE."""
    return F.startswith(reference, F.lit("CVE-"))


def filter_cves(references: Column) -> Column:
    """Keep only the CVEs in an array of normalized IDs."""
    return F.filter(references, is_cve)


def reference_type(reference: Column | str) -> Column:
    """Return the uppercased first token of an ID, such as ``CVE``, ``VU`` or ``MS08``; null if it has none."""
    return F.upper(F.regexp_substr(reference, F.lit(r"[\p{L}\p{N}_']+")))
