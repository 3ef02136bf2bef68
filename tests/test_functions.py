"""Tests for column expressions. All IDs and text samples are synthetic."""

import re
from datetime import date, datetime

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flawtrail.functions import dates, ids, paths, text
from flawtrail.functions.ids import VULNERABILITY_IDS, WEAKNESS_CLASSES, IdPattern
from tests.compare import collect_sorted_rows

NORMAL_FORMS = {
    "cve-2020-1": ["CVE-2020-1"],
    "CVE_2020_0001 x": ["CVE-2020-0001"],
    "'CVE', '2012-0158'": ["CVE-2012-0158"],
    "CVE : 2019-11": ["CVE-2019-11"],
    "CVE1, 2012-123": ["CVE1, 2012-123"],
    "CVE, 12012-123": ["CVE-12012-123"],
    "vu#12": ["VU#12"],
    "EUVD-2025-7": ["EUVD-2025-0007"],
    "EUVD-2025-0000007": ["EUVD-2025-0007"],
    "EUVD-0025-0": ["EUVD-0025-0000"],
    "gsd_2021_1000001": ["GSD-2021-1000001"],
    "GSD-2021-00123456": ["GSD-2021-123456"],
    "FORBID-12": ["BID-12"],
    "ITEMS10-2": ["MS10-2"],
    "http://www.securityfocus.com/bid/77": ["BID-77"],
    "BID', '55": ["BID-55"],
    "BID1, 234": ["BID1, 234"],
    "bid-７０": ["BID-７０"],
    "OSVDB-1": ["OSVDB-1"],
    "'OSVDB', '99'": ["OSVDB-99"],
    "OSVDB🙂,\xa0🙂99": ["OSVDB-99"],
    "kb.cert.org/vuls/id/9": ["VU#9"],
    "ICSA-14-035-01A": ["ICSA-14-035-01A"],
    "ICSA-14-035-01": [],
    "UVI-2021-1": ["UVI-2021-1"],
    "MS08-067": ["MS08-067"],
    "ZDI-CAN-9": ["ZDI-CAN-9"],
    "ZDI-13-051": ["ZDI-13-051"],
    "bugs.chromium.org/p/project-zero/issues/detail?id=5": ["GPZ-5"],
    "codeXgoogleYcom/p/google-security-research/issues/detail?id=6": [
        "CODEXGOOGLEYCOM/P/GOOGLE-SECURITY-RESEARCH/ISSUES/DETAIL?ID=6"
    ],
    "code.google.com/p/google-security-research/issues/detail?id=6": ["GPZ-6"],
    "ZSL-2020-5": ["ZSL-2020-5"],
    "CNVD-2020-12345": [],
    "CNVD-20201-12345": ["CNVD-20201-12345"],
    "CNVD-C-2020-12": ["CNVD-2020-12"],
    "CNNVD-202012-123": ["CNNVD-202012-123"],
    "ghsa-289g-75hj-mg9m": ["GHSA-289G-75HJ-MG9M"],
    "GHSA_289g_75hj_mg9m": ["GHSA-289G-75HJ-MG9M"],
    "GHSA_abcd_efgh_jklm": ["GHSA-ABCD-EFGH-JKLM"],
    "CVE-2020-1CVE-2020-2,BID-3": ["CVE-2020-1", "CVE-2020-2", "BID-3"],
    "cve-2020-1\nBID,\n 5": ["CVE-2020-1", "BID-5"],
    "CVE-20200-1": [],
    "none": [],
    "": [],
}


@pytest.fixture(scope="module")
def check(spark):
    """Assert that an expression maps each key of ``expected`` to its value."""

    def assert_results(expression, expected: dict, input_type: str = "string") -> None:
        df = spark.range(1).select(
            F.posexplode(F.lit(list(expected)).cast(f"array<{input_type}>"))
        )
        results = [
            row[1]
            for row in collect_sorted_rows(df.select("pos", expression(F.col("col"))))
        ]
        assert dict(zip(expected, results)) == expected

    return assert_results


def test_ids_are_extracted_in_order_and_normalized(check):
    check(
        lambda value: F.transform(VULNERABILITY_IDS.extract(value), ids.normalize_id),
        NORMAL_FORMS,
    )


def test_find_returns_sorted_distinct_ids_and_never_null(check):
    expected = {raw: sorted(normalized) for raw, normalized in NORMAL_FORMS.items()}
    check(
        VULNERABILITY_IDS.find,
        {**expected, None: [], "bid-2 BID-1 BID-2": ["BID-1", "BID-2"]},
    )


def test_normalize_id_is_idempotent(check):
    check(
        ids.normalize_id,
        {
            normalized: normalized
            for forms in NORMAL_FORMS.values()
            for normalized in forms
        },
    )


def test_respell_id_normalizes_legacy_formats_for_every_id_type(check):
    forms = "CVE-2020-1 VU#12 EUVD-2025-0007 GSD-2021-0007 BID-1 OSVDB-1 ICSA-14-035-01A UVI-2021-1 MS08-067".split()
    forms += "ZDI-CAN-9 ZDI-13-051 ZSL-2020-5 CNVD-2020-12 CNNVD-202012-123 GHSA-289G-75HJ-MG9M".split()
    expected = {re.sub("[-#]", "_", form.lower()): form for form in forms}
    check(
        ids.respell_id,
        {**expected, "cve1, 2012_123": "CVE1, 2012_123", "other": "OTHER", None: None},
    )


def test_respell_id_leaves_prefix_only_matches_unchanged(check):
    check(
        ids.respell_id,
        {
            raw: raw
            for raw in ("VULN-12", "VUPEN-2009", "BIDDER 7", "CVE-X-2020-1", "--")
        },
    )


def test_whole_word_ids_ignore_matches_inside_words(check):
    check(
        ids.WHOLE_WORD_IDS.find,
        {"FORBID-12 BID-34x _bid-5_ (MS08-067)": ["BID-5", "MS08-067"]},
    )


NAIVE_ID_PATTERN = re.compile(
    "|".join(ids.ID_REGEXES + ids.ADVISORY_LINK_REGEXES), re.IGNORECASE
)
ALPHABET = (
    "".join(map(chr, range(32, 127))) + "\n\r\t\x1c\x85\xa0７é🙂ſıİ\N{KELVIN SIGN}"
)
FRAGMENTS = st.one_of(
    st.text(ALPHABET, max_size=3),
    *(
        st.from_regex(
            re.compile(pattern, re.IGNORECASE), fullmatch=True, alphabet=ALPHABET
        )
        for pattern in ids.ID_REGEXES + ids.ADVISORY_LINK_REGEXES
    ),
)


@settings(max_examples=12, deadline=None, derandomize=True, phases=[Phase.generate])
@given(st.lists(FRAGMENTS, min_size=40, max_size=40))
def test_optimized_extraction_matches_naive_regex(check, fragments):
    variants = str.maketrans("siIk", "ſıİ\N{KELVIN SIGN}")
    texts = [
        *fragments,
        *(s.translate(variants) for s in fragments),
        *map("".join, zip(fragments, fragments[1:])),
    ]

    def extract_with_prefilter(value):
        return F.when(
            VULNERABILITY_IDS.may_occur_in(value), VULNERABILITY_IDS.extract(value)
        ).otherwise(F.array())

    check(
        extract_with_prefilter,
        {sample: NAIVE_ID_PATTERN.findall(sample) for sample in texts},
    )


def test_id_extraction_handles_very_long_lines(check):
    check(
        VULNERABILITY_IDS.find,
        {"x, " + " " * 100_000 + "_" * 100_000 + "BID-1": ["BID-1"]},
    )
    check(
        lambda value: F.size(ids.ID_LOOKALIKES.extract(value)),
        {"CVE 1" + "-1" * 50_000: 1},
    )


def test_custom_patterns_with_and_without_normalizer(check):
    check(WEAKNESS_CLASSES.find, {"cwe_0079, CWE 79 and cwe00": ["CWE-0", "CWE-79"]})
    check(
        IdPattern("(?i)bug [0-9]+").find, {"Bug 7, bug 7": ["Bug 7", "bug 7"], None: []}
    )


def test_reference_types(check):
    check(
        ids.reference_type,
        {
            "cve-2020-1": "CVE",
            "VU#1": "VU",
            "MS08-067": "MS08",
            "CVE_1_2": "CVE_1_2",
            "--": None,
        },
    )


def test_id_paths(check):
    check(
        paths.id_path,
        {
            "VU#12345": "VU/12/VU#12345",
            "VU#1": None,
            "CVE-2020-1234": "CVE/2020/CVE-2020-1234",
            "ZDI-CAN-9": "ZDI/CAN/ZDI-CAN-9",
            "ICSA-14-035-01A": "ICSA/14/035/ICSA-14-035-01A",
            "CNVD-C-2020-12": "CNVD/2020/CNVD-C-2020-12",
            "CNVD-2020-C": "CNVD/CNVD-2020-C",
            "GHSA-289G-75HJ-MG9M": "GHSA/289G/75HJ/GHSA-289G-75HJ-MG9M",
            "MS08-067": "MS/08/MS08-067",
            "BID-10108": "BID/10/BID-10108",
            "bid-７": "bid/７/bid-７",
            "BID1, 234": None,
            "--x": "--x",
        },
    )


def test_strict_id_path_error_includes_invalid_reference(check):
    check(lambda value: paths.id_path(value, strict=True), {"BID-7": "BID/7/BID-7"})
    with pytest.raises(Exception, match="No shard path for reference 'BID1, 234'"):
        check(lambda value: paths.id_path(value, strict=True), {"BID1, 234": None})


def test_repository_paths(check):
    check(
        paths.repo_id_path,
        {12345678: "12/34/56/12345678", 123: "12/3/123", 1: "1/1"},
        "bigint",
    )


def test_path_helpers(check):
    check(
        paths.is_index_file,
        {
            "db/x": True,
            "a/db": True,
            "db": True,
            "mydb/x": False,
            "DB/x": False,
            None: False,
        },
    )
    check(paths.last_segment, {"/a/b//": "b", "b": "b", "/": ""})
    check(
        paths.enclosing_directories,
        {"src/net/io.c": ["", "src", "src/net"], "io.c": [""]},
    )
    check(
        paths.folder_name,
        {"a-b_c.js": "a-b_c.js", "a/b *": "a~2Fb+~2A", "é~+": "~C3~A9~7E~2B"},
    )


def test_timestamp_parsers_return_null_for_invalid_input(check):
    noon = datetime(2021, 5, 2, 12)
    texts = [
        None,
        "",
        "NaT",
        "2021-02-30T00:00:00Z",
        "2021-05-02T12:00:00",
        "2021-05-02T12:00:00Z\n",
    ]
    invalid = dict.fromkeys(texts)
    check(
        dates.parse_iso_instant,
        {
            "2021-05-02T12:00:00.000Z": noon,
            "2021-05-02T17:30:00+05:30": noon,
            **invalid,
        },
    )
    check(
        dates.parse_spaced_instant,
        {"2021-05-02 07:00:00 -0500": noon, "2021-05-02 25:00:00 +0000": None},
    )
    check(
        dates.parse_day,
        {"2021-05-02": datetime(2021, 5, 2), "2021-5-2": None, "2021-02-29": None},
    )


def test_date_functions_use_utc(check):
    expected = {
        "2021-05-31T23:59:59Z": date(2021, 5, 31),
        "1969-12-31T23:59:59.5Z": date(1969, 12, 31),
    }
    check(dates.utc_date, expected, "timestamp")
    check(
        dates.utc_text,
        {"2021-09-26T02:30:00Z": "2021-09-26 02:30:00", None: None},
        "timestamp",
    )


def test_whitespace_helpers(check):
    check(text.squeeze_space, {"\n a\xa0\N{EM SPACE}b\x1c": "a b", None: None})
    check(text.strip_space, {"\xa0 a  b\r": "a  b"})
    check(text.has_content, {" \xa0\n": False, "": False, " x": True})


def test_parse_strict_json_requires_exactly_one_complete_value(check):
    texts = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}}',
        '{"a": 1}{}',
        "{'a': 1}",
        '{"a": 1, "b": tru}',
        "[]",
        "",
    ]
    malformed = dict.fromkeys(
        [*texts, '{"a": 1},"b": true', '{"a": 1},"b": {}', '{"a": 1}},"b": {"c": {}']
    )
    schema = StructType().add("a", "integer").add("b", "boolean")
    check(
        lambda value: text.parse_strict_json(value, schema)["a"],
        {' {"a": 1, "c": []}\n': 1, **malformed},
    )
