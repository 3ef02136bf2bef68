"""Tests for writing, normalizing and reading WARC archives. All pages and corrupt files are synthetic."""

import gzip
import hashlib
import json
from base64 import b32encode

import pyarrow as pa
import pytest

from flawtrail.llm import warc
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.corpus import make_df

NOON = "2024-01-01T12:00:00Z"


def digest(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def write_and_index_archive(spark, rows, folder):
    pages_df = make_df(
        spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    warc.write_pages(pages_df, f"{folder}/whole files", NOON, records_per_file=3)
    report_df = warc.normalize_archives(
        spark, f"{folder}/whole files", f"{folder}/members"
    )
    assert report_df.filter("damage IS NOT NULL").isEmpty()
    return warc.read_index(spark, f"{folder}/members")


def test_round_trip_preserves_pages_and_deduplicates_payloads(spark, tmp_path):
    edge_case_html = "größe\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
    html_pages = [edge_case_html, "same", None, "same", "", "long " * 600_000, "same"]
    rows = [
        (page_id, f"http://a.example/{page_id}\r\nX: y", html)
        for page_id, html in enumerate(html_pages)
    ]
    rows += [rows[0], (None, None, "same")]
    index_df = write_and_index_archive(spark, rows, tmp_path)
    records_df = warc.read_records(index_df, f"{tmp_path}/members")

    payloads = [(page_id, (html or "").encode()) for page_id, _, html in rows]
    revisit_targets = {1: 6, 3: 6, None: 6, 2: 4}
    assert collect_sorted_rows(warc.resolve_revisits(records_df)) == sort_rows(
        (
            page_id,
            len(payload),
            digest(payload),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
        )
        for page_id, payload in payloads
    )
    stored_payloads = [
        (page_id, b"" if page_id in revisit_targets else payload)
        for page_id, payload in payloads
    ]
    assert collect_sorted_rows(records_df, "page_id", "payload") == sort_rows(
        stored_payloads
    )
    blank_uri_df = warc.read_records(
        index_df.filter("target_uri = 'about:blank'"), f"{tmp_path}/members"
    )
    assert collect_sorted_rows(blank_uri_df, "record_type") == [("revisit",)]

    def decompress_files(pattern: str) -> list[bytes]:
        return sorted(
            gzip.decompress(path.read_bytes()) for path in tmp_path.glob(pattern)
        )

    assert decompress_files("whole files/*.gz") == decompress_files("members/*.gz")
    assert f"WARC-Payload-Digest: sha1:{digest(b'same')}\r\n".encode() in b"".join(
        decompress_files("members/*.gz")
    )


def test_normalizes_external_archive_to_one_gzip_member_per_record_until_corruption(
    spark, tmp_path
):
    blocks = [bytes(range(256)), b"", b"last" * 100]
    header_template = b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d\r\n\r\n"
    records = [header_template % len(block) + block + b"\r\n\r\n" for block in blocks]
    raw_archive = b"".join(records)
    (tmp_path / "in").mkdir()
    for name, content in {
        "sound": gzip.compress(raw_archive),
        "cut": gzip.compress(raw_archive[:-50]),
        "plain": raw_archive,
    }.items():
        (tmp_path / "in" / f"{name}.warc.gz").write_bytes(content)

    report = collect_sorted_rows(
        warc.normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out").drop(
            "source"
        )
    )
    with pytest.raises(FileExistsError):
        warc.normalize_archives(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [(num_records, error is None) for _, num_records, error in report] == [
        (2, False),
        (0, False),
        (3, True),
    ]
    assert len(list((tmp_path / "out").iterdir())) == 6
    for name, num_records, _ in report:
        archive = (tmp_path / "out" / name).read_bytes()
        index_entries = map(
            json.loads,
            (tmp_path / "out" / (name + warc.INDEX_SUFFIX)).read_text().splitlines(),
        )
        members = [
            archive[entry["offset"] :][: entry["length"]] for entry in index_entries
        ]
        assert b"".join(members) == archive
        assert [gzip.decompress(member) for member in members] == records[:num_records]


def test_handles_empty_input(spark, tmp_path):
    records_df = warc.read_records(
        write_and_index_archive(spark, [], tmp_path), f"{tmp_path}/members"
    )
    assert warc.resolve_revisits(records_df).collect() == []
