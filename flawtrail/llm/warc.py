"""Write WARC archives, make whole-file gzip archives seekable, and read records by offset.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
``normalize_archives`` decompresses it once and writes each record as a separate gzip member, with a sidecar offset
index. Tasks can then read it in parallel, and fetching a record takes a single seek.
"""

import gzip
import hashlib
import json
import re
import uuid
import zlib
from base64 import b32encode
from functools import partial
from io import BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flawtrail.llm.batches import map_slices, iter_rows
from flawtrail.llm.frames import store
from flawtrail.operators.skew import broadcast_if_small, join_skewed
from flawtrail.session import get_shuffle_partitions
from flawtrail.storage import exists

INDEX_SUFFIX = ".index.jsonl"
_INDEXED_FIELDS = ["record_type", "record_id", "target_uri"]
_INDEX_SCHEMA = "archive string, offset long, length long, " + ", ".join(
    f"{name} string" for name in _INDEXED_FIELDS
)
_RECORD_HEADERS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to_record": "warc-refers-to",
    "page_id": "page-id",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = "\r\n\r\n"
_BLANK_LINE = re.compile(b"\r?\n\r?\n")
_COPY_BYTES = 1 << 20
_READ_RANGE_BYTES = 1 << 20
_GZIP_FRAMING = 31


def write_pages(
    pages: DataFrame,
    folder: str,
    crawled_at: str,
    records_per_file: int = 50_000,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write one WARC record per row to a new directory of archives, each a single gzip stream.

    For duplicate payloads, the page with the largest id is the ``response`` and the others are ``revisit`` records that
    refer to it. Null HTML becomes an empty payload, a null URL becomes ``about:blank``, and a null id sorts lowest and
    is omitted from the record. Duplicate rows produce duplicate records. ``crawled_at`` is an ISO 8601 timestamp.
    """
    payload = F.coalesce(F.col(html_column), F.lit(""))
    uri = F.coalesce(
        F.regexp_replace(url_column, r"[\x00-\x1f]", ""), F.lit("about:blank")
    )
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        uri.alias("uri"),
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    responses = rows.groupBy("sha1").agg(
        F.count("*").alias("copies"), F.max("page_id").alias("response_id")
    )
    rows = rows.join(
        broadcast_if_small(store(responses.filter("copies > 1").drop("copies"))),
        "sha1",
        "left",
    )
    options = {
        "lineSep": _RECORD_END,
        "maxRecordsPerFile": records_per_file,
        "zlib.compress.level": "BEST_SPEED",
    }
    rows.select(_format_record(crawled_at)).write.options(**options).text(
        folder, compression="gzip"
    )


def normalize_archives(
    spark: SparkSession, source: str, target: str, level: int = 3
) -> DataFrame:
    """Rewrite each ``*.gz`` archive under ``source`` to the new directory ``target``, with one gzip member per record.

    Returns one row per archive: ``source``, the new ``archive`` name, its ``records`` count and, in ``damage``, any
    read error; complete records before the error are kept. Each archive is streamed by one task in constant memory and
    moved to its final name only when complete, so task failures and duplicate attempts are safe.
    """
    if exists(spark, target):
        raise FileExistsError(f"{target} is there already.")
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.gz", recursiveFileLookup=True)
        .load(source)
    )

    def normalize_batch(batch: pa.RecordBatch) -> list[tuple]:
        return [_normalize(path, target, level) for path in batch["path"].to_pylist()]

    schema = "source string, archive string, records long, damage string"
    return store(
        map_slices(files.select("path"), normalize_batch, schema, sized_by="path")
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the normalized archives' indexes: each record's ``archive``, ``offset``, ``length``, type, id and URI."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(folder)
    )


def read_records(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the records for the given ``read_index`` rows. Filter the index first to skip unneeded records.

    Columns: ``record_id``, ``record_type``, ``target_uri``, ``refers_to_record``, ``page_id``, and the size, base32
    SHA-1 and bytes of the payload as read: ``payload_bytes``, ``payload_digest`` and, optionally, ``payload``.
    """
    num_partitions = get_shuffle_partitions(index.sparkSession)
    bucket = F.expr(f"offset DIV {_READ_RANGE_BYTES}")
    locations = index.select("archive", "offset", "length").repartition(
        num_partitions, "archive", bucket
    )
    header_schema = ", ".join(f"{name} string" for name in _RECORD_HEADERS)
    schema = (
        f"{header_schema}, payload_bytes long, payload_digest string, payload binary"
    )
    read_batch = partial(_read_members, folder=folder, with_payload=with_payload)
    records = map_slices(
        locations.sortWithinPartitions("archive", "offset"),
        read_batch,
        schema,
        sized_by="length",
    )
    records = records.withColumn("page_id", F.col("page_id").try_cast("long"))
    return records if with_payload else records.drop("payload")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Resolve each ``read_records`` row to the size and digest of its full payload and the page it ``refers_to``.

    These columns are null for a revisit with no matching response.
    """
    value_cols = ["page_id", "payload_bytes", "payload_digest"]
    records = store(
        records.select(*value_cols, "record_type", "record_id", "refers_to_record")
    )
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    originals = records.filter(~is_revisit)
    targets = originals.groupBy(F.col("record_id").alias("refers_to_record")).agg(
        F.max(F.struct(*value_cols)).alias("target")
    )
    revisits = join_skewed(
        records.filter(is_revisit), targets.dropna(), ["refers_to_record"], "left"
    )
    return originals.select(
        *value_cols, "record_type", F.lit(None).cast("long").alias("refers_to")
    ).union(
        revisits.select(
            "page_id",
            "target.payload_bytes",
            "target.payload_digest",
            "record_type",
            "target.page_id",
        )
    )


def _format_record(crawled_at: str) -> Column:
    """Format a WARC record without its trailing blank lines, omitting headers with null values."""
    is_revisit = F.expr("response_id IS NOT NULL AND NOT page_id <=> response_id")
    http_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    http_header = F.concat(
        F.lit(http_prefix), F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")
    )
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    warc_headers = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(crawled_at),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32(F.col("sha1"))),
        "WARC-Refers-To": F.when(is_revisit, _record_id("response_id")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in warc_headers.items()
    )
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines),
        F.lit("\r\n\r\n"),
        http_header,
        body,
    )


def _record_id(id_column: str) -> Column:
    digest = F.md5(F.concat_ws(":", id_column, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _base32(sha1_hex: Column) -> Column:
    groups = (
        F.lpad(F.conv(sha1_hex.substr(start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _locate(path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark path, which is not URL-encoded, to an Arrow file system and path."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(path, safe="/:@")
    )


def _read_headers(stream: BinaryIO) -> bytes:
    """Read the next record's header block, including the trailing blank line. Return empty bytes at EOF."""
    while (line := stream.readline(_COPY_BYTES)) and not line.strip():
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a version line")
    raw_headers = bytearray(line)
    while line.strip():
        raw_headers += (line := stream.readline(_COPY_BYTES))
        if not line.endswith(b"\n") and len(line) < _COPY_BYTES:
            raise EOFError("a record ends within its header")
    return bytes(raw_headers)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    fields = (
        line.decode(errors="replace").partition(":")
        for line in raw_headers.splitlines()
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _copy_record(
    stream: BinaryIO, archive: pa.NativeFile, level: int
) -> dict[str, str] | None:
    """Write the next record as one gzip member and return its headers, or None at EOF."""
    if not (raw_headers := _read_headers(stream)):
        return None
    headers = _parse_headers(raw_headers)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    compressor = zlib.compressobj(level, wbits=_GZIP_FRAMING)
    remaining = int(headers["content-length"])
    archive.write(compressor.compress(raw_headers))
    while remaining:
        if not (chunk := stream.read(min(remaining, _COPY_BYTES))):
            raise EOFError("a record is shorter than its Content-Length")
        archive.write(compressor.compress(chunk))
        remaining -= len(chunk)
    archive.write(compressor.compress(_RECORD_END.encode()) + compressor.flush())
    return headers


def _normalize(
    source: str, target: str, level: int
) -> tuple[str, str, int, str | None]:
    (source_fs, source_path), (target_fs, folder) = _locate(source), _locate(target)
    stem = (
        source.rpartition("/")[2]
        .removesuffix(".gz")
        .removesuffix(".warc")
        .removesuffix(".txt")
    )
    name = f"{stem}-{hashlib.sha1(source.encode()).hexdigest()[:12]}.warc.gz"
    tmp_path = f"{folder}/.{uuid.uuid4().hex}"

    def write_temp_files(limit: int | None) -> tuple[int, str | None]:
        with (
            source_fs.open_input_stream(source_path, None, _COPY_BYTES) as compressed,
            target_fs.open_output_stream(tmp_path, None, _COPY_BYTES) as archive,
            target_fs.open_output_stream(
                tmp_path + INDEX_SUFFIX, None, _COPY_BYTES
            ) as index,
        ):
            stream, record_count, offset = (
                gzip.GzipFile(fileobj=compressed, mode="rb"),
                0,
                0,
            )
            try:
                while record_count != limit and (
                    headers := _copy_record(stream, archive, level)
                ):
                    entry = {
                        "archive": name,
                        "offset": offset,
                        "length": archive.tell() - offset,
                    }
                    entry |= {
                        field: headers.get(_RECORD_HEADERS[field])
                        for field in _INDEXED_FIELDS
                    }
                    index.write(f"{json.dumps(entry)}\n".encode())
                    record_count, offset = record_count + 1, archive.tell()
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                return record_count, str(error)
            return record_count, None

    target_fs.create_dir(folder)
    record_count, read_error = write_temp_files(limit=None)
    if read_error:
        # Rewrite to drop the trailing partial record, since not every file system supports truncation.
        write_temp_files(limit=record_count)
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(tmp_path + suffix, f"{folder}/{name}{suffix}")
    return source, name, record_count, read_error


def _read_members(
    batch: pa.RecordBatch, folder: str, with_payload: bool
) -> list[tuple]:
    (fs, folder), records = _locate(folder), []
    for name, locations in groupby(
        iter_rows(batch, "archive", "offset", "length"), itemgetter(0)
    ):
        with fs.open_input_file(f"{folder}/{name}") as archive:
            for _, offset, length in locations:
                record = BytesIO(
                    zlib.decompress(archive.read_at(length, offset), _GZIP_FRAMING)
                )
                headers = _parse_headers(_read_headers(record))
                payload = record.read(int(headers["content-length"]))
                if headers.get("content-type", "").startswith("application/http"):
                    payload = b"".join(_BLANK_LINE.split(payload, 1)[1:])
                fields, digest = map(headers.get, _RECORD_HEADERS.values()), b32encode(
                    hashlib.sha1(payload).digest()
                )
                records.append(
                    (
                        *fields,
                        len(payload),
                        digest.decode(),
                        payload if with_payload else None,
                    )
                )
    return records
