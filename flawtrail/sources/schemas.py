"""Explicit schemas for all inputs. Schemas are never inferred from data."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

_STRING = StringType()
_STRING_ARRAY = ArrayType(_STRING)
_INT = IntegerType()
_LONG = LongType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampType()


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _sighting_fields(date_type: DataType) -> dict[str, DataType]:
    return {
        "repo_id": _LONG,
        "hash": _STRING,
        "msg": _STRING,
        "author_date": date_type,
        "author_timezone": _INT,
        "committer_date": date_type,
        "committer_timezone": _INT,
        "branches": _STRING_ARRAY,
        "in_main_branch": _BOOLEAN,
        "merge": _BOOLEAN,
        "parents": _STRING_ARRAY,
        "project_name": _STRING,
        "project_path": _STRING,
        "data_source": _STRING,
        "author_name": _STRING,
        "author_email": _STRING,
        "committer_name": _STRING,
        "committer_email": _STRING,
        "reference": _STRING,
        "fpath": _STRING,
    }


_PERSON = _struct(name=_STRING, email=_STRING)
_LINES = ArrayType(_struct(line_no=_INT, text=_STRING))
_MODIFICATION = _struct(
    old_path=_STRING,
    new_path=_STRING,
    change_type=_STRING,
    added=_LINES,
    deleted=_LINES,
)

REPOS = _struct(
    repo_id=_LONG, clone_url=_STRING, repo_path=_STRING, outfile_basename=_STRING
)
COMMITS = _struct(
    hash=_STRING,
    repo_id=_LONG,
    commit_seq=_LONG,
    msg=_STRING,
    author=_PERSON,
    author_date=_TIMESTAMP,
    author_timezone=_INT,
    committer=_PERSON,
    committer_date=_TIMESTAMP,
    committer_timezone=_INT,
    branches=_STRING_ARRAY,
    in_main_branch=_BOOLEAN,
    merge=_BOOLEAN,
    modifications=ArrayType(_MODIFICATION),
    parents=_STRING_ARRAY,
    project_name=_STRING,
    project_path=_STRING,
    exported_at=_TIMESTAMP,
)
CODE_COMMITS = StructType([*COMMITS.fields, StructField("tags", _STRING_ARRAY)])
GIT_DUMPS = _struct(
    repo_id=_LONG,
    dump_no=_LONG,
    page_no=_LONG,
    dumped_at=_TIMESTAMP,
    repo_path=_STRING,
    clone_url=_STRING,
    dump_text=_STRING,
)
GIT_REFS = _struct(repo_id=_LONG, ref_type=_STRING, ref_name=_STRING, hash=_STRING)
SCAN_LEDGER = _struct(repo_id=_LONG, hash=_STRING, scanned_at=_TIMESTAMP)
STORED_SIGHTINGS = _struct(
    record_id=_LONG, file_name=_STRING, **_sighting_fields(date_type=_STRING)
)
PATCH_LOGS = _struct(repo_path=_STRING, page_no=_LONG, log_text=_STRING)
MODULE_CATALOGS = _struct(
    catalog_id=_LONG, repo_id=_LONG, fetched_at=_TIMESTAMP, json_text=_STRING
)
COMMIT_LABELS = _struct(
    hash=_STRING, reviewer=_STRING, is_security_fix=_BOOLEAN, labelled_at=_TIMESTAMP
)

TABLES = {
    "repos": REPOS,
    "commits": COMMITS,
    "code_commits": CODE_COMMITS,
    "git_dumps": GIT_DUMPS,
    "git_refs": GIT_REFS,
    "scan_ledger": SCAN_LEDGER,
    "stored_sightings": STORED_SIGHTINGS,
    "patch_logs": PATCH_LOGS,
    "module_catalogs": MODULE_CATALOGS,
    "commit_labels": COMMIT_LABELS,
}

# The expected fields of a module catalog record.
MODULE_RECORD = _struct(
    description=_STRING,
    disclosure_date=_STRING,
    fullname=_STRING,
    mod_time=_STRING,
    name=_STRING,
    path=_STRING,
    references=_STRING_ARRAY,
)

# State persisted between runs.
SIGHTINGS = _struct(**_sighting_fields(date_type=_TIMESTAMP))
FINDINGS = _struct(
    repo_id=_LONG,
    hash=_STRING,
    reference=_STRING,
    fpath=_STRING,
    in_message=_BOOLEAN,
    commit_seq=_LONG,
    author_email=_STRING,
    author_date=_TIMESTAMP,
    committer_date=_TIMESTAMP,
    exported_at=_TIMESTAMP,
)
TAGS = _struct(repo_id=_LONG, ref_name=_STRING, hash=_STRING)
# The net change in the row count of a source's history, per run.
HISTORY_GROWTH = _struct(repo_id=_LONG, run=_INT, growth=_LONG)
JOURNAL = _struct(
    run=_INT,
    delivery=_INT,
    repo_id=_LONG,
    commits_skipped=_LONG,
    commits_processed=_LONG,
    commits_matched=_LONG,
    new_rows=_LONG,
    old_rows=_LONG,
    rows_added=_LONG,
    stored_rows=_LONG,
    tags_inserted=_LONG,
    tags_moved=_LONG,
)
# Input files processed by a run, with one row for each source in the file that is not configured yet.
FILE_RECEIPTS = _struct(
    path=_STRING, size=_LONG, modified_at=_TIMESTAMP, run=_INT, waiting=_LONG
)
DUMPED_COMMITS = StructType([*COMMITS.fields, StructField("data_source", _STRING)])
# A dump and its HEAD commit. Also used for the marker that records the last mined dump.
DUMP_HEADS = _struct(repo_id=_LONG, dump_no=_LONG, hash=_STRING)
LOADED_DUMPS = StructType([*DUMP_HEADS, *_struct(run=_INT)])
_PAGE = _struct(repo_id=_LONG, dump_no=_LONG, page_no=_LONG)
LOADED_PAGES = StructType(
    [*_PAGE, *_struct(invalid_entries=_LONG, valid_entries=_LONG)]
)
LISTED_ENTRIES = StructType(
    [
        *_PAGE,
        *_struct(
            entry_no=_INT, hash=_STRING, parents=_STRING_ARRAY, refs=_STRING_ARRAY
        ),
    ]
)
# A commit with the position of its first valid entry.
PLACED_COMMITS = StructType(
    [*DUMPED_COMMITS, *_struct(dump_no=_LONG, page_no=_LONG, entry_no=_INT)]
)
MINED_MENTIONS = _struct(
    repo_id=_LONG,
    dump_no=_LONG,
    hash=_STRING,
    reference=_STRING,
    fpath=_STRING,
    author_date=_TIMESTAMP,
)
PAGE_RECEIPTS = StructType(
    [
        *_PAGE,
        *_struct(
            deliveries=_LONG,
            invalid_entries=_LONG,
            new_commits=_LONG,
            repeated_entries=_LONG,
            sightings=_LONG,
        ),
    ]
)
REJECTED_LINES = _struct(file_path=_STRING, line=_STRING, reason=_STRING, copies=_LONG)
SHARDED_MENTIONS = _struct(
    repo_id=_LONG,
    hash=_STRING,
    reference=_STRING,
    fpath=_STRING,
    reftype=_STRING,
    shard=_STRING,
)
BURSTS = _struct(
    reference=_STRING, started_at=_TIMESTAMP, ended_at=_TIMESTAMP, commit_count=_LONG
)
CURRENT_MODULES = _struct(
    repo_id=_LONG,
    module_key=_STRING,
    catalog_id=_LONG,
    name=_STRING,
    path=_STRING,
    mod_time=_TIMESTAMP,
    ids=_STRING_ARRAY,
    fetched_at=_TIMESTAMP,
)
