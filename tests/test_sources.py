"""Tests for the raw file readers. All repositories, people and corrupt files are synthetic."""

import json
import os
import shlex
import subprocess
from datetime import datetime

import pytest

from flawtrail.cli import main
from flawtrail.operators import catalogs, diffs, history, patch_log
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sources import git_dumps
from flawtrail.sources.catalog_files import read_catalog_files
from flawtrail.sources.history_files import read_history_files, scan_history_files
from flawtrail.sources.patch_dumps import LOG_FORMAT, read_patch_dumps
from flawtrail.sources.schemas import COMMITS, STORED_SIGHTINGS
from flawtrail.sources.tables import read_table
from tests.compare import collect_sorted_rows
from tests.made_up import make_log_entry, module, make_patch, make_repo, sha


def test_history_files_are_matched_by_column_name_and_basename(spark, table, tmp_path):
    files = {
        "vul_sightings_a.json": [
            {"reference": "BID-2", "author_date": "2021-01-01T01:00:00+01:00"},
            {"extra": 1},
        ],
        "vul_sightings_a b_2019.json": [
            {"parents": ["p"], "reference": "BID-1", "author_date": ""}
        ],
        "vul_sightings_empty.json": [],
        "vul_sightings_a.json.bak": [{"reference": "BID-8"}],
        "scratch.json": [{"reference": "BID-9"}],
    }
    for name, records in files.items():
        (tmp_path / name).write_text(json.dumps(records, indent=2))
    repos = table(
        "repos", [make_repo(1, "vul_sightings_a"), make_repo(2, "vul_sightings_a b")]
    )
    history_df = history.parse_stored_history(
        read_history_files(spark, str(tmp_path), repos)
    )
    assert collect_sorted_rows(
        history_df,
        "record_id",
        "repo_id",
        "file_name",
        "reference",
        "author_date",
        "parents",
    ) == [
        (1, 2, "vul_sightings_a b_2019.json", "BID-1", None, ["p"]),
        (2, 1, "vul_sightings_a.json", "BID-2", datetime(2021, 1, 1), None),
        (3, 1, "vul_sightings_a.json", None, None, None),
    ]


def test_reads_partitioned_history_files_with_float_timezones(spark, tmp_path):
    (tmp_path / "repo_id=7").mkdir()
    (tmp_path / "repo_id=7" / "vul_sightings_x.json").write_text(
        '[{"author_timezone": -7200.0}]'
    )
    assert collect_sorted_rows(
        read_history_files(spark, str(tmp_path)), "repo_id", "author_timezone"
    ) == [(7, -7200)]


def test_missing_history_dir_reads_as_empty_and_corrupt_file_raises(spark, tmp_path):
    empty_df = read_history_files(spark, str(tmp_path / "absent"))
    assert (empty_df.count(), empty_df.columns) == (0, STORED_SIGHTINGS.names)
    (tmp_path / "vul_sightings_a.json").write_text('[{"reference": "BID-1"}, {"refer')
    with pytest.raises(Exception, match="vul_sightings_a.json"):
        read_history_files(spark, str(tmp_path))


def test_json_lines_and_array_history_files_are_loaded_or_rejected_in_full(
    spark, settings, tmp_path
):
    records = [json.dumps({"reference": f"BID-{i}", "msg": "a\n{b"}) for i in range(50)]
    json_lines = "\n".join(records)
    json_array = "[\n" + ",\n".join(records) + "\n]\n"
    valid_files = {
        "lines": json_lines,
        "spaced": " " + json_lines.replace("\n", "\r\n\n", 3),
    }
    valid_files |= {"array": json_array, "flat": f"[{','.join(records)}]"}
    (tmp_path / "none.json").write_text("[]")
    corrupt_files = {
        "cut": json_lines[:-1],
        "twice": json_array * 2,
        "mixed": f"[]\n{json_lines}",
        "tail": json_lines + " x",
        "gap": "[null]",
    }
    corrupt_files |= {"headless": json_lines[1:], "opened": json_lines + "\n{"}
    corrupt_files |= {
        "joined": records[0] * 2,
        "indented": json.dumps({"reference": "BID-1"}, indent=2),
    }
    for name, text in (valid_files | corrupt_files).items():
        (tmp_path / f"{name}.json").write_text(text)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "999",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        valid_df, rejected_df = scan_history_files(spark, str(tmp_path))
    loaded_rows = [
        row[1:]
        for row in collect_sorted_rows(
            valid_df, "record_id", "file_name", "reference", "msg"
        )
    ]
    assert loaded_rows == [
        (f"{name}.json", f"BID-{i}", "a\n{b")
        for name in sorted(valid_files)
        for i in range(50)
    ]
    assert collect_sorted_rows(rejected_df, "file_name") == [
        (f"{name}.json",) for name in sorted(corrupt_files)
    ]


def test_patch_dump_read_in_multiple_splits_matches_single_page(
    spark, table, settings, tmp_path
):
    entries = [
        make_log_entry(
            n, make_patch(f"f{n % 7}.c", f"+BID-{n}", "+see PEALENS|x"), on=n * 37 % 100
        )
        for n in range(200)
    ]
    (tmp_path / "my kit.log").write_text("\n".join(entries))
    single_page_df = table(
        "patch_logs",
        [{"repo_path": "/my kit", "page_no": 0, "log_text": "\n".join(entries)}],
    )
    with settings({"spark.sql.files.maxPartitionBytes": "3001"}):
        dump_df = read_patch_dumps(spark, str(tmp_path))
        assert dump_df.rdd.getNumPartitions() > 10
        assert collect_sorted_rows(
            patch_log.log_sightings(dump_df)
        ) == collect_sorted_rows(patch_log.log_sightings(single_page_df))
        assert collect_sorted_rows(
            patch_log.get_file_creation_dates(dump_df).filter("fpath = 'f3.c'"),
            "commit_hash",
        ) == [(sha(199),)]


def test_reads_only_json_catalog_files(spark, tmp_path):
    (tmp_path / "modules.json").write_text(json.dumps({"a": module("BID-1")}, indent=2))
    (tmp_path / "notes.txt").write_text("not a catalog")
    modules_df = catalogs.module_records(
        read_catalog_files(spark, str(tmp_path), repo_id=4)
    )
    assert collect_sorted_rows(modules_df, "repo_id", "module_key", "refs") == [
        (4, "a", ["BID-1"])
    ]


@pytest.fixture(scope="module")
def git(tmp_path_factory):
    """Return a command runner for a small Git repo with an edit, rename, deletion, binary file, merge and tag."""
    repo_dir = tmp_path_factory.mktemp("clone")
    env = {
        "PATH": os.environ["PATH"],
        "GIT_CONFIG_NOSYSTEM": "1",
        "GIT_AUTHOR_NAME": "Vale, Ada",
        "GIT_AUTHOR_EMAIL": "ada@mail.example",
        "GIT_AUTHOR_DATE": "2021-05-02T17:30:00+05:30",
        "GIT_COMMITTER_NAME": "Bo",
        "GIT_COMMITTER_EMAIL": "bo@mail.example",
        "GIT_COMMITTER_DATE": "2021-05-02T09:30:00-03:30",
    }

    def run(command: str) -> bytes:
        return subprocess.run(
            shlex.split(command), cwd=repo_dir, env=env, check=True, capture_output=True
        ).stdout

    def commit_files(message: str, files: dict[str, str]) -> None:
        for name, content in files.items():
            (repo_dir / name).write_text(content, encoding="utf-8")
        run("git add .")
        run(f"git commit -m {shlex.quote(message)}")

    run("git init -b main")
    commit_files(
        "Start\n\nSee CVE-2020-1",
        {"a b.c": "one\ntwo\nthree\nfour\nfive\nsix\n", 'q"ö': "größe", "blob": "\0"},
    )
    run("git checkout -b topic")
    run("git mv 'a b.c' moved.c")
    commit_files("Rename", {"moved.c": "one\nthree\nfour\nfive\n++ BID-2\n\nsix\n"})
    run("git checkout main")
    run("git rm 'q\"ö'")
    commit_files("Delete", {})
    run("git merge topic -m Merge")
    run("git tag -a v1.0 -m Release")
    return run


def test_converts_git_output_to_commits_and_refs(spark, table, git, tmp_path):
    data_dir = str(tmp_path / "data")
    logs_dir = tmp_path / "logs"
    table("repos", [make_repo(42)]).write.parquet(f"{data_dir}/repos.parquet")
    logs_dir.mkdir()
    for i, revisions in enumerate(["topic", "--all --not topic"]):
        (logs_dir / f"42.{i}.log").write_bytes(
            git(git_dumps.DUMP_COMMAND.replace("--all", revisions))
        )
        main(["convert", "git", str(logs_dir), "--data", data_dir])
    commits = read_table(spark, data_dir, "commits")
    assert commits.schema.simpleString() == COMMITS.simpleString()

    headers = collect_sorted_rows(
        commits, "commit_seq", "hash", "msg", "parents", "merge"
    )
    assert [row[0] for row in headers] == [0, 1, 2, 3]
    assert collect_sorted_rows(
        commits.filter("commit_seq % 2 = 1"), "branches", "in_main_branch"
    ) == [
        (["main"], True),
        (["topic"], False),
    ]
    hash_by_msg = {msg: commit_hash for _, commit_hash, msg, _, _ in headers}
    assert headers[0][2:] == ("Start\n\nSee CVE-2020-1", [], False)
    assert headers[-1][2:] == (
        "Merge",
        [hash_by_msg["Delete"], hash_by_msg["Rename"]],
        True,
    )
    metadata_columns = [
        "author.name",
        "author_date",
        "author_timezone",
        "committer.email",
        "committer_timezone",
        "project_name",
    ]
    author_date_utc = datetime(2021, 5, 2, 12)
    assert set(collect_sorted_rows(commits, *metadata_columns)) == {
        ("Vale, Ada", author_date_utc, -19800, "bo@mail.example", 12600, "42")
    }

    assert collect_sorted_rows(
        commits.selectExpr("inline(modifications)"),
        "change_type",
        "old_path",
        "new_path",
    ) == [
        ("ADD", None, "a b.c"),
        ("ADD", None, "blob"),
        ("ADD", None, 'q"ö'),
        ("DELETE", 'q"ö', None),
        ("RENAME", "a b.c", "moved.c"),
    ]
    assert collect_sorted_rows(
        diffs.changed_lines(commits).filter("change_type <> 'ADD'"),
        "kind",
        "line_no",
        "text",
    ) == [
        ("added", 5, "++ BID-2"),
        ("added", 6, ""),
        ("deleted", 1, "größe"),
        ("deleted", 2, "two"),
    ]
    assert collect_sorted_rows(read_table(spark, data_dir, "git_refs")) == [
        (42, "branch", "main", hash_by_msg["Merge"]),
        (42, "branch", "topic", hash_by_msg["Rename"]),
        (42, "head", "HEAD", hash_by_msg["Merge"]),
        (42, "tag", "v1.0", hash_by_msg["Merge"]),
    ]


def test_history_migration_does_not_duplicate_sightings(
    spark, table, git, tmp_path, out
):
    data_dir = str(tmp_path / "data")
    log_path = tmp_path / "42.log"
    legacy_history_path = tmp_path / "vul_sightings_42.json"
    table("repos", [make_repo(42)]).write.parquet(f"{data_dir}/repos.parquet")
    log_path.write_bytes(git(git_dumps.DUMP_COMMAND))
    legacy_record = {
        **{
            "hash": git("git rev-list --max-parents=0 HEAD").decode().strip(),
            "msg": "Start\n\nSee CVE-2020-1",
        },
        **{
            "author_name": "Vale, Ada",
            "author_email": "ada@mail.example",
            "author_timezone": -19800,
        },
        **{
            "committer_name": "Bo",
            "committer_email": "bo@mail.example",
            "committer_timezone": 12600,
        },
        **{
            "author_date": "2021-05-02T12:00:00Z",
            "committer_date": "2021-05-02T13:00:00Z",
            "merge": False,
        },
        **{
            "project_name": "42",
            "project_path": "/clones/42",
            "data_source": make_repo(42)["clone_url"],
        },
        **{
            "branches": ["main"],
            "in_main_branch": True,
            "reference": "CVE-2020-1",
            "fpath": "COMMIT_MSG",
        },
    }
    legacy_history_path.write_text(json.dumps([legacy_record]))
    for command in (
        f"convert history {legacy_history_path}",
        f"convert git {log_path}",
        f"update --output {out.root}",
    ):
        main([*command.split(), "--data", data_dir])
    expected_branches = ["main", "topic"]
    assert collect_sorted_rows(HistoryStore(out).read(), "reference", "branches") == [
        ("BID-2", expected_branches),
        ("CVE-2020-1", expected_branches),
    ]


def test_patch_log_format_matches_git_output(spark, git, tmp_path):
    (tmp_path / "kit.log").write_bytes(
        git(f"git log --all --patch --text {shlex.quote('--format=' + LOG_FORMAT)}")
    )
    pages_df = read_patch_dumps(spark, str(tmp_path))
    headers = collect_sorted_rows(patch_log.log_commits(pages_df), "subject", "files")
    assert headers == [("Delete", 1), ("Merge", 0), ("Rename", 1), ("Start", 3)]
    assert collect_sorted_rows(
        patch_log.log_sightings(pages_df), "origin", "fpath", "vul_id"
    ) == [("kit", "moved.c", "BID-2")]
