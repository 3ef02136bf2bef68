"""Tests for incremental runs, the run journal and the upgrade run. All test data is synthetic."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from flawtrail.jobs import scheduled, sightings
from flawtrail.operators.tags import TagPolicy
from flawtrail.plans.statements import load_statement
from flawtrail.sinks import keyed_table
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sources.tables import read_tables
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import make_arrow_table, commit, record, make_ref, make_repo
from tests.test_jobs import read_json_rows


def write_table_file(path: Path, table_name: str, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return str(path)


def get_file_names(paths: list[str], path_substring: str) -> set[str]:
    return {Path(path).name for path in paths if path_substring in path}


def filter_state_files(paths: list[str]) -> list[str]:
    return [
        path
        for path in paths
        if re.search(r"/(history|tags|(tag_)?ledger)(\.added)?(/|$)", path)
    ]


def test_deliveries_are_read_once_and_idempotent_after_crash_or_redelivery(
    spark, table, out, tmp_path, opened, stopped_at
):
    landing_dir = tmp_path / "in [1]"
    repos = table("repos", [make_repo(1), make_repo(2)])
    first_batch = [
        commit("done", 0, "BID-9"),
        commit("b", 5, "BID-1 BID-2"),
        commit("b", 5, "BID-1 BID-2"),
    ]
    initial_state = {
        "stored": table(
            "stored_sightings",
            [record(1, first_batch[1], "BID-1"), record(2, first_batch[1], "BID-1")],
        ),
        "ledger": table("scan_ledger", [first_batch[0], commit("ahead", 9)]),
        "git_refs": table("git_refs", [make_ref("tag", "BID-2", "gone")]),
    }

    def run_and_collect_journal() -> list[tuple]:
        return collect_sorted_rows(
            scheduled.run_deliveries(repos, str(landing_dir), out.root, **initial_state)
        )

    write_table_file(landing_dir / "delivery=9" / "a.parquet", "commits", first_batch)
    assert run_and_collect_journal() == [(9, 1, 1, 1, 1, 2, 1, 2, 1, 1)]

    late_batch = [
        commit("old", 1, "BID-1"),
        commit("ahead", 9, "BID-7"),
        commit("plain", 0, repo_id=2),
    ]
    write_table_file(landing_dir / "delivery=10" / "b.parquet", "commits", late_batch)
    assert {"history", "tags", "journal"} <= stopped_at(
        "ledger", run_and_collect_journal
    )
    opened.clear()
    expected = [
        (9, 1, 1, 1, 1, 2, 1, 2, 1, 1),
        (10, 1, 1, 1, 1, 1, 1, 3, 0, 1),
        (10, 2, 0, 1, 0, 0, 0, 0, 0, 0),
    ]
    assert run_and_collect_journal() == expected
    assert get_file_names(opened, "delivery=") == {"b.parquet"}
    export_paths = dict(
        collect_sorted_rows(sightings.list_export_paths(spark, out.root))
    )
    assert [row["hash"] for row in read_json_rows(export_paths["vul_sightings_1"])] == [
        "old",
        "b",
        "b",
    ]

    opened.clear()
    last_run_number = out.last_run().number
    assert run_and_collect_journal() == expected
    assert (
        out.last_run().number == last_run_number
        and not filter_state_files(opened)
        and not get_file_names(opened, "delivery=")
    )

    write_table_file(
        landing_dir / "delivery=9" / "again.parquet", "commits", first_batch
    )
    assert run_and_collect_journal() == expected
    assert out.last_run().outputs() == {"journal.added", "ledger_receipts.added"}
    write_table_file(landing_dir / "stray.parquet", "commits", first_batch)
    with pytest.raises(ValueError, match="stray.parquet is in no subfolder"):
        run_and_collect_journal()


def test_update_reads_only_new_files_and_files_of_newly_registered_repos(
    spark, out, tmp_path, opened
):
    data_dir = tmp_path / "data"

    def run_update() -> list[str]:
        opened.clear()
        history = scheduled.update_from_tables(
            spark, str(data_dir), out.root, TagPolicy.EARLIEST
        )
        return [commit_hash for (commit_hash,) in collect_sorted_rows(history, "hash")]

    write_table_file(data_dir / "repos.parquet", "repos", [make_repo(1)])
    write_table_file(
        data_dir / "commits.parquet" / "0.parquet", "commits", [commit("b", 5, "BID-1")]
    )
    write_table_file(
        data_dir / "commits.parquet" / "1.parquet",
        "commits",
        [commit("x", 0, "BID-2", repo_id=2)],
    )
    assert run_update() == ["b"]
    write_table_file(data_dir / "repos.parquet", "repos", [make_repo(1), make_repo(2)])
    write_table_file(
        data_dir / "commits.parquet" / "2.parquet", "commits", [commit("a", 1, "BID-1")]
    )
    assert run_update() == ["a", "b", "x"]
    assert get_file_names(opened, "commits.parquet/") == {"1.parquet", "2.parquet"}
    assert collect_sorted_rows(out.read_table("tags"), "hash") == [("a",), ("x",)]
    assert run_update() == ["a", "b", "x"]
    assert out.last_run().number == 2 and not get_file_names(opened, "commits.parquet/")
    assert set(filter_state_files(opened)) == set(out.layers("history"))


def test_reads_commits_partitioned_by_repo_id(spark, table, out, tmp_path):
    table("commits", [commit("a", 0, "BID-1")]).write.partitionBy("repo_id").parquet(
        f"{tmp_path}/commits.parquet"
    )
    assert collect_sorted_rows(
        scheduled.tag_from_tables(spark, str(tmp_path), out.root)
    ) == [(1, "BID-1", "a", 0)]


def test_tagging_appends_tags_and_reads_no_state_without_new_input(
    spark, out, tmp_path, opened, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 20)
    data_dir = tmp_path / "data"

    def run_tagging() -> list[tuple]:
        opened.clear()
        return collect_sorted_rows(
            scheduled.tag_from_tables(spark, str(data_dir), out.root), "reference"
        )

    write_table_file(
        data_dir / "git_refs.parquet",
        "git_refs",
        [make_ref("tag", f"BID-{i}", "z") for i in range(200)],
    )
    write_table_file(
        data_dir / "commits.parquet" / "0.parquet", "commits", [commit("a", 0, "BID-1")]
    )
    assert run_tagging() == []
    files_before = set(out.layers("tags"))
    write_table_file(
        data_dir / "commits.parquet" / "1.parquet",
        "commits",
        [commit("b", 1, "BID-2 BID-777")],
    )
    assert run_tagging() == [("BID-777",)]
    assert (
        len(files_before) == 10
        and len(files_before.intersection(opened)) <= 2
        and files_before < set(out.layers("tags"))
    )
    assert run_tagging() == []
    assert not filter_state_files(opened) and out.last_run().outputs() == {
        "new_tags",
        "new_ids",
    }


def test_update_stores_run_metrics_without_repeating_the_search(
    spark, awkward_dir, out, monkeypatch
):
    search_calls = []
    original_search = sightings.sightings
    monkeypatch.setattr(
        sightings,
        "sightings",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    scheduled.update_from_tables(spark, awkward_dir, out.root)
    expected_sql = f"FROM ({load_statement('run_metrics')}) WHERE commits_skipped + commits_processed + old_rows > 0"
    assert_matches_sql(
        sightings.journal(out).read().select(run_sql(expected_sql, awkward_dir)[0]),
        expected_sql,
        awkward_dir,
    )
    assert len(search_calls) == 1


def test_remine_replaces_normalizes_and_archives_records_and_update_resumes(
    spark, table, out, tmp_path, stopped_at
):
    remined_commit = commit("a", 0, "BID-1 BID-2")
    missing_commit = commit("gone", 1)
    scanned_commit = commit("s", 2, "BID-3")
    records = [
        record(1, remined_commit, "BID-1"),
        record(2, remined_commit, "BID-99"),
        record(3, missing_commit, "cve_2020_1", branches=["first"]),
        record(4, missing_commit, "CVE_2020_1"),
        record(5, missing_commit, "no id"),
    ]
    repos = table("repos", [make_repo(1)])
    commits = table(
        "commits", [remined_commit, scanned_commit, commit("new", 3, "BID-4")]
    )
    initial_state = {
        "stored": table("stored_sightings", records),
        "ledger": table("scan_ledger", [scanned_commit]),
    }

    def run_remine() -> list[tuple]:
        return collect_sorted_rows(
            sightings.remine(repos, commits, out.root, **initial_state),
            "reference",
            "branches",
            "action",
        )

    stopped_at("superseded_sightings", run_remine)
    assert HistoryStore(out).is_new()
    expected_actions = {
        "BID-1": "kept",
        "BID-2": "mined",
        "BID-3": "mined",
        "CVE-2020-1": "respelled",
        "no id": "kept",
    }
    first_result = run_remine()
    assert first_result == [
        (reference, ["first" if reference[0] == "C" else "main"], action)
        for reference, action in expected_actions.items()
    ]
    assert run_remine() == [(*row[:2], "kept") for row in first_result]
    superseded_rows = collect_sorted_rows(
        out.read_table("superseded_sightings"), "record_id", "reference"
    )
    assert superseded_rows == [(2, "BID-99"), (3, "cve_2020_1"), (4, "CVE_2020_1")]
    assert not out.layers("ledger")

    updated_df = sightings.update(repos, commits, out.root, **initial_state)
    assert [
        reference for (reference,) in collect_sorted_rows(updated_df, "reference")
    ] == sorted([*expected_actions, "BID-4"])
    assert collect_sorted_rows(
        sightings.restore(repos, out.root, str(tmp_path / "copy"))
    ) == collect_sorted_rows(updated_df)


def test_remine_preserves_all_backfilled_records(spark, awkward_dir, out):
    repos, commits = read_tables(spark, awkward_dir, "repos", "commits")
    backfilled_rows = collect_sorted_rows(sightings.backfill(repos, commits, out.root))
    remined_df = sightings.remine(repos.filter("repo_id <> 2"), commits, out.root)
    assert collect_sorted_rows(remined_df) == [
        (*row, "kept") for row in backfilled_rows
    ]
