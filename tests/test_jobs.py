"""Tests for batch job outputs, reruns and recovery from interrupted runs. All input data is synthetic."""

import csv
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from flawtrail.jobs import (
    ingest,
    ledgers,
    mention_index,
    modules,
    patch_logs,
    publishing,
    shards,
    sightings,
    tagging,
)
from flawtrail.jobs.ledgers import Ledger
from flawtrail.operators import audits, history, mining
from flawtrail.operators.ledger import Batch
from flawtrail.operators.tags import TagPolicy
from flawtrail.plans.statements import load_statement
from flawtrail.sinks import exports, keyed_table, output_folder
from flawtrail.sinks.exports import read_csv_export, read_json_export
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sources.schemas import SIGHTINGS
from flawtrail.sources.tables import read_table, read_tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import (
    make_catalog,
    change,
    commit,
    day,
    module,
    strip_timezone,
    record,
    make_ref,
    make_repo,
    write_tables,
)


def read_export_text(folder: str | Path) -> str:
    """Concatenate the part files of an export in filename order."""
    return "".join(
        part.read_text(encoding="utf-8") for part in sorted(Path(folder).glob("part-*"))
    )


def read_json_rows(folder: str | Path) -> list[dict]:
    return [json.loads(line) for line in read_export_text(folder).split("\n") if line]


def read_csv_rows(folder: str | Path) -> list[dict]:
    rows = []
    for part in sorted(Path(folder).glob("part-*")):
        with part.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def is_ordered(timestamps: list[str | None]) -> bool:
    return timestamps == sorted(timestamps, key=lambda ts: ts or "last")


@pytest.fixture
def small_files(monkeypatch):
    """Split small exports across multiple tasks and files to simulate a large source."""
    monkeypatch.setattr(exports, "ROWS_PER_FILE", 10)


def test_backfill_exports_round_trip_and_are_sorted(
    spark, awkward_dir, out, small_files
):
    repos, commits = read_tables(spark, awkward_dir, "repos", "commits")
    sightings_df = sightings.backfill(repos, commits, out.root)
    expected_rows = collect_sorted_rows(
        sightings_df.withColumn(
            "committer_date", F.date_trunc("second", "committer_date")
        )
    )
    assert (
        collect_sorted_rows(
            read_json_export(spark, out.current("history_json"), SIGHTINGS)
        )
        == expected_rows
    )
    assert (
        collect_sorted_rows(
            read_csv_export(spark, out.current("history_csv"), SIGHTINGS)
        )
        == expected_rows
    )

    partition = "/name=vul_sightings_1"
    assert len(list(Path(out.current("history_json") + partition).glob("part-*"))) > 1
    json_rows = read_json_rows(out.current("history_json") + partition)
    csv_rows = read_csv_rows(out.current("history_csv") + partition)
    assert is_ordered([row["author_date"] for row in json_rows])
    assert json_rows[0]["author_date"] == "1970-01-01T00:00:00Z"
    assert [row["msg"] for row in csv_rows] == [row["msg"] or "" for row in json_rows]

    first_sighting_sql = f"SELECT * FROM ({load_statement('first_sighting')}) SEMI JOIN repos USING (repo_id)"
    assert_matches_sql(
        out.read_table("first_sighting"), first_sighting_sql, awkward_dir
    )
    ledger_sql = (
        "SELECT DISTINCT repo_id, hash FROM commits SEMI JOIN repos USING (repo_id)"
    )
    assert_matches_sql(
        out.read_table("ledger").select("repo_id", "hash"), ledger_sql, awkward_dir
    )


def test_update_recovers_from_interruption_and_rerun_writes_only_journal(
    spark, awkward_dir, out, stopped_at
):
    table_names = "repos", "commits", "stored_sightings", "scan_ledger", "git_refs"
    repos, commits, stored, ledger, git_refs = read_tables(
        spark, awkward_dir, *table_names
    )

    def run_update():
        return sightings.update(
            repos, commits, out.root, stored=stored, ledger=ledger, git_refs=git_refs
        )

    history_outputs = {
        "history",
        "history_growth",
        "history_json",
        "history_csv",
        "history_exports.pieces",
    }
    assert stopped_at("ledger", run_update) == {
        "imported_files",
        *history_outputs,
        "tags",
        "journal",
    }
    assert out.current("history") is None
    tags_sql = f"SELECT repo_id, ref_name, hash FROM ({load_statement('first_sighting_overwrite')}) WHERE repo_id <> 5"
    for _ in range(2):
        assert_matches_sql(
            run_update(), load_statement("update_sightings"), awkward_dir
        )
        assert_matches_sql(
            out.read_table("tags").filter("repo_id <> 5"), tags_sql, awkward_dir
        )
    assert out.last_run().outputs() == {"journal.added"}
    assert len(out.manifest().layers("ledger")) == 1
    assert [Path(run).name for run in out.superseded_runs()] == ["run-00000001"]


def test_update_adds_late_commits_and_new_sources_and_skips_unchanged_sources(
    spark, table, out
):
    initial_commits = [
        commit("b", 5, "BID-1"),
        commit("x", 0, "BID-9", repo_id=2),
        commit("q", 0, "BID-5", repo_id=3),
    ]
    sightings.backfill(
        table("repos", [make_repo(1), make_repo(3)]),
        table("commits", initial_commits),
        out.root,
    )
    commits = table(
        "commits",
        [*initial_commits, commit("a", 1, "BID-1"), commit("plain", 1, repo_id=3)],
    )
    merged = sightings.update(
        table("repos", [make_repo(1), make_repo(2), make_repo(3)]), commits, out.root
    )
    assert collect_sorted_rows(merged, "hash") == [("a",), ("b",), ("q",), ("x",)]
    assert collect_sorted_rows(
        spark.read.parquet(out.layers("history")[0]), "hash"
    ) == [("a",), ("x",)]
    assert collect_sorted_rows(out.read_table("tags"), "hash") == [
        ("a",),
        ("q",),
        ("x",),
    ]
    tag_counts = collect_sorted_rows(
        out.read_table("journal"), "repo_id", "tags_moved", "tags_inserted"
    )
    assert tag_counts == [(1, 1, 0), (2, 0, 1), (3, 0, 0)]

    export_paths = dict(
        collect_sorted_rows(sightings.list_export_paths(spark, out.root))
    )
    assert [Path(path).parts[-3][-1] for path in export_paths.values()] == [
        "2",
        "2",
        "1",
    ]
    assert [row["hash"] for row in read_json_rows(export_paths["vul_sightings_1"])] == [
        "a",
        "b",
    ]
    obsolete_paths = [
        path.partition("run-00000001/")[2] for path in out.obsolete_paths()
    ]
    assert obsolete_paths == [
        "history_csv/name=vul_sightings_1",
        "history_json/name=vul_sightings_1",
        "tags",
    ]


def test_merge_rewrites_files_only_on_row_changes_or_layer_compaction(
    table, out, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 1)
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    store = HistoryStore(out)
    other_commits = [
        commit(commit_hash, 0, "BID-9", repo_id=2) for commit_hash in "vwxyz"
    ]

    def mine_sightings(*commits: dict):
        return mining.sightings(
            table("commits", list(commits)),
            table("repos", [make_repo(1), make_repo(2)]),
        )

    def merge_and_count_files_by_run(new_df, older_df=None) -> dict[int, int]:
        with out.new_run() as run:
            store.merge(run, new_df, older_df)
        return {
            layer.run: len(layer.files) for layer in out.manifest().layers("history")
        }

    assert merge_and_count_files_by_run(
        mine_sightings(commit("a", 0, "BID-1"), *other_commits)
    ) == {1: 6}
    assert merge_and_count_files_by_run(
        mine_sightings(commit("a", 0, "BID-1", branches=["moved"]))
    ) == {1: 5, 2: 1}
    assert merge_and_count_files_by_run(
        mine_sightings(commit("b", 1, "BID-2")), mine_sightings(commit("a", 0, "BID-1"))
    ) == {1: 5, 2: 1, 3: 1}
    assert merge_and_count_files_by_run(mine_sightings(commit("c", 2, "BID-3"))) == {
        1: 5,
        4: 3,
    }
    assert dict(collect_sorted_rows(store.read(), "hash", "branches")) == {
        "a": ["moved"],
        **dict.fromkeys("bcvwxyz", ["main"]),
    }
    assert store.read().count() == 8
    assert collect_sorted_rows(store.sizes()) == [(1, 4, 3), (2, 1, 5)]


def test_narrow_table_is_compacted_after_repeated_appends(table, out, monkeypatch):
    monkeypatch.setattr(output_folder, "FOLD_AFTER", 2)
    for commit_hash in "abcd":
        with out.new_run() as run:
            run.append_table(
                "ledger",
                table("scan_ledger", [commit(commit_hash, 0)]),
                fold=lambda df: df,
            )
    assert collect_sorted_rows(out.read_table("ledger"), "hash") == [
        (commit_hash,) for commit_hash in "abcd"
    ]
    assert len(out.layers("ledger")) == len(out.superseded_runs()) == 2


def test_update_processes_already_tagged_commits(table, out):
    commits = table("commits", [commit("a", 0, "BID-1")])
    assert tagging.tag_new_references(commits, out.root).count() == 1
    assert collect_sorted_rows(
        sightings.update(table("repos", [make_repo(1)]), commits, out.root), "reference"
    ) == [("BID-1",)]


def test_marker_seeds_ledger_only_for_its_job_and_repository(table, out):
    commit_rows = [
        commit("a", 0, "BID-1"),
        commit("aside", 1, "BID-2", parents=["a"]),
        commit("b", 2, "BID-3", parents=["a"]),
    ]
    commits = table(
        "commits",
        [*commit_rows, *({**commit_rows[0], "repo_id": fork_id} for fork_id in (2, 3))],
    )
    git_refs = [
        make_ref("tag", "done", "b"),
        make_ref("tag", "done", "gone", 2),
        make_ref("branch", "done", "a", 3),
    ]
    for known_from in ("marker", "both"):
        seeded_ledger = ledgers.seed_ledger(
            commits,
            table("git_refs", git_refs),
            out.root,
            marker="done",
            job=Ledger.TAG,
        )
        assert collect_sorted_rows(seeded_ledger) == [
            (1, "a", known_from, None),
            (1, "b", known_from, None),
        ]
    assert collect_sorted_rows(out.read_table("marker_problems")) == [
        (2, "dangling", "gone"),
        (3, "missing", None),
    ]
    new_tags = tagging.tag_new_references(commits, out.root)
    assert collect_sorted_rows(new_tags, "repo_id", "hash") == [
        (1, "aside"),
        (2, "a"),
        (3, "a"),
    ]
    assert Ledger.UPDATE.read(out).isEmpty()


def test_restore_rebuilds_history_from_exports_and_rejects_corrupt_files(
    spark, table, out, tmp_path, small_files
):
    repos = table("repos", [make_repo(1, "vul_sightings_a b")])
    export_dir = tmp_path / "files"
    commits = table(
        "commits",
        [
            commit(f"h{number}", number, f'BID-{number} "größe"\n')
            for number in range(25)
        ],
    )
    expected_rows = collect_sorted_rows(
        sightings.backfill(repos, commits, str(export_dir))
    )
    for file_name in ("vul_sightings_a b_2019.json", "scratch.json"):
        (export_dir / file_name).write_text('{"reference": "BID-99"}\n{"reference": ')
    for _ in range(2):
        assert (
            collect_sorted_rows(sightings.restore(repos, str(export_dir), out.root))
            == expected_rows
        )
    assert collect_sorted_rows(
        out.read_table("rejected_files"), "repo_id", "file_name"
    ) == [(1, "vul_sightings_a b_2019.json")]
    assert (
        collect_sorted_rows(sightings.update(repos, commits, out.root)) == expected_rows
    )


def test_batch_above_broadcast_threshold_returns_same_mentions(spark, awkward_dir):
    batch = Batch.unprocessed(
        *read_tables(spark, awkward_dir, "commits", "scan_ledger"), broadcast_rows=0
    )
    expected_sql = f"SELECT * FROM ({load_statement('commit_mentions')}) ANTI JOIN scan_ledger USING (repo_id, hash)"
    assert not batch.is_small
    findings = batch.keep_own(mining.findings(batch.commits_to_search()))
    assert_matches_sql(mining.mentions(findings), expected_sql, awkward_dir)


def test_mention_index_avoids_rescanning_commits_without_stale_results(spark, tmp_path):
    def read_references() -> list[str]:
        return [
            reference
            for (reference,) in collect_sorted_rows(
                mention_index.read_findings(spark, data_dir), "reference"
            )
        ]

    data_dir = write_tables(
        tmp_path, commits=[commit("a", 5, "BID-1 bid-1"), commit("b", 6, "BID-2")]
    )
    mention_index.update_index(spark, data_dir)
    assert read_references() == ["BID-1", "BID-2"]
    write_tables(
        tmp_path, commits=[commit("b", 6, "BID-2"), commit("late", 1, "BID-3")]
    )
    assert read_references() == ["BID-2", "BID-3"]
    mention_index.update_index(spark, data_dir)
    assert read_references() == ["BID-2", "BID-3"]
    assert not any(
        "commits.parquet" in path
        for path in mention_index.read_findings(spark, data_dir).inputFiles()
    )


def test_compaction_merges_history_files_and_is_idempotent(table, out):
    source_commit = commit("a", 1)
    legacy_file = "vul_sightings_1_2019.json"
    stored = [
        record(1, source_commit, "BID-1", branches=["first"], file_name=legacy_file),
        record(2, source_commit, "BID-1", author_date="2022-01-02T01:00:00.000+01:00"),
        record(3, commit("b", 0), "BID-2"),
        record(4, source_commit, "BID-3", file_name="scratch.json"),
    ]
    for _ in range(2):
        report = sightings.compact(
            table("repos", [make_repo(1)]), table("stored_sightings", stored), out.root
        )
        file_actions = collect_sorted_rows(report, "action", "records", "kept")
        assert file_actions == [
            ("folded", 1, 1),
            ("ignored", 1, None),
            ("rewritten", 2, 1),
        ]
        exported_rows = read_json_rows(
            out.current("history_json") + "/name=vul_sightings_1"
        )
        assert [(row["reference"], row["branches"]) for row in exported_rows] == [
            ("BID-2", ["main"]),
            ("BID-1", ["first"]),
        ]


def test_unnormalized_references_are_counted_with_normalized_form(table):
    raw_references = [
        "ZDI_CAN_9",
        "ZDI_CAN_9",
        "ZDI-CAN-9",
        "cve-2020-1",
        "BID1, 234",
        None,
    ]
    stored = [
        record(number, commit("a", 0, repo_id=number), reference)
        for number, reference in enumerate(raw_references)
    ]
    unnormalized = audits.find_unnormalized_references(
        table("stored_sightings", stored)
    )
    assert collect_sorted_rows(unnormalized) == [
        ("ZDI_CAN_9", "ZDI-CAN-9", 2, 2),
        ("cve-2020-1", "CVE-2020-1", 1, 1),
    ]


def test_tagging_lists_new_ids_exactly_once_after_interruption(table, out, stopped_at):
    commits = table(
        "commits",
        [
            commit("b", 1, "BID-2 BID-7"),
            commit("a", 2, "BID-1 BID-2", author_date=day(0)),
        ],
    )

    def run_tagging():
        return tagging.tag_new_references(
            commits,
            out.root,
            git_refs=table("git_refs", [make_ref("tag", "BID-7", "z")]),
        )

    assert stopped_at("tag_ledger", run_tagging) == {"new_tags", "tags", "new_ids"}
    assert collect_sorted_rows(run_tagging()) == [
        (1, "BID-1", "a", 2),
        (1, "BID-2", "b", 1),
    ]
    assert read_export_text(out.current("new_ids") + "/name=1") == "BID-2\nBID-1\n"
    ledger_layers = out.layers("tag_ledger")
    assert run_tagging().isEmpty()
    assert read_export_text(out.current("new_ids") + "/name=1") == ""
    assert out.layers("tag_ledger") == ledger_layers
    assert collect_sorted_rows(out.read_table("tags")) == [
        (1, "BID-1", "a"),
        (1, "BID-2", "b"),
        (1, "BID-7", "z"),
    ]


@pytest.mark.parametrize(
    ("policy", "final"),
    [
        (TagPolicy.KEEP_EXISTING, "middle"),
        (TagPolicy.EARLIEST, "early"),
        (TagPolicy.LATEST_BATCH, "late"),
    ],
)
def test_tag_policies_handle_out_of_order_batches(table, out, policy, final):
    commits_by_arrival = [
        commit("middle", 5, "BID-1"),
        commit("early", 1, "BID-1"),
        commit("late", 9, "BID-1"),
    ]
    for count in (1, 2, 3):
        commits = table("commits", commits_by_arrival[:count])
        tags = tagging.upsert_first_sightings(commits, out.root, policy)
        assert (
            ledgers.advance_ledger(commits, out.root).filter("status = 'new'").count()
            == 1
        )
    assert collect_sorted_rows(tags, "hash") == [(final,)]


def test_ingest_quarantines_malformed_lines_and_deduplicates(spark, tmp_path, out):
    valid_line = json.dumps(
        commit("a", 1, "größe\n", change("x.c", ["BID-1"])),
        default=lambda ts: ts.isoformat(),
    )
    malformed_lines = [
        valid_line[:-10],
        valid_line[:-10],
        valid_line + "}",
        "",
        '{"repo_id": 1}',
        f"[{valid_line}]",
        valid_line + ',"msg":"x"',
    ]
    export_dir = tmp_path / "export"
    export_dir.mkdir()
    (export_dir / "1.jsonl").write_text(
        "\n".join([valid_line, *malformed_lines, valid_line])
    )
    first_result = ingest.ingest_commit_files(spark, str(export_dir), out.root)
    assert collect_sorted_rows(
        mining.occurrences(first_result, "msg"), "reference", "msg"
    ) == [("BID-1", "größe\n")]

    (export_dir / "2.jsonl").write_text('{"repo_id": 1, "hash": "b"}\n' + valid_line)
    second_result = ingest.ingest_commit_files(spark, str(export_dir), out.root)
    assert collect_sorted_rows(second_result, "hash", "commit_seq") == [
        ("a", 1),
        ("b", None),
    ]
    rejected = collect_sorted_rows(
        ingest.rejected_lines(spark, out.root), "line", "copies"
    )
    assert dict(rejected) == {
        line: malformed_lines.count(line) for line in malformed_lines
    }
    assert out.superseded_runs() == []


def test_rollup_exports_all_rows_and_cves_by_date(spark, awkward_dir, out):
    rollup = publishing.export_rollup(
        history.parse_stored_history(
            read_table(spark, awkward_dir, "stored_sightings")
        ),
        out.root,
    )
    all_rows = read_csv_rows(out.current("all"))
    assert len(all_rows) == rollup.count()
    assert is_ordered([row["min_date"] for row in all_rows])
    assert (
        read_csv_rows(out.current("cve"))
        == [row for row in all_rows if row["reftype"] == "CVE"]
        != all_rows
    )


def test_patch_log_job_writes_json_per_origin_and_keeps_rejected_text(
    spark, awkward_dir, out
):
    mentions = patch_logs.mine_patch_logs(
        read_table(spark, awkward_dir, "patch_logs"), out.root
    )
    partition_counts = {
        folder.name: len(read_json_rows(folder))
        for folder in Path(out.current("log_json")).glob("name=*")
    }
    assert partition_counts == {
        "name=parsed-kit": mentions.count() - 3,
        "name=parsed-gr~C3~B6~C3~9Fe": 3,
    }
    rejected = dict(
        collect_sorted_rows(out.read_table("rejected_pieces"), "reason", "piece")
    )
    assert set(rejected) == {
        "short_header",
        "date_placeholder",
        "no_plus_lines",
        "no_file_header",
    }
    assert rejected["date_placeholder"].endswith("+BID-1\n")


@pytest.mark.parametrize(("days", "reported"), [(1, 1), (7, 2), (0, 3), (-1, 3)])
def test_lookback_window_filters_report_but_not_export(table, out, days, reported):
    content = {
        "new": module(
            "CVE-2020-3",
            mod_time="2022-01-10 00:00:00 +0000",
            disclosure_date=None,
            description=" A\n b",
        ),
        "week": module("CVE-2020-2", mod_time="2022-01-03 19:00:00 -0500"),
        "old": module("CVE-2020-1", "BID-1", mod_time="2022-01-03 23:59:59 +0000"),
        "bare": {},
    }
    catalogs = table(
        "module_catalogs",
        [make_catalog(1, 10.9, content), make_catalog(2, 11, "<html>")],
    )
    assert modules.report_recent_cves(catalogs, out.root, days).count() == 5 * reported
    exported_rows = read_json_rows(out.current("module_json") + "/name=1")
    assert [row["reference"] for row in exported_rows] == [
        "BID-1",
        "CVE-2020-1",
        "CVE-2020-2",
        "CVE-2020-3",
    ]
    assert list(exported_rows[-1].values()) == [
        "CVE-2020-3",
        None,
        "2022-01-10T00:00:00Z",
        "/src/net/io.c",
        "A b",
    ]
    assert read_export_text(out.current("cve_report") + "/name=1").endswith(
        "REFERENCE           \tCVE-2020-3\n"
        "DISCLOSURE_DATE     \tNaT\n"
        "MOD_TIME            \t2022-01-10 00:00:00+00:00\n"
        "PATH                \t/src/net/io.c\n"
        "DESCRIPTION         \tA b\n\n"
    )
    assert collect_sorted_rows(out.read_table("problem_counts")) == [
        (1, False, 1, 0),
        (2, True, 0, 0),
    ]


def test_digest_and_report_use_as_of_date_across_ingested_catalogs(table, out):
    changed_fields = {"mod_time": "2022-01-09 00:00:00 +0000"}
    old_catalog = make_catalog(1, 0, {"a": module("CVE-2020-1")})
    new_catalog = make_catalog(
        2,
        9,
        {
            "a": module("CVE-2020-1", **changed_fields),
            "b": module("CVE-2020-2", "BID-1", **changed_fields),
        },
    )
    for batch in (
        [old_catalog],
        [old_catalog, new_catalog, new_catalog],
        [new_catalog],
    ):
        catalogs = ingest.add_catalogs(table("module_catalogs", batch), out.root)
    assert collect_sorted_rows(catalogs, "catalog_id") == [(1,), (2,)]

    commits = [
        commit("a", 7.99, "CVE-2020-2 CVE-2020-4"),
        commit("b", 8, "CVE-2020-2 CVE-2020-3"),
    ]
    findings = mining.findings(
        table(
            "commits",
            [*commits, {**commits[1], "repo_id": 2}, commit("c", 99, "CVE-2020-3")],
        )
    )
    assert collect_sorted_rows(
        modules.publish_cve_digest(
            findings, catalogs, out.root, days=2, as_of=date(2022, 1, 11)
        )
    ) == [
        ("CVE-2020-1", "known", 0, 1, 0, strip_timezone(day(8))),
        ("CVE-2020-2", "new_exploit", 1, 1, 1, strip_timezone(day(8))),
        ("CVE-2020-3", "new_id", 2, 0, 2, strip_timezone(day(99))),
    ]
    assert is_ordered(
        [row["last_activity"] for row in read_csv_rows(out.current("cve_digest_csv"))]
    )
    assert modules.publish_cve_digest(findings, catalogs, out.root, days=0).count() == 4
    assert modules.report_recent_cves(
        catalogs, out.root, days=2, as_of=date(2022, 1, 12)
    ).isEmpty()


def test_lookup_reads_one_shard_and_rerun_drops_stale_shards(
    spark, table, out, small_files
):
    hot_key_commits = [
        commit(f"h{number}", number, "CVE-2020-1") for number in range(40)
    ]
    long_reference = f"ICSA-14-{'9' * 300}-1A"
    commits = table(
        "commits",
        [
            *hot_key_commits,
            commit("a", 0, f"CVE-2020-2 BID-７０1 BID1, 234 {long_reference}"),
        ],
    )
    shards.write_shards(
        mining.mentions(mining.findings(commits)), out.root, rows_per_file=10
    )
    mentions = shards.lookup_mentions(spark, out.root, "CVE-2020-1")
    assert mentions.count() == 40
    assert len(mentions.inputFiles()) > 1
    assert all("/family=CVE/folder=CVE-2020/" in path for path in mentions.inputFiles())
    assert collect_sorted_rows(
        shards.lookup_mentions(spark, out.root, "BID-７０1"), "shard"
    ) == [("BID/７０",)]
    assert collect_sorted_rows(
        shards.lookup_mentions(spark, out.root, "BID1, 234"), "shard"
    ) == [("unsharded",)]
    assert shards.lookup_mentions(spark, out.root, long_reference).count() == 1

    new_findings = mining.findings(table("commits", [commit("b", 0, "VU#123")]))
    rewritten_shards = shards.write_shards(mining.mentions(new_findings), out.root)
    assert collect_sorted_rows(shards.summarize_shards(rewritten_shards)) == [
        ("VU/12", 1, 1, 1)
    ]
    assert shards.lookup_mentions(spark, out.root, "CVE-2020-1").isEmpty()


def test_json_and_csv_exports_share_one_sort_and_match_spark_writers(
    spark, awkward_dir, out, tmp_path, monkeypatch
):
    sort_calls = []
    monkeypatch.setattr(
        exports, "writing_tasks", lambda rows: sort_calls.append(rows) or 3
    )
    repos, commits = read_tables(spark, awkward_dir, "repos", "commits")
    export_df = history.with_basename(
        sightings.backfill(repos, commits, out.root), repos
    )
    assert len(sort_calls) == 1

    def read_lines_by_partition(folder: Path) -> dict[str, list[bytes]]:
        partition_files = {
            partition.name: sorted(partition.glob("part-*"))
            for partition in folder.glob("name=*")
        }
        return {
            name: sorted({*b"".join(map(Path.read_bytes, files)).split(b"\n")})
            for name, files in partition_files.items()
        }

    for file_format, write in (
        ("json", exports.write_json),
        ("csv", exports.write_csv),
    ):
        write(
            export_df,
            str(tmp_path / file_format),
            history.export_order(),
            F.col("outfile_basename"),
            SIGHTINGS.names,
        )
        assert (
            read_lines_by_partition(Path(out.current(f"history_{file_format}")))
            == read_lines_by_partition(tmp_path / file_format)
            != {}
        )
