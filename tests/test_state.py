"""Tests for manifests and keyed tables, including the cost of state loads, lookups and updates. Data is synthetic."""

from pathlib import Path
from random import Random

import pytest

from flawtrail import storage
from flawtrail.jobs import sightings
from flawtrail.operators import mining
from flawtrail.sinks import keyed_table, output_folder
from flawtrail.sinks.history_store import HistoryStore
from flawtrail.sinks.keyed_table import KeyedTable
from flawtrail.sources.schemas import TAGS
from tests.compare import sort_rows, collect_sorted_rows
from tests.made_up import commit, make_ref, make_repo
from tests.test_plans import get_final_plan


def names(spark, count: int, num_repos: int = 3):
    """Return a skewed DataFrame of tags, with at least half of the rows in the first repository."""
    return spark.range(count).selectExpr(
        f"id % 2 * (id % {num_repos}) AS repo_id", "string(id) ref_name", "'old' hash"
    )


def test_loading_state_makes_constant_number_of_storage_calls(spark, out, monkeypatch):
    calls, original_resolve = [], storage._resolve
    monkeypatch.setattr(
        storage,
        "_resolve",
        lambda session, path: calls.append(path) or original_resolve(session, path),
    )
    tags_table = KeyedTable(out, "tags", TAGS, "ref_name")
    with out.new_run() as run:
        tags_table.replace(run, names(spark, 10))

    def count_calls_at_run(run_number: int) -> int:
        for _ in range(run_number - out.last_run().number):
            calls.clear()
            with out.new_run():
                pass
        assert tags_table.read().count() == 10
        return len(calls)

    assert count_calls_at_run(5) == count_calls_at_run(500)
    assert out.root not in calls
    assert (
        max(
            len(list(folder.glob("[0-9]*")))
            for folder in Path(out.root, "_manifests").glob("**/")
        )
        <= 100
    )
    assert len(out.superseded_runs()) == 498


def test_uncommitted_and_conflicting_runs_are_ignored(spark, out):
    with out.new_run() as run:
        run.write_table("rows", spark.range(1))
    # Simulate a crash between creating the manifest directory and moving the manifest into it.
    Path(out.root, "_manifests/00/00/01").mkdir()
    with pytest.raises(RuntimeError, match="Another job"), out.new_run() as slow_run:
        slow_run.write_table("rows", spark.range(9))
        with out.new_run() as fast_run:
            fast_run.append_table("rows", spark.range(2))
    assert (out.last_run().number, out.read_table("rows").count()) == (3, 3)
    assert out.superseded_runs() == [slow_run.folder]


def test_legacy_output_without_manifests_is_rejected_unmodified_and_restorable(
    table, out, tmp_path
):
    legacy_dir = tmp_path / "old"
    repos = table("repos", [make_repo(1, "vul_sightings_kit")])
    export_dir = legacy_dir / "run-00000002/history_json/name=vul_sightings_kit"
    export_dir.mkdir(parents=True)
    (export_dir / "part-0.json").write_text('{"hash": "a", "reference": "BID-1"}\n')
    (legacy_dir / "run-00000002/_COMPLETE").touch()
    (legacy_dir / "run-00000001").mkdir()
    paths_before = set(legacy_dir.rglob("*"))
    with pytest.raises(ValueError, match="without manifests"):
        sightings.update(
            repos, table("commits", [commit("b", 1, "BID-2")]), str(legacy_dir)
        )
    assert collect_sorted_rows(
        sightings.restore(repos, str(legacy_dir), out.root), "repo_id", "reference"
    ) == [(1, "BID-1")]
    assert set(legacy_dir.rglob("*")) == paths_before


def test_keyed_table_matches_list_model_after_random_changes_and_uses_no_obsolete_files(
    table, out, monkeypatch
):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 7)
    monkeypatch.setattr(keyed_table, "MAX_LAYERS", 3)
    rng, tags_table, expected = Random(0), KeyedTable(out, "tags", TAGS, "ref_name"), []

    def make_random_rows(count: int) -> list[tuple]:
        return [
            (rng.choice([1, 1, 2, -3]), rng.choice([None, *"abcdefghijk"]), str(i))
            for i in range(count)
        ]

    def make_tags_df(rows: list[tuple]):
        return table(
            "git_refs",
            [make_ref("tag", name, target, repo_id) for repo_id, name, target in rows],
        )

    for step in range(8):
        inserts, deletes = make_random_rows(
            60 if step == 0 else step % 5
        ), make_random_rows(step % 3)
        with out.new_run() as run:
            tags_table.change(
                run,
                make_tags_df(inserts),
                (
                    make_tags_df(deletes).select("repo_id", "ref_name")
                    if deletes
                    else None
                ),
            )
        expected = [
            row
            for row in expected
            if row[:2] not in [deleted_row[:2] for deleted_row in deletes]
        ] + inserts
        assert len(out.manifest().layers("tags")) <= 3
    assert collect_sorted_rows(tags_table.read()) == sort_rows(expected)
    lookup_rows = make_random_rows(5)
    for key_length in (1, 2):
        matched_df = tags_table.rows_for(
            make_tags_df(lookup_rows).select(TAGS.names[:key_length])
        )
        assert collect_sorted_rows(matched_df) == sort_rows(
            row
            for row in expected
            if row[:key_length]
            in [lookup_row[:key_length] for lookup_row in lookup_rows]
        )
    obsolete_paths = tuple(out.obsolete_paths())
    active_files = {
        str(path)
        for path in Path(out.root).rglob("*.parquet")
        if not str(path).startswith(obsolete_paths)
    }
    assert obsolete_paths and active_files == set(out.layers("tags"))


@pytest.mark.parametrize("commits", [400, 4000])
def test_single_sighting_upsert_reads_and_rewrites_one_file_regardless_of_history_size(
    table, out, opened, monkeypatch, commits
):
    monkeypatch.setattr(keyed_table, "FILE_ROWS", 50)
    store = HistoryStore(out)
    repos = table("repos", [make_repo(i) for i in range(100)])
    rows = [
        commit(f"h{i}", 0, "BID-1", repo_id=i % 2 * i % 100) for i in range(commits)
    ]
    with out.new_run() as run:
        store.replace(run, mining.sightings(table("commits", rows), repos))
    files_before = set(out.layers("history"))
    opened.clear()
    with out.new_run() as run:
        store.merge(
            run,
            mining.sightings(
                table("commits", [{**rows[0], "branches": ["moved"]}]), repos
            ),
        )
    files_after = set(out.layers("history"))
    assert len(files_before) >= commits // 50
    assert (
        len(files_before.intersection(opened))
        == len(files_before - files_after)
        == len(files_after - files_before)
        == 1
    )
    assert collect_sorted_rows(store.read().groupBy("branches").count()) == [
        (["main"], commits - 1),
        (["moved"], 1),
    ]


def test_broadcast_lookup_avoids_shuffle_and_matches_shuffled_lookup(
    spark, settings, out, monkeypatch
):
    tags_table = KeyedTable(out, "tags", TAGS, "ref_name")
    with out.new_run() as run:
        tags_table.replace(run, names(spark, 1000))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        broadcast_lookup_df = tags_table.rows_for(names(spark, 20).drop("hash"))
        assert "Exchange hashpartitioning" not in get_final_plan(broadcast_lookup_df)
        monkeypatch.setattr(keyed_table, "BROADCAST_ROWS", 19)
        shuffled_lookup_df = tags_table.rows_for(names(spark, 20).drop("hash"))
        assert "Exchange hashpartitioning" in get_final_plan(shuffled_lookup_df)
    assert (
        collect_sorted_rows(broadcast_lookup_df)
        == collect_sorted_rows(shuffled_lookup_df)
        == collect_sorted_rows(names(spark, 20))
    )


def test_compaction_preserves_size_and_partition_metadata(
    spark, table, out, monkeypatch
):
    monkeypatch.setattr(output_folder, "FOLD_AFTER", 2)
    repos = table("repos", [make_repo(1), make_repo(2)])
    for i, (repo_id, version) in enumerate([(1, 5), (2, 5), (2, "NULL"), (1, 6)]):
        sightings_df = mining.sightings(
            table("commits", [commit(str(i), 0, "BID-1", repo_id=repo_id)]), repos
        )
        with out.new_run() as run:
            HistoryStore(out).merge(run, sightings_df)
            run.list_pieces(
                "all",
                ["text.replaced"],
                spark.sql(f"SELECT 'id={repo_id}' piece, {version} version"),
            )
        assert collect_sorted_rows(
            HistoryStore(out).growth().filter(f"run = {run.number}")
        ) == [(repo_id, run.number, 1)]
    assert collect_sorted_rows(HistoryStore(out).sizes()) == [(1, 4, 2), (2, 3, 2)]
    assert collect_sorted_rows(out.pieces("all")) == [
        ("text", "id=1", 6, f"{run.folder}/text.replaced/id=1")
    ]
