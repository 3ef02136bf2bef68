"""Streaming tests covering late data, duplicates, crashes and restarts. All test data is synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from flawtrail.operators.skew import join_static
from flawtrail.plans.statements import load_statement
from flawtrail.plans.streams import queries
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.tables import read_table
from flawtrail.streaming import catalogs, commits, feeds
from flawtrail.streaming.feeds import Feed, replay_table
from flawtrail.streaming.live_table import LiveTable
from tests import made_up
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import make_catalog, commit, day, module, strip_timezone, make_ref

TABLES = made_up.make_edge_case_tables()


def write_feed_file(feed: Feed, rows: list[dict]) -> None:
    feed_dir = Path(feed.folder)
    pq.write_table(
        made_up.make_arrow_table(feed.table, rows),
        feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet",
    )


def simulate_crash_before_last_commit(output_dir: str) -> None:
    """Delete the latest checkpoint commit, as if the job crashed between writing a batch and committing it."""
    commit_log_dir = Path(output_dir, "checkpoint", "commits")
    last_batch_id = max(
        int(entry.name) for entry in commit_log_dir.iterdir() if entry.name.isdigit()
    )
    (commit_log_dir / str(last_batch_id)).unlink()
    (commit_log_dir / f".{last_batch_id}.crc").unlink()


@pytest.fixture
def feed(spark, tmp_path_factory) -> Feed:
    return Feed(
        spark,
        str(tmp_path_factory.mktemp("commits")),
        files_per_batch=1,
        state_partitions=2,
    )


@pytest.fixture
def catalog_feed(spark, tmp_path_factory) -> Feed:
    return Feed(
        spark,
        str(tmp_path_factory.mktemp("catalogs")),
        "module_catalogs",
        files_per_batch=1,
    )


def test_late_commit_merges_two_bursts(feed, tmp_path):
    write_feed_file(
        feed,
        [commit("a", 0, "BID-1"), commit("c", 60, "BID-1"), commit("d", 91, "BID-1")],
    )
    assert commits.stream_bursts(feed, str(tmp_path)).count() == 3
    write_feed_file(
        feed, [commit("b", 30, "BID-1"), commit("a", 0, "BID-1", repo_id=2)]
    )
    assert collect_sorted_rows(commits.stream_bursts(feed, str(tmp_path))) == [
        ("BID-1", strip_timezone(day(0)), strip_timezone(day(60)), 3),
        ("BID-1", strip_timezone(day(91)), strip_timezone(day(91)), 1),
    ]


def test_alerts_are_emitted_exactly_once_and_never_updated(table, feed, tmp_path):
    git_refs = table(
        "git_refs",
        [
            make_ref("tag", "BID-1", "x"),
            make_ref("tag", "bid-2", "x"),
            make_ref("branch", "BID-3", "x"),
        ],
    )
    write_feed_file(feed, [commit("late", 9, "BID-1 BID-2")])
    assert collect_sorted_rows(
        commits.stream_alerts(feed, git_refs, str(tmp_path))
    ) == [(1, "BID-2", "BID", "late")]
    simulate_crash_before_last_commit(str(tmp_path))
    write_feed_file(
        feed, [commit("early", 1, "BID-2 BID-3"), commit("fork", 1, "BID-1", repo_id=2)]
    )
    assert collect_sorted_rows(
        commits.stream_alerts(feed, git_refs, str(tmp_path))
    ) == [
        (1, "BID-2", "BID", "late"),
        (1, "BID-3", "BID", "early"),
        (2, "BID-1", "BID", "fork"),
    ]


def test_alerts_cover_exactly_the_untagged_mentions(spark, awkward_dir):
    alerts_df = queries.stream_new_reference_alerts(spark, awkward_dir)
    tags_sql = (
        "SELECT repo_id, ref_name AS reference FROM git_refs WHERE ref_type = 'tag'"
    )
    untagged_sql = f"FROM ({load_statement('commit_mentions')}) ANTI JOIN ({tags_sql}) USING (repo_id, reference)"
    assert_matches_sql(
        alerts_df.drop("hash"),
        f"SELECT DISTINCT repo_id, reference, reftype {untagged_sql}",
        awkward_dir,
    )
    assert set(collect_sorted_rows(alerts_df)) <= set(
        run_sql(
            f"SELECT repo_id, reference, reftype, hash {untagged_sql}", awkward_dir
        )[1]
    )


def test_current_modules_reflect_latest_valid_catalog(catalog_feed, tmp_path):
    def ingest_catalogs(*catalog_rows: dict) -> list[tuple]:
        write_feed_file(catalog_feed, list(catalog_rows))
        return collect_sorted_rows(
            catalogs.stream_current_modules(catalog_feed, str(tmp_path)),
            "module_key",
            "ids",
        )

    assert ingest_catalogs(
        make_catalog(1, 1, {"a": module("bid-1"), "b": module()})
    ) == [("a", ["BID-1"]), ("b", [])]
    newer_catalog = make_catalog(2, 5, {"a": module("BID-2"), "c": module()})
    assert ingest_catalogs(newer_catalog, make_catalog(3, 6, "<html>")) == [
        ("a", ["BID-2"]),
        ("c", []),
    ]
    simulate_crash_before_last_commit(str(tmp_path))
    assert ingest_catalogs(make_catalog(4, 5, {})) == []
    assert ingest_catalogs(make_catalog(5, 4, {"late": module()})) == []
    assert collect_sorted_rows(
        catalogs.get_quarantine_table(catalog_feed, str(tmp_path)).read(), "json_text"
    ) == [("<html>",)]


def test_module_matches_are_independent_of_arrival_order(
    awkward_dir, feed, catalog_feed, tmp_path
):
    write_feed_file(feed, TABLES["commits"][:200])
    write_feed_file(catalog_feed, TABLES["module_catalogs"][:1])
    catalogs.stream_module_matches(feed, catalog_feed, str(tmp_path))
    simulate_crash_before_last_commit(str(tmp_path))
    write_feed_file(feed, TABLES["commits"][150:])
    write_feed_file(catalog_feed, TABLES["module_catalogs"])
    matches_df = catalogs.stream_module_matches(feed, catalog_feed, str(tmp_path))
    assert_matches_sql(
        matches_df, load_statement("stream_commit_module_matches"), awkward_dir
    )


def test_stream_static_join_is_salted_when_table_is_too_large_to_broadcast(
    spark, awkward_dir, feed, tmp_path
):
    write_feed_file(feed, TABLES["commits"])
    repos = read_table(spark, awkward_dir, "repos")
    joined_df = join_static(
        feed.read(), repos, "repo_id", spread_by="hash", broadcast_rows=0
    ).select("hash", "clone_url")
    expected_sql = "SELECT hash, clone_url FROM commits JOIN repos USING (repo_id)"
    assert_matches_sql(
        commits.append_rows(joined_df, feed, str(tmp_path)), expected_sql, awkward_dir
    )


def test_live_table_compacts_batches_and_ignores_uncommitted_writes(spark, tmp_path):
    output_folder = OutputFolder(spark, str(tmp_path))
    live_table = LiveTable(
        output_folder,
        StructType().add("key", "long").add("batch", "integer"),
        ["key"],
        fold_after=3,
    )
    for batch_id in range(5):
        live_table.replace(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id AS key", f"{batch_id} AS batch"
            ),
            batch_id,
        )
    with pytest.raises(Exception, match="lost executor"):
        live_table.replace(
            spark.range(9).selectExpr(
                "id AS key", "if(id < 8, 5, raise_error('lost executor')) AS batch"
            ),
            5,
        )
    assert collect_sorted_rows(live_table.read()) == [
        (0, 0),
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
        (5, 4),
    ]
    assert len(output_folder.superseded_runs()) == 3


def test_replay_streams_multi_file_table_in_place(spark, tmp_path):
    source_feed = Feed(spark, str(tmp_path / "commits.parquet"))
    Path(source_feed.folder).mkdir()
    for i in range(6):
        write_feed_file(source_feed, [commit(str(i), i)])
    replay_feed = replay_table(spark, str(tmp_path), "commits")
    assert (replay_feed.folder, replay_feed.files_per_batch) == (source_feed.folder, 2)


def test_state_partitions_above_core_count_scale_with_sqrt_of_row_count(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(feeds, "_ROWS_PER_STATE_PARTITION", 1)
    num_partitions = spark.sparkContext.defaultParallelism + 3
    data_dir = made_up.write_tables(
        tmp_path,
        commits=[commit(str(i), 0) for i in range(num_partitions * num_partitions)],
    )
    with settings(
        {"spark.sql.shuffle.partitions": str(num_partitions * num_partitions)}
    ):
        assert (
            replay_table(spark, data_dir, "commits").state_partitions == num_partitions
        )
