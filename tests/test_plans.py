"""Tests for physical plan properties that determine performance at scale."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from flawtrail import storage
from flawtrail.operators.diffs import changed_lines
from flawtrail.operators.ledger import Batch
from flawtrail.operators.mining import occurrences
from flawtrail.plans.catalog import all_queries
from flawtrail.sources.tables import read_table, read_tables

QUERIES = all_queries()


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def plan_of(spark, awkward_dir, settings):
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        yield lambda name: get_final_plan(QUERIES[name](spark, awkward_dir))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("extract_ids", 1),
        ("commit_mentions", 1),
        ("commit_id_sets", 1),
        ("first_sighting", 2),
        ("patch_log_file_mentions", 1),
        ("module_records", 0),
        ("load_stored_sightings", 0),
    ],
)
def test_core_queries_scan_once_without_python_udfs(plan_of, name, shuffles):
    plan = plan_of(name)
    assert plan.count("FileScan") == 1
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    "name", ["commit_mentions", "commit_id_sets", "file_first_seen", "review_sample"]
)
def test_mining_reads_added_lines_once_and_prunes_deleted_lines(plan_of, name):
    read_schemas = "".join(re.findall("ReadSchema: .*", plan_of(name)))
    assert read_schemas.count("added:") == 1
    assert "deleted:" not in read_schemas


def test_incremental_run_pushes_down_exported_at_filter(spark, awkward_dir, settings):
    batch = Batch.unprocessed(
        *read_tables(spark, awkward_dir, "commits", "scan_ledger")
    )
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(occurrences(batch.commits_to_search()))
    assert re.search(r"PushedFilters: \[[^]]*GreaterThanOrEqual\(exported_at", plan)
    assert "Exchange hashpartitioning" not in plan


def test_changed_lines_avoids_shuffle_for_non_duplicate_commits(spark, awkward_dir):
    plan = get_final_plan(changed_lines(read_table(spark, awkward_dir, "commits")))
    plan_above_first_scan = plan.split("FileScan")[0]
    assert (
        "LeftAnti" in plan_above_first_scan and "Exchange" not in plan_above_first_scan
    )
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_catalog_is_parsed_once(plan_of):
    assert plan_of("module_records").count("from_json") == 1


@pytest.mark.parametrize("name", ["top_references", "review_sample"])
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


def test_scratch_tables_use_configured_shared_folder():
    def make_stub_session(checkpoint_dir: str | None) -> SimpleNamespace:
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={storage.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
        )

    assert (
        storage.get_shared_folder(make_stub_session("hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session(None))


def test_scratch_tables_are_deleted_on_scope_exit_or_next_iteration(spark):
    def get_first_input_file(df) -> Path:
        return Path(df.inputFiles()[0].removeprefix("file://"))

    state = storage.IterationState()
    initial_df = state.store(spark.range(3))
    with storage.scratch_scope(spark):
        scoped_file = get_first_input_file(storage.materialize(initial_df))
    assert get_first_input_file(initial_df).exists() and not scoped_file.exists()
    assert state.store(initial_df.where("id > 0")).count() == 2
    assert not get_first_input_file(initial_df).exists()
