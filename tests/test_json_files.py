"""Tests for reading and writing large JSON files. All records, including the corrupted ones, are synthetic."""

import csv
import json
from pathlib import Path
from random import Random

import pytest

from flawtrail.cli import main
from flawtrail.jobs import history_arrays, ingest, sightings
from flawtrail.operators import catalogs, history, mining
from flawtrail.plans.history.queries import publish_history_arrays
from flawtrail.plans.statements import load_statement
from flawtrail.sources import json_records
from flawtrail.sources.catalog_files import read_catalog_files
from flawtrail.sources.history_files import scan_history_files
from flawtrail.sources.tables import read_tables
from tests.compare import assert_matches_sql, collect_sorted_rows
from tests.made_up import commit, module, make_repo
from tests.test_jobs import is_ordered, read_json_rows

SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1500",
    "spark.sql.files.openCostInBytes": "1",
}


def make_edge_case_records(count: int) -> list[dict]:
    """Generate records whose strings contain JSON syntax. The record at index 7 spans several input splits."""
    rng = Random(count)
    tokens = ['"', "\\", "{", "}", "},\n  {", "[", "]", '\\"', "größe 🙂", " "]
    lengths = [3000 if number == 7 else rng.randrange(12) for number in range(count)]
    return [
        {
            "msg": "".join(rng.choices(tokens, k=length)),
            "extra": {"a": [{}, {"b": "}"}]},
        }
        for length in lengths
    ]


def test_json_array_is_split_into_records_across_tasks(spark, settings, tmp_path):
    records = make_edge_case_records(150)
    file_contents = {
        "flat": json.dumps(records),
        "indented": json.dumps(records, indent=2, ensure_ascii=False) + "\r\n",
    }
    file_contents["lines"] = "\n".join(map(json.dumps, records))
    for name, text in file_contents.items():
        (tmp_path / f"{name}.json").write_bytes(
            text.encode("utf-8-sig" if name == "indented" else "utf-8")
        )
    with settings(SMALL_SPLIT_SETTINGS):
        fragments = spark.read.text(str(tmp_path), lineSep=json_records.RECORD_END)
        assert fragments.selectExpr("spark_partition_id()").distinct().count() > 30
        split_rows = json_records.split_records(fragments).orderBy("position").collect()
    for name, text in file_contents.items():
        file_rows = [
            row for row in split_rows if row.file_path.endswith(f"/{name}.json")
        ]
        assert "".join(row.text for row in file_rows) == text
        assert [json.loads(row.text.lstrip("[,")) for row in file_rows[:150]] == records
        assert [
            index for index, row in enumerate(file_rows) if row.is_first or row.is_last
        ] == [0, len(file_rows) - 1]


def test_file_validation_matches_json_parser_under_random_corruption(
    spark, settings, tmp_path
):
    rng = Random(1)
    text = json.dumps(make_edge_case_records(6) * 3, indent=1)
    expected_counts = {}
    syntax_offsets = [offset for offset, char in enumerate(text) if char in '"\\{}[],']
    for number, offset in enumerate(
        [syntax_offsets[0], syntax_offsets[-1], *rng.sample(syntax_offsets, 24)]
    ):
        corrupted_text = (
            text[:offset]
            + rng.choice(["", text[offset] * 2, '"', "}"])
            + text[offset + 1 :]
        )
        (tmp_path / f"{number}.json").write_text(corrupted_text)
        try:
            expected_counts[f"{number}.json"] = len(json.loads(corrupted_text))
        except ValueError:
            expected_counts[f"{number}.json"] = None
    with settings(SMALL_SPLIT_SETTINGS):
        stored, rejected = scan_history_files(spark, str(tmp_path))
    actual_counts = (
        stored.groupBy("file_name")
        .count()
        .union(rejected.selectExpr("file_name", "NULL"))
    )
    assert collect_sorted_rows(actual_counts) == sorted(expected_counts.items())
    assert 0 < rejected.count() < len(expected_counts)


def test_oversized_record_is_rejected_without_reassembly(
    spark, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(json_records, "LONGEST_RECORD", 2000)
    (tmp_path / "lost quote.json").write_text(
        json.dumps([{"msg": "x"}] * 500).replace('"', "", 1)
    )
    with settings(SMALL_SPLIT_SETTINGS):
        records = json_records.split_records(
            spark.read.text(str(tmp_path), lineSep=json_records.RECORD_END)
        )
    assert collect_sorted_rows(records, "text") == [(None,)]


def test_paged_catalog_read_matches_whole_file_read(spark, settings, tmp_path, out):
    records = [
        json.dumps(module(description=record["msg"], **record))
        for record in make_edge_case_records(50)
    ]
    text = (
        "{"
        + ",\n".join(
            f'"{number % 40}}}": {record}' for number, record in enumerate(records)
        )
        + "}"
    )
    file_contents = {
        "sound": text,
        "spaced": f"\n{text} \n",
        "empty": "{" + " " * 5000 + "}",
        "small": '{"a": {}}',
    }
    file_contents |= {
        "cut": text[:-1],
        "twice": text * 2,
        "tail": f"{text}x",
        "list": f"[{text}]",
        "comma": f"{text[:-1]},}}",
    }
    for repo_id, content in enumerate(file_contents.values()):
        (tmp_path / "in" / f"repo_id={repo_id}").mkdir(parents=True)
        (tmp_path / "in" / f"repo_id={repo_id}" / "modules.json").write_text(content)
    unpaged_df = read_catalog_files(spark, f"{tmp_path}/in")
    with settings(
        {**SMALL_SPLIT_SETTINGS, "spark.sql.files.maxPartitionBytes": "5000"}
    ):
        paged_df = ingest.add_catalogs(
            read_catalog_files(spark, f"{tmp_path}/in", page_bytes=4000), out.root
        )
    assert paged_df.filter("repo_id = 0").count() > 4
    for operator in (catalogs.module_records, catalogs.catalog_problems):
        assert (
            collect_sorted_rows(operator(paged_df))
            == collect_sorted_rows(operator(unpaged_df))
            != []
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_published_arrays_match_updated_history(spark, data_root, awkward_dir, tables):
    data_dir = awkward_dir if tables == "awkward" else f"{data_root}/sf0.01"
    published = publish_history_arrays(spark, data_dir)
    assert_matches_sql(
        published.drop("file_name", "position"),
        load_statement("published_objects"),
        data_dir,
    )
    rows = collect_sorted_rows(published, "repo_id", "position", "author_date")
    for repo_id in {row[0] for row in rows}:
        _, positions, timestamps = zip(*(row for row in rows if row[0] == repo_id))
        assert positions == tuple(range(1, len(positions) + 1)) and is_ordered(
            list(timestamps)
        )


def test_part_files_are_standalone_json_match_csv_and_restore_history(
    spark, awkward_dir, out, tmp_path
):
    repos, commits, stored = read_tables(
        spark, awkward_dir, "repos", "commits", "stored_sightings"
    )
    whole_seconds_filter = "coalesce(unix_micros(committer_date) % 1000000, 0) = 0"
    history_df = history.merge_sightings(
        mining.sightings(commits, repos), history.get_source_history(stored, repos)
    )
    history_df = history_df.filter(whole_seconds_filter)
    export_paths = dict(
        collect_sorted_rows(
            history_arrays.publish_arrays(repos, history_df, out.root, 100),
            "repo_id",
            "path",
        )
    )
    assert {path.name for path in Path(export_paths[908]).iterdir()} == {
        "vul_sightings_908.csv",
        "vul_sightings_908.json",
    }
    parts, all_rows = sorted(Path(export_paths[1]).glob("*.json")), []
    assert [part.name for part in parts[:2]] == [
        f"vul_sightings_1.part-00000{number}.json" for number in (1, 2)
    ]
    for part in parts:
        json_rows = json.loads(part.read_bytes())
        assert (
            part.read_bytes().decode()
            == json.dumps(json_rows, indent=2, ensure_ascii=False) + "\n"
        )
        with part.with_suffix(".csv").open(encoding="utf-8", newline="") as csv_file:
            csv_rows = list(csv.DictReader(csv_file))
        assert list(json_rows[0]) == list(csv_rows[0]) == history_arrays.FIELDS
        for column in ("msg", "author_date", "author_name", "reference"):
            assert [row[column] for row in csv_rows] == [
                row[column] or "" for row in json_rows
            ]
        assert [json.loads(row["branches"] or "null") for row in csv_rows] == [
            row["branches"] for row in json_rows
        ]
        all_rows += json_rows
    assert len(all_rows) == history_df.filter("repo_id = 1").count() and is_ordered(
        [row["author_date"] for row in all_rows]
    )
    assert collect_sorted_rows(
        sightings.restore(repos, out.root, str(tmp_path / "restored"))
    ) == collect_sorted_rows(history_df)


def test_republishing_excludes_obsolete_files_and_preserves_other_files(
    spark, table, out, stopped_at
):
    def publish(repo_ids: list[int], *commits: dict) -> dict[int, str]:
        repos = table("repos", [make_repo(repo_id) for repo_id in repo_ids])
        sightings_df = mining.sightings(table("commits", list(commits)), repos)
        return dict(
            collect_sorted_rows(
                history_arrays.publish_arrays(
                    repos, sightings_df, out.root, rows_per_array=1
                ),
                "repo_id",
                "path",
            )
        )

    other_commits = [
        commit("x", 0, f"BID-{repo_id}", repo_id=repo_id) for repo_id in (2, 3, 4)
    ]
    initial_paths = publish([1, 2, 3, 4], commit("a", 0, "BID-8 BID-9"), *other_commits)
    Path(out.root, "notes.txt").write_text("stays")
    stopped_at("history_arrays", lambda: publish([1], commit("a", 0, "BID-7")))
    updated_paths = publish([1, 2, 3], commit("a", 0, "BID-1"), other_commits[0])
    assert {
        repo_id: path == initial_paths[repo_id]
        for repo_id, path in updated_paths.items()
    } == {1: False, 2: True, 4: True}
    assert collect_sorted_rows(
        scan_history_files(spark, out.root)[0], "file_name", "reference"
    ) == [(f"vul_sightings_{repo_id}.json", f"BID-{repo_id}") for repo_id in (1, 2, 4)]
    assert {initial_paths[1], initial_paths[3]} <= set(out.obsolete_paths()) and Path(
        out.root, "notes.txt"
    ).exists()


def test_log_and_module_jobs_export_same_records_with_arrays_flag(
    spark, awkward_dir, out
):
    def run_export(command: str, output_name: str) -> Path:
        main([*command.split(), "--data", awkward_dir, "--output", out.root])
        return Path(out.current(output_name))

    for command, output_name, stem in (
        ("patch-logs", "log_json", "parsed-kit"),
        ("modules", "module_json", "1"),
    ):
        jsonl_rows = read_json_rows(run_export(command, output_name) / f"name={stem}")
        array_rows = json.loads(
            (
                run_export(f"{command} --arrays", output_name) / f"{stem}.json"
            ).read_bytes()
        )
        assert sorted(array_rows, key=repr) == sorted(jsonl_rows, key=repr) != []


def test_publishing_shuffles_history_only_for_row_numbering_and_file_partitioning(
    spark, table, out, tmp_path, shuffled
):
    repos = table("repos", [make_repo(repo_id) for repo_id in range(40)])
    commits = [commit(str(seq), seq, "BID-1", repo_id=seq % 40) for seq in range(200)]
    mining.sightings(table("commits", commits), repos).write.parquet(
        str(tmp_path / "history")
    )
    history_arrays.publish_arrays(
        repos, spark.read.parquet(str(tmp_path / "history")), out.root
    )
    assert shuffled.count(200) == 2
    positions = collect_sorted_rows(
        history_arrays.read_arrays(spark, out.root),
        "repo_id",
        "position",
        "author_date",
    )
    assert [row[:2] for row in positions] == [
        (repo_id, position) for repo_id in range(40) for position in range(1, 6)
    ]
