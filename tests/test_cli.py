"""End-to-end CLI tests, from raw files to exports. All input is synthetic."""

import json
from pathlib import Path

import pyarrow.parquet as pq

from flawtrail.cli import main
from flawtrail.plans.catalog import all_queries
from flawtrail.sinks.output_folder import OutputFolder
from tests.compare import collect_sorted_rows
from tests.made_up import (
    make_arrow_table,
    commit,
    module,
    make_ref,
    make_repo,
    write_tables,
)


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_converts_updates_and_rolls_up_legacy_history(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "out"
    legacy_dir = tmp_path / "old"
    (data_dir / "commits.parquet").mkdir(parents=True)
    legacy_dir.mkdir()
    commits = make_arrow_table("commits", [commit("new", 5, "CVE-2020-1 BID-2")])
    pq.write_table(commits, data_dir / "commits.parquet" / "0.parquet")
    (tmp_path / "sources.jsonl").write_text(json.dumps(make_repo(1)))
    legacy_record = {
        "hash": "old",
        "reference": "CVE-2020-1",
        "project_name": "kit",
        "author_date": "2020-01-01T00:00:00Z",
    }
    (legacy_dir / "vul_sightings_1.json").write_text(json.dumps([legacy_record]))

    for command in (
        f"convert sources {tmp_path}/sources.jsonl --data {data_dir}",
        f"convert history {legacy_dir} --data {data_dir}",
        f"update --data {data_dir} --output {output_dir} --tags earliest",
        f"rollup --history {output_dir} --output {output_dir}",
        f"query commit_mentions --data {data_dir} --output {output_dir}",
        f"stream sightings --data {data_dir} --output {tmp_path}/live",
    ):
        main(command.split())

    output_folder = OutputFolder(spark, str(output_dir))
    assert collect_sorted_rows(
        output_folder.read_table("rollup"), "reference", "hash"
    ) == [("BID-2", "new"), ("CVE-2020-1", "old")]
    assert output_folder.read_table("commit_mentions").count() == 2
    assert spark.read.parquet(f"{tmp_path}/live/table").count() == 2


def test_mines_journals_remines_and_publishes_deliveries(spark, tmp_path, out, capsys):
    data_dir = write_tables(
        tmp_path, repos=[make_repo(1)], commits=[commit("a", 0, "BID-1")]
    )
    landing_dir = tmp_path / "arrived"
    (landing_dir / "delivery=7").mkdir(parents=True)
    pq.write_table(
        pq.read_table(f"{data_dir}/commits.parquet"),
        landing_dir / "delivery=7" / "0.parquet",
    )
    for command in (
        f"deliveries {landing_dir}",
        "remine",
        "tag",
        f"publish --history {out.root}",
    ):
        main(f"{command} --data {data_dir} --output {out.root}".split())
    capsys.readouterr()
    main(f"journal --rows 1 --output {out.root}".split())
    assert "|2|7|0|1|1|1|0|1|1|1|0|" in capsys.readouterr().out.replace(" ", "")
    main(f"locate arrays --output {out.root}".split())
    published_rows = json.loads(
        Path(capsys.readouterr().out.strip(), "vul_sightings_1.json").read_text()
    )
    assert [row["reference"] for row in published_rows] == ["BID-1"]


def test_migrates_legacy_installation_and_locates_exports(spark, tmp_path, out, capsys):
    data_dir = tmp_path / "data"
    legacy_dir = tmp_path / "old"
    catalog_dir = tmp_path / "fetched"
    for folder in (data_dir, legacy_dir, catalog_dir):
        folder.mkdir()
    commits = [
        commit("marked", 0, "BID-1"),
        commit("new", 5, "CVE-2020-1", parents=["marked"]),
    ]
    for name, rows in {
        "repos": [make_repo(1)],
        "commits": commits,
        "git_refs": [make_ref("tag", "last_run", "marked")],
    }.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")
    (legacy_dir / "vul_sightings_1.json").write_text(
        json.dumps({"hash": "old", "reference": "BID-9"})
    )
    (catalog_dir / "modules.json").write_text(
        json.dumps({"a": module("CVE-2020-2", mod_time="2022-01-06 00:00:00 +0000")})
    )

    for _ in range(2):
        main(f"convert catalogs {catalog_dir} --data {data_dir}".split())
    for command in (
        f"restore {legacy_dir}",
        "seed update",
        "update",
        "digest --as-of 2022-01-07 --days 1",
    ):
        main(f"{command} --data {data_dir} --output {out.root}".split())
    digest = collect_sorted_rows(
        out.read_table("cve_digest"), "reference", "recent_commits", "recent_modules"
    )
    assert digest == [("CVE-2020-1", 1, 0), ("CVE-2020-2", 0, 1)]
    assert OutputFolder(spark, str(data_dir)).read_table("module_catalogs").count() == 1

    capsys.readouterr()
    main(f"locate json --output {out.root}".split())
    assert collect_sorted_rows(
        spark.read.json(capsys.readouterr().out.split()), "hash"
    ) == [("new",), ("old",)]
    main(f"locate obsolete --output {out.root}".split())
    assert (
        f"{out.root}/run-00000001/history_json/name=vul_sightings_1"
        in capsys.readouterr().out.split()
    )
