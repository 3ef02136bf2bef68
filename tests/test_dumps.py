"""Test Git dump ingestion against a naive line parser and a sequential replay. The dumps built here are synthetic."""

import re
from collections import Counter
from datetime import UTC, datetime
from itertools import groupby
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from flawtrail.jobs import dumps
from flawtrail.jobs.sightings import list_export_paths
from flawtrail.plans.statements import load_statement
from flawtrail.sinks.output_folder import OutputFolder
from flawtrail.sources.schemas import DUMPED_COMMITS
from flawtrail.streaming.dumps import get_state_folder, stream_dumps
from flawtrail.streaming.feeds import Feed
from flawtrail.streaming.live_table import read_stream_table
from tests.compare import collect_sorted_rows, run_sql
from tests.made_up import make_arrow_table, day, make_repo, sha, write_tables
from tests.test_streams import simulate_crash_before_last_commit, write_feed_file


def naive_unquote_path(text: str) -> str:
    return (
        text[1:-1].encode().decode("unicode_escape").encode("latin-1").decode()
        if text.startswith('"')
        else text
    )


def naive_parse_modifications(lines: list[str]) -> list[dict]:
    changes, line_numbers = [], None
    for line in lines:
        if diff_header := re.fullmatch(
            r'diff --git ("?)a/(.*) \1b/\2', line
        ) or re.match("diff --git ()()", line):
            path = naive_unquote_path(diff_header[1] + diff_header[2])
            line_numbers = None
            changes.append(
                {
                    "old_path": path,
                    "new_path": path,
                    "change_type": "MODIFY",
                    "added": [],
                    "deleted": [],
                }
            )
        elif hunk := re.match(r"@@ -(\d+)\S* \+(\d+)", line):
            line_numbers = {"deleted": int(hunk[1]), "added": int(hunk[2])}
        elif line_numbers:
            for side, prefix in (("added", "+"), ("deleted", "-")):
                if line.startswith(prefix):
                    changes[-1][side].append(
                        {"line_no": line_numbers[side], "text": line[1:]}
                    )
                line_numbers[side] += line.startswith((prefix, " "))
        elif line.startswith("new file mode"):
            changes[-1] |= {"change_type": "ADD", "old_path": None}
        elif line.startswith("deleted file mode"):
            changes[-1] |= {"change_type": "DELETE", "new_path": None}
        elif rename := re.match("rename (from|to) (.*)", line):
            changes[-1] |= {
                "change_type": "RENAME",
                "old_path" if rename[1] == "from" else "new_path": naive_unquote_path(
                    rename[2]
                ),
            }
    return changes


def naive_parse_entry(text: str) -> dict | None:
    header, _, body = text.partition("\n\n")
    first_line, *header = header.split("\n")
    commit_match = re.fullmatch(r"commit ([0-9a-f]{40})(?: \((.*)\))?", first_line)
    identity_matches = [
        re.fullmatch(r"(author|committer) (.*) <(.*)> (\d+) ([+-]\d{4})", line)
        for line in header
    ]
    if not commit_match or sum(map(bool, identity_matches)) != 2:
        return None
    parents = [line[7:] for line in header if line.startswith("parent ")]
    message_lines = re.split("(?m)^diff --git ", body)[0].split("\n")
    entry = {
        "hash": commit_match[1],
        "refs": re.split(", | -> ", commit_match[2] or ""),
    }
    entry |= {"parents": parents, "merge": len(parents) > 1}
    for role, name, email, epoch_seconds, utc_offset in (
        match.groups() for match in identity_matches if match
    ):
        entry |= {
            role: {"name": name, "email": email},
            f"{role}_date": datetime.fromtimestamp(int(epoch_seconds), UTC),
        }
        entry[f"{role}_timezone"] = -int(
            datetime.strptime(utc_offset, "%z").utcoffset().total_seconds()
        )
    msg = "\n".join(line[4:] for line in message_lines if line)
    return entry | {
        "msg": msg,
        "modifications": naive_parse_modifications(body.split("\n")),
    }


def find_reachable_commits(commits: dict[str, dict], tip: str | None) -> set[str]:
    visited, stack = set(), [tip]
    while stack:
        if (commit_hash := stack.pop()) in commits and commit_hash not in visited:
            visited.add(commit_hash)
            stack += commits[commit_hash]["parents"]
    return visited


def naive_replay(pages: list[dict]) -> tuple[list[dict], list[tuple]]:
    """Replay dumps in order; return all commits and a (repo_id, hash, dump_no) tuple for each time one is mined."""
    commits_by_repo, markers, mined = {}, {}, []
    pages = sorted(
        pages, key=lambda page: (page["repo_id"], page["dump_no"], page["page_no"])
    )
    for (repo_id, dump_no), dump_pages in groupby(
        pages, lambda page: (page["repo_id"], page["dump_no"])
    ):
        texts = [
            (page, text)
            for page in dump_pages
            for text in re.split("\n(?=commit )", f"\n{page['dump_text'] or ''}")[1:]
        ]
        entries = [
            (page, entry) for page, text in texts if (entry := naive_parse_entry(text))
        ]
        dump_commits, commits = {
            entry["hash"]: entry for _, entry in entries
        }, commits_by_repo.setdefault(repo_id, {})
        tips = [
            (ref, entry["hash"])
            for _, entry in entries
            for ref in entry.pop("refs")
            if ref
        ]
        refs = [
            (ref, tip, find_reachable_commits(dump_commits, tip)) for ref, tip in tips
        ]
        for page, entry in entries:
            containing_refs, path = {
                ref for ref, _, reachable in refs if entry["hash"] in reachable
            }, page["repo_path"].rstrip("/")
            metadata = {
                "repo_id": repo_id,
                "commit_seq": len(commits),
                "exported_at": page["dumped_at"],
            }
            metadata |= {
                "project_path": path,
                "project_name": path.split("/")[-1],
                "data_source": page["clone_url"],
            }
            metadata["branches"] = sorted(
                ref[11:] for ref in containing_refs if ref.startswith("refs/heads/")
            )
            commits.setdefault(
                entry["hash"],
                entry | metadata | {"in_main_branch": "HEAD" in containing_refs},
            )
        if heads := [tip for ref, tip, _ in refs if ref == "HEAD"]:
            batch = find_reachable_commits(commits, heads[-1]) - find_reachable_commits(
                commits, markers.get(repo_id)
            )
            mined += [(repo_id, commit_hash, dump_no) for commit_hash in batch]
            markers[repo_id] = heads[-1]
    return [
        row for commits in commits_by_repo.values() for row in commits.values()
    ], mined


@pytest.fixture
def pages(data_root) -> list[dict]:
    return make_arrow_table(
        "git_dumps", pq.read_table(f"{data_root}/sf0.01/git_dumps.parquet").to_pylist()
    ).to_pylist()


@pytest.mark.parametrize("calls", [1, 2])
def test_sample_dumps_match_naive_replay(table, pages, out, tmp_path, calls):
    if calls == 2:
        first_dump_by_repo = {
            page["repo_id"]: page["dump_no"]
            for page in sorted(pages, key=lambda page: -page["dump_no"])
        }
        initial_pages = [
            page
            for page in pages
            if first_dump_by_repo[page["repo_id"]] == page["dump_no"]
        ]
        dumps.refresh(table("git_dumps", initial_pages), out.root)
    assert_matches_replay(
        dumps.refresh(table("git_dumps", pages), out.root), out, pages, tmp_path
    )


def test_out_of_order_pages_match_replay_and_report_load_status(spark, pages, tmp_path):
    feed = Feed(spark, str(tmp_path / "pages"), "git_dumps", files_per_batch=1)
    output_dir = str(tmp_path / "live")
    Path(feed.folder).mkdir()
    shuffled_pages = Random(0).sample(pages, len(pages)) + pages[::7]
    write_feed_file(feed, shuffled_pages[: len(pages) // 2])
    stream_dumps(feed, output_dir)
    simulate_crash_before_last_commit(output_dir)
    write_feed_file(feed, shuffled_pages[len(pages) // 2 :])
    status_df = stream_dumps(feed, output_dir)
    state = OutputFolder(spark, get_state_folder(output_dir))
    history_df = dumps.mine_loaded_dumps(spark, state.root)
    assert_matches_replay(history_df, state, pages, tmp_path)

    delivery_counts = Counter(
        (page["repo_id"], page["dump_no"], page["page_no"], page["dump_text"])
        for page in shuffled_pages
    )
    mention_counts = Counter(collect_sorted_rows(history_df, "repo_id", "hash"))
    seen_keys = set()
    expected = []
    for (*page_key, text), delivery_count in sorted(delivery_counts.items()):
        entries = [
            naive_parse_entry(entry_text)
            for entry_text in re.split("\n(?=commit )", f"\n{text or ''}")[1:]
        ]
        new_keys, invalid_count = {
            (page_key[0], row["hash"]) for row in entries if row
        } - seen_keys, entries.count(None)
        seen_keys |= new_keys
        duplicate_count = len(entries) - invalid_count - len(new_keys)
        expected.append(
            (
                *page_key,
                delivery_count,
                invalid_count,
                len(new_keys),
                duplicate_count,
                sum(mention_counts[key] for key in new_keys),
            )
        )
    assert (
        collect_sorted_rows(status_df)
        == collect_sorted_rows(read_stream_table(spark, output_dir))
        == expected
    )
    assert (
        state.read_table("rejected_entries").count()
        == sum(row[4] for row in expected)
        > 0
    )


def assert_matches_replay(history_df, out, pages, tmp_path):
    commits, mined = naive_replay(pages)
    assert (
        out.read_table("commits", DUMPED_COMMITS)
        .orderBy("repo_id", "commit_seq")
        .toArrow()
        .to_pylist()
        == commits
    )
    mentions = run_sql(
        load_statement("commit_mentions"), write_tables(tmp_path, commits=commits)
    )[1]
    author_dates = {row["hash"]: row["author_date"] for row in commits}
    sightings = [
        (mention[:4], dump_no)
        for mention in mentions
        for *key, dump_no in mined
        if tuple(key) == mention[:2]
    ]
    expected = dict(sorted(sightings, key=lambda row: -row[1]))
    rows = collect_sorted_rows(
        history_df, "repo_id", "hash", "reference", "fpath", "dump_no"
    )
    assert (
        len(rows) == len(expected) > 0 and {row[:4]: row[4] for row in rows} == expected
    )
    by_ascending_priority = sorted(
        sightings,
        key=lambda row: (-row[1], author_dates[row[0][1]], row[0][1]),
        reverse=True,
    )
    expected_tags = {
        (repo_id, reference): commit_hash
        for (repo_id, commit_hash, reference, _), _ in by_ascending_priority
    }
    assert {
        row[:2]: row[2] for row in collect_sorted_rows(out.read_table("tags"))
    } == expected_tags


def entry(name: str, message: str, *parents: str, head: bool = False) -> str:
    lines = [
        f"commit {sha(name)}" + " (HEAD -> refs/heads/main)" * head,
        *(f"parent {sha(parent)}" for parent in parents),
    ]
    lines += ["author  <> 1 +0000", "committer Bo <bo@mail.example> 2 -0130"]
    return "\n".join([*lines, "", f"    {message}", "", ""])


def make_dump(dump_no: int, *entries: str, repo_id: int = 1) -> dict:
    source = {
        "repo_id": repo_id,
        "repo_path": "/clones/kit//",
        "clone_url": "https://forge.example/kit.git",
    }
    return {
        **source,
        "dump_no": dump_no,
        "page_no": 0,
        "dumped_at": day(dump_no),
        "dump_text": "".join(entries) or None,
    }


def test_refresh_handles_crash_and_force_push_and_skips_unchanged_exports(
    spark, table, out, stopped_at
):
    truncated_entry = f"commit {sha('broken')}\nauthor Ad"
    pages = [
        make_dump(
            1,
            entry("a", "BID-1"),
            entry("side", "BID-7", "a"),
            entry("b", "BID-2", "a", head=True),
            truncated_entry,
        ),
        make_dump(1, entry("q", "BID-5", head=True), repo_id=2),
    ]
    dumps.refresh(table("git_dumps", pages * 2), out.root)
    unchanged_export_path = dict(
        collect_sorted_rows(list_export_paths(spark, out.root))
    )["vul_sightings_2"]
    pages += [
        make_dump(2),
        make_dump(3, entry("c", "BID-2", "a", head=True)),
        make_dump(5, entry("b", "BID-2", "a", head=True)),
    ]
    pages += [make_dump(2, entry("r", "Tidy up", "q", head=True), repo_id=2)]
    pages[0] = make_dump(1, entry("never read again", "BID-9", head=True))

    def refresh():
        return dumps.refresh(table("git_dumps", pages), out.root)

    assert "history" in stopped_at("markers", refresh)
    mined = collect_sorted_rows(
        refresh().filter("repo_id = 1"), "dump_no", "reference", "hash"
    )
    assert mined == [
        (1, "BID-1", sha("a")),
        (1, "BID-2", sha("b")),
        (3, "BID-2", sha("c")),
    ]
    assert collect_sorted_rows(
        out.read_table("tags").filter("ref_name = 'BID-2'"), "hash"
    ) == [(sha("b"),)]
    assert collect_sorted_rows(out.read_table("markers")) == [
        (1, 5, sha("b")),
        (2, 2, sha("r")),
    ]
    assert collect_sorted_rows(out.read_table("rejected_entries"), "rejected_text") == [
        (truncated_entry,)
    ]
    assert (
        dict(collect_sorted_rows(list_export_paths(spark, out.root)))["vul_sightings_2"]
        == unchanged_export_path
    )
    assert refresh().count() == 4
    assert out.last_run().outputs() == {"markers"}


def test_late_page_that_moves_head_retracts_earlier_sightings(spark, table, out):
    early_page = make_dump(
        1, entry("b", "BID-2", "a", head=True), entry("a", "BID-1")
    ) | {"page_no": 5}
    assert collect_sorted_rows(
        dumps.refresh(table("git_dumps", [early_page]), out.root), "reference"
    ) == [("BID-2",)]
    late_pages = [
        make_dump(1, entry("a", "BID-1")),
        make_dump(1, entry("z", "Start afresh", head=True)) | {"page_no": 9},
    ]
    assert dumps.refresh(table("git_dumps", late_pages), out.root).isEmpty()
    assert (
        out.read_table("tags").isEmpty()
        and list_export_paths(spark, out.root).isEmpty()
    )
    assert collect_sorted_rows(out.read_table("commits"), "commit_seq", "hash") == [
        *enumerate(map(sha, "abz"))
    ]
    status_rows = collect_sorted_rows(
        dumps.get_page_load_status(spark, out.root),
        "page_no",
        "new_commits",
        "repeated_entries",
    )
    assert status_rows == [(0, 1, 0), (5, 1, 1), (9, 1, 0)]


def test_reloads_partially_written_dump_file_then_skips_it_when_unchanged(
    spark, table, settings, out, tmp_path
):
    log_path = tmp_path / "logs" / "1.1.log"
    repos_df = table("repos", [make_repo(1)])
    text = "".join(
        entry(str(seq), f"BID-{seq}00", str(seq - 1), head=seq == 7) for seq in range(8)
    )
    log_path.parent.mkdir()
    log_path.write_text(text[: text.index("BID-400") + 5])
    dumps.load_dump_files(spark, str(log_path.parent), repos_df, out.root)
    log_path.write_text(text)
    with settings(
        {
            "spark.sql.files.maxPartitionBytes": "400",
            "spark.sql.files.openCostInBytes": "1",
        }
    ):
        dumps.load_dump_files(spark, str(log_path.parent), repos_df, out.root)
    loaded_rows = collect_sorted_rows(
        out.read_table("commits"), "commit_seq", "msg", "in_main_branch"
    )
    assert loaded_rows == [(seq, f"BID-{seq}00", True) for seq in range(8)]
    last_run_no = out.last_run().number
    dumps.load_dump_files(spark, str(log_path.parent), repos_df, out.root)
    assert out.last_run().number == last_run_no


def test_stream_exports_once_after_all_batches_and_recovers_missed_export(
    spark, tmp_path, monkeypatch
):
    feed = Feed(spark, str(tmp_path / "pages"), "git_dumps", files_per_batch=1)
    output_dir = str(tmp_path / "out")
    Path(feed.folder).mkdir()
    identity_headers = "author Ada <ada@mail.example> 1 +0000\ncommitter Ada <ada@mail.example> 1 +0000"
    for dump_no in (1, 2):
        text = f"commit {sha(str(dump_no))} (HEAD -> refs/heads/main)\n{identity_headers}\n\n    Fix BID-{dump_no}\n"
        row = {
            **make_repo(1),
            "dump_no": dump_no,
            "page_no": 0,
            "dumped_at": day(dump_no),
            "dump_text": text,
        }
        pq.write_table(
            make_arrow_table("git_dumps", [row]), f"{feed.folder}/{dump_no}.parquet"
        )
    with monkeypatch.context() as patch:
        patch.setattr(dumps, "renew_exports", lambda *_: None)
        stream_dumps(feed, output_dir)
    for _ in range(2):
        assert collect_sorted_rows(
            stream_dumps(feed, output_dir), "dump_no", "sightings"
        ) == [(1, 1), (2, 1)]
        (part_file,) = Path(get_state_folder(output_dir)).glob(
            "run-*/history_json*/name=*/part-*"
        )
        assert sorted(re.findall('"reference":"(.*?)"', part_file.read_text())) == [
            "BID-1",
            "BID-2",
        ]
