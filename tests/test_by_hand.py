"""Test queries against hand-computed results, covering ties, nulls, forks and duplicates. All input is synthetic."""

from datetime import date

import pytest

from flawtrail.operators import mining
from flawtrail.plans.catalog import all_queries
from tests.compare import collect_sorted_rows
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


@pytest.fixture
def result(spark, tmp_path):
    return lambda query_name, **tables: collect_sorted_rows(
        all_queries()[query_name](spark, write_tables(tmp_path, **tables))
    )


def day_without_timezone(offset: float):
    return strip_timezone(day(offset))


def forked(row: dict, repo_id: int) -> dict:
    return {**row, "repo_id": repo_id}


def test_run_metrics(result):
    scanned = commit("done", 0, "BID-1")
    new = commit("new", 1, "BID-2", change("x.c", ["BID-2"]))
    stored = [
        record(1, scanned, "BID-1"),
        record(2, scanned, "BID-1"),
        record(3, new, "BID-2"),
    ]
    stored.append(record(4, new, "BID-9", file_name="scratch.json"))
    commits = [scanned, scanned, new, new, commit("plain", 2), forked(new, 3)]
    rows = result(
        "run_metrics",
        repos=[make_repo(1), make_repo(2)],
        commits=commits,
        scan_ledger=[scanned],
        stored_sightings=stored,
    )
    assert rows == [(1, 1, 2, 1, 2, 3, 3), (2, 0, 0, 0, 0, 0, 0)]


def test_advisory_links(table):
    links = {
        "http://www.securityfocus.com/bid/3": "BID-3",
        "https://www.kb.cert.org/vuls/id/912/": "VU#912",
        "https://bugs.chromium.org/p/project-zero/issues/detail?id=7&q=": "GPZ-7",
        "https://code.google.com/p/google-security-research/issues/detail?id=8": "GPZ-8",
    }
    commit_row = commit(
        "a",
        0,
        "BID-4, see SecurityFocus.com/bid/5 or other.example/bid/6",
        change("x.c", [*links] * 2),
    )
    links_df = mining.extract_advisory_links(
        mining.explode_search_texts(
            table("commits", [commit_row] * 2), *mining.COMMIT_KEY
        )
    )
    file_mentions = [(1, "a", "x.c", reference) for reference in sorted(links.values())]
    assert collect_sorted_rows(links_df) == [
        (1, "a", "COMMIT_MSG", "BID-5"),
        *file_mentions,
    ]


def test_exploit_availability_curve(result):
    commits = [
        commit("a", 0, "CVE-2020-1 CVE-2020-2 BID-1"),
        commit("b", 6, "CVE-2020-1 CVE-2020-3 CVE-2020-4"),
    ]
    catalogs = [
        make_catalog(1, 5, {"m": module("CVE-2020-1", "CVE-2020-3")}),
        make_catalog(2, 9.9, {}),
        make_catalog(3, 50, "<html>"),
    ]
    commits.append(commit("after the last readable fetch", 10, "CVE-2020-5"))
    steps = [
        (0, 4, 1, 0, 0.25),
        (3, 3, 0, 1, 0.25),
        (5, 2, 1, 0, 0.625),
        (9, 1, 0, 1, 0.625),
    ]
    rows = result(
        "exploit_availability_curve", commits=commits, module_catalogs=catalogs
    )
    assert rows == [(cohort, *step) for cohort in ("2022", "all") for step in steps]


def test_history_reconcile(result):
    commit_row = commit("a", 0, "BID-1", change(None, ["BID-2"]))
    stored = [
        record(1, commit_row, "BID-2", None),
        record(2, commit_row, "BID-2", None),
        record(3, commit_row, "bid-1"),
    ]
    stored += [record(4, forked(commit_row, 2), "BID-1"), record(5, commit_row, None)]
    assert result(
        "history_reconcile", commits=[commit_row, commit_row], stored_sightings=stored
    ) == [
        (1, "a", "BID-1", "COMMIT_MSG", "missing", 0),
        (1, "a", "BID-2", None, "confirmed", 2),
        (1, "a", "bid-1", "COMMIT_MSG", "stale", 1),
        (2, "a", "BID-1", "COMMIT_MSG", "orphaned", 1),
    ]


def test_tag_audit(result):
    commits = [commit("b", 0, "BID-1"), commit("a", 0, "BID-1 BID-2")]
    tags = [
        ("bid-1", "b"),
        ("BID-1", "a"),
        ("BID-2", "gone"),
        ("BID-3", "a"),
        ("BID-1 x", "a"),
    ]
    git_refs = [
        *(make_ref("tag", *tag) for tag in tags),
        make_ref("branch", "BID-4", "a"),
        make_ref("tag", "BID-1", "a", 2),
    ]
    assert result("tag_audit", commits=commits, git_refs=git_refs) == [
        (1, "BID-1", "BID-1", "a", "a", "ok"),
        (1, "BID-2", "BID-2", "gone", "a", "dangling"),
        (1, "BID-3", "BID-3", "a", None, "not_mentioned"),
        (1, "bid-1", "BID-1", "b", "a", "not_first"),
        (2, "BID-1", "BID-1", "a", None, "dangling"),
    ]


def test_file_first_seen(result):
    deletion = change("gone.c", [], ["BID-3"], "DELETE")
    commits = [
        commit("b", 1, "BID-1", change("old.c")),
        commit(
            "a",
            1,
            None,
            change("new.c", kind="RENAME", old="old.c"),
            change(None),
            author_date=day(9),
        ),
        commit(
            "c", 2, None, change("new.c", ["BID-2"]), deletion, committer_date=day(0)
        ),
    ]
    assert result("file_first_seen", commits=commits) == [
        (1, "gone.c", "c", day_without_timezone(2), day_without_timezone(0), None),
        (
            1,
            "new.c",
            "a",
            day_without_timezone(9),
            day_without_timezone(1),
            day_without_timezone(0),
        ),
        (1, "old.c", "a", day_without_timezone(9), day_without_timezone(1), None),
    ]


def test_commit_id_sets(result):
    commit_row = commit(
        "a", 0, "bid-2 BID-10", change("x.c", ["BID-2", "cve_2020_1", None], ["BID-7"])
    )
    assert result(
        "commit_id_sets",
        commits=[commit_row, commit_row, commit("b", 1, None, modifications=None)],
    ) == [
        (
            1,
            "a",
            ["BID-10", "BID-2"],
            ["BID-10", "BID-2", "CVE-2020-1"],
            ["CVE-2020-1"],
        ),
        (1, "b", [], [], []),
    ]


def test_withdrawn_references(result):
    changes = [
        change("respelled.c", ["CVE-2020-1"], ["cve_2020_1"]),
        change("corrected.c", ["BID-3", "BID-20"], ["BID-1", "BID-2"]),
        change("gone.c", [], ["BID-4"], "DELETE"),
        change("target.c", ["BID-2"]),
    ]
    assert result(
        "withdrawn_references", commits=[commit("a", 0, "BID-4", *changes)] * 2
    ) == [
        (1, "a", "corrected.c", "BID-1", "replaced", ["BID-20", "BID-3"]),
        (1, "a", "corrected.c", "BID-2", "moved", ["BID-20", "BID-3"]),
        (1, "a", "gone.c", "BID-4", "removed", []),
    ]


def test_backported_fixes(result):
    original = commit("b", 0, "BID-1", change("x.c", ["one", "two"]), repo_id=2)
    backport = commit(
        "c",
        3,
        "Port BID-1",
        change("x.c", ["two", "one", "one"], ["other"]),
        author_date=day(0),
    )
    non_matches = [
        {**backport, "hash": "silent", "msg": "Port"},
        {**backport, "hash": "rewritten", "author_date": day(3)},
    ]
    commits = [
        original,
        forked(original, 3),
        {**original, "hash": "d"},
        backport,
        *non_matches,
    ]
    assert result("backported_fixes", commits=commits) == [
        (1, "c", 2, "b", 3 * 86_400),
        (2, "d", 2, "b", 0),
    ]


def test_module_reference_changes(result):
    catalogs = [
        make_catalog(9, 0, {"a": module("bid-1", "BID-1")}),
        make_catalog(2, 1, "<html>"),
        make_catalog(4, 2, {}),
    ]
    catalogs.append(make_catalog(3, 2, {"b": module("BID-1")}))
    assert result("module_reference_changes", module_catalogs=catalogs) == [
        (3, "a", "BID-1", 1, day_without_timezone(2), "removed"),
        (3, "b", "BID-1", 1, day_without_timezone(2), "added"),
        (4, "b", "BID-1", 1, day_without_timezone(2), "removed"),
        (9, "a", "BID-1", 1, day_without_timezone(0), "added"),
    ]


def test_exploit_known_at_commit(result):
    modules = {"a": module("CVE-2020-1"), "b": module("CVE-2020-1")}
    catalogs = [
        make_catalog(1, 1, modules),
        make_catalog(2, 2, None),
        make_catalog(3, 2, modules, repo_id=2),
    ]
    catalogs += [make_catalog(4, 3, modules), make_catalog(5, 3, {})]
    commits = [commit(str(seq), seq, "CVE-2020-1 BID-1") for seq in range(4)]
    assert result(
        "exploit_known_at_commit", commits=commits, module_catalogs=catalogs
    ) == [
        (1, str(seq), "CVE-2020-1", day_without_timezone(seq), source_count)
        for seq, source_count in enumerate([0, 1, 2, 1])
    ]


def test_mention_spikes(result):
    mention_days = {
        "BID-1": [1.9] * 9 + [2, 5, 8.9],
        "BID-2": [1] * 10 + [2] * 3,
        "BID-3": [-83] * 2 + [-82] + [2] * 3,
    }
    mentions = [
        (reference, offset)
        for reference in mention_days
        for offset in mention_days[reference]
    ]
    commits = [
        commit(str(i), 0, reference, committer_date=day(offset))
        for i, (reference, offset) in enumerate(mentions)
    ]
    commits += [commit("forked", 2, "BID-4", repo_id=repo_id) for repo_id in (1, 2, 3)]
    assert result("mention_spikes", commits=commits) == [
        ("BID-1", date(2021, 12, 27), 9, 0.0),
        ("BID-1", date(2022, 1, 3), 3, 0.75),
        ("BID-2", date(2021, 12, 27), 10, 0.0),
        ("BID-3", date(2022, 1, 3), 3, 1 / 12),
    ]


def test_source_scoreboard(result):
    commits = [
        commit("a", 0, "BID-1 BID-2"),
        commit("b", 3, "BID-3"),
        commit("c", 0, "BID-2", repo_id=2),
    ]
    commits.append(commit("d", 0, "BID-3", repo_id=9))
    assert result(
        "source_scoreboard",
        repos=[make_repo(1), make_repo(2), make_repo(3)],
        commits=commits,
    ) == [
        (1, 3, 1, 1, 1.5),
        (2, 1, 0, 1, 0.0),
        (3, 0, 0, 0, None),
    ]


def test_alias_clusters(result):
    commits = [
        commit("a", 0, "CVE-2020-2 BID-1"),
        commit("b", 1, "CVE-2020-3 CVE-2020-2 BID-4"),
    ]
    commits.append(commit("c", 2, "VU#10 BID-4", change("db/index", ["BID-4 BID-1"])))
    catalogs = [make_catalog(1, 0, {"a": module("CVE-2020-3", "BID-1")})]
    catalogs.append(make_catalog(2, 1, {"a": module("CVE-2020-10", "BID-1")}))
    assert result("alias_clusters", commits=commits, module_catalogs=catalogs) == [
        ("BID-1", "CVE-2020-10", 3, 2),
        ("BID-4", "BID-4", 2, 0),
        ("CVE-2020-10", "CVE-2020-10", 3, 2),
        ("CVE-2020-2", "CVE-2020-10", 3, 2),
        ("CVE-2020-3", "CVE-2020-3", 1, 1),
        ("VU#10", "BID-4", 2, 0),
    ]


def test_fork_families_and_their_references(result):
    first = commit("a", 0, "BID-1")
    second = commit("b", 1, "BID-2", repo_id=2)
    commits = [
        first,
        first,
        forked(first, 3),
        second,
        forked(second, 3),
        commit("c", 0, "BID-9", repo_id=4),
    ]
    assert result("fork_families", commits=commits) == [
        (1, 1, 3, 1, ["BID-2"]),
        (2, 1, 3, 1, ["BID-1"]),
        (3, 1, 3, 2, []),
        (4, 4, 1, 0, []),
    ]
    expected_references = [
        (1, "BID-1", 3, 2, 1),
        (1, "BID-2", 3, 2, 1),
        (4, "BID-9", 1, 1, 0),
    ]
    assert result("family_references", commits=commits) == expected_references


def test_co_mention_and_mirror_groups(result):
    commit_row = commit(
        "b",
        0,
        "BID-1 BID-2",
        change("db/index", ["BID-1 BID-2"]),
        change("x.c", ["BID-1"]),
    )
    commits = [
        commit_row,
        forked(commit_row, 2),
        commit("a", 1, "BID-3", change("y.c", ["bid-2", "BID-1"]), repo_id=3),
    ]
    assert result("co_mention_groups", commits=commits) == [
        ("a", "y.c", "BID-1", 2, 2),
        ("a", "y.c", "BID-2", 2, 2),
    ]
    assert result("mirror_groups", commits=commits) == [
        (1, 2, 1, 2),
        (2, 2, 1, 2),
        (3, 3, 3, 1),
    ]


def test_source_backlog(result):
    commits = [
        commit("done", 0),
        commit("hole", 1),
        commit("hole", 1),
        commit("tie", 5),
        commit("done", 0, repo_id=2),
    ]
    ledger = [
        {**commits[0], "scanned_at": scanned_at}
        for scanned_at in (day(2), day(5), None)
    ]
    assert result(
        "source_backlog",
        repos=[make_repo(1), make_repo(2), make_repo(3)],
        commits=commits,
        scan_ledger=ledger,
    ) == [
        (1, day_without_timezone(5), 2, 1, day_without_timezone(1)),
        (2, None, 1, 0, day_without_timezone(0)),
        (3, None, 0, 0, None),
    ]


def test_exposure_windows(result):
    commits = [
        commit("a", 3, "CVE-2020-1 CVE-2020-9"),
        commit("b", 7, "CVE-2020-2", parents=["a"]),
    ]
    commits.append(commit("c", 8, "CVE-2020-3", parents=["b"]))
    catalogs = [
        make_catalog(n, n, {"a": module("CVE-2020-1", "CVE-2020-2", "CVE-2020-3")})
        for n in (3, 5)
    ]
    git_refs = [make_ref("tag", "v1", "a"), make_ref("tag", "v2", "b")]
    assert result(
        "exposure_windows", commits=commits, git_refs=git_refs, module_catalogs=catalogs
    ) == [
        (
            1,
            "CVE-2020-1",
            day_without_timezone(3),
            "v1",
            day_without_timezone(3),
            "released_first",
            0,
        ),
        (
            1,
            "CVE-2020-2",
            day_without_timezone(3),
            "v2",
            day_without_timezone(7),
            "exploited_first",
            4,
        ),
        (1, "CVE-2020-3", day_without_timezone(3), None, None, "unreleased", None),
    ]


def test_cve_weakness_classes(result):
    unambiguous = commit("a", 0, "CVE-2020-1 (cve_2020_1) is cwe_079 and CWE-20")
    commits = [
        unambiguous,
        forked(unambiguous, 2),
        commit("b", 1, "CVE-2020-1 CVE-2020-2 CWE-79"),
        commit("c", 2, "CWE-79"),
    ]
    catalogs = [
        make_catalog(n, n, {"a": module("CVE-2020-1", "CWE-79")}) for n in (1, 2)
    ]
    assert result(
        "cve_weakness_classes", commits=commits, module_catalogs=catalogs
    ) == [
        ("CVE-2020-1", "CWE-20", 1, 0),
        ("CVE-2020-1", "CWE-79", 1, 1),
    ]
