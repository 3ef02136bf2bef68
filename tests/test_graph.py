"""Tests for the graph algorithms, using tiny blocks so that small inputs exercise the large-scale code paths."""

import operator
import random
import re
from collections import Counter, defaultdict
from dataclasses import replace
from operator import itemgetter

import pyarrow.parquet as pq
import pytest

from flawtrail import storage
from flawtrail.graph import (
    ancestry,
    blame,
    centrality,
    origins,
    propagation,
    renames,
    reverts,
)
from flawtrail.graph.ancestry import CommitGraph
from flawtrail.graph.chains import ChainLabels
from flawtrail.graph.components import connected_components
from flawtrail.operators.containment import find_redundant_sources
from flawtrail.operators.mining import findings
from flawtrail.plans.statements import load_statement
from flawtrail.sources.tables import read_table, read_tables
from flawtrail.storage import materialize
from tests import made_up
from tests.compare import assert_matches_sql, sort_rows, collect_sorted_rows, run_sql
from tests.made_up import change, commit, day, strip_timezone


def naive_propagate(edges, seeds, merge, step) -> list[tuple]:
    values = {}
    for node, channel, value in seeds:
        values[node, channel] = merge(values.get((node, channel), value), value)
    for source, target in sorted(edges):
        for channel in (0, 1):
            if (source, channel) in values:
                value = values[source, channel] + step
                values[target, channel] = merge(
                    values.get((target, channel), value), value
                )
    return sorted((*key, value) for key, value in values.items())


@pytest.mark.parametrize(
    ("merge", "plain_merge", "step", "size", "span", "block_nodes"),
    [
        pytest.param(
            propagation.MERGE_MAX, max, 1, 3000, 3, 16, id="deep-longest-path"
        ),
        pytest.param(propagation.MERGE_MIN, min, 0, 1000, 12, 32, id="braided-minimum"),
        pytest.param(
            propagation.MERGE_BIT_OR, operator.or_, 0, 1000, 6, 32, id="braided-bits"
        ),
        pytest.param(
            propagation.MERGE_MAX, max, 1, 150, 150, 4, id="too-tangled-to-contract"
        ),
    ],
)
def test_propagation_matches_naive_implementation(
    spark, merge, plain_merge, step, size, span, block_nodes
):
    rng = random.Random(size + span)
    edges = [
        (rng.randrange(max(0, target - span), target), target)
        for target in range(1, size)
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]
    seeds = [
        (0, 0, 1),
        *(
            (rng.randrange(size), rng.randrange(2), 1 << rng.randrange(62))
            for _ in range(20)
        ),
    ]
    values_df = propagation.propagate(
        spark.createDataFrame(edges, "source long, target long"),
        spark.createDataFrame(seeds, "node long, channel long, value long"),
        merge,
        size,
        step,
        block_nodes,
    )
    assert collect_sorted_rows(values_df) == naive_propagate(
        edges, seeds, plain_merge, step
    )


def test_connected_components_of_long_shuffled_chains_and_star_graph(spark):
    nodes = random.Random(5).sample(range(1000), 1000)
    chain_a = nodes[:400]
    chain_b = nodes[400:600]
    star = nodes[600:]
    edges = [
        *zip(chain_a, chain_a[1:]),
        *zip(chain_b[1:], chain_b),
        *((star[0], leaf) for leaf in star),
    ]
    edges_df = spark.createDataFrame(
        [*edges, *edges[:50], (2000, 2000), (2001, None)], "a long, b long"
    )
    expected = sorted(
        (node, min(group))
        for group in (chain_a, chain_b, star)
        for node in group
        if node != min(group)
    )
    assert (
        collect_sorted_rows(
            connected_components(edges_df.repartition(8), task_links=60)
        )
        == expected
    )


@pytest.fixture(scope="module")
def history(spark, awkward_dir):
    commits, git_refs = read_tables(spark, awkward_dir, "commits", "git_refs")
    return CommitGraph.of(commits, block_nodes=32), findings(commits), git_refs, commits


@pytest.mark.parametrize(
    "query",
    [ancestry.mainline_landing, ancestry.first_release, ancestry.branch_reference_gaps],
)
def test_ancestry_is_independent_of_block_size(history, awkward_dir, query):
    graph, findings_df, git_refs, _ = history
    assert_matches_sql(
        query(graph, findings_df, git_refs), load_statement(query.__name__), awkward_dir
    )


def test_generations_ranges_and_renames_are_independent_of_block_size(
    history, awkward_dir
):
    graph, findings_df, git_refs, commits = history
    assert_matches_sql(
        ancestry.compute_generations(graph),
        load_statement("commit_generations"),
        awkward_dir,
    )
    assert_matches_sql(
        ancestry.revision_range(graph, git_refs),
        load_statement("revision_range"),
        awkward_dir,
    )
    assert_matches_sql(
        renames.file_lineage(findings_df, commits, block_nodes=32),
        load_statement("file_lineage"),
        awkward_dir,
    )


def test_parent_exported_after_child_raises(table):
    commits = table(
        "commits", [commit("child", 0, parents=["late"]), commit("late", 1)]
    )
    with pytest.raises(Exception, match="Commit late is not exported before its child"):
        ancestry.compute_generations(CommitGraph.of(commits)).collect()


def test_reference_rank_matches_sql_without_broadcast(spark, awkward_dir):
    ranked_df = centrality.reference_rank(
        findings(read_table(spark, awkward_dir, "commits")), broadcast_rows=0
    )
    assert_matches_sql(ranked_df, load_statement("reference_rank"), awkward_dir)


def test_flaw_origins_follow_renames_and_ignore_other_branches(table):
    flaw = "copy(a, b);"
    reindented = change("new.c", ["  copy(a,  b);"], [flaw], "RENAME", "old.c")
    rows = [
        commit(
            "wrote", 0, "Start", change("old.c", [flaw, "}", "// fast"], kind="ADD")
        ),
        commit("moved", 1, "Move", reindented, parents=["wrote"]),
        commit("elsewhere", 2, "Try", change("new.c", [flaw]), parents=["moved"]),
        commit(
            "other", 3, "Add", change("other.c", [flaw], kind="ADD"), parents=["moved"]
        ),
        commit(
            "fix",
            30,
            "CVE-2020-1",
            change("new.c", [], [flaw, "}", "// fast", "old();"]),
            parents=["other"],
        ),
    ]
    commits = table("commits", rows)
    origins_df = origins.find_flaw_origins(
        CommitGraph.of(commits), findings(commits), commits
    )
    columns = (
        "reference",
        "fix_hash",
        "origin_hash",
        "lines",
        "code_lines",
        "days_latent",
        "is_earliest",
    )
    assert collect_sorted_rows(origins_df, *columns) == [
        ("CVE-2020-1", "fix", None, 1, 1, None, False),
        ("CVE-2020-1", "fix", "wrote", 2, 1, 30, True),
    ]


def naive_count_origins(commits: list[dict], fix_hashes: set[str]) -> Counter:
    """Count deleted lines by (fix, path, origin) in one repository, using full ancestor sets."""
    ancestors = {}
    path_events = []
    adding_commits = defaultdict(list)
    counts = Counter()
    files = [
        (row, file) for row in commits for file in row["modifications"] or [] if file
    ]
    for row, file in files:
        if file["change_type"] in ("ADD", "RENAME"):
            path_events.append((row["commit_seq"], file["new_path"], file["old_path"]))

    def resolve_original_path(path: str, seq: int) -> str:
        earlier = [
            event for event in path_events if event[1] == path and event[0] <= seq
        ]
        return (
            resolve_original_path(earlier[-1][2], earlier[-1][0] - 1)
            if earlier and earlier[-1][2]
            else path
        )

    def normalize(lines) -> set[str]:
        return {
            "".join(line["text"].split())
            for line in lines or []
            if line and re.search(r"\w", line["text"] or "")
        }

    for row in commits:
        known_parents = [parent for parent in row["parents"] if parent in ancestors]
        ancestors[row["hash"]] = set(known_parents).union(
            *(ancestors[parent] for parent in known_parents)
        )
    for row, file in files:
        path = file["new_path"] or file["old_path"]
        if path is None or "db" in path.split("/"):
            continue
        original_path, added, deleted = (
            resolve_original_path(path, row["commit_seq"]),
            normalize(file["added"]),
            normalize(file["deleted"]),
        )
        for line in deleted - added if row["hash"] in fix_hashes else ():
            candidates = [
                sha
                for sha in adding_commits[original_path, line]
                if sha in ancestors[row["hash"]]
            ]
            counts[row["hash"], path, candidates[-1] if candidates else None] += 1
        for line in added - deleted:
            adding_commits[original_path, line].append(row["hash"])
    return counts


def test_flaw_origins_match_naive_implementation(history, awkward_dir):
    mentions = run_sql(load_statement("commit_mentions"), awkward_dir)[1]
    fix_hashes = {
        commit_hash
        for _, commit_hash, _, fpath, _ in mentions
        if "db" not in (fpath or "").split("/")
    }
    graph, findings_df, _, commits = history
    columns = "repo_id", "fix_hash", "fpath", "origin_hash", "lines"
    actual = set(
        collect_sorted_rows(
            origins.find_flaw_origins(graph, findings_df, commits), *columns
        )
    )
    for repo_id in (1, 2, 90817263):
        by_hash = {
            row["hash"]: row
            for row in made_up.make_edge_case_tables()["commits"]
            if row["repo_id"] == repo_id
        }
        expected = naive_count_origins(
            sorted(by_hash.values(), key=lambda row: (row["commit_seq"], row["hash"])),
            fix_hashes,
        )
        assert any(origin for _, _, origin in expected)
        assert {row[1:4]: row[4] for row in actual if row[0] == repo_id} == expected


def naive_blame(commits: list[dict], mentions: list[tuple]) -> list[tuple]:
    """Compute the expected ``blame_deleted_lines`` output by traversing every ancestor of each fix."""
    rows = {(row["repo_id"], row["hash"]): row for row in commits}
    ancestors = {}
    counts = Counter()
    for key, row in sorted(rows.items(), key=lambda item: item[1]["commit_seq"]):
        parents = {(key[0], parent) for parent in row["parents"]} & ancestors.keys()
        ancestors[key] = parents.union(*(ancestors[parent] for parent in parents))

    def find_origin(
        ancestor_rows: list[dict], path: str | None, text: str
    ) -> str | None:
        for row in ancestor_rows:
            file = next(
                (
                    mod
                    for mod in row["modifications"] or []
                    if mod and mod["new_path"] == path
                ),
                None,
            )
            if path is not None and file:
                if text in [line and line["text"] for line in file["added"] or []]:
                    return row["hash"]
                path = {"ADD": None, "RENAME": file["old_path"]}.get(
                    file["change_type"], path
                )
        return None

    for repo_id, sha, reference in {mention[:3] for mention in mentions}:
        fix = rows[repo_id, sha]
        ancestor_rows = sorted(
            map(rows.get, ancestors[repo_id, sha]),
            key=itemgetter("commit_seq", "hash"),
            reverse=True,
        )
        for file in filter(
            None,
            (
                []
                if (fix["msg"] or "").startswith("Revert ")
                else fix["modifications"] or []
            ),
        ):
            for line in file["deleted"] or []:
                if line and (line["text"] or "").encode().strip():
                    origin_hash = find_origin(
                        ancestor_rows, file["old_path"], line["text"]
                    )
                    counts[repo_id, reference, sha, file["old_path"], origin_hash] += 1
    return sort_rows((*key, count) for key, count in counts.items())


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_blame_matches_naive_implementation(spark, data_root, tmp_path, tables):
    rows = pq.read_table(f"{data_root}/sf0.01/code_commits.parquet").to_pylist()
    if tables == "awkward":
        # The side branch edits the old path after the rename; blame must not attribute lines to that commit.
        history = [
            commit(
                "made", 0, "Start", change("a", ["x"], kind="ADD"), change("a", ["y"])
            ),
            commit(
                "moved",
                1,
                "Move",
                change("b", kind="RENAME", old="a"),
                parents=["made"],
            ),
            commit("aside", 2, "Edit", change("a", ["x", "y"]), parents=["made"]),
            commit(
                "fix",
                3,
                "BID-1",
                change("b", [], ["x", "x", "y", " "]),
                parents=["moved", "aside"],
            ),
        ]
        rows = made_up.make_edge_case_tables()["commits"] + [
            {**row, "repo_id": 7} for row in history
        ]
    data_dir = made_up.write_tables(tmp_path, commits=rows)
    commits = read_table(spark, data_dir, "commits")
    blame_df = blame.blame_deleted_lines(
        CommitGraph.of(commits), findings(commits), commits
    )
    expected = naive_blame(
        rows, run_sql(load_statement("commit_mentions"), data_dir)[1]
    )
    assert collect_sorted_rows(blame_df.drop("fixed_at", "introduced_at")) == expected
    assert any(row[4] for row in expected)


def test_blame_does_not_shuffle_unrelated_lines_as_separate_rows(table, shuffled):
    lines = [f"line {i}" for i in range(2000)]
    rows = [
        commit("made", 0, "Start", change("a", lines, kind="ADD")),
        commit("tidy", 1, "Tidy up", change("a", [], lines[1:]), parents=["made"]),
        commit("fix", 2, "BID-1", change("a", [], lines[:1]), parents=["tidy"]),
    ]
    commits = table("commits", rows)
    blame_df = materialize(
        blame.blame_deleted_lines(CommitGraph.of(commits), findings(commits), commits)
    )
    assert collect_sorted_rows(blame_df, "fix_hash", "origin_hash", "line_count") == [
        ("fix", "made", 1)
    ]
    assert max(shuffled) < 50


@pytest.mark.parametrize("block_nodes", [1, propagation.BLOCK_NODES])
def test_blame_does_not_rescan_all_labels_for_each_rename(
    table, monkeypatch, block_nodes
):
    deletes = change("d", [], ["x", "x", "y", "never written", None, " "]), change(
        None, [], ["x"]
    )
    rows = [
        commit("made", 0, None, change("a", ["x", None], kind="ADD"), None),
        commit(
            "second", 1, "Move", change("b", kind="RENAME", old="a"), parents=["made"]
        ),
        commit(
            "third",
            2,
            "Move",
            change("c", ["y"], kind="RENAME", old="b"),
            parents=["second"],
        ),
        commit(
            "fourth",
            3,
            "Move",
            change("d", kind="RENAME", old="c"),
            change("e", kind="RENAME"),
            parents=["third"],
        ),
        commit("fix", 4, "BID-1", *deletes, change("e", [], ["x"]), parents=["fourth"]),
    ]
    commits = table("commits", rows * 2)
    graph = CommitGraph.of(commits)
    labels = replace(ChainLabels.of(graph), block_nodes=block_nodes)
    scan_counts = Counter()
    write = storage.write_table
    monkeypatch.setattr(
        storage,
        "write_table",
        lambda df, path: scan_counts.update(df.inputFiles()) or write(df, path),
    )
    blame_df = blame.blame_deleted_lines(graph, findings(commits), commits, labels)
    assert collect_sorted_rows(
        blame_df.drop("fixed_at", "introduced_at")
    ) == naive_blame(rows, [(1, "fix", "BID-1")])
    assert ("made", 2) in collect_sorted_rows(blame_df, "origin_hash", "line_count")
    assert max(scan_counts[path] for path in labels.bases.inputFiles()) == 2


def test_propagation_reuses_materialized_edges_and_ignores_duplicates(
    spark, monkeypatch
):
    edges = [(node, node + 1) for node in range(99)] * 2
    seeds = [(0, 0, 5), (0, 0, 5), (60, 0, 7), (99, 1, 1)]
    input_dfs = [
        materialize(spark.createDataFrame(edges, "source long, target long")),
        materialize(
            spark.createDataFrame(seeds, "node long, channel long, value long")
        ),
    ]
    row_counts, write = [], storage.write_table
    monkeypatch.setattr(
        storage,
        "write_table",
        lambda df, path: row_counts.append(df.count()) or write(df, path),
    )
    values_df = propagation.propagate(
        *input_dfs, propagation.MERGE_MAX, 100, block_nodes=25, is_stored=True
    )
    assert collect_sorted_rows(values_df) == naive_propagate(edges, seeds, max, 0)
    assert max(row_counts) < 25


def make_maintenance_history(repo_id: int, num_fixes: int) -> list[dict]:
    """Build commits for a main branch and a maintenance branch that merges each fix from a topic branch."""
    parents = {"root": []}
    for i in range(num_fixes):
        tip = f"merge{i - 1}" if i else "root"
        parents |= {f"fix{i}": [tip], f"merge{i}": [tip, f"fix{i}"]}
    parents |= {
        f"main{i}": [f"main{i - 1}" if i else "root"] for i in range(num_fixes + 1)
    }
    return [
        commit(sha, seq, parents=parents[sha], repo_id=repo_id)
        for seq, sha in enumerate(parents)
    ]


def test_label_count_scales_linearly_with_maintenance_branch_length(table):
    graph = CommitGraph.of(
        table(
            "commits",
            make_maintenance_history(1, 500) + make_maintenance_history(2, 2000),
        )
    )
    labels = ChainLabels.of(graph)
    counts = dict(
        labels.landings.union(labels.bases)
        .join(graph.nodes, "node")
        .groupBy("repo_id")
        .count()
        .collect()
    )
    assert counts[2] <= 4.1 * counts[1]
    assert sum(counts.values()) < 4 * graph.size


def test_revert_is_first_descendant_of_fix_with_inverse_diff(table):
    fix = change("a.c", ["safe", "safe", None], ["unsafe"])
    undo = change("a.c", ["unsafe"], ["safe"])
    rows = [
        commit("before", 0, "Start", undo),
        commit("fix", 1, "Fix CVE-2020-1 and bid-2", fix, parents=["before"]),
        commit("sibling", 2, "Tidy up", undo, parents=["before"]),
        commit(
            "elsewhere",
            3,
            "Revert it",
            change("b.c", ["unsafe"], ["safe"]),
            parents=["fix"],
        ),
        commit(
            "revert",
            4,
            "Revert CVE-2020-1",
            undo,
            None,
            parents=["sibling", "elsewhere"],
        ),
        commit("unrelated", 5, None, fix, parents=["fix"]),
        commit("again", 6, "CVE-2020-1 again", fix, parents=["revert"]),
        commit("quiet", 7, None, undo, parents=["again"]),
        commit("moved", 8, "BID-3", change("a.c", ["x"], ["x"]), parents=["quiet"]),
        commit("empty", 9, "BID-4", parents=["moved"], modifications=None),
    ]
    commits = table("commits", [*rows, rows[1], {**rows[1], "repo_id": 2}])
    assert collect_sorted_rows(reverts.find_reverted_fixes(commits)) == [
        (1, "again", ["CVE-2020-1"], "quiet", strip_timezone(day(7)), None),
        (1, "fix", ["BID-2", "CVE-2020-1"], "revert", strip_timezone(day(4)), "again"),
    ]


def test_redundant_sources_resolve_to_largest_superset_over_multiple_passes(spark):
    rng = random.Random(4)
    sets = {
        repo_id: frozenset(rng.sample("abcdefghijkl", rng.randint(1, 6)))
        for repo_id in range(120)
    }
    df = spark.createDataFrame(
        [(repo, ref) for repo in sets for ref in sets[repo]],
        "repo_id long, reference string",
    )
    largest_first = sorted(sets, key=lambda repo: -len(sets[repo]))
    expected = [
        (repo, next(other for other in largest_first if sets[repo] <= sets[other]))
        for repo in sets
    ]
    assert (
        collect_sorted_rows(
            find_redundant_sources(df, first_tries=1), "repo_id", "covered_by"
        )
        == expected
    )
