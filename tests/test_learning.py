"""Tests for the ML jobs on held-out data. Products, vulnerabilities and labels defined here are synthetic."""

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from flawtrail.learning import products, suggestions, topics
from flawtrail.plans.models import queries
from flawtrail.plans.statements import expand_placeholders
from flawtrail.sources.tables import read_table
from flawtrail.storage import materialize
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import make_catalog, change, commit, module


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


def roc_auc(scores) -> float:
    rows = collect_sorted_rows(scores.filter("split = 'test'"), "label", "score")
    positive_scores, negative_scores = (
        [score for label, score in rows if label is target_label]
        for target_label in (True, False)
    )
    return (
        float(np.mean(np.sign(np.subtract.outer(positive_scores, negative_scores))) + 1)
        / 2
    )


def test_multi_cve_message_keeps_context_and_matches_on_one_shared_term(table):
    message = "\n".join(
        [
            "Harden quillbox",
            *(f"CVE-2020-{number}" for number in range(4)),
            "CVE-2020-9 in marrowd",
        ]
    )
    content = {
        "subject": module(name="Quillbox", description="Many other words " * 9),
        "line": module(name="Marrowd"),
    }
    suggested_cves = suggestions.suggest_cves(
        table("commits", [commit("a", 0, message)]),
        table("module_catalogs", [make_catalog(1, 0, content)]),
    )
    assert collect_sorted_rows(suggested_cves, "module_key", "reference") == [
        ("line", "CVE-2020-9"),
        *(("subject", f"CVE-2020-{number}") for number in range(3)),
    ]


def test_suggestions_meet_minimum_hit_rate_on_listed_cves(spark, data_dir):
    listed_cves = defaultdict(set)
    candidates_sql = """
        SELECT repo_id, module_key, reference FROM {{module_reference_index}}
        SEMI JOIN (FROM {{commit_mentions}} WHERE fpath = 'COMMIT_MSG') USING (reference)
        WHERE is_current AND reference LIKE 'CVE-%'"""
    for repo_id, module_key, reference in run_sql(
        expand_placeholders(candidates_sql), data_dir
    )[1]:
        listed_cves[repo_id, module_key].add(reference)
    suggested_cves = collect_sorted_rows(
        queries.suggest_module_cves(spark, data_dir),
        "repo_id",
        "module_key",
        "reference",
    )
    hits = {
        (repo_id, module_key)
        for repo_id, module_key, reference in suggested_cves
        if reference in listed_cves.get((repo_id, module_key), ())
    }
    assert len(hits) >= 0.6 * len(listed_cves)


def test_pruning_common_terms_preserves_suggestions(table):
    rng = random.Random(2)
    vocabulary = [consonant + vowel for consonant in "bcdfgh" for vowel in "aeiou"]

    def generate_text() -> str:
        return " ".join(
            rng.choices(vocabulary, [1 / rank for rank in range(1, 31)], k=6)
        )

    commits = table(
        "commits",
        [
            commit(str(number), number, f"{generate_text()} CVE-2020-{number}")
            for number in range(60)
        ],
    )
    content = {
        f"m{number}": module("CVE-2020-0", name=None, description=generate_text())
        for number in range(40)
    }
    catalogs = table("module_catalogs", [make_catalog(1, 0, {**content, "blank": {}})])
    unpruned_rows = collect_sorted_rows(
        suggestions.suggest_cves(commits, catalogs, scouts=0)
    )
    assert [row[2] for row in unpruned_rows] == [1, 2, 3] * 40
    assert (
        collect_sorted_rows(suggestions.suggest_cves(commits, catalogs))
        == unpruned_rows
    )
    assert (
        collect_sorted_rows(
            suggestions.suggest_cves(commits, catalogs, scouts=1, tile_words=70)
        )
        == unpruned_rows
    )
    assert suggestions.suggest_cves(commits.limit(0), catalogs).isEmpty()


def test_common_terms_do_not_shuffle_all_module_cve_pairs(table, shuffled):
    names = [f"q{first}{second}" for first in "abcdefghij" for second in "abcdefghij"]
    commits = [
        commit(name, 0, f"Fix overflow in {name} CVE-2020-{100 + number}")
        for number, name in enumerate(names)
    ]
    catalogs = [
        make_catalog(
            1,
            0,
            {name: module(name=name, description="Overflow in it") for name in names},
        )
    ]
    suggested_cves = materialize(
        suggestions.suggest_cves(
            table("commits", commits), table("module_catalogs", catalogs)
        )
    )
    assert collect_sorted_rows(suggested_cves, "module_key", "place", "reference") == [
        (name, rank, f"CVE-2020-{100 + cve_index}")
        for number, name in enumerate(names)
        for rank, cve_index in zip((1, 2, 3), dict.fromkeys([number, 0, 1, 2]))
    ]
    assert max(shuffled) <= 10 * len(names)


def test_modules_without_usable_text_get_no_topic(spark, awkward_dir):
    module_topics = topics.assign_module_topics(
        read_table(spark, awkward_dir, "module_catalogs")
    )
    all_modules_sql = expand_placeholders(
        "SELECT DISTINCT repo_id, module_key FROM {{module_records}}"
    )
    assert_matches_sql(
        module_topics.select("repo_id", "module_key"), all_modules_sql, awkward_dir
    )
    assert collect_sorted_rows(
        module_topics.filter("module_key = 'nulls'"), "topic", "topic_terms"
    ) == [(topics.NO_TOPIC, [])]


def test_unversioned_products_are_inferred_from_context(table):
    product_versions = {
        "Quillbox": "2.1",
        "Marrowd": "v10.4.2",
        "Tessel": "before version 0.9",
        "Oxbeam": "3.x",
    }
    commits = [commit("other", 0, "Follow-up for the crash (BID-99)")]
    for number, name in enumerate([*product_versions, "Nimbrel"]):
        header = (
            [
                f"# Exploit Title: {name} {product_versions[name]} crash",
                f"# BID-{number}",
            ]
            if name in product_versions
            else []
        )
        commits.append(
            commit(
                name,
                0,
                f"Fix crash in {name.lower()} parser (BID-{number})",
                change("poc.py", header),
            )
        )
    passages = products.extract_passages(
        table("commits", commits), table("module_catalogs", [])
    )
    assert collect_sorted_rows(
        products.infer_affected_products(passages), "reference", "product", "version"
    ) == [
        ("BID-0", "quillbox", "2.1"),
        ("BID-1", "marrowd", "10.4.2"),
        ("BID-2", "tessel", "0.9"),
        ("BID-3", "oxbeam", "3.x"),
        ("BID-4", "nimbrel", None),
    ]


def test_products_from_commits_match_held_out_module_descriptions(
    spark, table, data_dir
):
    expected_products = defaultdict(set)
    for reference, description in run_sql(
        expand_placeholders("SELECT reference, description FROM {{module_listings}}"),
        data_dir,
    )[1]:
        expected_products[reference].update(
            re.findall(r"(\w+) \d+\.\d+", (description or "").lower())
        )
    passages = products.extract_passages(
        read_table(spark, data_dir, "commits"), table("module_catalogs", [])
    )
    predictions = collect_sorted_rows(
        products.infer_affected_products(passages), "reference", "product"
    )
    matches = [
        product in expected_products[reference]
        for reference, product in predictions
        if expected_products[reference]
    ]
    assert len(matches) >= 0.8 * sum(map(bool, expected_products.values()))
    assert sum(matches) >= 0.9 * len(matches)
