"""Tests of approximate aggregations against exact results, and of set overlap against brute-force comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from flawtrail.operators import overlap
from flawtrail.operators.mining import findings
from flawtrail.plans.statements import expand_placeholders, load_statement
from flawtrail.plans.trends import queries
from flawtrail.sources.tables import read_table
from tests.compare import assert_matches_sql, collect_sorted_rows, run_sql
from tests.made_up import commit


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, data_root, awkward_dir) -> str:
    return f"{data_root}/sf0.1" if request.param == "sample" else awkward_dir


def run_exact_query(sql: str, data_dir: str) -> list[tuple]:
    return run_sql(expand_placeholders(sql), data_dir)[1]


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    exact_counts = run_exact_query(
        """SELECT year(committer_date) AS y, month(committer_date) AS m, count(*), count(DISTINCT reference),
            count(DISTINCT hash) FROM {{dated_mentions}} GROUP BY ROLLUP (y, m)""",
        data_dir,
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_distinct_references(spark, data_dir)
        )
    }
    assert len(estimates) == len(exact_counts)
    for year, month, mention_count, *distinct_counts in exact_counts:
        assert estimates[year, month][0] == mention_count
        assert list(estimates[year, month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_lag_quantile_rank_error_is_within_one_percent(spark, data_dir):
    lags = defaultdict(list)
    lag_sql = "SELECT {{reference_type}}, lag_seconds FROM {{reference_spread}} WHERE arrival_rank > 1"
    for reftype, lag in run_exact_query(lag_sql, data_dir):
        lags[reftype].append(lag)
    estimates = collect_sorted_rows(queries.approx_lag_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        reftype: len(values) for reftype, values in lags.items()
    }
    for reftype, count, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in lags[reftype]
            assert (
                sum(lag <= value for lag in lags[reftype])
                >= (probability - 0.01) * count
            )
            assert (
                sum(lag < value for lag in lags[reftype])
                <= (probability + 0.01) * count
            )


def test_frequent_reference_estimates_are_within_error_bounds(spark, data_dir):
    counts = dict(
        run_exact_query(
            "SELECT reference, count(*) FROM {{commit_mentions}} GROUP BY reference",
            data_dir,
        )
    )
    total = sum(counts.values())
    reported = collect_sorted_rows(queries.approx_frequent_references(spark, data_dir))
    assert (
        {row[0] for row in reported}
        >= {name for name, count in counts.items() if count >= 0.005 * total}
        != set()
    )
    for reference, estimate, total_mentions in reported:
        assert counts[reference] >= 0.004 * total
        assert abs(estimate - counts[reference]) <= 0.001 * total
        assert total_mentions == total


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_similar_sources_match_brute_force_jaccard(table, threshold):
    rng = random.Random(11)
    bases = [rng.sample(range(1, 90), rng.randrange(4, 25)) for _ in range(8)]
    sets = [
        {
            0,
            *(member for member in rng.choice(bases) if rng.random() < 0.85),
            *rng.sample(range(300), rng.randrange(4)),
        }
        for _ in range(70)
    ]
    sets += sets[:6] * 2
    commits = [
        commit("a", 0, " ".join(f"BID-{n}" for n in ids), repo_id=repo_id)
        for repo_id, ids in enumerate(sets)
    ]
    expected = [
        (a, b, len(sets[a] & sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if min(len(sets[a]), len(sets[b])) >= 5
        and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    ]
    pairs_df = overlap.find_similar_sources(
        findings(table("commits", commits)), threshold, tile_rows=2
    )
    assert collect_sorted_rows(pairs_df, "repo_a", "repo_b", "shared") == expected


def test_co_mention_pairs_match_sql_with_small_tiles(spark, awkward_dir):
    pairs_df = overlap.co_mention_pairs(
        findings(read_table(spark, awkward_dir, "commits")), tile_rows=2
    )
    assert_matches_sql(pairs_df, load_statement("co_mention_pairs"), awkward_dir)
