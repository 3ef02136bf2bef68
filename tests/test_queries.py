"""Compare named queries with their DuckDB SQL on sample and edge-case tables, and check them on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flawtrail.plans.catalog import all_queries
from flawtrail.plans.statements import has_statement, load_statement
from tests import made_up
from tests.compare import assert_matches_sql

QUERIES = all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.fixture(scope="module")
def row_counts(request, spark, data_root, awkward_dir, tmp_path_factory):
    """Run the selected checks concurrently, since query planning dominates runtime on small tables."""
    empty_dir = made_up.write_tables(tmp_path_factory.mktemp("empty"))
    data_dirs = {"sample": f"{data_root}/sf0.01", "awkward": awkward_dir}

    def check_query(name: str, tables: str | None = None) -> int:
        if tables is None:
            return len(QUERIES[name](spark, empty_dir).collect())
        return assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            load_statement(name),
            data_dirs[tables],
        )

    with ThreadPoolExecutor(4) as pool:
        selected_tests = [
            item for item in request.session.items if item.module is request.module
        ]
        yield {
            item.name: pool.submit(check_query, **item.callspec.params)
            for item in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(request, row_counts, name, tables):
    assert row_counts[request.node.name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(request, row_counts, name):
    assert row_counts[request.node.name].result() == 0
