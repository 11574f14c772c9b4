"""Compare each query with its reference SQL statement on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens.catalog import discover_queries
from marketlens.plain_sql import list_sql_queries, statement
from tests.comparing import assert_matches_sql, connect, to_tuples
from tests.odd_tables import INPUT_TABLES, write_edge_case_tables
from tests.rows import write_landing_file

QUERIES = discover_queries()
ORDERED_QUERIES = [
    "performance_table",
    "coins_with_history",
    "selected_coin_series",
    "open_rank_changes",
]


@pytest.fixture(scope="module")
def folders(data_root, tmp_path_factory):
    edge_case_dir = tmp_path_factory.mktemp("odd")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir, seed=1)
    for table in INPUT_TABLES:
        write_landing_file(empty_dir, table, [])
    return {"sample": data_root / "sf0.01", "odd": edge_case_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Run the selected queries concurrently, as one small query uses few cores. Separate sessions isolate temp views."""

    def run_query(name: str, tables: str):
        return QUERIES[name](spark.newSession(), str(folders[tables])).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(folders, results, tables, name):
    result = results[name, tables].result()
    if name in list_sql_queries():
        assert_matches_sql(result, statement(name), folders[tables])
    elif tables != "odd":
        assert (result.num_rows == 0) == (tables == "empty")
    if name in ORDERED_QUERIES:
        assert (
            to_tuples(result)
            == connect(folders[tables]).sql(statement(name)).fetchall()
        )
