"""Tests that every query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from demandprep import queries
from tests.support import assert_same_rows, run_sql, get_scale_dir


def discover_query_sql_pairs() -> dict[str, tuple]:
    """Pair each query function with the uppercase constant of the same name in its sibling `_sql` module."""
    pairs = {}
    for info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if info.name.endswith(("_sql", ".common")):
            continue
        module = importlib.import_module(info.name)
        sql_module = importlib.import_module(f"{info.name}_sql")
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if query.__module__ == info.name and hasattr(sql_module, name.upper()):
                pairs[name] = (query, getattr(sql_module, name.upper()))
    return pairs


QUERIES = discover_query_sql_pairs()


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, many_files_dir):
    """Run the selected comparisons concurrently, since small Spark jobs spend most of their time waiting."""

    def compare(name, tables):
        query, sql = QUERIES[name]
        data_dir = {"odd_retailer": odd_dir, "many_files": many_files_dir}.get(
            tables
        ) or get_scale_dir(tables)
        assert_same_rows(query(spark, data_dir), run_sql(data_dir, sql))

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(compare, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["odd_retailer", "many_files", "sf0.001"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
