"""Tests for histogram bin edges and for sketch accuracy against exact results."""

import numpy as np
import pytest

from demandprep.operators import distributions
from demandprep.queries import common_sql, exploration, profiles
from tests.support import make_df, collect_sorted_rows, get_scale_dir, run_sql_to_pandas


def histogram_of(spark, sales, bins):
    sales_df = make_df(spark, "sales double", [(value,) for value in sales])
    return collect_sorted_rows(
        distributions.compute_histogram(
            distributions.count_positive_values(sales_df), bins
        )
    )


def assert_rank_within(values, estimate, probability, rank_error):
    assert (values < estimate * (1 - 1e-9)).sum() <= (probability + rank_error) * len(
        values
    ) + 1
    assert (values <= estimate * (1 + 1e-9)).sum() >= (probability - rank_error) * len(
        values
    ) - 1


def test_bins_are_left_closed_and_last_bin_includes_upper_edge(spark):
    actual = histogram_of(spark, [1, 2, 2, 5, 0, -3, None], bins=4)
    assert actual == [(1, 1, 2, 1), (2, 2, 3, 2), (3, 3, 4, 0), (4, 4, 5, 1)]


def test_histogram_of_single_distinct_value_has_unit_range(spark):
    assert histogram_of(spark, [3, 3], bins=2) == [(1, 2.5, 3, 0), (2, 3, 3.5, 2)]


def test_histogram_is_empty_without_positive_values(spark):
    assert histogram_of(spark, [0, -1, None], bins=2) == []


def test_bin_edges_are_compared_exactly(spark):
    # The double nearest to 4/3 lies just below it, so it belongs to the first bin.
    assert [row[3] for row in histogram_of(spark, [1, 4 / 3, 2], bins=3)] == [2, 0, 1]


@pytest.mark.parametrize("tables", ["odd_retailer", "sf0.01"])
def test_approx_sales_quantiles_rank_error_is_within_half_percent(
    spark, odd_dir, tables
):
    data_dir = odd_dir if tables == "odd_retailer" else get_scale_dir(tables)
    store_sales = run_sql_to_pandas(
        data_dir, f"SELECT store_id, sales FROM ({common_sql.CELLS}) WHERE sales > 0"
    )
    store_sales = {
        store: group.sales for store, group in store_sales.groupby("store_id")
    }
    quantiles = exploration.approx_sales_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 4 * len(store_sales)
    for row in quantiles:
        assert row.positive_cells == len(store_sales[row.store_id])
        assert_rank_within(
            store_sales[row.store_id], row.estimate, row.percentile / 100, 0.005
        )


def test_approx_tertile_edges_rank_error_is_within_one_percent(spark, odd_dir):
    profile_pdf = run_sql_to_pandas(odd_dir, common_sql.PRE_TEST_PROFILE).dropna(
        subset="cv"
    )
    edges = profiles.approx_tertile_edges(spark, odd_dir).collect()
    assert len(edges) == 4
    for row in edges:
        assert row.series_count == len(profile_pdf)
        assert_rank_within(profile_pdf[row.measure], row.edge, row.edge_no / 3, 0.01)


def test_approx_tertile_edges_handles_large_and_empty_inputs(spark):
    values = np.random.default_rng(1).lognormal(size=100_000)
    profile_df = make_df(
        spark, "cv double, mean_sales double", [(v, v) for v in values.tolist()]
    )
    for row in distributions.approx_tertile_edges(profile_df).collect():
        assert_rank_within(values, row.edge, row.edge_no / 3, 0.01)
    assert distributions.approx_tertile_edges(profile_df.limit(0)).isEmpty()


def test_approx_selling_items_is_close_to_exact_distinct_count(spark, odd_dir):
    exact_sql = f"""
        SELECT state_id, year, coalesce(cells.month, 0) AS month, count(*), count(DISTINCT item_id)
        FROM ({common_sql.DATED_CELLS}) AS cells WHERE sales > 0
        GROUP BY state_id, year, ROLLUP (cells.month) ORDER BY ALL
    """
    expected_rows = run_sql_to_pandas(odd_dir, exact_sql).itertuples(index=False)
    actual_rows = collect_sorted_rows(exploration.approx_selling_items(spark, odd_dir))
    for actual, expected in zip(actual_rows, expected_rows, strict=True):
        assert actual[:4] == expected[:4]
        assert actual[4] == pytest.approx(expected[4], rel=0.05, abs=2)
