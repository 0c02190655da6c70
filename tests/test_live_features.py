"""Tests for the storage layout of the base feature table used by incremental refreshes."""

import pyarrow.parquet as pq

from demandprep.plans.refresh import IncrementalFeatureTable
from tests.support import writes_days_without_sort


def test_initial_load_writes_in_bucket_order_without_sorting_daily_rows(
    odd_tables, folder, tmp_path, executed_plans
):
    IncrementalFeatureTable(folder, odd_tables.histories(), odd_tables.prices).load()
    assert writes_days_without_sort(executed_plans())
    files = (tmp_path / "live_features" / "v0").glob("*.parquet")
    buckets_per_file = [pq.read_table(file)["bucket"].to_pylist() for file in files]
    assert sum(map(len, buckets_per_file)) == odd_tables.sales.cell_count()
    assert all(buckets == sorted(buckets) for buckets in buckets_per_file)
