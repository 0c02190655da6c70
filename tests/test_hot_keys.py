"""Tests for data skew: a hot key with a third of the rows is distributed across tasks without losing rows."""

import pytest
from pyspark.sql import functions as F

from demandprep.operators import joins, reports
from demandprep.sources.inputs import ParquetInputs
from tests.support import assert_same_rows, count_rows_per_task, with_fixed_partitions

ROWS = 6000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "MAX_HOT_KEYS", 10)
    skewed_df = spark.range(ROWS).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 11 END AS group"
    )
    lookup_df = spark.range(0, 20, 2).selectExpr(
        "nullif(id, 4) AS group", "-id AS value"
    )
    joined_df = joins.salted_join(skewed_df, lookup_df, ["group"], how, spread_by="id")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "group", how))


@pytest.mark.parametrize("hot_item", ["'I1'", "'unknown'", "NULL"])
def test_report_validation_distributes_hot_series_across_tasks(
    spark, odd_dir, hot_item
):
    inputs = ParquetInputs(with_fixed_partitions(spark), odd_dir)
    item_expr = f"IF(id % 3 = 0, {hot_item}, 'I' || id) AS item_id"
    feed_df = inputs.spark.range(ROWS).selectExpr(
        "id AS report_id", item_expr, "'CA_1' AS store_id", "'d_1950' AS d"
    )
    rows_per_task = count_rows_per_task(
        reports.with_status(feed_df, inputs.sales.series(), inputs.days), "status"
    )
    assert sum(rows_per_task) == ROWS and max(rows_per_task) < ROWS / 6


def test_invalid_reports_are_deduplicated_in_skewed_feed(spark, odd_tables):
    item_expr = "IF(id % 20 = 0, 'I' || id, 'I1') AS item_id"
    feed_df = spark.range(30_000).selectExpr(
        "id AS report_id", item_expr, "'CA_1' AS store_id", "'d_1950' AS d"
    )
    invalid_df = reports.get_invalid_reports(
        feed_df.union(feed_df), odd_tables.sales.series(), odd_tables.days
    )
    assert invalid_df.count() == 1_497


@pytest.mark.parametrize(
    ("cells", "most_others"), [(joins.MAX_FILTER_CELLS, 20), (50, ROWS)]
)
def test_bloom_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, cells, most_others
):
    monkeypatch.setattr(joins, "MAX_FILTER_CELLS", cells)
    bloom_filter = joins.BloomFilter.of(spark.range(1000), F.xxhash64("id"))
    filtered_df = bloom_filter.passing(spark.range(ROWS), F.xxhash64("id"))
    assert bloom_filter.cells.count() <= cells and filtered_df.columns == ["id"]
    assert (
        filtered_df.filter("id < 1000").count() == 1000
        and filtered_df.filter("id >= 1000").count() <= most_others
    )
