"""Tests that each audit detects invalid data, using synthetic faults."""

from demandprep.operators import joins
from tests.support import make_df, collect_sorted_rows

SERIES_DDL = "item_id string, store_id string"


def test_find_orphan_series_matches_on_full_composite_key(spark):
    known_df = make_df(spark, SERIES_DDL, [("a", "S"), ("b", "T")])
    input_df = make_df(
        spark, SERIES_DDL, [("a", "S"), ("a", "T"), ("a", "T"), ("a", "s"), (None, "S")]
    )
    assert collect_sorted_rows(joins.find_orphan_series(input_df, known_df)) == [
        ("a", "T", 2),
        ("a", "s", 1),
    ]


def make_unordered_daily_df(spark):
    """Build unsorted daily rows across several partitions, including null keys, dates and sales."""
    return spark.range(1200, numPartitions=3).selectExpr(
        "array('a', '', NULL)[id % 3] AS item_id",
        "array('S', NULL)[id % 2] AS store_id",
        "IF(id = 77, NULL, date_from_unix_date(int(id * 37 % 1201))) AS date",
        "IF(id % 53 = 0, NULL, float(hash(id) % 40 / 4)) AS sales",
    )
