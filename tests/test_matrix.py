"""Tests for the wide sales matrix, its day axis, and array-packed histories."""

from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandprep.errors import InputError
from demandprep.operators.days import MAX_DAYS_SETTING, DayAxis
from demandprep.operators.histories import Histories
from demandprep.operators.matrix import SalesMatrix
from demandprep.sources.inputs import ParquetInputs
from tests.support import (
    FIRST_DATE,
    assert_same_rows,
    collect_by_series,
    make_calendar_df,
    make_df,
    make_histories,
    collect_sorted_rows,
    count_rows_per_task,
    get_scale_dir,
)

_ = None
WIDE_DDL = (
    "d_10 int, item_id string, dept_id string, d_9 double, store_id string, d_11 double"
)


def day(offset):
    return FIRST_DATE + timedelta(offset)


def test_melt_preserves_nulls_and_selects_day_columns_by_prefix(spark):
    matrix = SalesMatrix(make_df(spark, WIDE_DDL, [(2, "0", "D", -0.5, "S", _)]))
    assert collect_sorted_rows(matrix.melt(), "dept_id", "d", "sales") == [
        ("D", "d_10", 2),
        ("D", "d_11", _),
        ("D", "d_9", -0.5),
    ]


def test_histories_use_calendar_order_not_column_order(spark):
    matrix = SalesMatrix(make_df(spark, WIDE_DDL, [(2, "0", "D", 1.0, "S", 3.0)]))
    day_axis = DayAxis.of(make_calendar_df(spark, 20)).covering(matrix.day_columns)
    daily_df = Histories.of(matrix, day_axis).daily()
    assert collect_sorted_rows(daily_df, "date", "sales") == [
        (day(8), 1),
        (day(9), 2),
        (day(10), 3),
    ]


def test_single_file_and_multi_file_matrices_produce_same_rows(spark, tmp_path):
    inputs = ParquetInputs(spark, get_scale_dir("sf0.001"))
    matrix = pq.read_table(inputs.path("sales_wide"))
    rows_per_file = max(1, matrix.num_rows // spark.sparkContext.defaultParallelism)
    (tmp_path / "sales_wide.parquet").mkdir()
    for start in range(0, matrix.num_rows, rows_per_file):
        path = tmp_path / "sales_wide.parquet" / f"{start}.parquet"
        pq.write_table(matrix.slice(start, rows_per_file), path)
    multi_file_histories = Histories.of(
        ParquetInputs(spark, str(tmp_path)).sales, inputs.days
    )
    assert_same_rows(
        *(
            histories.daily().select("id", "date", "sales")
            for histories in (multi_file_histories, inputs.histories())
        )
    )


def test_rejects_day_columns_missing_from_calendar(spark):
    with pytest.raises(InputError, match="without a calendar row: d_99"):
        DayAxis.of(make_calendar_df(spark, 5)).covering(["d_1", "d_99"])


def test_days_missing_from_matrix_have_no_rows_or_indices(spark):
    schema = "item_id string, store_id string, d_7 double, d_2 double, d_5 double"
    matrix = SalesMatrix(make_df(spark, schema, [("0", "S", 7.0, 2.0, 5.0)]))
    day_axis = DayAxis.of(make_calendar_df(spark, 8)).covering(matrix.day_columns)
    histories = Histories.of(matrix, day_axis)
    assert collect_sorted_rows(
        histories.daily("d"), "day_no", "date", "d", "sales"
    ) == [
        (0, day(1), "d_2", 2),
        (1, day(4), "d_5", 5),
        (2, day(6), "d_7", 7),
    ]
    assert collect_by_series(histories.before(day(6)).daily(), "sales") == [[2, 5]]
    assert collect_by_series(
        histories.over(day_axis.whole_calendar()).daily(), "sales"
    ) == [[_, 2, _, _, 5, _, 7, _]]
    assert collect_by_series(
        histories.over(day_axis.between(day(0), day(7))).daily(), "sales"
    ) == [[_, 2, 5, 7, _]]


def test_rejects_calendar_exceeding_max_days_setting(spark):
    session = spark.newSession()
    session.conf.set(MAX_DAYS_SETTING, "4")
    with pytest.raises(InputError, match="from 1 to 4 rows"):
        DayAxis.of(make_calendar_df(session, 5))


@pytest.mark.parametrize(
    "spoil",
    [
        pytest.param(lambda df: df.union(df.limit(1)), id="repeated day"),
        pytest.param(lambda df: df.filter("d <> 'd_3'"), id="gap"),
        pytest.param(
            lambda df: df.withColumn("d", F.nullif("d", F.lit("d_2"))), id="no label"
        ),
        pytest.param(lambda df: df.limit(0), id="empty"),
    ],
)
def test_rejects_invalid_calendar(spark, spoil):
    with pytest.raises(InputError):
        DayAxis.of(spoil(make_calendar_df(spark, 5)))


def test_rejects_matrix_without_day_columns(spark):
    with pytest.raises(InputError, match="no column that starts with"):
        SalesMatrix(make_df(spark, "item_id string, dept_id string", [])).melt()


@pytest.mark.parametrize(
    ("first", "last", "expected"),
    [(0, 5, [_, _, 2, 3, _, _]), (3, 4, [3, _]), (0, 0, [_]), (5, 5, [_]), (2, 2, [2])],
)
def test_histories_reindex_to_another_day_axis(spark, first, last, expected):
    histories = make_histories(spark, range(6))
    sliced = histories.over(histories.days.between(day(2), day(3)))
    assert collect_by_series(
        sliced.over(histories.days.between(day(first), day(last))).daily(), "sales"
    ) == [expected]


def test_empty_date_range_returns_no_rows(spark):
    histories = make_histories(spark, [1, 2])
    assert histories.before(day(-5)).daily().isEmpty()
    assert histories.daily(since=day(2)).isEmpty()


def test_daily_rows_are_aligned_with_histories(spark):
    offsets_by_item = {
        "0": [0, 2, 4],
        "1": [1, 2],
        "2": [-1, 5],
        "3": range(5),
        "unknown": [1],
    }
    rows = [
        (item, "S", day(n), n)
        for item, offsets in offsets_by_item.items()
        for n in offsets
    ]
    extra_df = make_df(
        spark, "item_id string, store_id string, date date, value int", rows
    )
    daily_df = (
        make_histories(spark, *[[0] * 5] * 4)
        .with_rows("extra", extra_df, ["value"])
        .daily()
    )
    assert collect_by_series(
        daily_df.withColumn("value", F.col("extra.value")), "value"
    ) == [
        [0, _, 2, _, 4],
        [_, 1, 2, _, _],
        [_] * 5,
        [0, 1, 2, 3, 4],
    ]


def test_histories_join_parallelism_scales_with_cell_count(
    spark, many_files_dir, monkeypatch
):
    inputs = ParquetInputs(spark, many_files_dir)
    num_tasks = 4 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        "demandprep.operators.histories.CELLS_PER_TASK",
        inputs.sales.cell_count() // num_tasks,
    )
    labels_df = inputs.sales.series().selectExpr("item_id", "store_id", "id AS label")
    rows_per_task = count_rows_per_task(
        inputs.histories().join(labels_df).frame, "label"
    )
    assert (
        sum(rows_per_task) == labels_df.count()
        and len(rows_per_task) > min(num_tasks, sum(rows_per_task)) / 2
    )


def test_very_wide_matrix_uses_smaller_parquet_reader_batch_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("demandprep.operators.matrix.readers_per_file", lambda df: 1)
    day_columns = {
        f"d_{day_no}": [float(day_no + row) for row in range(200)]
        for day_no in range(1000)
    }
    pq.write_table(
        pa.table({"item_id": list(range(200)), **day_columns}),
        tmp_path / "sales_wide.parquet",
    )
    packed_df = ParquetInputs(spark, str(tmp_path)).sales.pack(
        list(day_columns), "sales"
    )
    assert dict(packed_df.collect()) == {
        row: list(range(row, row + 1000)) for row in range(200)
    }
    scan = packed_df._jdf.queryExecution().sparkPlan().collectLeaves().head()
    batch_size_key = "spark.sql.parquet.columnarReaderBatchSize"
    assert (
        int(scan.relation().sparkSession().conf().get(batch_size_key))
        < 200
        < int(spark.conf.get(batch_size_key))
    )
