"""Tests for file formats: lossless round trips and ingestion of external CSV and Parquet files."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from demandprep import schemas
from demandprep.errors import InputError
from demandprep.operators import cleaning
from demandprep.plans.outputs import CLEAN
from demandprep.sources import formats
from demandprep.sources.inputs import CsvInputs, ParquetInputs
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    replace_nulls_with_nan,
)

SAMPLE_SCHEMA = schemas.build_schema(
    day=schemas.DATE, name=schemas.STRING, value=schemas.DOUBLE
)
TEXTS = [
    "",
    " padded ",
    "NA",
    'a "quote", a comma',
    "back\\slash",
    "two\nlines",
    "#hash",
    "灯祭",
    None,
]


@pytest.mark.parametrize(
    ("sink", "scan"),
    [
        (formats.parquet_sink, formats.parquet_scan),
        (formats.csv_sink, formats.csv_scan),
        (formats.json_sink, formats.json_scan),
    ],
)
def test_table_round_trips_and_overwrites_existing_output(spark, tmp_path, sink, scan):
    rows = [
        (text, date(2016, 3, n + 1), n / 7 if n % 2 else None)
        for n, text in enumerate(TEXTS)
    ]
    df = make_df(spark, "name string, day date, value double", rows)
    for output_df in (df.limit(1), df):
        sink(output_df, str(tmp_path / "table"))
    assert collect_sorted_rows(
        scan(spark, str(tmp_path / "table"), df.schema)
    ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    "target", ["in put/table", "in put", "in put/../in put/table/"]
)
def test_sink_rejects_overwriting_its_input(spark, tmp_path, target):
    source_df = formats.write_and_reload(spark.range(3), f"{tmp_path}/in put/table")
    with pytest.raises(InputError, match="being read"):
        formats.parquet_sink(source_df, f"{tmp_path}/{target}")
    assert source_df.count() == 3


@pytest.mark.parametrize("target", ["", "notes.txt"])
def test_sink_rejects_overwriting_non_table_files(spark, tmp_path, target):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(InputError, match="not a table"):
        formats.csv_sink(spark.range(3), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_json_scan_reads_top_level_array(spark, tmp_path):
    (tmp_path / "all.json").write_text(
        json.dumps([{"day": "2016-03-01"}, {"value": 2}], indent=4)
    )
    actual_df = formats.json_scan(
        spark, str(tmp_path / "all.json"), SAMPLE_SCHEMA, one_array=True
    )
    assert collect_sorted_rows(actual_df) == [
        (None, None, 2),
        (date(2016, 3, 1), None, None),
    ]


def read_raw_csv_rows(spark, tmp_path, csv_text):
    (tmp_path / "raw.csv").write_text(csv_text, encoding="utf-8")
    return collect_sorted_rows(
        formats.read_raw_csv(spark, str(tmp_path / "raw.csv"), SAMPLE_SCHEMA)
    )


def test_raw_csv_maps_columns_by_header_and_parses_null_markers(spark, tmp_path):
    csv_text = (
        '\ufeffVALUE,other,name,day\nNaN,x,None,2016-03-01\n1.5,x,"none, ",2016-03-02\n'
    )
    expected = [(date(2016, 3, 1), None, None), (date(2016, 3, 2), "none, ", 1.5)]
    assert read_raw_csv_rows(spark, tmp_path, csv_text) == expected


# The files below are synthetic test data and are deliberately malformed.
@pytest.mark.parametrize(
    "line", ["03/01/2016,a,1", "2016-3-1,a,1", "2016-02-30,a,1", ",a,tbd", ",a,NAN"]
)
def test_raw_csv_rejects_malformed_values(spark, tmp_path, line):
    with pytest.raises(PySparkException, match="is not a valid"):
        read_raw_csv_rows(spark, tmp_path, f"day,name,value\n{line}\n")


def test_raw_csv_rejects_missing_column(spark, tmp_path):
    with pytest.raises(InputError, match="lacks the columns name"):
        read_raw_csv_rows(spark, tmp_path, "day,value\n")


def test_csv_inputs_accept_minimal_columns_and_multiline_values(spark, tmp_path):
    csv_texts = {
        "sales": 'item_id,store_id,state_id,d_1\n"two\nlines",S,CA,3\n',
        "calendar": "d,date,wm_yr_wk,weekday,month,event_name_1,snap_CA,snap_TX,snap_WI\n"
        "d_1,2011-01-29,1,Saturday,1,,1,0,0\n",
        "prices": 'store_id,item_id,wm_yr_wk,sell_price\nS,"two\nlines",1,2.5\n',
    }
    for name, text in csv_texts.items():
        (tmp_path / name).write_text(text)
    inputs = CsvInputs(
        spark, *(str(tmp_path / name) for name in csv_texts), line_breaks=True
    )
    clean_df = cleaning.build_clean_table(
        cleaning.clean_histories(inputs.histories(), inputs.prices)
    )
    assert collect_sorted_rows(
        clean_df, "item_id", "sales", "sell_price", "snap_ca"
    ) == [("two\nlines", 3, 2.5, 1)]


@pytest.mark.parametrize(
    ("stored_type", "read_type"),
    [
        (pa.timestamp("ns"), "date"),
        (pa.timestamp("us"), "date"),
        (pa.int64(), "bigint"),
    ],
)
def test_only_timezone_naive_timestamps_are_cast_to_date(
    spark, tmp_path, stored_type, read_type
):
    dates = [date(1969, 12, 31), date(2016, 3, 1)]
    values = pa.array(dates).cast(pa.timestamp("ns")).cast(stored_type)
    pq.write_table(pa.table({"date": values}), tmp_path / "one file.parquet")
    actual_df = formats.read_raw_parquet(
        spark, str(tmp_path / "one file.parquet"), "date"
    )
    assert actual_df.dtypes == [("date", read_type)]
    assert [row.date for row in actual_df.collect()] == (
        dates if read_type == "date" else values.to_pylist()
    )


@pytest.mark.parametrize("unit", ["ns", "us"])
def test_timestamps_are_not_cast_to_date_unless_all_at_midnight(spark, tmp_path, unit):
    timestamps = [datetime(2016, 3, 1), datetime(1969, 12, 31, 13, 0, 0, 1)]
    pq.write_table(
        pa.table({"date": pa.array(timestamps, pa.timestamp(unit))}),
        tmp_path / "f.parquet",
    )
    assert collect_sorted_rows(
        formats.read_raw_parquet(spark, str(tmp_path), "date")
    ) == sorted(zip(timestamps))


def test_nan_in_raw_tables_is_read_as_null(spark, odd_dir, tmp_path):
    for path in Path(odd_dir).iterdir():
        pq.write_table(
            replace_nulls_with_nan(pq.read_table(path)), tmp_path / path.name
        )
    actual = ParquetInputs(spark, str(tmp_path))
    expected = ParquetInputs(spark, odd_dir)
    assert_same_rows(actual.sales.melt(), expected.sales.melt())
    assert_same_rows(actual.prices, expected.prices)
    assert_same_rows(actual.feed, expected.feed)


@pytest.mark.parametrize("sink", [formats.parquet_sink, formats.replace_partitions])
def test_parquet_output_is_compressed_with_zstd(spark, tmp_path, sink):
    sink(spark.range(4).selectExpr("id", "id % 2 AS part"), str(tmp_path), ["part"])
    column_chunks = [
        pq.read_metadata(file).row_group(0).column(0)
        for file in tmp_path.rglob("*.parquet")
    ]
    assert {chunk.compression for chunk in column_chunks} == {"ZSTD"}


def test_nanosecond_midnight_timestamps_are_cast_to_date_before_and_after_epoch(
    spark, tmp_path
):
    dates = [date(1700, 3, 1), date(1969, 12, 31), None, date(2016, 2, 29)]
    path = tmp_path / "days.parquet"
    pq.write_table(pa.table({"date": pa.array(dates).cast(pa.timestamp("ns"))}), path)
    assert [
        row.date for row in formats.read_raw_parquet(spark, str(path), "date").collect()
    ] == dates


def make_daily_series_df(spark):
    """Build 50 series of 1,941 days each, with each series stored contiguously in date order."""
    return spark.range(50 * 1941, numPartitions=1).selectExpr(
        "string(id DIV 1941) AS item_id",
        "date_from_unix_date(int(15000 + id % 1941)) AS date",
        "id % 1941 DIV 7 AS wm_yr_wk",
        "IF(id % 1941 = 7, 'Easter', NULL) AS event_name_1",
    )


def test_daily_table_encodes_date_and_week_columns_compactly(spark, tmp_path):
    daily_df = make_daily_series_df(spark)
    CLEAN.sink(daily_df, str(tmp_path))
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.parquet"))
        < daily_df.count() / 5
    )
    assert_same_rows(CLEAN.scan(spark, str(tmp_path), None), daily_df)


def test_daily_table_writes_statistics_for_keys_but_not_calendar_columns(
    spark, tmp_path
):
    CLEAN.sink(make_daily_series_df(spark), str(tmp_path))
    columns = (
        pq.read_metadata(next(tmp_path.glob("*.parquet")))
        .row_group(0)
        .to_dict()["columns"]
    )
    assert [
        column["path_in_schema"] for column in columns if column["is_stats_set"]
    ] == ["item_id", "date"]
    stored_df = CLEAN.scan(spark, str(tmp_path), None)
    expected_counts = {
        "event_name_1 = 'Easter'": 50,
        "event_name_1 IS NULL": 50 * 1940,
        "wm_yr_wk = 3": 50 * 7,
    }
    assert {
        condition: stored_df.filter(condition).count() for condition in expected_counts
    } == expected_counts
