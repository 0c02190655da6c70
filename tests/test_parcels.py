"""Tests that serialized row batches round-trip losslessly and are encoded compactly."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from demandprep.operators import parcels
from demandprep.operators.parcels import RowBatches
from tests.support import assert_same_rows


@pytest.mark.parametrize("count", [0, 25_000])
def test_shuffle_preserves_rows_and_group_keys(spark, monkeypatch, count):
    def append_key_column(key, table):
        return table.append_column(
            "key", pa.array([key["key"]] * len(table), pa.int64())
        )

    monkeypatch.setattr(parcels, "BUFFERED_ROWS", 100)
    input_df = spark.range(count, numPartitions=2).selectExpr(
        "IF(id = 3, NULL, date_from_unix_date(hash(id) % 20000)) AS date",
        "array('', NULL, '灯祭')[id % 3] AS text",
        "float(nullif(id % 4, 1)) AS number",
        "nullif(id % 7, 0) AS key",
    )
    shuffled_batches = RowBatches.of(input_df, ["key"]).transform(
        lambda df: df.repartition(3, "key")
    )
    assert_same_rows(
        shuffled_batches.map_groups(append_key_column, input_df.schema), input_df
    )


def test_daily_rows_encode_to_about_one_byte_each(spark):
    exprs = (
        "id DIV 2000 AS key",
        "date_from_unix_date(int(id % 2000)) AS date",
        "hash(id) % 3 AS sales",
    )
    batches_df = RowBatches.of(
        spark.range(20_000, numPartitions=2).selectExpr(*exprs), ["key"]
    ).frame
    num_batches, total_bytes = batches_df.agg(
        F.count("*"), F.sum(F.length("parcel"))
    ).first()
    assert num_batches == 10 and total_bytes < 30_000


def test_low_cardinality_doubles_encode_to_about_one_byte_each(spark):
    exprs = "id DIV 2000 AS key", "pmod(hash(id), 40) / 7 AS mean"
    means_df = spark.range(20_000, numPartitions=2).selectExpr(*exprs)
    (total_bytes,) = (
        RowBatches.of(means_df, ["key"]).frame.agg(F.sum(F.length("parcel"))).first()
    )
    assert total_bytes < 22_000


def test_floats_round_trip_exactly_at_any_cardinality(spark):
    input_df = spark.range(3000, numPartitions=1).selectExpr(
        "0 AS key",
        "double(array('NaN', '-0.0', '0.0', 'Infinity', '1e-320', NULL)[id % 6]) AS special",
        "id % 300 / 7 AS many",
        "id / 7 AS all_distinct",
        "float(NULL) AS empty",
    )
    actual_df = RowBatches.of(input_df, ["key"]).map_groups(
        lambda _, group: group, input_df.drop("key").schema
    )
    assert list(map(repr, actual_df.collect())) == list(
        map(repr, input_df.drop("key").collect())
    )
