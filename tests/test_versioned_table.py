"""Tests for versioned tables: upserts, appends, compaction and soft deletes."""

import shutil
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from demandprep.errors import MissingOutputError
from demandprep.operators import joins
from demandprep.schemas import INT, build_schema
from demandprep.session import create_small_df
from demandprep.sources import versioned
from demandprep.sources.versioned import SoftDeleteTable, VersionedTable
from tests.support import (
    FIRST_DATE,
    assert_same_rows,
    make_calendar_df,
    collect_sorted_rows,
)

SCHEMA = build_schema(key=INT, value=INT)


@pytest.fixture
def table(folder):
    return VersionedTable(folder, SCHEMA, ["key"])


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA).coalesce(1)


def test_new_table_is_empty(table):
    assert table.version() is None
    assert collect_sorted_rows(table.read()) == []


@pytest.mark.parametrize(
    "broadcast_limit", [0, 100], ids=["many changes", "few changes"]
)
def test_commit_upserts_rows_by_key(table, rows, monkeypatch, broadcast_limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", broadcast_limit)
    table.load(rows((1, 10), (2, 20)))
    table.commit(rows((2, None), (3, 30)))
    table.load(rows((9, 90)))
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, None), (3, 30)]
    assert collect_sorted_rows(
        table.lookup(rows((1, 0), (2, 0), (4, 0)).select("key"))
    ) == [(1, 10), (2, None)]


def test_failed_commit_leaves_table_unchanged(table, rows):
    table.load(rows((1, 10)))
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(table.read().withColumn("value", F.raise_error("stopped")))
    assert collect_sorted_rows(table.read()) == [(1, 10)]
    table.commit(rows((1, 11)))
    assert collect_sorted_rows(table.read()) == [(1, 11)]


def test_commit_is_idempotent_and_rejects_version_gaps(folder, rows):
    log_table = VersionedTable(folder, SCHEMA)
    for version in (1, 1, 2, 1):
        log_table.commit(rows((version, 0)), version)
    assert collect_sorted_rows(log_table.read()) == [(1, 0), (2, 0)]
    with pytest.raises(MissingOutputError):
        log_table.commit(rows(), 4)


@pytest.mark.parametrize("keys", [["key"], []], ids=["upserts", "appends"])
def test_compaction_preserves_rows_and_supersedes_old_versions(
    folder, rows, monkeypatch, keys
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = VersionedTable(folder, SCHEMA, keys)
    written_rows = [(0, 0), (9, 0)]
    table.load(rows(*written_rows))
    for version in range(1, 8):
        written_rows.append((version % 3, version))
        table.commit(rows(written_rows[-1]))
        for path in table.superseded_folders():
            shutil.rmtree(path)
        assert collect_sorted_rows(table.read()) == sorted(
            dict(written_rows).items() if keys else written_rows
        )
    assert sorted(folder.children()) == ["v0", "v4", "v6", "v7"]


def test_periodic_full_compaction_includes_initial_load(
    table, rows, folder, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    monkeypatch.setattr(versioned, "WHOLE_TABLE_EVERY", 4)
    table.load(rows((0, 0), (9, 0)))
    for version in range(1, 6):
        table.commit(rows((version % 3, version)))
    for path in table.superseded_folders():
        shutil.rmtree(path)
    assert sorted(folder.children()) == ["v4", "v5"]
    assert collect_sorted_rows(table.read()) == [(0, 3), (1, 4), (2, 5), (9, 0)]


def test_single_day_lookup_prunes_other_partitions(spark, folder, tmp_path, capsys):
    days_df = (
        make_calendar_df(spark, 400)
        .selectExpr("'I' AS item_id", "'S' AS store_id", "date")
        .coalesce(1)
    )
    table = VersionedTable(folder, days_df.schema, days_df.columns, period_key="date")
    table.load(days_df)
    files = tmp_path.rglob("*.parquet")
    other_files = [
        file
        for file in files
        if FIRST_DATE not in pq.read_table(file)["date"].to_pylist()
    ]
    assert len(other_files) >= 4
    for file in other_files:
        file.write_text("deliberately corrupted for the test")
    result_df = table.lookup(days_df.filter(F.col("date") == FIRST_DATE))
    assert collect_sorted_rows(result_df) == [("I", "S", FIRST_DATE)]
    result_df.explain("formatted")
    assert "EqualTo(bucket," in capsys.readouterr().out


def test_replace_soft_deletes_removed_rows_and_skips_unchanged_rows(
    spark, folder, rows, monkeypatch
):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = SoftDeleteTable(folder, SCHEMA, ["key"])
    table.commit(rows((1, 10), (2, 20), (3, None), (4, 40)))
    table.commit(rows((6, 60)))
    table.replace(rows((1, 10), (2, 20), (3, None)), rows((2, 21), (3, None), (5, 50)))
    assert collect_sorted_rows(spark.read.parquet((folder / "v3").path), "key") == [
        (1,),
        (2,),
        (5,),
    ]
    table.replace(rows((6, 60)), rows())
    assert collect_sorted_rows(table.read()) == [(2, 21), (3, None), (4, 40), (5, 50)]
    assert collect_sorted_rows(table.lookup(rows((1, 0), (2, 0)).select("key"))) == [
        (2, 21)
    ]


def test_large_change_set_prefilters_stored_rows_before_join(
    spark, folder, monkeypatch
):
    def make_daily_df(num_rows, value):
        date_col = F.date_add(F.lit(FIRST_DATE), F.expr("int(id DIV 100)")).alias(
            "date"
        )
        return spark.range(num_rows).select(
            F.expr("int(id % 100) AS key"), date_col, F.lit(value).alias("value")
        )

    def spy_join(left, right, on=None, how=None):
        if how in ("left_semi", "left_anti") and "value" in left.columns:
            left_row_counts.append(left.count())
        return original_join(left, right, on, how)

    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 100)
    is_changed = (F.col("key") == 3) | (F.col("date") >= FIRST_DATE + timedelta(50))
    stored_df = make_daily_df(5000, 1)
    changes_df = make_daily_df(6000, 2).filter(is_changed)
    table = VersionedTable(folder, stored_df.schema, ["key", "date"], period_key="date")
    table.load(stored_df, gather=False)
    table.commit(changes_df)
    left_row_counts = []
    original_join = type(stored_df).join
    monkeypatch.setattr(type(stored_df), "join", spy_join)
    assert_same_rows(table.read(), stored_df.filter(~is_changed).union(changes_df))
    assert_same_rows(
        table.lookup(changes_df.selectExpr("date", "bigint(key) AS key")), changes_df
    )
    assert 50 <= left_row_counts[0] < 100 and 50 <= left_row_counts[1] < 100
