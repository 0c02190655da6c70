"""Tests for physical plan properties that determine whether the jobs scale."""

import math
import re
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from demandprep import session
from demandprep.operators import cleaning, features
from demandprep.plans.outputs import CLEAN
from demandprep.queries import backtests, exploration, models
from demandprep.queries import cleaning as cleaning_queries
from demandprep.sources.inputs import ParquetInputs
from demandprep.sources.storage import Location
from tests.support import collect_sorted_rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def large_histories(spark, many_files_dir):
    return ParquetInputs(spark, many_files_dir).histories()


@pytest.fixture
def checkpointed_plans(spark, monkeypatch, plan_of):
    """Capture the physical plan of every DataFrame checkpointed during the test."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(plan_of(df)) or original_checkpoint(df),
    )
    return plans


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_clean_sales_has_no_shuffle_sort_or_python_udf(large_histories, plan_of):
    plan = plan_of(
        cleaning.clean_sales(large_histories).daily().select("item_id", "date", "sales")
    )
    assert not re.search(r"Exchange|Sort |Window|Python|Pandas", plan)


def test_features_do_not_shuffle_daily_rows_and_broadcast_only_calendar(
    large_histories, odd_tables, plan_of
):
    plan = plan_of(
        features.build_features_from_histories(
            cleaning.clean_histories(large_histories, odd_tables.prices)
        )
    )
    assert count_shuffles(plan.partition("Generate posexplode")[0]) == 0
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plan) == ["day_no", "wm_yr_wk"]


def test_state_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    assert "EqualTo(state_id,CA)" in plan_of(
        cleaning_queries.state_demand_slice(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query", [cleaning_queries.state_demand_slice, models.intermittent_demand_rate]
)
def test_demand_type_filter_does_not_recompute_cleaning(
    spark, many_files_dir, plan_of, query
):
    plan = plan_of(query(spark, many_files_dir))
    assert not re.search(r"Filter .*sort_array", plan)
    assert plan.count("sort_array(filter(") == 1


def test_state_slice_semi_joins_prices_on_store_before_aggregating(
    spark, many_files_dir, plan_of
):
    plan = plan_of(cleaning_queries.state_demand_slice(spark, many_files_dir))
    assert re.search(r"Join \[store_id.*LeftSemi", plan.partition("partial_max")[2])


def test_compare_months_reads_only_day_columns_of_requested_months(
    spark, many_files_dir, odd_tables, capsys
):
    exploration.compare_months(spark, many_files_dir, months=[8]).explain("formatted")
    scanned_columns = set(re.findall(r"(d_\d+):double", capsys.readouterr().out))
    assert scanned_columns and scanned_columns <= {
        day.label for day in odd_tables.days if day.date.month == 8
    }
    assert exploration.compare_months(spark, many_files_dir, months=[]).isEmpty()


@pytest.mark.parametrize("query", [exploration.price_trend, backtests.fold_row_counts])
def test_unused_day_columns_are_pruned(spark, odd_dir, plan_of, query):
    assert not re.search(r"\bd_\d|NestedLoop|Cartesian", plan_of(query(spark, odd_dir)))


def test_shuffle_partitions_scale_with_input_size_and_never_decrease(
    spark, odd_dir, plan_of
):
    def get_num_partitions():
        shuffled_df = ParquetInputs(new_session, odd_dir).prices.repartition("item_id")
        return int(
            re.search(r"hashpartitioning\(\S+, (\d+)\)", plan_of(shuffled_df))[1]
        )

    new_session = spark.newSession()
    assert get_num_partitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))
    total_bytes = sum(
        size
        for _, size, _ in Location(
            spark, f"{odd_dir}/sell_prices.parquet"
        ).file_versions()
    )
    for bytes_per_partition in (100, 200):
        new_session.conf.set(session.BYTES_PER_PARTITION, bytes_per_partition)
        assert get_num_partitions() == math.ceil(total_bytes / 100)
    session.scale_shuffle_partitions(new_session, 100 * 10**12)
    assert get_num_partitions() == session.MAX_INITIAL_PARTITIONS


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    work_dirs = {session.resolve_work_dir(spark) for _ in range(2)}
    assert len(work_dirs) == 2
    assert all(
        work_dir.startswith(session.get_shared_dir(spark)) for work_dir in work_dirs
    )
    assert {work_dir.rpartition("/")[0] for work_dir in work_dirs} == {
        session.get_run_dir(spark)
    }
    assert session.get_run_dir(spark).endswith(spark.sparkContext.applicationId)


def test_config_overrides_inherit_parent_session_config_without_modifying_it(spark):
    parent_session = spark.newSession()
    timezone_key = "spark.sql.session.timeZone"
    parent_session.conf.set(timezone_key, "UTC")
    # The file system and its config key are fictitious.
    parent_session.conf.set("fs.example.region", "north")
    with session.with_session_config(
        parent_session.range(1), {timezone_key: "Asia/Tokyo"}
    ) as df:
        assert df.sparkSession.conf.get("fs.example.region") == "north"
    saved_df = session.saved(
        parent_session.sql("SELECT current_timezone() AS zone"),
        {timezone_key: "Asia/Tokyo"},
    )
    assert collect_sorted_rows(saved_df) == [("Asia/Tokyo",)]
    assert (
        saved_df.sparkSession is parent_session
        and parent_session.conf.get(timezone_key) == "UTC"
    )


def test_price_aggregation_and_join_share_partitioning(
    large_histories, odd_tables, plan_of
):
    cleaned_df = cleaning.clean_histories(
        replace(large_histories, tasks=3), odd_tables.prices
    ).frame
    assert count_shuffles(plan_of(cleaned_df)) == 3
    assert cleaned_df.rdd.getNumPartitions() == 3


def test_daily_table_scan_task_count_scales_with_file_count(spark, tmp_path):
    num_files = 3 * spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    CLEAN.sink(spark.range(10 * num_files, numPartitions=num_files), str(tmp_path))
    counts_df = (
        CLEAN.scan(spark, str(tmp_path), None)
        .select(F.spark_partition_id())
        .groupBy(1)
        .count()
    )
    assert collect_sorted_rows(counts_df, "count") == [(10,)] * num_files
    assert spark.conf.getAll == original_conf


def test_task_count_rounds_up_to_multiple_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    task_counts = [
        session.get_task_count_for_rows(spark, num_rows, 10)
        for num_rows in (0, 10 * num_cores, 10 * num_cores + 1)
    ]
    assert task_counts == [num_cores, num_cores, 2 * num_cores]
