"""Tests for the preparation pipeline: individual steps, reruns, restarts, validation and the CLI."""

import json
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from demandprep import cli
from demandprep.plans.outputs import (
    CLEAN,
    FEATURES,
    FOLDS,
    SAMPLING_PROFILE,
    SELECTED_SERIES,
    OutputFolder,
)
from demandprep.plans.report import HEADLINE_COLUMNS
from demandprep.queries.common_sql import PRE_TEST_PROFILE
from demandprep.queries.preparation_sql import MODEL_FEATURE_TABLE
from tests.support import assert_same_rows, file_versions, collect_sorted_rows, run_sql

DOWNSTREAM_OUTPUTS = [
    "features",
    "sampling_profile",
    "analysis_profile",
    "selected_series",
    "folds",
]
VALIDATED_OUTPUTS = [FEATURES, SAMPLING_PROFILE, SELECTED_SERIES, FOLDS]


def test_prepare_handles_calendar_gaps_and_reads_sample_settings_file(
    spark, odd_dir, tmp_path
):
    raw_dir = Path(shutil.copytree(odd_dir, tmp_path / "raw"))
    gap_cols = [f"d_{day_no}" for day_no in (1500, *range(1700, 1720), 1858, 1859)]
    pq.write_table(
        pq.read_table(raw_dir / "sales_wide.parquet").drop(gap_cols),
        raw_dir / "sales_wide.parquet",
    )
    settings_path = tmp_path / "sample.json"
    settings_path.write_text(
        '{"n_series": 30, "random_state": 1, "min_intermittent": 4, "max_intermittent": 8}'
    )
    outputs = OutputFolder(spark, str(tmp_path / "run"))
    argv = [
        "prepare",
        "--tables",
        str(raw_dir),
        "--output",
        outputs.root,
        "--sample-settings",
        str(settings_path),
    ]
    assert cli.main(argv) == 0
    assert_same_rows(outputs.read(FEATURES), run_sql(str(raw_dir), MODEL_FEATURE_TABLE))
    assert_same_rows(
        outputs.read(SAMPLING_PROFILE), run_sql(str(raw_dir), PRE_TEST_PROFILE)
    )
    assert (
        outputs.facts(SELECTED_SERIES).items()
        >= {"regular": 24, "intermittent": 6}.items()
    )


def test_cli_explore_writes_outputs_and_overwrites_on_rerun(spark, odd_dir, tmp_path):
    for _ in range(2):
        assert (
            cli.main(["explore", "--tables", odd_dir, "--output", str(tmp_path)]) == 0
        )
    extra_outputs = {
        "log_sales_histograms",
        "month_by_category",
        "wday_by_category",
        "table_shapes",
    }
    assert {path.name for path in (tmp_path / "exploration").iterdir()} == {
        *HEADLINE_COLUMNS,
        *extra_outputs,
    }
    shapes_df = spark.read.parquet(str(tmp_path / "exploration" / "table_shapes"))
    assert collect_sorted_rows(shapes_df.filter("table = 'joined'")) == [
        ("joined", 180 * 475, 22)
    ]


def test_cli_fails_when_upstream_outputs_are_missing(spark, tmp_path):
    assert cli.main(["prepare", "--output", str(tmp_path), "--step", "profile"]) == 1
