"""Tests for exact quantiles, stratification, quota allocation and sampling."""

from collections import Counter

import numpy as np
import pytest

from demandprep.operators import sampling
from demandprep.plans.outputs import FEATURES, SELECTED_SERIES, OutputFolder
from demandprep.queries import preparation, profiles_sql
from demandprep.schemas import SERIES_KEY
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    get_scale_dir,
    run_sql_to_pandas,
)

RNG = np.random.default_rng(3)
PROFILE = (
    "item_id string, store_id string, demand_type string, cv double, mean_sales double"
)


@pytest.mark.parametrize(
    ("values", "labels"),
    [
        pytest.param(
            [1, 2, 2, 2, 3, 4], "low low low low high high", id="ties share a label"
        ),
        pytest.param(
            [1, 2, 3, 4], "low low mid high", id="an edge takes the lower label"
        ),
        pytest.param([5, 5, 5, None], "low low low", id="edges may coincide"),
        pytest.param([None], "", id="nothing to sample"),
    ],
)
def test_strata_are_assigned_by_tertile(spark, values, labels):
    rows = [(str(n), "S", "intermittent", cv, 1.0) for n, cv in enumerate(values)]
    strata_df = sampling.assign_strata(make_df(spark, PROFILE, rows))
    assert [
        row[1] for row in collect_sorted_rows(strata_df, "item_id", "stratum")
    ] == labels.split()


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        pytest.param([33, 34, 33], [8, 9, 8], id="one short"),
        pytest.param([38, 31, 31], [9, 8, 8], id="one over"),
        pytest.param([5, 5], [13, 12], id="tie goes to the first name"),
        pytest.param([1, 99], [0, 25], id="empty quota stays"),
    ],
)
def test_rounding_remainder_is_allocated_to_largest_stratum(spark, sizes, quotas):
    rows = [
        ("intermittent", str(stratum))
        for stratum, size in enumerate(sizes)
        for _ in range(size)
    ]
    quotas_df = sampling.allocate_quotas(
        make_df(spark, "demand_type string, stratum string", rows)
    )
    assert [
        row[1] for row in collect_sorted_rows(quotas_df, "stratum", "quota")
    ] == quotas


def test_stratified_sample_matches_stratum_quotas(spark, odd_dir, tmp_path):
    sample_df = preparation.stratified_series_sample(spark, odd_dir, str(tmp_path))
    sample_pdf = sample_df.toPandas()
    quotas_pdf = run_sql_to_pandas(odd_dir, profiles_sql.STRATUM_QUOTAS)
    expected = [
        (q.demand_type, q.stratum, n + 1)
        for q in quotas_pdf.itertuples()
        for n in range(q.drawn)
    ]
    assert collect_sorted_rows(
        sample_df, "demand_type", "stratum", "draw_no"
    ) == sorted(expected)
    assert (
        len(
            sample_pdf.drop_duplicates(SERIES_KEY).merge(
                run_sql_to_pandas(odd_dir, profiles_sql.SERIES_STRATA)
            )
        )
        == 100
    )
    outputs = OutputFolder(spark, str(tmp_path))
    assert_same_rows(outputs.read(SELECTED_SERIES), sample_df.select(*SERIES_KEY))
    metadata = outputs.facts(SELECTED_SERIES)
    assert (metadata["valid"], metadata["intermittent"], metadata["regular"]) == (
        True,
        25,
        75,
    )


def test_undersized_sample_is_written_but_marked_invalid(spark, tmp_path, caplog):
    sample_df = preparation.stratified_series_sample(
        spark, get_scale_dir("sf0.001"), str(tmp_path)
    )
    assert 0 < sample_df.count() < 100
    assert OutputFolder(spark, str(tmp_path)).facts(SELECTED_SERIES)["valid"] is False
    assert "the selection is invalid" in caplog.text


def test_random_sample_is_uniform_across_key_range(spark):
    series_df = make_df(
        spark,
        "item_id string, store_id string",
        [(f"{n:04}", "S") for n in range(10_000)],
    )
    decile_counts = Counter(
        row.item_id[0]
        for row in sampling.sample_random_series(series_df, 1_000).collect()
    )
    assert all(65 < decile_counts[digit] < 135 for digit in "0123456789")
