"""Tests that incremental daily updates reprocess only recent weeks and still match a full rebuild."""

import random
import shutil
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from demandprep import schemas
from demandprep.functions import arrays, tallies
from demandprep.operators import cleaning, features, profiling, reports, revisions
from demandprep.operators.tables import get_latest_per_key
from demandprep.plans.refresh import IncrementalFeatureTable
from demandprep.queries import streams, streams_sql
from demandprep.session import create_small_df
from demandprep.settings import CleanSettings
from tests.support import (
    FIRST_DATE,
    make_arrow_table,
    assert_same_rows,
    make_df,
    make_histories,
    collect_sorted_rows,
    run_sql,
)

HISTORY_DAYS = 200


def test_fences_from_updated_tally_match_full_recompute(spark):
    rng = random.Random(7)

    def random_values():
        return [
            rng.choice([None, -1, 0, 0.25, 1, 1, 2, 3, 90])
            for _ in range(rng.randrange(8))
        ]

    ddl = "kept array<double>, gone array<double>, added array<double>"
    cases_df = make_df(
        spark,
        ddl,
        [(random_values(), random_values(), random_values()) for _ in range(300)],
    ).coalesce(1)
    initial, removed, added = map(
        tallies.of_positive, (F.concat("kept", "gone"), F.col("gone"), F.col("added"))
    )
    fences = tallies.fences(tallies.update_tally(initial, removed, added), 1.5)
    for actual, expected in cases_df.select(
        fences, arrays.fit_iqr_fences(F.concat("kept", "added"), 1.5)
    ).collect():
        assert actual == expected


@pytest.mark.parametrize(
    ("settings", "moved"),
    [
        (CleanSettings(), ["2"]),
        (CleanSettings(keep_zeros=True, fit_before=FIRST_DATE + timedelta(195)), []),
    ],
)
def test_full_history_is_reprocessed_only_for_old_corrections_or_changed_fences(
    spark, folder, monkeypatch, settings, moved
):
    steady_sales = [
        [1, 2, 2, None, 3, 3, 0, 4, 50, 2, 3][n % 11] for n in range(HISTORY_DAYS + 9)
    ]
    discontinued_sales = steady_sales[:190] + [None] * 19
    full_histories = make_histories(
        spark, steady_sales, discontinued_sales, [0] * 5 + [2] + [0] * 203, steady_sales
    )
    initial_histories = full_histories.before(
        FIRST_DATE + timedelta(HISTORY_DAYS)
    ).transform(lambda df: df.coalesce(1))
    weeks = [week.key for week in full_histories.days.weeks()]
    price_rows = [
        ("S", "0", weeks[2], 1.5),
        ("S", "1", weeks[1], 2.0),
        ("S", "1", weeks[29], 3.0),
    ]
    prices_df = create_small_df(spark, price_rows, schemas.PRICES)
    feature_table = IncrementalFeatureTable(
        folder, initial_histories, prices_df, settings
    )
    sent_reports = []
    revised_items = []
    feature_table.load()

    def spy_revise_histories(histories, *args):
        revised_items.extend(
            item for (item,) in collect_sorted_rows(histories.frame, "item_id")
        )
        return original_revise_histories(histories, *args)

    def refresh_and_get_revised(*updates):
        reported_at = datetime(2016, 1, 1) + timedelta(len(sent_reports))
        batch = [
            (item, "S", FIRST_DATE + timedelta(day), sales, reported_at, 1)
            for item, day, sales in updates
        ]
        sent_reports.extend(batch)
        revised_items.clear()
        feature_table.refresh(
            create_small_df(spark, batch, schemas.CURRENT_REPORTS).coalesce(1)
        )
        return revised_items

    original_revise_histories = revisions.revise_histories
    monkeypatch.setattr(revisions, "revise_histories", spy_revise_histories)
    assert (
        refresh_and_get_revised(
            ("0", HISTORY_DAYS, 70),
            ("1", 193, 3),
            ("2", HISTORY_DAYS, 0),
            ("3", HISTORY_DAYS - 28, None),
        )
        == []
    )
    assert refresh_and_get_revised(
        ("2", HISTORY_DAYS + 5, 9), ("3", HISTORY_DAYS - 28, 4)
    ) == [*moved, "3"]
    assert (
        refresh_and_get_revised(
            ("1", HISTORY_DAYS + 1, 2),
            ("2", HISTORY_DAYS + 6, 0),
            ("3", HISTORY_DAYS + 6, 3),
        )
        == []
    )

    reports_df = create_small_df(spark, sent_reports, schemas.CURRENT_REPORTS)
    extended = initial_histories.over(
        full_histories.days.before(FIRST_DATE + timedelta(HISTORY_DAYS + 7))
    )
    corrected = reports.apply_reports(
        extended, get_latest_per_key(reports_df, schemas.DAY_KEY, reports.REPORT_ORDER)
    )
    rebuilt_df = features.build_features_from_histories(
        cleaning.clean_histories(corrected, prices_df, settings)
    )
    assert_same_rows(feature_table.table.read(), rebuilt_df)


def test_series_stats_recompute_only_quarters_affected_by_batch(
    spark, odd_dir, tmp_path, monkeypatch
):
    data_dir = tmp_path / "data"
    feed_dir = tmp_path / "data" / "sales_feed.parquet"
    shutil.copytree(odd_dir, data_dir, ignore=shutil.ignore_patterns(feed_dir.name))
    feed_dir.mkdir()
    captured_dfs = []
    original_moments = profiling.quarterly_moments

    def process_batch(batch_id, day_label, sales):
        reported_at = datetime(2016, 6, batch_id)
        report = dict(
            store_id="CA_1", d=day_label, sales=sales, reported_at=reported_at
        )
        batch = [
            dict(report, item_id=f"I{n}", report_id=100 * batch_id + n)
            for n in range(9)
        ]
        pq.write_table(
            make_arrow_table(batch, schemas.FEED), feed_dir / f"{batch_id}.parquet"
        )
        return streams.stream_series_stats(spark, str(data_dir), str(tmp_path / "out"))

    process_batch(1, "d_1700", 1e15)
    monkeypatch.setattr(
        profiling,
        "quarterly_moments",
        lambda df: captured_dfs.append(df) or original_moments(df),
    )
    process_batch(2, "d_1942", 2)
    assert captured_dfs[-1].count() <= 9 * 91
    # Subtracting the spike from a running sum of squares would lose all precision (catastrophic cancellation).
    corrected_df = process_batch(3, "d_1700", 4)
    assert_same_rows(
        corrected_df, run_sql(str(data_dir), streams_sql.STREAM_SERIES_STATS)
    )
    assert captured_dfs[-1].count() == 9 * 91
