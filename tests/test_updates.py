"""Tests for incremental table updates: idempotency, ordering and preservation of unaffected data."""

import pytest
from pyspark.sql import functions as F

from demandprep.operators import cleaning, features, reports
from demandprep.plans.refresh import IncrementalFeatureTable
from demandprep.schemas import DAY_KEY, PRICE_KEY
from demandprep.sources.formats import csv_sink
from demandprep.sources.versioned import VersionedTable
from tests.support import assert_same_rows, file_versions, collect_sorted_rows


def current_reports(tables, feed_df):
    return reports.current_reports(feed_df, tables.sales.series(), tables.days)


def rebuild_features(tables):
    reports_df = current_reports(tables, tables.feed)
    days = tables.days.between(
        tables.days.first, reports_df.agg(F.max("date")).first()[0]
    )
    corrected_histories = reports.apply_reports(
        tables.histories().over(days), reports_df
    )
    return features.build_features_from_histories(
        cleaning.clean_histories(corrected_histories, tables.prices)
    )


def live_features(tables, folder):
    return IncrementalFeatureTable(folder, tables.histories(), tables.prices)


def test_incremental_refresh_matches_full_rebuild_without_scanning_features(
    odd_tables, folder, monkeypatch
):
    incremental = live_features(odd_tables, folder)
    feed_df = odd_tables.feed
    incremental.load()
    original_scan = VersionedTable._scan
    original_commit = VersionedTable.commit

    def scan_log_only(table, *args, **kwargs):
        assert table == incremental.log
        return original_scan(table, *args, **kwargs)

    def commit_log_then_fail(table, *args):
        original_commit(table, *args)
        raise OSError("stopped")

    is_historical = F.col("d") <= "d_1950"
    is_correction = (F.col("item_id") == "I20") & (F.col("report_id") % 2 == 0)
    with monkeypatch.context() as scan_patch:
        scan_patch.setattr(VersionedTable, "_scan", scan_log_only)
        incremental.refresh(
            current_reports(odd_tables, feed_df.filter(is_historical & ~is_correction))
        )
        with monkeypatch.context() as commit_patch, pytest.raises(
            OSError, match="stopped"
        ):
            commit_patch.setattr(VersionedTable, "commit", commit_log_then_fail)
            incremental.refresh(
                current_reports(
                    odd_tables, feed_df.filter(~is_historical & ~is_correction)
                )
            )
        assert not incremental.refresh(
            current_reports(odd_tables, feed_df.limit(0))
        ).isEmpty()
        changes_df = incremental.refresh(
            current_reports(odd_tables, feed_df.filter(is_correction))
        )
        assert collect_sorted_rows(
            changes_df.select("item_id", "outcome").distinct()
        ) == [("I20", "updated")]
        assert incremental.refresh(
            current_reports(odd_tables, feed_df.limit(0))
        ).isEmpty()
    assert_same_rows(incremental.table.read(), rebuild_features(odd_tables))
