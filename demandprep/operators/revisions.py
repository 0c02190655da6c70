"""Apply new reports to cleaned series incrementally, using a per-series summary wherever that is exact.

A *summary* holds a series' most recent raw days, the price on the first of them, and the value counts (tally)
of all its positive forward-filled sales. That is enough to clean new and recently corrected days, and to detect
whether the outlier fences have changed. Earlier days can only change if they have, or after an older
correction; both cases require the full history.

A *revision* is a summary or a full history with the reports applied. In addition to its cleaned sales and
prices, it holds ``raw_by_day``, the updated ``tally`` and the previous ``stored_sales``.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep import schemas
from demandprep.functions import arrays, tallies
from demandprep.functions.numeric import exactly_one_null
from demandprep.operators import features
from demandprep.operators.days import DayAxis
from demandprep.operators.histories import BY_DAY_SUFFIX, PRICES, SALES, Histories
from demandprep.operators.joins import distinct_series
from demandprep.operators.prices import with_prices
from demandprep.operators.reports import corrected_sales
from demandprep.operators.tables import with_pushdown_barrier
from demandprep.schemas import SERIES_KEY
from demandprep.settings import LOOKBACK_DAYS, CleanSettings

# Reports for this many of the most recent stored days can be applied from the summary alone.
REVISABLE_DAYS = 28
TOLERANCE = 1e-9
RAW = "raw" + BY_DAY_SUFFIX
LABELS = [*SERIES_KEY, "state_id"]
SUMMARY = (
    f"item_id string, store_id string, state_id string, {SALES} array<double>, opening_price double, "
    "tally array<struct<value: double, days: int>>"
)


def get_summary_days(days: DayAxis, settings: CleanSettings) -> DayAxis:
    """Return the trailing days a summary covers: the revisable days, their lookback and the forward-fill limit."""
    return _last_n_days(days, REVISABLE_DAYS + LOOKBACK_DAYS + settings.fill_limit)


def build_initial_summaries(
    raw: Histories, prices: DataFrame, settings: CleanSettings
) -> DataFrame:
    """Build the initial summaries from raw histories."""
    tally = _count_positive_values(
        raw.days, arrays.fill_forward(F.col(SALES), settings.fill_limit), settings
    )
    with_tally = raw.with_columns({"tally": tally, RAW: F.col(SALES)})
    return build_next_summaries(
        with_prices(with_tally, prices, carry_forward=True), settings
    )


def build_next_summaries(revised: Histories, settings: CleanSettings) -> DataFrame:
    """Build the summaries that the next revision starts from."""
    recent_df = revised.over(get_summary_days(revised.days, settings)).frame
    return recent_df.select(
        *LABELS,
        F.col(RAW).alias(SALES),
        F.get(PRICES, 0).alias("opening_price"),
        "tally",
    )


def revise_summaries(
    summaries: Histories,
    new_reports: DataFrame,
    last: date,
    prices: DataFrame,
    settings: CleanSettings,
) -> Histories:
    """Extend summaries to the date ``last`` and apply one report per day.

    ``is_exact`` flags the series that do not need a full-history recompute. ``prices`` only needs to cover
    the summaries' first week onward.
    """
    revisable_days = _last_n_days(summaries.days, REVISABLE_DAYS)
    late_corrected_series = distinct_series(
        new_reports.filter(F.col("date") < revisable_days.first)
    )
    series = (
        summaries.over(summaries.days.between(summaries.days.first, last))
        .with_rows("reports", new_reports, ["sales"])
        .join(late_corrected_series.withColumn("reaches_back", F.lit(True)))
    )
    filled = _merge_and_fill(
        series,
        F.col(SALES),
        F.col("reports" + BY_DAY_SUFFIX),
        summaries.days.last,
        settings,
    )
    before, after = (
        _count_positive_values(series.days, F.col(name), settings)
        for name in ("stored_sales", SALES)
    )
    with_fences = _update_fences(
        filled,
        F.col("tally"),
        tallies.update_tally(F.col("tally"), before, after),
        settings,
    )

    # Capped values are rounded, so fences that are equal after rounding give identical results.
    old_fences, new_fences = (
        F.array(F.rint(f"{name}.lower_fence"), F.rint(f"{name}.upper_fence"))
        for name in ("stored_fences", "fences")
    )
    flagged = with_fences.with_columns(
        {"is_exact": F.isnull("reaches_back") & (old_fences == new_fences)}
    )
    capped = _apply_caps(flagged, settings, "opening_price", "is_exact")
    filled_prices = F.transform(
        PRICES, lambda price: F.coalesce(price, "opening_price")
    )
    return with_prices(capped, prices, carry_forward=True).with_columns(
        {PRICES: filled_prices}
    )


def revise_histories(
    raw: Histories,
    reports: DataFrame,
    stored_last: date,
    prices: DataFrame,
    settings: CleanSettings,
) -> Histories:
    """Revise full histories from each reported day's previous (``before``, if any) and latest (``after``) report."""
    series = raw.with_rows("reports", reports, ["before", "after"])
    by_day = F.col("reports" + BY_DAY_SUFFIX)
    filled = _merge_and_fill(
        series,
        corrected_sales(by_day["before"]),
        by_day["after"],
        stored_last,
        settings,
    )
    before, after = (
        _count_positive_values(series.days, F.col(name), settings)
        for name in ("stored_sales", SALES)
    )
    capped = _apply_caps(_update_fences(filled, before, after, settings), settings)
    return with_prices(capped, prices, carry_forward=True)


def changed_rows(revised: Histories) -> DataFrame:
    """Return the feature rows that are new or differ from the stored ones.

    Features depend only on past values, so each series is exploded starting at its first new or revised day.
    """
    is_revised = F.zip_with(
        SALES, "stored_sales", lambda new, old: ~new.eqNullSafe(old)
    )
    first_revised = (
        F.nullif(F.array_position(is_revised, True), F.lit(0)).cast("int") - 1
    )
    marked = revised.with_columns(
        {"first_change": F.least(first_revised, F.size("stored_sales"))}
    )
    marked = marked.transform(lambda df: with_pushdown_barrier(df.drop(RAW, "tally")))
    rows = features.build_features_from_histories(
        marked, since=F.col("first_change"), extra=["stored_sales", "day_no"]
    )

    old_values = {
        "sales": F.get("stored_sales", "day_no"),
        **features.history_features("stored_sales"),
    }
    rows = rows.withColumns(
        {f"old_{name}": value for name, value in old_values.items()}
    )
    differences = (_differs(F.col(name), F.col(f"old_{name}")) for name in old_values)
    is_changed = F.greatest(
        F.col("day_no") >= F.size("stored_sales"), *differences
    ).alias("is_changed")
    flagged_df = with_pushdown_barrier(rows.select(*schemas.FEATURES.names, is_changed))
    return flagged_df.filter("is_changed").drop("is_changed")


def _last_n_days(days: DayAxis, n: int) -> DayAxis:
    return days.between(list(days)[-n:][0].date, days.last)


def _merge_and_fill(
    series: Histories,
    before: Column,
    reports: Column,
    stored_last: date,
    settings: CleanSettings,
) -> Histories:
    stored_sales = F.slice(before, 1, series.days.position(stored_last) + 1)
    merged = series.with_columns(
        {"stored_sales": stored_sales, RAW: corrected_sales(reports)}
    )
    old_sales, new_sales = (
        arrays.fill_forward(F.col(name), settings.fill_limit)
        for name in ("stored_sales", RAW)
    )
    return merged.with_columns({"stored_sales": old_sales, SALES: new_sales})


def _count_positive_values(
    days: DayAxis, filled_sales: Column, settings: CleanSettings
) -> Column:
    cutoff = settings.fit_before
    return tallies.of_positive(
        F.slice(filled_sales, 1, len(days.before(cutoff))) if cutoff else filled_sales
    )


def _update_fences(
    histories: Histories, stored_tally: Column, tally: Column, settings: CleanSettings
) -> Histories:
    width = settings.fence_width
    with_tally = histories.with_columns(
        {"stored_fences": tallies.fences(stored_tally, width), "tally": tally}
    )
    return with_tally.with_columns({"fences": tallies.fences(F.col("tally"), width)})


def _apply_caps(histories: Histories, settings: CleanSettings, *kept: str) -> Histories:
    def clip(sales: str, fences: str) -> Column:
        return (
            arrays.clip_outliers(F.col(sales), F.col(fences), settings.keep_zeros)
            .cast("array<float>")
            .alias(sales)
        )

    capped_cols = clip("stored_sales", "stored_fences"), clip(SALES, "fences")
    return histories.transform(
        lambda df: df.select(*LABELS, RAW, "tally", *capped_cols, *kept)
    )


def _differs(new: Column, old: Column) -> Column:
    return exactly_one_null(new, old) | (F.abs(new - old) > TOLERANCE)
