"""Reproducible sampling of series.

Sampling orders series by a seeded hash of their key, so the result does not depend on row order,
partitioning or task retries.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandprep.functions.numeric import sample_std
from demandprep.operators.joins import broadcast_if_small, distinct_series
from demandprep.operators.quantiles import exact_quantiles
from demandprep.operators.tables import aggregate_to_rows, take_top_n, record
from demandprep.schemas import SERIES_KEY
from demandprep.session import checkpointed
from demandprep.settings import INTERMITTENT, SampleSettings

TERTILES = (Fraction(1, 3), Fraction(2, 3))
TERTILE_LABELS = ("low", "mid", "high")
TERTILE_COLUMNS = {"cv": "cv_tertile", "mean_sales": "mean_tertile"}
STRATUM_KEY = ["demand_type", "stratum"]
STRATUM_SALT_BUCKETS = 256
COMPARISON_METRICS = ("mean_sales", "cv", "zero_ratio", "missing_ratio", "trend_slope")


def filter_sampleable(profile: DataFrame) -> DataFrame:
    """Keep the series with enough sales to have a coefficient of variation."""
    return profile.filter(F.col("cv").isNotNull())


def quantile_bin(
    value: Column, edges: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the first bin edge that is >= the value, or the last label if there is none."""
    matches = (
        F.when(value <= edge, label) for edge, label in zip(edges, labels, strict=False)
    )
    return F.coalesce(*matches, F.lit(labels[-1]))


def assign_strata(profile: DataFrame) -> DataFrame:
    """Assign a stratum to each sampleable series of a stored or checkpointed profile.

    Tertiles are computed across both demand types. Intermittent series are stratified by
    variability, regular ones by variability and volume.
    """
    series = filter_sampleable(profile).select(
        *SERIES_KEY, "demand_type", *TERTILE_COLUMNS
    )
    edges = exact_quantiles(series, list(TERTILE_COLUMNS), TERTILES)
    tertiles = {
        name: quantile_bin(F.col(metric), edges[metric], TERTILE_LABELS)
        for metric, name in TERTILE_COLUMNS.items()
    }
    stratum = F.when(_is_intermittent(), F.col("cv_tertile")).otherwise(
        F.concat_ws("_", *tertiles)
    )
    return series.withColumns(tertiles).withColumn("stratum", stratum)


def allocate_quotas(
    strata: DataFrame, settings: SampleSettings = SampleSettings()
) -> DataFrame:
    """Allocate each demand type's target sample size proportionally across its strata.

    The largest stratum takes the rounding residual. The result has at most twelve rows.
    """
    type_window = Window.partitionBy("demand_type")
    size = F.col("stratum_size")
    rounded_quota = F.col("rounded_quota")
    target = F.when(_is_intermittent(), settings.intermittent).otherwise(
        settings.regular
    )
    share = size / F.sum(size).over(type_window)
    residual = target - F.sum(rounded_quota).over(type_window)
    return (
        strata.groupBy(*STRATUM_KEY)
        .agg(F.count("*").alias("stratum_size"))
        .withColumn("rounded_quota", F.rint(share * target).cast("bigint"))
        .withColumn(
            "is_largest",
            F.row_number().over(type_window.orderBy(size.desc(), "stratum")) == 1,
        )
        .withColumn(
            "quota", rounded_quota + F.when(F.col("is_largest"), residual).otherwise(0)
        )
        .withColumn("drawn", F.least("quota", "stratum_size"))
    )


def sample_by_quota(
    strata: DataFrame, settings: SampleSettings = SampleSettings()
) -> DataFrame:
    """Sample each stratum's quota, numbered by ``draw_no``; shortfalls are not reallocated to other strata.

    The constant limit on ``draw_no`` lets each task emit only its local top candidates, so a large
    stratum is never sorted in a single task. Spark applies this window group limit only to small limits,
    so for a large one the candidates are first selected within salted buckets of each stratum.
    """
    quotas = allocate_quotas(strata, settings).select(*STRATUM_KEY, "quota")
    max_rank = max(settings.intermittent, settings.regular)

    def take_top_candidates(df: DataFrame, *salt: Column) -> DataFrame:
        sample_window = Window.partitionBy(*STRATUM_KEY, *salt).orderBy(
            *_random_sort_keys(settings.seed)
        )
        ranked_df = df.withColumn("draw_no", F.row_number().over(sample_window))
        return ranked_df.filter(F.col("draw_no") <= max_rank)

    if max_rank > int(
        strata.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        strata = take_top_candidates(
            strata, F.pmod(F.hash(*SERIES_KEY), F.lit(STRATUM_SALT_BUCKETS))
        )
    return (
        take_top_candidates(strata)
        .join(F.broadcast(quotas), STRATUM_KEY)
        .filter(F.col("draw_no") <= F.col("quota"))
        .select(*STRATUM_KEY, "draw_no", *SERIES_KEY)
    )


def draw_stratified_sample(
    profile: DataFrame, settings: SampleSettings = SampleSettings()
) -> DataFrame:
    """Return a checkpointed stratified sample of a stored or checkpointed profile."""
    return checkpointed(sample_by_quota(assign_strata(profile), settings))


def measure_representativeness(profile: DataFrame, sample: DataFrame) -> DataFrame:
    """Compare the sample mean with the mean of all sampleable series, per demand type and profile metric.

    ``standardized_gap`` is the difference in means divided by the standard deviation of all those series.
    """
    is_sampled = F.col("drawn")
    series = join_sample(
        filter_sampleable(profile),
        sample.select(*SERIES_KEY, F.lit(True).alias("drawn")),
        "left",
    )

    def compare_metric(metric: str) -> Column:
        overall_mean = F.avg(metric)
        sample_mean = F.avg(F.when(is_sampled, F.col(metric)))
        return record(
            measure=metric,
            all_series=F.count("*"),
            sampled_series=F.count(is_sampled),
            all_mean=overall_mean,
            sample_mean=sample_mean,
            standardized_gap=F.try_divide(
                sample_mean - overall_mean, sample_std(F.col(metric))
            ),
        )

    return aggregate_to_rows(
        series, map(compare_metric, COMPARISON_METRICS), ["demand_type"]
    )


def sample_random_series(
    df: DataFrame, count: int, seed: int = SampleSettings.seed
) -> DataFrame:
    """Return a checkpointed random sample of ``count`` series from ``df``, numbered by ``draw_no``."""
    return checkpointed(
        take_top_n(distinct_series(df), _random_sort_keys(seed), count, "draw_no")
    )


def join_sample(df: DataFrame, sample: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``df`` to the sample on the series key; by default, only rows of sampled series are kept."""
    return df.join(broadcast_if_small(sample), SERIES_KEY, how)


def _random_sort_keys(seed: int) -> list[Column | str]:
    return [F.xxhash64(F.lit(seed), *SERIES_KEY), *SERIES_KEY]


def _is_intermittent() -> Column:
    return F.col("demand_type") == INTERMITTENT
