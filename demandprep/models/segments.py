"""K-means segmentation of series based on their demand profiles."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandprep.functions.numeric import sample_std
from demandprep.operators.sampling import filter_sampleable
from demandprep.operators.tables import named, record
from demandprep.schemas import SERIES_KEY

NUM_SEGMENTS = 6
SCORE_COLUMNS = ["volume_score", "cv_score", "zero_score"]
# Retry k-means with the next seed while the within-cluster sum of squares exceeds this fraction of the total.
ACCEPTABLE_SPREAD = 0.25
SEEDS = (42, 43, 44, 45, 46)

Centroid = Sequence[float]


def compute_z_scores(profile_df: DataFrame) -> DataFrame:
    """Compute z-scores for volume, variability and sparsity. The profile should be stored or checkpointed."""
    features = dict(
        zip(SCORE_COLUMNS, (F.log1p("mean_sales"), F.col("cv"), F.col("zero_ratio")))
    )
    features_df = filter_sampleable(profile_df).select(*SERIES_KEY, *named(features))
    moments = features_df.agg(
        *(F.array(F.avg(name), sample_std(F.col(name))) for name in SCORE_COLUMNS)
    ).first()
    return features_df.withColumns(
        {
            name: (F.col(name) - mean) / std if std else F.lit(0.0)
            for name, (mean, std) in zip(SCORE_COLUMNS, moments)
        }
    )


def assign_segments(
    scores_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Add ``segment``, numbered from 1 by ascending volume. No segment is empty, given enough distinct points."""
    centroids = _fit_best_centroids(scores_df, num_segments)
    return _with_nearest_centroid(
        scores_df, _reseed_empty_clusters(scores_df, centroids, num_segments)
    ).drop("distance")


def segment_centres(segmented_df: DataFrame) -> DataFrame:
    """Return the series count and mean scores of each segment."""
    means = (F.avg(name).alias(name) for name in SCORE_COLUMNS)
    return segmented_df.groupBy("segment").agg(
        F.count("*").alias("series_count"), *means
    )


def _fit_best_centroids(scores_df: DataFrame, num_segments: int) -> list[Centroid]:
    total_sum_of_squares = scores_df.agg(
        F.sum(_squared_distance([0.0] * len(SCORE_COLUMNS)))
    ).first()[0]
    if not total_sum_of_squares:
        return [[0.0] * len(SCORE_COLUMNS)]
    features_df = scores_df.select(
        array_to_vector(F.array(*SCORE_COLUMNS)).alias("features")
    )
    attempts = []
    for seed in SEEDS:
        model = KMeans(k=num_segments, seed=seed, tol=1e-2).fit(features_df)
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        attempts.append((model.summary.trainingCost, centroids))
        if model.summary.trainingCost <= ACCEPTABLE_SPREAD * total_sum_of_squares:
            break
    return min(attempts)[1]


def _reseed_empty_clusters(
    scores_df: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Drop empty clusters and add the farthest point as a new centroid until enough clusters are populated."""
    while True:
        stats_df = _with_nearest_centroid(scores_df, centroids).agg(
            F.collect_set("segment"), F.max(F.struct("distance", *SCORE_COLUMNS))
        )
        used_segments, farthest = stats_df.first()
        if farthest is None:
            return centroids
        centroids = sorted(centroids[segment - 1] for segment in used_segments)
        if len(centroids) == num_segments or farthest.distance == 0:
            return centroids
        centroids = sorted([list(farthest[1:]), *centroids])


def _with_nearest_centroid(
    scores_df: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    candidates = (
        record(distance=_squared_distance(c), segment=i)
        for i, c in enumerate(centroids, 1)
    )
    nearest = F.array_min(F.array(*candidates)).alias("nearest")
    return scores_df.select("*", nearest).select(*scores_df.columns, "nearest.*")


def _squared_distance(centroid: Centroid) -> Column:
    return sum(
        F.pow(F.col(name) - coordinate, 2)
        for name, coordinate in zip(SCORE_COLUMNS, centroid)
    )
