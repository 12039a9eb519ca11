"""Repository segmentation using k-means, as an alternative to the fixed star tiers."""

import logging
from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    isnotnull,
    lit,
    stddev_pop,
    when,
)

from starmill.clock import DEFAULT_AS_OF
from starmill.functions.repos import age_days
from starmill.plans.models.forks import with_log_counts
from starmill.sources.inputs import Source, read_input

log = logging.getLogger(__name__)

FEATURES = ("log_stars", "log_forks", "repo_age_days")

# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.02
_MAX_ITERATIONS = 100


def with_segments(df: DataFrame, segments: int) -> DataFrame:
    """Assign each row a ``segment`` by running k-means on features scaled to unit variance."""
    stddev_exprs = (
        when(F.min(name) < F.max(name), stddev_pop(name)) for name in FEATURES
    )
    stddevs = df.agg(*stddev_exprs).first()
    scaled = [col(name) / stddev for name, stddev in zip(FEATURES, stddevs) if stddev]
    if not scaled:
        return df.withColumn("segment", lit(0))

    vectors = df.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=segments,
        seed=0,
        tol=_TOLERANCE,
        maxIter=_MAX_ITERATIONS,
        predictionCol="segment",
    )
    return kmeans.fit(vectors).transform(vectors).drop("features")


def compute_segment_profiles(segmented: DataFrame) -> DataFrame:
    """Return the repository count and feature means for each segment."""
    means = (avg(name).alias(name) for name in FEATURES)
    return segmented.groupBy("segment").agg(count("*").alias("repo_count"), *means)


def cluster_repos(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = DEFAULT_AS_OF,
    segments: int = 8
) -> DataFrame:
    """Cluster repositories by stars, forks and age, and log each segment's profile."""
    repos = read_input(spark, source, "repos").filter(isnotnull("created_at"))
    features = with_log_counts(repos).select(
        "id", "log_stars", "log_forks", age_days(as_of)
    )
    segmented = with_segments(features, segments)
    for profile in sorted(compute_segment_profiles(segmented).collect()):
        log.info("segment profile: %s", profile.asDict())
    return segmented
