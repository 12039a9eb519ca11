"""Star count forecasts based on historical updates.

A repository's growth rate is measured between its oldest and newest known versions, then shrunk
towards the median relative growth rate across repositories. The shorter its history, the more
weight the median gets. Versions are ordered by the source's ``updated_at``, so late-arriving stale
updates do not distort the rate.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    percentile,
    struct,
    try_divide,
    unix_micros,
    when,
)

from starmill.schemas import UPDATE_ARRIVAL_ORDER
from starmill.sources.files import materialize
from starmill.sources.inputs import read_input

log = logging.getLogger(__name__)

# Updates fetched before this time are used for training, the rest for evaluation.
DEFAULT_CUTOFF = datetime(2025, 3, 22, tzinfo=timezone.utc)

# Weight of the median rate prior, in days of a repository's own history.
_MEDIAN_RATE_PRIOR_DAYS = 0.5

# Shorter histories are too noisy to include in the median rate.
_MIN_HISTORY_DAYS = 3

_RATE_DIGITS = 5

_MICROS_PER_DAY = 86_400e6


def forecast_stars(
    spark: SparkSession, source: str, *, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast each repository's last fetched star count from updates fetched before ``cutoff``.

    Logs the mean absolute error of both the forecast and the naive ``known_stars`` baseline.
    """
    updates = read_input(spark, source, "repo_updates").filter(
        col("stargazers_count") >= 0
    )
    histories = materialize(_build_star_histories(updates, cutoff), "star-tracks")

    stars = col("newest.stargazers_count")
    gain = stars - col("oldest.stargazers_count")
    span_days = _days_between("oldest", "newest")
    relative_rate = when(
        span_days >= _MIN_HISTORY_DAYS, try_divide(gain, stars * span_days)
    )
    median_rate = _median_rate(histories, relative_rate)
    rate = (gain + _MEDIAN_RATE_PRIOR_DAYS * median_rate * stars) / (
        span_days + _MEDIAN_RATE_PRIOR_DAYS
    )
    predicted = greatest(stars + rate * _days_between("newest", "target"), lit(0.0))

    forecast = histories.filter(isnotnull("target")).select(
        "id",
        "known_stars",
        col("target.updated_at").alias("target_at"),
        col("target.stargazers_count").alias("actual_stars"),
        predicted.alias("predicted_stars"),
    )
    errors = forecast.agg(
        _mean_absolute_error("predicted_stars"), _mean_absolute_error("known_stars")
    ).first()
    log.info("mean absolute error: %s for the forecast, %s for known_stars", *errors)
    return forecast


def _build_star_histories(updates: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each id's oldest and newest training versions and its last fetched test version.

    Ids with no update fetched before ``cutoff`` are dropped.
    """
    is_training = col("fetched_at") < cutoff
    arrival = struct(*UPDATE_ARRIVAL_ORDER)
    version = struct("updated_at", "stargazers_count")
    histories = updates.groupBy("id").agg(
        max_by("stargazers_count", when(is_training, arrival)).alias("known_stars"),
        F.min(when(is_training, version)).alias("oldest"),
        F.max(when(is_training, version)).alias("newest"),
        max_by(version, when(~is_training, arrival)).alias("target"),
    )
    return histories.filter(isnotnull("known_stars"))


def _median_rate(histories: DataFrame, rate: Column) -> float:
    """Return the median rate, using fixed bins to bound memory and be independent of row order."""
    binned_rate = F.round(greatest(least(rate, lit(1.0)), lit(-1.0)), _RATE_DIGITS)
    counts = (
        histories.filter(rate.isNotNull()).groupBy(binned_rate.alias("rate")).count()
    )
    return counts.agg(percentile("rate", 0.5, col("count"))).first()[0] or 0.0


def _days_between(start: str, end: str) -> Column:
    micros = unix_micros(f"{end}.updated_at") - unix_micros(f"{start}.updated_at")
    return micros / _MICROS_PER_DAY


def _mean_absolute_error(column: str) -> Column:
    return avg(F.abs(col(column) - col("actual_stars")))
