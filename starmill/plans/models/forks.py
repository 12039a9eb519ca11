"""Per-language regression of forks on stars, used to detect outlier repositories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    covar_pop,
    exp,
    greatest,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from starmill.functions.repos import language_or_unknown
from starmill.operators.joins import join_dimension
from starmill.sources.files import materialize
from starmill.sources.inputs import Source, read_input

# Outlier threshold for the absolute residual, as a multiple of the language's RMSE.
OUTLIER_STDDEVS = 3

# Minimum threshold, so floating-point error is not flagged when the fit is perfect.
_EPSILON = 1e-6


def with_log_counts(repos: DataFrame) -> DataFrame:
    """Filter to non-negative counts and add ``log_stars`` and ``log_forks`` as ln(1 + n)."""
    valid = repos.filter((col("stargazers_count") >= 0) & (col("forks_count") >= 0))
    return valid.withColumns(
        {"log_stars": log1p("stargazers_count"), "log_forks": log1p("forks_count")}
    )


def fit_fork_regressions(features: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log forks on log stars for each language.

    The RMSE (``spread``) uses the same moments as the coefficients, so one pass computes both.
    """
    has_variance = F.min("log_stars") < F.max("log_stars")
    covariance = covar_pop("log_stars", "log_forks")
    fitted_slope = when(has_variance, try_divide(covariance, var_pop("log_stars")))
    slope = coalesce(fitted_slope, lit(0.0))
    residual_variance = greatest(var_pop("log_forks") - slope * covariance, lit(0.0))
    return features.groupBy("language").agg(
        avg("log_stars").alias("mean_log_stars"),
        avg("log_forks").alias("mean_log_forks"),
        slope.alias("slope"),
        sqrt(residual_variance).alias("spread"),
    )


def fork_outliers(spark: SparkSession, source: Source) -> DataFrame:
    """Flag repositories whose fork count is an outlier for their star count and language.

    ``fork_factor`` approximates the ratio of actual to predicted forks, so 1 means as predicted.
    """
    features = with_log_counts(read_input(spark, source, "repos")).select(
        "id", language_or_unknown(), "log_stars", "log_forks"
    )
    regressions = materialize(fit_fork_regressions(features), "fork-lines")
    trend = col("slope") * (col("log_stars") - col("mean_log_stars"))
    residual = col("log_forks") - col("mean_log_forks") - trend
    threshold = greatest(OUTLIER_STDDEVS * col("spread"), lit(_EPSILON))
    return join_dimension(features, regressions, ["language"], spread_by=["id"]).select(
        "id",
        "language",
        exp(residual).alias("fork_factor"),
        (F.abs(residual) > threshold).alias("is_outlier"),
    )
