"""Language prediction from the words in a repository's name and description.

The model is multinomial naive Bayes, stored as a table so that neither the vocabulary nor the
number of languages is capped. Per-language word frequencies are smoothed with corpus-wide
frequencies. A word then has the same likelihood in every language where it was not observed, so
only observed (word, language) pairs need a row.
"""

import logging
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    inline,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from starmill.functions.repos import UNKNOWN_LANGUAGE
from starmill.operators.joins import join_dimension
from starmill.sources.files import RowCounter, materialize
from starmill.sources.inputs import Source, read_input

log = logging.getLogger(__name__)

# Labelled repositories created at or after this time are held out for evaluation.
DEFAULT_HOLDOUT_FROM = datetime(2023, 1, 1, tzinfo=timezone.utc)

# Weight of per-language word frequencies relative to corpus-wide frequencies.
_OWN_WEIGHT = 1.0

_CAMEL_CASE_BOUNDARY = r"(?<=\p{Ll})(?=\p{Lu})"
_WORD_PATTERN = r"[\p{L}\p{N}]+"


def with_predicted_language(training: DataFrame, df: DataFrame) -> DataFrame:
    """Fit a model on ``training`` and add ``predicted_language`` to ``df``.

    ``id`` must be unique in ``df``. Rows with no in-vocabulary words get the most common language.
    Ties go to the language that sorts last.
    """
    aggs = count("*").alias("repos"), F.sum(size(_words())).alias("words")
    language_stats = materialize(
        training.groupBy("language").agg(*aggs), "language-sizes"
    )
    majority_expr = F.max(struct("repos", "language"))
    majority_class, total_words = language_stats.agg(
        majority_expr, F.sum("words")
    ).first()
    if not total_words:
        fallback = lit(majority_class and majority_class.language).cast("string")
        return df.withColumn("predicted_language", fallback)

    words = df.select("id", explode(_words()).alias("word"))
    weights = materialize(
        _compute_word_weights(training, language_stats, total_words), "word-weights"
    )
    weighted = join_dimension(words, weights, ["word"], spread_by=["id"]).select(
        "id", inline("votes")
    )
    score = (_fixed_point_log(col("repos")) + F.sum("weight")).alias("score")
    scores = weighted.groupBy("id", "language", "repos").agg(score)
    top_scores = scores.groupBy("id").agg(
        F.max(struct("score", "language")).alias("best")
    )

    # Languages with no matching words score only their prior, so none can beat the majority class.
    prior = _fixed_point_log(lit(majority_class.repos))
    label = lit(majority_class.language)
    best = greatest("best", struct(prior.alias("score"), label.alias("language")))
    predicted = df.join(top_scores, "id", "left").withColumn(
        "predicted_language", best["language"]
    )
    return predicted.drop("best")


def predict_missing_language(
    spark: SparkSession,
    source: Source,
    *,
    holdout_from: datetime = DEFAULT_HOLDOUT_FROM,
) -> DataFrame:
    """Predict missing languages and log the accuracy on the holdout set.

    ``row_role`` distinguishes ``missing`` rows from ``holdout`` rows, whose language is known.
    """
    is_labelled = coalesce(~col("language").isin("", UNKNOWN_LANGUAGE), lit(False))
    role = when(~is_labelled, "missing").when(
        col("created_at") >= holdout_from, "holdout"
    )
    repos = read_input(spark, source, "repos").withColumn("row_role", role)
    is_training = isnull("row_role")
    predicted = with_predicted_language(
        repos.filter(is_training), repos.filter(~is_training)
    )

    counter = RowCounter()
    is_holdout = col("row_role") == "holdout"
    is_correct = is_holdout & (col("predicted_language") == col("language"))
    output = predicted.select("id", "row_role", "language", "predicted_language")
    result = materialize(
        counter.watch(output, held_out=is_holdout, right=is_correct), "languages"
    )
    if n_holdout := counter["held_out"]:
        log.info(
            "accuracy %.3f on %d held-out rows", counter["right"] / n_holdout, n_holdout
        )
    return result


def _words() -> Column:
    text = concat_ws(
        " ", regexp_replace("name", _CAMEL_CASE_BOUNDARY, " "), "description"
    )
    return regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)


def _compute_word_weights(
    training: DataFrame, language_stats: DataFrame, total_words: int
) -> DataFrame:
    """Return each word's log-odds weights (``votes``), one per language it occurs in."""
    counts = training.select("language", explode(_words()).alias("word"))
    counts = counts.groupBy("word", "language").count()
    joined = join_dimension(counts, language_stats, ["language"], spread_by=["word"])
    entry = struct(
        "language", "repos", (col("count") / col("words")).alias("frequency")
    )
    by_word = joined.groupBy("word").agg(
        collect_list(entry).alias("uses"),
        (F.sum("count") / total_words).alias("overall"),
    )

    def compute_weight(entry: Column) -> Column:
        weight = _fixed_point_log(1 + _OWN_WEIGHT * entry["frequency"] / col("overall"))
        return entry.dropFields("frequency").withField("weight", weight)

    return by_word.select("word", transform("uses", compute_weight).alias("votes"))


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log as an integer scaled by 1e9, so sums do not depend on row order."""
    return (F.log(value) * 1e9).cast("bigint")
