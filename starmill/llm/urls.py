"""URL filtering with explicit allow/block rules and a naive Bayes fallback.

Hosts and paths are segmented into words first, so ``bestcasinobonus`` matches ``casino`` but
``essex`` does not match ``sex``. The vocabulary and model are joined as DataFrames and never
collected to the driver.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    flatten,
    lit,
    log,
    regexp_extract,
    sha2,
    sort_array,
    struct,
    tanh,
    try_divide,
    unhex,
    when,
    zeroifnull,
)

from starmill.llm.expressions import ascii_lower, null_to_empty
from starmill.llm.frames import nest_columns, unnest_columns, with_struct_fields
from starmill.llm.segmentation import letter_runs, segment_names
from starmill.operators.joins import join_dimension
from starmill.sources.files import materialize

ALLOW, BLOCK = "allow", "block"

# Words that indicate gambling, adult, drug, fraud and advertising sites.
BLOCKED_WORDS = (
    *(
        "casino",
        "casinos",
        "poker",
        "bets",
        "betting",
        "gambling",
        "jackpot",
        "roulette",
    ),
    *("adult", "porn", "sex", "xxx", "escort", "nude"),
    *("pills", "viagra", "steroids"),
    *("spam", "scam", "phishing", "malware", "warez", "keygen", "payday"),
    *("ads", "adserver", "popup", "clickbait"),
)

# Benign words that are common in site names or contain a blocked word as a substring.
SITE_WORDS = (
    *(
        "www",
        "com",
        "net",
        "org",
        "edu",
        "gov",
        "html",
        "example",
        "blog",
        "news",
        "wiki",
        "docs",
    ),
    *(
        "shop",
        "store",
        "online",
        "best",
        "free",
        "cheap",
        "win",
        "bonus",
        "track",
        "farm",
    ),
    *(
        "roads",
        "reads",
        "leads",
        "threads",
        "uploads",
        "downloads",
        "alphabets",
        "spills",
    ),
    *("essex", "sussex", "middlesex", "adulthood"),
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """The prior log odds of being blocked, and a DataFrame with each word's ``weight``."""

    prior: float
    weights: DataFrame


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (ASCII-lowercased) and ``path`` columns parsed from ``url``.

    The host follows the first ``://``. Both are empty for a null URL or one without ``://``.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return with_struct_fields(
        pages, struct(ascii_lower(host).alias("host"), path.alias("path"))
    )


def tokenize_urls(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the ``words`` of each distinct (host, path) pair, keyed by ``address``."""
    name_array = letter_runs(concat_ws("/", "host", "path"))
    addresses = (
        with_host_and_path(pages.select("url")).select("host", "path").distinct()
    )
    names = addresses.select(
        address_key().alias("address"), explode(name_array).alias("name")
    )
    names = materialize(names, "url-names")
    segmented = materialize(segment_names(names, word_counts), "url-segments")
    joined = join_dimension(names, segmented, ["name"], spread_by=["address"])
    words = sort_array(flatten(collect_list("words"))).alias("words")
    return materialize(joined.groupBy("address").agg(words), "url-words")


def address_key() -> Column:
    """Return a fixed-length join key hashed from ``host`` and ``path``."""
    return unhex(sha2(concat("host", "path"), 256))


def label_by_words(
    url_words: DataFrame, blocked_words: Sequence[str] = BLOCKED_WORDS
) -> DataFrame:
    """Add a weak ``blocked`` label from a word blocklist, for training on unlabelled URLs."""
    blocklist = lit(list(blocked_words)).cast("array<string>")
    return url_words.withColumn("blocked", arrays_overlap("words", blocklist))


def fit_url_model(labelled_urls: DataFrame, smoothing: float = 0.01) -> UrlModel:
    """Fit multinomial naive Bayes on all rows of ``words`` and ``blocked``, ignoring null labels.

    Word counts are normalized to sum to 1 per URL, so one very long URL cannot dominate. Each word
    gets a pseudocount of ``smoothing``, split in proportion to the class sizes, so that a word is
    not penalized just for being rare.
    """
    class_filters = col("blocked"), ~col("blocked")
    class_sizes = labelled_urls.agg(
        *(count_if(in_class) + 1 for in_class in class_filters)
    ).first()
    normalized = labelled_urls.withColumn("share", try_divide(lit(1), F.size("words")))
    occurrences = normalized.select("blocked", "share", explode("words").alias("word"))
    likelihoods = [
        zeroifnull(F.sum(when(in_class, col("share")))) / size
        + smoothing / sum(class_sizes)
        for in_class, size in zip(class_filters, class_sizes)
    ]
    weights = occurrences.groupBy("word").agg(
        log(likelihoods[0] / likelihoods[1]).alias("weight")
    )
    return UrlModel(
        math.log(class_sizes[0] / class_sizes[1]), materialize(weights, "url-model")
    )


def classify_urls(
    pages: DataFrame, url_words: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``score`` using ``tokenize_urls`` output.

    ``rule`` is the host and path of the longest matching rule, or null; ties go to the earlier
    rule. ``score`` is the model's probability of being blocked, ignoring out-of-vocabulary words.
    A matching rule determines the verdict; otherwise it is ``block`` if the score exceeds 0.5.
    URLs with no letters in the host or path, including null URLs, score 0.
    """
    occurrences = url_words.select("address", explode("words").alias("word"))
    weighted = join_dimension(
        occurrences, model.weights, ["word"], "left", spread_by=["address"]
    )
    log_odds = model.prior + zeroifnull(F.sum(col("weight").cast("decimal(18, 12)")))
    scores = weighted.groupBy("address").agg(
        ((1 + tanh(log_odds / 2)) / 2).alias("score")
    )

    url_cols = {name: col(name) for name in ("host", "path")}
    rows = nest_columns(with_host_and_path(pages), **url_cols, address=address_key())
    scores = materialize(scores, "url-scores")
    rows = rows.withColumn("page", col("row").cast("string"))
    scored = join_dimension(rows, scores, ["address"], "left", spread_by=["page"])
    rule = _longest_matching_rule(rules)
    score = zeroifnull("score")
    verdict = coalesce(rule["verdict"], when(score > 0.5, BLOCK).otherwise(ALLOW))
    return unnest_columns(
        scored,
        rule["name"].alias("rule"),
        verdict.alias("verdict"),
        score.alias("score"),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")

    def build_rule_expr(rule: Rule) -> Column:
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        name = lit(rule.host + rule.path).alias("name")
        return when(is_match, struct(name, lit(rule.verdict).alias("verdict")))

    rule_exprs = map(
        build_rule_expr, sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return coalesce(
        *rule_exprs, lit(None).cast("struct<name: string, verdict: string>")
    )
