"""Jobs that run the operators with production settings on the corpus tables in a directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from starmill.llm import urls
from starmill.llm.corpus import in_fold, read_corpus, read_texts
from starmill.llm.decontamination import find_benchmark_overlap, is_contaminated
from starmill.llm.expressions import null_to_empty
from starmill.llm.language import fit_languages, identify_languages
from starmill.llm.licenses import LICENSE_NAMES, NOTICES, scan_licenses
from starmill.llm.packing import pack_pieces
from starmill.llm.quality import fit_quality, score_quality, with_text_statistics
from starmill.llm.segmentation import count_words
from starmill.llm.simhash import near_duplicate_groups
from starmill.llm.substrings import remove_repeated_spans
from starmill.llm.tokens import tokenize_into_pieces
from starmill.llm.toxicity import fit_toxicity, score_toxicity
from starmill.operators.sizing import repartition_if_small
from starmill.sources.files import materialize

SEQUENCE_TOKENS = 4_096
END_OF_DOCUMENT_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

URL_RULES = (
    urls.Rule(urls.ALLOW, "com", "/"),
    urls.Rule(urls.BLOCK, "example.com", "/en/"),
    urls.Rule(urls.ALLOW, "www.example.com", "/en/"),
    urls.Rule(urls.BLOCK, "net", "/es/"),
    urls.Rule(urls.BLOCK, "net", "/fr/"),
)


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out for evaluation."""
    docs = read_texts(spark, source)
    held_out = in_fold(0, 5)
    model = fit_toxicity(docs, read_corpus(spark, source, "labels").filter(~held_out))
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(0.5), "evidence"
    )


def sequence_packing(
    spark: SparkSession, source: str, tokenizer_dir: str = ""
) -> DataFrame:
    """Assign every document piece to a sequence, returning a checksum instead of its token ids."""
    pieces = build_training_pieces(read_texts(spark, source), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def build_training_pieces(docs: DataFrame, tokenizer_dir: str = "") -> DataFrame:
    """Tokenize documents into pieces and add an ``ids_crc32`` checksum.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``.
    """
    path = str(Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    pieces = tokenize_into_pieces(
        docs, path, max_tokens=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's benchmark overlap, with a count and hash of the matched items."""
    benchmark = read_corpus(spark, source, "benchmark")
    return find_benchmark_overlap(read_texts(spark, source), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict every document's language, with a fifth of the documents held out for evaluation."""
    held_out = in_fold(0, 5)
    model = fit_languages(read_corpus(spark, source, "documents").filter(~held_out))
    predicted = identify_languages(read_texts(spark, source), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, with a quarter of the labels held out for evaluation."""
    features = materialize(
        with_text_statistics(read_texts(spark, source)).drop("text"), "statistics"
    )
    held_out = in_fold(2, 4)
    labels = (
        read_corpus(spark, source, "labels")
        .filter(~held_out)
        .select("doc_id", "quality")
    )
    scored = score_quality(
        features, fit_quality(features.join(labels.distinct(), "doc_id"))
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label(0.7)
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    The vocabulary for word segmentation is built from the text of the pages.
    """
    pages = read_corpus(spark, source, "pages")
    texts = repartition_if_small(pages).select(
        regexp_replace("html", "<[^<>]*>", " ").alias("text")
    )
    words = urls.tokenize_urls(
        pages, count_words(texts, (*urls.BLOCKED_WORDS, *urls.SITE_WORDS))
    )
    model = urls.fit_url_model(urls.label_by_words(words))
    classified = urls.classify_urls(
        pages.select("page_id", "url"), words, model, URL_RULES
    )
    return classified.drop("url")


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Remove spans seen in earlier documents; report word counts and the remaining text's hash."""
    normalized_text = trim(regexp_replace(null_to_empty("text"), r"\s\s+|[\t-\r]", " "))
    deduplicated = remove_repeated_spans(read_texts(spark, source))
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_texts(spark, source))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Report where each document mentions a licence family, and the labels of all its matches."""
    scanned = scan_licenses(read_texts(spark, source), (*LICENSE_NAMES, *NOTICES))
    name_matches = F.filter(
        "matches", lambda match: match["template"] < len(LICENSE_NAMES)
    )

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size(name_matches).cast("bigint").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


JOBS = {
    job.__name__: job
    for job in (
        language_id,
        quality_scores,
        toxicity_scores,
        url_verdicts,
        license_scan,
        simhash_groups,
        substring_dedup,
        benchmark_contamination,
        sequence_packing,
    )
}


def _predicted_label(threshold: float) -> Column:
    return (col("score") >= threshold).cast("int").alias("predicted")
