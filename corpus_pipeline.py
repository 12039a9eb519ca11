"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. All but the last return the columns of the
documents table and drop any others. Every stage accepts empty input.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import char_length, col, when

from starmill.llm.corpus import in_fold, read_corpus
from starmill.llm.decontamination import find_benchmark_overlap, is_contaminated
from starmill.llm.language import fit_languages, identify_languages, is_identified
from starmill.llm.packing import pack_pieces
from starmill.llm.queries import SEQUENCE_TOKENS, build_training_pieces
from starmill.llm.simhash import drop_near_duplicates
from starmill.llm.substrings import remove_repeated_spans
from starmill.operators.sizing import repartition_if_small
from starmill.sources.files import Folder, scratch_path, temporary_scratch

_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters or has no dominant known language.

    The model is trained on the ``lang`` labels. Rows with a null ``lang`` are classified like any
    other. If no document is labelled, no language can be identified and all rows are dropped.
    """
    model = fit_languages(docs.filter(~in_fold(0, 5)))
    identified_df = identify_languages(repartition_if_small(docs), model).filter(
        is_identified()
    )
    return identified_df.select(_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate rows and near duplicates, keeping the smallest id in each group."""
    return drop_near_duplicates(docs.select(_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans that also occur in a document with a smaller id.

    Documents that lose every word are dropped, and ``n_chars`` is recomputed for modified texts.
    All other rows are unchanged, including those with null text.
    """
    deduped_df = remove_repeated_spans(docs.select(_COLUMNS))
    is_unchanged = col("n_removed") == 0
    filtered_df = deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words")))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(char_length("text"))
    return filtered_df.withColumn("n_chars", n_chars).select(_COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents where at least 5% of the words overlap the benchmark; keep null texts."""
    overlap_df = find_benchmark_overlap(docs, read_corpus(spark, sf_dir, "benchmark"))
    return overlap_df.filter(~is_contaminated()).select(_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a packed sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_dedup", keep_one_per_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes a Parquet checkpoint under ``folder`` (default: a new scratch directory), then
    records its name in a ``<stage>.done`` marker file. Rerunning with the same folder resumes after
    the last completed stage.
    """
    checkpoint_dir = Folder(spark, folder or scratch_path(spark, "corpus"))
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        marker_file = f"{name}.done"
        attempt_dir = f"{name}-{uuid.uuid4().hex}"
        if not checkpoint_dir.exists(marker_file):
            with temporary_scratch(spark):
                stage(spark, docs, sf_dir).write.parquet(checkpoint_dir / attempt_dir)
            checkpoint_dir.publish_text(marker_file, attempt_dir)
        docs = spark.read.parquet(
            checkpoint_dir / checkpoint_dir.read_text(marker_file)
        )
    return docs
