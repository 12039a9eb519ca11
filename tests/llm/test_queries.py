"""Tests for the corpus jobs on sample and empty tables."""

from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import duckdb
import pandas as pd
import pytest

from starmill.llm import __main__ as command
from starmill.llm import queries, sql
from tests.compare import assert_matches, sorted_tuples
from tests.llm.texts import generate_text, write_corpus

EXPECTED_COLUMNS = {
    queries.toxicity_scores: "doc_id held_out score predicted evidence",
    queries.sequence_packing: "doc_id piece start length ids_crc32 sequence_id offset",
    queries.benchmark_contamination: "doc_id n_words n_hit n_items items_sha256 contaminated",
    queries.language_id: "doc_id held_out lang_pred score",
    queries.quality_scores: "doc_id held_out score predicted",
    queries.url_verdicts: "page_id host path rule verdict score",
    queries.substring_dedup: "doc_id n_words n_removed kept_sha256",
    queries.simhash_groups: "doc_id fingerprint component_id",
    queries.license_scan: "doc_id n_words n_base first_word last_word base_labels labels score",
}


def test_empty_tables_return_empty_results(spark, tmp_path):
    source = write_corpus(tmp_path)

    def assert_empty_result(job):
        result_df = job(spark, source)
        assert (
            result_df.columns == EXPECTED_COLUMNS[job].split()
            and not result_df.collect()
        )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(assert_empty_result, queries.JOBS.values()))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.benchmark_contamination, sql.BENCHMARK_CONTAMINATION),
        (queries.substring_dedup, sql.KEPT_AFTER_SUBSTRING_DEDUP),
    ],
    ids=["contamination", "substrings"],
)
def test_job_matches_reference_sql(spark, small_source, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{small_source}/{name}.parquet'"
            )
        assert_matches(
            job(spark, small_source), connection.sql(statement).to_arrow_table()
        )


@pytest.mark.parametrize(
    ("job", "fold", "folds", "truth", "guess", "accuracy"),
    [
        (queries.toxicity_scores, 0, 5, ("labels", "toxic"), "predicted", 0.95),
        (queries.quality_scores, 2, 4, ("labels", "quality"), "predicted", 0.95),
        (queries.language_id, 0, 5, ("documents", "lang"), "lang_pred", 0.98),
    ],
    ids=["toxicity", "quality", "language"],
)
def test_held_out_accuracy_meets_threshold_without_label_leakage(
    spark, medium_source, tmp_path, job, fold, folds, truth, guess, accuracy
):
    label_table, label_col = truth
    tables = {
        n: pd.read_parquet(f"{medium_source}/{n}.parquet")
        for n in ("documents", "labels")
    }
    true_labels = tables[label_table].set_index("doc_id")[label_col].copy()
    is_held_out = [
        crc32(str(doc_id).encode()) % folds == fold for doc_id in true_labels.index
    ]
    tables[label_table].loc[is_held_out, label_col] = true_labels.max()
    for table_name, pdf in tables.items():
        pdf.to_parquet(tmp_path / f"{table_name}.parquet")

    def run_job(source):
        return (
            job(spark, source)
            .toArrow()
            .to_pandas()
            .set_index("doc_id")
            .loc[true_labels.index]
        )

    with ThreadPoolExecutor() as pool:
        result, relabelled_result = pool.map(run_job, [medium_source, str(tmp_path)])
    assert list(result.held_out) == is_held_out
    assert (result[guess] == true_labels)[is_held_out].mean() >= accuracy
    assert list(relabelled_result.score) == pytest.approx(list(result.score), abs=1e-5)


def test_license_report_aggregates_name_and_notice_matches(
    spark, tmp_path, monkeypatch
):
    texts = ["See the MIT license. Licensed under CC BY-NC 4.0, or MIT License", None]
    source = write_corpus(
        tmp_path, documents=[*enumerate(texts), (2, generate_text(5, 0))]
    )
    monkeypatch.setattr(command, "build_session", lambda name: spark)
    command.main(["license_scan", "--source", source, "--output", f"{source}/report"])
    assert sorted_tuples(spark.read.parquet(f"{source}/report")) == [
        (0, 14, 3, 2, 12, "cc-by,mit", "cc-by,cc-by-nc,mit", 1),
        (1, 0, 0, None, None, "", "", 0),
        (2, 5, 0, None, None, "", "", 0),
    ]
