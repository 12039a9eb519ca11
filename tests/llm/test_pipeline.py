"""End-to-end pipeline tests on a corpus that exercises every stage."""

import pytest

import corpus_pipeline
from starmill.llm.corpus import SCHEMAS
from tests.compare import records, sorted_tuples
from tests.llm.texts import generate_text, table, with_colliding_columns, write_corpus

LONG = generate_text(6_000, "long")
PASSAGE = generate_text(60, "passage")
QUESTION = generate_text(20, "question")
TEXTS = {
    **{doc_id: generate_text(80, doc_id) for doc_id in range(20)},
    20: None,
    21: "12 34 !!",
    22: LONG,
    23: f"{LONG} ka",
    24: f"{generate_text(200, 24)} {PASSAGE}",
    25: f"{PASSAGE}\n{generate_text(200, 25)}",
    26: PASSAGE,
    27: f"{generate_text(100, 27)} {QUESTION}",
    28: f"{generate_text(900, 28)} {QUESTION}",
}


@pytest.fixture
def inputs(monkeypatch):
    """Capture each stage's input rows, then run the stage with colliding columns added."""
    rows_by_stage = {}

    def wrap_stage(name, stage):
        def run(spark, docs_df, directory):
            assert docs_df.schema == table(spark, SCHEMAS["documents"], []).schema
            rows_by_stage[name] = sorted(
                records(docs_df), key=lambda row: row["doc_id"]
            )
            return stage(
                spark,
                with_colliding_columns(docs_df, "score", "n_words", "length"),
                directory,
            )

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [wrap_stage(*s) for s in corpus_pipeline.STAGES]
    )
    return rows_by_stage


def test_each_stage_removes_only_expected_documents(spark, tmp_path, inputs):
    rows = [
        (doc_id, text, "north", None, text and len(text))
        for doc_id, text in TEXTS.items()
    ]
    rows += [
        (n, generate_text(80, n, "south"), "south" if n > 30 else None)
        for n in range(30, 40)
    ]
    source = write_corpus(
        tmp_path, documents=[*rows, rows[1]], benchmark=[(1, QUESTION)]
    )
    packed_df = corpus_pipeline.run(spark, source, f"{source}/stages")

    expected_ids = [row["doc_id"] for row in inputs["language_id"]]
    for name, removed_ids in zip(
        list(inputs)[1:], [[20, 21], [1, 23], [26], [27]], strict=True
    ):
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert [row["doc_id"] for row in inputs[name]] == expected_ids
    final_docs = {row["doc_id"]: row for row in inputs["packing"]}
    assert (final_docs[25]["text"], final_docs[25]["n_chars"]) == (
        generate_text(200, 25),
        len(generate_text(200, 25)),
    )
    assert all(
        final_docs[doc_id]["text"] == TEXTS[doc_id]
        for doc_id in (*range(20), 22, 24, 28)
    )
    assert sorted_tuples(packed_df.filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in expected_ids
    ]

    # Simulate a run that was interrupted during its last stage.
    (tmp_path / "stages" / "packing.done").unlink()
    inputs.clear()
    resumed_df = corpus_pipeline.run(spark, source, f"{source}/stages")
    assert list(inputs) == ["packing"] and resumed_df.filter(
        "piece = 0"
    ).count() == len(expected_ids)


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
