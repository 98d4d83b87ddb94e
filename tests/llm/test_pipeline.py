"""Per-stage and end-to-end tests for the corpus pipeline."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from receiptlens.llm.language import fit_language_model
from receiptlens.llm.stages import DOCUMENT_COLUMNS, keep_identified_languages
from receiptlens.scratch import materialize_as_parquet
from tests.llm.corpus import documents, generate_text

DOCUMENTS_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in DOCUMENT_COLUMNS.items()
)
BENCHMARK_TEXT = generate_text(0, 30)


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [0], "text": [BENCHMARK_TEXT]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, data_dir):
    long_text = generate_text(1, 20_000)
    texts = [
        None,
        "",
        "1234 5678",
        generate_text(2, 80),
        generate_text(2, 80).upper(),
        long_text,
        f"{long_text} more",
    ]
    texts += [
        f"{generate_text(3, 50)} {BENCHMARK_TEXT}",
        generate_text(4, 80),
        generate_text(5, 80),
    ]
    rows = [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    rows += [
        rows[8],
        (10, generate_text(6, 80), None, None, None),
        (None, generate_text(7, 80), "en", "web", 0),
    ]
    expected = [
        [3, 4, 5, 6, 7, 8, 8, 9, 10],
        [4, 5, 6, 7, 8, 9, 10],
        [4, 5, 7, 8, 9, 10],
        [4, 5, 8, 9, 10],
    ]

    docs_df, (*filter_stages, (_, pack_stage)) = (
        documents(spark, rows, DOCUMENTS_SCHEMA),
        corpus_pipeline.STAGES,
    )
    for (name, stage), expected_ids in zip(filter_stages, expected, strict=True):
        docs_df = materialize_as_parquet(stage(spark, docs_df, data_dir), name)
        actual = sorted(docs_df.collect())
        assert docs_df.columns == list(DOCUMENT_COLUMNS)
        assert [row.doc_id for row in actual] == expected_ids and all(
            row in rows for row in actual
        )
    assert {
        row.doc_id for row in pack_stage(spark, docs_df, data_dir).collect()
    } == set(expected[-1])


def test_language_filter_needs_model_to_filter_unlabelled_corpus(
    spark, data_dir, caplog
):
    texts = {"de": generate_text(1, 50, "abcde"), "fr": generate_text(2, 50, "klmno")}
    docs_df = documents(spark, [*texts.values(), "123"])
    assert keep_identified_languages(spark, docs_df, data_dir).count() == 3
    assert "all are kept" in caplog.text
    with pytest.raises(ValueError, match="fr"):
        keep_identified_languages(spark, docs_df, data_dir, languages=["fr"])

    model = fit_language_model(
        documents(spark, list(texts.items()), "lang string, text string")
    )
    filtered_df = keep_identified_languages(
        spark, docs_df, data_dir, model=model, languages=["fr"]
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


def test_downstream_stages_treat_null_and_empty_text_as_equal(spark, data_dir):
    docs_df = documents(spark, [None, "", generate_text(1, 40)])
    results = (
        stage(spark, docs_df, data_dir).collect()
        for _, stage in corpus_pipeline.STAGES[1:]
    )
    ids_by_stage = [sorted(row.doc_id for row in rows) for rows in results]
    assert ids_by_stage == [[1, 2], [0, 2], [0, 1, 2], [0, 1, 2]]


def test_exact_dedup_works_without_broadcast_joins(spark, data_dir, no_broadcasts):
    stage = dict(corpus_pipeline.STAGES)["exact_dedup"]
    docs_df = documents(spark, [(1, "a"), (2, "A"), (3, "b"), (3, "b")])
    assert sorted(row[:2] for row in stage(spark, docs_df, data_dir).collect()) == [
        (2, "A"),
        (3, "b"),
    ]


def test_empty_input_produces_no_sequences(spark, data_dir):
    documents(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    packed_df = corpus_pipeline.run(spark, data_dir)
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
