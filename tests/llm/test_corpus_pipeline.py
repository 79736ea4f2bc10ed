from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pricewright.llm.sentence_pieces import decode_pieces
from pricewright.llm.staging import stage
from pricewright.runtime.execution import create_small_dataframe
from tests.llm.corpus import documents, make_near_duplicate, prose

# Fake credential, for testing only.
SECRET = "password = not-a-real-password"

CLEAN_DOCS = [(n, prose(n, 80 + n), "en", ["a", "b", None][n % 3]) for n in range(30)]
SPAM_DOCS = [
    (100 + n, prose(100 + n, 80 + n).replace(" ", " | "), "en", "a") for n in range(30)
]
TOO_SHORT_DOCS = [
    (200, None, None, None),
    (201, "", "en", "a"),
    (202, "three short words", "en", "a"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (300, CLEAN_DOCS[1][1], "en", "b"),
    (301, make_near_duplicate(CLEAN_DOCS[29][1], 1, 0), "en", "b"),
]
EDGE_CASE_DOCS = [
    (400, f"{prose(400, 70)} {SECRET}", None, "a"),
    (None, prose(401, 70), "en", "a"),
    (402, prose(402, 30_000), "en", "c"),
]


def write_tables(spark, folder, rows: list[tuple]) -> str:
    labels = [
        (row[0], int(row in CLEAN_DOCS))
        for row in rows
        if row in CLEAN_DOCS[:25] + SPAM_DOCS[:25]
    ]
    create_small_dataframe(spark, labels, "doc_id long, quality int").write.parquet(
        str(folder / "labels.parquet")
    )
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list:
    """Return the input DataFrame, with extra columns to test name collisions, followed by each stage's output."""
    rows = [*CLEAN_DOCS, *SPAM_DOCS, *TOO_SHORT_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_DOCS]
    folder = write_tables(spark, tmp_path_factory.mktemp("corpus"), rows)
    conflicting_columns = (
        "kept",
        "quality",
        "n_words",
        "component_id",
        "secrets",
        "blob_id",
        "copies",
        "size",
        "token_ids",
    )
    stage_dfs = [
        documents(spark, rows).withColumns(
            {name: F.lit("extra") for name in conflicting_columns}
        )
    ]
    for name, apply_stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage(apply_stage(spark, stage_dfs[-1], folder), name))
    return stage_dfs


def collect_row_counts(docs) -> Counter:
    return Counter(row[:4] for row in docs.collect())


def test_all_stages_except_last_preserve_columns(results):
    for docs in results[1:-1]:
        assert docs.dtypes == results[0].dtypes
        assert {value for row in docs.collect() for value in row[5:]} == {"extra"}


def test_filters_out_low_quality_documents(results):
    assert collect_row_counts(results[1]) == Counter(
        [*CLEAN_DOCS, *DUPLICATE_DOCS, *EDGE_CASE_DOCS]
    )


def test_removes_exact_and_near_duplicates(results):
    assert collect_row_counts(results[2]) == Counter([*CLEAN_DOCS, *EDGE_CASE_DOCS])


def test_secrets_are_redacted(results):
    redacted_rows = [
        (doc_id, text.replace(SECRET, "[REDACTED]"), *rest)
        for doc_id, text, *rest in [*CLEAN_DOCS, *EDGE_CASE_DOCS]
    ]
    assert collect_row_counts(results[3]) == Counter(redacted_rows)
    assert results[3].filter("n_chars != length(text)").isEmpty()


def test_small_sources_are_upsampled(results):
    mixed_counts = collect_row_counts(results[4])
    assert all(
        mixed_counts[row] == 3 if row[3] != "c" else mixed_counts[row] <= 1
        for row in collect_row_counts(results[3])
    )
    assert mixed_counts.keys() <= collect_row_counts(results[3]).keys()


def test_token_ids_decode_to_mixed_documents(results):
    assert collect_row_counts(
        decode_pieces(results[5]).select("doc_id", "text", "lang", "source")
    ) == collect_row_counts(results[4])


@pytest.mark.parametrize("stage_no", [1, 2, 4])
def test_later_stages_keep_null_and_empty_texts(spark, stage_no):
    _, apply_stage = corpus_pipeline.STAGES[stage_no]
    result_df = apply_stage(spark, documents(spark, TOO_SHORT_DOCS), "unused")
    assert {row.doc_id for row in result_df.collect()} == {200, 201, 202}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    encoded_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert encoded_df.collect() == [] and "token_ids" in encoded_df.columns
