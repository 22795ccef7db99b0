"""Test the pipeline on a corpus seeded with one case per stage. All texts and the email address are synthetic."""

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import replace_random_words, generate_words
from tests.support import make_arrow_table, assert_rows_equal, make_df

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, row STRING, toxicity STRING"
BENCHMARK_QUESTION = " ".join(generate_words(500, 15))
CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(doc_id, 80)) for doc_id in range(100) if doc_id % 5
} | {201: None, 202: ""}
TOXIC_TEXTS = {
    doc_id: " ".join([*generate_words(doc_id, 80), "blockhead"])
    for doc_id in range(0, 105, 5)
}
DUPLICATE_TEXTS = {
    301: CLEAN_TEXTS[1],
    302: " ".join(replace_random_words(generate_words(2, 80), 1, 1)),
    303: " ".join(generate_words(100, 80)),
}
CONTAMINATED_AND_PII_TEXTS = {
    401: f"before {BENCHMARK_QUESTION.upper()} after",
    402: "write to jo@example.org today",
}


def make_document_rows(texts: dict[int, str | None]) -> list[tuple]:
    return [
        (doc_id, text, None, "web", len(text or ""), "mine", "mine")
        for doc_id, text in texts.items()
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    rows = make_document_rows(
        CLEAN_TEXTS | TOXIC_TEXTS | DUPLICATE_TEXTS | CONTAMINATED_AND_PII_TEXTS
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, [*rows, rows[5]]), path / "documents.parquet"
    )
    labels = [(doc_id, int(doc_id in TOXIC_TEXTS)) for doc_id in range(100)]
    pq.write_table(
        make_arrow_table("doc_id BIGINT, toxic INT", labels), path / "labels.parquet"
    )
    pq.write_table(
        make_arrow_table("item_id BIGINT, text STRING", [(1, BENCHMARK_QUESTION)]),
        path / "benchmark.parquet",
    )
    return str(path)


def test_each_stage_consumes_previous_stage_output(spark, folder, tmp_path):
    corpus_pipeline.main([folder, str(tmp_path / "tokens")], spark)
    result = spark.read.parquet(str(tmp_path / "tokens"))
    # Document 303 is retained because its toxic original is filtered out before deduplication.
    expected = make_document_rows(
        CLEAN_TEXTS | {303: DUPLICATE_TEXTS[303], 402: "write to [EMAIL] today"}
    )
    assert_rows_equal(
        result.drop("n_tokens", "token_ids"), [(*row, True) for row in expected]
    )
    assert all(
        row.n_tokens == len(row.token_ids) >= len((row.text or "").split())
        for row in result.collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_preserves_schema_on_empty_input(spark, folder, name, stage):
    result = stage(spark, docs := make_df(spark, DOCUMENTS_SCHEMA, []), folder)
    assert not result.collect()
    assert result.dtypes[: len(docs.columns) if name == "bpe" else None] == docs.dtypes
