"""Contract tests for how all text operators handle empty DataFrames and caller-supplied columns."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passnet.llm import bpe, queries
from passnet.llm.decontamination import remove_contaminated_spans
from passnet.llm.jaccard import near_duplicate_groups
from passnet.llm.language import identify_languages, train_language_model
from passnet.llm.licenses import scan_licenses
from passnet.llm.pii import label_examples, redact_pii, train_tagger
from passnet.llm.substrings import remove_repeated_spans
from passnet.llm.token_counts import count_tokens
from passnet.llm.toxicity import score_toxicity, train_toxicity
from passnet.llm.vocabulary import vocabulary_path
from tests.llm.corpora import DOCUMENTS_SCHEMA
from tests.support import assert_rows_equal, make_df

INTERNAL_COLUMN_NAMES = (
    "_added _digest _Spans _found digest block copies row id label lot a.b".split()
)


def labels(docs: DataFrame) -> DataFrame:
    return docs.withColumn("toxic", F.col("doc_id") % 2)


OPERATORS = {
    "bpe": lambda docs: bpe.round_trip(
        docs, bpe.BpeCodec(vocabulary_path(queries.BPE_RANKS_FILE))
    ),
    "near duplicates": near_duplicate_groups,
    "substrings": remove_repeated_spans,
    "personal data": lambda docs: redact_pii(
        docs, train_tagger(label_examples(docs), steps=2)
    ),
    "toxicity": lambda docs: score_toxicity(docs, train_toxicity(docs, labels(docs))),
    "licenses": scan_licenses,
    "decontamination": lambda docs: remove_contaminated_spans(
        docs, docs.withColumnRenamed("doc_id", "item_id")
    ),
    "token counts": lambda docs: count_tokens(
        docs, vocabulary_path(queries.TOKEN_COUNT_TOKENIZER_FILE)
    ),
    "language": lambda docs: identify_languages(
        docs, train_language_model(labels(docs), lang_col="toxic")
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input_and_overwrites_only_output_columns(spark, name):
    empty_result = OPERATORS[name](make_df(spark, DOCUMENTS_SCHEMA, []))
    assert not empty_result.collect()

    rows = [(1, "one text"), (2, None)]
    added_dtypes = empty_result.dtypes[2:]
    conflicting_columns = [
        F.lit("mine").alias(column)
        for column in (
            *INTERNAL_COLUMN_NAMES,
            *(column.upper() for column, _ in added_dtypes),
        )
    ]
    result = OPERATORS[name](
        make_df(spark, DOCUMENTS_SCHEMA, rows).select("*", *conflicting_columns)
    )
    num_preserved = 2 + len(INTERNAL_COLUMN_NAMES)
    assert (result.columns[:num_preserved], result.dtypes[num_preserved:]) == (
        ["doc_id", "text", *INTERNAL_COLUMN_NAMES],
        added_dtypes,
    )
    assert_rows_equal(
        [row[:num_preserved] for row in result.collect()],
        [(*row, *["mine"] * len(INTERNAL_COLUMN_NAMES)) for row in rows],
    )
