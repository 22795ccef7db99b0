"""Test the toxicity and language classifiers on held-out rows. Texts built by these tests are synthetic."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from passnet.llm import queries, toxicity
from passnet.llm.char_ngrams import count_ngrams
from passnet.llm.language import identify_languages, train_language_model
from passnet.llm.staging import bounded_sample
from passnet.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_words,
    with_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    dataset,
    make_df,
    read_table_rows,
    to_sorted_tuples,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Synthetic languages: two closely related pairs that differ by one syllable, and one unrelated language.
SYLLABLES = {
    "da": "hav ske lig en og øj",
    "sv": "hav ske lig en och øj",
    "es": "que la dos mi ción",
    "pt": "que la dos mi ção",
    "ja": "の は です か",
}


def generate_language_text(language: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=2)) for _ in range(30)
    )


@given(st.lists(st.text("abÉ, \n", max_size=9), min_size=1, max_size=4))
def test_ngram_counts_match_brute_force(texts):
    counts = count_ngrams(pa.array(texts), (1, 3, 4), 48)
    for row_index, text in enumerate(texts):
        padded_words = [f" {word} " for word in text.lower().replace(",", " ").split()]
        expected = Counter(
            word[start : start + n]
            for word in padded_words
            for n in (1, 3, 4)
            for start in range(len(word) - n + 1)
        )
        del expected[" "]
        assert sorted(counts.values[counts.rows == row_index]) == sorted(
            expected.values()
        )


@pytest.mark.parametrize("held", [500, 1 << 21])
def test_partial_counts_sum_to_total_regardless_of_buffer_size(monkeypatch, held):
    monkeypatch.setattr(toxicity, "_HELD_COUNTS", held)
    monkeypatch.setattr(toxicity, "_SENT_COUNTS", 33)
    texts = pa.array(
        ["", "", "", *(" ".join(generate_words(seed % 9, 20)) for seed in range(37))]
    )
    examples = pa.record_batch({"text": texts, "label": np.arange(40) % 2})
    counts = Counter()
    for batch in toxicity._count_by_class(
        examples[start : start + 3] for start in range(0, 40, 3)
    ):
        for row in batch.to_pylist():
            counts.update(
                {(row["feature"], 0): row["clean"], (row["feature"], 1): row["toxic"]}
            )
    ngrams = count_ngrams(texts, toxicity._NGRAM_SIZES, toxicity._HASH_BITS)
    assert counts == Counter(zip(ngrams.columns.tolist(), (ngrams.rows % 2).tolist()))


def test_toxicity_recall_and_false_positives_on_held_out_rows(spark):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(dataset("sf0.1"), "labels")
    }
    held_out = (
        queries.toxicity_scores(spark, dataset("sf0.1")).filter("held_out").collect()
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted) for row in held_out if row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]


def test_drops_long_text_ending_in_insult_and_keeps_edge_case_rows(spark):
    texts = [
        " ".join(generate_words(seed, 30)) + " you Blockhead!" * (seed % 5 == 0)
        for seed in range(200)
    ]
    edge_case_labels = [(0, 1), (None, 1), (1, None), (2, 7), (999, 1), (200, 0)]
    labels = [*((seed, int(seed % 5 == 0)) for seed in range(200)), *edge_case_labels]
    model = train_toxicity(
        documents(spark, with_edge_case_rows(texts)),
        make_df(spark, LABELS_SCHEMA, labels),
        max_examples=150,
    )
    rows = with_edge_case_rows(["a calm text", "you there"])
    toxic_row = (99, " ".join(generate_words(1000, 50_000)) + " BLOCKHEAD")
    assert_rows_equal(drop_toxic(documents(spark, [*rows, toxic_row]), model), rows)


@pytest.mark.parametrize(
    ("labels", "is_toxic"), [([], False), ([(1, 0)], False), ([(1, 1)], True)]
)
def test_toxicity_score_is_constant_when_a_class_is_missing(spark, labels, is_toxic):
    docs = documents(spark, [(1, "one text"), (2, None)])
    model = train_toxicity(docs, make_df(spark, LABELS_SCHEMA, labels))
    [score] = {row.toxicity for row in score_toxicity(docs, model).collect()}
    assert 0 < score < 1 and (score >= 0.5) == is_toxic


def test_language_accuracy_on_held_out_rows(spark):
    languages = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(dataset("sf0.01"), "documents")
    }
    held_out = (
        queries.document_languages(spark, dataset("sf0.01"))
        .filter("held_out")
        .collect()
    )
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in held_out]) >= 0.98
    assert all(0 < row.score <= 1 for row in held_out)


def test_distinguishes_languages_in_same_family(spark):
    examples = [
        (seed, generate_language_text(language, seed), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    model = train_language_model(
        make_df(
            spark,
            f"{DOCUMENTS_SCHEMA}, lang STRING",
            [*examples, (1, "12", "xx"), (2, "text", None)],
        )
    )
    families = {
        "da": "Germanic",
        "sv": "Germanic",
        "es": "Romance",
        "pt": "Romance",
        "ja": "ja",
    }
    cases = {
        generate_language_text(language, seed): (families[language], language)
        for language in SYLLABLES
        for seed in range(50, 60)
    }
    for row in identify_languages(
        documents(spark, with_edge_case_rows([*cases, "12 + 3 🙂"])), model
    ).collect():
        if any(map(str.isalpha, row.text or "")):
            assert (row.family_pred, row.lang_pred) == cases.get(
                row.text, (families[row.lang_pred], row.lang_pred)
            )
        else:
            assert (row.lang_pred, row.lang_score) == ("und", 0)


def test_language_is_undetermined_without_training_examples(spark):
    docs = documents(spark, [(1, "a text")]).withColumn("lang", F.lit(None))
    assert to_sorted_tuples(
        identify_languages(docs, train_language_model(docs)).select(
            "lang_pred", "lang_score"
        )
    ) == [("und", 0.0)]


def test_sample_is_bounded_keeps_rare_strata_and_is_independent_of_partitioning(spark):
    df = make_df(
        spark,
        "kind STRING, n INT",
        [*(("common", n % 2000) for n in range(5000)), ("rare", 1), ("rare", 1)],
    )
    sample = to_sorted_tuples(bounded_sample(df, 40, by="kind"))
    assert Counter(kind for kind, _ in set(sample)) == {"common": 20, "rare": 1}
    assert to_sorted_tuples(bounded_sample(df.repartition(5), 40, by="kind")) == sample
