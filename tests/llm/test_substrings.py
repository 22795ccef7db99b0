"""Compare repeated span removal with a brute-force n-gram count."""

from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passnet.llm import queries
from passnet.llm.census import BLOCK_BYTES
from passnet.llm.substrings import BROADCAST_REFERENCE_BYTES, remove_repeated_spans
from passnet.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    documents,
    replace_random_words,
    load_dataset_texts,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, dataset, to_sorted_tuples


def compute_expected_removals(rows: list[tuple], min_words: int = 35) -> list[tuple]:
    """Return the document ID, word count, removed word count and remaining text for each row."""
    tokenized_texts = [tuple((text or "").encode().split()) for _, text in rows]
    ngram_counts = Counter(
        words[start : start + min_words]
        for words in tokenized_texts
        for start in range(len(words) - min_words + 1)
    )
    results = []
    for (doc_id, _), words in zip(rows, tokenized_texts):
        kept_words, span_end = [], 0
        for position, word in enumerate(words):
            if ngram_counts[words[position : position + min_words]] > 1:
                span_end = position + min_words
            if position >= span_end:
                kept_words.append(word)
        results.append(
            (doc_id, len(words), len(words) - len(kept_words), b" ".join(kept_words))
        )
    return results


def make_repetitive_texts() -> list[str]:
    passage = generate_words(1, 60)
    base = generate_words(2, 200)
    passage_docs = [
        [*generate_words(seed, 20), *passage[seed % 9 :], *generate_words(-seed, 20)]
        for seed in range(10, 70)
    ]
    near_duplicates = [replace_random_words(base, seed, 3) for seed in range(100, 120)]
    boundary_cases = [
        [*generate_words(3, 35), "a", *generate_words(4, 34)],
        ["b", *generate_words(4, 34), "c", *generate_words(3, 35)],
    ]
    self_repeats = [
        [*generate_words(5, 40), "d", *generate_words(5, 40)],
        ["e"] * 35,
        ["f"] * 36,
        ["g"] * 400 + generate_words(7, 9),
    ]
    texts = [
        " ".join(words)
        for words in (
            generate_words(8, 50),
            *passage_docs,
            *near_duplicates,
            *boundary_cases,
            *self_repeats,
        )
    ]
    return [*texts, "\n\t".join(passage), " ".join(passage).upper()]


def test_repeated_passages_query_matches_brute_force(spark):
    expected = [
        (*counts, sha256(kept_text).hexdigest())
        for *counts, kept_text in compute_expected_removals(load_dataset_texts())
    ]
    assert_rows_equal(queries.repeated_passages(spark, dataset("sf0.001")), expected)


@pytest.mark.parametrize("broadcast_bytes", [0, 3000])
def test_edge_cases_match_brute_force_regardless_of_broadcast_threshold(
    spark, set_limit, broadcast_bytes
):
    set_limit(BLOCK_BYTES, 8000)
    set_limit(BROADCAST_REFERENCE_BYTES, broadcast_bytes)
    rows = with_edge_case_rows(make_repetitive_texts())
    result_df = remove_repeated_spans(documents(spark, rows)).select(
        "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_rows_equal(
        [
            (*counts, b" ".join(kept_text.encode().split()))
            for *counts, kept_text in to_sorted_tuples(result_df)
        ],
        compute_expected_removals(rows),
    )


def test_removes_maximal_spans_and_preserves_surrounding_whitespace(spark):
    docs_df = documents(spark, [(1, "é  a b c d\nend"), (2, "a b c"), (3, "b c d")])
    row = remove_repeated_spans(docs_df, min_words=3).filter("doc_id = 1").first()
    assert (row.removed_spans, row.kept_text) == ([(1, 5)], "é  \nend")


@settings(max_examples=500)
@given(
    st.lists(st.tuples(st.text("abc", max_size=12), st.integers(1, 2)), max_size=4),
    st.text("abcd", max_size=12),
)
def test_matching_statistics_equal_brute_force_suffix_search(passages, text):
    def count_occurrences(substring: str) -> int:
        return sum(
            copies
            for passage, copies in passages
            for start in range(len(passage))
            if passage.startswith(substring, start)
        )

    ends = range(1, len(text) + 1)
    expected = [
        max(
            (
                end - start
                for start in range(end)
                if count_occurrences(text[start:end]) > 1
            ),
            default=0,
        )
        for end in ends
    ]
    assert SuffixAutomaton(passages).matching_statistics(text).tolist() == expected
