"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from passnet.llm import jaccard, queries
from passnet.llm.census import BLOCK_BYTES
from passnet.llm.jaccard import (
    TEXTS_PER_TILE,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from passnet.llm.shingles import overlap_upper_bound
from passnet.settings import MAX_BROADCAST_BYTES
from tests.llm.corpora import (
    documents,
    replace_random_words,
    load_dataset_texts,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, dataset, to_sorted_tuples


def shingles(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def all_links(
    shingle_sets: list[frozenset], threshold_pct: int = 75
) -> list[tuple[int, int, float]]:
    sizes = (
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in combinations(range(len(shingle_sets)), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in sizes
        if overlap and 100 * overlap >= threshold_pct * union
    ]


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    shingle_sets = [shingles(text) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b, _ in all_links(shingle_sets):
        for index in (merged := groups[a] | groups[b]):
            groups[index] = merged
    component_ids = [
        min({rows[index][0] for index in group} - {None}, default=None)
        for group in groups
    ]
    return [
        (doc_id, len(doc_shingles), component_id)
        for (doc_id, _), doc_shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    ]


def make_near_duplicate_texts() -> list[str]:
    """Build chains of incremental edits, groups on both sides of the threshold, and unrelated texts sharing a passage."""
    chain = [generate_words(1, 90)]
    base = generate_words(2, 80)
    passage = generate_words(3, 40)
    for seed in range(1, 25):
        chain.append(replace_random_words(chain[-1], seed, 2))
    sliding_windows = [
        generate_words(4, 300)[start : start + 60 + start % 7]
        for start in range(0, 200, 7)
    ]
    variants = [
        replace_random_words(base, seed, seed % 4 + 1) for seed in range(100, 160)
    ]
    shared_passage_cases = [
        [*passage, *generate_words(seed, seed % 12)] for seed in range(200, 240)
    ]
    boundary_cases = [
        generate_words(5, 44),
        generate_words(5, 34),
        generate_words(6, 44),
        generate_words(6, 33),
    ]
    normalization_cases = [
        [word.upper() + "\t" for word in generate_words(7, 20)],
        generate_words(7, 20),
        ["É"],
        ["é"],
    ]
    return [
        " ".join(words)
        for words in (
            *chain,
            *sliding_windows,
            *variants,
            *shared_passage_cases,
            *boundary_cases,
            *normalization_cases,
        )
    ]


@pytest.fixture
def verified(monkeypatch) -> list[list[tuple]]:
    """Record the candidate pairs verified at each step of the join."""
    pairs_by_step = []
    original_verify = jaccard._PrefixJoin._verify

    def verify_and_record(join, candidates):
        result = original_verify(join, candidates)
        pairs_by_step.append(to_sorted_tuples(result.select("low", "high")))
        return result

    monkeypatch.setattr(jaccard._PrefixJoin, "_verify", verify_and_record)
    return pairs_by_step


def test_query_matches_brute_force(spark):
    assert_rows_equal(
        queries.near_duplicates(spark, dataset("sf0.001")),
        compute_expected_groups(load_dataset_texts()),
    )


def test_groups_match_brute_force_with_small_blocks_and_no_pair_is_verified_twice(
    spark, set_limit, verified
):
    for setting, value in (
        (BLOCK_BYTES, 20_000),
        (TEXTS_PER_TILE, 5),
        (MAX_BROADCAST_BYTES, 0),
    ):
        set_limit(setting, value)
    rows = with_edge_case_rows(make_near_duplicate_texts())
    assert_rows_equal(
        near_duplicate_groups(documents(spark, rows)).drop("text"),
        compute_expected_groups(rows),
    )
    first_pairs, second_pairs = verified
    assert second_pairs and len({*first_pairs, *second_pairs}) == len(
        first_pairs
    ) + len(second_pairs)


def test_finds_all_similar_pairs_at_custom_threshold(spark):
    texts = list(dict.fromkeys(make_near_duplicate_texts()))
    assert_rows_equal(
        find_similar_pairs(documents(spark, enumerate(texts)), 0.6),
        all_links(list(map(shingles, texts)), 60),
    )


def test_deduplicates_large_group_with_few_comparisons_per_text(spark, verified):
    near_duplicates = [
        " ".join(replace_random_words(generate_words(1, 150), seed, seed % 3))
        for seed in range(1500)
    ]
    other_rows = [
        (2000, None),
        (2001, " "),
        (2002, "alone"),
        (2002, "alone"),
        (2002, "same id"),
        (None, "no id"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(
            spark,
            [*enumerate(near_duplicates), (None, near_duplicates[1]), *other_rows],
        )
    )
    assert_rows_equal(deduplicated_df, {(0, near_duplicates[0]), *other_rows})
    assert sum(map(len, verified)) < 3 * len(near_duplicates)


def test_dissimilar_variants_produce_no_candidate_pairs(spark):
    base = generate_words(1, 150)
    variants = [
        [f"own{seed}" if index % 25 == 20 else word for index, word in enumerate(base)]
        for seed in range(300)
    ]
    docs = documents(spark, enumerate(map(" ".join, [base, *variants])))
    join = jaccard._PrefixJoin(docs, 0.75, 5, "doc_id", "text")
    assert join._pairs_across(join._groups()).isEmpty()


@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)))
def test_suffix_filter_never_underestimates_overlap(left, right):
    assert overlap_upper_bound(np.array(sorted(left)), np.array(sorted(right))) >= len(
        left & right
    )


def test_suffix_filter_prunes_low_overlap_pairs():
    assert overlap_upper_bound(np.arange(100), np.arange(60, 160)) < 50
