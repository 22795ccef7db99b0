"""Test benchmark overlap detection against a brute-force n-gram search."""

import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from passnet.llm import queries
from passnet.llm.decontamination import (
    BENCHMARK_SHARD_BYTES,
    NgramSet,
    benchmark_overlap,
    remove_contaminated_spans,
    drop_contaminated,
)
from passnet.llm.words import Words
from tests.llm.corpora import (
    documents,
    load_dataset_texts,
    generate_words,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, dataset, make_df, read_table_rows

BENCHMARK_SCHEMA = "item_id BIGINT, text STRING"
QUESTION_WORDS = generate_words(1, 25)
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION_WORDS)),
    (10, " ".join(QUESTION_WORDS[5:17])),
    (10, "Short, item!"),
    (3, "größe"),
    (None, "again and again"),
    (4, None),
    (5, "?!"),
]
TEXTS = [
    " ".join([*generate_words(2, 30), *QUESTION_WORDS, *generate_words(3, 30)]),
    "; ".join(QUESTION_WORDS[3:13]).upper(),
    " ".join(QUESTION_WORDS[3:12]),
    "a SHORT_item, short item",
    "a short",
    "item list",
    " ".join(generate_words(4, 200)),
]


def make_overlap_finder(items: list[tuple]):
    def tokenize(text: str | None) -> tuple[bytes, ...]:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index[words[start : start + 10]].add(item_id)

    def find_overlap(text: str | None) -> tuple[int, int, list[str]]:
        words = tokenize(text)
        matched_positions = set()
        item_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if matched_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    item_ids |= matched_ids
        return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))

    return find_overlap


def test_query_matches_brute_force(spark):
    find_overlap = make_overlap_finder(
        [
            (row["item_id"], row["text"])
            for row in read_table_rows(dataset("sf0.01"), "benchmark")
        ]
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, (num_words, num_matched, item_ids) in (
            (doc_id, find_overlap(text))
            for doc_id, text in load_dataset_texts("sf0.01")
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_contamination(spark, dataset("sf0.01")), expected
    )


@pytest.mark.parametrize("shard_bytes", [150, BENCHMARK_SHARD_BYTES.default])
def test_edge_cases_match_brute_force_regardless_of_shard_size(
    spark, set_limit, shard_bytes
):
    set_limit(BENCHMARK_SHARD_BYTES, shard_bytes)
    rows = with_edge_case_rows(TEXTS)
    find_overlap = make_overlap_finder(BENCHMARK_ITEMS)
    result = benchmark_overlap(
        documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).drop("hit_spans")
    assert_rows_equal(result, [(*row, *find_overlap(row[1])) for row in rows])


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(
        spark, [(1, "Keep é. Short item? Keep, too."), (2, "Nothing here."), (3, None)]
    )
    benchmark = make_df(spark, BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    assert_rows_equal(
        drop_contaminated(docs, benchmark), [(2, "Nothing here."), (3, None)]
    )
    decontaminated_df = remove_contaminated_spans(docs, benchmark).select(
        "doc_id", "kept_text"
    )
    assert_rows_equal(
        decontaminated_df, [(1, "Keep é. ? Keep, too."), (2, "Nothing here."), (3, "")]
    )


def test_empty_benchmark_drops_no_rows(spark):
    rows = with_edge_case_rows(TEXTS)
    assert_rows_equal(
        drop_contaminated(documents(spark, rows), make_df(spark, BENCHMARK_SCHEMA, [])),
        rows,
    )


def test_fingerprint_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        Words,
        "fingerprints",
        lambda self, starts, lengths: np.zeros(len(starts), np.uint64),
    )
    ngrams = NgramSet([("1", "red fox"), ("2", "blue owl")], window_words=2)
    assert list(ngrams.hits(Words(pa.array(["red owl", "a blue owl"])))) == [
        (1, 3, 5, {"2"})
    ]
