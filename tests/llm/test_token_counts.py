"""Compare token counts with those from the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from passnet.llm import queries
from passnet.llm.token_counts import TokenCounter, count_tokens
from passnet.llm.vocabulary import MergeTable, read_merge_table, vocabulary_path
from tests.llm.corpora import documents, load_dataset_texts, with_edge_case_rows
from tests.support import assert_rows_equal, dataset

TOKENIZER_PATH = vocabulary_path(queries.TOKEN_COUNT_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(TOKENIZER_PATH)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.fixture(scope="module")
def counter() -> TokenCounter:
    return TokenCounter(read_merge_table(TOKENIZER_PATH))


def test_token_counts_query_matches_library(spark, library_count):
    expected_counts = [
        (doc_id, len(text.encode()), library_count(text))
        for doc_id, text in load_dataset_texts()
    ]
    assert_rows_equal(
        queries.token_counts(spark, dataset("sf0.001")),
        [(*row, row[-1] > 512) for row in expected_counts],
    )


def test_counts_match_library_for_edge_cases(spark, library_count):
    rows = with_edge_case_rows(
        ["<|endoftext|>", "a  <|endoftext|><|endoftext|>  b", "<|endoftext"]
    )
    assert_rows_equal(
        count_tokens(documents(spark, rows), TOKENIZER_PATH),
        [(*row, library_count(row[1])) for row in rows],
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*" \n'sd0.é", "the", "<|endoftext|>"])
        | st.characters(codec="utf-8")
    )
)
def test_counts_match_library_for_arbitrary_text(counter, library_count, parts):
    assert counter.count(pa.array(["".join(parts)])).tolist() == [
        library_count("".join(parts))
    ]


def test_whole_token_lookup_excludes_tokens_unreachable_by_merges():
    ranks = {(b"a", b"b"): 0, (b"b", b"c"): 1, (b"a", b"bc"): 2}
    table = MergeTable([b"a", b"b", b"c", b"ab", b"bc", b"abc"], ranks, [])
    counter = TokenCounter(table)
    assert counter.whole_tokens.to_pylist() == [b"a", b"b", b"c", b"ab", b"bc"]
    assert counter.count(pa.array(["bc", "abc"])).tolist() == [1, 2]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_merge_table(vocabulary_path("word_bpe_49k.json"))
