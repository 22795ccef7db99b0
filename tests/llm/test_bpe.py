"""Test that BPE encoding matches tiktoken and that decoding restores the text however the token IDs are supplied."""

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, pre_tokenizers

from passnet.llm import bpe, queries
from passnet.llm.pretokens import SPLIT_PATTERN, PreTokenizer
from passnet.llm.transducer import Transducer
from passnet.llm.utf8 import Utf8StateMachine
from passnet.llm.vocabulary import SINGLE_BYTES, read_ranks, vocabulary_path
from tests.llm.corpora import documents, load_dataset_texts, with_edge_case_rows
from tests.support import assert_rows_equal, dataset, make_df

RANKS_PATH = vocabulary_path(queries.BPE_RANKS_FILE)


@pytest.fixture(scope="module")
def codec() -> bpe.BpeCodec:
    return bpe.BpeCodec(RANKS_PATH)


@pytest.fixture(scope="module")
def library() -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_ranks(RANKS_PATH),
        special_tokens={},
    )


def test_query_digests_match_tiktoken(spark, library):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = np.array(library.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            sha256(ids.tobytes()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    assert_rows_equal(
        queries.bpe_round_trip(spark, dataset("sf0.001")),
        [build_expected_row(*row) for row in load_dataset_texts()],
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, codec, library, packed):
    rows = with_edge_case_rows(["Hello, world!"])
    result = bpe.decode(
        bpe.encode(documents(spark, rows), codec, packed=packed), codec
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode_ordinary(row.text or "")
        assert (row.n_tokens, row.decoded_text) == (len(ids), row.text or "")


def test_invalid_token_ids_decode_to_replacement_character(spark, codec, library):
    letter = library.encode_single_token("a")
    lead_byte = library.encode_single_token(b"\xe6")
    cases = [
        (None, ""),
        ([], ""),
        ([letter, None, -5, 10**9], "a���"),
        ([lead_byte, letter, lead_byte], "�a�"),
    ]
    decoded = bpe.decode(
        make_df(spark, "token_ids ARRAY<INT>, wanted STRING", cases), codec
    ).collect()
    assert [row.decoded_text for row in decoded] == [row.wanted for row in decoded]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(" \n\t\xa0\u3000''sStdlrev0.é東-") | st.text(), min_size=1, max_size=4
    )
)
def test_encoding_matches_tiktoken_for_arbitrary_text(codec, library, texts):
    ids, offsets = codec.encode(pa.array(texts))
    for text, token_ids in zip(texts, np.split(ids, offsets[1:-1]), strict=True):
        assert token_ids.tolist() == library.encode_ordinary(text)
        assert "".join(codec.stream([token_id] for token_id in token_ids)) == text


def test_pre_tokenizer_matches_regex_split():
    rng = random.Random(0)
    reference_splitter = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    parts = [*" \n\x1c\x85\u3000'''stmdlreS1½.", " ", "re", "ve", "ll"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(5000)]
    texts.append(
        "".join(chr(code) for code in range(0x40000) if not 0xD800 <= code < 0xE000)
    )
    distinct_pretokens, indices, offsets = PreTokenizer().split(pa.array(texts))
    for text, text_indices in zip(texts, np.split(indices, offsets[1:-1]), strict=True):
        assert distinct_pretokens.take(text_indices).to_pylist() == [
            pretoken.encode()
            for pretoken, _ in reference_splitter.pre_tokenize_str(text)
        ]


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_with_random_ranks_and_low_transition_limit(seed):
    rng = random.Random(seed)
    tokens = {bytes(rng.choices(b"ab", k=rng.randint(2, 5))): None for _ in range(25)}
    ranks = {token: rank for rank, token in enumerate([*SINGLE_BYTES, *tokens])}
    reference_encoding = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    transducer = Transducer(ranks, max_transitions=50)
    for _ in range(3):
        texts = ["".join(rng.choices("ab", k=rng.randint(6, 60))) for _ in range(10)]
        assert transducer.run(pa.array(texts))[0].tolist() == sum(
            map(reference_encoding.encode_ordinary, texts), []
        )


@pytest.mark.parametrize("unit", ["a", " ", ".", "ha", "understanding", "東京"])
def test_lookahead_does_not_grow_with_input_length(unit):
    transducer = Transducer(read_ranks(RANKS_PATH))
    transducer.run(pa.array([unit * 200]))
    initial_lookahead = transducer.lookahead
    transducer.run(pa.array([unit * 20_000]))
    assert transducer.lookahead == initial_lookahead < 100


@settings(max_examples=1000)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe6\xed\xf0\xf1\xf4\xff"
            )
        ).map(bytes)
    )
)
def test_utf8_decoding_is_independent_of_chunk_boundaries(chunks):
    decoder = Utf8StateMachine()
    assert "".join(map(decoder.feed, chunks)) + decoder.close() == b"".join(
        chunks
    ).decode(errors="replace")


def test_utf8_decoder_emits_character_on_final_byte():
    decoder = Utf8StateMachine()
    assert [decoder.feed(bytes([byte])) for byte in "aé🙂".encode()] == [
        "a",
        "",
        "é",
        "",
        "",
        "",
        "🙂",
    ]
