"""Byte-level BPE encoding and decoding, without a shuffle.

Token ids are stored as an ``ARRAY<INT>`` or, when ``packed``, as a binary of little-endian unsigned 32-bit
integers, the format that training data loaders memory-map.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from passnet.llm.arrays import get_bytes_and_offsets, lengths_to_offsets, pack, unpack
from passnet.llm.pretokens import PreTokenizer
from passnet.llm.tasks import add_columns, share, sanitize_text
from passnet.llm.transducer import Transducer
from passnet.llm.utf8 import Utf8StateMachine
from passnet.llm.vocabulary import read_ranks

_TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of token ids converted to bytes at a time when decoding a full text.
_DECODE_CHUNK_SIZE = 4096


class BpeCodec:
    """Tokenizer loaded from a ``.tiktoken`` rank file. Special tokens are treated as ordinary text."""

    def __init__(self, ranks_path: str):
        ranks = read_ranks(ranks_path)
        self._splitter = PreTokenizer()
        self._transducer = Transducer(ranks)
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._vocabulary = pa.array(
            [tokens_by_rank.get(rank) for rank in range(self._unknown + 1)], pa.binary()
        )
        self._tokens = self._vocabulary.fill_null("�".encode()).cast(pa.large_binary())
        self._packed_ids = pack(
            np.arange(self._unknown, dtype=_TOKEN_ID_DTYPE),
            np.arange(self._unknown + 1),
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        pretokens = self._splitter.split(texts)
        # A pre-token found in the vocabulary maps directly to its id, even if no merge sequence produces it.
        exact_matches = self._packed_ids.take(
            pc.index_in(pretokens.distinct, self._vocabulary)
        )
        encoded = pc.coalesce(
            exact_matches, pack(*self._transducer.run(pretokens.distinct))
        )
        ids, pretoken_offsets = unpack(
            encoded.take(pretokens.sequence), _TOKEN_ID_DTYPE
        )
        return ids, pretoken_offsets[pretokens.offsets]

    def decode(self, ids: np.ndarray) -> str:
        return "".join(
            self.stream(
                ids[start : start + _DECODE_CHUNK_SIZE]
                for start in range(0, len(ids), _DECODE_CHUNK_SIZE)
            )
        )

    def stream(self, id_chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Decode incrementally, yielding the characters completed by each chunk and then flushing any remainder."""
        utf8_decoder = Utf8StateMachine()
        for ids in id_chunks:
            clamped_ids = np.minimum(np.asarray(ids).astype(np.uint64), self._unknown)
            yield utf8_decoder.feed(
                get_bytes_and_offsets(self._tokens.take(clamped_ids))[0]
            )
        yield utf8_decoder.close()


def encode(
    docs: DataFrame, codec: BpeCodec, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add ``n_tokens`` and ``token_ids``. A null or empty text has no tokens."""
    shared_codec = share(docs.sparkSession, codec)

    def encode_batch(texts: pa.Array) -> tuple:
        return _serialise_token_ids(*shared_codec.value.encode(texts), packed)

    return add_columns(
        docs, [sanitize_text(text_col)], _token_ids_schema(packed), encode_batch
    )


def decode(df: DataFrame, codec: BpeCodec, ids_col: str = "token_ids") -> DataFrame:
    """Add ``decoded_text`` from token ids in array or packed binary form.

    A null ``ids_col`` value decodes to an empty string. Null or unknown ids and invalid UTF-8 decode to U+FFFD.
    """
    shared_codec = share(df.sparkSession, codec)
    packed = df.select(ids_col).schema[0].dataType == BinaryType()

    def decode_batch(ids: pa.Array) -> tuple:
        return (
            [
                shared_codec.value.decode(row)
                for row in _deserialise_token_ids(ids, packed)
            ],
        )

    return add_columns(
        df,
        [F.coalesce(ids_col, F.lit(b"") if packed else F.array())],
        "decoded_text STRING",
        decode_batch,
    )


def round_trip(
    docs: DataFrame, codec: BpeCodec, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in one Python stage, so jobs can verify that tokenization is lossless."""
    shared_codec = share(docs.sparkSession, codec)

    def round_trip_batch(texts: pa.Array) -> tuple:
        token_counts, ids = _serialise_token_ids(
            *shared_codec.value.encode(texts), packed
        )
        return (
            token_counts,
            ids,
            [
                shared_codec.value.decode(row)
                for row in _deserialise_token_ids(ids, packed)
            ],
        )

    return add_columns(
        docs,
        [sanitize_text(text_col)],
        f"{_token_ids_schema(packed)}, decoded_text STRING",
        round_trip_batch,
    )


def _token_ids_schema(packed: bool) -> str:
    return f"n_tokens BIGINT, token_ids {'BINARY' if packed else 'ARRAY<INT>'}"


def _serialise_token_ids(
    ids: np.ndarray, offsets: np.ndarray, packed: bool
) -> tuple[np.ndarray, pa.Array]:
    return np.diff(offsets), (
        pack(ids, offsets)
        if packed
        else pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
    )


def _deserialise_token_ids(column: pa.Array, packed: bool) -> list[np.ndarray]:
    if packed:
        ids, offsets = unpack(column, _TOKEN_ID_DTYPE)
    else:
        ids, offsets = column.flatten().cast(pa.int64()).fill_null(
            -1
        ).to_numpy(), lengths_to_offsets(column.value_lengths())
    return [ids[start:stop] for start, stop in pairwise(offsets)]
