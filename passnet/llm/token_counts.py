"""Count the tokens in texts without materializing them.

Most pre-tokens in ordinary text encode to a single token. Vocabulary membership does not guarantee this, since the
merges may produce a different split, so every vocabulary string is encoded once before the job starts. Pre-tokens
verified this way are counted by a set lookup, and only the rest go through BPE merging.
"""

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from passnet.llm.arrays import get_bytes_and_offsets, lengths_to_offsets
from passnet.llm.pretokens import PreTokenizer
from passnet.llm.tasks import add_columns, share, sanitize_text
from passnet.llm.vocabulary import (
    SINGLE_BYTES,
    MergeTable,
    Pair,
    apply_merges,
    read_merge_table,
)

# Pre-tokens up to this length use the vectorized merge, which is quadratic in the length. Longer ones use a heap.
_MATRIX_BYTES = 48


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens`` using the byte-level BPE tokenizer in a ``tokenizers`` JSON file, without a shuffle.

    No tokens are inserted, and there is no truncation or padding. A special token's string inside
    a text counts as one token. A null or empty text has 0 tokens.
    """
    counter = share(docs.sparkSession, TokenCounter(read_merge_table(tokenizer_path)))
    return add_columns(
        docs,
        [sanitize_text(text_col)],
        "n_tokens BIGINT",
        lambda texts: (counter.value.count(texts),),
    )


class TokenCounter:
    """Counts BPE tokens. ``whole_tokens`` holds the vocabulary strings verified to encode as a single token."""

    def __init__(self, table: MergeTable):
        self._splitter = PreTokenizer()
        self._merger = _BatchMerger(table.ranks)
        vocabulary = pa.array(table.tokens, pa.binary())
        self.whole_tokens = vocabulary.filter(self._merger.counts(vocabulary) == 1)
        self._added = re.compile(
            "|".join(map(re.escape, sorted(table.added, key=len, reverse=True)))
            or "(?!)"
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count tokens per text. Each added token counts as one; the segments between them are counted separately."""
        segments = pa.array(
            map(self._added.split, texts.to_pylist()), pa.list_(pa.string())
        )
        pretokens = self._splitter.split(segments.flatten())
        to_merge = np.flatnonzero(
            pc.invert(pc.is_in(pretokens.distinct, self.whole_tokens))
        )
        counts = np.ones(len(pretokens.distinct), np.int64)
        counts[to_merge] = self._merger.counts(pretokens.distinct.take(to_merge))
        offsets = segments.offsets.to_numpy()
        return (
            np.diff(
                lengths_to_offsets(counts[pretokens.sequence])[
                    pretokens.offsets[offsets]
                ]
                + offsets
            )
            - 1
        )


class _BatchMerger:
    """Applies BPE merges to a batch of pre-tokens, representing their symbols as integer ids."""

    def __init__(self, ranks: dict[Pair, int]):
        pairs = sorted(ranks, key=ranks.get)
        symbols = [
            *SINGLE_BYTES,
            *(
                symbol
                for left, right in pairs
                for symbol in (left, right, left + right)
            ),
        ]
        symbol_ids = {
            symbol: symbol_id for symbol_id, symbol in enumerate(dict.fromkeys(symbols))
        }
        self._ranks, self._base = ranks, len(symbol_ids)
        self._pairs = pd.Index(
            [
                symbol_ids[left] * self._base + symbol_ids[right]
                for left, right in pairs
            ],
            np.int64,
        )
        self._results = np.array(
            [symbol_ids[left + right] for left, right in pairs], np.int64
        )

    def counts(self, pretokens: pa.Array) -> np.ndarray:
        """Return the token count of each pre-token.

        Pre-tokens with the same symbol count form the rows of a matrix. One merge per row reduces
        the width by one, so the rows can be stacked with the next shorter pre-tokens.
        """
        raw, offsets = get_bytes_and_offsets(pretokens)
        data = np.frombuffer(raw, np.uint8)
        lengths = np.diff(offsets)
        counts = np.diff(offsets).clip(max=1)
        for idx in np.flatnonzero(lengths > _MATRIX_BYTES):
            counts[idx] = len(apply_merges(pretokens[idx].as_py(), self._ranks.get))
        max_width = max(min(lengths.max(initial=0), _MATRIX_BYTES), 1)
        indices = np.zeros(0, np.int64)
        symbols = np.zeros((0, max_width), np.int64)
        ranks = self._pair_ranks(symbols[:, :-1], symbols[:, 1:])
        for width in range(max_width, 1, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_symbols = data[offsets[new_indices, None] + np.arange(width)].astype(
                np.int64
            )
            indices = np.append(indices, new_indices)
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack(
                [ranks, self._pair_ranks(new_symbols[:, :-1], new_symbols[:, 1:])]
            )
            positions = ranks.argmin(axis=1)
            active = ranks[np.arange(len(ranks)), positions] < len(self._pairs)
            counts[indices[~active]] = width
            indices, (symbols, ranks) = indices[active], self._merged(
                symbols[active], ranks[active], positions[active]
            )
        return counts

    def _merged(
        self, symbols: np.ndarray, ranks: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given position in each row, and rank the two new adjacent pairs."""
        rows = np.arange(len(symbols))
        width = ranks.shape[1]
        symbols[rows, positions] = self._results[ranks[rows, positions]]
        symbols = np.delete(symbols, rows * (width + 1) + positions + 1).reshape(
            len(rows), width
        )
        ranks = np.delete(ranks, rows * width + positions).reshape(len(rows), width - 1)
        for cols in (positions - 1, positions):
            valid = np.flatnonzero((cols >= 0) & (cols < width - 1))
            ranks[valid, cols[valid]] = self._pair_ranks(
                symbols[valid, cols[valid]], symbols[valid, cols[valid] + 1]
            )
        return symbols, ranks

    def _pair_ranks(self, lefts: np.ndarray, rights: np.ndarray) -> np.ndarray:
        """Look up each pair's merge rank. Pairs with no merge rule get -1, which wraps to the maximum uint32."""
        return (
            self._pairs.get_indexer((lefts * self._base + rights).ravel())
            .astype(np.uint32)
            .reshape(lefts.shape)
        )
