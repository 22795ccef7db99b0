"""Vectorised pre-tokenization of text batches. BPE merges never cross pre-token boundaries."""

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passnet.llm.arrays import get_bytes_and_offsets, pack

# The GPT-2 pre-tokenization pattern. Each match is one pre-token.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_SURROGATES = range(0xD800, 0xE000)

# Arrow treats these four ASCII separators as whitespace, but Unicode's White_Space property does not.
_SEPARATORS = slice(0x1C, 0x20)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: ``distinct`` values, a ``sequence`` of indices, and each text's ``offsets`` into it."""

    distinct: pa.Array
    sequence: np.ndarray
    offsets: np.ndarray


class PreTokenizer:
    """Finds the matches of ``SPLIT_PATTERN`` from character class transitions, which is faster than a regex search."""

    def __init__(self):
        code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
        data = np.frombuffer(
            code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        characters = pack(
            data, np.append(np.flatnonzero(~_is_continuation_byte(data)), len(data))
        ).view(pa.string())
        self._classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
        for char_class, predicate in (
            (_LETTER, pc.utf8_is_alpha),
            (_NUMBER, pc.utf8_is_numeric),
            (_SPACE, pc.utf8_is_space),
        ):
            self._classes[code_points[np.asarray(predicate(characters))]] = char_class
        self._classes[_SEPARATORS] = _OTHER

    def split(self, texts: pa.Array) -> PreTokens:
        raw_bytes, text_offsets = get_bytes_and_offsets(texts)
        byte_count = len(raw_bytes)
        data = np.frombuffer(raw_bytes + bytes(3), np.uint8)
        classes = self._byte_classes(data)
        is_text_start = np.zeros(len(data), bool)
        is_text_start[text_offsets] = True
        is_token_start = is_text_start.copy()
        is_token_start[1:] |= classes[1:] != classes[:-1]

        # Split the last character off each non-trailing whitespace run. If it is an ASCII space, it joins the next pre-token.
        after_space = (
            np.flatnonzero(
                (classes[:-1] == _SPACE) & is_token_start[1:] & ~is_text_start[1:]
            )
            + 1
        )
        last_space = after_space - 1
        while (is_continuation := _is_continuation_byte(data[last_space])).any():
            last_space -= is_continuation
        is_token_start[last_space], is_token_start[after_space] = True, data[
            last_space
        ] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & is_token_start)
        for suffix in _CONTRACTIONS:
            match_starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                match_starts = match_starts[
                    (data[match_starts + offset] == byte)
                    & ~is_text_start[match_starts + offset]
                ]
            (
                is_token_start[match_starts + 1],
                is_token_start[match_starts + 1 + len(suffix)],
            ) = (False, True)

        token_offsets = np.flatnonzero(is_token_start[: byte_count + 1])
        pretokens = pack(data, token_offsets).dictionary_encode()
        return PreTokens(
            pretokens.dictionary,
            pretokens.indices.to_numpy(),
            np.searchsorted(token_offsets, text_offsets),
        )

    def _byte_classes(self, data: np.ndarray) -> np.ndarray:
        """Map each byte to the class of the character it belongs to."""
        classes = self._classes.take(data)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii_indices] = self._classes[code_points][
            np.cumsum(~_is_continuation_byte(data[non_ascii_indices])) - 1
        ]
        return classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of UTF-8 continuation bytes."""
    return data & 0xC0 == 0x80
