"""Vocabulary file readers for byte-level BPE tokenizers, and a reference implementation of BPE merging."""

import base64
import heapq
import json
import os
from collections.abc import Callable
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]

Pair = tuple[bytes, bytes]


class MergeTable(NamedTuple):
    """A tokenizer's vocabulary ``tokens``, merge ``ranks`` and ``added`` tokens."""

    tokens: list[bytes]
    ranks: dict[Pair, int]
    added: list[str]


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read token ids from a ``.tiktoken`` file. A token's id is also the rank of every merge that produces it."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    if not ranks.keys() >= set(SINGLE_BYTES):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def read_merge_table(path: str) -> MergeTable:
    """Read a ``tokenizers`` JSON file. Reject anything but plain byte-level BPE to avoid incorrect token counts."""
    spec = json.loads(Path(path).read_bytes())
    model = spec["model"]
    pretokenizer = spec.get("pre_tokenizer") or {}
    added = spec.get("added_tokens", [])
    unsupported_options = [
        model.get("type") != "BPE"
        or pretokenizer.get("type") != "ByteLevel"
        or not pretokenizer.get("use_regex", True),
        spec.get("normalizer") or pretokenizer.get("add_prefix_space"),
        *(
            model.get(key)
            for key in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(key)
            for token in added
            for key in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    unicode_to_byte = _build_byte_level_mapping()

    def token_to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    contents = [token["content"] for token in added]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    ranks = {
        (token_to_bytes(left), token_to_bytes(right)): rank
        for rank, (left, right) in enumerate(pairs)
    }
    return MergeTable(
        [token_to_bytes(token) for token in model["vocab"] if token not in contents],
        ranks,
        contents,
    )


def apply_merges(
    pretoken: bytes, get_rank: Callable[[Pair], int | None]
) -> list[bytes]:
    """Merge the lowest-ranked adjacent pair, leftmost on ties, until no merge applies. Runs in O(n log n)."""
    size = len(pretoken)
    parts = [SINGLE_BYTES[byte] for byte in pretoken]
    previous = list(range(-1, size))
    heap = [
        (rank, start)
        for start, rank in enumerate(map(get_rank, pairwise(parts)))
        if rank is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, start = heapq.heappop(heap)
        left = parts[start]
        right_start = start + len(left)
        if (
            not left
            or right_start == size
            or get_rank((left, parts[right_start])) != rank
        ):
            continue
        merged = parts[start] = left + parts[right_start]
        stop = start + len(merged)
        parts[right_start], previous[stop] = b"", start
        if start and (rank := get_rank((parts[previous[start]], merged))) is not None:
            heapq.heappush(heap, (rank, previous[start]))
        if stop < size and (rank := get_rank((merged, parts[stop]))) is not None:
            heapq.heappush(heap, (rank, start))
    return [part for part in parts if part]


def _build_byte_level_mapping() -> dict[int, int]:
    """Map placeholder code points to bytes. Vocabularies use U+0100 onward for space and unprintable Latin-1 bytes."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 0x100))
