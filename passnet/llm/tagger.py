"""Character-level span tagging with a BiLSTM-CRF (Huang, Xu and Yu, 2015), for texts of any length.

Every character is scored, in batches of overlapping windows. Each window flags candidate positions where the best path
could leave the outside tag. Around those positions, the scores of overlapping windows are interpolated and decoded as
one sequence, across as many windows as needed, so spans are neither split nor duplicated at window boundaries.
"""

import zlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from passnet.llm import crf
from passnet.llm.arrays import (
    merge_intervals,
    lengths_to_offsets,
    expand_ranges,
    run_offsets,
)
from passnet.llm.lstm import Network

TRAINING_WINDOW = 64
TRAINING_STEPS = 500

STRIDE, OVERLAP = 336, 48

# Number of context characters decoded on each side of a candidate span.
_CONTEXT = 32

_INFERENCE_BATCH_SIZE = 512
_TRAINING_BATCH_SIZE = 48
_LEARNING_RATE = 0.03
_MOMENTUM, _VARIANCE_MOMENTUM = 0.9, 0.99

_PADDING, _NON_ASCII = ord("\n"), 128
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _byte_to_symbol(byte: int) -> int:
    """Map a byte to a symbol, ignoring case. Digits, control characters and non-ASCII each collapse to one symbol."""
    if byte >= _NON_ASCII:
        return _NON_ASCII
    return (
        ord("0")
        if chr(byte).isdigit()
        else ord(chr(byte).lower()) if chr(byte).isprintable() else _PADDING
    )


_SYMBOL_TABLE = bytes(map(_byte_to_symbol, range(256)))


class Span(NamedTuple):
    """The code point range ``[start, end)``. In training examples, a ``kind`` of None marks a hard negative."""

    kind: str | None
    start: int
    end: int


class Tagger(NamedTuple):
    kinds: Sequence[str]
    network: Network
    transitions: np.ndarray

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans of each text, in order. Results are independent of the other texts in the batch."""
        packed, text_starts, text_stops = _pack_texts(texts)
        candidates = self._possible_positions(packed)
        text_ids = np.searchsorted(text_starts, candidates, "right") - 1
        in_text = (text_ids >= 0) & (candidates < text_stops[text_ids])
        candidates = candidates[in_text]
        text_ids = text_ids[in_text]
        starts, stops = merge_intervals(
            np.maximum(candidates - _CONTEXT, text_starts[text_ids]),
            np.minimum(candidates + _CONTEXT, text_stops[text_ids]),
        )
        spans_by_text = [[] for _ in texts]
        if len(starts):
            _, positions = expand_ranges(starts, stops - starts)
            tags = crf.viterbi_decode(
                self._reconciled(packed, positions),
                lengths_to_offsets(stops - starts),
                self.transitions,
            )
            kind_ids = (tags + 1) // 2
            runs = run_offsets(
                kind_ids, np.cumsum(tags % 2), positions - np.arange(len(positions))
            )
            for run_start, length in zip(runs[:-1].tolist(), np.diff(runs).tolist()):
                if kind_ids[run_start]:
                    text_id = (
                        np.searchsorted(text_starts, positions[run_start], "right") - 1
                    )
                    start = int(positions[run_start] - text_starts[text_id])
                    spans_by_text[text_id].append(
                        Span(self.kinds[kind_ids[run_start] - 1], start, start + length)
                    )
        return spans_by_text

    def _possible_positions(self, packed: np.ndarray) -> np.ndarray:
        """Return candidate span positions, scoring each position with the window whose midpoint is nearest."""
        emissions = self._emissions(packed, np.arange(len(packed) // STRIDE))
        masks = [
            crf.may_be_in_span(batch[OVERLAP // 2 : -OVERLAP // 2], self.transitions)
            for batch in emissions
        ]
        return np.flatnonzero(np.concatenate(masks, axis=1).T) + OVERLAP // 2

    def _reconciled(self, packed: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return emission scores per position. In an overlap, the window with more context gets more weight."""
        window_idx, offsets = np.divmod(positions, STRIDE)
        is_overlap = offsets < OVERLAP
        windows = np.union1d(window_idx, window_idx - is_overlap)
        emissions = np.concatenate(list(self._emissions(packed, windows)), axis=2)
        scores = emissions[offsets, :, np.searchsorted(windows, window_idx)]
        prev_scores = emissions[
            offsets + STRIDE * is_overlap,
            :,
            np.searchsorted(windows, window_idx - is_overlap),
        ]
        return (
            prev_scores
            + (scores - prev_scores) * np.minimum(offsets / OVERLAP, 1)[:, None]
        )

    def _emissions(
        self, packed: np.ndarray, windows: np.ndarray
    ) -> Iterator[np.ndarray]:
        all_windows = np.lib.stride_tricks.sliding_window_view(
            packed, STRIDE + OVERLAP
        )[::STRIDE]
        for batch in np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE)):
            yield self.network.emissions(self.network.read(all_windows[batch].T))


def training_windows(
    text: str, spans: Sequence[Span], kinds: Sequence[str]
) -> list[bytes]:
    """Sample one window around each span and one at random, each serialized as its symbols followed by its tags."""
    symbols = np.pad(_encode_text(text), TRAINING_WINDOW, constant_values=_PADDING)
    tags = np.zeros_like(symbols)
    rng = np.random.default_rng(zlib.crc32(symbols))
    starts = [rng.integers(TRAINING_WINDOW // 2, len(text) + TRAINING_WINDOW)]
    for kind, start, end in spans:
        if start is None or end is None or not 0 <= start < end <= len(text):
            continue
        if kind in kinds:
            tags[TRAINING_WINDOW + start : TRAINING_WINDOW + end] = (
                2 * kinds.index(kind) + 2
            )
            tags[TRAINING_WINDOW + start] -= 1
        starts.append(
            rng.integers(*sorted([end + 1, TRAINING_WINDOW + start - 1]), endpoint=True)
        )
    windows = (
        slice(start, start + TRAINING_WINDOW)
        for start in np.minimum(starts, len(text) + TRAINING_WINDOW)
    )
    return [symbols[window].tobytes() + tags[window].tobytes() for window in windows]


def fit_tagger(
    windows: Sequence[bytes], kinds: Sequence[str], steps: int = TRAINING_STEPS
) -> Tagger:
    """Train deterministically on ``training_windows`` with Adam. With no windows, the tagger predicts no spans."""
    rng = np.random.default_rng(0)
    n_tags = crf.tag_count(len(kinds))
    network = Network.untrained(_NON_ASCII + 1, n_tags, rng)
    transitions = np.zeros((n_tags, n_tags), np.float32)
    network.bias[crf.OUTSIDE_TAG] = 2 if windows else np.inf
    examples = np.frombuffer(b"".join(sorted(windows)), np.uint8).reshape(
        -1, 2, TRAINING_WINDOW
    )
    params = [*network, transitions]
    means, variances = ([np.zeros_like(param) for param in params] for _ in range(2))
    for step in range(1, steps + 1) if windows else ():
        symbols, gold = examples[
            rng.integers(len(examples), size=_TRAINING_BATCH_SIZE)
        ].transpose(1, 2, 0)
        grads = loss_gradients(network, transitions, symbols, gold)
        grad_scale = np.sqrt(sum(np.sum(grad**2) for grad in grads)) + 1
        lr = (
            _LEARNING_RATE
            * min(2 - 2 * step / steps, 1)
            * (1 - _VARIANCE_MOMENTUM**step) ** 0.5
        )
        for param, grad, mean, variance in zip(params, grads, means, variances):
            mean += (1 - _MOMENTUM) * (grad / grad_scale - mean)
            variance += (1 - _VARIANCE_MOMENTUM) * ((grad / grad_scale) ** 2 - variance)
            param -= lr / (1 - _MOMENTUM**step) * mean / (np.sqrt(variance) + 1e-6)
    return Tagger(tuple(kinds), network, crf.constrain_transitions(transitions))


def loss_gradients(
    network: Network, transitions: np.ndarray, symbols: np.ndarray, tags: np.ndarray
) -> list:
    """Return the loss gradients for the network weights, followed by the gradient for the transitions.

    The loss adds per-character cross-entropy to the CRF loss. This makes emission scores alone
    decisive on plain text, so that nearly all of it can skip Viterbi decoding.
    """
    features = network.read(symbols, trace := [])
    emissions = network.emissions(features)
    gold = (tags[:, None, :] == np.arange(len(transitions))[:, None]).astype(np.float32)
    grad_emissions, grad_transitions = crf.gradients(
        emissions, crf.constrain_transitions(transitions), gold
    )
    grad_emissions = grad_emissions.astype(np.float32) + crf.softmax(emissions) - gold
    return [
        *network.gradients(symbols, features, trace, grad_emissions),
        grad_transitions,
    ]


def _encode_text(text: str) -> np.ndarray:
    """Encode ``text`` as one symbol per code point."""
    return np.frombuffer(
        text.encode().translate(_SYMBOL_TABLE, _CONTINUATION_BYTES), np.uint8
    )


def _pack_texts(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack texts into one symbol array, padded so no window spans two texts. Also return their starts and stops."""
    lengths = np.array([len(text) for text in texts])
    offsets = lengths_to_offsets(-(-(OVERLAP + lengths) // STRIDE) * STRIDE)
    packed = np.full(offsets[-1] + OVERLAP, _PADDING, np.uint8)
    starts = offsets[:-1] + OVERLAP
    for start, text in zip(starts, texts):
        packed[start : start + len(text)] = _encode_text(text)
    return packed, starts, starts + lengths
