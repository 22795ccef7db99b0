"""A linear-chain conditional random field over BIO span tags (Lafferty, McCallum and Pereira, 2001).

Tag 0 is outside any span. For span type k, tag 2k + 1 begins a span and tag 2k + 2 continues it.
Batched scores have shape (position, tag, window).
"""

import numpy as np

OUTSIDE_TAG = 0
_FORBIDDEN_TRANSITION_SCORE = -50.0


def tag_count(num_span_types: int) -> int:
    return 2 * num_span_types + 1


def constrain_transitions(transitions: np.ndarray) -> np.ndarray:
    """Mask invalid BIO transitions, which continue a span that has not begun."""
    from_tag, to_tag = np.indices(transitions.shape)
    is_allowed = (
        (to_tag == OUTSIDE_TAG)
        | (to_tag % 2 == 1)
        | (from_tag == to_tag)
        | (from_tag == to_tag - 1)
    )
    return np.where(is_allowed, transitions, _FORBIDDEN_TRANSITION_SCORE)


def softmax(emissions: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def gradients(
    emissions: np.ndarray, transitions: np.ndarray, gold_tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood of one-hot ``gold_tags`` with the forward-backward algorithm."""
    emission_probs = softmax(emissions.astype(np.float64))
    transition_potentials = np.exp(transitions.astype(np.float64))
    forward = emission_probs.copy()
    backward = emission_probs.copy()
    for position in range(1, len(emission_probs)):
        forward[position] *= transition_potentials.T @ forward[position - 1]
        forward[position] /= forward[position].sum(axis=0)
        backward[-position - 1] *= transition_potentials @ backward[-position]
        backward[-position - 1] /= backward[-position - 1].sum(axis=0)
    marginals = forward.copy()
    marginals[:-1] *= transition_potentials @ backward[1:]
    normalizers = marginals.sum(axis=1, keepdims=True)
    expected_transitions = transition_potentials * (
        forward[:-1] / normalizers[:-1] @ backward[1:].mT
    ).sum(axis=0)
    return marginals / normalizers - gold_tags, expected_transitions - (
        gold_tags[:-1] @ gold_tags[1:].mT
    ).sum(axis=0)


def may_be_in_span(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return a mask of positions where some tag could outscore ``OUTSIDE_TAG`` under its best-case transitions.

    A span with no such position scores lower than omitting it, so every span on an optimal path contains one.
    """
    outside_score = transitions[OUTSIDE_TAG, OUTSIDE_TAG]
    max_transition_gain = (
        transitions.max(axis=0)
        - outside_score
        + np.maximum(transitions[:, OUTSIDE_TAG] - outside_score, 0)
    )
    return (emissions[:, 1:] + max_transition_gain[1:, None]).max(axis=1) >= emissions[
        :, OUTSIDE_TAG
    ]


def viterbi_decode(
    emissions: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Viterbi-decode a batch of sequences, each bounded by outside tags, from one row of scores per position."""
    longest_first = np.argsort(-np.diff(offsets), kind="stable")
    starts = offsets[:-1][longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    scores = np.full((len(starts), len(transitions)), -np.inf)
    scores[:, OUTSIDE_TAG] = 0
    backpointers = np.empty(emissions.shape, np.uint8)
    for step, num_active in enumerate(active_counts):
        positions = starts[:num_active] + step
        candidate_scores = scores[:num_active, :, None] + transitions
        backpointers[positions] = candidate_scores.argmax(axis=1)
        scores[:num_active] = candidate_scores.max(axis=1) + emissions[positions]
    tags = np.empty(len(emissions), np.uint8)
    current_tags = (scores + transitions[:, OUTSIDE_TAG]).argmax(axis=1)
    for step, num_active in reversed(list(enumerate(active_counts))):
        positions = starts[:num_active] + step
        tags[positions] = current_tags[:num_active]
        current_tags[:num_active] = backpointers[positions, current_tags[:num_active]]
    return tags
