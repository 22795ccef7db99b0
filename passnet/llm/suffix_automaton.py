"""Generalized suffix automaton over word sequences (Blumer et al., 1985), for finding repeated substrings."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np

from passnet.llm.arrays import merge_intervals

_ROOT, _NOWHERE = 0, -1


class SuffixAutomaton:
    """Recognises every contiguous word sequence in the passages, which are given as (words, copy count) pairs.

    A state represents the sequences with the same end positions. Its suffix link points to the state of their longest
    suffix with more end positions, so any link target represents sequences that occur at least twice.
    """

    def __init__(self, passages: Iterable[tuple[Sequence[Hashable], int]]):
        self._moves: list[dict[Hashable, int]] = [{}]
        self._link = [_NOWHERE]
        self._longest = [0]
        self._visits = [0]
        for words, copies in passages:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
                self._visits[state] += copies
        link = np.maximum(self._link, _ROOT)
        max_len = np.array(self._longest)
        is_repeated = np.array(self._visits) > 1
        is_repeated[link] = True
        self._longest_repeated = np.where(is_repeated, max_len, max_len[link]).tolist()

    def matching_statistics(self, words: Iterable[Hashable]) -> np.ndarray:
        """Return the length of the longest sequence ending at each word that occurs at least twice in the passages."""
        transitions = self._moves
        link = self._link
        max_len = self._longest
        max_repeated_len = self._longest_repeated
        state, match_len, match_lengths = _ROOT, 0, []
        for word in words:
            while state != _ROOT and word not in transitions[state]:
                state = link[state]
                match_len = max_len[state]
            state = transitions[state].get(word, _ROOT)
            match_len += state != _ROOT
            match_lengths.append(min(match_len, max_repeated_len[state]))
        return np.array(match_lengths, np.int64)

    def repeated_spans(
        self, words: Iterable[Hashable], min_words: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return start and stop indices of the maximal spans covered by matches of at least ``min_words`` words."""
        match_lengths = self.matching_statistics(words)
        stops = np.flatnonzero(match_lengths >= min_words) + 1
        return merge_intervals(stops - match_lengths[stops - 1], stops)

    def _extend(self, state: int, word: Hashable) -> int:
        """Get or create the state whose longest sequence is that of ``state`` followed by ``word``."""
        transitions, link = self._moves, self._link
        if word in transitions[state]:
            return self._split_off(state, word)
        new_state = self._add_state({}, _ROOT, self._longest[state] + 1)
        while state != _NOWHERE and word not in transitions[state]:
            transitions[state][word] = new_state
            state = link[state]
        if state != _NOWHERE:
            link[new_state] = self._split_off(state, word)
        return new_state

    def _split_off(self, state: int, word: Hashable) -> int:
        """Follow a transition. If its target also represents longer sequences, move the shorter ones to a clone."""
        transitions, link = self._moves, self._link
        target = transitions[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        clone = link[target] = self._add_state(
            transitions[target].copy(), link[target], length
        )
        while state != _NOWHERE and transitions[state][word] == target:
            transitions[state][word] = clone
            state = link[state]
        return clone

    def _add_state(
        self, transitions: dict[Hashable, int], link: int, max_len: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(link)
        self._longest.append(max_len)
        self._visits.append(0)
        return len(self._moves) - 1
