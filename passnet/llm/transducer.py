"""BPE as a lazily determinised finite-state transducer from bytes to tokens.

A token sequence is the encoding of its bytes if and only if the same holds for every adjacent pair (Berglund and van
der Merwe, 2023). This defines a nondeterministic transducer: it reads a token's bytes, chooses a token boundary, and
continues with any token that may follow. A deterministic state is the set of candidate tokenizations still viable.
The bytes read since the last emitted token determine that set, so they serve as the state's key. A transition emits
the common prefix of all viable candidates. The lookahead required depends on the vocabulary, not on the text.

Known transitions are compiled into a table, through which all pre-tokens of a chunk advance in lockstep. During
determinisation, token sequences are strings with one character per id, which are compact and fast to join and compare.
"""

from array import array
from os.path import commonprefix

import numpy as np
import pyarrow as pa

from passnet.llm.arrays import get_bytes_and_offsets, lengths_to_offsets, expand_ranges
from passnet.llm.tasks import BoundedCache
from passnet.llm.vocabulary import SINGLE_BYTES, Pair, apply_merges

# Transition cache limit per worker, at about 400 bytes per entry. Evicted transitions are determinised again.
MAX_TRANSITIONS = 500_000

# Symbols are the 256 bytes plus an end-of-pre-token marker. The table has two levels: one slot per group of 16 symbols,
# pointing to a row with one slot per symbol. Most states use one or two groups. Row 0 and transition 0 mean unknown.
_END = 256
_EMPTY_ROW = array("i", [0] * (_END // 16 + 1))


class Transducer:
    """A BPE transducer for vocabularies in which a merge's rank equals the id of the token it produces."""

    def __init__(self, ranks: dict[bytes, int], max_transitions: int = MAX_TRANSITIONS):
        self._ranks = ranks
        self._max_transitions = max_transitions
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._openings = {
            token[:length] for token in ranks for length in range(len(token))
        }
        self._endings = BoundedCache(self._ending, max_transitions)
        self._allowed = BoundedCache(self._encodes_itself, max_transitions)
        self._forget()

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any cached state."""
        return max(map(len, self._rows), default=0)

    def run(self, pretokens: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each pre-token's offset into them. Each byte is read once."""
        if len(self._targets) > self._max_transitions:
            self._forget()
        data, offsets = get_bytes_and_offsets(pretokens)
        symbols = np.insert(
            np.frombuffer(data, np.uint8).astype(np.int32), offsets[1:], _END
        )
        offsets = offsets + np.arange(len(offsets))
        transitions = np.empty(len(symbols), np.int64)
        positions = offsets[:-1]
        states = np.full(len(pretokens), self._state(b""))
        while len(positions) > 1:
            current_symbols = symbols[positions]
            transitions[positions] = self._follow_all(states, current_symbols)
            positions = positions[current_symbols != _END]
            positions, states = (
                positions + 1,
                np.asarray(self._targets)[transitions[positions]],
            )
        # Finish the longest pre-token, which may be a whole text, in a scalar loop: there is nothing left to batch.
        for start, state in zip(positions.tolist(), states.tolist()):
            for position in range(
                start, offsets[np.searchsorted(offsets, start, "right")]
            ):
                transition = transitions[position] = self._follow(
                    state, symbols.item(position)
                )
                state = self._targets[transition]
        starts, stops = (
            np.asarray(self._output_offsets)[transitions + shift] for shift in (0, 1)
        )
        return (
            np.asarray(self._outputs)[expand_ranges(starts, stops - starts)[1]],
            lengths_to_offsets(stops - starts)[offsets],
        )

    def _follow_all(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        groups = np.asarray(self._table)[states + (symbols >> 4)]
        transitions = np.asarray(self._table)[groups + (symbols & 15)]
        cache_misses = np.flatnonzero(transitions == 0)
        transitions[cache_misses] = list(
            map(
                self._follow,
                states[cache_misses].tolist(),
                symbols[cache_misses].tolist(),
            )
        )
        return transitions

    def _follow(self, state: int, symbol: int) -> int:
        """Return a transition's index, compiling the transition on first use."""
        table, group = self._table, state + (symbol >> 4)
        if not table[group]:
            table[group] = self._new_row()
        slot = table[group] + (symbol & 15)
        if not table[slot]:
            pending = self._names[state]
            if symbol == _END:
                tokens, remainder = self._endings[pending], b""
            else:
                tokens, remainder = self._determinise(pending + SINGLE_BYTES[symbol])
            table[slot] = len(self._targets)
            self._targets.append(self._state(remainder))
            self._outputs.extend(map(ord, tokens))
            self._output_offsets.append(len(self._outputs))
        return table[slot]

    def _state(self, key: bytes) -> int:
        if key not in self._rows:
            self._rows[key] = self._new_row()
            self._names[self._rows[key]] = key
        return self._rows[key]

    def _new_row(self) -> int:
        self._table.extend(_EMPTY_ROW)
        return len(self._table) - len(_EMPTY_ROW)

    def _forget(self) -> None:
        self._rows: dict[bytes, int] = {}
        self._names: dict[int, bytes] = {}
        self._table, self._targets = array("i", _EMPTY_ROW), array("i", [0])
        self._outputs, self._output_offsets = array("I"), array("i", [0, 0])

    def _determinise(self, pending: bytes) -> tuple[str, bytes]:
        """Return the common token prefix of all viable candidates, and the remaining bytes.

        A candidate is viable if the bytes after its tokens are a proper prefix of some token.
        """
        splits = (
            split
            for split in range(len(pending) + 1)
            if pending[split:] in self._openings
        )
        shared_tokens = commonprefix(
            [self._endings[pending[:split]] for split in splits]
        )
        return shared_tokens, pending[len(b"".join(self._spell(shared_tokens))) :]

    def _ending(self, pending: bytes) -> str:
        """Encode all of ``pending``. Exactly one final token can validly follow the encoding of the bytes before it."""
        for split in range(len(pending)):
            if (rank := self._ranks.get(pending[split:])) is not None:
                tokens = self._endings[pending[:split]] + chr(rank)
                if self._allowed[tokens[-2:]]:
                    return tokens
        return ""

    def _encodes_itself(self, tokens: str) -> bool:
        parts = self._spell(tokens)
        return apply_merges(b"".join(parts), self._merge_rank) == parts

    def _merge_rank(self, pair: Pair) -> int | None:
        return self._ranks.get(pair[0] + pair[1])

    def _spell(self, tokens: str) -> list[bytes]:
        return [self._spellings[ord(token)] for token in tokens]
