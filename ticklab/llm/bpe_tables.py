"""Flat transition tables for running the tokenization automaton on batches of words."""

import numpy as np

from ticklab.llm import ragged
from ticklab.llm.bpe_automaton import NO_TOKEN, TokenAutomaton

# Word separator. It is outside the Unicode range, so no token can contain it.
_GAP = 0x110000
# A batch runs until its longest word finishes, so words over this length are handled individually.
_MAX_BATCHED_WORD_LENGTH = 64


class _Trie:
    """Array-backed trie of tokens. Each node's row spans only its children's symbol range."""

    def __init__(self, prefix_to_token: dict[str, int]) -> None:
        node_ids = {prefix: node for node, prefix in enumerate(["", *prefix_to_token])}
        parents = np.array(
            [node_ids[prefix[:-1]] for prefix in prefix_to_token], np.int32
        )
        symbols = np.array([ord(prefix[-1]) for prefix in prefix_to_token])
        min_symbol = np.full(len(node_ids), _GAP)
        max_symbol = np.zeros(len(node_ids), int)
        np.minimum.at(min_symbol, parents, symbols)
        np.maximum.at(max_symbol, parents, symbols)
        # Leave the first and last cells empty, since out-of-range lookups are clipped to them.
        row_offsets = (
            ragged.offsets_from_lengths((max_symbol - min_symbol + 1).clip(0)) + 1
        )
        self._row = (row_offsets[:-1] - min_symbol).astype(np.int32)
        self._children = np.zeros(row_offsets[-1] + 1, np.int32)
        self._children[self._row[parents] + symbols] = np.arange(1, len(node_ids))
        self._parent = np.insert(parents, 0, -1)
        self._token = np.array([NO_TOKEN, *prefix_to_token.values()], np.int32)

    def longest(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the longest matching token starting at each of the given positions."""
        last_nodes = np.zeros(len(positions), np.int32)
        active = np.arange(len(positions))
        nodes = last_nodes
        while len(active):
            children = self._children.take(
                self._row[nodes] + symbols[positions], mode="clip"
            )
            matched = np.flatnonzero(self._parent[children] == nodes)
            active = active[matched]
            nodes = children[matched]
            positions = positions[matched] + 1
            last_nodes[active] = nodes
        return self._token[last_nodes]


class TransitionTables:
    """Vectorized equivalent of ``TokenAutomaton.path`` that avoids a per-word Python loop."""

    def __init__(self, automaton: TokenAutomaton) -> None:
        self._automaton = automaton
        self._trie = _Trie(automaton.spelled)
        columns = automaton.place, automaton.length, automaton.shorter
        self._place, self._length, self._shorter = (
            np.array(x, np.int32) for x in columns
        )
        # Offset each state's interval boundaries into a disjoint range. Every state has an even
        # number of them, so the parity of a rank among all boundaries shows whether an arc exists.
        targets = [state.tobytes() for state in automaton.target]
        offsets = {
            state: i * (len(targets) + 1) for i, state in enumerate({b"", *targets})
        }
        self._borders = np.concatenate(
            [
                np.frombuffer(state, np.intc) + np.int64(offset)
                for state, offset in offsets.items()
            ]
        )
        # The start state goes last so that indexing with ``NO_TOKEN`` selects it.
        self._target = np.array([offsets[state] for state in (*targets, b"")])

    def paths(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened path labels and their per-word offsets. Words must be non-empty."""
        symbols = np.insert(symbols.astype("<i4"), offsets[1:], _GAP)
        starts = offsets + np.arange(len(offsets))
        sizes = np.diff(offsets)
        labels = np.full(len(symbols), NO_TOKEN, np.int32)
        is_long = sizes > _MAX_BATCHED_WORD_LENGTH
        self._walk(symbols, starts[:-1][~is_long], labels)
        for start, size in zip(starts[:-1][is_long], sizes[is_long]):
            path = self._automaton.path(
                symbols[start : start + size].tobytes().decode("utf-32-le")
            )
            labels[start + np.cumsum(self._length[path]) - 1] = path
        token_ends = np.flatnonzero(labels != NO_TOKEN)
        return labels[token_ends], token_ends.searchsorted(starts)

    def _may_follow(self, previous: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Check whether each token labels an arc out of the state after its previous token."""
        arcs, inverse = np.unique(
            self._target[previous] + self._place[tokens], return_inverse=True
        )
        return (self._borders.searchsorted(arcs, "right") % 2 == 0)[inverse]

    def _walk(self, symbols: np.ndarray, pos: np.ndarray, labels: np.ndarray) -> None:
        """Tokenize the words starting at ``pos``, backtracking at dead ends.

        Each token is written to ``labels`` in place, at the index of its last symbol.
        """
        tokens = self._trie.longest(symbols, pos)
        while len(pos):
            has_arc = self._may_follow(labels[pos - 1], tokens)
            next_pos = pos[has_arc] + self._length[tokens[has_arc]]
            labels[next_pos - 1] = tokens[has_arc]
            next_pos = next_pos[symbols[next_pos] != _GAP]

            pos = pos[~has_arc]
            tokens = self._shorter[tokens[~has_arc]]
            while len(dead_ends := np.flatnonzero(tokens == NO_TOKEN)):
                previous = labels[pos[dead_ends] - 1]
                labels[pos[dead_ends] - 1] = NO_TOKEN
                pos[dead_ends] -= self._length[previous]
                tokens[dead_ends] = self._shorter[previous]
            pos = np.append(pos, next_pos)
            tokens = np.append(tokens, self._trie.longest(symbols, next_pos))
