"""A deterministic automaton that accepts exactly the token sequences produced by byte-pair encoding.

Construction starts from a single state with a self-loop for every base token. Each merge ``u v``
then adds a gadget (Berglund, Martens and van der Merwe, 2024): wherever arc ``u`` is followed by
arc ``v``, a new arc ``uv`` spans both, and ``u`` is redirected to a copy of its old target without
arc ``v``.

Two properties keep the tables small. First, all arcs with the same label lead to the same state.
Second, arc ``uv`` is added only where arc ``u`` exists, so a state that lacks ``v`` also lacks the
right extensions of ``v`` created by later merges. Tokens are ordered so that these extensions
occupy a contiguous interval of positions.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

Merge = tuple[int, int, int]
"""The ids of a merge's left token, right token and merged token."""

NO_TOKEN = -1


def _has_arc(state: array, position: int) -> bool:
    return bisect_right(state, position) % 2 == 0


@dataclass(frozen=True)
class TokenAutomaton:
    """The automaton's tables, indexed by token id unless stated otherwise.

    Arc ``t`` leads to ``target[t]``. A state is stored as the sorted boundaries of the intervals of
    token positions (``place``) for which it has no arc. ``spelled`` maps every prefix of a token's
    symbols to the longest token it starts with, and ``shorter[t]`` is the longest token that is a
    proper prefix of ``t``.
    """

    target: list[array]
    place: list[int]
    length: list[int]
    shorter: list[int]
    spelled: dict[str, int]

    def accepts(self, tokens: Sequence[int]) -> bool:
        """Return whether the automaton has a path labelled with this token sequence."""
        return all(self.length[token] for token in tokens) and all(
            _has_arc(self.target[token], self.place[next_token])
            for token, next_token in zip(tokens, tokens[1:])
        )

    def path(self, symbols: str) -> list[int]:
        """Return the token ids along the unique path that matches a word.

        Longer tokens are tried first. Every prefix also has exactly one path, so backtracking never
        reaches the same offset twice and the running time is linear in the length of the word.
        """
        target = self.target
        positions = self.place
        length = self.length
        fallback = self.shorter
        longest_token = self.spelled.get
        tokens: list[int] = []
        offset, size, state = 0, len(symbols), ()
        while offset < size:
            token = self.spelled[symbols[offset]]
            end = offset + 2
            while (
                end <= size
                and (candidate := longest_token(symbols[offset:end])) is not None
            ):
                token, end = candidate, end + 1
            while bisect_right(state, positions[token]) & 1:
                while (token := fallback[token]) == NO_TOKEN:
                    token = tokens.pop()
                    offset -= length[token]
                    state = target[tokens[-1]] if tokens else ()
            tokens.append(token)
            offset += length[token]
            state = target[token]
        return tokens


def _compute_token_intervals(
    base_tokens: Sequence[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list, list]:
    """Return each token's position and the exclusive end of its interval of right extensions.

    Positions are in preorder: a token is followed by its right extensions, latest merge first.
    """
    subtree_size = [1] * vocab_size
    positions = [0] * vocab_size
    for left, _, merged in reversed(merges):
        subtree_size[left] += subtree_size[merged]
    next_position = 0
    for base in base_tokens:
        positions[base], next_position = (
            next_position,
            next_position + subtree_size[base],
        )
    allocated: dict[int, int] = defaultdict(int)
    for left, _, merged in merges:
        allocated[left] += subtree_size[merged]
        positions[merged] = positions[left] + subtree_size[left] - allocated[left]
    return positions, [start + count for start, count in zip(positions, subtree_size)]


def _remove_arcs(state: array, start: int, end: int) -> array:
    """Return a copy of ``state`` without the arcs whose positions are in ``[start, end)``."""
    low = bisect_left(state, start)
    high = bisect_right(state, end)
    boundaries = [start] * (low % 2 == 0) + [end] * (high % 2 == 0)
    return state[:low] + array("i", boundaries) + state[high:]


def compile_merges(
    base_symbols: Mapping[int, str], merges: Sequence[Merge]
) -> TokenAutomaton:
    """Build the automaton from each base token's single-character symbol and the ranked merges.

    Every merge must combine two previously defined tokens into a new token.
    """
    symbols = dict(base_symbols)
    for left, right, merged in merges:
        if merged in symbols or left not in symbols or right not in symbols:
            raise ValueError(
                f"the merge that makes token {merged} is out of order or repeated"
            )
        symbols[merged] = symbols[left] + symbols[right]
    vocab_size = max(symbols) + 1

    positions, pending_end = _compute_token_intervals(
        list(base_symbols), merges, vocab_size
    )
    target = [array("i")] * vocab_size
    for left, right, merged in merges:
        if not (
            left in symbols
            and right in symbols
            and _has_arc(target[left], positions[right])
        ):
            # Earlier merges leave no path through both parts, so the merged token is unreachable.
            del symbols[merged]
            continue
        target[merged] = target[right]
        target[left] = _remove_arcs(target[left], positions[right], pending_end[right])
        pending_end[left] = positions[merged]

    length = [0] * vocab_size
    fallback = [NO_TOKEN] * vocab_size
    prefix_to_token = {token_symbols: token for token, token_symbols in symbols.items()}
    for token, token_symbols in symbols.items():
        length[token] = len(token_symbols)
        for end in range(1, len(token_symbols)):
            fallback[token] = prefix_to_token.setdefault(
                token_symbols[:end], fallback[token]
            )
    return TokenAutomaton(target, positions, length, fallback, prefix_to_token)
