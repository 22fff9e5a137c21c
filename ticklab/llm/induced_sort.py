"""Build suffix and LCP arrays by external induced sorting (Bingmann, Fischer and Osipov, 2013).

An *LMS* (leftmost S-type) suffix is smaller than both the suffix before it and the one after it.
Given the sorted LMS suffixes, an ascending and a descending scan induce the order of all suffixes.
Each scan pops (first symbol, position, LCP) tuples from a priority queue and pushes the suffix one
position to the left; LCP is the length of the longest common prefix. The LMS suffixes are sorted
recursively, using a reduced text at most half as long that replaces each LMS substring (from one
LMS position to the next) with an integer name.

Queues, texts and results are ``Workspace`` arrays, held in memory only a block at a time. The
symbol preceding a suffix is read from the memory-mapped text rather than stored in the tuple. A run
of one symbol takes a step per position, so the algorithm is best suited to texts with short runs.
"""

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ticklab.llm import ragged
from ticklab.llm.spill import BucketQueue, GrowingArray, Workspace

PADDING = 8
"""Required number of trailing zeros; no others may occur. The first starts the smallest suffix."""

_SYMBOL, _POSITION, _COMMON = range(3)
_UP, _DOWN = 1, -1
_NUM_LANES = 64
_MIN_LANE_ROWS = 8192


class _RecursionLevel:
    """The text at one recursion level. ``bucket_starts`` is the rank of each symbol's first suffix.

    Each queue lane holds either one symbol of any frequency or several symbols that fit in memory.
    """

    def __init__(
        self, text: np.ndarray, bucket_starts: np.ndarray, workspace: Workspace
    ) -> None:
        self.text, self.workspace = text, workspace
        self.size = len(text) - PADDING + 1
        self.index = np.int32 if len(text) < 1 << 31 else np.int64
        self._windows = sliding_window_view(text, PADDING)
        lane_rows = min(
            workspace.block_rows, max(_MIN_LANE_ROWS, self.size // _NUM_LANES)
        )
        splitters = (
            np.searchsorted(bucket_starts, np.arange(0, self.size, lane_rows), "right")
            - 1
        )
        frequent = splitters[
            bucket_starts[splitters + 1] - bucket_starts[splitters] > lane_rows
        ]
        self._borders = np.unique(
            np.concatenate([splitters, frequent + 1, [len(bucket_starts) - 1]])
        )
        self._lane_starts = bucket_starts[self._borders]

    def _table(self) -> np.ndarray:
        return self.workspace.zeros(self.index, self.size + 1, 3)

    def _queue(self) -> BucketQueue:
        return BucketQueue(self._table(), self._borders, self._lane_starts)

    def tuples(self, positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
        """Build tuples for the suffixes at ``positions``. An ``lcp`` of 0 means unknown."""
        tuples = np.empty((len(positions), 3), self.index)
        tuples[:, _SYMBOL] = self.text.take(positions)
        tuples[:, _POSITION], tuples[:, _COMMON] = positions, lcp
        return tuples

    def compare(
        self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LCP of each pair of distinct suffixes, exact at least up to ``limit``."""
        lcp = np.zeros(len(a), self.index)
        pending = np.arange(len(a))
        while len(pending):
            offset = lcp[pending]
            mismatch = (
                self._windows[a[pending] + offset] != self._windows[b[pending] + offset]
            )
            equal = mismatch.view(np.uint64).ravel() == 0
            lcp[pending] += np.where(equal, PADDING, mismatch.argmax(axis=1))
            if limit is not None:
                equal &= offset + PADDING < limit[pending]
            pending = pending[equal]
        return lcp

    def _sources(
        self, tuples: np.ndarray, is_seed: np.ndarray | bool, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and preceding symbols of tuples that induce a suffix in this scan."""
        positions = tuples[:, _POSITION]
        preceding = self.text.take(positions - 1)
        can_induce = direction * (preceding - tuples[:, _SYMBOL]) >= is_seed
        sources = np.flatnonzero(can_induce & (positions > 0))
        return sources, preceding[sources]

    def _sort_lane(
        self, lane: int, incoming: np.ndarray, seeds: np.ndarray, direction: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all tuples of a multi-symbol lane in scan order, with a mask of the seeds.

        Within a symbol, tuples from earlier lanes come first and seeds last. Tuples induced within
        the lane go between them in the order of their sources, which is refined until it converges.
        """
        frontiers = [np.concatenate([incoming, seeds])]
        parents = []
        n_input = total = len(frontiers[0])
        is_seed: np.ndarray | bool = np.arange(n_input) >= len(incoming)
        while len(frontiers[-1]):
            sources, preceding = self._sources(frontiers[-1], is_seed, direction)
            sources = sources[
                (preceding >= self._borders[lane])
                & (preceding < self._borders[lane + 1])
            ]
            parents.append(sources + (total - len(frontiers[-1])))
            frontiers.append(self.tuples(frontiers[-1][sources, _POSITION] - 1, 0))
            total, is_seed = total + len(sources), False
        tuples = np.concatenate(frontiers)
        parent = np.concatenate(parents)

        sort_key = direction * 3 * total * tuples[:, _SYMBOL].astype(np.int64)
        sort_key[len(incoming) : n_input] += 2 * total
        sort_key[n_input:] += total
        order = np.argsort(sort_key, kind="stable")
        base_key = sort_key[n_input:].copy()
        rank = np.empty(total, np.int64)
        while True:
            rank[order] = np.arange(total)
            refined_key = base_key + rank[parent]
            if np.array_equal(refined_key, sort_key[n_input:]):
                return tuples.take(order, axis=0), (order >= len(incoming)) & (
                    order < n_input
                )
            sort_key[n_input:] = refined_key
            order = order[np.argsort(sort_key[order], kind="stable")]

    def _pops(
        self, induced: BucketQueue, seeds: BucketQueue, direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for lane in range(len(self._borders) - 1)[::direction]:
            if self._borders[lane + 1] - self._borders[lane] > 1:
                incoming = induced.pop(lane)
                lane_seeds = seeds.pop(lane)
                if len(incoming) or len(lane_seeds):
                    yield self._sort_lane(lane, incoming, lane_seeds, direction)
                continue
            for queue in (induced, seeds):
                while len(tuples := queue.pop(lane, self.workspace.block_rows)):
                    yield tuples, np.full(len(tuples), queue is seeds)

    def _left_neighbours(
        self, tuples: np.ndarray, is_seed: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the tuples induced by ``tuples``, sorted by symbol.

        The LCP of consecutive tuples is one more than the minimum LCP between their sources. The
        first tuple of each symbol follows one from an earlier block, so its LCP is left unknown.
        """
        sources, preceding = self._sources(tuples, is_seed, direction)
        by_symbol = np.argsort(preceding, kind="stable")
        sources = sources[by_symbol]
        min_lcp = np.minimum.reduceat(
            np.append(tuples[:, _COMMON], self.index(0)), sources + 1
        )
        lcp = np.where(
            ragged.run_start_mask(preceding[by_symbol]), 0, np.roll(min_lcp, 1) + 1
        )
        return self.tuples(tuples[sources, _POSITION] - 1, lcp)

    def _scan(
        self, seed_blocks: Iterable[np.ndarray], direction: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the seeds and all induced tuples, each with its LCP against the previous tuple."""
        induced, seeds = self._queue(), self._queue()
        for block in seed_blocks:
            seeds.push(block)
        last = np.full((1, 3), -1, self.index)
        for tuples, is_seed in self._pops(induced, seeds, direction):
            previous = np.concatenate([last, tuples[:-1]])
            same_symbol = tuples[:, _SYMBOL] == previous[:, _SYMBOL]
            tuples[:, _COMMON] *= same_symbol
            unknown = np.flatnonzero(same_symbol & (tuples[:, _COMMON] == 0))
            pairs = tuples[unknown, _POSITION], previous[unknown, _POSITION]
            tuples[unknown, _COMMON] = self.compare(*pairs)
            induced.push(self._left_neighbours(tuples, is_seed, direction))
            last = tuples[-1:]
            yield tuples, is_seed

    def _backwards(self, table: np.ndarray, count: int) -> Iterator[np.ndarray]:
        for low, high in reversed(list(self.workspace.blocks(count))):
            block = table[low:high].copy()
            block[:, _COMMON] = table[low + 1 : high + 1, _COMMON]
            yield block[::-1]

    def induce(self, lms_blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Induce the sorted tuples of all suffixes from blocks of LMS suffix tuples."""
        table, count = self._table(), 0
        for tuples, is_seed in self._scan(lms_blocks, _UP):
            induced = tuples.compress(~is_seed, axis=0)
            table[count : count + len(induced)] = induced
            count += len(induced)
        high = self.size
        for tuples, _ in self._scan(self._backwards(table, count), _DOWN):
            low = high - len(tuples)
            table[low:high, _POSITION] = tuples[::-1, _POSITION]
            table[low + 1 : high + 1, _COMMON] = tuples[::-1, _COMMON]
            high = low
        table[0, _POSITION], table[:2, _COMMON] = self.size - 1, 0
        return table[: self.size]


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Return the positions of the LMS suffixes. The last one is the end of the text."""
    positions = GrowingArray(level.workspace, level.index)
    text = level.text
    run_starts = np.zeros(1, np.int64)
    for low, high in level.workspace.blocks(level.size, 1):
        new_starts = low + np.flatnonzero(text[low:high] != text[low - 1 : high - 1])
        run_starts = np.append(run_starts[-2:], new_starts)
        symbols = text[run_starts]
        positions.extend(
            run_starts[1:-1][symbols[1:-1] < np.minimum(symbols[:-2], symbols[2:])]
        )
    positions.extend(np.array([level.size - 1]))
    return positions.values


def _sort_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray
) -> np.ndarray:
    """Return the indices into ``lms_positions``, sorted by LMS substring."""
    workspace = level.workspace
    position_to_id = workspace.zeros(level.index, level.size)

    def generate_seed_blocks() -> Iterator[np.ndarray]:
        for low, high in workspace.blocks(len(lms_positions)):
            block = lms_positions[low:high]
            position_to_id[block] = np.arange(low, high) + 1
            yield level.tuples(block[np.argsort(level.text[block], kind="stable")], 1)

    table = level.induce(generate_seed_blocks())
    order = GrowingArray(workspace, level.index)
    for low, high in workspace.blocks(level.size):
        lms_ids = position_to_id[table[low:high, _POSITION]]
        order.extend(lms_ids[lms_ids > 0] - 1)
    return order.values


def _build_reduced_level(
    level: _RecursionLevel, lms_positions: np.ndarray, order: np.ndarray
) -> _RecursionLevel | None:
    """Build the next level from the LMS substring names, or return ``None`` if all are distinct."""
    workspace = level.workspace
    reduced_text = workspace.zeros(level.index, len(lms_positions) - 1 + PADDING)
    bucket_starts = GrowingArray(workspace, np.int64)
    bucket_starts.extend(np.zeros(1))
    for low, high in workspace.blocks(len(order), 1):
        indices = order[low - 1 : high]
        starts = lms_positions[indices]
        lengths = lms_positions.take(indices + 1, mode="clip") - starts + 1
        is_new = lengths[1:] != lengths[:-1]
        same_length = np.flatnonzero(~is_new)
        lcp = level.compare(
            starts[same_length], starts[same_length + 1], lengths[same_length]
        )
        is_new[same_length] = lcp < lengths[same_length]
        reduced_text[indices[1:]] = np.cumsum(is_new) + (len(bucket_starts.values) - 1)
        bucket_starts.extend(low + np.flatnonzero(is_new))
    if len(bucket_starts.values) == len(lms_positions):
        return None
    bucket_starts.extend(np.array([len(lms_positions)]))
    return _RecursionLevel(reduced_text, bucket_starts.values, workspace)


def _sort_suffixes(level: _RecursionLevel) -> tuple[np.ndarray, np.ndarray]:
    lms_positions = _find_lms_positions(level)
    order, reduced_lcp = _sort_lms_substrings(level, lms_positions), np.broadcast_to(
        0, len(lms_positions)
    )
    if reduced := _build_reduced_level(level, lms_positions, order):
        order, reduced_lcp = _sort_suffixes(reduced)

    def generate_seed_blocks() -> Iterator[np.ndarray]:
        """Yield blocks of sorted LMS suffix tuples.

        Each LCP covers the LMS substrings with matching names, plus any shared prefix of the next.
        """
        yield level.tuples(lms_positions[-1:], 0)
        for low, high in level.workspace.blocks(len(order), 1):
            current = lms_positions[order[low:high]]
            previous = lms_positions[order[low - 1 : high - 1]]
            lcp = lms_positions[order[low:high] + reduced_lcp[low:high]] - current
            yield level.tuples(
                current, lcp + level.compare(current + lcp, previous + lcp)
            )

    table = level.induce(generate_seed_blocks())
    return table[:, _POSITION], table[:, _COMMON]


def build_suffix_array(
    text: np.ndarray, workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array of ``text`` and the LCP of each suffix with the previous one.

    ``text`` must consist of small positive integers followed by ``PADDING`` zeros.
    """
    counts = np.zeros(int(text.max()) + 1, np.int64)
    for low, high in workspace.blocks(len(text) - PADDING + 1):
        counts += np.bincount(text[low:high], minlength=len(counts))
    positions, lcp = _sort_suffixes(
        _RecursionLevel(text, ragged.offsets_from_lengths(counts), workspace)
    )
    return positions[1:], lcp[1:]
