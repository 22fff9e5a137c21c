"""Split texts into overlapping fragments so that identical windows get the same anchor.

A *window* is a substring of the given byte length within one text. Its *anchor* is its minimizer,
the minimum hash of its n-grams (winnowing; Schleimer, Wilkerson and Aiken, 2003), so it depends
only on the window's bytes. A *fragment* is a run of consecutive windows that share an anchor. Every
window belongs to exactly one fragment, and there are about a tenth as many fragments as windows.
"""

from typing import NamedTuple

import numpy as np

from ticklab.llm import ragged
from ticklab.llm.words import mix64

MIN_WINDOW = 8

_BLOCK_BYTES = 1 << 16
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Fragments(NamedTuple):
    """Parallel arrays of each fragment's text index, global byte offset, window count and anchor."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray

    def take(self, rows: np.ndarray) -> "Fragments":
        """Select fragments by index array or boolean mask."""
        return Fragments(*(column[rows] for column in self))


def ngram_size(window: int) -> int:
    """Return the n-gram length, chosen so that unrelated texts rarely share an n-gram."""
    return max(MIN_WINDOW, window * 16 // 25)


def ngram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hash every n-gram of ``size`` bytes in ``data``. ``size`` must be at least 8."""
    chunk_hashes = mix64(np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)))
    count = len(data) - size + 1
    hashes = chunk_hashes[size - 8 :].copy()
    for offset in range(0, size - 8, 8):
        hashes *= _MULTIPLIER
        hashes += chunk_hashes[offset : offset + count]
    return hashes


def _anchor_runs(data: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and anchor of each run of equal anchors, ignoring text boundaries."""
    size = ngram_size(window)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for offset in range(0, len(data) - window + 1, _BLOCK_BYTES):
        min_hashes = ngram_hashes(
            data[offset : offset + _BLOCK_BYTES + window - 1], size
        )
        covered = size
        while covered < window:
            step = min(covered - size + 1, window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        run_starts = np.flatnonzero(ragged.run_start_mask(min_hashes))
        starts.append(offset + run_starts)
        anchors.append(min_hashes[run_starts])
    start = np.concatenate(starts)
    anchor = np.concatenate(anchors)
    run_starts = ragged.run_start_mask(anchor)
    return start[run_starts], mix64(anchor[run_starts])


def split_into_fragments(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> Fragments:
    """Split the texts concatenated in ``data`` into fragments shorter than ``2 * window`` bytes."""
    run_starts, anchors = _anchor_runs(data, window)
    text_ids = np.flatnonzero(np.diff(offsets) >= window)
    low = offsets[text_ids]
    high = offsets[text_ids + 1] - window + 1
    first_run = np.searchsorted(run_starts, low, "right") - 1
    n_runs = np.searchsorted(run_starts, high) - first_run
    run_ids = ragged.concat_ranges(first_run, n_runs)
    start = np.maximum(run_starts[run_ids], np.repeat(low, n_runs))
    end = np.minimum(
        np.append(run_starts, len(data))[run_ids + 1], np.repeat(high, n_runs)
    )

    # Long runs of one anchor only occur in periodic text. Split them into fixed-size chunks.
    n_chunks = (end - start - 1) // window + 1
    source = np.repeat(np.arange(len(run_ids)), n_chunks)
    start = start[source] + window * ragged.concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    n_windows = np.minimum(end[source] - start, window)
    return Fragments(
        np.repeat(text_ids, n_runs)[source], start, n_windows, anchors[run_ids][source]
    )
