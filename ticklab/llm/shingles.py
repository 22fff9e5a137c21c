"""Represent texts as sets of hashed word shingles and compute the overlap between sets."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ticklab.llm import ragged
from ticklab.llm.words import Words, mix64, hash_strings

PARITY_WORDS = tuple(f"parity{i}" for i in range(8))

_SUFFIX_FILTER_DEPTH = 3


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each ``width``-word shingle, after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` yields a single shingle of all its words.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    remaining = words.remaining()
    hashes = mix64(word_hashes)
    for step in range(1, width):
        hashes[:-step] += word_hashes[step:] * (remaining[:-step] > step)
        hashes = mix64(hashes)
    is_start = remaining >= width
    is_start[words.offsets[:-1][words.counts() > 0]] = True
    return ragged.segment_ids(words.offsets)[is_start], hashes[is_start]


def describe_sets(texts: pa.Array, width: int) -> pa.StructArray:
    """Return the ``size`` and ``digest`` of each text's shingle set. Equal sets share a digest."""
    text_idx, hashes = shingle_hashes(texts, width)
    sorted_hashes = map(
        np.sort, np.split(hashes, np.searchsorted(text_idx, np.arange(1, len(texts))))
    )
    sets = [shingles[ragged.run_start_mask(shingles)] for shingles in sorted_hashes]
    return ragged.to_structs(
        size=pa.array(map(len, sets), pa.int64()),
        digest=pa.array(
            [hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets]
        ),
    )


def parities(sets: pa.ListArray) -> pa.StructArray:
    """Hash each set into a parity bitmap, with a bit set for each bucket that has an odd count.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric
    difference (Sandes, Teodoro and Melo, 2020).
    """
    elements, offsets = ragged.from_lists(sets)
    num_bits = 64 * len(PARITY_WORDS)
    bit_idx = ragged.segment_ids(offsets) * num_bits + elements % num_bits
    bitmaps = np.zeros(len(sets) * len(PARITY_WORDS), np.int64)
    np.bitwise_xor.at(bitmaps, bit_idx // 64, 1 << bit_idx % 64)
    return ragged.to_structs(
        **dict(zip(PARITY_WORDS, bitmaps.reshape(len(sets), -1).T))
    )


def hamming_lower_bound(
    x: np.ndarray, y: np.ndarray, depth: int = _SUFFIX_FILTER_DEPTH
) -> int:
    """Return the suffix filter's lower bound on the Hamming distance between two sorted sets.

    Both sets are partitioned at the median of ``y``. Each pair of partitions contributes at least
    the difference between their sizes.
    """
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split_idx = int(x.searchsorted(y[mid]))
    found = int(split_idx < len(x) and x[split_idx] == y[mid])
    left_bound = hamming_lower_bound(x[:split_idx], y[:mid], depth - 1)
    return (
        left_bound
        + 1
        - found
        + hamming_lower_bound(x[split_idx + found :], y[mid + 1 :], depth - 1)
    )


def _overlap(x: np.ndarray, y: np.ndarray) -> int:
    return (
        int(np.count_nonzero(x.take(x.searchsorted(y), mode="clip") == y))
        if len(x)
        else 0
    )


def sufficient_overlap(x: np.ndarray, y: np.ndarray, needed: int) -> int | None:
    """Return the intersection size of two sorted sets, or None if it is below ``needed``.

    Both sets must have at least ``needed`` elements.
    """
    pivot = min(x[-needed], y[-needed])
    (x_prefix, x), (y_prefix, y) = (
        np.split(s, [s.searchsorted(pivot, "right")]) for s in (x, y)
    )
    overlap = _overlap(x_prefix, y_prefix)
    if hamming_lower_bound(x, y) > len(x) + len(y) - 2 * (needed - overlap):
        return None
    overlap += _overlap(x, y)
    return overlap if overlap >= needed else None
