"""Split a slice of texts into words and hash word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from ticklab.llm import ragged

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
"""Regular expression that matches a single word."""

# Multipliers for the SplitMix64 finalizer.
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixer in which every output bit depends on every input bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def hash_windows(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` unsigned values at each position, zero-padding past the end."""
    hashes = mix64(values)
    for step in range(1, width):
        hashes[:-step] += values[step:]
        hashes = mix64(hashes)
    return hashes


@dataclass(frozen=True)
class Words:
    """Words dictionary-encoded against a slice's ``vocabulary``, so each entry is processed once.

    ``data`` holds the concatenated texts, delimited by ``text_offsets``. ``starts`` and ``ends``
    are the words' byte positions in ``data``. ``offsets`` maps each text to its range of words.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @staticmethod
    def of(texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        data, text_offsets = ragged.from_strings(texts)
        in_word = np.pad(~is_space(data), 1)
        is_boundary = in_word[1:] != in_word[:-1]
        is_boundary[text_offsets] = True
        starts = np.flatnonzero(is_boundary & in_word[1:])
        ends = np.flatnonzero(is_boundary & in_word[:-1])
        words = ragged.to_strings(
            data[in_word[1:-1]], ragged.offsets_from_lengths(ends - starts)
        )
        encoded = words.dictionary_encode()
        offsets = np.searchsorted(starts, text_offsets)
        codes = encoded.indices.to_numpy()
        return Words(
            data, text_offsets, starts, ends, offsets, codes, encoded.dictionary
        )

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.offsets)

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.codes))

    def total(self, vocab_values: np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, one value per vocabulary entry, over the words of each text."""
        return ragged.segment_sums(vocab_values[self.codes], self.offsets)
