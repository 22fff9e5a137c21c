"""Count-based text metrics for any language with whitespace-delimited words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ticklab.llm import ragged
from ticklab.llm.frames import apply_sliced_udf, sanitized_text, with_struct_fields
from ticklab.llm.words import Words, hash_windows

TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a run of three words that the text has twice or more",
    "n_lines": "lines with a word",
    "n_distinct_words": "different words",
    "n_letter_words": "words with a letter",
    "n_short_words": "words with one to three letters, as most function words are",
    "n_letters": "letters",
    "n_capitals": "upper-case letters",
    "n_digits": "digits",
    "n_stops": "full stops and question marks",
    "n_exclamations": "exclamation marks",
}
"""Maps each metric column to a description of what it counts."""

_OTHER, _LOWER, _UPPER, _DIGIT, _SYMBOL, _STOP, _EXCLAMATION = _KINDS = range(7)
_PUNCTUATION_CLASSES = (
    dict.fromkeys("#*$%&|<>", _SYMBOL)
    | dict.fromkeys(".?", _STOP)
    | {"!": _EXCLAMATION}
)
_REPEAT_NGRAM_SIZE = 3
_SHORT_WORD_LETTERS = 3


def _classify_character(character: str) -> int:
    if character.isalpha():
        return _UPPER if character.isupper() else _LOWER
    return (
        _DIGIT if character.isdigit() else _PUNCTUATION_CLASSES.get(character, _OTHER)
    )


def _make_text_code_keys(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Pack each (text index, code) pair into a 64-bit composite key."""
    return (texts << 32 | codes).view(np.uint64)


def _count_distinct_per_text(
    codes: np.ndarray, texts: np.ndarray, n_texts: int
) -> np.ndarray:
    sorted_keys = np.sort(_make_text_code_keys(codes, texts)).view(np.int64)
    return np.bincount(
        sorted_keys[ragged.run_start_mask(sorted_keys)] >> 32, minlength=n_texts
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_starts = np.flatnonzero(words.remaining() >= _REPEAT_NGRAM_SIZE)
    word_keys = _make_text_code_keys(words.codes, ragged.segment_ids(words.offsets))
    ngram_hashes = hash_windows(word_keys, _REPEAT_NGRAM_SIZE)[ngram_starts]
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeated_starts = ngram_starts[counts[inverse] > 1]
    in_repeated_ngram = np.zeros(len(words.codes), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(_REPEAT_NGRAM_SIZE)] = True
    return ragged.segment_sums(in_repeated_ngram, words.offsets)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    is_nonblank = ragged.value_lengths(pc.ascii_trim_whitespace(lines)) > 0
    text_ids = pc.list_parent_indices(lines_per_text).to_numpy()[is_nonblank]
    codes = lines.dictionary_encode().indices.to_numpy()[is_nonblank]
    return np.bincount(text_ids, minlength=len(texts)), _count_distinct_per_text(
        codes, text_ids, len(texts)
    )


def _compute_batch_metrics(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    code_points, offsets = ragged.code_points(words.vocabulary)
    flat_indices = ragged.segment_ids(offsets) * len(
        _KINDS
    ) + ragged.classify_code_points(code_points, _classify_character)
    class_counts = np.bincount(
        flat_indices, minlength=len(words.vocabulary) * len(_KINDS)
    )
    class_counts = class_counts.reshape(-1, len(_KINDS)).T
    letter_counts = class_counts[_LOWER] + class_counts[_UPPER]
    n_lines, n_distinct_lines = _count_lines(texts)
    return ragged.to_structs(
        n_words=words.counts(),
        word_chars=words.total(np.diff(offsets)),
        n_symbols=words.total(class_counts[_SYMBOL]),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_distinct_words=_count_distinct_per_text(
            words.codes, ragged.segment_ids(words.offsets), len(texts)
        ),
        n_letter_words=words.total(letter_counts > 0),
        n_short_words=words.total(
            (letter_counts > 0) & (letter_counts <= _SHORT_WORD_LETTERS)
        ),
        n_letters=words.total(letter_counts),
        n_capitals=words.total(class_counts[_UPPER]),
        n_digits=words.total(class_counts[_DIGIT]),
        n_stops=words.total(class_counts[_STOP]),
        n_exclamations=words.total(class_counts[_EXCLAMATION]),
    )


def add_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the ``TEXT_METRICS`` of each full text without a shuffle; all are zero if it has no words."""
    schema = ", ".join(f"{name} bigint" for name in TEXT_METRICS)
    return with_struct_fields(
        docs, apply_sliced_udf(_compute_batch_metrics, schema, sanitized_text())
    )
