"""Deduplicate sentence spans across the corpus, keeping the first occurrence (Raffel et al., 2020).

A sentence ends at a line break or at a word ending in a full stop, question mark or exclamation
mark. Sentences are compared by their lowercased words, ignoring spacing and line breaks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm import ragged
from ticklab.llm.excision import remove_spans
from ticklab.llm.frames import (
    slice_batches,
    row_key,
    materialize,
    skew_join,
    deduplicate_sorted_rows,
)
from ticklab.llm.words import Words, mix64, hash_strings

SENTENCE_END = r"""[.!?…。！？]["'”’»)\]]*$"""

_HASH = ["hash_high", "hash_low"]
_SPAN = ["doc_id", "variant", "start", "end"]


@dataclass(frozen=True)
class SpanRule:
    """Defines the spans compared during deduplication.

    A span starts at every sentence and covers ``sentences`` sentences, extended until it has
    ``min_words`` words, since shorter spans may match by chance. A sentence with at least
    ``lone_words`` words is also a span on its own.
    """

    sentences: int = 3
    min_words: int = 8
    lone_words: int = 20


def _sentence_offsets(words: Words) -> np.ndarray:
    """Return the sentence boundaries as word offsets."""
    ends_sentence = pc.match_substring_regex(words.vocabulary, SENTENCE_END)
    starts_sentence = np.append(
        True, ends_sentence.to_numpy(zero_copy_only=False)[words.codes]
    )
    starts_sentence[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    starts_sentence[words.offsets] = True
    return np.flatnonzero(starts_sentence)


def _run_hashes(
    sentences: np.ndarray, first: np.ndarray, last: np.ndarray
) -> np.ndarray:
    hashes = sentences[first]
    for step in range(1, (last - first).max(initial=0) + 1):
        active = np.flatnonzero(first + step <= last)
        hashes[active] = mix64(hashes[active]) + sentences[first[active] + step]
    return hashes


def _hash_spans(rows: pa.RecordBatch, rule: SpanRule) -> pa.RecordBatch:
    """Return a batch's spans with 128-bit hashes; ``seen`` flags later duplicates in the batch."""
    rows = deduplicate_sorted_rows(
        rows.sort_by([("doc_id", "ascending"), ("variant", "ascending")])
    )
    words = Words.of(rows["text"])
    offsets = _sentence_offsets(words)
    lengths, doc_idx = (
        np.diff(offsets),
        np.searchsorted(words.offsets, offsets[:-1], "right") - 1,
    )

    first = np.arange(len(doc_idx))
    min_words_end = offsets.searchsorted(offsets[:-1] + rule.min_words)
    last = np.maximum(first + rule.sentences, min_words_end) - 1
    valid_starts = first[last < doc_idx.searchsorted(doc_idx, "right")]
    long_sentences = first[(lengths >= rule.lone_words) & (last > first)]
    first = np.append(valid_starts, long_sentences)
    last = np.append(last[valid_starts], long_sentences)

    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    positions = ragged.concat_ranges(np.ones_like(lengths), lengths)
    hash_halves = []
    for half in range(len(_HASH)):
        sentence_hashes = np.add.reduceat(
            mix64(word_hashes + mix64(2 * positions + half)), offsets[:-1]
        )
        hash_halves.append(_run_hashes(sentence_hashes, first, last).view(np.int64))
    order = np.lexsort(hash_halves)
    seen = np.empty(len(first), bool)
    seen[order] = ~ragged.run_start_mask(*(half[order] for half in hash_halves))

    # Include trailing whitespace in each span.
    doc_idx = doc_idx[first]
    next_starts = np.append(words.starts, len(words.data))[offsets[last + 1]]
    bounds = words.starts[offsets[first]], np.minimum(
        next_starts, words.text_offsets[doc_idx + 1]
    )
    start, end = (bound - words.text_offsets[doc_idx] for bound in bounds)
    columns = [
        rows["doc_id"].take(doc_idx),
        rows["variant"].take(doc_idx),
        start,
        end,
        *hash_halves,
        seen,
    ]
    return pa.record_batch(columns, [*_SPAN, *_HASH, "seen"])


def find_duplicate_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return the byte ranges of duplicate spans, excluding first occurrences by id and position.

    Spans are deduplicated within each batch first, so a very common span reaches the join only
    once per batch.
    """

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_hash_spans(rows, rule) for rows in slice_batches(batches, "text"))

    texts = docs.select("doc_id", "text").dropna().withColumns(row_key())
    schema = ", ".join([*(f"{name} bigint" for name in _SPAN + _HASH), "seen boolean"])
    spans = materialize(texts.mapInArrow(hash_batches, schema)).frame
    candidates = spans.where("NOT seen")
    position = F.struct("doc_id", "variant", "start")
    first_occurrences = materialize(
        candidates.groupBy(*_HASH)
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    duplicates = skew_join(candidates, first_occurrences.frame, _HASH).where(
        position > F.col("first")
    )
    return duplicates.select(*_SPAN).unionByName(spans.where("seen").select(*_SPAN))


def remove_repeats(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove sentence spans from ``text`` that occur earlier in it or in a document with a lower id.

    Adds the same columns as ``remove_spans``. Identical rows are not deduplicated against each
    other, and different texts with the same id are ordered by hash. Rows with a null id, or with
    null or empty text, pass through without affecting other rows. Existing output columns are
    overwritten, and empty input gives empty output.
    """
    docs = docs.withColumn("text", F.make_valid_utf8("text"))
    return remove_spans(docs, find_duplicate_spans(docs, rule))
