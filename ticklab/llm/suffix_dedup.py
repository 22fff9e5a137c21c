"""Remove substrings of a minimum length that also occur in an earlier document (Lee et al., 2022).

A single suffix array over the corpus would have to fit on one machine. Instead, texts are split
into fragments and partitioned by anchor, so identical windows land in the same shard. Each shard
builds its own suffix array in external memory. The result is exact despite the sharding and three
optimizations: duplicate documents and fragments are sorted only once, fragments whose anchor is
unique to one document are not shuffled, and fragments with a hot anchor are partitioned by window.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm import fragments, ragged, suffix_shard
from ticklab.llm.copies import find_exact_duplicates
from ticklab.llm.excision import remove_spans, merge_spans
from ticklab.llm.fragments import Fragments
from ticklab.llm.frames import (
    slice_batches,
    row_key,
    materialize,
    skew_join,
    deduplicate_sorted_rows,
)
from ticklab.llm.shared_hashes import (
    HASH_MASK,
    find_shared_tokens,
    truncate_hashes,
    encode_tokens,
)
from ticklab.llm.spill import Workspace, resolve_spill_dir
from ticklab.llm.words import mix64
from ticklab.operators.skew import broadcast_if_small, task_count

SHARD_FRAGMENTS = 250_000
"""Average number of fragments per shard."""

HOT_DOCUMENTS = 100_000
"""Approximate document frequency at which an anchor is too frequent for a single shard."""

_SPAN_SCHEMA = "doc_id bigint, variant bigint, start bigint, end bigint"
_FRAGMENT_SCHEMA = f"{_SPAN_SCHEMA}, anchor bigint, fragment binary"


def _filter_shared_fragments(
    frags: Fragments, tokens: pa.ListArray
) -> tuple[Fragments, np.ndarray]:
    """Return the fragments whose anchors appear in ``tokens``, and the matching token for each."""
    tokens = np.unique(ragged.from_lists(tokens)[0])
    tokens = tokens[np.argsort(tokens & HASH_MASK)]
    anchors = truncate_hashes(frags.anchor)
    candidates = tokens.take(np.searchsorted(tokens & HASH_MASK, anchors), mode="clip")
    is_shared = candidates & HASH_MASK == anchors
    return frags.take(is_shared), candidates[is_shared]


def _split_into_windows(frags: Fragments, data: np.ndarray, window: int) -> Fragments:
    """Return one fragment per window, anchored by a hash of the entire window."""
    start = ragged.concat_ranges(frags.start, frags.windows)
    anchor = mix64(fragments.ngram_hashes(data, window)[start])
    return Fragments(
        np.repeat(frags.text, frags.windows), start, np.ones_like(start), anchor
    )


def _fragment_rows(
    rows: pa.RecordBatch, window: int, hot_threshold: int
) -> Iterator[pa.RecordBatch]:
    """Yield the shared fragments of a slice.

    Fragments that also occur in the slice under a smaller ``doc_id`` are emitted as spans only.
    """
    rows = deduplicate_sorted_rows(rows)
    doc_id = rows["doc_id"].to_numpy()
    variant = rows["variant"].to_numpy()
    data, offsets = ragged.from_strings(rows["text"])
    frags, tokens = _filter_shared_fragments(
        fragments.split_into_fragments(data, offsets, window), rows["tokens"]
    )
    if (is_hot := tokens >= encode_tokens(0, hot_threshold)).any():
        parts = frags.take(~is_hot), _split_into_windows(
            frags.take(is_hot), data, window
        )
        frags = Fragments(*map(np.concatenate, zip(*parts)))

    lengths = frags.windows + (window - 1)
    content = data[ragged.concat_ranges(frags.start, lengths)]
    content = ragged.to_strings(
        content, ragged.offsets_from_lengths(lengths), pa.binary()
    )
    codes = content.dictionary_encode().indices.to_numpy()
    min_doc_id = np.full(len(codes), doc_id.max())
    np.minimum.at(min_doc_id, codes, doc_id[frags.text])
    is_first = doc_id[frags.text] == min_doc_id[codes]

    def build_batch(
        text_idx: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        names = [*suffix_shard.SPAN_COLUMNS, "anchor", "fragment"]
        return pa.record_batch([doc_id[text_idx], variant[text_idx], *columns], names)

    start = frags.start - offsets[frags.text]
    anchor = frags.anchor.view(np.int64)
    yield build_batch(frags.text, start, start + lengths, anchor, content).filter(
        is_first
    )
    text_idx, start, end = merge_spans(
        frags.text[~is_first], start[~is_first], (start + lengths)[~is_first]
    )
    yield build_batch(
        text_idx, start, end, doc_id[text_idx], pa.nulls(len(text_idx), pa.binary())
    )


def find_duplicate_spans(
    docs: DataFrame,
    window: int = 50,
    hot_threshold: int = HOT_DOCUMENTS,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Return possibly overlapping byte ranges covering windows also found under a smaller ID."""
    if window < fragments.MIN_WINDOW:
        raise ValueError(f"window must be at least {fragments.MIN_WINDOW} bytes")
    spark = docs.sparkSession
    key_cols = list(row_key())
    workspace = workspace or Workspace(resolve_spill_dir(spark))
    texts_df = (
        docs.select("doc_id", "text")
        .withColumns(row_key() | {"text": F.col("text").cast("binary")})
        .where(F.col("doc_id").isNotNull() & (F.length("text") >= window))
    )
    digests_df = texts_df.selectExpr(
        *key_cols, "unhex(sha2(text, 256)) AS digest", "bigint(len(text)) AS end"
    )
    digests = materialize(digests_df, text_bytes=F.sum("end"))
    duplicates = materialize(
        find_exact_duplicates(digests.frame)
        .selectExpr(*key_cols, "0L AS start", "end")
        .distinct()
    )
    deduped_df = texts_df.join(
        broadcast_if_small(duplicates.select(*key_cols)), key_cols, "anti"
    )

    def compute_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        frags = fragments.split_into_fragments(*ragged.from_strings(texts), window)
        return frags.text, frags.anchor

    def extract_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            yield from _fragment_rows(batch, window, hot_threshold)

    expected_hashes = (
        2
        * (digests.facts["text_bytes"] or 0)
        // (window - fragments.ngram_size(window) + 2)
    )
    shared_tokens = find_shared_tokens(
        deduped_df.withColumnRenamed("doc_id", "key"), compute_anchors, expected_hashes
    )
    num_shards = max(
        task_count(spark),
        math.ceil((shared_tokens.facts["tokens"] or 0) / SHARD_FRAGMENTS),
    )
    return (
        skew_join(
            deduped_df,
            shared_tokens.frame.withColumnRenamed("key", "doc_id"),
            ["doc_id"],
        )
        .sortWithinPartitions(*key_cols)
        .mapInArrow(extract_fragments, _FRAGMENT_SCHEMA)
        .repartition(num_shards, "anchor")
        .sortWithinPartitions("anchor", "fragment", "doc_id")
        .mapInArrow(
            lambda rows: suffix_shard.search(rows, window, workspace), _SPAN_SCHEMA
        )
        .unionByName(duplicates.frame)
    )


def remove_repeats(
    docs: DataFrame, window: int = 50, whole_characters: bool = True
) -> DataFrame:
    """Remove from ``text`` every ``window``-byte substring also found under a smaller ``doc_id``.

    The original texts are compared as UTF-8 bytes, and matches never cross text boundaries. See
    ``remove_spans`` for the added columns and ``whole_characters``.

    Rows with the same ID, including duplicate rows, are not deduplicated against each other, nor is
    a text against itself. Rows with a null ID and texts that are null, empty or shorter than the
    window are left unchanged and do not affect other rows. Existing columns with the same name as
    an output column are overwritten. Empty input produces empty output.
    """
    return remove_spans(docs, find_duplicate_spans(docs, window), whole_characters)
