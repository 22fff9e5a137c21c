"""Remove byte ranges from texts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm import ragged
from ticklab.llm.frames import (
    apply_sliced_udf,
    row_key,
    materialize,
    skew_join,
    unpack_row,
    with_struct_fields,
    pack_row,
)

_RESULT_SCHEMA = "n_bytes long, n_removed long, spans array<struct<start:long,end:long>>, rest binary"
_MAX_CONTINUATION_BYTES = 3


def merge_spans(
    text_ids: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each text and return them sorted."""
    base = text_ids.astype(np.int64) << 32
    starts = np.sort(base + start)
    ends = np.sort(base + end)
    is_new = np.ones(len(starts), bool)
    is_new[1:] = starts[1:] > ends[:-1]
    return (
        starts[is_new] >> 32,
        starts[is_new] & 0xFFFFFFFF,
        ends[np.roll(is_new, -1)] & 0xFFFFFFFF,
    )


def _cut(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray, whole_characters: bool
) -> pa.StructArray:
    data, offsets = ragged.from_strings(texts)
    (start, span_offsets), (end, _) = ragged.from_lists(starts), ragged.from_lists(ends)
    text_ids = ragged.segment_ids(span_offsets)
    sizes = np.diff(offsets)
    if whole_characters:
        is_continuation = np.append((data & 0xC0) == 0x80, False)
        for _ in range(_MAX_CONTINUATION_BYTES):
            start = start - (is_continuation[offsets[text_ids] + start] & (start > 0))
            end = end + (
                is_continuation[offsets[text_ids] + end] & (end < sizes[text_ids])
            )
    text_ids, start, end = merge_spans(text_ids, start, end)

    span_offsets = np.searchsorted(text_ids, np.arange(len(offsets)))
    n_removed = ragged.segment_sums(end - start, span_offsets)
    retained = np.delete(
        data, ragged.concat_ranges(offsets[text_ids] + start, end - start)
    )
    return ragged.to_structs(
        n_bytes=sizes,
        n_removed=n_removed,
        spans=ragged.to_lists(ragged.to_structs(start=start, end=end), span_offsets),
        rest=ragged.to_strings(
            retained, ragged.offsets_from_lengths(sizes - n_removed), pa.binary()
        ),
    )


def remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool = True
) -> DataFrame:
    """Remove ``spans`` (the ``row_key`` columns plus ``start`` and ``end``) from each ``text``.

    Adds ``n_bytes`` (the original size), ``n_removed`` and the merged ``spans`` that were removed.
    Null texts stay null. If ``whole_characters`` is true, spans expand to character boundaries.
    Otherwise ``text`` is returned as binary, since it may no longer be valid UTF-8.
    """
    join_keys = list(row_key())
    span_aggs = (F.collect_list(name).alias(name) for name in ("start", "end"))
    spans_by_doc = materialize(spans.groupBy(*join_keys).agg(*span_aggs)).frame
    joined = skew_join(pack_row(docs, **row_key()), spans_by_doc, join_keys, "left")

    text = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    result = apply_sliced_udf(
        lambda *cols: _cut(*cols, whole_characters),
        _RESULT_SCHEMA,
        text,
        joined.start,
        joined.end,
    )
    retained = F.when(F.col("row.text").isNotNull(), F.col("rest"))
    retained = retained.cast("string" if whole_characters else "binary").alias("text")
    return unpack_row(
        with_struct_fields(joined, result), retained, "n_bytes", "n_removed", "spans"
    )
