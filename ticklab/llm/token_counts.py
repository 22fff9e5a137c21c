"""Count the tokens in each field or section of a document.

Tokens can cross section boundaries, so tokenizing sections separately would not match what the
model sees. Instead, each document is encoded once and the tokens' character spans are joined to the
sections. Both sides of this interval join are in the same row, so no shuffle is needed.
"""

import base64
from pathlib import Path
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.llm import ragged
from ticklab.llm.frames import (
    apply_sliced_udf,
    broadcast_model,
    sanitized_text,
    with_struct_fields,
)

# Standard pre-tokenization pattern for byte-level BPE. Matching whitespace in blocks of 64 does not
# change the result; it keeps the regex engine's stack small on very long whitespace runs.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{64})*\s+(?!\S)|\s+"

AttributionRule = Literal["first", "largest", "proportional"]
"""How to attribute a token that overlaps several sections: to the earliest overlap, to the largest
overlap in characters, or in proportion to each overlap. Ties go to the section listed first."""

_SECTIONS_TYPE = "array<struct<name:string,start:bigint,end:bigint>>"
_RESULT_SCHEMA = (
    "n_tokens bigint, n_unassigned bigint,"
    " section_tokens array<struct<name:string,n_chars:bigint,n_tokens:double,n_crossing:bigint>>"
)


class RankedVocabulary:
    """A byte-level BPE vocabulary loaded from a file of base64-encoded tokens and their ranks."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN) -> None:
        """Load the vocabulary from ``path``, which only needs to exist on the client machine."""
        entries = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._encoding = tiktoken.Encoding(
            Path(path).name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._n_bytes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._n_bytes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and end of each token, and the token offsets of each text.

        Starts and ends are character positions in the concatenated texts. A token that contains
        only part of a multi-byte character spans that whole character.
        """
        encode = self._encoding.encode_to_numpy
        token_ids = [encode(text, disallowed_special=()) for text in texts.to_pylist()]
        byte_offsets = ragged.offsets_from_lengths(
            self._n_bytes[np.concatenate(token_ids)]
        )
        data, _ = ragged.from_strings(texts)
        starts = ragged.character_positions(data, byte_offsets[:-1] + 1) - 1
        ends = ragged.character_positions(data, byte_offsets[1:])
        return (
            starts,
            ends,
            ragged.offsets_from_lengths(np.fromiter(map(len, token_ids), np.int64)),
        )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def concat_fields(df: DataFrame, *fields: str, separator: str = "\n") -> DataFrame:
    """Concatenate ``fields`` into ``text`` (nulls as empty) and add their spans as ``sections``."""
    parts = [F.coalesce(F.col(field).cast("string"), F.lit("")) for field in fields]
    sections, start = [], F.lit(0)
    for field, part in zip(fields, parts):
        sections.append(_section_struct(field, start, start + F.length(part)))
        start = start + F.length(part) + len(separator)
    columns = {"text": F.concat_ws(separator, *parts), "sections": F.array(*sections)}
    return df.withColumns(columns)


def outline_sections() -> Column:
    """Return sections that split ``text`` into its first sentence, body and last line."""
    text = sanitized_text()
    text_length = F.length(text)
    lead_end = F.length(F.regexp_extract(text, r"(?s)^.*?(?:[.!?] |\n|\z)", 0))
    closing_start = F.greatest(
        lead_end, text_length - F.length(F.substring_index(text, "\n", -1))
    )
    return F.array(
        _section_struct("lead", F.lit(0), lead_end),
        _section_struct("body", lead_end, closing_start),
        _section_struct("closing", closing_start, text_length),
    )


def _overlap_weights(
    token_idx: np.ndarray, start: np.ndarray, overlap: np.ndarray, rule: AttributionRule
) -> np.ndarray:
    """Return a weight for each overlap, given in section order. Each token's weights sum to 1."""
    if rule == "proportional":
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    weights = (np.bincount(token_idx)[token_idx] == 1).astype(float)
    ambiguous = np.flatnonzero(weights == 0)
    sort_key = start[ambiguous] if rule == "first" else -overlap[ambiguous]
    ranked = ambiguous[np.lexsort((sort_key, token_idx[ambiguous]))]
    weights[ranked[ragged.run_start_mask(token_idx[ranked])]] = 1.0
    return weights


def _attribute_tokens(
    texts: pa.Array,
    sections: pa.ListArray,
    vocabulary: RankedVocabulary,
    rule: AttributionRule,
) -> pa.StructArray:
    token_start, token_end, token_offsets = vocabulary.spans(texts)
    text_offsets = ragged.character_positions(*ragged.from_strings(texts))
    section_offsets = ragged.offsets_from_lengths(ragged.value_lengths(sections))
    text_idx = ragged.segment_ids(section_offsets)
    names, *bounds = sections.flatten().flatten()
    start, end = (
        bound.fill_null(0).to_numpy().clip(0, np.diff(text_offsets)[text_idx])
        for bound in bounds
    )
    start, end = (
        start + text_offsets[text_idx],
        np.maximum(start, end) + text_offsets[text_idx],
    )

    first_token = np.searchsorted(token_end, start, "right")
    counts = np.where(end > start, np.searchsorted(token_start, end) - first_token, 0)
    token_idx = ragged.concat_ranges(first_token, counts)
    pair_offsets = ragged.offsets_from_lengths(counts)
    section_idx = ragged.segment_ids(pair_offsets)
    overlap_start = np.maximum(token_start[token_idx], start[section_idx])
    overlap = np.minimum(token_end[token_idx], end[section_idx]) - overlap_start

    weighted_counts = np.bincount(
        section_idx,
        _overlap_weights(token_idx, overlap_start, overlap, rule),
        len(start),
    )
    crossing_counts = ragged.segment_sums(
        overlap < (token_end - token_start)[token_idx], pair_offsets
    )
    per_section = ragged.to_structs(
        name=names,
        n_chars=end - start,
        n_tokens=weighted_counts.astype(float),
        n_crossing=crossing_counts,
    )
    return ragged.to_structs(
        n_tokens=np.diff(token_offsets),
        n_unassigned=ragged.segment_sums(
            np.bincount(token_idx, minlength=len(token_end)) == 0, token_offsets
        ),
        section_tokens=ragged.to_lists(per_section, section_offsets),
    )


def count_tokens(
    docs: DataFrame,
    sections: Column,
    vocabulary: RankedVocabulary,
    rule: AttributionRule = "largest",
) -> DataFrame:
    """Add ``n_tokens`` for the whole text and ``section_tokens`` with one entry per section.

    ``sections`` is an array of (name, start, end) with zero-based, end-exclusive character offsets.
    Sections may overlap, leave gaps and appear in any order. Bounds are clipped to the text, and
    null bounds are treated as 0. Each entry has the section's ``name``, ``n_chars``, the
    ``n_tokens`` attributed by ``rule``, and ``n_crossing``, the number of tokens that cross its
    boundaries. The section counts plus ``n_unassigned`` (tokens in no section) sum to the total.

    A null text has no tokens, and a null array has no sections. Special tokens are encoded as
    ordinary text. Rows are processed independently, so duplicate rows and null IDs need no special
    handling. Existing columns with the same name as an output column are overwritten. Empty input
    produces empty output.
    """
    if rule not in get_args(AttributionRule):
        raise ValueError(f"rule must be one of {get_args(AttributionRule)}")
    broadcast_vocab = broadcast_model(docs.sparkSession, vocabulary)

    def count_batch(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
        return _attribute_tokens(texts, ranges, broadcast_vocab.value, rule)

    return with_struct_fields(
        docs,
        apply_sliced_udf(
            count_batch, _RESULT_SCHEMA, sanitized_text(), sections.cast(_SECTIONS_TYPE)
        ),
    )
