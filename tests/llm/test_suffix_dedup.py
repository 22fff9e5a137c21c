"""Tests for suffix arrays and substring deduplication against brute-force references."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    reference_substring_dedup,
)
from tests.support import rows
from ticklab.llm import fragments, ragged, suffix_dedup
from ticklab.llm.excision import remove_spans
from ticklab.llm.induced_sort import PADDING, build_suffix_array
from ticklab.llm.spill import Workspace, resolve_spill_dir


def pad_symbols(symbols) -> np.ndarray:
    return np.append(symbols, [0] * PADDING).astype(np.uint16)


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.integers(1, 4), max_size=60),
    st.integers(1, 4),
    st.sampled_from([2, 9, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(pattern, repeats, block_rows):
    text = pattern * repeats
    order = sorted(range(len(text)), key=lambda i: text[i:])
    suffixes = [text[i:] for i in order]
    lcp = [len(os.path.commonprefix(pair)) for pair in zip([[], *suffixes], suffixes)]
    actual = build_suffix_array(
        pad_symbols(text), Workspace(None, block_rows=block_rows)
    )
    assert [column.tolist() for column in actual] == [order, lcp]


def test_suffix_sort_peak_memory_stays_below_half_input_size(tmp_path):
    symbols = np.random.default_rng(0).integers(1, 9, 1_000_000)
    text = pad_symbols(symbols)
    workspace = Workspace(str(tmp_path), 1 << 14, 2048)
    tracemalloc.start()
    positions, lcp = build_suffix_array(text, workspace)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < text.nbytes / 2

    assert np.array_equal(np.sort(positions), np.arange(len(symbols)))
    assert (text[positions[:-1] + lcp[1:]] < text[positions[1:] + lcp[1:]]).all()
    for depth in range(lcp.max()):
        indices = np.flatnonzero(lcp > depth)
        assert (
            text[positions[indices] + depth] == text[positions[indices - 1] + depth]
        ).all()
    assert not list(tmp_path.iterdir())


def test_fragments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        (generate_text(n, n) + generate_text(40, 0) + "ab" * n).encode()
        for n in range(0, 150, 3)
    ]
    texts += [b"", b"x"]
    data, anchor_by_window = b"".join(texts * 3), {}
    offsets = ragged.offsets_from_lengths(np.array([len(text) for text in texts * 3]))
    result = fragments.split_into_fragments(np.frombuffer(data, np.uint8), offsets, 50)
    starts = ragged.concat_ranges(result.start, result.windows)
    assert np.array_equal(
        starts, ragged.concat_ranges(offsets[:-1], (np.diff(offsets) - 49).clip(0))
    )
    for start, anchor in zip(starts, result.anchor.repeat(result.windows)):
        assert anchor_by_window.setdefault(data[start : start + 50], anchor) == anchor


@pytest.fixture(scope="module")
def texts():
    """Return exact duplicates, excerpts near the window size, periodic and self-repeating texts."""
    rng = random.Random(0)
    source = generate_text(150, 0)

    def sample_excerpt():
        start = rng.randrange(len(source))
        return source[start : start + rng.choice([20, 44, 47, 50, 53, 120])]

    samples = [
        sample_excerpt() + generate_text(n % 4, n) + sample_excerpt()
        for n in range(250)
    ]
    samples += [source, source, "a" * 49, "a" * 50, "a" * 400, "ab" * 90, "ba" * 25]
    samples.append(generate_text(30, 777) * 2)
    rng.shuffle(samples)
    return dict(enumerate([*samples, None, ""], start=-9))


def test_substring_dedup_matches_reference(spark, texts, either_size):
    deduped = suffix_dedup.remove_repeats(
        create_documents_df(spark, texts.items()), whole_characters=False
    )
    assert dict(rows(deduped, "doc_id", "text")) == reference_substring_dedup(texts)


@pytest.mark.parametrize(("window", "hot_documents"), [(50, 4), (13, 1000)])
def test_skewed_anchors_and_shard_spills_do_not_change_results(
    spark, texts, window, hot_documents
):
    docs = create_documents_df(spark, texts.items(), 8)
    small_workspace = Workspace(resolve_spill_dir(spark), 256, 300)
    spans = suffix_dedup.find_duplicate_spans(
        docs, window, hot_documents, small_workspace
    )
    deduped = remove_spans(docs, spans, whole_characters=False)
    assert dict(rows(deduped, "doc_id", "text")) == reference_substring_dedup(
        texts, window
    )


def test_spans_are_maximal_and_aligned_to_character_boundaries(spark):
    docs = create_documents_df(
        spark, [(1, "abcdefgé"), (2, "1234567890"), (3, "<abcdefgè12345678>34567890")]
    )
    row = suffix_dedup.remove_repeats(docs, window=8).where("doc_id = 3").first()
    assert (row.text, row.n_bytes, row.n_removed) == ("<>", 27, 25)
    assert [tuple(span) for span in row.spans] == [(1, 18), (19, 27)]
