"""Test the prefix-filtered Jaccard join and its helpers against a brute-force reference."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    create_documents_df,
    reference_connected_components,
    reference_similar_pairs,
    shingle_set,
    generate_words,
)
from tests.support import approx_rows, frame, rows
from ticklab.llm import jaccard_join, shingles
from ticklab.llm.components import connected_components
from ticklab.llm.jaccard_join import SimilarityConfig
from ticklab.llm.shared_hashes import HASH_BITS, find_shared_tokens, encode_tokens


def apply_random_edits(words: list[str], n_edits: int, rng: random.Random) -> list[str]:
    edited = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 2)] = rng.sample(
            ["x", "y"], rng.randint(0, 1)
        )
    return edited


@pytest.fixture(scope="module")
def texts():
    """Build variants around the threshold, a long overlap chain, shared prefixes and tiny texts."""
    rng = random.Random(0)
    shared_prefix = generate_words(60, 99)
    chain_words = generate_words(400, 98)
    word_lists = [
        apply_random_edits(generate_words(70 + 9 * (n % 8), n % 8), n % 5, rng)
        for n in range(120)
    ]
    word_lists += [chain_words[start : start + 100] for start in range(0, 300, 8)]
    word_lists += [shared_prefix + generate_words(n % 20, 200 + n) for n in range(60)]
    word_lists += [generate_words(size, 97) for size in (7, 8, 9)]
    doc_texts = [
        *map(" ".join, word_lists),
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(doc_texts)
    return dict(enumerate([*doc_texts, "", None, " "], start=-40))


def test_groups_match_connected_components_of_similar_pairs(spark, texts, either_size):
    component_ids = reference_connected_components(
        texts, reference_similar_pairs(texts)
    )
    expected = [
        (n, len(shingle_set(text)), component_ids[n]) for n, text in texts.items()
    ]
    assert (
        rows(
            jaccard_join.near_duplicate_groups(
                create_documents_df(spark, texts.items())
            )
        )
        == expected
    )


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 45)])
def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, texts, width, percent):
    similarities = reference_similar_pairs(texts, width, percent)
    canonical_ids = reference_connected_components(
        texts, (pair for pair, jaccard in similarities.items() if jaccard == 1)
    )
    expected = [
        (a, b, similarities[a, b])
        for a, b in similarities
        if canonical_ids[a] == a and canonical_ids[b] in (a, b)
    ]
    pairs_df = jaccard_join.find_similar_pairs(
        create_documents_df(spark, texts.items()), SimilarityConfig(width, percent)
    )
    assert rows(pairs_df) == approx_rows(expected)


@pytest.fixture
def verified(monkeypatch) -> list[tuple]:
    """Record the candidate pairs that the join verifies."""
    original_verify = jaccard_join._JaccardJoin.verify
    pairs = []

    def verify_spy(*args):
        results = original_verify(*args)
        pairs.extend(tuple(pair) for (pair,) in rows(results.frame, "pair"))
        return results

    monkeypatch.setattr(jaccard_join._JaccardJoin, "verify", verify_spy)
    return pairs


def test_large_group_just_below_threshold_avoids_all_pairs_verification(
    spark, verified
):
    rng, texts = random.Random(2), {}
    for doc_id in range(700):
        variant = generate_words(150, 0)
        for pos in rng.sample(range(150), 3):
            variant[pos] = f"n{doc_id}"
        texts[doc_id] = " ".join(variant)
    groups_df = jaccard_join.near_duplicate_groups(
        create_documents_df(spark, texts.items())
    )
    assert dict(
        rows(groups_df, "doc_id", "component_id")
    ) == reference_connected_components(texts, reference_similar_pairs(texts))
    assert len(verified) < 20 * len(texts)


def test_large_near_duplicate_group_verifies_linear_number_of_pairs(spark, verified):
    rng = random.Random(1)
    near_duplicates = [
        " ".join([*apply_random_edits(generate_words(200, 0), 1, rng), f"n{n}"])
        for n in range(1500)
    ]
    deduped_df = jaccard_join.drop_near_duplicates(
        create_documents_df(spark, enumerate(near_duplicates))
    )
    assert rows(deduped_df, "doc_id", "text") == [(0, near_duplicates[0])]
    assert len(set(verified)) == len(verified) < 20 * len(near_duplicates)


@settings(deadline=None, database=None, derandomize=True)
@given(*[st.sets(st.integers(0, 40), min_size=1)] * 2)
def test_suffix_filter_has_no_false_negatives(x, y):
    arrays = np.array(sorted(x)), np.array(sorted(y))
    assert shingles.hamming_lower_bound(*arrays) <= len(x ^ y)
    for min_overlap in range(1, min(len(x), len(y)) + 1):
        expected = len(x & y) if len(x & y) >= min_overlap else None
        assert shingles.sufficient_overlap(*arrays, min_overlap) == expected


def test_shared_tokens_encode_document_frequency(spark):
    def parse_hashes(texts):
        pairs = [
            (n, int(w))
            for n, text in enumerate(texts.to_pylist())
            for w in text.split()
        ]
        text_indices, values = np.array(pairs).T
        return text_indices, values.astype(np.uint64) << (64 - HASH_BITS)

    rng = random.Random(0)
    doc_values = [
        [int(rng.paretovariate(0.4)) % 10**6 for _ in range(9)] for _ in range(300)
    ]
    records = [
        (key, " ".join(map(str, values))) for key, values in enumerate(doc_values)
    ]
    texts_df = frame(spark, records, "key bigint, text string").repartition(5)
    doc_freq = Counter(value for values in doc_values for value in set(values))
    expected = [
        sorted(encode_tokens(n, doc_freq[n]) for n in set(values) if doc_freq[n] > 1)
        for values in doc_values
    ]
    assert rows(find_shared_tokens(texts_df, parse_hashes, 0).frame) == list(
        enumerate(expected)
    )


def test_connected_components_on_long_shuffled_path_and_random_edges(spark):
    rng = random.Random(0)
    path = rng.sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *(rng.choices(range(300, 700), k=2) for _ in range(250)),
    ]
    expected = [
        pair
        for pair in reference_connected_components(range(700), edges).items()
        if len(set(pair)) > 1
    ]
    assert (
        rows(
            connected_components(frame(spark, edges, "a long, b long")).frame,
            "node",
            "root",
        )
        == expected
    )
