"""Test the BPE automaton against naive merging and the codec against the tokenizers library."""

import itertools
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_text, get_vocabulary_path
from tests.support import rows
from ticklab.llm import bpe, ragged
from ticklab.llm.bpe_automaton import compile_merges
from ticklab.llm.bpe_tables import TransitionTables

EDGE_CASE_TEXTS = [
    "",
    " \n",
    "It's 1984, isn't it?!'s",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|>",
    "ΟΔΟΣ İstanbul ǅ é ́ ﬁ ẞ",
    "no\xa0break em\x85next\x1cfile​zero\x00nul",
    "日本語のテキスト 😀👍🏽 ½ ٣",
    "a" * 5001 + " " + "ab" * 2000 + "!" * 999,
    generate_text(300, 0),
]


def reference_bpe_merge(tokens: list[int], merges: list[tuple]) -> list[int]:
    for left, right, merged_id in merges:
        merged = []
        for token in tokens:
            if merged and (merged[-1], token) == (left, right):
                merged[-1] = merged_id
            else:
                merged.append(token)
        tokens = merged
    return tokens


def random_vocabulary(seed: int) -> tuple[list[str], list[tuple]]:
    rng = random.Random(seed)
    vocab = ["a", "b"]
    merges = []
    while len(merges) < 10:
        left, right = rng.choices(range(len(vocab)), k=2)
        if (merged_token := vocab[left] + vocab[right]) not in vocab and len(
            merged_token
        ) < 7:
            merges.append((left, right, len(vocab)))
            vocab.append(merged_token)
    return vocab, merges


@pytest.mark.parametrize("seed", range(25))
def test_automaton_accepts_only_reference_tokenization(seed):
    vocab, merges = random_vocabulary(seed)
    automaton = compile_merges({0: "a", 1: "b"}, merges)
    for tokens in itertools.product(range(len(vocab)), repeat=3):
        word = "".join(vocab[token] for token in tokens)
        expected = reference_bpe_merge(list(map(vocab.index, word)), merges)
        assert automaton.path(word) == expected
        assert automaton.accepts(tokens) == (list(tokens) == expected)


@pytest.mark.parametrize("seed", range(25))
def test_transition_tables_match_reference_on_mixed_length_batch(seed):
    rng, (vocab, merges) = random.Random(seed), random_vocabulary(seed)
    tables = TransitionTables(compile_merges({0: "a", 1: "b"}, merges))
    words = ["".join(rng.choices("ab", k=size)) for size in range(1, 100)] + [
        "a" * 64,
        "b" * 65,
    ]
    actual = ragged.to_lists(
        *tables.paths(*ragged.code_points(pa.array(words)))
    ).to_pylist()
    assert actual == [
        reference_bpe_merge(list(map(vocab.index, word)), merges) for word in words
    ]


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="out of order"):
        compile_merges({0: "a"}, [(1, 0, 2), (0, 0, 1)])


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = get_vocabulary_path(request.param)
    return bpe.Codec(path), Tokenizer.from_file(path)


def reference_round_trip(tokenizer: Tokenizer, text: str) -> tuple[list[int], str]:
    ids = tokenizer.encode(text, add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


@settings(deadline=None, max_examples=150, database=None, derandomize=True)
@given(texts=st.lists(st.text(), min_size=1, max_size=4))
def test_round_trip_matches_tokenizers_on_arbitrary_text(both, texts):
    codec, tokenizer = both
    ids = codec.encode(pa.array(texts))
    actual = list(zip(ids.to_pylist(), codec.decode(ids).to_pylist()))
    assert actual == [reference_round_trip(tokenizer, text) for text in texts]


def test_encoding_matches_tokenizers_for_each_character_in_varied_contexts():
    path = get_vocabulary_path("word_bpe_49k.json")
    characters = [
        chr(code_point)
        for code_point in range(0x10400)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts = [f"A{x}b !{x}. 7{x}{x} 가{x}" for x in characters]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    actual = bpe.Codec(path).encode(pa.array(texts)).to_pylist()
    assert not [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ]


def test_dataframe_round_trip_matches_tokenizers(spark, both):
    codec, tokenizer = both
    result_df = bpe.decode(
        bpe.encode(create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), codec), codec
    )
    expected = [
        (n, *reference_round_trip(tokenizer, text))
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    assert rows(result_df, "doc_id", "token_ids", "decoded") == expected


def test_byte_level_round_trip_is_lossless(spark):
    codec = bpe.Codec(get_vocabulary_path("byte_bpe_50k.json"))
    result_df = bpe.round_trip(
        create_documents_df(spark, enumerate(EDGE_CASE_TEXTS)), codec
    )
    lossless_df = result_df.where(
        "decoded = text AND length(packed_ids) = 4 * n_tokens"
    )
    assert lossless_df.count() == len(EDGE_CASE_TEXTS)


def test_decode_skips_null_and_unknown_ids(both):
    codec, tokenizer = both
    ids = pa.array([[70, None, -1, 10**6, 71], None], pa.list_(pa.int32()))
    assert codec.decode(ids).to_pylist() == [tokenizer.decode([70, 71]), ""]
