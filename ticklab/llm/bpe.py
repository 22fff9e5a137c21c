"""Encode and decode text using an automaton compiled from a pretrained BPE vocabulary.

The vocabulary is a ``tokenizers`` JSON file. Results match that library's with no truncation or
padding and no special tokens added or skipped. Encoding calls only its normaliser and
pre-tokenizer, via ``bpe_pieces``. A piece's tokens are the labels along its path in
``bpe_automaton``; ``bpe_tables`` computes these paths for all pieces in a slice at once.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ticklab.llm import ragged
from ticklab.llm.bpe_automaton import TokenAutomaton, compile_merges
from ticklab.llm.bpe_pieces import SPECIAL_MARK, PieceSplitter, build_char_to_byte_map
from ticklab.llm.bpe_tables import TransitionTables
from ticklab.llm.frames import (
    apply_sliced_udf,
    broadcast_model,
    sanitized_text,
    with_struct_fields,
)
from ticklab.llm.words import Words

_ID_BYTES = 4
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _check_supported(config: dict) -> None:
    model = config["model"]
    added_tokens = config["added_tokens"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("the vocabulary must be byte-level BPE")
    unsupported = [name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)]
    unsupported += [
        name
        for token in added_tokens
        for name in _UNSUPPORTED_TOKEN_OPTIONS
        if token[name]
    ]
    if config["normalizer"] and any(token["normalized"] for token in added_tokens):
        unsupported.append("normalized")
    if unsupported:
        raise ValueError(
            f"unsupported options of the vocabulary: {sorted(set(unsupported))}"
        )


def _compile_automaton(model: dict) -> TokenAutomaton:
    """Compile the automaton, encoding each symbol as ``2 * byte``, plus 1 if marked end-of-word."""
    vocab = model["vocab"]
    suffix = model.get("end_of_word_suffix")
    base_symbols = {
        vocab[character + ending]: chr(2 * byte + is_word_end)
        for character, byte in build_char_to_byte_map().items()
        for is_word_end, ending in enumerate(["", suffix] if suffix else [""])
    }
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return compile_merges(
        base_symbols, [(vocab[u], vocab[v], vocab[u + v]) for u, v in pairs]
    )


class Codec:
    """A vocabulary compiled for encoding and decoding Arrow arrays."""

    def __init__(self, path: str) -> None:
        """Load the vocabulary from ``path``, which only needs to exist on the client."""
        raw_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(raw_json)
        tokenizer = Tokenizer.from_str(raw_json)
        _check_supported(config)
        self._splitter = PieceSplitter(config, tokenizer)
        self._decoder = tokenizer.decoder
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_pieces = pa.array(
            [SPECIAL_MARK + s.encode() for s in special_tokens], pa.binary()
        )
        self._special_ids = pa.array(
            [[token] for token in special_tokens.values()], pa.list_(pa.int32())
        )
        model = config["model"]
        self._marks_ends = bool(model.get("end_of_word_suffix"))
        self.automaton = _compile_automaton(model)
        self._tables = TransitionTables(self.automaton)
        labels = {
            token: label for label, token in (model["vocab"] | special_tokens).items()
        }
        self._labels = pa.array([labels.get(token) for token in range(max(labels) + 1)])

    def _tokens_of(self, pieces: pa.Array) -> pa.ListArray:
        data, offsets = ragged.from_strings(pieces)
        symbols = 2 * data.astype(np.int32)
        symbols[offsets[1:] - 1] += self._marks_ends
        token_ids = ragged.to_lists(*self._tables.paths(symbols, offsets))
        special_indices = pc.index_in(pieces, self._special_pieces)
        special_rows = pc.indices_nonzero(special_indices.is_valid()).to_numpy()
        return ragged.replace_rows(
            token_ids, special_rows, self._special_ids.take(special_indices.drop_null())
        )

    def _encode_split(self, piece_lists: pa.ListArray) -> pa.ListArray:
        pieces = piece_lists.flatten().dictionary_encode()
        ids, offsets = ragged.from_lists(
            self._tokens_of(pieces.dictionary).take(pieces.indices)
        )
        return ragged.to_lists(
            ids, offsets[ragged.offsets_from_lengths(ragged.value_lengths(piece_lists))]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct piece is tokenized only once."""
        if not self._splitter.drops_spaces:
            return self._encode_split(self._splitter.split_texts(texts))
        words = Words.of(texts)
        encoded_words = self._encode_split(self._splitter.split_words(words.vocabulary))
        ids, offsets = ragged.from_lists(encoded_words.take(words.codes))
        return ragged.to_lists(ids, offsets[words.offsets])

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Map ids to token strings and join them with the decoder, or with spaces if there is none."""
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        labels = self._labels.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._labels)))
        )
        valid_offsets = ragged.offsets_from_lengths(
            labels.is_valid().to_numpy(zero_copy_only=False)
        )
        offsets = valid_offsets[
            ragged.offsets_from_lengths(ragged.value_lengths(token_ids))
        ]
        token_lists = ragged.to_lists(labels.drop_null(), offsets)
        if self._decoder is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._decoder.decode, token_lists.to_pylist()), pa.string())


def encode(docs: DataFrame, codec: Codec) -> DataFrame:
    """Add ``token_ids`` for each full text, without a shuffle. Null or empty text has no tokens.

    Rows are encoded independently, so duplicate rows and null ids need no special handling. An
    existing ``token_ids`` column is replaced, and empty input produces an empty result.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)
    ids = apply_sliced_udf(
        lambda texts: broadcast_codec.value.encode(texts),
        "array<int>",
        sanitized_text(),
    )
    return docs.withColumn("token_ids", ids)


def decode(encoded: DataFrame, codec: Codec) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, skipping null and unknown ids."""
    broadcast_codec = broadcast_model(encoded.sparkSession, codec)
    text = apply_sliced_udf(
        lambda ids: broadcast_codec.value.decode(ids), "string", F.col("token_ids")
    )
    return encoded.withColumn("decoded", text)


def round_trip(docs: DataFrame, codec: Codec) -> DataFrame:
    """Encode and decode in one pass, handling edge cases the same way as ``encode``.

    Adds ``n_tokens``, ``packed_ids`` (little-endian 32-bit integers, as stored in training shards)
    and ``decoded``.
    """
    broadcast_codec = broadcast_model(docs.sparkSession, codec)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        token_ids = broadcast_codec.value.encode(texts)
        ids, offsets = ragged.from_lists(token_ids)
        id_bytes = ids.astype("<u4").view(np.uint8)
        return ragged.to_structs(
            n_tokens=np.diff(offsets),
            packed_ids=ragged.to_strings(id_bytes, offsets * _ID_BYTES, pa.binary()),
            decoded=broadcast_codec.value.decode(token_ids),
        )

    result_schema = "n_tokens bigint, packed_ids binary, decoded string"
    return with_struct_fields(
        docs, apply_sliced_udf(encode_and_decode, result_schema, sanitized_text())
    )
