"""Normalise and pre-tokenize texts into pieces for byte-pair encoding (BPE).

The tokenizer's own normaliser and pre-tokenizer define the result. When they are known to handle
most characters independently, their per-character results are cached in lookup tables, and words
made up of those characters are split on a vectorized fast path.
"""

import re
import unicodedata

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from ticklab.llm import ragged

SPECIAL_MARK = b"\xff"
"""Prefix that marks a piece as a special token. This byte never occurs in valid UTF-8."""

# Steps the lookup tables support. The pattern matches contractions, runs of letters, single digits
# and runs of other non-whitespace characters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_TABULAR_SPLITTER = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_TABULAR_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]

_UNLISTED, _LETTER, _NUMBER, _SIGN = range(4)
_CHAR_CLASSES = {"L": _LETTER, "N": _NUMBER, "P": _SIGN, "S": _SIGN}
_NUM_TABLE_CODE_POINTS = 1 << 16
# Hangul jamo are classified as letters but compose with adjacent characters.
_JAMO = range(0x1100, 0x1200)


def build_char_to_byte_map() -> dict[str, int]:
    """Map each character of a byte-level vocabulary to the byte it represents.

    Printable bytes map to themselves; the rest are assigned code points from 256 upwards, in order.
    """
    alphabet = sorted(ByteLevel.alphabet())
    printable = [ord(char) for char in alphabet if ord(char) < 256]
    return dict(zip(alphabet, printable + sorted(set(range(256)) - set(printable))))


def _supports_table_lookup(description: dict) -> bool:
    normalizer = description["normalizer"] or {"normalizers": []}
    steps = normalizer.get("normalizers", [normalizer])
    splitter_supported = (
        description["pre_tokenizer"].get("pretokenizers") == _TABULAR_SPLITTER
    )
    return splitter_supported and all(step in _TABULAR_NORMALIZERS for step in steps)


def _classify_character(char: str) -> int:
    """Return the character class, or ``_UNLISTED`` if context or Unicode version may affect it."""
    category = unicodedata.category(char)
    is_stable = category == unicodedata.ucd_3_2_0.category(char)
    if not is_stable or char == "'" or ord(char) in _JAMO:
        return _UNLISTED
    return _CHAR_CLASSES.get(category[0], _UNLISTED)


class PieceSplitter:
    """BPE pre-tokenizer. If ``drops_spaces`` is true, text can be pre-split on ASCII whitespace."""

    def __init__(self, description: dict, tokenizer: Tokenizer) -> None:
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._to_bytes = str.maketrans(build_char_to_byte_map())
        self._special = {token["content"] for token in description["added_tokens"]}
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        expected_pieces = self._pieces("a") + self._pieces("b")
        self.drops_spaces = self._pieces(" a \t\n\v\f\rb ") == expected_pieces
        self._tables = self._tabulate() if _supports_table_lookup(description) else None

    def _normalize(self, text: str) -> str:
        return (
            text if self._normalizer is None else self._normalizer.normalize_str(text)
        )

    def _tabulate(self) -> tuple[np.ndarray, np.ndarray]:
        """Build lookup tables of each code point's normalised form and character class.

        The last entry covers all out-of-range code points.
        """
        normalized = np.zeros(_NUM_TABLE_CODE_POINTS + 1, "<u4")
        classes = np.zeros(_NUM_TABLE_CODE_POINTS + 1, np.uint8)
        for code_point in range(_NUM_TABLE_CODE_POINTS):
            if (
                _classify_character(chr(code_point))
                and len(form := self._normalize(chr(code_point))) == 1
            ):
                normalized[code_point], classes[code_point] = ord(
                    form
                ), _classify_character(form)
        classes[
            [min(ord(token[0]), _NUM_TABLE_CODE_POINTS) for token in self._special]
        ] = _UNLISTED
        return normalized, classes

    def _pieces(self, text: str) -> list[bytes]:
        pieces = []
        for part in self._special_pattern.split(text):
            if part in self._special:
                pieces.append(SPECIAL_MARK + part.encode())
                continue
            for piece, _ in self._splitter.pre_tokenize_str(self._normalize(part)):
                pieces.append(piece.translate(self._to_bytes).encode("latin-1"))
        return pieces

    def split_texts(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into UTF-8 encoded pieces."""
        return pa.array(map(self._pieces, texts.to_pylist()), pa.list_(pa.binary()))

    def split_words(self, words: pa.Array) -> pa.ListArray:
        """Split like ``split_texts``; inputs must be non-empty and free of ASCII whitespace."""
        if self._tables is None:
            return self.split_texts(words)
        code_points, offsets = ragged.code_points(words)
        normalized, classes = (
            table.take(code_points, mode="clip") for table in self._tables
        )
        is_piece_start = ragged.run_start_mask(classes) | (classes == _NUMBER)
        is_piece_start[offsets[:-1]] = True
        piece_starts = np.flatnonzero(is_piece_start)

        data = np.frombuffer(
            normalized.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        byte_offsets = np.append(
            np.flatnonzero((data & 0xC0) != 0x80)[piece_starts], len(data)
        )
        pieces = ragged.to_strings(data, byte_offsets, pa.binary())
        word_pieces = ragged.to_lists(pieces, piece_starts.searchsorted(offsets))
        fallback_rows = np.unique(
            offsets.searchsorted(np.flatnonzero(classes == _UNLISTED), "right") - 1
        )
        return ragged.replace_rows(
            word_pieces, fallback_rows, self.split_texts(words.take(fallback_rows))
        )
