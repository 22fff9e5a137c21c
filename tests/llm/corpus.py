"""Synthetic test documents and naive reference implementations of the operators."""

import itertools
import os
import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tests.support import frame

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = ("ta", "ne", "ro", "mi", "lu", "kas", "den", "vo", "é", "ß", "pri", "gul")


def get_vocabulary_path(name: str) -> str:
    """Return the path of a published vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_words(
    count: int, seed: int, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    """Generate ``count`` synthetic words from random syllables."""
    rng = random.Random(seed)
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(count: int, seed: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate a text of ``count`` synthetic words, grouped into eight-word sentences."""
    sentences = itertools.batched(generate_words(count, seed, syllables), 8)
    return " ".join(f"{' '.join(sentence)}." for sentence in sentences)


def create_documents_df(
    spark: SparkSession, docs: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    records = [(*(*row, None, None)[:4], row[1] and len(row[1]) or 0) for row in docs]
    return frame(spark, records, SCHEMA).repartition(num_partitions)


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    """Return the set of word shingles in a text (reference implementation)."""
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(1, len(words) - width + 1))
        if words
    }


def reference_similar_pairs(
    texts: dict[int, str | None], width: int = 5, threshold_pct: int = 80
) -> dict[tuple, float]:
    """Return the Jaccard similarity of every document pair that meets the threshold."""
    shingle_sets = {
        doc_id: shingle_set(text, width) for doc_id, text in sorted(texts.items())
    }
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in itertools.combinations(shingle_sets.items(), 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def reference_connected_components(
    vertices: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    """Map each vertex to the smallest vertex in its connected component."""
    labels = {vertex: vertex for vertex in vertices}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                vertex: low if label == high else label
                for vertex, label in labels.items()
            }
    return labels


def reference_substring_dedup(texts: dict[int, str | None], window: int = 50) -> dict:
    """Remove byte windows that also occur in a text with a smaller id. Null texts stay null."""
    seen, deduped = set(), {}
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        windows = [
            data[start : start + window] for start in range(len(data) - window + 1)
        ]
        keep_mask = bytearray([1]) * len(data)
        for start, substring in enumerate(windows):
            if substring in seen:
                keep_mask[start : start + window] = bytes(window)
        seen.update(windows)
        deduped[doc_id] = (
            None if text is None else bytes(itertools.compress(data, keep_mask))
        )
    return deduped
