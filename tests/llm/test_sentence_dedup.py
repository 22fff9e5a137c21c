"""Tests for sentence span deduplication against a sequential reference implementation."""

import random

import pytest

from tests.llm.corpus import create_documents_df, generate_text, generate_words
from tests.support import rows
from ticklab.llm.sentence_dedup import SpanRule, remove_repeats


def reference_sentence_dedup(texts: list[list[str]], rule: SpanRule) -> list[str]:
    seen, deduped = set(), []
    for sentences in texts:
        tokenized, removed_indices = [
            tuple(sentence.lower().split()) for sentence in sentences
        ], set()
        for i, sentence in enumerate(tokenized):
            candidates = (
                tuple(tokenized[i:end])
                for end in range(i + rule.sentences, len(tokenized) + 1)
            )
            spans = [
                candidate
                for candidate in candidates
                if sum(map(len, candidate)) >= rule.min_words
            ][:1]
            for span in spans + [(sentence,)] * (len(sentence) >= rule.lone_words):
                if span in seen:
                    removed_indices.update(range(i, i + len(span)))
                seen.add(span)
        deduped.append(
            "".join(s for i, s in enumerate(sentences) if i not in removed_indices)
        )
    return deduped


@pytest.mark.parametrize(
    "rule", [SpanRule(), SpanRule(sentences=2, min_words=3, lone_words=99)]
)
def test_removes_duplicate_sentence_spans(spark, rule):
    rng = random.Random(0)
    terminators = (". ", "!\n", "\n", '?" ', ".  \n\n")
    sentence_pool = [
        " ".join(generate_words(1 + n * n // 5, n)) + terminators[n % 5]
        for n in range(12)
    ]
    texts = [rng.choices(sentence_pool, k=rng.randint(0, 12)) for _ in range(200)]
    deduped = remove_repeats(
        create_documents_df(spark, enumerate(map("".join, texts)), 5), rule
    )
    assert rows(deduped, "doc_id", "text") == list(
        enumerate(reference_sentence_dedup(texts, rule))
    )


def test_keeps_shared_passage_only_in_first_document(spark):
    passage = generate_text(56, 0).replace("ß", "s")
    reformatted = passage.upper().replace(". ", ".\n")
    texts = {
        7: f"{generate_text(16, 1)} {reformatted} {generate_text(16, 2)}",
        3: f"{passage} {generate_text(24, 3)}",
        9: generate_text(200, 4),
    }
    actual = dict(
        rows(
            remove_repeats(create_documents_df(spark, texts.items())), "doc_id", "text"
        )
    )
    assert actual == texts | {7: f"{generate_text(16, 1)} {generate_text(16, 2)}"}
