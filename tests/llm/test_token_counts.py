"""Tests for per-section token counts against character offsets from a reference tokenizer."""

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.corpus import create_documents_df, generate_text, get_vocabulary_path
from tests.support import frame, rows
from ticklab.llm.token_counts import (
    RankedVocabulary,
    count_tokens,
    concat_fields,
    outline_sections,
)

SCHEMA = (
    "doc_id bigint, text string, parts array<struct<name:string,start:int,end:int>>"
)


@pytest.fixture(scope="module")
def vocabulary():
    return RankedVocabulary(get_vocabulary_path("byte_bpe_50k.tiktoken"))


def reference_token_allocation(
    spans: list[tuple], sections: list[tuple], rule: str
) -> tuple[list[float], int]:
    totals, unassigned = [0.0] * len(sections), 0
    for token_start, token_end in spans:
        overlaps = [
            (
                section_index,
                max(token_start, start),
                min(token_end, end) - max(token_start, start),
            )
            for section_index, (_, start, end) in enumerate(sections)
            if min(token_end, end) > max(token_start, start)
        ]
        if not overlaps:
            unassigned += 1
        elif rule == "proportional":
            for section_index, _, size in overlaps:
                totals[section_index] += size / sum(overlap[2] for overlap in overlaps)
        else:
            totals[
                min(overlaps, key=lambda o: o[1] if rule == "first" else -o[2])[0]
            ] += 1
    return totals, unassigned


@pytest.mark.parametrize("rule", ["first", "largest", "proportional"])
def test_token_allocation_matches_reference_for_random_sections(
    spark, vocabulary, rule
):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    tokenizer.post_processor, tokenizer.encode_special_tokens = None, True
    rng, records = random.Random(0), []
    for n in range(60):
        text = f"{generate_text(n % 9, n)} 日本😀{' ' * 3 * n}international <|endoftext|>\n"
        bounds = (rng.choices(range(-3, len(text) + 3), k=2) for _ in range(n % 5))
        records.append(
            (n, text, [(f"part {i}", *pair) for i, pair in enumerate(bounds)])
        )
    counts_df = count_tokens(
        frame(spark, records, SCHEMA), F.col("parts"), vocabulary, rule
    )
    for row, (_, text, sections) in zip(
        sorted(counts_df.collect()), records, strict=True
    ):
        spans = tokenizer.encode(text, add_special_tokens=False).offsets
        totals, unassigned = reference_token_allocation(spans, sections, rule)
        assert (row.n_tokens, row.n_unassigned) == (len(spans), unassigned)
        assert [entry.n_tokens for entry in row.section_tokens] == pytest.approx(totals)


def test_token_spanning_two_fields_is_counted_once(spark, vocabulary):
    fields_df = frame(
        spark, [("an int", None, "ernational treaty")], "a string, b string, c string"
    )
    concatenated_df = concat_fields(fields_df, "a", "b", "c", separator="")

    def get_section_counts(rule):
        row = count_tokens(concatenated_df, F.col("sections"), vocabulary, rule).first()
        return [tuple(entry) for entry in row.section_tokens]

    assert get_section_counts("first") == [
        ("a", 6, 2.0, 1),
        ("b", 0, 0.0, 0),
        ("c", 17, 1.0, 1),
    ]
    assert get_section_counts("largest") == [
        ("a", 6, 1.0, 1),
        ("b", 0, 0.0, 0),
        ("c", 17, 2.0, 1),
    ]


def test_outline_sections_cover_entire_text(spark):
    docs = create_documents_df(
        spark, enumerate(["One. Two\nthree\nEnd", "no end", "", None])
    )
    bounds_col = F.flatten(
        F.transform(
            outline_sections(), lambda section: F.array(section.start, section.end)
        )
    )
    actual = [bounds for _, bounds in rows(docs.select("doc_id", bounds_col))]
    assert actual == [[0, 5, 5, 15, 15, 18], [0, 6, 6, 6, 6, 6], [0] * 6, [0] * 6]


def test_handles_null_sections_and_long_whitespace_runs(spark, vocabulary):
    records = [
        (1, "a b", None),
        (2, "a b", [None, ("x", None, 1)]),
        (3, " " * 1_500_000 + "a", []),
    ]
    counts_df = count_tokens(frame(spark, records, SCHEMA), F.col("parts"), vocabulary)
    actual = rows(counts_df, "doc_id", "n_unassigned", "section_tokens.n_tokens")
    assert actual == [(1, 2, []), (2, 1, [0.0, 1.0]), (3, 1_500_000, [])]
