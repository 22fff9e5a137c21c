"""Test that every text operator handles edge-case rows, column name collisions and empty input."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_text, get_vocabulary_path
from tests.support import frame, rows
from ticklab.llm import (
    bpe,
    jaccard_join,
    language_id,
    quality_classifier,
    quality_rules,
    queries,
    sentence_dedup,
    suffix_dedup,
    token_counts,
)
from ticklab.llm.measurements import add_text_metrics

TEXT = generate_text(80, 1)
EDGE_CASE_ROWS = [
    (1, TEXT, "xx", "a"),
    (1, TEXT, "xx", "a"),
    (1, generate_text(60, 2), "xx", "b"),
    (2, None, None, None),
    (3, "", "xx", ""),
    (4, " \t\n\r", None, "a"),
    (None, TEXT, "xx", "a"),
    (None, None, None, None),
    (5, TEXT, "yy", None),
    (-(2**63), generate_text(60_000, 3), "xx", "b"),
    (2**63 - 1, "z" * 120_000, "yy", "a"),
]
# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size draw target taken copies epochs weight variant start end spans rest digest root"
    " score predicted n_words failure_bits kept lang_pred n_tokens token_ids n_bytes turn 0 a.b"
).split()


def _train_and_score(docs):
    label_rows = [(1, 1), (2, 0), (None, 1), (3, None)]
    labels_df = frame(docs.sparkSession, label_rows, "doc_id long, quality int")
    return quality_classifier.score(
        add_text_metrics(docs),
        quality_classifier.train(add_text_metrics(docs), labels_df),
    )


def _count_tokens(docs):
    vocabulary = token_counts.RankedVocabulary(
        get_vocabulary_path(queries.BYTE_VOCABULARY)
    )
    return token_counts.count_tokens(docs, token_counts.outline_sections(), vocabulary)


def _encode_and_decode(docs):
    codec = bpe.Codec(get_vocabulary_path(queries.WORD_VOCABULARY))
    return bpe.decode(bpe.encode(docs, codec), codec)


# Each operator and its expected output for document 2, whose text is null.
OPERATORS = {
    "mixing": (queries.weighted_mix, {"size": 0, "taken": 0, "copies": 0}),
    "classifier": (_train_and_score, {"n_words": 0, "predicted": 0}),
    "languages": (
        lambda docs: language_id.identify_languages(docs, language_id.train(docs)),
        {"lang_pred": "und", "score": 0.0, "spans": []},
    ),
    "bpe": (_encode_and_decode, {"token_ids": [], "decoded": ""}),
    "round_trip": (queries.tokenized, {"n_tokens": 0, "packed_ids": b""}),
    "token_counts": (_count_tokens, {"n_tokens": 0, "n_unassigned": 0}),
    "sentences": (
        sentence_dedup.remove_repeats,
        {"text": None, "n_bytes": 0, "spans": []},
    ),
    "rules": (
        lambda docs: quality_rules.apply_policy(quality_rules.evaluate_rules(docs)),
        {"n_words": 0, "kept": False},
    ),
    "suffixes": (
        suffix_dedup.remove_repeats,
        {"text": None, "n_bytes": 0, "spans": []},
    ),
}


@pytest.fixture
def odd(spark):
    return create_documents_df(spark, EDGE_CASE_ROWS).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_all_rows_and_columns(odd, name):
    operator, expected_for_null = OPERATORS[name]
    result = operator(odd).toArrow()
    assert len(set(result.column_names)) == result.num_columns
    assert result.column_names[: len(odd.columns)] == odd.columns
    assert Counter(result["doc_id"].to_pylist()) == Counter(
        row[0] for row in EDGE_CASE_ROWS
    )
    for passthrough_column in ("row", "key", "variant", "start", "rest", "0", "a.b"):
        assert set(result[passthrough_column].to_pylist()) == {"mine"}
    (null_text_row,) = (row for row in result.to_pylist() if row["doc_id"] == 2)
    assert {
        column: null_text_row[column] for column in expected_for_null
    } == expected_for_null


@pytest.mark.parametrize("name", OPERATORS)
@pytest.mark.parametrize(
    "texts", [[], [(2, None), (3, "")]], ids=["no rows", "no words"]
)
def test_handles_tables_without_words(spark, name, texts):
    operator, _ = OPERATORS[name]
    assert len(operator(create_documents_df(spark, texts)).collect()) == len(texts)


@pytest.mark.parametrize("module", [sentence_dedup, suffix_dedup])
def test_removes_duplicate_text_only_from_larger_ids(odd, module):
    duplicates_df = module.remove_repeats(odd).where(
        F.col("n_bytes") == len(TEXT.encode())
    )
    assert rows(duplicates_df, "doc_id", "text") == [
        (None, TEXT),
        (1, TEXT),
        (1, TEXT),
        (5, ""),
    ]


def test_near_duplicate_groups_on_edge_case_rows(odd):
    assert rows(jaccard_join.near_duplicate_groups(odd)) == [
        (None, 0, None),
        (None, 76, None),
        (-(2**63), 59_996, -(2**63)),
        (1, 56, 1),
        (1, 76, 1),
        (1, 76, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 76, 1),
        (2**63 - 1, 1, 2**63 - 1),
    ]


def test_drops_near_duplicates_and_exact_duplicate_rows(odd):
    deduped_df = jaccard_join.drop_near_duplicates(odd)
    assert deduped_df.columns == odd.columns
    ids = [doc_id for (doc_id,) in rows(deduped_df, "doc_id")]
    assert ids == [None, None, -(2**63), 1, 1, 2, 3, 4, 2**63 - 1]


def test_empty_table_has_no_near_duplicate_groups(spark):
    assert not jaccard_join.near_duplicate_groups(
        create_documents_df(spark, [])
    ).collect()


def test_invalid_utf8_counts_as_replacement_character(spark):
    # The text deliberately contains an invalid UTF-8 byte (0xFF).
    malformed_df = spark.sql("SELECT 1L AS doc_id, string(X'61FF622063') AS text")
    assert rows(add_text_metrics(malformed_df), "n_words", "word_chars") == [(2, 4)]
