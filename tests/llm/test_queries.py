"""Tests for the predefined corpus queries on the generated tables."""

import hashlib

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import get_vocabulary_path, reference_substring_dedup
from tests.llm.test_neighbours import check_and_compute_recall
from tests.support import assert_same_table, data_dir, rows
from ticklab.llm import queries
from ticklab.llm.__main__ import main


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def docs(folder):
    documents, labels = (
        pd.read_parquet(f"{folder}/{table}.parquet")
        for table in ("documents", "labels")
    )
    return documents.merge(labels, how="left").set_index("doc_id").sort_index()


def to_pandas_by_id(df) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index("doc_id").sort_index()


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.rule_verdicts, queries.RULE_VERDICTS_SQL),
        (queries.near_duplicate_groups, queries.NEAR_DUPLICATE_GROUPS_SQL),
    ],
    ids=["rules", "groups"],
)
def test_query_matches_reference_sql(spark, folder, query, statement):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
    )
    assert_same_table(
        query(spark, folder).toArrow(), pa.table(connection.sql(statement))
    )


def test_standard_policy_keeps_high_quality_documents_that_pass_base_rules(
    spark, folder, docs
):
    verdicts = to_pandas_by_id(queries.rule_verdicts(spark, folder)).join(docs).dropna()
    assert verdicts.kept.equals((verdicts.quality == 1) & ~verdicts.base_failed)


def test_source_mix_approximately_preserves_total_word_count(spark, folder):
    mix = to_pandas_by_id(queries.source_mix(spark, folder))
    assert mix.groupby("source").target.first().sum() == pytest.approx(
        mix["size"].sum()
    )
    assert mix.taken.sum() == pytest.approx(mix["size"].sum(), rel=0.02)


def test_held_out_quality_and_language_accuracy(spark, folder, docs):
    scores = (
        to_pandas_by_id(queries.quality_scores(spark, folder))
        .join(docs)
        .dropna()
        .query("held_out")
    )
    assert (scores.predicted == scores.quality).mean() > 0.95
    languages = (
        to_pandas_by_id(queries.document_languages(spark, folder))
        .join(docs)
        .query("held_out")
    )
    assert (languages.lang_pred == languages.lang).mean() > 0.98


def test_held_out_labels_do_not_leak_into_predictions(spark, folder, docs, tmp_path):
    scores = queries.quality_scores(spark, folder)
    languages = queries.document_languages(spark, folder)
    relabelled = docs.assign(
        quality=docs.quality.mask(to_pandas_by_id(scores).held_out, 1 - docs.quality),
        lang=docs.lang.mask(to_pandas_by_id(languages).held_out, "xx"),
    ).reset_index()
    relabelled.to_parquet(tmp_path / "documents.parquet")
    relabelled.dropna().astype({"quality": "int32"}).to_parquet(
        tmp_path / "labels.parquet"
    )
    assert rows(queries.quality_scores(spark, str(tmp_path))) == rows(scores)
    assert rows(queries.document_languages(spark, str(tmp_path))) == rows(languages)


def test_token_digests_match_reference_tokenizer(spark, folder, docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.WORD_VOCABULARY))
    expected = [
        (
            doc_id,
            len(ids := tokenizer.encode(text, add_special_tokens=False).ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(tokenizer.decode(ids, skip_special_tokens=False).encode()),
        )
        for doc_id, text in docs.text.items()
    ]
    assert rows(queries.token_digests(spark, folder)) == expected


def test_section_token_counts_sum_to_document_total(spark, folder, docs):
    tokenizer = Tokenizer.from_file(get_vocabulary_path("byte_bpe_50k.json"))
    counts = to_pandas_by_id(queries.section_token_counts(spark, folder))
    assert counts.n_tokens.tolist() == [
        len(tokenizer.encode(text).ids) for text in docs.text
    ]
    assert counts.n_tokens.equals(
        counts.lead_tokens + counts.body_tokens + counts.closing_tokens
    )


def test_nearest_embeddings_meet_recall_threshold(spark):
    embeddings = pd.read_parquet(f"{data_dir('sf0.1')}/embeddings.parquet").sort_values(
        "vec_id"
    )
    neighbours = rows(queries.nearest_embeddings(spark, data_dir("sf0.1")))
    assert (
        check_and_compute_recall(
            neighbours, np.stack(embeddings.embedding).astype(float), 50
        )
        >= 0.9
    )


def test_sentence_dedup_removes_sentences_from_duplicate_documents(spark, folder, docs):
    deduped = to_pandas_by_id(queries.without_repeated_sentences(spark, folder))
    duplicates = deduped[docs.text.duplicated() & (docs.n_chars > 400)]
    assert len(duplicates) and (duplicates.n_removed > 0.9 * duplicates.n_bytes).all()
    assert (deduped.text == docs.text).equals(deduped.n_removed == 0)


def test_substring_dedup_matches_reference(spark, folder, docs):
    deduped = to_pandas_by_id(queries.without_repeated_bytes(spark, folder))
    expected = reference_substring_dedup(docs.text.to_dict()).values()
    assert deduped.kept_sha256.tolist() == list(map(sha256, expected))
    assert (deduped.n_bytes - deduped.n_removed).tolist() == list(map(len, expected))


def test_cli_writes_query_result(spark, folder, docs, tmp_path):
    main(["rule_verdicts", folder, str(tmp_path / "verdicts")])
    assert len(pd.read_parquet(tmp_path / "verdicts")) == len(docs)
