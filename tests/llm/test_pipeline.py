"""Tests for the corpus pipeline stages, individually and end to end."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import create_documents_df, generate_text, get_vocabulary_path
from tests.llm.test_odd_rows import CONFLICTING_COLUMNS, EDGE_CASE_ROWS
from tests.support import rows
from ticklab.llm.queries import WORD_VOCABULARY

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_all_stages(spark, tmp_path):
    passage = f"[{generate_text(60, 9)}]"
    unique_text = generate_text(64, 4)
    texts = {
        1: generate_text(100, 1) + passage,
        2: generate_text(100, 1) + passage + " more",
        3: "too short",
        4: passage + unique_text,
        **{n: generate_text(80, n) for n in range(10, 30)},
    }
    records = [(n, text, "xx", "a" if n < 10 else "b") for n, text in texts.items()]
    create_documents_df(spark, records).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    encoded = rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "packed_ids")

    copy_counts = Counter(doc_id for doc_id, _ in encoded)
    assert [copy_counts[n] for n in (1, 2, 3, 4)] == [3, 0, 0, 3]
    assert sum(copy_counts[n] for n in range(10, 30)) == round(
        (1600 - 2 * (159 + 64)) / 80
    )
    tokenizer = Tokenizer.from_file(get_vocabulary_path(WORD_VOCABULARY))
    expected_texts = texts | {4: unique_text}
    for doc_id, packed_ids in encoded:
        assert (
            np.frombuffer(packed_ids, "<u4").tolist()
            == tokenizer.encode(expected_texts[doc_id]).ids
        )


@pytest.mark.parametrize(
    ("name", "small_ids"),
    [
        ("quality_rules", [1, 1, 1, 5]),
        ("jaccard_join", [1, 1, 2, 3, 4]),
        ("suffix_array_dedup", [1, 1, 1, 2, 3, 4]),
        ("source_mixing", [1, 1, 1, 1, 1, 1, 5, 5, 5]),
        ("bpe_encoding", [1, 1, 1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, name, small_ids):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    result = STAGES[name](
        spark, docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine"))), ""
    )
    assert name == "bpe_encoding" or result.dtypes == docs.dtypes
    if name == "source_mixing":
        result = result.where("source IS DISTINCT FROM 'b'")
    assert [n for (n,) in rows(result, "doc_id") if n in range(9)] == small_ids


def test_empty_input_produces_empty_output(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert "packed_ids" in result.columns and not result.collect()
