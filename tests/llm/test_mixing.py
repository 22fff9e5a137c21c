"""Test water-filling allocation of per-source targets and the sampling that meets them."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df
from tests.support import approx_rows, frame, rows
from ticklab.llm import mixing, queries


def test_water_fill_redistributes_excess_until_no_source_exceeds_cap(spark):
    records = [
        ("a", 10, 5.0),
        ("b", 150, 3.0),
        ("c", 840, 1.0),
        ("d", 0, 2.0),
        ("e", 50, 0.0),
    ]
    sources_df = frame(
        spark, records, "source string, source_size bigint, weight double"
    )

    def compute_targets(budget):
        return [
            t
            for _, t in rows(
                mixing.water_fill(sources_df, budget, 3), "source", "target"
            )
        ]

    assert compute_targets(1000.0) == pytest.approx([30, 450, 520, 0, 0])
    assert compute_targets(45.0) == pytest.approx([25, 15, 5, 0, 0])
    assert compute_targets(1e6) == [30, 450, 2520, 0, 0]


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    sources = rng.choices(["big", "Small", "é", None], [90, 1, 5, 4], k=12_000)
    records = [
        (n, "w " * rng.randint(0, 20), None, source) for n, source in enumerate(sources)
    ]
    return create_documents_df(spark, records)


def test_each_source_is_within_half_a_document_of_target(corpus, either_size):
    plan_pdf = queries.weighted_mix(corpus).toPandas()
    by_source = plan_pdf.fillna({"source": "none"}).groupby("source")
    sizes = by_source["size"].sum()
    targets = by_source["target"].first()
    assert by_source["source_size"].first().equals(sizes)
    remaining_budget = sizes.sum() - 3 * (sizes["Small"] + sizes["é"] + sizes["none"])
    assert targets.to_dict() == pytest.approx(
        (3 * sizes).to_dict() | {"big": remaining_budget}
    )
    assert (by_source["taken"].sum() - targets).abs().max() <= 10
    assert (plan_pdf["taken"] == plan_pdf["copies"] * plan_pdf["size"]).all()
    nonempty_pdf = plan_pdf[plan_pdf["size"] > 0]
    assert set(nonempty_pdf[nonempty_pdf["source"] == "big"]["copies"]) == {0, 1}
    assert set(nonempty_pdf[nonempty_pdf["source"] != "big"]["copies"]) == {3}


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = create_documents_df(
        spark, [(n, "w " * 13, None, s) for n, s in enumerate(["b", None, "a", "Z"])]
    )
    targets = rows(queries.weighted_mix(docs), "source", "target")
    assert targets == approx_rows([(None, 20.0), ("Z", 20.0), ("a", 8.0), ("b", 4.0)])


def test_sample_depends_on_seed_but_not_partitioning(spark, corpus):
    weights_df = frame(
        spark, [("big", 1.0), ("é", None)], "source string, weight double"
    )

    def sample_mix(docs, seed):
        plan_df = mixing.plan_mix(
            docs, weights_df, mixing.word_count(), 1.5, max_epochs=2, seed=seed
        )
        return rows(mixing.repeat(plan_df), "source", "epoch", "doc_id")

    baseline = sample_mix(corpus, 1)
    assert {(source, epoch) for source, epoch, _ in baseline} == {
        ("big", 1),
        ("big", 2),
    }
    assert baseline == sample_mix(corpus.repartition(7, F.col("text")), 1)
    assert baseline != sample_mix(corpus, 2)
