"""Tests for text metrics, quality rules and the quality classifier."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import create_documents_df, generate_text, generate_words
from tests.support import rows
from ticklab.llm import additive_model, quality_classifier, quality_rules
from ticklab.llm.additive_model import BoostingConfig
from ticklab.llm.measurements import add_text_metrics
from ticklab.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    Policy,
)
from ticklab.llm.words import WORD_PATTERN


def reference_text_metrics(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, gram in enumerate(trigrams)
        if counts[gram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(0)
    alphabet = "abé😀#<  \n\n\t\r\x0b\xa0\x1c"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(400)]
    texts += ["a a a a", "a a a", "x y z x y z", "a\na\n\n \n \na\r\n"]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = rows(
        add_text_metrics(create_documents_df(spark, enumerate(texts))), *columns
    )
    assert actual == [
        (doc_id, *reference_text_metrics(text)) for doc_id, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def ledger(spark):
    # All texts except the first two deliberately violate at least one rule.
    texts = [
        generate_text(50, 0),
        " ".join(generate_words(25, 1) * 2 + [generate_text(50, 2)]),
        generate_text(49, 0),
        " ".join(generate_words(26, 1) * 2 + [generate_text(48, 2)]),
        generate_text(60, 3).replace(" ", "## "),
        generate_text(60, 4).upper(),
        generate_text(60, 5).upper().replace(" ", "## "),
        "\n".join([generate_text(70, 6), "home", "home", "home"]),
    ]
    return (
        quality_rules.evaluate_rules(create_documents_df(spark, enumerate(texts)))
        .drop("text")
        .cache()
    )


def test_each_rule_sets_its_failure_bit_and_boundary_values_pass(ledger):
    failed_rules = [
        {name for name, bit in RULE_BITS.items() if bits & bit}
        for _, bits in rows(ledger, "doc_id", "failure_bits")
    ]
    assert failed_rules == [
        set(),
        set(),
        {"too_short"},
        {"repetitive"},
        {"symbol_heavy"},
        {"shouting"},
        {"symbol_heavy", "shouting"},
        {"duplicate_lines"},
    ]


def test_policies_apply_without_text_column(ledger):
    def get_accepted_rows(policy):
        accepted_df = quality_rules.apply_policy(ledger, policy).where("kept")
        return rows(accepted_df, "doc_id", "policy_version")

    assert get_accepted_rows(BASE_POLICY) == [
        (doc_id, 1) for doc_id in (0, 1, 4, 5, 6, 7)
    ]
    assert get_accepted_rows(STANDARD_POLICY) == [(0, 2), (1, 2), (7, 2)]
    assert get_accepted_rows(STRICT_POLICY) == [(0, 3), (1, 3)]
    changes = rows(quality_rules.compare_policies(ledger, BASE_POLICY, STANDARD_POLICY))
    assert changes == [
        (False, False, 2, 149),
        (True, False, 3, 180),
        (True, True, 3, 223),
    ]
    with pytest.raises(ValueError, match="no such rules"):
        Policy(9, ("too_long",))


def test_ablations_count_marginal_effect_of_each_rule(ledger):
    effects = {
        rule: stats for rule, *stats in rows(quality_rules.compute_ablations(ledger))
    }
    assert effects["symbol_heavy"] == effects["shouting"] == [True, 2, 1, 60]
    assert effects["too_short"] == [True, 1, 1, 49]
    assert effects["duplicate_lines"] == [False, 1, 1, 73]
    assert effects["digit_heavy"] == [False, 0, 0, 0]


def test_policy_filter_evaluates_metrics_udf_once(spark):
    accepted_df = quality_rules.evaluate_rules(
        create_documents_df(spark, [(1, "a")])
    ).where(STANDARD_POLICY.keeps())
    assert (
        accepted_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )


def test_pairwise_terms_learn_xor_interaction():
    features = np.random.default_rng(0).normal(size=(6000, 4))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(model):
        return np.mean((model.probabilities(features[4000:]) > 0.5) == labels[4000:])

    pairwise_model = additive_model.fit(
        features[:4000], labels[:4000], BoostingConfig(pairs=1)
    )
    assert pairwise_model.terms[-1].features == (1, 3)
    assert compute_accuracy(pairwise_model) > 0.95
    assert (
        compute_accuracy(
            additive_model.fit(features[:4000], labels[:4000], BoostingConfig(pairs=0))
        )
        < 0.6
    )


def test_probabilities_are_calibrated_with_noisy_labels():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 3))
    true_probs = 1 / (1 + np.exp(-2 * np.sin(2 * features[:, 0]) - features[:, 1]))
    model = additive_model.fit(
        features, (rng.random(len(true_probs)) < true_probs).astype(float)
    )
    assert np.abs(model.probabilities(features) - true_probs).mean() < 0.03


def test_classifier_trained_on_bounded_sample_predicts_held_out_quality(spark):
    # Every third text is deliberately corrupted in one of three ways.
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:40] * 15,
    ]
    texts = [generate_text(60 + n % 90, n) for n in range(900)]
    texts[::3] = [corruptions[n % 3](text) for n, text in enumerate(texts[::3])]
    metrics_df = add_text_metrics(create_documents_df(spark, enumerate(texts))).cache()
    labels = spark.range(600).selectExpr("id AS doc_id", "int(id % 3 > 0) AS quality")
    model = quality_classifier.train(metrics_df, labels.union(labels), sample_rows=250)
    held_out_df = quality_classifier.score(metrics_df, model).where("doc_id >= 600")
    assert (
        held_out_df.agg(F.avg(F.expr("int(predicted = int(doc_id % 3 > 0))"))).first()[
            0
        ]
        > 0.98
    )

    no_labels_model = quality_classifier.train(metrics_df, labels.limit(0))
    assert rows(
        quality_classifier.score(metrics_df, no_labels_model).select("score").distinct()
    ) == [(0.5,)]
