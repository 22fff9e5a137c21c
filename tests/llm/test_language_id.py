"""Test document-level and span-level language identification."""

import itertools

import numpy as np
import pytest

from tests.llm.corpus import create_documents_df, generate_text
from tests.support import rows
from ticklab.llm import language_id, ragged

# Synthetic languages. The first two share a script and some syllables.
LANGUAGE_SYLLABLES = {
    "aa": ("ta", "ne", "ro", "mi", "lu", "sha", "the"),
    "bb": ("ta", "ne", "kö", "zü", "pf", "ach", "ung"),
    "cc": ("да", "не", "ро", "ми", "лу"),
    "dd": ("山", "川", "日", "本"),
}


def generate_language_text(lang: str, count: int, seed: int) -> str:
    return generate_text(count, seed, LANGUAGE_SYLLABLES[lang])


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (n, generate_language_text(lang, 100, n), lang)
        for n in range(20)
        for lang in LANGUAGE_SYLLABLES
    ]
    return language_id.train(
        create_documents_df(spark, [*records, (0, "tane", None), (0, "123", "ee")])
    )


def predict_languages(spark, model, *texts):
    return sorted(
        language_id.identify_languages(
            create_documents_df(spark, enumerate(texts)), model
        ).collect()
    )


def test_trains_only_on_labelled_texts_with_letters(model):
    assert sorted(model.languages) == list(LANGUAGE_SYLLABLES)


def test_predicts_language_of_held_out_texts(spark, model):
    records = [
        (n, generate_language_text(lang, 6, 100 + n).upper(), lang)
        for n in range(50)
        for lang in LANGUAGE_SYLLABLES
    ]
    predictions = rows(
        language_id.identify_languages(create_documents_df(spark, records), model),
        "lang",
        "lang_pred",
        "score",
    )
    assert all(
        lang == predicted and 0.9 < score <= 1 for lang, predicted, score in predictions
    )


def test_segments_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_language_text("aa", 40, 1) + " shathe",
        "köpf " + generate_language_text("bb", 12, 2),
        generate_language_text("cc", 1, 3),
    ]
    (prediction,) = predict_languages(spark, model, " 12 -- ".join(parts))
    spans = [
        (span.lang, prediction.text[span.start : span.end]) for span in prediction.spans
    ]
    assert spans == list(zip(("aa", "bb", "cc"), parts))
    letter_counts = [sum(map(str.isalpha, part)) for part in parts]
    assert (prediction.lang_pred, prediction.score) == (
        "aa",
        pytest.approx(letter_counts[0] / sum(letter_counts)),
    )


def test_single_loanword_starts_new_span_only_if_script_differs(spark, model):
    texts = [
        f"{generate_language_text('aa', 9, 1)} {word} {generate_language_text('aa', 9, 2)}"
        for word in ("köpfung", "дане")
    ]
    span_langs = [
        [span.lang for span in row.spans]
        for row in predict_languages(spark, model, *texts)
    ]
    assert span_langs == [["aa"], ["aa", "cc", "aa"]]


def test_text_without_letters_is_undetermined_and_unknown_script_scores_low(
    spark, model
):
    digits, greek = predict_languages(spark, model, "12 + 3 = 15 😀", "αβγ")
    assert (digits.lang_pred, digits.score, digits.spans) == ("und", 0.0, [])
    assert greek.lang_pred in LANGUAGE_SYLLABLES and greek.score < 0.5


@pytest.mark.parametrize("text", [None, " ", "12 --"])
def test_handles_table_without_letters(spark, model, text):
    assert [row.lang_pred for row in predict_languages(spark, model, text)] == ["und"]


def test_viterbi_finds_optimal_path():
    rng, penalty = np.random.default_rng(0), 1.5
    offsets = ragged.offsets_from_lengths(rng.integers(0, 7, 60))
    scores = rng.normal(size=(offsets[-1], 3)) * 2
    states = language_id.viterbi(scores, offsets, penalty)

    def score_path(start, path):
        steps = start + np.arange(len(path))
        return scores[steps, list(path)].sum() - penalty * np.count_nonzero(
            np.diff(path)
        )

    for start, end in itertools.pairwise(offsets):
        best_score = max(
            score_path(start, path)
            for path in itertools.product(range(3), repeat=end - start)
        )
        assert score_path(start, states[start:end]) == pytest.approx(best_score)
