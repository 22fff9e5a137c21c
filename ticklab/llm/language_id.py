"""Span-level language identification.

A word's scripts determine its candidate languages, which are scored by its character n-grams. The
Viterbi algorithm then labels the words with a penalty for every language switch, so that a quoted
sentence becomes its own span but a single loanword does not.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklab.llm import ragged
from ticklab.llm.frames import (
    slice_batches,
    apply_sliced_udf,
    materialize,
    broadcast_model,
    sanitized_text,
    with_struct_fields,
)
from ticklab.llm.scripts import N_SCRIPTS, NO_LETTER, script_of
from ticklab.llm.words import Words

UNDETERMINED = "und"

MAX_LANGUAGES = 512
"""Maximum number of labels accepted in training. Limits the broadcast model to 256 MB."""

_MAX_NGRAM_ORDER = 4
_BUCKET_BITS = 17
_NUM_BUCKETS = 1 << _BUCKET_BITS
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
# Probability mass spread uniformly over the buckets, to cover n-grams unseen for a language.
_SMOOTHING = 0.01
# A language uses a script if more than this fraction of its letters are in that script.
_MIN_SCRIPT_FRACTION = 0.01
# Maximum penalty, in nats, that one word can give a language that uses its script.
_WORD_EVIDENCE = 8.0
# Limit on text bytes times languages per slice, which bounds the size of the score matrix.
_SLICE_CELLS = 16 << 20

_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang:string,start:bigint,end:bigint>>"


class _VocabularyChars:
    """The lowercased characters of a vocabulary, with each word padded by a space on both sides."""

    def __init__(self, vocabulary: pa.Array) -> None:
        padded = pc.binary_join_element_wise(" ", pc.utf8_lower(vocabulary), " ", "")
        code_points, self.offsets = ragged.code_points(padded)
        self.word = ragged.segment_ids(self.offsets)
        self.script = ragged.classify_code_points(code_points, script_of)
        self.points = np.where(self.script == NO_LETTER, 0, code_points)

    def letters_by_script(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the scripts that occur and a word-by-script matrix of letter counts."""
        scripts = np.flatnonzero(np.bincount(self.script)[:N_SCRIPTS])
        letter_counts = np.zeros((len(self.offsets) - 1, len(scripts)), np.int64)
        for column, script in enumerate(scripts):
            letter_counts[:, column] = ragged.segment_sums(
                self.script == script, self.offsets
            )
        return scripts, letter_counts

    def grams(self) -> Iterator[np.ndarray]:
        """For each n-gram order, yield the hash bucket at each character, or ``_NUM_BUCKETS`` if none."""
        n_chars = len(self.points)
        remaining_chars = self.offsets[1:][self.word] - np.arange(n_chars)
        code_points = np.pad(self.points, (0, _MAX_NGRAM_ORDER))
        hashes = np.ones(n_chars, np.uint32)
        has_letter = np.zeros(n_chars, bool)
        for step in range(_MAX_NGRAM_ORDER):
            next_chars = code_points[step : step + n_chars]
            has_letter |= next_chars != 0
            hashes = ((hashes ^ (hashes >> 15)) + next_chars) * _GOLDEN_RATIO
            yield np.where(
                has_letter & (remaining_chars > step),
                hashes >> (32 - _BUCKET_BITS),
                _NUM_BUCKETS,
            )


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model for ``languages``, which are ordered most frequent first.

    Both matrices have a column per language. ``log_chances`` has a row of log probabilities per
    n-gram bucket plus a final row of zeros. ``writes`` has a row per script, flagging the languages
    that use it.
    """

    languages: tuple[str, ...]
    log_chances: np.ndarray
    writes: np.ndarray

    def word_scores(
        self, vocabulary: pa.Array, excluded_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's log-likelihood per language, relative to the best, and its letter count.

        Only the languages whose scripts cover the most letters of a word are candidates; the others
        get ``excluded_score``.
        """
        vocab_chars = _VocabularyChars(vocabulary)
        scripts, letter_counts = vocab_chars.letters_by_script()
        script_coverage = letter_counts @ self.writes[scripts]
        is_candidate = script_coverage == script_coverage.max(axis=1, keepdims=True)
        char_scores = sum(
            self.log_chances.take(buckets, axis=0) for buckets in vocab_chars.grams()
        )
        scores = (
            np.add.reduceat(char_scores, vocab_chars.offsets[:-1]) / _MAX_NGRAM_ORDER
        )
        scores -= scores.max(axis=1, keepdims=True, where=is_candidate, initial=-np.inf)
        return np.where(
            is_candidate, scores.clip(-_WORD_EVIDENCE), excluded_score
        ), letter_counts.sum(axis=1)


def _count_features(texts: pa.Array) -> np.ndarray:
    """Return the n-gram count per hash bucket, followed by the letter count per script."""
    words = Words.of(texts)
    vocab_chars = _VocabularyChars(words.vocabulary)
    word_counts = np.bincount(words.codes).astype(float)
    feature_counts = np.zeros(_NUM_BUCKETS + N_SCRIPTS)
    weights = word_counts[vocab_chars.word]
    for buckets in vocab_chars.grams():
        feature_counts[:_NUM_BUCKETS] += np.bincount(buckets, weights, _NUM_BUCKETS)[
            :_NUM_BUCKETS
        ]
    scripts, letter_counts = vocab_chars.letters_by_script()
    feature_counts[_NUM_BUCKETS + scripts] = word_counts @ letter_counts
    return feature_counts


def _count_features_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            feature_counts = sum(
                _count_features(chunk["text"])
                for chunk in slice_batches(iter([lang_batch]), "text")
            )
            feature_ids = np.flatnonzero(feature_counts)
            columns = {
                "lang": pa.repeat(lang, len(feature_ids)),
                "slot": feature_ids,
                "n": feature_counts[feature_ids],
            }
            yield pa.record_batch(columns)


def train(docs: DataFrame) -> LanguageModel:
    """Train a model on the n-gram and script counts of all texts with a non-null ``lang``.

    Counts are pre-aggregated within tasks, so a language with most of the rows costs no more shuffle
    than any other. A language is included only if its texts contain a letter.
    """
    labelled_docs = docs.where("lang IS NOT NULL").select(
        "lang", sanitized_text().alias("text")
    )
    partial_counts = labelled_docs.mapInArrow(
        _count_features_by_language, "lang string, slot bigint, n double"
    )
    profiles = materialize(
        partial_counts.groupBy("lang", "slot")
        .agg(F.sum("n").alias("n"))
        .groupBy("lang")
        .agg(
            F.sum("n").alias("total"),
            F.collect_list(F.struct("slot", "n")).alias("counts"),
        )
    )
    if profiles.rows > MAX_LANGUAGES:
        raise ValueError(f"lang has {profiles.rows} values, more than {MAX_LANGUAGES}")
    table = profiles.frame.toArrow().sort_by(
        [("total", "descending"), ("lang", "ascending")]
    )
    log_probs = np.zeros((_NUM_BUCKETS + 1, profiles.rows), np.float32)
    uses_script = np.zeros((N_SCRIPTS, profiles.rows), bool)
    for column, sparse_counts in enumerate(table["counts"]):
        feature_counts = np.bincount(
            *sparse_counts.values.flatten(), minlength=_NUM_BUCKETS + N_SCRIPTS
        )
        ngram_counts, letter_counts = np.split(feature_counts, [_NUM_BUCKETS])
        probs = (
            1 - _SMOOTHING
        ) * ngram_counts / ngram_counts.sum() + _SMOOTHING / _NUM_BUCKETS
        log_probs[:_NUM_BUCKETS, column] = np.log(probs)
        uses_script[:, column] = (
            letter_counts > _MIN_SCRIPT_FRACTION * letter_counts.sum()
        )
    return LanguageModel(tuple(table["lang"].to_pylist()), log_probs, uses_script)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Return the state per row that maximises each sequence's score minus ``penalty`` per switch.

    States are the columns of ``scores``. All sequences are decoded together, one step at a time.
    Ties prefer staying in the same state and, at the last step, the lowest state index.
    """
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    starts = offsets[longest_first]
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    trellis = np.empty_like(scores)
    path_scores = np.zeros((len(starts), scores.shape[1]), scores.dtype)
    for step, n_active in enumerate(active_counts.tolist()):
        rows = starts[:n_active] + step
        path_scores = np.maximum(path_scores[:n_active], -penalty) + scores.take(
            rows, axis=0
        )
        path_scores -= path_scores.max(axis=1, keepdims=True)
        trellis[rows] = path_scores

    path = trellis.argmax(axis=1)
    keeps_state = trellis >= -penalty
    for step in range(len(active_counts) - 1, 0, -1):
        rows = starts[: active_counts[step]] + (step - 1)
        next_states = path[rows + 1]
        path[rows] = np.where(keeps_state[rows, next_states], next_states, path[rows])
    return path


def _build_language_spans(
    words: Words, word_indices: np.ndarray, path: np.ndarray, labels: pa.Array
) -> pa.ListArray:
    """Merge same-language runs of the words at ``word_indices`` into character spans per text."""
    text_ids = ragged.segment_ids(words.offsets)[word_indices]
    run_offsets = ragged.run_offsets(text_ids, path)
    first = run_offsets[:-1]
    last = run_offsets[1:] - 1
    byte_offsets = (
        words.text_offsets[text_ids[first]],
        words.starts[word_indices[first]],
        words.ends[word_indices[last]],
    )
    text_start, start, end = ragged.character_positions(
        words.data, np.stack(byte_offsets)
    )
    spans = ragged.to_structs(
        lang=labels.take(path[first]), start=start - text_start, end=end - text_start
    )
    return ragged.to_lists(spans, np.searchsorted(word_indices[first], words.offsets))


def _identify_batch(
    texts: pa.Array, model: LanguageModel, penalty: float
) -> pa.StructArray:
    words = Words.of(texts)
    n_languages = len(model.languages)
    # Switching out of an excluded language and back must cost less than staying in it.
    vocab_scores, letter_counts = model.word_scores(
        words.vocabulary, -2 * penalty - _WORD_EVIDENCE
    )
    word_indices = np.flatnonzero(letter_counts[words.codes])
    codes = words.codes[word_indices]
    offsets = np.searchsorted(word_indices, words.offsets)
    scores = vocab_scores.take(codes, axis=0)
    text_ids = ragged.segment_ids(offsets)
    path = viterbi(scores, offsets, penalty)

    letters_by_lang = np.bincount(
        text_ids * n_languages + path, letter_counts[codes], len(texts) * n_languages
    )
    letters_by_lang = letters_by_lang.reshape(-1, n_languages)
    dominant_lang = letters_by_lang.argmax(axis=1)
    has_letter = np.diff(offsets) > 0
    scores[path != dominant_lang[text_ids]] = 0
    log_likelihoods = np.add.reduceat(scores, offsets[:-1][has_letter], dtype=float)
    posterior = 1 / np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    ).sum(axis=1)
    confidence = np.zeros(len(texts))
    confidence[has_letter] = (
        posterior
        * letters_by_lang[has_letter].max(axis=1)
        / letters_by_lang[has_letter].sum(axis=1)
    )

    labels = pa.array([*model.languages, UNDETERMINED])
    predictions = labels.take(np.where(has_letter, dominant_lang, n_languages))
    return ragged.to_structs(
        lang_pred=predictions,
        score=confidence,
        spans=_build_language_spans(words, word_indices, path, labels),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add ``spans``, ``lang_pred`` and ``score``, computed from the text alone without a shuffle.

    Each span has a ``lang`` and a character range from ``start`` to ``end`` (exclusive).
    ``lang_pred`` is the language whose spans contain the most letters, with ties going to the more
    frequent one in training. ``score`` is its fraction of the letters times the probability that
    those spans are in that language.

    A text that is null or has no letters gets ``und``, score 0 and no spans, as does every text if
    the model has no languages. Rows are processed independently, so duplicate rows and null ids need
    no special handling. Existing output columns are overwritten, and empty input gives an empty result.
    """
    if not model.languages:
        default_result = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
        return with_struct_fields(
            docs, default_result.cast(f"struct<{_RESULT_SCHEMA}>")
        )
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        return _identify_batch(texts, model_broadcast.value, switch_penalty)

    max_slice_bytes = _SLICE_CELLS // max(4, len(model.languages))
    return with_struct_fields(
        docs,
        apply_sliced_udf(
            predict_batch, _RESULT_SCHEMA, sanitized_text(), limit=max_slice_bytes
        ),
    )
