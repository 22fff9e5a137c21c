"""Predefined queries that run each operator with production settings on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding). Vocabulary files are read from ``TOKENIZER_DIR``.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticklab.llm import (
    bpe,
    jaccard_join,
    language_id,
    mixing,
    neighbours,
    quality_classifier,
    quality_rules,
    sentence_dedup,
    suffix_dedup,
    token_counts,
)
from ticklab.llm.frames import materialize
from ticklab.llm.measurements import add_text_metrics
from ticklab.llm.words import WORD_PATTERN
from ticklab.operators.series import with_exclusive_prefix_sum

WEIGHT_CYCLE = (5, 2, 1)
WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"

_REMOVAL_COUNT_COLUMNS = (
    "doc_id",
    "n_bytes",
    "n_removed",
    "bigint(size(spans)) AS n_spans",
)


def _table(spark: SparkSession, data_dir: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_path(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether ``doc_id`` hashes to the given fold. A null id belongs to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a data mix with the same word count as ``docs``, capped at three epochs per source.

    ``WEIGHT_CYCLE`` is assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = docs.selectExpr(
        "0 AS series", "source IS NULL AS last", "source"
    ).distinct()
    numbered = with_exclusive_prefix_sum(
        sources, ["series"], ["last", "source"], F.lit(1), "turn"
    )
    weight = F.get(
        F.lit(list(WEIGHT_CYCLE)), (F.col("turn") % len(WEIGHT_CYCLE)).cast("int")
    )
    weights = numbered.withColumn("weight", weight)
    return mixing.plan_mix(
        docs, weights, mixing.word_count(), budget_share=1.0, max_epochs=3
    )


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode with the word-level vocabulary, and add a SHA-256 digest of each result."""
    codec = bpe.Codec(_vocabulary_path(WORD_VOCABULARY, tokenizer_dir))
    digests = {
        "ids_sha256": F.sha2("packed_ids", 256),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return bpe.round_trip(docs, codec).withColumns(digests)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the weighted mix, including repeats."""
    mix_plan = weighted_mix(_table(spark, data_dir).select("doc_id", "text", "source"))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a quarter of the labels from training."""
    held_out = _in_fold(2, 4)
    metrics_df = materialize(
        add_text_metrics(_table(spark, data_dir).select("doc_id", "text")).drop("text")
    ).frame
    model = quality_classifier.train(
        metrics_df, _table(spark, data_dir, "labels").where(~held_out)
    )
    scored = quality_classifier.score(metrics_df, model, threshold=0.7)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out a third from training."""
    docs = _table(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = language_id.train(docs.where(~held_out))
    predictions = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    tokenized_df = tokenized(
        _table(spark, data_dir).select("doc_id", "text"), tokenizer_dir
    )
    return tokenized_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def section_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and, by largest overlap, in its first sentence, body and last line."""
    vocabulary = token_counts.RankedVocabulary(
        _vocabulary_path(BYTE_VOCABULARY, tokenizer_dir)
    )
    docs = _table(spark, data_dir).select("doc_id", "text")
    counts_df = token_counts.count_tokens(
        docs, token_counts.outline_sections(), vocabulary, "largest"
    )
    return counts_df.selectExpr(
        "doc_id",
        "n_tokens",
        "bigint(section_tokens[0].n_tokens) AS lead_tokens",
        "bigint(section_tokens[1].n_tokens) AS body_tokens",
        "bigint(section_tokens[2].n_tokens) AS closing_tokens",
        "section_tokens[1].n_crossing AS body_crossing_tokens",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main metrics, failure bitmask and outcome under the standard policy."""
    rule_results = quality_rules.evaluate_rules(
        _table(spark, data_dir).select("doc_id", "text")
    )
    return quality_rules.apply_policy(
        rule_results, quality_rules.STANDARD_POLICY
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.BASE_POLICY.keeps()).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


_FAILURE_BITS_SQL = " + ".join(
    f"({condition})::BIGINT * {quality_rules.RULE_BITS[name]}"
    for name, condition in quality_rules.RULES.items()
)

RULE_VERDICTS_SQL = rf"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, t, regexp_extract_all(t, '{WORD_PATTERN}') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '{WORD_PATTERN}')] AS lines
    FROM (SELECT doc_id, coalesce(text, '') AS t FROM documents)),
repeats AS (
    SELECT row_no, place
    FROM (SELECT row_no, unnest(range(len(w) - 2)) AS place, unnest(w[:-3]) AS a,
                 unnest(w[2:-2]) AS b, unnest(w[3:]) AS c FROM split WHERE len(w) > 2)
    QUALIFY count(*) OVER (PARTITION BY row_no, a, b, c) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeats, range(3) s(step) GROUP BY ALL),
measured AS (
    SELECT doc_id, len(w) AS n_words, len(regexp_extract_all(t, '{WORD_PATTERN}?')) AS word_chars,
           len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) AS n_lines,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
           len([x FOR x IN w IF regexp_matches(x, '\pL')]) AS n_letter_words,
           len([x FOR x IN w IF len(regexp_extract_all(x, '\pL')) IN (1, 2, 3)]) AS n_short_words,
           len(regexp_extract_all(t, '\pL')) AS n_letters,
           len(regexp_extract_all(t, '\p{{Lu}}')) AS n_capitals,
           len(regexp_extract_all(t, '\p{{Nd}}')) AS n_digits,
           len(regexp_extract_all(t, '[.?]')) AS n_stops,
           len(regexp_extract_all(t, '!')) AS n_exclamations
    FROM split LEFT JOIN covered USING (row_no))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, bits % 64 = 0 AS kept,
       bits AS failure_bits, 2 AS policy_version
FROM (SELECT *, {_FAILURE_BITS_SQL} AS bits FROM measured)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, data_dir))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(lowered, '{WORD_PATTERN}') AS w
    FROM (SELECT *, translate(text, '{ascii_uppercase}', '{ascii_lowercase}') AS lowered
          FROM documents)),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(2, len(w) - 3))]) s
    FROM split WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (s) GROUP BY ALL)
    JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
    WHERE 100 * shared >= 80 * (x.n + y.n - shared)),
reach AS (SELECT a AS doc_id, b FROM links
          UNION SELECT doc_id, links.b FROM reach JOIN links ON reach.b = links.a)
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(min(b), doc_id) AS component_id
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours by cosine for each row whose id is divisible by 50."""
    embeddings = _table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0)


def without_repeated_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-sentence spans; return the remaining text and the number of bytes removed."""
    cleaned = sentence_dedup.remove_repeats(
        _table(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.selectExpr(*_REMOVAL_COUNT_COLUMNS, "text")


def without_repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier texts; return removal counts and the result's digest."""
    docs = _table(spark, data_dir).select("doc_id", "text")
    cleaned = suffix_dedup.remove_repeats(docs, window=50, whole_characters=False)
    return cleaned.selectExpr(
        *_REMOVAL_COUNT_COLUMNS, "sha2(coalesce(text, X''), 256) AS kept_sha256"
    )
