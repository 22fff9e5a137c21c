"""Heuristic quality rules, with each document's failures recorded in a bitmask.

``evaluate_rules`` scans the text once. Its results can be stored without the text and used to apply
policies, run rule ablations and compare policies with bitwise operations.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticklab.llm.measurements import add_text_metrics

RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbol_heavy": "100 * n_symbols > 25 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_capitals > 60 * n_letters",
    "odd_word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "digit_heavy": "100 * n_digits > 30 * word_chars",
    "no_function_words": "100 * n_short_words < 2 * n_words",
    "no_sentences": "n_stops + n_exclamations = 0",
}
"""Failure condition per rule. Order sets the bit positions in stored results, so only append."""

RULE_BITS = {name: 1 << position for position, name in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules. A document is kept if it passes all of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self) -> None:
        if unknown := set(self.rules) - set(RULES):
            raise ValueError(f"no such rules: {sorted(unknown)}")

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to the rules this policy enforces."""
        return F.col("failure_bits").bitwiseAND(
            sum(RULE_BITS[name] for name in set(self.rules))
        )

    def keeps(self) -> Column:
        """Return a predicate that is true for rows that pass this policy."""
        return self.violations() == 0


BASE_POLICY = Policy(1, ("too_short", "repetitive"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "few_letter_words",
        "shouting",
        "odd_word_length",
    ),
)
STRICT_POLICY = Policy(
    3,
    (
        *STANDARD_POLICY.rules,
        "duplicate_lines",
        "digit_heavy",
        "no_function_words",
        "no_sentences",
    ),
)


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """Add text metrics and ``failure_bits``, a bitmask of the rules each document fails.

    Rows are evaluated independently, so duplicates and null ids need no special handling. Null or
    empty text has all-zero metrics and fails ``too_short``. A value exactly at a threshold passes.
    Existing output columns are overwritten, and empty input gives empty output.
    """
    bits = (
        F.expr(condition).cast("bigint") * RULE_BITS[name]
        for name, condition in RULES.items()
    )
    return add_text_metrics(docs).withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits)
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and ``policy_version`` to the output of ``evaluate_rules``."""
    return rule_results.withColumns(
        {"kept": policy.keeps(), "policy_version": F.lit(policy.version)}
    )


def _aggregate_failure_patterns(rule_results: DataFrame, *by: str) -> DataFrame:
    """Count documents and words, grouped by the ``by`` columns and ``failure_bits``."""
    return rule_results.groupBy(*by, "failure_bits").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )


def compute_ablations(
    rule_results: DataFrame, policy: Policy = STANDARD_POLICY, *by: str
) -> DataFrame:
    """Measure the impact of each rule, overall or grouped by the ``by`` columns.

    ``n_failed`` counts documents that fail the rule. ``n_decided`` and ``words_decided`` count the
    documents and words whose outcome flips if the rule is removed (or added, if not ``enforced``).
    """
    rules = F.array(
        *(
            F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("bigint").alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    fails_rule = F.col("failure_bits").bitwiseAND(F.col("bit")) != 0
    is_sole_failure = fails_rule & (
        policy.violations().bitwiseAND(F.bitwise_not("bit")) == 0
    )
    return (
        _aggregate_failure_patterns(rule_results, *by)
        .select("*", F.inline(rules))
        .groupBy(*by, "rule", F.col("rule").isin(*policy.rules).alias("enforced"))
        .agg(
            F.sum(fails_rule.cast("int") * F.col("n_docs")).alias("n_failed"),
            F.sum(is_sole_failure.cast("int") * F.col("n_docs")).alias("n_decided"),
            F.sum(is_sole_failure.cast("int") * F.col("n_words")).alias(
                "words_decided"
            ),
        )
    )


def compare_policies(rule_results: DataFrame, old: Policy, new: Policy) -> DataFrame:
    """Count documents and words for each combination of ``kept_before`` and ``kept_after``."""
    kept_flags = (old.keeps().alias("kept_before"), new.keeps().alias("kept_after"))
    totals = (F.sum(name).alias(name) for name in ("n_docs", "n_words"))
    return _aggregate_failure_patterns(rule_results).groupBy(*kept_flags).agg(*totals)
