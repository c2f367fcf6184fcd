"""Evaluate document quality rules and store the failures as a bitmask.

Texts are scanned once: :func:`build_rule_results` stores each document's metrics and one bit per failed rule. Policies
are masks over those bits, so trying a new policy or measuring a rule's impact never rescans the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import temp_column_name, expand_struct
from millrace.llm.measurements import TextMetrics, WordLists, compute_text_metrics
from millrace.session import materialize


@dataclass(frozen=True)
class Rule:
    """A quality rule that fails when the SQL predicate ``fails_if`` is true for a document's metrics.

    ``bit`` is the rule's position in the stored failure bitmask.
    """

    bit: int
    name: str
    fails_if: str


# Stored rule results depend on these bit positions, so assign a new bit when changing a rule.
RULES = (
    Rule(0, "too_short", "n_words < 20"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > n_words"),
    Rule(3, "duplicate_lines", "n_dup_lines > 1 AND 100 * n_dup_lines > 30 * n_lines"),
    Rule(4, "word_length", "word_chars NOT BETWEEN 3 * n_words AND 12 * n_words"),
    Rule(5, "shouting", "n_upper > n_lower AND 4 * n_upper > word_chars"),
    Rule(6, "stutter", "5 * n_stutter_words > n_words"),
    Rule(
        7, "dominant_word", "top_word_count > 5 AND 100 * top_word_count > 30 * n_words"
    ),
    Rule(8, "broken_encoding", "100 * n_broken_chars > word_chars"),
    Rule(9, "small_vocabulary", "n_distinct_words * n_distinct_words < 4 * n_words"),
    Rule(10, "few_stop_words", "20 * n_stop_words < n_words"),
    Rule(11, "digits", "4 * n_digits > word_chars"),
    Rule(12, "bullet_list", "10 * n_bullet_lines > 9 * n_lines"),
    Rule(13, "cut_off_lines", "10 * n_ellipsis_lines > 3 * n_lines"),
    Rule(14, "abusive", "n_abusive_words > 0 AND 2000 * n_abusive_words > n_words"),
    Rule(
        15, "repeated_abuse", "n_abusive_words > 1 AND 500 * n_abusive_words > n_words"
    ),
)


def rule_mask(names: Iterable[str], rules: Sequence[Rule] = RULES) -> int:
    """Return the bitmask for the named rules."""
    bit_by_name = {rule.name: rule.bit for rule in rules}
    return sum(1 << bit_by_name[name] for name in set(names))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerated`` of the ``soft`` ones."""

    version: str
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return a boolean column that is true for documents that pass this policy."""
        soft_failures = F.bit_count(failure_bits.bitwiseAND(self.soft))
        return (failure_bits.bitwiseAND(self.hard) == 0) & (
            soft_failures <= self.tolerated
        )


_HARD_RULES_MASK = rule_mask(
    [
        "symbols",
        "duplicate_lines",
        "word_length",
        "shouting",
        "stutter",
        "dominant_word",
        "broken_encoding",
    ]
)
_SOFT_RULES_MASK = rule_mask(
    ["small_vocabulary", "few_stop_words", "digits", "bullet_list", "cut_off_lines"]
)

BASE = Policy("v1-base", hard=rule_mask(["too_short", "repeated_windows"]))
STANDARD = Policy(
    "v2-standard", hard=BASE.hard | _HARD_RULES_MASK, soft=_SOFT_RULES_MASK, tolerated=1
)
STRICT = Policy(
    "v3-strict", hard=STANDARD.hard | _SOFT_RULES_MASK | rule_mask(["abusive"])
)
# A single blocklist match is often a false positive, as in "take out the trash", so the default requires several.
CIVIL = replace(
    STANDARD, version="v4-civil", hard=STANDARD.hard | rule_mask(["repeated_abuse"])
)
POLICIES = (BASE, STANDARD, STRICT, CIVIL)


def evaluate_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
    words: WordLists = WordLists(),
) -> DataFrame:
    """Add the text metric columns and ``failure_bits``, a bitmask of the failed rules.

    Null or empty text has all-zero metrics and therefore fails ``too_short``. A predicate that evaluates to null
    counts as a pass. Rows are evaluated independently, including duplicates, and existing columns with the output
    names are overwritten.
    """
    if len({rule.bit for rule in rules} & set(range(63))) != len(rules):
        raise ValueError("each rule needs a bit of its own between 0 and 62")
    bits = (
        F.when(F.expr(rule.fails_if), 1 << rule.bit).otherwise(0).cast("long")
        for rule in rules
    )
    with_metrics = expand_struct(documents, compute_text_metrics(text_column, words))
    return with_metrics.withColumn(
        "failure_bits", reduce(lambda a, b: a.bitwiseOR(b), bits, F.lit(0).cast("long"))
    )


def build_rule_results(
    documents: DataFrame,
    path: str,
    rules: Sequence[Rule] = RULES,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: WordLists = WordLists(),
) -> DataFrame:
    """Write each row's id and :func:`evaluate_rules` results to the new directory ``path`` and return them."""
    evaluated = evaluate_rules(
        documents.select(id_column, text_column),
        rules,
        text_column=text_column,
        words=words,
    )
    return materialize(
        evaluated.select(id_column, *TextMetrics._fields, "failure_bits"), path
    )


def apply_policy(
    rule_results: DataFrame, policy: Policy = CIVIL, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``kept``, ``policy_version`` and ``failed_rules``, which lists every failed rule, enforced or not."""
    bits = F.col("failure_bits")
    failed_rule_names = (
        F.when(bits.bitwiseAND(1 << rule.bit) != 0, rule.name) for rule in rules
    )
    policy_columns = {
        "kept": policy.keeps(bits),
        "policy_version": F.lit(policy.version),
    }
    return rule_results.withColumns(
        policy_columns | {"failed_rules": F.concat_ws(",", *failed_rule_names)}
    )


def filter_by_policy(
    documents: DataFrame,
    policy: Policy = CIVIL,
    rules: Sequence[Rule] = RULES,
    *,
    text_column: str = "text",
    words: WordLists = WordLists(),
) -> DataFrame:
    """Return the rows that pass ``policy``, with their columns unchanged. Requires one scan and no shuffle."""
    original_row_column = temp_column_name()
    rows = documents.select(
        F.struct("*").alias(original_row_column), F.col(text_column).alias("text")
    )
    return (
        evaluate_rules(rows, rules, words=words)
        .filter(policy.keeps(F.col("failure_bits")))
        .select(f"{original_row_column}.*")
    )


def compute_rule_ablations(
    rule_results: DataFrame,
    policies: Sequence[Policy] = POLICIES,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Measure the impact of each rule under each policy, pre-aggregating ``rule_results`` by failure bitmask.

    Returns:
        One row per ``policy_version`` and ``rule``, with ``n_kept`` (documents passing the full policy), ``n_failing``
        (documents failing the rule), ``n_regained`` and ``words_regained`` (recovered by dropping the rule), and
        ``n_lost`` (documents lost by making it a hard rule). Empty input produces no rows.
    """
    bits = F.col("failure_bits")
    bitmask_counts = rule_results.groupBy(bits).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_results = (
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            policy.keeps(bits).alias("kept"),
            policy.keeps(bits.bitwiseAND(F.bitwise_not("mask"))).alias("kept_without"),
        )
        for policy in policies
    )
    masks = (
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(1 << rule.bit).cast("long").alias("mask"),
        )
        for rule in rules
    )
    outcomes = bitmask_counts.select("*", F.inline(F.array(*masks))).select(
        "*", F.inline(F.array(*policy_results))
    )
    passes_policy = F.col("kept")
    fails_rule = bits.bitwiseAND(F.col("mask")) != 0
    is_regained = F.col("kept_without") & ~passes_policy

    def sum_if(condition: Column, column: str = "documents") -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return outcomes.groupBy("policy_version", "rule").agg(
        sum_if(passes_policy).alias("n_kept"),
        sum_if(fails_rule).alias("n_failing"),
        sum_if(is_regained).alias("n_regained"),
        sum_if(is_regained, "words").alias("words_regained"),
        sum_if(passes_policy & fails_rule).alias("n_lost"),
    )
