"""Evaluate quality rules and record which ones each document fails.

Texts are scanned once. The results hold their metrics and one failure bit per rule, so policies can be
changed, compared and ablated later by reading only a few numbers per document.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    bitwise_not,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    raise_error,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.expressions import (
    WORD_PATTERN,
    index_range,
    let,
    total,
    text_or_empty,
    split_words,
)

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


class QualityRule(NamedTuple):
    """A SQL failure condition on a document's text metrics. The meaning of a ``bit`` must never change."""

    bit: int
    name: str
    fails_if: str


TOO_SHORT = QualityRule(0, "too_short", "n_words < 10")
REPETITIVE = QualityRule(1, "repetitive", "100 * n_repeat_words > 20 * n_words")
SYMBOL_HEAVY = QualityRule(2, "symbol_heavy", "100 * n_symbols > 10 * n_words")
EXCESSIVE_CAPITALS = QualityRule(3, "shouting", "100 * n_capitals > 40 * word_chars")
DUPLICATE_LINES = QualityRule(4, "duplicate_lines", "100 * n_dup_lines > 30 * n_lines")
ODD_WORD_LENGTH = QualityRule(
    5, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"
)
RULES = (
    TOO_SHORT,
    REPETITIVE,
    SYMBOL_HEAVY,
    EXCESSIVE_CAPITALS,
    DUPLICATE_LINES,
    ODD_WORD_LENGTH,
)


class FilterPolicy(NamedTuple):
    """Keeps documents that fail no ``fatal`` rule and at most ``tolerated`` of the ``advisory`` rules."""

    version: int
    fatal: Sequence[QualityRule]
    advisory: Sequence[QualityRule] = ()
    tolerated: int = 0

    def keeps(self, failure_bits: Column) -> Column:
        """Return whether a document with the given failure bitmask passes the policy."""
        num_advisory_failures = bit_count(
            failure_bits.bitwiseAND(_rule_bitmask(self.advisory))
        )
        return (failure_bits.bitwiseAND(_rule_bitmask(self.fatal)) == 0) & (
            num_advisory_failures <= self.tolerated
        )


BASE_POLICY = FilterPolicy(1, (TOO_SHORT, REPETITIVE))
WEB_POLICY = FilterPolicy(
    2,
    (*BASE_POLICY.fatal, SYMBOL_HEAVY, EXCESSIVE_CAPITALS),
    (DUPLICATE_LINES, ODD_WORD_LENGTH),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame, rules: Sequence[QualityRule] = RULES) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_metrics`` columns, ``failure_bits`` and ``checked_bits`` for each row.

    Requires no shuffle. Persist the result before applying policies. A condition that evaluates to null passes.
    """
    bits = [rule.bit for rule in rules]
    if len(set(bits)) < len(bits) or not all(0 <= bit < 63 for bit in bits):
        raise ValueError("every rule needs a bit of its own, from 0 to 62")
    failure_flags = (
        when(expr(rule.fails_if), 1 << rule.bit).otherwise(0) for rule in rules
    )
    return compute_text_metrics(docs).withColumns(
        {
            "failure_bits": sum(failure_flags, lit(0).cast("bigint")),
            "checked_bits": lit(_rule_bitmask(rules)).cast("bigint"),
        }
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and text metrics for each row of ``docs``, including duplicate rows and null ids.

    ``n_words`` and ``word_chars`` count words and their code points. ``n_symbols`` and ``n_capitals`` count
    ``SYMBOL_PATTERN`` matches and uppercase letters. ``n_lines`` counts lines containing a word, and
    ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words`` counts words covered by a 5-gram
    that occurs more than once in the text. Null text is treated as empty, and other columns are ignored.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = docs.select("doc_id", text_or_empty().alias("text")).withColumns(
        {
            "words": split_words(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        }
    )
    metrics = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _words_in_repeated_windows(words),
    }
    return tokenized.select(
        "doc_id",
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )


def apply_policy(
    rule_results: DataFrame, policy: FilterPolicy = WEB_POLICY
) -> DataFrame:
    """Add ``policy_version`` and ``kept`` to the rule results. Fails if a rule in the policy was not evaluated."""
    required_bits = _rule_bitmask([*policy.fatal, *policy.advisory])
    is_kept = when(
        col("checked_bits").bitwiseAND(required_bits) == required_bits,
        policy.keeps(col("failure_bits")),
    )
    missing_rule_error = raise_error(
        f"the ledger lacks a rule of policy {policy.version}"
    )
    return rule_results.withColumns(
        {
            "policy_version": lit(policy.version),
            "kept": is_kept.otherwise(missing_rule_error),
        }
    )


def ablate_rules(
    rule_results: DataFrame, policy: FilterPolicy = WEB_POLICY
) -> DataFrame:
    """Report the impact of each ``rule`` in the policy. Empty input returns no rows.

    ``failed_docs`` counts documents that fail the rule. ``recovered_docs`` and ``recovered_words`` count what
    removing it would recover. ``failed_with_bits`` is a bitmask of the other rules that those failing documents fail.
    """
    failure_bits = col("failure_bits")
    rule_bit = col("bit")
    rule_structs = [
        struct(
            lit(rule.name).alias("rule"), lit(1 << rule.bit).cast("bigint").alias("bit")
        )
        for rule in (*policy.fatal, *policy.advisory)
    ]
    is_failed = failure_bits.bitwiseAND(rule_bit) != 0
    other_failures = failure_bits.bitwiseAND(bitwise_not(rule_bit))
    is_recovered = policy.keeps(other_failures) & ~policy.keeps(failure_bits)
    return (
        rule_results.groupBy(failure_bits)
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select("*", inline(array(*rule_structs)))
        .groupBy("rule")
        .agg(
            F.sum(when(is_failed, col("docs")).otherwise(0)).alias("failed_docs"),
            F.sum(when(is_recovered, col("docs")).otherwise(0)).alias("recovered_docs"),
            F.sum(when(is_recovered, col("words")).otherwise(0)).alias(
                "recovered_words"
            ),
            bit_or(when(is_failed, other_failures).otherwise(0)).alias(
                "failed_with_bits"
            ),
        )
    )


def _rule_bitmask(rules: Iterable[QualityRule]) -> int:
    return sum({1 << rule.bit for rule in rules})


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are first sorted as packed integers, with the hash in the high bits and the start index in the low
    bits. Only windows that share a hash are compared as text.
    """
    window_size = lit(REPEAT_WINDOW)

    def find_repeated_starts(tokens: Column) -> Column:
        def pack_hash_and_start(start: Column) -> Column:
            return (
                shiftleft(
                    F.hash(F.slice(tokens, start + 1, window_size)).cast("bigint"), 32
                )
                + start
            )

        def unpack_window(entry: Column) -> Column:
            start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
            return struct(
                concat_ws(" ", F.slice(tokens, start + 1, window_size)).alias("window"),
                start.alias("start"),
            )

        entries = transform(
            index_range(size(tokens) - window_size + 1), pack_hash_and_start
        )
        candidates = transform(
            _filter_duplicate_keys(entries, lambda entry: shiftright(entry, 32)),
            unpack_window,
        )
        return sort_array(
            _filter_duplicate_keys(candidates, lambda entry: entry["window"])["start"]
        )

    def count_covered_words(starts: Column) -> Column:
        return total(
            transform(
                starts, lambda start, i: least(window_size, get(starts, i + 1) - start)
            )
        )

    return let(let(words, find_repeated_starts), count_covered_words)


def _filter_duplicate_keys(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the entries whose ``key`` occurs more than once, in O(n log n). The key must be their leading sort key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (key(entry) == key(get(sorted_entries, i - 1))) | (
                key(entry) == key(get(sorted_entries, i + 1))
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(sort_array(entries), keep_adjacent_duplicates)
