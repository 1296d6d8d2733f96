"""Tests for quality rule evaluation, filtering policies and rule ablations."""

import pytest
from pyspark.errors import PySparkException

from tests.llm.corpora import documents
from tests.support import collect_dict, get_physical_plan
from tillhouse.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    TOO_SHORT,
    WEB_POLICY,
    QualityRule,
    ablate_rules,
    apply_policy,
    evaluate_rules,
    compute_text_metrics,
)
from tillhouse.llm.tables import read_table
from tillhouse.storage.staging import stage

TEN_WORDS = "one two three four five six seven eight nine ten"


def test_text_metrics_match_hand_computed_values(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "<😀> é\t#": (2, 6, 3, 0, 0),
        "a\na\n\n\na \na\r\na": (5, 5, 0, 2, 0),
        "a a a a a a": (6, 6, 0, 0, 6),
        "a b c d e x a b c d\ne y a b c d": (16, 16, 0, 0, 10),
        "a b c d e A b c d e": (10, 10, 0, 0, 0),
        "word " * 100_000 + "end": (100_001, 400_003, 0, 0, 100_000),
    }
    result = compute_text_metrics(documents(spark, list(expected)))
    counts = collect_dict(
        result,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert counts == dict(enumerate(expected.values()))


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # With this many distinct windows, about ten pairs collide on their 32-bit hash.
    text = " ".join(f"w{i}" for i in [*range(300_000), *range(7)])
    assert collect_dict(
        compute_text_metrics(documents(spark, [text])), "doc_id", "n_repeat_words"
    ) == {0: 14}


def test_policies_filter_the_same_rule_results_differently(spark):
    texts = [
        TEN_WORDS,
        TEN_WORDS[4:],
        TEN_WORDS.upper(),
        f"{TEN_WORDS}\nagain\nagain",
        "a b c d e f g h\ni\ni",
    ]
    rule_results = evaluate_rules(documents(spark, texts))
    assert collect_dict(rule_results, "doc_id", "failure_bits") == {
        0: 0,
        1: 0b1,
        2: 0b1000,
        3: 0b10000,
        4: 0b110000,
    }
    assert collect_dict(
        apply_policy(rule_results, BASE_POLICY).filter("kept"),
        "doc_id",
        "policy_version",
    ).keys() == {0, 2, 3, 4}
    assert collect_dict(
        apply_policy(rule_results).filter("kept"), "doc_id", "policy_version"
    ) == {0: 2, 3: 2}


def test_ablations_match_reapplying_policy_without_each_rule(spark, sample_dir):
    rule_results = stage(evaluate_rules(read_table(spark, sample_dir, "documents")))
    baseline = collect_dict(
        apply_policy(rule_results).filter("kept"), "doc_id", "n_words"
    )
    report = collect_dict(
        ablate_rules(rule_results),
        "rule",
        "failed_docs",
        "recovered_docs",
        "recovered_words",
    )
    for rule in RULES:
        fatal, advisory = (
            [other for other in rules if other != rule]
            for rules in (WEB_POLICY.fatal, WEB_POLICY.advisory)
        )
        ablated_df = apply_policy(
            rule_results, WEB_POLICY._replace(fatal=fatal, advisory=advisory)
        ).filter("kept")
        recovered = [
            n_words
            for doc_id, n_words in collect_dict(ablated_df, "doc_id", "n_words").items()
            if doc_id not in baseline
        ]
        assert report[rule.name] == (
            rule_results.filter(rule.fails_if).count(),
            len(recovered),
            sum(recovered),
        )


def test_policy_raises_if_a_rule_was_not_evaluated(spark):
    with pytest.raises(PySparkException, match="lacks a rule"):
        apply_policy(
            evaluate_rules(documents(spark, [TEN_WORDS]), [TOO_SHORT])
        ).collect()


def test_rejects_duplicate_rule_bits(spark):
    with pytest.raises(ValueError, match="bit of its own"):
        evaluate_rules(
            documents(spark, []),
            [TOO_SHORT, QualityRule(0, "too_long", "n_words > 99")],
        )


def test_rule_evaluation_uses_one_scan_and_no_shuffle(spark, sample_dir):
    plan = get_physical_plan(evaluate_rules(read_table(spark, sample_dir, "documents")))
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
