"""Find credentials in texts, using a trigram index to prefilter the documents that each regex runs on."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tillhouse.llm import trigrams
from tillhouse.llm.expressions import let, prefix_sums, text_or_empty
from tillhouse.llm.frames import stash_columns
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


class SecretRule(NamedTuple):
    """A Java regex for one kind of secret, which must not match the empty string.

    A match is reported only if its capture ``group`` has at least ``min_length`` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials in publicly documented formats.
FORMAT_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    SecretRule("github", r"(?<!\w)gh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("bearer", r"(?<!\w)Bearer [\w.~+/-]{32,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/@]{3,128}@"),
)
RULES = (*BASE_RULES, *FORMAT_RULES)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start`` and ``end`` of every match, sorted by start and then by rule order.

    Offsets are 0-based code point positions, and ends are exclusive. Each rule yields its leftmost non-overlapping
    matches; matches of different rules may overlap. Rules without a required trigram run on every text.
    ``index`` is a persisted ``trigrams.build_index`` result covering all trigrams of ``docs``. If omitted, an
    index is built for just the rules' trigrams.

    Each row is scanned on its own text, even if its id is null or duplicated. Null or empty texts have no
    secrets. Empty input returns no rows. Other columns pass through unless they are named ``secrets``.
    """
    df, restore = stash_columns(docs, "doc_id", "text")
    queries = {rule: trigrams.required_trigrams(rule.pattern) for rule in rules}
    indexable_queries = {
        rule: query for rule, query in queries.items() if query != trigrams.MATCH_ALL
    }
    may_match = dict.fromkeys(rules, lit(True))
    if indexable_queries:
        if index is None:
            index = trigrams.build_index(
                df,
                set().union(
                    *(query.trigrams() for query in indexable_queries.values())
                ),
            )
        candidates = stage(trigrams.search(index, list(indexable_queries.values())))
        df = lookup(
            df.withColumn("block", trigrams.posting_block()), candidates, ["block"]
        )
        for i, rule in enumerate(indexable_queries):
            may_match[rule] = (
                col("candidates")[i].bitwiseAND(trigrams.posting_bit()) != 0
            )
    no_matches = array().cast(
        "array<struct<start: int, rule: int, end: int, kind: string>>"
    )
    rule_matches = [
        when(may_match[rule], _find_matches(rule, i)).otherwise(no_matches)
        for i, rule in enumerate(rules)
    ]
    sorted_matches = sort_array(concat(no_matches, *rule_matches))
    spans = transform(
        sorted_matches,
        lambda match: struct(match["kind"], match["start"], match["end"]),
    )
    return restore(df, secrets=spans.cast(SPANS_TYPE))


def _find_matches(rule: SecretRule, rule_index: int) -> Column:
    """Return the spans that match ``rule``.

    Spark does not report the offsets of all matches, so they are derived from prefix sums of match and gap lengths.
    """
    text = text_or_empty()
    pattern = lit(rule.pattern)

    def get_lengths(parts: Column) -> Column:
        return transform(parts, lambda part: F.length(part))

    def build_span(length: Column, end: Column) -> Column:
        fields = {
            "start": end - length,
            "rule": lit(rule_index),
            "end": end,
            "kind": lit(rule.kind),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    def locate_matches(match_lengths: Column) -> Column:
        gap_lengths = F.slice(
            get_lengths(split(text, rule.pattern)), 1, size(match_lengths)
        )
        spans = zip_with(
            match_lengths,
            prefix_sums(
                zip_with(gap_lengths, match_lengths, lambda gap, length: gap + length)
            ),
            build_span,
        )
        group_lengths = (
            get_lengths(regexp_extract_all(text, pattern, rule.group))
            if rule.group
            else match_lengths
        )
        valid_spans = zip_with(
            spans,
            group_lengths,
            lambda match, length: when(length >= rule.min_length, match),
        )
        return when(
            size(match_lengths) > 0,
            F.filter(valid_spans, lambda match: match.isNotNull()),
        ).otherwise(array())

    return let(get_lengths(regexp_extract_all(text, pattern, 0)), locate_matches)
