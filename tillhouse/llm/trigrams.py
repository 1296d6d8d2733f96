"""Extract the trigrams a regular expression requires, and find candidate documents with an inverted index.

Based on Cox, "Regular Expression Matching with a Trigram Index", 2012. Trigrams are lowercase printable ASCII.
Unsupported parts of a pattern add no constraints, so there are no false negatives.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from re import _parser
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
)

from tillhouse.llm.expressions import index_range, let, text_or_empty

# Expanding a subpattern into more strings than this is not selective enough to justify reading its postings.
MAX_EXACT_SET_SIZE = 16

_SEGMENT_BYTES = 1024

# Patterns are analysed in Python but executed in Java, and the two interpret this syntax differently:
# Unicode case folding, comments, octal escapes, and nested character classes.
_JAVA_INCOMPATIBLE_SYNTAX = re.compile(r"\(\?[a-z]*[ux]|\\0|\[[^\]]*(\[|&&|\\\])")


class Query(NamedTuple):
    """A boolean query: the AND of ``terms`` if ``needs_all``, otherwise their OR. Terms are trigrams or subqueries."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return {
            gram
            for term in self.terms
            for gram in ([term] if isinstance(term, str) else term.trigrams())
        }

    def bitmap(self, get_postings: Callable[[str], Column]) -> Column:
        """Return the bitmap of matching documents, given a function that returns each trigram's posting bitmap."""
        bitmaps = [
            get_postings(term) if isinstance(term, str) else term.bitmap(get_postings)
            for term in self.terms
        ]
        return reduce(
            lambda acc, x: acc.bitwiseAND(x) if self.needs_all else acc.bitwiseOR(x),
            bitmaps,
        )


MATCH_ALL = Query(True, ())


def required_trigrams(pattern: str) -> Query:
    """Return a query satisfied by every text that matches ``pattern``, or ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def posting_block() -> Column:
    """Return the document's block of 64 ids. Rows with duplicate or null ids share a bitmap position."""
    return shiftright(_place(), 6)


def posting_bit() -> Column:
    """Return the document's bit mask within its block."""
    return call_function(
        "shiftleft", lit(1).cast("bigint"), _place().bitwiseAND(63).cast("int")
    )


def build_index(docs_df: DataFrame, trigrams: Iterable[str] | None = None) -> DataFrame:
    """Build an inverted index with one ``docs`` bitmap per ``trigram`` and ``block``.

    Indexes only the given ``trigrams``, or all trigrams by default. A full index can be stored and reused for rules
    added later. A frequent trigram's postings are split across rows, one per block.
    """

    def split_segments(text_bytes: Column) -> Column:
        starts = index_range(length(text_bytes) - 2, _SEGMENT_BYTES)
        return transform(
            starts, lambda start: substring(text_bytes, start + 1, _SEGMENT_BYTES + 2)
        )

    segment = col("segment")
    trigram = col("trigram")
    return (
        docs_df.select(
            posting_block().alias("block"),
            posting_bit().alias("bit"),
            lower(text_or_empty()).alias("text"),
        )
        .select(
            "block",
            "bit",
            explode(let(col("text").cast("binary"), split_segments)).alias("segment"),
        )
        .withColumn("start", explode(sequence(lit(1), length(segment) - 2)))
        .withColumn("trigram", substring(segment, col("start"), 3).cast("string"))
        .filter(
            trigram.rlike("[ -~]{3}")
            if trigrams is None
            else trigram.isin(sorted(trigrams))
        )
        .groupBy("trigram", "block")
        .agg(bit_or("bit").alias("docs"))
    )


def search(index_df: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``block`` with a document that matches any query, with one bitmap per query in ``candidates``."""
    query_trigrams = sorted(set().union(*(query.trigrams() for query in queries)))

    def get_postings(trigram: str) -> Column:
        return coalesce(col("postings")[trigram], lit(0))

    return (
        index_df.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "docs"))).alias("postings")
        )
        .select(
            "block",
            array(*(query.bitmap(get_postings) for query in queries)).alias(
                "candidates"
            ),
        )
        .filter(exists("candidates", lambda bitmap: bitmap != 0))
    )


def _place() -> Column:
    return coalesce(col("doc_id").try_cast("bigint"), xxhash64("doc_id"))


def _analyze_sequence(items: Iterable[tuple[Any, Any]]) -> set[str] | Query:
    """Return the exact set of strings matched by the concatenated ``items`` if it is small, else a trigram query."""
    exact_set, required = {""}, []
    for item in items:
        part = _analyze_item(*item)
        if isinstance(part, Query):
            required += [_as_query(exact_set), part]
            exact_set = {""}
        elif len(exact_set) * len(part) > MAX_EXACT_SET_SIZE:
            required.append(_as_query(exact_set))
            exact_set = part
        else:
            exact_set = {prefix + suffix for prefix in exact_set for suffix in part}
    return _all_of([*required, _as_query(exact_set)]) if required else exact_set


def _analyze_item(opcode: Any, value: Any) -> set[str] | Query:
    match opcode.name:
        case "LITERAL":
            return _expand_char_range(value, value)
        case "RANGE":
            return _expand_char_range(*value)
        case "IN":
            return _analyze_alternation([_analyze_item(*member) for member in value])
        case "BRANCH":
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case "SUBPATTERN":
            return _analyze_sequence(value[-1])
        case "AT" | "ASSERT" | "ASSERT_NOT":
            return {""}
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT":
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _expand_char_range(first: int, last: int) -> set[str] | Query:
    is_printable = ord(" ") <= first and last <= ord("~")
    return (
        {chr(code).lower() for code in range(first, last + 1)}
        if is_printable
        else MATCH_ALL
    )


def _analyze_alternation(options: Sequence[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(option, set) for option in options)
        and len(set().union(*options)) <= MAX_EXACT_SET_SIZE
    ):
        return set().union(*options)
    return _any_of([_as_query(option) for option in options])


def _as_query(part: set[str] | Query) -> Query:
    if isinstance(part, Query):
        return part
    return _any_of(
        [
            _all_of([text[i : i + 3] for i in range(len(text) - 2)])
            for text in sorted(part)
        ]
    )


def _all_of(terms: Sequence[Query | str]) -> Query:
    return Query(
        True, tuple(dict.fromkeys(term for term in terms if term != MATCH_ALL))
    )


def _any_of(terms: Sequence[Query]) -> Query:
    return (
        MATCH_ALL if MATCH_ALL in terms else Query(False, tuple(dict.fromkeys(terms)))
    )
