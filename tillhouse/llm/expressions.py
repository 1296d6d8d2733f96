"""Column expressions for text and arrays, using only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    col,
    get,
    length,
    lit,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    unhex,
    when,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split ``text`` into words without normalizing them."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of the row's text, for use as a join key."""
    return unhex(sha2(text_or_empty(), 256))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` references it for every array element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def index_range(stop: Column, step: int = 1) -> Column:
    """Return the array 0, ``step``, ... up to but excluding ``stop``; empty if ``stop`` is not positive."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(F.array())


def total(values: Column, data_type: str = "bigint") -> Column:
    """Sum the elements of an array as ``data_type``."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_sums(values: Column) -> Column:
    """Compute the cumulative sums of an array in O(log n) passes."""

    def add_shifted(sums: Column, stride: Column) -> Column:
        return transform(
            sums,
            lambda value, index: value + coalesce(get(sums, index - stride), lit(0)),
        )

    def build_strides(array: Column) -> Column:
        return transform(
            index_range(length(F.bin(size(array)))),
            lambda exponent: F.pow(2.0, exponent).cast("int"),
        )

    return let(
        values, lambda array: aggregate(build_strides(array), array, add_shifted)
    )


def int_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer division that is exact for any bigint."""
    return call_function("div", dividend, lit(divisor))
