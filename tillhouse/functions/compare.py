"""Comparison expressions for change detection."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import lit


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def all_null_safe_equal(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Check that every pair is equal, treating null as equal to null and NaN as equal to NaN. Never returns null."""
    return all_of(left.eqNullSafe(right) for left, right in pairs)
