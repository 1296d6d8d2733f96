"""Data-skipping filters that prune most files of a large, sorted table when comparing it with a small batch."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    isnull,
    lit,
    log2,
    percentile_approx,
    signum,
)
from pyspark.sql.types import IntegralType

MAX_RANGES = 32

_BUCKETS_PER_DOUBLING = 32


def build_range_filter(df: DataFrame, column: str, near: int | None = None) -> Column:
    """Build a predicate that matches every value of ``column`` in ``df`` and can be pushed down to Parquet.

    Integers are covered by multiple ranges that exclude the widest gaps, so a few old ids in a batch of new
    ones do not force a scan of everything in between. The ranges are tightest around ``near``, which defaults
    to the median at the cost of an extra pass. Other types get a single range.
    """
    bucket = isnull(column)
    if isinstance(df.schema[column].dataType, IntegralType):
        if near is None:
            near = df.agg(percentile_approx(column, 0.5, 100)).first()[0] or 0
        # Buckets are log-scaled by distance, so the full bigint range needs only about 4,000.
        distance = col(column).cast("double") - float(near)
        bucket = signum(distance) * floor(
            log2(F.abs(distance) + 1) * _BUCKETS_PER_DOUBLING
        )
    bucket_bounds = [
        (low, high)
        for _, low, high in df.groupBy(bucket)
        .agg(F.min(column), F.max(column))
        .collect()
    ]
    ranges = _joined(sorted(bounds for bounds in bucket_bounds if None not in bounds))
    null_filter = isnull(column) if (None, None) in bucket_bounds else lit(False)
    return reduce(
        or_, (col(column).between(low, high) for low, high in ranges), null_filter
    )


def _joined(ranges: list[tuple]) -> list[tuple]:
    """Merge sorted ``ranges`` across their narrowest gaps until at most ``MAX_RANGES`` remain."""
    if len(ranges) <= MAX_RANGES:
        return ranges
    lows, highs = zip(*ranges, strict=True)
    indices_by_gap = sorted(range(1, len(ranges)), key=lambda i: highs[i - 1] - lows[i])
    split_points = [0, *sorted(indices_by_gap[: MAX_RANGES - 1]), len(ranges)]
    return [(lows[start], highs[end - 1]) for start, end in pairwise(split_points)]
