"""Column expressions for monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def line_revenue() -> Column:
    """Return ``quantity`` times ``unit_price``, or null if the product has no price."""
    return col("quantity") * col("unit_price")


def is_finite(amount_col: str) -> Column:
    """Check whether an amount is finite: false for NaN and infinities, null for null."""
    return F.abs(amount_col) < float("inf")


def cents(amount_col: str = "revenue") -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null and non-finite amounts become 0.

    Integer sums are exact regardless of order, so they can be ranked and later corrected by subtraction.
    """
    scaled = col(amount_col) * 100
    truncated = scaled.cast("bigint")
    # Truncating twice matches ``round`` while avoiding its per-row decimal conversion.
    return when(
        is_finite(amount_col), truncated + ((scaled - truncated) * 2).cast("bigint")
    ).otherwise(0)
