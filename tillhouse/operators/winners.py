"""Top-N selection and latest-record deduplication per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, when

from tillhouse.operators.skew import estimate_salt_buckets, assign_salt, row_hash

DELIVERY_PRECEDENCE = ("feed_seq",)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group in ``order_by`` order, with a 1-based ``position`` column.

    Spark applies the limit both before and after the shuffle, so each input partition sends at most
    ``n`` rows per group, regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).filter(col("position") <= n)


def get_latest_records(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str] = DELIVERY_PRECEDENCE
) -> DataFrame:
    """Return the latest record per key by ``precedence`` (descending, nulls last). Null keys are grouped too."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*map(desc, precedence)))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def flag_latest_records(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str] = DELIVERY_PRECEDENCE
) -> DataFrame:
    """Add an ``is_latest`` flag, true for exactly one row per key: the one ``get_latest_records`` would keep.

    Hot keys are ranked in two phases: first within each salt bucket, then across the buckets' top rows,
    so no window partition holds all rows of a hot key.
    """

    def is_latest_within(*partition_by: Column | str) -> Column:
        return (
            row_number().over(
                Window.partitionBy(*partition_by).orderBy(*map(desc, precedence))
            )
            == 1
        )

    (num_buckets,) = estimate_salt_buckets(df, [keys])
    if num_buckets is None:
        return df.withColumn("is_latest", is_latest_within(*keys))
    is_hot = num_buckets > 1
    is_bucket_latest = col("_leads_slice")
    return (
        df.filter(is_hot)
        .withColumn("_slice", assign_salt(num_buckets, row_hash(df)))
        .withColumn("_leads_slice", is_latest_within(*keys, "_slice"))
        .withColumn(
            "is_latest",
            is_bucket_latest
            & is_latest_within(*keys, when(~is_bucket_latest, col("_slice"))),
        )
        .drop("_slice", "_leads_slice")
        .unionByName(
            df.filter(~is_hot).withColumn("is_latest", is_latest_within(*keys))
        )
    )
