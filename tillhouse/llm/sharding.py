"""Deterministically shuffle rows into equal-sized shards.

Rows are numbered, and a keyed Feistel network permutes the row numbers (Black and Rogaway, "Ciphers with
Arbitrary Finite Domains", 2002). Shard and slot are then computed arithmetically from the permuted number.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import let, int_divide
from tillhouse.llm.frames import stash_columns
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.skew import row_hash, value_hash

FEISTEL_ROUNDS = 6


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0-based) and ``slot`` (consecutive from 0 in each shard); shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on partitioning. Rows are numbered by ``order_by``, nulls
    first, with ties broken by a hash of their values. Duplicate rows each get their own slot.
    Empty input returns no rows. Other columns pass through unless their names clash with an added one.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    working_df, restore = stash_columns(df, *order_by)
    # The last sort key only breaks ties between identical rows, so that heavy duplication does not skew one task.
    numbered = add_row_numbers(
        working_df,
        [*order_by, value_hash(working_df), row_hash(working_df)],
        "_number",
        after=-1,
    )
    shuffled = numbered.withColumn(
        "_position", permute(col("_number"), numbered.count(), seed)
    )
    position = col("_position")
    return restore(
        shuffled,
        shard=(position % num_shards).cast("int"),
        slot=int_divide(position, num_shards),
    )


def permute(index: Column, count: int, seed: int = 0) -> Column:
    """Map ``index`` through the permutation of 0 to ``count - 1`` determined by ``seed``.

    The Feistel network permutes a near-square domain of ``width * height >= count`` values. An out-of-range result
    is re-encrypted until it falls in range (cycle walking). There are at most about ``sqrt(count)`` out-of-range
    values, and a walk visits each at most once, which gives an exact bound on the number of iterations.
    """
    width = isqrt(count) + 1
    height = max(1, -(-count // width))
    num_out_of_range = width * height - count

    def feistel_round(value: Column, round_key: Column) -> Column:
        left = int_divide(value, height)
        right = value % height
        return (
            right * width
            + (left + pmod(xxhash64(lit(seed), round_key, right), lit(width))) % width
        )

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, feistel_round)

    def cycle_walk(value: Column) -> Column:
        iterations = array_repeat(value, num_out_of_range)
        return aggregate(
            iterations,
            value,
            lambda acc, _: when(acc < count, acc).otherwise(encrypt(acc)),
        )

    return let(
        encrypt(index.cast("bigint")),
        lambda value: when(value < count, value).otherwise(cycle_walk(value)),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the ``assign_shards`` output to a new directory as Parquet, partitioned by shard.

    A large shard is written by multiple tasks. Reading its files in filename order yields the rows in slot order.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
