"""Dataset-level audits of the order feed, covering issues that row-level rules cannot detect."""

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    getbit,
    inline,
    isnotnull,
    lead,
    lit,
    shiftright,
    transform,
    translate,
    trim,
    when,
    xxhash64,
)

from tillhouse import schemas
from tillhouse.functions.dates import arrival_date
from tillhouse.operators.joins import lookup
from tillhouse.operators.winners import top_n_per_group

# Ids are packed into 32-bit bitmap words, which are compared within nested ranges. Four levels cover
# every positive bigint, and each range contains at most 2^15 ranges of the level below.
_WORD_SHIFT = 5
_IDS_PER_WORD = 1 << _WORD_SHIFT
_RANGE_BITS = 15


def find_unlisted_products(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return ordered product ids that are missing from the catalogue, with usage counts and a suggested match.

    The suggestion is the smallest catalogue id that matches after trimming and ignoring ASCII case.
    """
    normalised_id = translate(trim("product_id"), ascii_lowercase, ascii_uppercase)
    product_refs = orders.filter(isnotnull("product_id")).select(
        "product_id", "order_id", arrival_date().alias("day")
    )
    unlisted = (
        lookup(
            product_refs,
            products.select("product_id").distinct(),
            ["product_id"],
            "left_anti",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("order_id").alias("orders"),
            F.min("day").alias("first_seen"),
            F.max("day").alias("last_seen"),
        )
    )
    suggestions = products.groupBy(normalised_id.alias("folded_id")).agg(
        F.min("product_id").alias("suggested_product_id")
    )
    return (
        unlisted.withColumn("folded_id", normalised_id)
        .join(suggestions, "folded_id", "left")
        .drop("folded_id")
    )


def find_duplicate_orders(orders: DataFrame) -> DataFrame:
    """Return each duplicated order id with its delivery count, version count and the columns that differ.

    A single version indicates a harmless redelivery. Null is treated as a distinct value.
    """
    non_key_columns = [name for name in schemas.ORDER.names if name != "order_id"]

    def has_multiple_values(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return is_partly_null | (F.min(name) != F.max(name))

    keyed_orders = orders.filter(isnotnull("order_id")).select(
        "order_id", *non_key_columns, "feed_seq"
    )
    # Most ids are unique; filtering them out first reduces the input to the wide aggregations.
    duplicate_ids = (
        keyed_orders.groupBy("order_id")
        .count()
        .filter(col("count") > 1)
        .select("order_id")
    )
    return (
        lookup(keyed_orders, duplicate_ids, ["order_id"], "left_semi")
        .groupBy("order_id", *non_key_columns)
        .agg(
            count("*").alias("row_count"),
            count_distinct("feed_seq").alias("deliveries"),
        )
        .groupBy("order_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("deliveries").alias("deliveries"),
            count("*").alias("versions"),
            concat_ws(
                ",",
                *(when(has_multiple_values(name), name) for name in non_key_columns),
            ).alias("changed_columns"),
        )
    )


def find_missing_id_ranges(df: DataFrame, column: str = "order_id") -> DataFrame:
    """Return the gaps (maximal ranges of missing integers) between the positive values of ``column``.

    Ids are packed into bitmap words before the shuffle. The ids on either side of a gap either share
    a word, or one ends a range of words and the other starts a later range. Gaps can therefore be
    found within each word and then level by level, avoiding a global sort.
    """
    words = (
        df.select(col(column).cast("bigint").alias("id"))
        .filter(col("id") > 0)
        .groupBy(col("id").bitwiseAND(-_IDS_PER_WORD).alias("base"))
        .agg(bit_or(expr(f"1L << int(id % {_IDS_PER_WORD})")).alias("bits"))
    )
    set_bit_offsets = F.filter(
        lit(list(range(_IDS_PER_WORD))), lambda offset: getbit("bits", offset) == 1
    )
    words = words.select(
        transform(set_bit_offsets, lambda offset: col("base") + offset).alias("ids")
    )
    adjacent_pairs = arrays_zip("ids", F.slice("ids", 2, _IDS_PER_WORD))
    gaps_within_words = words.select(inline(adjacent_pairs).alias("last_id", "next_id"))
    word_bounds = words.select(
        array_min("ids").alias("first_id"), array_max("ids").alias("last_id")
    )

    def find_range_gaps(shift: int) -> DataFrame:
        ranges = word_bounds.groupBy(shiftright("first_id", shift).alias("range")).agg(
            F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id")
        )
        parent_window = Window.partitionBy(shiftright("range", _RANGE_BITS)).orderBy(
            "range"
        )
        return ranges.select(
            "last_id", lead("first_id").over(parent_window).alias("next_id")
        )

    gap_size = col("next_id") - col("last_id") - 1
    return (
        reduce(
            DataFrame.unionByName,
            map(find_range_gaps, range(_WORD_SHIFT, 63, _RANGE_BITS)),
            gaps_within_words,
        )
        .filter(gap_size > 0)
        .select(
            (col("last_id") + 1).alias("gap_start"),
            (col("next_id") - 1).alias("gap_end"),
            gap_size.alias("missing_ids"),
        )
    )


def sample_for_review(
    validated_df: DataFrame, size: int = 100, seed: int = 0
) -> DataFrame:
    """Return a stratified random sample of ``size`` deliveries per validation outcome, including ``clean``.

    Sampling uses a hash of ``feed_seq``, so the same input and seed give the same sample on any
    cluster. ``stratum_rows`` is the number of deliveries with that outcome.
    """
    outcome = coalesce("reject_reason", lit("clean")).alias("reject_reason")
    deliveries = validated_df.select("feed_seq", "order_id", outcome).distinct()
    sample_df = top_n_per_group(
        deliveries,
        ["reject_reason"],
        [xxhash64("feed_seq", lit(seed)), "feed_seq"],
        size,
    )
    stratum_counts = deliveries.groupBy("reject_reason").agg(
        count("*").alias("stratum_rows")
    )
    return sample_df.join(stratum_counts, "reject_reason").select(
        "feed_seq", "order_id", "reject_reason", "stratum_rows"
    )
