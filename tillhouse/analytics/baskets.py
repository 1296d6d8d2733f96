"""Market basket analysis using frequent itemset mining."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_intersect,
    array_join,
    col,
    collect_list,
    count,
    explode,
    posexplode,
    size,
    sort_array,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

_BASKET_KEY = ["customer_key", "date_key"]


def find_frequent_itemsets(
    facts: DataFrame,
    max_size: int = 4,
    min_baskets: int = 3,
    support_denominator: int = 1000,
) -> DataFrame:
    """Return the frequent itemsets of 2 to ``max_size`` products.

    A basket holds the distinct products one customer version bought on one day. An itemset is frequent
    if it appears in at least ``min_baskets`` baskets and has support of at least ``1 / support_denominator``.
    Itemsets are extended one product at a time, using only frequent itemsets and products (Apriori
    pruning), so the result is exact without enumerating most combinations.

    Infrequent products are filtered out before baskets are collected into arrays. At most
    ``support_denominator`` times the mean basket size products can be frequent, which bounds every
    array regardless of data volume or individual basket size.
    """
    basket_items = stage(facts.select(*_BASKET_KEY, "product_key").distinct())
    basket_count = basket_items.select(*_BASKET_KEY).distinct().count()
    is_frequent = (col("baskets") >= min_baskets) & (
        col("baskets") * support_denominator >= basket_count
    )
    frequent_items = (
        basket_items.groupBy("product_key")
        .agg(count("*").alias("baskets"))
        .filter(is_frequent)
        .drop("baskets")
    )

    # Each row counts the baskets that share a frequent prefix (``chosen``) and candidate suffix (``later``).
    candidates = (
        lookup(basket_items, frequent_items, ["product_key"], "left_semi")
        .groupBy(*_BASKET_KEY)
        .agg(sort_array(collect_list("product_key")).alias("later"))
        .filter(size("later") > 1)
        .groupBy("later")
        .agg(count("*").alias("baskets"))
        .withColumn("chosen", array().cast("array<bigint>"))
    )
    itemsets_by_size = []
    for _ in range(2, max_size + 1):
        candidates = stage(_extend_itemsets(candidates))
        frequent_itemsets = stage(
            candidates.select(
                "chosen", explode("later").alias("product_key"), "baskets"
            )
            .groupBy("chosen", "product_key")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent)
        )
        itemsets_by_size.append(frequent_itemsets)
        extensions = frequent_itemsets.groupBy("chosen").agg(
            collect_list("product_key").alias("partners")
        )
        pruned_candidates = lookup(candidates, extensions, ["chosen"], "inner")
        candidates = pruned_candidates.withColumn(
            "later", sort_array(array_intersect("later", "partners"))
        )

    itemset = array_append("chosen", col("product_key"))
    return reduce(DataFrame.unionByName, itemsets_by_size).select(
        array_join(itemset.cast("array<string>"), ",").alias("product_keys"),
        size(itemset).alias("set_size"),
        "baskets",
        (col("baskets") / basket_count).alias("support"),
    )


def _extend_itemsets(candidates: DataFrame) -> DataFrame:
    """Extend the ``chosen`` prefix with each product in ``later``, keeping subsequent products as the new suffix.

    Identical prefix/suffix pairs are aggregated across baskets. The shuffle also limits skew by spreading a large
    basket's candidates over many tasks, so no task expands a basket by more than one level.
    """
    return (
        candidates.select(
            "chosen",
            "later",
            "baskets",
            posexplode("later").alias("place", "product_key"),
        )
        .filter(col("place") + 1 < size("later"))
        .select(
            array_append("chosen", col("product_key")).alias("chosen"),
            F.slice("later", col("place") + 2, size("later")).alias("later"),
            "baskets",
        )
        .groupBy("chosen", "later")
        .agg(F.sum("baskets").alias("baskets"))
    )
