"""Product recommendations based on the purchases of similar customers.

Customers are clustered into taste groups by label propagation over their purchases, and products
are ranked once per group. There are no pairwise customer or product comparisons, so the cost
scales linearly with the number of purchases.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    explode,
    least,
    lit,
    log,
    sequence,
    struct,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.joins import Lookup, lookup, join_lookups
from tillhouse.operators.numbering import add_row_numbers
from tillhouse.operators.winners import top_n_per_group
from tillhouse.storage.staging import stage

# Smoothing prior: each group is scored as if it also had this many average customers.
_PRIOR_CUSTOMERS = 10
# Subtracted from each buyer count within a group, because a single purchase is mostly noise.
_DISCOUNT = 0.7
# Long candidate lists are split into chunks of this size to distribute them across tasks.
_RANKING_CHUNK_SIZE = 10_000


def recommend_products(
    sales: DataFrame, count: int = 10, refinement_iterations: int = 1
) -> DataFrame:
    """Return the top ``count`` products for each customer in ``sales``, excluding those already purchased.

    ``score`` estimates the share of the customer's taste group that buys the product.
    """
    purchases = stage(
        sales.groupBy("customer_id", "product_key").agg(F.count("*").alias("times"))
    )
    buyer_counts = purchases.groupBy("product_key").agg(
        F.count("*").alias("buyers"), count_if(col("times") > 1).alias("regulars")
    )
    products, customer_count = run_concurrently(
        sales.sparkSession,
        partial(stage, buyer_counts),
        purchases.select("customer_id").distinct().count,
    )
    products = products.withColumn("share", col("buyers") / max(customer_count, 1))

    # Initialise each product with its own label. Products with few buyers but a high repeat rate get the most weight.
    repeat_rate = (col("regulars") + 0.1) / (col("buyers") + _PRIOR_CUSTOMERS)
    initial_votes = products.withColumns(
        {"taste": col("product_key"), "vote": repeat_rate * -log("share")}
    )
    assignments = _assign_taste_groups(purchases, initial_votes)
    for _ in range(refinement_iterations):
        assignments = _assign_taste_groups(
            purchases,
            _compute_product_votes(
                _aggregate_group_purchases(purchases, assignments, products)
            ),
        )

    candidates = _generate_candidates(
        assignments,
        _rank_products(
            _aggregate_group_purchases(purchases, assignments, products), products
        ),
        count,
    )
    unpurchased = (
        candidates.groupBy("customer_id", "product_key")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_key"], "left_anti")
    )
    recommendations = top_n_per_group(
        unpurchased, ["customer_id"], [desc("score"), "product_key"], count
    )
    return recommendations.select("customer_id", "position", "product_key", "score")


def _assign_taste_groups(purchases: DataFrame, votes: DataFrame) -> DataFrame:
    """Assign each customer a group (``taste``) by weighted vote and count their distinct products (``own``)."""
    return stage(
        lookup(purchases, votes.select("product_key", "taste", "vote"), ["product_key"])
        .groupBy("customer_id", "taste")
        .agg(
            F.sum((col("vote") * col("times")).cast("decimal(24, 6)")).alias("votes"),
            F.count("*").alias("own"),
        )
        .groupBy("customer_id")
        .agg(
            F.max(struct("votes", "taste"))["taste"].alias("taste"),
            F.sum("own").alias("own"),
        )
    )


def _group_size_lookup(assignments: DataFrame) -> Lookup:
    return Lookup(
        assignments.groupBy("taste").agg(F.count("*").alias("group_size")), ["taste"]
    )


def _aggregate_group_purchases(
    purchases: DataFrame, assignments: DataFrame, products: DataFrame
) -> DataFrame:
    """Count buyers (``fans``) per group and product, and join the group size and overall product statistics."""
    group_buyer_counts = (
        lookup(purchases, assignments.select("customer_id", "taste"), ["customer_id"])
        .groupBy("taste", "product_key")
        .agg(F.count("*").alias("fans"))
    )
    return join_lookups(
        group_buyer_counts,
        [_group_size_lookup(assignments), Lookup(products, ["product_key"])],
    )


def _compute_product_votes(group_purchases: DataFrame) -> DataFrame:
    """Return each product's weighted vote for the group whose buyer count most exceeds the expected count."""
    excess_buyers = col("fans") - 1 - col("group_size") * col("share")
    weighted_vote = struct(
        (excess_buyers / (col("buyers") + _PRIOR_CUSTOMERS)).alias("vote"), "taste"
    )
    top_votes = group_purchases.groupBy("product_key").agg(
        F.max(weighted_vote).alias("best")
    )
    return stage(top_votes.select("product_key", "best.*"))


def _rank_products(group_purchases: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products per group and globally (null ``ranking``), with ``entry`` as a row number across all rankings."""
    prior = col("share") * _PRIOR_CUSTOMERS
    group_scores = group_purchases.select(
        col("taste").alias("ranking"),
        "product_key",
        (col("fans") - _DISCOUNT + prior).alias("appeal"),
    )
    entries = group_scores.unionByName(
        products.select("product_key", prior.alias("appeal")), allowMissingColumns=True
    )
    return add_row_numbers(entries, ["ranking", desc("appeal"), "product_key"], "entry")


def _generate_candidates(
    assignments: DataFrame, rankings: DataFrame, count: int
) -> DataFrame:
    """Return each customer's top entries from their group's ranking and from the global ranking.

    Each ranking contributes up to ``count`` entries plus the number of products the customer has bought,
    which guarantees that their best unpurchased products are included.
    """
    bounds = rankings.groupBy("ranking").agg(
        F.min("entry").alias("first"), F.max("entry").alias("last")
    )
    customer_rankings = assignments.withColumn(
        "ranking", explode(array("taste", lit(None)))
    )
    entries = (
        join_lookups(
            customer_rankings,
            [
                _group_size_lookup(assignments),
                Lookup(bounds, ["ranking"], nulls_match=True),
            ],
        )
        .withColumn("last", least("last", col("first") + col("own") + count - 1))
        .withColumn(
            "first", explode(sequence("first", "last", lit(_RANKING_CHUNK_SIZE)))
        )
        .repartition("customer_id", "first")
        .withColumn(
            "entry",
            explode(
                sequence("first", least("last", col("first") + _RANKING_CHUNK_SIZE - 1))
            ),
        )
        .select("customer_id", "group_size", "entry")
    )
    score = col("appeal") / (col("group_size") + _PRIOR_CUSTOMERS)
    return lookup(entries, rankings, ["entry"]).select(
        "customer_id", "product_key", score.alias("score")
    )
