"""Predict a product's category from its name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    col,
    count,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    struct,
    when,
)

from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

# Sentinel token added to every name, so the most frequent category is scored on its prior even if no word matches.
_PRIOR_TOKEN = ""
# A word needs roughly this many occurrences to outweigh the prior.
_SMOOTHING = 2.0
# Weights are scaled to integers so that summation order cannot affect ties.
_WEIGHT_SCALE = 1_000_000


def get_products_to_categorise(
    catalogue: DataFrame, dim_product: DataFrame
) -> DataFrame:
    """Return catalogue products that have no category or are missing from ``dim_product``."""
    existing_ids = (
        dim_product.select("product_id").distinct().withColumn("is_stored", lit(True))
    )
    return (
        catalogue.join(existing_ids, "product_id", "left")
        .filter("category IS NULL OR is_stored IS NULL")
        .drop("is_stored")
    )


def learn_word_weights(products: DataFrame) -> DataFrame:
    """Train a Naive Bayes model, returned as a ``weight`` for each observed ``word`` and ``category`` pair.

    Among categories that share no word with a name, only the most frequent can be predicted, so the
    others are never scored.
    """
    training_data = products.dropna(subset=["product_name", "category"])
    priors = training_data.groupBy("category").agg(
        (count("*") / max(training_data.count(), 1)).alias("share")
    )
    most_frequent_category = priors.agg(
        F.max(struct("share", "category"))["category"]
    ).scalar()
    is_word_token = col("word") != _PRIOR_TOKEN
    log_weight = when(
        is_word_token, log1p(col("count") / (col("share") * _SMOOTHING))
    ).otherwise(0)
    word_counts = (
        training_data.select("category", _tokenize_product_name())
        .groupBy("category", "word")
        .count()
    )
    return stage(
        lookup(word_counts, priors, ["category"], skewed_like=training_data)
        .filter(is_word_token | (col("category") == most_frequent_category))
        .select(
            "word",
            "category",
            (log_weight * _WEIGHT_SCALE).cast("bigint").alias("weight"),
            (log("share") * _WEIGHT_SCALE).cast("bigint").alias("prior"),
        )
    )


def predict_categories(products: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``predicted_category`` to ``products``, which must have one row per product id.

    The prediction is null if the product has no name or ``weights`` is empty.
    """
    predictions = (
        lookup(
            products.select("product_id", _tokenize_product_name()),
            weights,
            ["word"],
            "inner",
        )
        .groupBy("product_id", "category")
        .agg((F.max("prior") + F.sum("weight")).alias("score"))
        .groupBy("product_id")
        .agg(F.max(struct("score", "category"))["category"].alias("predicted_category"))
    )
    return products.join(predictions, "product_id", "left")


def _tokenize_product_name() -> Column:
    """Explode ``product_name`` into distinct lowercase words plus the prior token, dropping uninformative numbers."""
    words = regexp_extract_all(lower("product_name"), lit(r"\p{L}[\p{L}\p{M}]*"), 0)
    return explode(array_union(words, array(lit(_PRIOR_TOKEN)))).alias("word")
