"""Entry points that run the prediction models on the star schema stored in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.functions.dates import DateLike, as_date
from tillhouse.modelling.dimensions import deduplicate_catalogue
from tillhouse.modelling.star import read_star
from tillhouse.prediction.categories import (
    learn_word_weights,
    get_products_to_categorise,
    predict_categories,
)
from tillhouse.prediction.demand import forecast_orders
from tillhouse.prediction.propensity import predict_repurchase_probability
from tillhouse.prediction.recommendations import recommend_products
from tillhouse.prediction.segments import segment_customers
from tillhouse.sources.inputs import read_inputs


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(compute_rfm_metrics(read_star(spark, data_dir)))


def category_demand_forecast(
    spark: SparkSession, data_dir: str, start: DateLike = "2025-12-04"
) -> DataFrame:
    """Return forecast and actual daily orders per category for the four weeks from ``start``."""
    return forecast_orders(read_star(spark, data_dir), start)


def product_category_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each new or uncategorised product, training on the names in the stored dimension."""
    stored_products, raw_products = read_inputs(
        spark, data_dir, "stored_products", "raw_products"
    )
    predictions = predict_categories(
        get_products_to_categorise(
            deduplicate_catalogue(raw_products), stored_products
        ),
        learn_word_weights(stored_products),
    )
    return predictions.select(
        "product_id", col("category").alias("listed_category"), "predicted_category"
    )


def repeat_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2025-10-01"
) -> DataFrame:
    """Return each customer's probability of buying in the quarter from ``cutoff``, with the actual outcome."""
    return predict_repurchase_probability(read_star(spark, data_dir), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2025-10-01"
) -> DataFrame:
    """Recommend ten unpurchased products per customer, based on all purchases before ``cutoff``."""
    sales = read_star(spark, data_dir).sales("customer_id", "product_key", "order_date")
    return recommend_products(sales.filter(col("order_date") < as_date(cutoff)))
