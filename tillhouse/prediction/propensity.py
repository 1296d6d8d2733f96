"""Repeat purchase propensity model."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    explode,
    isnotnull,
    lit,
    log1p,
    when,
)

from tillhouse.functions.dates import DateLike, as_date
from tillhouse.modelling.star import Star
from tillhouse.storage.staging import stage

_LOOK_BACK_DAYS = (90, 180, 365)


def predict_repurchase_probability(
    star: Star, cutoff: DateLike, horizon_months: int = 3
) -> DataFrame:
    """Predict each existing customer's ``probability`` of buying within ``horizon_months`` of ``cutoff``.

    ``bought`` holds the actual outcome. The logistic regression is trained on a snapshot from one
    horizon earlier, so no data from ``cutoff`` or later leaks into its features or labels.
    """
    scoring_cutoff = lit(as_date(cutoff))
    customer_features = stage(
        star.sales("customer_id", "order_date")
        .groupBy("customer_id", "order_date")
        .count()
        .withColumn(
            "cutoff",
            explode(array(add_months(scoring_cutoff, -horizon_months), scoring_cutoff)),
        )
        .groupBy("customer_id", "cutoff")
        .agg(*_feature_and_label_aggregates(horizon_months))
        .filter(isnotnull("past_orders"))
    ).withColumn("features", array_to_vector(col("features")))
    training_df = customer_features.filter(col("cutoff") < scoring_cutoff).withColumn(
        "label", col("bought").cast("double")
    )
    scoring_df = customer_features.filter(col("cutoff") == scoring_cutoff)

    positive_rate = training_df.agg(avg("label")).first()[0]
    if positive_rate in (None, 0, 1):
        predictions = scoring_df.withColumn(
            "probability", lit(0.5 if positive_rate is None else positive_rate)
        )
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-4, tol=1e-3
        )
        predictions = (
            regression.setPredictionCol("probability")
            .fit(training_df)
            .transform(scoring_df)
        )
    return predictions.select("customer_id", "past_orders", "bought", "probability")


def _feature_and_label_aggregates(horizon_months: int) -> list[Column]:
    """Return aggregates over a customer's daily orders: features before ``cutoff`` and the label from then on."""
    order_date = col("order_date")
    age_days = when(order_date < col("cutoff"), datediff("cutoff", order_date))
    features = [
        F.min(age_days),
        F.max(age_days),
        count(age_days),
        *(count_if(age_days <= days) for days in _LOOK_BACK_DAYS),
    ]
    return [
        F.sum(when(age_days.isNotNull(), col("count"))).alias("past_orders"),
        array(*map(log1p, features)).alias("features"),
        bool_or(
            age_days.isNull() & (order_date < add_months("cutoff", horizon_months))
        ).alias("bought"),
    ]
