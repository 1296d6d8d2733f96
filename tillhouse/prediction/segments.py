"""Behavioural customer segmentation."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, greatest, lit, log1p, stddev_pop

_RFM_COLUMNS = ("recency_days", "orders", "revenue_cents")


def segment_customers(
    rfm_df: DataFrame, num_clusters: int = 5, seed: int = 1, num_runs: int = 4
) -> DataFrame:
    """Add a k-means ``cluster`` column to the output of ``compute_rfm_metrics``.

    The metrics are long-tailed, so they are log-transformed and standardised. K-means can converge to
    a poor local optimum, so it is fitted ``num_runs`` times and the lowest-cost model is used.
    """
    log_cols = [log1p(greatest(name, lit(0))) for name in _RFM_COLUMNS]
    means, stddevs = rfm_df.agg(
        array(*map(avg, log_cols)), array(*map(stddev_pop, log_cols))
    ).first()
    if not any(stddevs):
        return rfm_df.withColumn("cluster", lit(0))
    scaled_cols = (
        (col - mean) / stddev
        for col, mean, stddev in zip(log_cols, means, stddevs, strict=True)
        if stddev
    )
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    estimators = (
        KMeans(
            k=num_clusters,
            seed=seed + n,
            maxIter=50,
            tol=0.005,
            predictionCol="cluster",
        )
        for n in range(num_runs)
    )
    best_model = min(
        (estimator.fit(features_df) for estimator in estimators),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df).drop("features")
