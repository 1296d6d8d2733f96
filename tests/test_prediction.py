"""Tests for the prediction models: valid output on edge cases and accuracy on holdout data."""

from collections import Counter, defaultdict
from dataclasses import replace
from itertools import islice
from math import isfinite

import numpy
import pandas
import pytest

from tests.builders import make_df
from tests.support import collect_multiset, query_duckdb, collect_dict
from tillhouse.modelling.star import Star, read_star
from tillhouse.prediction import queries
from tillhouse.prediction.categories import learn_word_weights, predict_categories
from tillhouse.prediction.demand import forecast_orders
from tillhouse.prediction.propensity import predict_repurchase_probability
from tillhouse.prediction.recommendations import recommend_products


def filter_facts_before(star: Star, cutoff: str) -> Star:
    """Return the star schema with only the facts dated before ``cutoff``."""
    return replace(
        star,
        facts=star.facts.join(
            star.dates.where(f"date < '{cutoff}'"), "date_key", "left_semi"
        ),
    )


def get_purchases_by_customer(
    data_dir: str, date_condition: str
) -> dict[str, set[int]]:
    query = f"SELECT customer_id, list(product_key) FROM customer_sales WHERE order_date {date_condition} GROUP BY ALL"
    return {
        customer: set(products) for customer, products in query_duckdb(data_dir, query)
    }


def get_validated_recommendations(spark, data_dir: str) -> dict[str, set[int]]:
    """Return each customer's recommended products.

    Asserts that each list is complete, is ranked by score and excludes products the customer already bought.
    """
    past_purchases = get_purchases_by_customer(data_dir, "< '2025-10-01'")
    candidates = set().union(*past_purchases.values())
    recommendations = defaultdict(list)
    for row in sorted(queries.product_recommendations(spark, data_dir).collect()):
        recommendations[row.customer_id].append(row)
    assert set(recommendations) <= set(past_purchases)
    for customer, purchased in past_purchases.items():
        rows = recommendations[customer]
        products = {row.product_key for row in rows}
        scores = [row.score for row in rows]
        assert [row.position for row in rows] == list(
            range(1, min(10, len(candidates) - len(purchased)) + 1)
        )
        assert (
            len(products) == len(rows)
            and products <= candidates
            and not products & purchased
        )
        assert all(map(isfinite, scores)) and scores == sorted(scores, reverse=True)
    return {
        customer: {row.product_key for row in rows}
        for customer, rows in recommendations.items()
    }


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir", "large_dir"])
def test_segments_have_low_inertia_and_assign_customers_to_nearest_centroid(
    spark, request, data
):
    rows = queries.customer_segments(spark, request.getfixturevalue(data)).collect()
    log_features = numpy.log1p(
        numpy.maximum(
            [(row.recency_days, row.orders, row.revenue_cents) for row in rows], 0
        )
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    labels = numpy.array([row.cluster for row in rows])
    centroids = numpy.array(
        [points[labels == label].mean(axis=0) for label in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_forecast_outperforms_trailing_mean_baseline(spark, large_dir):
    baseline_sql = "SELECT category, count(*) / 28 FROM category_sales WHERE order_date BETWEEN '2025-11-06' AND '2025-12-03'"
    trailing_means = dict(query_duckdb(large_dir, f"{baseline_sql} GROUP BY ALL"))
    rows = queries.category_demand_forecast(spark, large_dir).collect()
    absolute_error = sum(abs(row.actual_orders - row.forecast_orders) for row in rows)
    assert absolute_error <= 0.8 * sum(
        abs(row.actual_orders - trailing_means.get(row.category, 0)) for row in rows
    )


def test_forecast_covers_every_category_and_day_without_data_leakage(
    spark, awkward_dir
):
    star = read_star(spark, awkward_dir)
    forecast_df = forecast_orders(star, "2025-12-04")
    expected_sql = """SELECT category, day::DATE, (
            SELECT count(*) FROM category_sales AS sold
            WHERE sold.category IS NOT DISTINCT FROM known.category AND order_date = day
        )
        FROM (SELECT DISTINCT category FROM category_sales WHERE order_date < '2025-12-04') AS known,
            generate_series(DATE '2025-12-04', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day)"""
    assert collect_multiset(forecast_df.drop("forecast_orders")) == Counter(
        query_duckdb(awkward_dir, expected_sql)
    )
    without_holdout = collect_multiset(
        forecast_orders(filter_facts_before(star, "2025-12-04"), "2025-12-04").drop(
            "actual_orders"
        )
    )
    assert collect_multiset(forecast_df.drop("actual_orders")) == without_holdout
    assert all(isfinite(orders) and orders >= 0 for *_, orders in without_holdout)


def test_predicts_category_from_product_name_tokens(spark):
    schema = "product_id string, product_name string, category string"
    train_rows = [
        ("1", "Green hose", "Garden"),
        ("2", "Long hose", "Garden"),
        ("3", "Steel SAW 20", "Tools"),
    ]
    weights = learn_word_weights(
        make_df(
            spark, schema, [*train_rows * 3, ("4", None, "Toys"), ("5", "Saw", None)]
        )
    )
    expected = {
        "saw 30": "Tools",
        "hose": "Garden",
        "unheard of": "Garden",
        "": "Garden",
        None: None,
    }
    test_df = make_df(spark, schema, [(f"new {name}", name, None) for name in expected])
    assert (
        collect_dict(
            predict_categories(test_df, weights), "product_name", "predicted_category"
        )
        == expected
    )


def test_new_or_uncategorised_products_with_names_get_known_category(
    shuffling, awkward_dir
):
    products_sql = """SELECT product_id, product_name FROM catalogue
        WHERE category IS NULL OR NOT EXISTS (FROM stored_products WHERE product_id = catalogue.product_id)"""
    labels_sql = "SELECT category FROM stored_products WHERE product_name IS NOT NULL AND category IS NOT NULL"
    names = dict(query_duckdb(awkward_dir, products_sql))
    labels = {category for (category,) in query_duckdb(awkward_dir, labels_sql)}
    predicted = collect_dict(
        queries.product_category_fill(shuffling, awkward_dir),
        "product_id",
        "predicted_category",
    )
    assert names and predicted.keys() == names.keys()
    assert all(
        predicted[product] in ({None} if name is None else labels)
        for product, name in names.items()
    )


def test_category_predictions_meet_accuracy_threshold_on_new_products(spark, large_dir):
    rows = queries.product_category_fill(spark, large_dir).dropna().collect()
    assert len(rows) >= 500
    assert sum(
        row.listed_category == row.predicted_category for row in rows
    ) >= 0.75 * len(rows)


def test_propensities_meet_auc_and_calibration_thresholds(spark, large_dir):
    result_df = queries.repeat_purchase_propensity(spark, large_dir)
    result_pdf = pandas.DataFrame(result_df.collect(), columns=result_df.columns)
    buyer_count = result_pdf.bought.sum()
    concordant_pairs = (
        result_pdf.probability.rank()[result_pdf.bought].sum()
        - buyer_count * (buyer_count + 1) / 2
    )
    assert concordant_pairs / (buyer_count * (len(result_pdf) - buyer_count)) >= 0.75
    assert abs(result_pdf.probability.mean() - result_pdf.bought.mean()) <= 0.1


def test_propensities_have_no_data_leakage_from_target_quarter(spark, awkward_dir):
    star = read_star(spark, awkward_dir)
    predictions_df = predict_repurchase_probability(star, "2025-10-01")
    expected_sql = """SELECT customer_id, count(*) FILTER (order_date < '2025-10-01') AS past_orders,
            bool_or(order_date BETWEEN '2025-10-01' AND '2025-12-31')
        FROM customer_sales GROUP BY customer_id HAVING past_orders > 0"""
    assert collect_multiset(predictions_df.drop("probability")) == Counter(
        query_duckdb(awkward_dir, expected_sql)
    )
    without_holdout = collect_dict(
        predict_repurchase_probability(
            filter_facts_before(star, "2025-10-01"), "2025-10-01"
        ),
        "customer_id",
        "probability",
    )
    assert collect_dict(predictions_df, "customer_id", "probability") == pytest.approx(
        without_holdout
    )
    assert all(0 <= probability <= 1 for probability in without_holdout.values())


def test_recommends_products_bought_by_similar_customers(spark):
    segment_products = {"gardener": range(1, 7), "builder": range(11, 17)}
    holdouts = {
        f"{segment} {holdout}": holdout
        for segment, products in segment_products.items()
        for holdout in products
    }
    sales = [
        (customer, product)
        for customer, holdout in holdouts.items()
        for product in segment_products[customer.split()[0]]
        if product != holdout
    ]
    recommendations_df = recommend_products(
        make_df(spark, "customer_id string, product_key bigint", sales), count=1
    )
    recommended = collect_dict(recommendations_df, "customer_id", "product_key")
    assert (
        sum(recommended[customer] == holdout for customer, holdout in holdouts.items())
        >= 10
    )


def test_recommendations_are_valid_on_edge_case_data(shuffling, awkward_dir):
    assert get_validated_recommendations(shuffling, awkward_dir)


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    past_purchases = get_purchases_by_customer(large_dir, "< '2025-10-01'")
    future_purchases = get_purchases_by_customer(large_dir, ">= '2025-10-01'")
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    best_sellers = {
        customer: set(islice((key for key in ranking if key not in purchased), 10))
        for customer, purchased in past_purchases.items()
    }

    def count_hits(recommendations: dict[str, set[int]]) -> int:
        return sum(
            bool(products & future_purchases.get(customer, set()))
            for customer, products in recommendations.items()
        )

    assert count_hits(
        get_validated_recommendations(spark, large_dir)
    ) >= 1.1 * count_hits(best_sellers)


@pytest.mark.parametrize(
    "job",
    [
        queries.customer_segments,
        queries.category_demand_forecast,
        queries.product_category_fill,
        queries.repeat_purchase_propensity,
        queries.product_recommendations,
    ],
)
def test_empty_warehouse_returns_no_predictions(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
