"""Dimensional modelling jobs that run against a data directory.

Jobs that persist output write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.modelling import dimensions
from tillhouse.modelling.facts import CUSTOMER_JOIN_KEYS
from tillhouse.modelling.star import build_star, read_star
from tillhouse.operators.winners import get_latest_records
from tillhouse.publishing.plain import PlainParquetTable
from tillhouse.quality.rules import IS_COMPLETE, clean_orders
from tillhouse.sources.inputs import read_input, read_inputs
from tillhouse.storage.staging import new_staging_path, stage
from tillhouse.storage.table import Table


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from each product's latest record, with dense surrogate keys in id order."""
    return dimensions.product_dimension(_read_catalogue(spark, data_dir))


def dim_customer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with one row per (customer, city) pair in the clean orders."""
    return dimensions.customer_pair_dimension(_read_clean_orders(spark, data_dir))


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension with one row per customer, using the city of their latest order."""
    return dimensions.build_customer_dimension(_read_clean_orders(spark, data_dir))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the clean orders. The unknown date, if present, gets key 1."""
    return dimensions.date_dimension(_read_clean_orders(spark, data_dir))


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products the new catalogue adds, removes, renames, recategorises or reprices, for pre-load review."""
    return dimensions.compare_catalogue(
        read_input(spark, data_dir, "stored_products"), _read_catalogue(spark, data_dir)
    )


def product_key_extend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and write the product dimension from the new catalogue, preserving existing surrogate keys."""
    existing_df = read_input(spark, data_dir, "stored_products")
    refreshed_df = dimensions.refresh_products(
        existing_df, _read_catalogue(spark, data_dir)
    )
    return Table(spark, output_dir or new_staging_path(spark, "dim-product")).store(
        refreshed_df
    )


def fact_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a star schema with one fact per order, from its latest complete record, and return the fact table."""
    clean_df = stage(_read_clean_orders(spark, data_dir).drop("received_at"))
    star = build_star(
        clean_df,
        get_latest_records(clean_df.filter(IS_COMPLETE), ["order_id"]),
        _read_catalogue(spark, data_dir),
    )
    return star.store(output_dir or new_staging_path(spark, "star")).facts


def fact_sales_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts joined on customer id only, so each clean row fans out to one row per city of its customer.

    This overstates revenue. Use it to reconcile against warehouses that were built that way.
    """
    clean_df = stage(_read_clean_orders(spark, data_dir).drop("received_at"))
    return build_star(
        clean_df, clean_df, _read_catalogue(spark, data_dir), CUSTOMER_JOIN_KEYS
    ).facts


def fk_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the foreign keys in the stored fact table that have no matching dimension row."""
    return read_star(spark, data_dir).dangling_keys()


def star_flatten(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a denormalised sales table for BI tools, as plain Parquet partitioned by month."""
    date_columns = ("order_date", "year", "month")
    product_columns = ("product_id", "product_name", "category")
    customer_columns = ("customer_id", "city", "segment")
    wide_df = read_star(spark, data_dir).resolve(
        "order_id",
        *date_columns,
        *product_columns,
        *customer_columns,
        "quantity",
        "revenue"
    )
    return PlainParquetTable(
        spark, output_dir or new_staging_path(spark, "sales-wide")
    ).publish(wide_df)


def _read_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_orders(*read_inputs(spark, data_dir, "raw_orders", "raw_products"))


def _read_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    return dimensions.deduplicate_catalogue(read_input(spark, data_dir, "raw_products"))
