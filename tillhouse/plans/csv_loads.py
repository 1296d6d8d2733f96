"""Load the warehouse from a directory of CSV files.

The input directory contains files or subdirectories whose names start with ``orders`` or ``products``.
Columns are matched by name using each file's header. CSV rows have no feed sequence number, so duplicate
ids are resolved by column values, which makes the result independent of file and line order.
"""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas
from tillhouse.analytics.revenue import sort_by_revenue_desc
from tillhouse.concurrency import run_concurrently
from tillhouse.modelling.dimensions import deduplicate_catalogue
from tillhouse.plans.incremental import LoadPolicy, load_new_orders
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality import rules
from tillhouse.quality.rules import Rule
from tillhouse.sources.csv_files import UNUSABLE_HEADER, read_csv_by_header
from tillhouse.sources.header_intake import report_odd_headers
from tillhouse.storage.staging import stage, staging_scope

log = logging.getLogger(__name__)


def _build_parse_error_rules(*error_suffixes: str) -> tuple[Rule, ...]:
    error_codes = (
        UNUSABLE_HEADER,
        *(f"malformed_{suffix}" for suffix in error_suffixes),
    )
    return tuple(Rule(code, f"parse_error = '{code}'") for code in error_codes)


CSV_POLICY = LoadPolicy(
    rules=(
        *_build_parse_error_rules("line", "order_id", "quantity", "order_date"),
        *rules.STRICT_RULES,
        Rule("invalid_order_id", "order_id <= 0"),
    ),
    precedence=("order_date", "quantity", "product_id", "customer_id", "customer_city"),
    screen_unnumbered=True,
)

# A rebuild does not use the order id as a key, so it accepts rows with a missing or malformed id.
REBUILD_RULES = (
    *_build_parse_error_rules("line", "quantity", "order_date"),
    *rules.BASIC_RULES,
    rules.MISSING_PRODUCT,
    rules.MISSING_DATE,
)


def load_csv_files(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> DataFrame:
    """Load the orders above the warehouse's watermark and return revenue by category, highest first."""
    warehouse = Warehouse(spark, warehouse_dir)
    with staging_scope(spark):
        load_new_orders(warehouse, *ingest_csv_inputs(warehouse, input_dir), CSV_POLICY)
    return sort_by_revenue_desc(
        warehouse.revenue_report.read().select("category", "total_revenue")
    )


def rebuild_from_csv(
    spark: SparkSession, input_dir: str, warehouse_dir: str
) -> Warehouse:
    """Overwrite the fact table with one row per valid order line, partitioned by month, ignoring the watermark.

    Existing surrogate keys are preserved, so the old facts stay readable until the new ones are committed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    with staging_scope(spark):
        orders_df, catalogue_df = ingest_csv_inputs(warehouse, input_dir)
        tagged_df = stage(rules.tag_orders(orders_df, catalogue_df, REBUILD_RULES))
        clean_df = tagged_df.filter(rules.IS_CLEAN)
        run_concurrently(
            spark,
            partial(warehouse.quarantine_rejects, tagged_df),
            partial(warehouse.extend_dimensions, clean_df, catalogue_df),
        )
        snapshot = warehouse.replace_facts(
            warehouse.facts_for(clean_df), repeats_orders=True
        )
    warehouse.refresh_report()
    for path in warehouse.facts.table.paths(snapshot):
        log.info("wrote partition %s", path)
    return warehouse


def ingest_csv_inputs(
    warehouse: Warehouse, input_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the order lines and the catalogue, deduplicated to each product's highest-priced record.

    Product files are always a full extract, so their malformed rows overwrite those previously quarantined.
    Likewise, ``odd_headers`` is overwritten with the files that have a non-standard header.
    """
    spark = warehouse.spark
    (products_df, product_files_df), (orders_df, order_files_df) = run_concurrently(
        spark,
        partial(read_csv_by_header, spark, f"{input_dir}/products*", schemas.PRODUCT),
        partial(read_csv_by_header, spark, f"{input_dir}/orders*", schemas.ORDER),
    )
    catalogue_df, *_ = run_concurrently(
        spark,
        partial(
            stage,
            deduplicate_catalogue(
                products_df, ("unit_price", "category", "product_name")
            ),
        ),
        partial(
            warehouse.faulty_listings.overwrite,
            products_df.filter("parse_error IS NOT NULL"),
        ),
        partial(
            report_odd_headers,
            order_files_df.unionByName(product_files_df),
            warehouse.odd_headers,
        ),
    )
    return orders_df.drop("header_status"), catalogue_df
