"""Read the Parquet input tables in a data directory with their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse import schemas

INPUT_SCHEMAS = {
    "raw_orders": schemas.ORDER_FEED,
    "raw_products": schemas.PRODUCT_FEED,
    "order_csv_lines": schemas.ARCHIVED_LINES,
    "product_csv_lines": schemas.ARCHIVED_LINES,
    "customer_feed": schemas.CUSTOMER_FEED,
    "customer_id_changes": schemas.ID_CHANGE_FEED,
    "fact_batches": schemas.FACT_FEED,
    "stored_facts": schemas.FACT,
    "stored_products": schemas.DIM_PRODUCT,
    "stored_customers": schemas.CUSTOMER_HISTORY,
    "stored_dates": schemas.build_schema(
        date_key=schemas.BIGINT, calendar_date=schemas.DATE
    ),
}


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_inputs(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read several input tables from ``data_dir``, in the order given."""
    return [read_input(spark, data_dir, table_name) for table_name in table_names]
