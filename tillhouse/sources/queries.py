"""CSV ingestion jobs for a data directory.

Jobs that persist results write to ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.csv_files import ingest_csv
from tillhouse.sources.inference import infer_types
from tillhouse.sources.inputs import read_input
from tillhouse.sources.line_archive import unpack_files, nullify_headers
from tillhouse.storage.staging import new_staging_path
from tillhouse.storage.table import Table


def orders_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the order CSV files as typed rows, with a ``parse_error`` for each malformed line."""
    return _ingest_archive(
        read_input(spark, data_dir, "order_csv_lines"), schemas.ORDER, output_dir
    )


def products_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the product CSV files as typed rows, with a ``parse_error`` for each malformed line."""
    return _ingest_archive(
        read_input(spark, data_dir, "product_csv_lines"), schemas.PRODUCT, output_dir
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each order file and flag drift from the declared schema."""
    return infer_types(
        nullify_headers(read_input(spark, data_dir, "order_csv_lines")),
        schemas.ORDER,
        "file_name",
    )


def _ingest_archive(
    lines: DataFrame, schema: StructType, output_dir: str | None
) -> DataFrame:
    spark = lines.sparkSession
    landing_dir = unpack_files(lines, schema, new_staging_path(spark, "csv-input"))
    staged_df = ingest_csv(
        landing_dir,
        schema,
        Table(spark, output_dir or new_staging_path(spark, "csv-rows")),
    )
    return staged_df.select(*schema.names, "parse_error")
