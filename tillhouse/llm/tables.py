"""Read the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``benchmark`` or ``conversations`` table from Parquet.

    ``documents`` has (doc_id, text, source), ``benchmark`` has (item_id, text), and ``conversations`` has
    (conv_id, turn, role, text). Any of them may have additional columns.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
