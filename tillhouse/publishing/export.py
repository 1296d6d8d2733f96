"""Export CSV files with a manifest for a warehouse's bulk loader.

The files follow RFC 4180 in UTF-8. Nulls are written as empty fields and empty strings as ``""``.
"""

import json
from collections.abc import Mapping
from functools import partial, reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
)
from pyspark.sql.types import StructField, StructType

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.storage.files import FileSystem

MANIFEST_FILE = "manifest.json"

# Multiline CSV files are not splittable, so limit each file to a size that one task can read.
ROWS_PER_FILE = 2_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_tables(
    spark: SparkSession, tables: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table to a subfolder of the new ``folder``, then write the manifest.

    The manifest lists each table's files, column types and row count. It is written last, so its
    presence marks the export as complete.
    """
    fs = FileSystem(spark, folder)

    def export_table(name: str, df: DataFrame) -> dict[str, Any]:
        df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(
            f"{folder}/{name}"
        )
        return {
            "table": name,
            "files": [
                f"{name}/{file}"
                for file in fs.names_in(f"{folder}/{name}")
                if file.endswith(".csv")
            ],
            "columns": df.schema.toDDL(),
            "row_count": df.count(),
        }

    manifest_entries = run_concurrently(
        spark, *(partial(export_table, name, df) for name, df in tables.items())
    )
    fs.create_text(f"{folder}/{MANIFEST_FILE}", json.dumps(manifest_entries, indent=2))


def read_export(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the tables of an export using the schemas in its manifest."""
    # The default nullValue also matches empty strings. With a sentinel that never occurs in the data,
    # only unquoted empty fields are read as null.
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "lineSep": "\n",
        "nullValue": uuid4().hex,
        "mode": "FAILFAST",
    }
    return {
        entry["table"]: spark.read.options(**options).csv(
            f"{folder}/{entry['table']}", StructType.fromDDL(entry["columns"])
        )
        for entry in json.loads(
            FileSystem(spark, folder).read_text(f"{folder}/{MANIFEST_FILE}")
        )
    }


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts and total text length per table and column, for reconciliation."""

    def compute_column_totals(field: StructField) -> Column:
        text_length = (
            coalesce(F.sum(length(field.name)), lit(0))
            if field.dataType == schemas.TEXT
            else lit(None)
        )
        return struct(
            lit(field.name).alias("column_name"),
            count("*").alias("row_count"),
            (count("*") - count(field.name)).alias("null_count"),
            count_distinct(field.name).alias("distinct_count"),
            text_length.cast("bigint").alias("text_length"),
        )

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        totals_df = df.agg(
            array(*map(compute_column_totals, df.schema)).alias("columns")
        )
        return totals_df.select(lit(name).alias("table_name"), inline("columns"))

    return reduce(
        DataFrame.unionByName,
        (compute_table_totals(name, df) for name, df in tables.items()),
    )
