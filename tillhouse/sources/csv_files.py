"""Parse CSV files into typed rows, recording malformed lines and values as parse errors instead of failing.

Files must have a header and one record per line. Directories are searched recursively and large files are split
across tasks. The input is read only once: the lines are staged, and all later steps use the staged copy.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    coalesce,
    col,
    equal_null,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    size,
    translate,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.compare import all_of
from tillhouse.functions.csv_text import parse_value, split_fields
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage
from tillhouse.storage.table import Table

MALFORMED_LINE = "malformed_line"
UNUSABLE_HEADER = "unusable_header"
STANDARD = "standard"
REORDERED = "reordered"
UNUSABLE = "unusable"


def read_csv(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> DataFrame:
    """Read CSV files with the declared ``schema``, mapping fields by position and ignoring the header.

    Each non-empty line after the header yields one row, with its file path in ``source_file``; see ``parse_lines``.
    """
    return parse_lines(read_lines(spark, paths), schema)


def read_csv_by_header(
    spark: SparkSession, paths: str | Sequence[str], schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Like ``read_csv``, but map fields by each file's header. Also returns each file's ``header_status``.

    Names are compared untrimmed, ignoring ASCII case. The status is ``standard`` if the header is exactly the
    schema's names in order, ``reordered`` if each occurs once, and otherwise ``unusable``. Extra fields are
    ignored. Every line under an unusable header yields all nulls, with ``parse_error`` set to ``unusable_header``.
    """
    expected_names = [name.lower() for name in schema.names]
    lines = _stage_lines(spark, paths, header_holds=expected_names[0])
    header_names = col("names")
    status = col("header_status")
    has_each_column_once = all_of(
        size(header_names) - size(array_remove(header_names, name)) == 1
        for name in expected_names
    )
    header_candidates = lines.filter(isnotnull("header")).select(
        col("line_id").alias("header_id"), "header"
    )
    headers = stage(
        _find_header_ids(lines)
        .join(header_candidates, "header_id", "left")
        .withColumn(
            "names",
            split_fields(
                translate("header", string.ascii_uppercase, string.ascii_lowercase)
            ),
        )
        .withColumn(
            "header_status",
            when(header_names == lit(expected_names), STANDARD).when(
                has_each_column_once, REORDERED
            ),
        )
        .select(
            "source_file",
            "header_id",
            when(status.isNotNull(), size(header_names)).alias("width"),
            array(
                *(
                    array_position(header_names, name).cast("int") - 1
                    for name in expected_names
                )
            ).alias("places"),
            coalesce(status, lit(UNUSABLE)).alias("header_status"),
        )
    )
    parsed_df = parse_lines(
        _join_headers(headers, lines), schema, col("width"), col("places")
    ).drop("width", "places")
    error = when(status == UNUSABLE, UNUSABLE_HEADER).otherwise(col("parse_error"))
    return parsed_df.withColumn("parse_error", error), headers.select(
        "source_file", "header_status"
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Return the ``source_file`` and raw ``line_text`` of every non-empty line, skipping each file's first line."""
    lines = _stage_lines(spark, paths)
    return _join_headers(stage(_find_header_ids(lines)), lines)


def with_fields(lines: DataFrame, field_count: Column | int) -> DataFrame:
    """Split ``line_text`` into a ``fields`` array, which is null unless it has exactly ``field_count`` elements."""
    # The generator blocks predicate pushdown. Without it, every downstream filter would split the line again.
    split_df = lines.withColumn(
        "fields", explode(array(split_fields(col("line_text"))))
    )
    return split_df.withColumn(
        "fields", when(size("fields") == field_count, col("fields"))
    )


def parse_lines(
    lines: DataFrame,
    schema: StructType,
    field_count: Column | None = None,
    positions: Column | None = None,
) -> DataFrame:
    """Parse ``line_text`` into the columns of ``schema`` and a ``parse_error``.

    Each line has ``field_count`` fields with the columns at ``positions``; the default is the schema's layout.
    A line with the wrong field count or invalid quoting yields all nulls and ``malformed_line``.
    A field that fails to parse becomes null, and the first such field sets ``malformed_<column>``. Only
    lines with an error keep their ``line_text``. Other columns of ``lines`` pass through.
    """
    parsed_columns = {}
    error = when(isnull("fields"), MALFORMED_LINE)
    for index, column in enumerate(schema):
        raw_value = get("fields", index if positions is None else positions[index])
        type_name = column.dataType.simpleString()
        parsed_columns[column.name] = parse_value(raw_value, type_name)
        if type_name != "string":
            error = error.when(
                isnull(column.name) & (raw_value != ""), f"malformed_{column.name}"
            )
    return (
        with_fields(lines, len(schema) if field_count is None else field_count)
        .withColumns(parsed_columns)
        .withColumn("parse_error", error)
        .withColumn("line_text", when(isnotnull("parse_error"), col("line_text")))
        .select(*schema.names, "parse_error", *lines.columns)
    )


def ingest_csv(
    paths: str | Sequence[str], schema: StructType, staging_table: Table
) -> DataFrame:
    """Overwrite ``staging_table`` with the parsed files, including malformed lines, and read it back."""
    return staging_table.store(read_csv(staging_table.spark, paths, schema))


def _stage_lines(
    spark: SparkSession, paths: str | Sequence[str], header_holds: str | None = None
) -> DataFrame:
    """Stage all lines, assigning a monotonically increasing ``line_id`` to those in each file's first split.

    Spark's CSV source would drop whitespace-only lines, and its text source does not identify a file's first line.
    The few candidate header lines are copied to a ``header`` column, so finding them avoids scanning the rest.
    """
    line = col("value")
    is_first_split = col("_metadata.file_block_start") == 0
    is_header_candidate = (
        is_first_split & lower(line).contains(header_holds)
        if header_holds
        else lit(False)
    )
    return stage(
        spark.read.text(paths, recursiveFileLookup=True).select(
            col("_metadata.file_path").alias("source_file"),
            line.alias("line_text"),
            when(is_first_split, monotonically_increasing_id()).alias("line_id"),
            when(is_header_candidate, line).alias("header"),
        )
    )


def _find_header_ids(lines: DataFrame) -> DataFrame:
    return lines.groupBy("source_file").agg(F.min("line_id").alias("header_id"))


def _join_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each data line to its file's header metadata, dropping header lines and empty lines."""
    joined_df = lookup(
        lines.filter(col("line_text") != "").drop("header"),
        headers,
        ["source_file"],
        "inner",
    )
    return joined_df.filter(~equal_null("line_id", "header_id")).drop(
        "line_id", "header_id"
    )
