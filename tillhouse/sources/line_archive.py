"""Helpers for CSV files archived as a table of ``file_name``, ``line_no`` and ``line_text``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    regexp_extract,
    sha2,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from tillhouse.functions.paths import percent_decode
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage

LINES_PER_PART = 250_000


def nullify_headers(lines: DataFrame) -> DataFrame:
    """Set each header's ``line_text`` to null instead of dropping it, so that a header-only file still has a row."""
    return lines.withColumn("line_text", when(col("line_no") > 1, col("line_text")))


def unpack_files(
    lines: DataFrame,
    schema: StructType | None,
    folder: str,
    lines_per_part: int = LINES_PER_PART,
) -> str:
    """Restore archived files into the new directory ``folder`` and return its path.

    Each file is written to ``archived=<hash of its name>/``, which is a valid path on any file system.
    Long files are split into parts so that they can be written in parallel. Each part preserves line order and
    starts with the header for ``schema`` if one is given, or else the file's own header (empty if it has none).
    """
    part = expr(f"line_no div {lines_per_part}").alias("part")
    partitioned_df = lines.select(
        sha2("file_name", 256).alias("archived"), part, "line_no", "line_text"
    )
    parts = partitioned_df.select("archived", "part").distinct()
    if schema is None:
        original_headers = partitioned_df.filter("line_no = 1").select(
            "archived", "line_text"
        )
        headers = parts.join(original_headers, "archived", "left").fillna(
            {"line_text": ""}
        )
        data_lines = partitioned_df.filter("line_no != 1")
    else:
        headers = parts.withColumn("line_text", lit(",".join(schema.names)))
        data_lines = partitioned_df.filter("line_no > 1")
    (
        data_lines.unionByName(headers, allowMissingColumns=True)
        .repartition("archived", "part")
        .sortWithinPartitions("archived", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("archived", "part")
        .text(folder)
    )
    return folder


def archived_names(lines: DataFrame) -> DataFrame:
    """Return a lookup table mapping each ``archived`` hash to its original ``file_name``."""
    return stage(
        lines.select("file_name")
        .distinct()
        .withColumn("archived", sha2("file_name", 256))
    )


def with_file_name(df: DataFrame, file_names: DataFrame | None = None) -> DataFrame:
    """Replace the ``source_file`` path with the original ``file_name``.

    This is the path's base name or, for restored files, the name found in ``file_names``; see ``archived_names``.
    """
    path = percent_decode(col("source_file"))
    name = substring_index(path, "/", -1)
    if file_names is not None:
        name_hash = regexp_extract(path, r"/archived=(\w+)/part=[^/]+/[^/]+\z", 1)
        df = lookup(df.withColumn("archived", name_hash), file_names, ["archived"])
        name = coalesce("file_name", name)
    return df.withColumn("file_name", name).drop("source_file", "archived")
