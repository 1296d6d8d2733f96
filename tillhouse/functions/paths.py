"""Helpers for the file paths Spark reports in ``_metadata.file_path``."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, url_decode


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes. Plus signs are preserved because, unlike in a query string, they are literal in paths."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
