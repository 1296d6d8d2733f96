"""Helpers for safely referencing columns with arbitrary, user-supplied names."""

from pyspark.sql import Column
from pyspark.sql.functions import col


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, handling embedded dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the top-level column ``name`` without interpreting dots as nested field access."""
    return col(quoted(name))
