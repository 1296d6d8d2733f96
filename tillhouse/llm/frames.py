"""Shared helpers for handling operator inputs and intermediate tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession

from tillhouse.llm.expressions import text_digest
from tillhouse.operators.joins import lookup
from tillhouse.storage.staging import stage, staging_scope

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stash_columns(
    df: DataFrame, *used_columns: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Give all columns except ``used_columns`` temporary names, and return the result with a function to restore them.

    This lets an operator add working columns without name collisions. ``restore_columns(result_df, **added_columns)``
    selects the columns of ``df`` followed by ``added_columns``; an added column replaces any of the same name.
    """
    temp_names = [
        name if name in used_columns else f"_extra_{index}"
        for index, name in enumerate(df.columns)
    ]

    def restore_columns(result_df: DataFrame, **added_columns: Column) -> DataFrame:
        original_names = {
            temp_name: name
            for temp_name, name in zip(temp_names, df.columns, strict=True)
            if name.lower() not in added_columns
        }
        # Restore the names after the select, or the added expressions could resolve them as lateral column aliases.
        added_exprs = (
            expr.alias(f"_added_{name}") for name, expr in added_columns.items()
        )
        return result_df.select(*original_names, *added_exprs).toDF(
            *original_names.values(), *added_columns
        )

    return df.toDF(*temp_names), restore_columns


def join_on_digest(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join ``docs`` to ``lookup_df`` on the ``digest`` of each document's text."""
    return lookup(docs.withColumn("digest", text_digest()), lookup_df, ["digest"])


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Keep the disk usage of a multi-step job close to that of its largest step.

    Data staged inside the ``with`` block is deleted on exit, unless it was staged with the yielded function.
    Every step is staged to the shared directory, so its shuffle files are cleaned up as soon as it finishes.
    """
    outer_context = copy_context()
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with staging_scope(spark):
            yield lambda df: outer_context.run(stage, df)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
