"""Upserts, using either copy-on-write with minimal rewrites or merge-on-read."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.operators.joins import null_safe_semi_join, outside
from tillhouse.operators.pruning import build_range_filter
from tillhouse.operators.winners import get_latest_records
from tillhouse.storage.table import Snapshot, Table


def upsert(
    table: Table, rows: DataFrame, keys: Sequence[str] = ("order_id",)
) -> Snapshot:
    """Upsert ``rows``, which must be unique on ``keys``, into ``table``.

    The table is created if it does not exist. The commit is atomic, so an interrupted upsert has no
    visible effect and is safe to retry. For frequent scattered updates, use a journal instead.
    """
    new_snapshot = table.prepare(rows)
    return table.commit(
        lambda base_snapshot: merge_copy_on_write(
            table, base_snapshot, new_snapshot, keys
        )
    )


def merge_copy_on_write(
    table: Table, base_snapshot: Snapshot, new_snapshot: Snapshot, keys: Sequence[str]
) -> Snapshot:
    """Merge ``new_snapshot`` into ``base_snapshot``, replacing rows with matching keys.

    A range-filtered scan of the existing keys finds the folders, in any partition, that contain matched
    rows. Only those folders are rewritten, so an insert-only batch rewrites nothing.
    """
    if not base_snapshot.folders or not new_snapshot.folders:
        return base_snapshot.plus(new_snapshot)
    incoming_df = table.read(new_snapshot)
    candidates_df = table.read(base_snapshot, with_write_id=True).filter(
        build_range_filter(incoming_df, keys[0])
    )
    affected = base_snapshot.at(
        null_safe_semi_join(candidates_df, incoming_df, keys)
        .select("write_id", *table.partition_by)
        .distinct()
        .collect()
    )
    if affected.folders:
        base_snapshot = base_snapshot.minus(affected).plus(
            table.prepare(outside(table.read(affected), incoming_df, keys))
        )
    return base_snapshot.plus(new_snapshot)


def merge_on_read(
    base_df: DataFrame,
    updates_df: DataFrame,
    keys: Sequence[str],
    precedence: Sequence[str],
) -> DataFrame:
    """Return one row per key: the latest in ``updates_df`` by ``precedence``, falling back to ``base_df``."""
    return outside(base_df, updates_df, keys).unionByName(
        get_latest_records(updates_df, keys, precedence).select(*base_df.columns)
    )
