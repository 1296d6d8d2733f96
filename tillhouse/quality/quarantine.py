"""Quarantine handling: rejected rows are stored with their reject reason instead of failing the load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from tillhouse.operators.joins import fits_broadcast, lookup
from tillhouse.operators.pruning import build_range_filter
from tillhouse.quality.rules import BASIC_RULES, IS_CLEAN, IS_REJECTED, Rule, tag_orders
from tillhouse.storage.staging import stage
from tillhouse.storage.table import Table

# Audit columns identifying the load that first saw a row. They are excluded from the deduplication key.
_LOAD_COLUMNS = ("load_date", "mark_before")


def quarantine_new_rejects(
    quarantine: Table, rejected_df: DataFrame, ids: Column | None = None
) -> None:
    """Append the rejected rows that are not already quarantined; see ``append_unseen``.

    The same rejects reappear when a load is rerun, and for as long as they are above the
    high-water mark. Rows are matched on all columns except the load audit columns.
    """
    append_unseen(
        quarantine,
        rejected_df,
        [name for name in rejected_df.columns if name not in _LOAD_COLUMNS],
        ids,
    )


def append_unseen(
    table: Table, orders: DataFrame, identity: Sequence[str], ids: Column | None = None
) -> None:
    """Append the ``orders`` whose ``identity`` key is not in the table yet, keeping duplicates within the batch.

    The table scan is pruned to the batch's order id range. Computing that range takes an extra pass over
    the orders, unless ``ids`` supplies a predicate that is known to hold for all of them.
    """
    snapshot = table.snapshot()
    if snapshot.folders:
        pruned_df = table.read(snapshot).filter(
            build_range_filter(orders, "order_id") if ids is None else ids
        )
        existing_keys = pruned_df.select(*identity).distinct()
        if not fits_broadcast(existing_keys):
            # The size estimate covers the whole table. Staging reveals the actual size, which is usually
            # small enough to skip hot key detection.
            existing_keys = stage(existing_keys)
        orders = lookup(orders, existing_keys, identity, "left_anti", nulls_match=True)
    table.append(orders)


def replay_quarantine(
    quarantine: Table,
    clean_table: Table,
    products: DataFrame,
    rules: Sequence[Rule] = BASIC_RULES,
) -> DataFrame:
    """Revalidate the quarantined rows and move those that now pass to ``clean_table``.

    Returns the replayed rows with their original reason in ``first_reason`` and the current one in ``reject_reason``.

    ``clean_table`` must be partitioned by ``release``. Released rows overwrite the partition for the
    quarantine version they came from, so retrying a replay that failed between its two commits
    does not create duplicates.
    """
    if clean_table.partition_by != ("release",):
        raise ValueError("the table of clean orders must be partitioned by release")
    snapshot = quarantine.snapshot()
    quarantined_df = quarantine.read(snapshot)
    replayed_df = tag_orders(
        quarantined_df.withColumnRenamed("reject_reason", "first_reason"),
        products,
        rules,
    )
    released_df = replayed_df.filter(IS_CLEAN).drop("first_reason", "reject_reason")
    clean_table.replace_partitions(
        released_df.withColumn("release", lit(snapshot.version)), [[snapshot.version]]
    )
    quarantine.replace_folders(
        snapshot, replayed_df.filter(IS_REJECTED).select(*quarantined_df.columns)
    )
    return replayed_df
