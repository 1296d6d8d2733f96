"""Quality-gated load that holds back entire batches whose rejection rate is too high."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DateLike, as_date
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.metrics import ALERT_THRESHOLD
from tillhouse.quality.quarantine import append_unseen
from tillhouse.quality.rules import BASIC_RULES, IS_LOADABLE, Rule, tag_orders
from tillhouse.storage.files import ZSTD_OPTIONS
from tillhouse.storage.staging import stage, staging_scope


def load_with_quality_gate(
    warehouse: Warehouse,
    batches: DataFrame,
    catalogue: DataFrame,
    threshold: float = ALERT_THRESHOLD,
    rules: Sequence[Rule] = BASIC_RULES,
) -> list[date]:
    """Load each ``load_date`` of ``batches`` unless its rejection rate is above ``threshold``.

    A failing batch triggers an alert and is held in full for ``release_batches``. Returns the held dates.
    Metrics are stored and rejects quarantined for all batches. The high-water mark is not used. If a
    date is split across several calls, each part is evaluated separately and all held parts are retained.
    """
    with staging_scope(warehouse.spark):
        tagged = stage(
            tag_orders(batches, catalogue, rules, best_sellers=True), **ZSTD_OPTIONS
        )
        held_dates = [
            alert.load_date for alert in warehouse.record_quality(tagged, threshold)
        ]
        is_held = col("load_date").isin(held_dates)
        run_concurrently(
            warehouse.spark,
            partial(warehouse.quarantine_rejects, tagged),
            partial(
                append_unseen,
                warehouse.held_batches,
                tagged.filter(is_held),
                tagged.columns,
                is_held,
            ),
            partial(
                warehouse.store_orders,
                tagged.filter(~is_held).filter(IS_LOADABLE),
                catalogue,
            ),
        )
    return held_dates


def release_batches(warehouse: Warehouse, load_dates: Iterable[DateLike]) -> None:
    """Load the valid rows of held batches, using prices from the product dimension.

    Orders corrected since the batch was held keep their newer facts.
    """
    held_table = warehouse.held_batches
    requested_partitions = {(as_date(day).isoformat(),) for day in load_dates}
    batches = held_table.snapshot().within(requested_partitions)
    if missing_dates := sorted(
        day for (day,) in requested_partitions - batches.partitions
    ):
        raise LookupError(
            f"no batch of {', '.join(missing_dates)} is held in {warehouse.folder}"
        )
    if requested_partitions:
        with staging_scope(warehouse.spark):
            warehouse.store_orders(
                held_table.read(batches).filter(IS_LOADABLE), catalogue=None
            )
        held_table.commit(lambda base: base.minus(batches))
