"""Incremental load of orders above the high-water mark."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, when

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.modelling.dimensions import collect_epoch_days, epoch_days_to_order_dates
from tillhouse.modelling.facts import PRICING_COLUMNS
from tillhouse.operators.figures import Figures
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.literals import literal_rows
from tillhouse.operators.winners import DELIVERY_PRECEDENCE
from tillhouse.plans.warehouse import Warehouse
from tillhouse.quality.rules import (
    BASIC_RULES,
    COMPLETENESS_RULES,
    IS_CLEAN,
    IS_LOADABLE,
    IS_REJECTED,
    Rule,
    probe_for_loadable_order,
    tag_orders,
)
from tillhouse.storage.files import ZSTD_OPTIONS
from tillhouse.storage.mark import is_above_mark
from tillhouse.storage.staging import stage, staging_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadPolicy:
    """Settings for selecting, validating and deduplicating a source's orders.

    Deduplication keeps each order's highest-ranked loadable row by ``precedence``. Rows without a positive
    order id are never above the high-water mark; ``screen_unnumbered`` includes them so ``rules`` can reject them.
    The last ``look_back`` ids up to the mark are reprocessed to pick up late-arriving and corrected orders.
    """

    rules: Sequence[Rule] = BASIC_RULES
    precedence: Sequence[str] = DELIVERY_PRECEDENCE
    screen_unnumbered: bool = False
    look_back: int = 0

    def takes(self, mark: int) -> Column:
        """Return the predicate that selects the rows to process for the high-water mark ``mark``."""
        return is_above_mark(
            mark - self.look_back, or_unnumbered=self.screen_unnumbered
        )


FEED_POLICY = LoadPolicy()


class RunLog(NamedTuple):
    """Summary of one run. ``incomplete_rows`` counts clean rows that lack a product or date and produce no fact."""

    run_no: int
    mark_before: int
    new_rows: int
    clean_rows: int
    rejected_rows: int
    incomplete_rows: int
    fact_rows: int
    mark_after: int
    up_to_date: bool


_RUN_LOG_SCHEMA = schemas.build_schema(
    **{
        **dict.fromkeys(RunLog._fields, schemas.BIGINT),
        "run_no": schemas.INT,
        "up_to_date": schemas.BOOLEAN,
    }
)


class Tally(NamedTuple):
    """Counts of a run's new rows, and the order dates of the loaded rows as epoch days."""

    clean: int = 0
    rejected: int = 0
    loadable: int = 0
    highest_clean_id: int | None = None
    days: Sequence[int] = ()

    def mark_after(self, mark: int) -> int:
        """Return the high-water mark after loading these rows. It never decreases."""
        return (
            mark if self.highest_clean_id is None else max(mark, self.highest_clean_id)
        )


def load_new_orders(
    warehouse: Warehouse,
    orders: DataFrame,
    catalogue: DataFrame,
    policy: LoadPolicy = FEED_POLICY,
) -> RunLog:
    """Incrementally load ``orders`` using prices from ``catalogue``, which must have one row per product.

    New rows are validated, rejects are quarantined and loadable rows are upserted. Only then does the
    high-water mark advance to the highest clean order id, so an interrupted run is safe to rerun. Every
    run appends an entry to the run log and refreshes the revenue report.
    """
    mark = warehouse.mark.read()
    new_orders = orders.filter(policy.takes(mark))
    stats = Tally()
    # Early pricing needs product surrogate keys up front, and only a run that will write facts may assign them.
    price_early = should_price_early(catalogue) and probe_for_loadable_order(
        new_orders, catalogue, policy.rules
    )
    if price_early or not new_orders.isEmpty():
        with staging_scope(warehouse.spark):
            if price_early:
                tagged, stats = tag_and_price(
                    warehouse, new_orders, catalogue, policy.rules
                )
            else:
                tagged, stats = tag_and_count(new_orders, catalogue, policy.rules)
            steps = []
            if stats.rejected:
                steps.append(
                    partial(warehouse.quarantine_rejects, tagged, policy.takes(mark))
                )
            if stats.loadable:
                loadable = tagged.filter(IS_LOADABLE)
                order_dates = epoch_days_to_order_dates(warehouse.spark, stats.days)
                pending_catalogue = None if price_early else catalogue
                steps.append(
                    partial(
                        warehouse.store_orders,
                        loadable,
                        pending_catalogue,
                        policy.precedence,
                        order_dates,
                    )
                )
            run_concurrently(warehouse.spark, *steps)
        advance_high_water_mark(warehouse, stats)
    warehouse.refresh_report()
    return log_run(warehouse, mark, stats)


def retry_rejects(
    warehouse: Warehouse, catalogue: DataFrame, policy: LoadPolicy = FEED_POLICY
) -> None:
    """Revalidate quarantined rows, e.g. after a catalogue update, and load those that now pass.

    Regular loads do not revisit rows that the high-water mark has passed. Rows are removed from
    quarantine only after their facts are written, so an interrupted retry is safe to rerun.
    """
    snapshot = warehouse.quarantine.snapshot()
    if not snapshot.folders:
        return
    with staging_scope(warehouse.spark):
        revalidated = stage(
            tag_orders(
                warehouse.quarantine.read(snapshot),
                catalogue,
                (*policy.rules, *COMPLETENESS_RULES),
            )
        )
        warehouse.store_orders(
            revalidated.filter(IS_CLEAN), catalogue, policy.precedence
        )
        warehouse.quarantine.replace_folders(snapshot, revalidated.filter(IS_REJECTED))


def should_price_early(catalogue: DataFrame) -> bool:
    """Return whether ``catalogue`` is too large to broadcast, so a separate price join would reshuffle the orders."""
    return not fits_broadcast(catalogue.select("product_id", "unit_price"))


def tag_and_price(
    warehouse: Warehouse, orders: DataFrame, catalogue: DataFrame, rules: Sequence[Rule]
) -> tuple[DataFrame, Tally]:
    """Refresh the product dimension, then run ``tag_and_count``, adding ``PRICING_COLUMNS`` in the same join."""
    warehouse.refresh_products(catalogue)
    return tag_and_count(
        orders, warehouse.price_list(catalogue), rules, carry=PRICING_COLUMNS
    )


def tag_and_count(
    orders: DataFrame,
    catalogue: DataFrame,
    rules: Sequence[Rule],
    carry: Sequence[str] = (),
) -> tuple[DataFrame, Tally]:
    """Stage the tagged orders with the catalogue columns in ``carry``, collecting load stats in the same pass."""
    metrics = Figures(
        clean=count_if(expr(IS_CLEAN)),
        rejected=count_if(expr(IS_REJECTED)),
        loadable=count_if(expr(IS_LOADABLE)),
        highest_clean_id=F.max(when(expr(IS_CLEAN), col("order_id"))),
        days=collect_epoch_days(when(expr(IS_LOADABLE), col("order_date"))),
    )
    tagged = stage(
        metrics.watch(
            tag_orders(orders, catalogue, rules, best_sellers=True, carry=carry)
        ),
        **ZSTD_OPTIONS
    )
    return tagged, Tally(*(metrics[name] for name in Tally._fields))


def advance_high_water_mark(warehouse: Warehouse, stats: Tally) -> None:
    """Advance the high-water mark to the run's highest clean order id. Call only after its facts are written."""
    mark = warehouse.mark.read()
    if stats.mark_after(mark) != mark:
        warehouse.mark.save(stats.mark_after(mark))


def log_run(warehouse: Warehouse, mark_before: int, stats: Tally) -> RunLog:
    """Append a completed run to the run log. Counts come from ``stats`` and metadata, so no table is scanned."""
    entry = RunLog(
        run_no=warehouse.runs.snapshot().properties.get("run_no", 0) + 1,
        mark_before=mark_before,
        new_rows=stats.clean + stats.rejected,
        clean_rows=stats.clean,
        rejected_rows=stats.rejected,
        incomplete_rows=stats.clean - stats.loadable,
        fact_rows=warehouse.facts.snapshot().properties.get("row_count", 0),
        mark_after=stats.mark_after(mark_before),
        up_to_date=stats.clean + stats.rejected == 0,
    )
    warehouse.runs.append(
        literal_rows(warehouse.spark, [entry], _RUN_LOG_SCHEMA), run_no=entry.run_no
    )
    log.info("%s", entry)
    return entry
