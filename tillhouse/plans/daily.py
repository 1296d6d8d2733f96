"""Scheduled daily pipeline with data quality metrics and SCD Type 2 customer history."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DateLike, as_date
from tillhouse.modelling.dimensions import collect_epoch_days, epoch_days_to_order_dates
from tillhouse.modelling.facts import PRICING_COLUMNS, has_pricing_columns
from tillhouse.operators.figures import Figures
from tillhouse.operators.winners import get_latest_records
from tillhouse.plans.incremental import (
    LoadPolicy,
    RunLog,
    Tally,
    advance_high_water_mark,
    log_run,
    tag_and_price,
    tag_and_count,
    should_price_early,
)
from tillhouse.plans.warehouse import (
    LINEAGE_SCHEMA,
    Warehouse,
    should_repartition_by_month,
)
from tillhouse.quality.metrics import ALERT_THRESHOLD
from tillhouse.quality.rules import IS_CLEAN, IS_LOADABLE, STRICT_RULES
from tillhouse.storage.files import ZSTD_OPTIONS
from tillhouse.storage.staging import stage, staging_scope

log = logging.getLogger(__name__)

STRICT_FEED_POLICY = LoadPolicy(STRICT_RULES)


@dataclass(frozen=True)
class DailyRun:
    """Run the ingest, validate, model, load and optimize stages on an empty or existing warehouse.

    Stages are idempotent. A failed stage is retried up to ``retries`` times, ``retry_delay`` seconds
    apart. A rejection rate above ``threshold`` stores an alert and passes it to ``on_alert``, but
    does not stop the run. ``policy`` controls how orders are selected, validated and deduplicated.

    Rejected rows that stay above the high-water mark are read again on every run. Unless
    ``recount_rejects`` is set, they count only towards the rejection rate of the first run that reads them.
    """

    warehouse: Warehouse
    run_date: DateLike
    threshold: float = ALERT_THRESHOLD
    retries: int = 3
    retry_delay: float = 300
    on_alert: Callable[[Row], None] | None = None
    policy: LoadPolicy = STRICT_FEED_POLICY
    recount_rejects: bool = False

    def run(self, orders: DataFrame, catalogue: DataFrame) -> RunLog:
        """Load new ``orders`` using prices from ``catalogue``, which must have one row per product.

        Every run refreshes the revenue report, appends an entry to the run log and returns that entry.
        """
        with staging_scope(self.warehouse.spark):
            mark, batch = self._attempt(self.ingest, orders)
            stats = Tally()
            if batch is not None:
                valid_orders, stats = self._attempt(
                    self.validate, batch, catalogue, mark
                )
                self._attempt(
                    self.model,
                    valid_orders,
                    catalogue,
                    epoch_days_to_order_dates(self.warehouse.spark, stats.days),
                )
                self._attempt(self.load, valid_orders, stats)
            self._attempt(self.optimize)
        return log_run(self.warehouse, mark, stats)

    def ingest(self, orders: DataFrame) -> tuple[int, DataFrame | None]:
        """Return the high-water mark and the batch of new rows, which is None if there are none."""
        mark = self.warehouse.mark.read()
        new_orders = orders.filter(self.policy.takes(mark))
        return mark, (
            None
            if new_orders.isEmpty()
            else new_orders.withColumn("load_date", lit(as_date(self.run_date)))
        )

    def validate(
        self, batch: DataFrame, catalogue: DataFrame, mark: int
    ) -> tuple[DataFrame, Tally]:
        """Quarantine rejects, record quality metrics, and return the deduplicated valid orders and load stats.

        A large ``catalogue`` is loaded at this stage so that a single join both validates and prices the orders.
        """
        required_columns = {*schemas.ORDER.names, *LINEAGE_SCHEMA.names}
        if should_price_early(catalogue):
            tagged, stats = tag_and_price(
                self.warehouse, batch, catalogue, self.policy.rules
            )
            required_columns = {*required_columns, *PRICING_COLUMNS} - {"product_id"}
        else:
            tagged, stats = tag_and_count(batch, catalogue, self.policy.rules)
        deduplicated = get_latest_records(
            tagged.filter(IS_LOADABLE), ["order_id"], self.policy.precedence
        )
        output_columns = [name for name in tagged.columns if name in required_columns]
        metrics = Figures(days=collect_epoch_days(col("order_date")))
        valid_orders, alerts = run_concurrently(
            self.warehouse.spark,
            partial(
                stage,
                metrics.watch(deduplicated.select(*output_columns)),
                **ZSTD_OPTIONS
            ),
            partial(self._quarantine_and_measure, tagged, mark),
        )
        for alert in alerts:
            self._notify(alert)
        return valid_orders, stats._replace(days=metrics["days"])

    def model(
        self,
        valid_orders: DataFrame,
        catalogue: DataFrame,
        order_dates: DataFrame | None = None,
    ) -> None:
        """Update the product and date dimensions, and add an SCD2 version for each new or relocated customer."""
        steps = [
            partial(
                self.warehouse.extend_dates,
                valid_orders if order_dates is None else order_dates,
            ),
            partial(self.warehouse.record_moves, valid_orders, self.run_date),
        ]
        if not has_pricing_columns(valid_orders):
            steps.append(partial(self.warehouse.refresh_products, catalogue))
        run_concurrently(self.warehouse.spark, *steps)

    def load(self, valid_orders: DataFrame, stats: Tally) -> None:
        """Upsert facts linked to the current customer versions, then advance the high-water mark."""
        repartition = should_repartition_by_month(
            valid_orders, epoch_days_to_order_dates(self.warehouse.spark, stats.days)
        )
        self.warehouse.upsert_facts(
            self.warehouse.facts_for(valid_orders), gather=repartition
        )
        advance_high_water_mark(self.warehouse, stats)

    def optimize(self) -> None:
        """Refresh the report, and compact fact partitions and other tables as needed."""
        self.warehouse.tidy()

    def _quarantine_and_measure(self, tagged: DataFrame, mark: int) -> list[Row]:
        tagged_with_mark = tagged.withColumn("mark_before", lit(mark).cast("bigint"))
        self.warehouse.quarantine_rejects(tagged_with_mark, self.policy.takes(mark))
        if not self.recount_rejects:
            is_current_run = (col("load_date") == as_date(self.run_date)) & (
                col("mark_before") == mark
            )
            current_run_rejects = self.warehouse.quarantine.read().filter(
                is_current_run
            )
            tagged = tagged.filter(IS_CLEAN).unionByName(
                current_run_rejects, allowMissingColumns=True
            )
        return self.warehouse.record_quality(tagged, self.threshold, mark)

    def _notify(self, alert: Row) -> None:
        if self.on_alert is None:
            return
        try:
            self.on_alert(alert)
        except Exception:
            log.exception(
                "the alert for batch %s is stored but could not be passed on",
                alert.load_date,
            )

    def _attempt(self, step: Callable[..., Any], *args: Any) -> Any:
        for retries_left in range(self.retries, 0, -1):
            try:
                return step(*args)
            except Exception:
                log.exception(
                    "stage %s failed; %d retries left", step.__name__, retries_left
                )
                time.sleep(self.retry_delay)
        return step(*args)
