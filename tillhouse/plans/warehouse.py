"""Warehouse tables and the steps shared by all load plans.

Every step is idempotent, and loads always write in the same order: dimensions, then facts, then
the high-water mark. If a load is interrupted, readers never see a fact with an unassigned surrogate
key, and rerunning the load completes it. Keys are assigned inside the dimension's commit, so
concurrent loads never assign the same key twice.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    equal_null,
    isnull,
    lit,
    trunc,
)

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.dates import DateLike, as_date, year_and_month
from tillhouse.history.versions import (
    CUSTOMER_CITY_SCD2,
    get_changed_versions,
    current_versions,
    infer_history_from_orders,
)
from tillhouse.maintenance.compaction import compact
from tillhouse.maintenance.corrections import MergeOnReadTable
from tillhouse.maintenance.totals import refresh_totals, signed_revenue_columns
from tillhouse.modelling import dimensions
from tillhouse.modelling.facts import (
    CUSTOMER_JOIN_KEYS,
    CUSTOMER_CITY_JOIN_KEYS,
    PRICING_COLUMNS,
    build_facts,
    has_pricing_columns,
)
from tillhouse.modelling.star import Star
from tillhouse.operators.joins import (
    null_safe_semi_join,
    fits_broadcast,
    prefilter_by_batch_keys,
)
from tillhouse.operators.upsert import upsert
from tillhouse.operators.winners import DELIVERY_PRECEDENCE, get_latest_records
from tillhouse.quality.metrics import batch_metrics
from tillhouse.quality.quarantine import quarantine_new_rejects
from tillhouse.quality.rules import IS_REJECTED
from tillhouse.storage.files import ZSTD_OPTIONS
from tillhouse.storage.mark import HighWaterMark
from tillhouse.storage.staging import stage
from tillhouse.storage.table import Snapshot, Table

log = logging.getLogger(__name__)

# The batch and delivery that a fact came from; null if the source does not provide them.
LINEAGE_SCHEMA = schemas.build_schema(load_date=schemas.DATE, feed_seq=schemas.BIGINT)
FACT_TABLE_SCHEMA = schemas.build_schema(
    schemas.FACT, LINEAGE_SCHEMA, year=schemas.INT, month=schemas.INT
)

# Non-fact tables are compacted once they have this many more folders than partitions.
MAX_EXTRA_FOLDERS = 16

# Each task writes one file per month it holds, so facts spanning over three years are repartitioned by month first.
MONTHS_PER_TASK = 36

# Dimension property: the highest reserved surrogate key, which must not be assigned even if no row has it.
RESERVED_KEY_PROPERTY = "reserved_key"
# Table property: the latest product dimension version in which a product changed category.
_CATEGORIES_SINCE_PROPERTY = "categories_since"
# Table property: the latest date on which customer versions were opened.
_MOVED_ON_PROPERTY = "moved_on"


class Warehouse:
    """The warehouse tables stored under ``folder``, which need not exist yet."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.products = MergeOnReadTable(
            spark, f"{folder}/dim_product", ["product_key"], schema=schemas.DIM_PRODUCT
        )
        self.customers = MergeOnReadTable(
            spark,
            f"{folder}/dim_customer",
            ["customer_key"],
            schema=schemas.DIM_CUSTOMER,
        )
        self.dates = MergeOnReadTable(
            spark, f"{folder}/dim_date", ["date_key"], schema=schemas.DIM_DATE
        )
        self.facts = MergeOnReadTable(
            spark,
            f"{folder}/fact_sales",
            ["order_id"],
            partition_by=["year", "month"],
            schema=FACT_TABLE_SCHEMA,
            priority="feed_seq",
            options=ZSTD_OPTIONS,
        )
        self.mark = HighWaterMark(spark, f"{folder}/mark")
        self.quarantine = Table(
            spark,
            f"{folder}/quarantine",
            partition_by=["reject_reason"],
            sort_by=["order_id"],
        )
        self.faulty_listings = Table(spark, f"{folder}/product_quarantine")
        self.odd_headers = Table(spark, f"{folder}/odd_headers")
        self.held_batches = Table(
            spark,
            f"{folder}/held_batches",
            partition_by=["load_date"],
            sort_by=["order_id"],
        )
        self.metrics = Table(spark, f"{folder}/batch_metrics")
        self.alerts = Table(spark, f"{folder}/alerts")
        self.runs = Table(spark, f"{folder}/run_log")
        self.revenue_report = Table(spark, f"{folder}/revenue_by_category")

    @property
    def keeps_history(self) -> bool:
        """Whether the customer dimension is SCD Type 2, rather than one row per customer and city."""
        return _is_scd2(self.customers.snapshot())

    def star(self) -> Star:
        """Return the star schema. The fact snapshot is taken first, so the dimensions contain all of its keys."""
        return Star(
            self.facts.read(),
            self.products.read(),
            self.customers.read(),
            self.dates.read(),
        )

    def adopt(self, star: Star) -> None:
        """Bootstrap from an existing star schema, setting the high-water mark to its highest order id.

        Surrogate keys referenced by its facts are reserved, even if no dimension row has them. Otherwise
        an orphaned foreign key could silently resolve to a new dimension member.
        """
        if self.mark.exists():
            raise FileExistsError(f"{self.folder} already holds a warehouse")
        key_columns = ("order_id", "product_key", "customer_key", "date_key")
        mark, *max_keys = star.facts.agg(
            *(coalesce(F.max(name), lit(0)) for name in key_columns)
        ).first()
        tables = (
            (self.products, star.products),
            (self.customers, star.customers),
            (self.dates, star.dates),
        )
        run_concurrently(
            self.spark,
            partial(self.replace_facts, star.facts_by_month()),
            *(
                partial(table.overwrite, df, **{RESERVED_KEY_PROPERTY: max_key})
                for (table, df), max_key in zip(tables, max_keys, strict=True)
            ),
        )
        self.mark.save(mark)

    def quarantine_rejects(
        self, tagged: DataFrame, id_filter: Column | None = None
    ) -> None:
        """Store the rejected rows of ``tagged`` that are not already quarantined; see ``quarantine_new_rejects``."""
        quarantine_new_rejects(
            self.quarantine,
            tagged.filter(IS_REJECTED).drop(*PRICING_COLUMNS),
            id_filter,
        )

    def record_quality(
        self, tagged: DataFrame, threshold: float, mark_before: int | None = None
    ) -> list[Row]:
        """Upsert per-batch metrics, and store, log and return alerts for rejection rates above ``threshold``.

        For incremental loads, ``mark_before`` distinguishes multiple loads on the same day.
        """
        metrics = stage(
            batch_metrics(tagged, threshold).withColumn(
                "mark_before", lit(mark_before).cast("bigint")
            )
        )
        alerts = (
            metrics.filter("alert")
            .drop("alert")
            .withColumn("threshold", lit(float(threshold)))
        )
        alert_rows, *_ = run_concurrently(
            self.spark,
            alerts.collect,
            partial(upsert, self.metrics, metrics, ["load_date", "mark_before"]),
            partial(upsert, self.alerts, alerts, ["load_date", "mark_before"]),
        )
        for alert in sorted(alert_rows):
            log.warning(
                "batch %s: %.1f%% of the rows were rejected",
                alert.load_date,
                alert.rejection_rate * 100,
            )
        return sorted(alert_rows)

    def store_orders(
        self,
        loadable: DataFrame,
        catalogue: DataFrame | None,
        precedence: Sequence[str] = DELIVERY_PRECEDENCE,
        order_dates: DataFrame | None = None,
    ) -> None:
        """Update the dimensions, upsert the orders deduplicated by ``precedence``, and refresh the report.

        If the ``order_date`` values are already known, passing them as ``order_dates`` saves two scans.
        """
        self.extend_dimensions(loadable, catalogue, precedence, order_dates)
        self.upsert_facts(
            self.facts_for(loadable, precedence=precedence),
            gather=should_repartition_by_month(loadable, order_dates),
        )
        self.refresh_report()

    def extend_dimensions(
        self,
        orders: DataFrame,
        catalogue: DataFrame | None,
        precedence: Sequence[str] = (),
        order_dates: DataFrame | None = None,
    ) -> None:
        """Update the date, customer and product dimensions. Pass None for ``catalogue`` if it is already loaded."""
        order_dates = orders if order_dates is None else order_dates
        steps = [
            partial(self.extend_customers, orders, precedence),
            partial(self.extend_dates, order_dates),
        ]
        if catalogue is not None:
            steps.append(partial(self.refresh_products, catalogue))
        run_concurrently(self.spark, *steps)

    def refresh_products(self, catalogue: DataFrame) -> None:
        """Upsert ``catalogue`` into the product dimension, assigning surrogate keys to new products."""

        def merge_catalogue(base: Snapshot) -> Snapshot:
            if not base.folders:
                return _extended(
                    self.products, catalogue, ["product_id"], "product_key", base
                )
            differences = dimensions.compare_catalogue(
                self.products.read(base), catalogue
            )
            is_new = col("change") == "new"
            is_changed = col("change") == "changed"
            counts = map(count_if, (is_new, is_changed, "recategorised"))
            new_count, changed_count, recategorised_count = differences.agg(
                *counts
            ).first()
            if changed_count:
                changed_products = differences.filter(is_changed).join(
                    catalogue, "product_id"
                )
                base = self.products.with_rows(
                    changed_products.select(*schemas.DIM_PRODUCT.names), lit(True), base
                )
            if recategorised_count:
                base = base.noting(**{_CATEGORIES_SINCE_PROPERTY: base.version + 1})
            return (
                _extended(self.products, catalogue, ["product_id"], "product_key", base)
                if new_count
                else base
            )

        self.products.table.commit(merge_catalogue)

    def price_list(self, catalogue: DataFrame) -> DataFrame:
        """Stage and return ``product_id`` and ``PRICING_COLUMNS`` for each product in an already loaded ``catalogue``."""
        prices = self.products.read().select("product_id", "product_key", "unit_price")
        catalogue_prices = prices.join(catalogue, "product_id", "left_semi")
        if RESERVED_KEY_PROPERTY in self.products.snapshot().properties:
            catalogue_prices = get_latest_records(
                catalogue_prices, ["product_id"], ["product_key"]
            )
        return stage(catalogue_prices.toDF("product_id", *PRICING_COLUMNS))

    def extend_customers(
        self, orders: DataFrame, precedence: Sequence[str] = ()
    ) -> None:
        """Assign surrogate keys to new (customer, city) pairs or, for SCD2, record city changes as of today."""
        snapshot = self.customers.snapshot()
        if _is_scd2(snapshot):
            self.record_moves(
                orders,
                max(
                    date.today().isoformat(),
                    snapshot.properties.get(_MOVED_ON_PROPERTY, ""),
                ),
                precedence,
            )
        else:
            customer_cities = dimensions.select_customer_cities(orders)
            self.customers.table.commit(
                partial(
                    _extended,
                    self.customers,
                    customer_cities,
                    CUSTOMER_CITY_JOIN_KEYS,
                    "customer_key",
                )
            )

    def record_moves(
        self,
        orders: DataFrame,
        effective_date: DateLike,
        precedence: Sequence[str] = (),
    ) -> None:
        """Open an SCD2 version on ``effective_date`` for each customer who is new or has changed city.

        The city comes from the customer's highest order id. Late-arriving orders, whose id is not above
        all stored ids, never trigger a city change. Only new and expired versions are written. If the
        dimension is not SCD2 yet, its history is first backfilled from the stored facts.
        """

        def apply_city_changes(base: Snapshot) -> Snapshot:
            if not _is_scd2(base):
                stored_orders = self.star().sales(
                    "customer_key", "order_id", "order_date"
                )
                history = infer_history_from_orders(
                    self.customers.read(base),
                    stored_orders,
                    CUSTOMER_CITY_SCD2,
                    effective_date,
                )
                base = self.customers.with_only(history, base)
            latest_orders = get_latest_records(
                orders, ["customer_id"], ["order_id", *precedence, "customer_city"]
            )
            cities = stage(
                latest_orders.select(
                    "customer_id", "order_id", col("customer_city").alias("city")
                )
            )
            current_customers = stage(
                null_safe_semi_join(
                    _get_current_customer_versions(self.customers.read(base), cities),
                    cities,
                    CUSTOMER_JOIN_KEYS,
                )
            )
            is_late = col("order_id") <= self.facts.snapshot().properties.get(
                "highest_key"
            )
            # Orders only provide the city, so a new version carries over the customer's other attributes.
            current_attributes = current_customers.drop(
                *schemas.VALIDITY.names
            ).withColumnRenamed("city", "_known_city")
            has_moved = ~equal_null("city", "_known_city") & ~coalesce(
                is_late, lit(False)
            )
            incoming = stage(
                cities.join(current_attributes, "customer_id", "left").filter(
                    isnull("customer_key") | has_moved
                )
            )
            changes = get_changed_versions(
                current_customers,
                incoming,
                replace(CUSTOMER_CITY_SCD2, precedence=()),
                effective_date,
                _get_max_surrogate_key(base),
            )
            updated = self.customers.with_rows(changes, ~col("is_current"), base)
            return (
                base
                if updated == base
                else updated.noting(
                    **{_MOVED_ON_PROPERTY: as_date(effective_date).isoformat()}
                )
            )

        self.customers.table.commit(apply_city_changes)

    def extend_dates(self, orders: DataFrame) -> None:
        """Add new order dates to the date dimension, assigning surrogate keys."""
        self.dates.table.commit(
            partial(
                _extended,
                self.dates,
                dimensions.select_order_dates(orders),
                ["date"],
                "date_key",
            )
        )

    def facts_for(
        self,
        orders: DataFrame,
        *,
        skewed_like: DataFrame | None = None,
        precedence: Sequence[str] = (),
    ) -> DataFrame:
        """Build fact rows for ``orders``, linked to the current customer versions if the dimension is SCD2.

        A dimension imported by ``adopt`` may have several keys for one product or date; the highest is used.
        If ``precedence`` is given, orders are deduplicated by order id, keeping the highest-ranked row.
        """
        products = self.products.read()
        customers = self.customers.read()
        dates = self.dates.read()
        if RESERVED_KEY_PROPERTY in self.products.snapshot().properties:
            if not has_pricing_columns(orders):
                prices = prefilter_by_batch_keys(
                    products.select("product_id", "product_key", "unit_price"),
                    orders,
                    ["product_id"],
                )
                products = stage(
                    get_latest_records(prices, ["product_id"], ["product_key"])
                )
            dates = dates.groupBy("date").agg(F.max("date_key").alias("date_key"))
        join_keys = CUSTOMER_CITY_JOIN_KEYS
        if self.keeps_history:
            customers = _get_current_customer_versions(customers, orders)
            join_keys = CUSTOMER_JOIN_KEYS
        extra_columns = [
            *(name for name in LINEAGE_SCHEMA.names if name in orders.columns),
            "date",
        ]
        dimension_dfs = products, customers, dates
        facts = build_facts(
            orders,
            *dimension_dfs,
            join_keys,
            extra_columns,
            skewed_like=skewed_like,
            best_sellers=True,
            precedence=precedence,
        )
        return facts.withColumns(year_and_month("date")).drop("date")

    def upsert_facts(self, facts: DataFrame, *, gather: bool = True) -> None:
        """Upsert facts by order id. A fact from a newer delivery is never replaced by an older one."""
        self.facts.upsert(_conform_to_fact_schema(facts), gather=gather)

    def replace_facts(
        self, facts: DataFrame, *, repeats_orders: bool = False
    ) -> Snapshot:
        """Overwrite the fact table with ``facts``."""
        return self.facts.overwrite(
            _conform_to_fact_schema(facts), repeats_keys=repeats_orders
        )

    def refresh_report(self) -> None:
        """Refresh the stored revenue and order counts by category.

        The refresh is incremental, reading only added and removed facts, unless a product has changed category.
        """

        def compute_category_deltas(facts: DataFrame) -> DataFrame:
            deltas = facts.select(
                "product_key",
                *signed_revenue_columns(col("revenue"), "total_revenue"),
                "sign",
            )
            product_totals = deltas.groupBy("product_key").agg(
                *(F.sum(name).alias(name) for name in deltas.columns[1:])
            )
            with_category = product_totals.join(self.products.read(), "product_key")
            return with_category.select(
                "category",
                "total_revenue",
                col("sign").alias("orders"),
                "priced_orders",
            )

        category_version = self.products.snapshot().properties.get(
            _CATEGORIES_SINCE_PROPERTY, 0
        )
        refresh_totals(
            self.revenue_report,
            self.facts,
            compute_category_deltas,
            "total_revenue",
            category_version,
        )

    def tidy(self) -> None:
        """Merge accumulated corrections, compact small files, and refresh the report."""

        def needs_compaction(table: Table | MergeOnReadTable) -> bool:
            snapshot = table.snapshot()
            return len(snapshot.folders) >= len(snapshot.partitions) + MAX_EXTRA_FOLDERS

        audit_tables = (self.quarantine, self.metrics, self.alerts, self.runs)
        run_concurrently(
            self.spark,
            self.refresh_report,
            self.facts.tidy,
            *(
                table.tidy
                for table in (self.products, self.customers, self.dates)
                if needs_compaction(table)
            ),
            *(
                partial(compact, table)
                for table in audit_tables
                if needs_compaction(table)
            ),
        )
        # Reads no data, but lets the next incremental refresh start from the compacted files.
        self.refresh_report()


def should_repartition_by_month(
    orders: DataFrame, order_dates: DataFrame | None = None
) -> bool:
    """Return whether to repartition facts by month to write fewer files: if the batch is small or spans years."""
    months = (
        (orders if order_dates is None else order_dates)
        .select(trunc("order_date", "month"))
        .distinct()
    )
    return fits_broadcast(orders) or months.count() > MONTHS_PER_TASK


def _conform_to_fact_schema(facts: DataFrame) -> DataFrame:
    missing_columns = {
        field.name: lit(None).cast(field.dataType)
        for field in LINEAGE_SCHEMA
        if field.name not in facts.columns
    }
    return facts.withColumns(missing_columns).select(*FACT_TABLE_SCHEMA.names)


def _get_current_customer_versions(history: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the current versions of the customers in ``orders``. Other customers may also be included."""
    return current_versions(
        prefilter_by_batch_keys(history, orders, CUSTOMER_JOIN_KEYS), CUSTOMER_CITY_SCD2
    )


def _is_scd2(customers: Snapshot) -> bool:
    return "is_current" in customers.schema.names


def _get_max_surrogate_key(dimension: Snapshot) -> int:
    return max(
        dimension.properties.get(name) or 0
        for name in ("highest_key", RESERVED_KEY_PROPERTY)
    )


def _extended(
    dimension: MergeOnReadTable,
    members: DataFrame,
    identity: Sequence[str],
    key: str,
    base: Snapshot,
) -> Snapshot:
    """Return the dimension snapshot ``base`` with any missing ``members`` added under new surrogate keys."""
    new_members = dimensions.build_new_members(
        dimension.read(base), members, identity, key, after=_get_max_surrogate_key(base)
    )
    return dimension.with_rows(new_members, lit(False), base)
