"""Initialize, merge and rebuild SCD Type 2 history.

Validity intervals are half-open: a version expires on the day its successor takes effect. Null is
treated as a regular business key. Tracked values are compared exactly; null equals null and NaN equals NaN.

Input is always deduplicated to one row per key and day before versions are compared, so window
size is bounded by a key's number of distinct dates rather than by its row count.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    when,
)

from tillhouse import schemas
from tillhouse.functions.compare import all_null_safe_equal
from tillhouse.functions.dates import DateLike, as_date
from tillhouse.operators.joins import prefilter_by_batch_keys
from tillhouse.operators.numbering import highest, add_row_numbers
from tillhouse.operators.winners import DELIVERY_PRECEDENCE, get_latest_records


@dataclass(frozen=True)
class Scd2Config:
    """Change-tracking configuration for an SCD Type 2 dimension.

    A change in any ``tracked`` column creates a version with a new ``surrogate_key``. Rows with the same
    key and day are deduplicated by keeping the greatest by ``precedence``, which defaults to the tracked columns.
    """

    business_key: str
    surrogate_key: str
    tracked: Sequence[str]
    precedence: Sequence[str] = ()

    def in_date_order(self) -> WindowSpec:
        return Window.partitionBy(self.business_key).orderBy("effective_date")

    def starts_version(self) -> Column:
        """Check whether a row is the first for its key or differs from the previous row in a tracked column."""
        window = self.in_date_order()
        unchanged = all_null_safe_equal(
            (col(name), lag(name).over(window)) for name in self.tracked
        )
        return (row_number().over(window) == 1) | ~unchanged

    def one_per_day(self, records: DataFrame) -> DataFrame:
        return get_latest_records(
            records,
            [self.business_key, "effective_date"],
            self.precedence or self.tracked,
        )


CUSTOMER_CITY_SCD2 = Scd2Config(
    "customer_id", "customer_key", ("city",), DELIVERY_PRECEDENCE
)


def init_history(dimension: DataFrame, load_date: DateLike) -> DataFrame:
    """Add SCD2 validity columns to a dimension, marking every row as current from ``load_date``."""
    values = (as_date(load_date), None, True)
    return dimension.withColumns(
        {
            field.name: lit(value).cast(field.dataType)
            for field, value in zip(schemas.VALIDITY, values, strict=True)
        }
    )


def current_versions(history: DataFrame, config: Scd2Config) -> DataFrame:
    """Return each key's current version, breaking ties by the highest surrogate key."""
    return get_latest_records(
        history.filter("is_current"), [config.business_key], [config.surrogate_key]
    )


def get_expired_versions(history: DataFrame) -> DataFrame:
    """Return the versions that are no longer current, with a ``days_valid`` column.

    ``days_valid`` is 0 if a version expires before it takes effect, and null if it has no expiry date.
    """
    days = datediff("expiry_date", "effective_date")
    return history.filter("NOT is_current").withColumn(
        "days_valid", when(days < 0, 0).otherwise(days)
    )


def infer_history_from_orders(
    dimension: DataFrame, orders: DataFrame, config: Scd2Config, today: DateLike
) -> DataFrame:
    """Infer validity periods for a dimension with several rows per key from the orders that reference them.

    A key's rows are sequenced by their last ``order_id``, so the most recently referenced row is current.
    Together they cover every day from the key's first ``order_date`` onward, and none takes effect after
    ``today``. Unreferenced rows become zero-length versions.
    """
    key = config.business_key
    surrogate_key = config.surrogate_key
    max_start = lit(as_date(today))
    order_stats = orders.groupBy(surrogate_key).agg(
        F.max("order_id").alias("_last_order"),
        F.min("order_date").alias("_first_day"),
        max_by("order_date", "order_id").alias("_last_day"),
    )
    window = Window.partitionBy(key).orderBy("_last_order", surrogate_key)
    min_start = date_add(lag("_last_day").over(window), 1)
    inferred_start = when(
        min_start.isNotNull(), least(greatest("_first_day", min_start), "_last_day")
    )
    first_order_date = F.min("_first_day").over(Window.partitionBy(key))
    return (
        dimension.join(order_stats, surrogate_key, "left")
        .withColumn(
            "_start", least(coalesce(inferred_start, first_order_date), max_start)
        )
        .withColumn("effective_date", F.max("_start").over(window))
        .withColumn("expiry_date", lead("effective_date").over(window))
        .select(
            *dimension.columns,
            "effective_date",
            "expiry_date",
            isnull("expiry_date").alias("is_current")
        )
    )


def merge_load(
    history: DataFrame, incoming: DataFrame, config: Scd2Config, load_date: DateLike
) -> DataFrame:
    """Merge ``incoming`` into ``history`` as a single load; see ``merge_loads``."""
    return merge_loads(
        history, incoming.withColumn("load_date", lit(as_date(load_date))), config
    )


def merge_loads(history: DataFrame, loads: DataFrame, config: Scd2Config) -> DataFrame:
    """Merge ``loads`` into ``history`` in ``load_date`` order, in a single pass.

    A key's current version expires when a load differs from it in a tracked column. The incoming
    row then becomes the current version, as it does for a key that has none. All other existing rows
    are unchanged, so merging a load is idempotent.

    New versions get surrogate keys above the existing maximum. Incoming rows are conformed to the
    history schema: columns are cast, extra ones are dropped and missing ones are filled with null.
    """
    return _merge_versions(
        history,
        loads,
        config,
        max(highest(history, config.surrogate_key), 0),
        keep_unchanged=True,
    )


def get_changed_versions(
    history: DataFrame,
    incoming: DataFrame,
    config: Scd2Config,
    load_date: DateLike,
    last_key: int,
) -> DataFrame:
    """Return only the versions ``merge_load`` would expire or insert. New surrogate keys start after ``last_key``."""
    load = incoming.withColumn("load_date", lit(as_date(load_date)))
    return _merge_versions(history, load, config, last_key, keep_unchanged=False)


def _merge_versions(
    history: DataFrame,
    loads: DataFrame,
    config: Scd2Config,
    last_key: int,
    keep_unchanged: bool,
) -> DataFrame:
    key = config.business_key
    surrogate_key = config.surrogate_key
    data_fields = [
        field
        for field in history.schema
        if field.name not in (surrogate_key, *schemas.VALIDITY.names)
    ]
    columns = [field.name for field in data_fields]
    conformed = loads.withColumns(
        {
            field.name: (
                col(field.name) if field.name in loads.columns else lit(None)
            ).cast(field.dataType)
            for field in data_fields
        }
    ).withColumn("effective_date", col("load_date").cast("date"))
    incoming = config.one_per_day(conformed).select(*columns, "effective_date")

    # The stored version gets a null effective date here, so it sorts before all loads regardless of its actual date.
    current = current_versions(
        prefilter_by_batch_keys(history, conformed, [key]), config
    )
    stored = current.select(
        key, *config.tracked, col(surrogate_key).alias("_stored_key")
    )
    versions = _collapse_into_versions(
        incoming.unionByName(stored, allowMissingColumns=True), config
    )
    changes = versions.filter(isnull("_stored_key") | ~col("is_current"))

    # New versions sort first, so they get consecutive surrogate keys. Row numbering also materializes the expirations.
    changes = add_row_numbers(
        changes, ["_stored_key", "effective_date", key], surrogate_key, after=last_key
    )
    expirations = changes.filter(isnotnull("_stored_key")).select(
        col("_stored_key").alias(surrogate_key), col("expiry_date").alias("_expires")
    )
    existing = history.join(
        expirations, surrogate_key, "left" if keep_unchanged else "inner"
    ).withColumns(
        {
            "expiry_date": coalesce("_expires", "expiry_date"),
            "is_current": col("is_current") & isnull("_expires"),
        }
    )
    inserts = changes.filter(isnull("_stored_key"))
    output_cols = [col(field.name).cast(field.dataType) for field in history.schema]
    return existing.select(*output_cols).unionByName(inserts.select(*output_cols))


def build_versions(records: DataFrame, config: Scd2Config) -> DataFrame:
    """Rebuild history from records that each hold a key's tracked values as of an ``effective_date``.

    A key's versions have no overlaps or gaps. Reverting to earlier values creates a new version.
    """
    daily_records = config.one_per_day(records).select(
        config.business_key, *config.tracked, "effective_date"
    )
    return _collapse_into_versions(daily_records, config)


def apply_backdated_changes(
    history: DataFrame, changes: DataFrame, config: Scd2Config
) -> DataFrame:
    """Rebuild history with late-arriving ``changes`` applied at their actual effective dates.

    The effective date is ``changed_on``, falling back to ``load_date``. A change takes precedence over
    a stored version with the same date. Rows with a null business key are dropped.
    """
    columns = [config.business_key, *config.tracked]
    stored = history.select(
        *columns, "effective_date", lit(False).alias("_is_change"), config.surrogate_key
    )
    effective_date = coalesce("changed_on", "load_date").alias("effective_date")
    backdated = changes.select(
        *columns, effective_date, lit(True).alias("_is_change"), *config.precedence
    )
    records = stored.unionByName(backdated, allowMissingColumns=True).filter(
        isnotnull(config.business_key)
    )
    precedence = ("_is_change", *config.precedence, config.surrogate_key)
    return build_versions(records, replace(config, precedence=precedence))


def _collapse_into_versions(daily_records: DataFrame, config: Scd2Config) -> DataFrame:
    """Keep the rows that start a new version, and expire each on the next version's effective date."""
    return (
        daily_records.withColumn("_starts", config.starts_version())
        .filter("_starts")
        .withColumn("expiry_date", lead("effective_date").over(config.in_date_order()))
        .withColumn("is_current", isnull("expiry_date"))
        .drop("_starts")
    )
