"""Point-in-time queries over SCD Type 2 history that tolerate overlapping versions and gaps."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_remove,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    date_from_unix_date,
    desc,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    last_day,
    lead,
    least,
    length,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
)

from tillhouse.functions.dates import OPEN_END_DAY, DateLike, as_date, epoch_day
from tillhouse.history.versions import CUSTOMER_CITY_SCD2, Scd2Config
from tillhouse.modelling.star import Star
from tillhouse.operators.joins import as_of_join
from tillhouse.operators.winners import get_latest_records


def build_validity_periods(history: DataFrame, config: Scd2Config) -> DataFrame:
    """Split each non-null key's history into periods from ``since`` to ``until``, each with its active version.

    Where versions overlap, the latest effective date takes precedence, then the highest surrogate
    key. The surrogate key is null for periods with no valid version.
    """
    key = config.business_key
    surrogate_key = config.surrogate_key
    start, end = col("start"), col("end")
    # Among versions with the same start, a lower surrogate key matters only if it ends after all higher ones.
    # Pruning the rest bounds each key's history by its distinct dates rather than by its row count.
    outranking = (
        Window.partitionBy(key, "start")
        .orderBy(desc(surrogate_key))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        history.filter(isnotnull(key))
        .groupBy(
            key,
            epoch_day("effective_date").alias("start"),
            epoch_day("expiry_date").alias("end"),
        )
        .agg(F.max(surrogate_key).alias(surrogate_key))
        .filter(start < end)
        .repartition(key)
        .withColumn("hidden_until", F.max(end).over(outranking))
        .filter(end > coalesce("hidden_until", start))
        .groupBy(key)
        .agg(sort_array(collect_list(struct(start, surrogate_key, end))).alias("spans"))
        .withColumn("levels", _build_max_end_sparse_table(col("spans")))
    )

    def build_period(day: Column) -> Column:
        active_span = _find_last_valid_span(col("spans"), col("levels"), day)
        return struct(
            date_from_unix_date(day).alias("since"),
            active_span[surrogate_key].alias(surrogate_key),
        )

    boundary_days = array_remove(array_union("spans.start", "spans.end"), OPEN_END_DAY)
    return spans.select(key, inline(transform(boundary_days, build_period))).withColumn(
        "until", lead("since").over(Window.partitionBy(key).orderBy("since"))
    )


def month_end_counts(
    history: DataFrame,
    config: Scd2Config,
    group_by: Sequence[str],
    start_date: DateLike,
    end_date: DateLike,
) -> DataFrame:
    """Count business keys by ``group_by`` as of the end of each month from ``start_date`` to ``end_date``."""
    first_month, last_month = (
        lit(as_date(day).replace(day=1)) for day in (start_date, end_date)
    )
    # A period covers the month ends from its start month up to, but excluding, its end month.
    from_month = greatest(trunc("since", "month"), first_month)
    to_month = least(add_months(trunc("until", "month"), -1), last_month)
    months = sequence("from_month", "to_month", expr("interval 1 month"))
    return (
        build_validity_periods(history, config)
        .select(
            config.surrogate_key,
            from_month.alias("from_month"),
            to_month.alias("to_month"),
        )
        .filter(col("from_month") <= col("to_month"))
        .join(history.select(config.surrogate_key, *group_by), config.surrogate_key)
        .select(explode(months).alias("month"), *group_by)
        .groupBy(last_day("month").alias("snapshot_date"), *group_by)
        .count()
    )


def join_attributes_as_of_order_date(
    orders: DataFrame,
    loads: DataFrame,
    attributes: Sequence[str],
    *,
    skewed_like: DataFrame | None = None
) -> DataFrame:
    """Join each order to its customer's ``attributes`` from the latest load on or before its ``order_date``.

    ``version_date`` is the date of that load. An order that predates all of its customer's loads falls
    back to the earliest one and is flagged with ``asof_fallback``. Orders of unknown customers get nulls.
    """
    is_first = (
        row_number().over(Window.partitionBy("customer_id").orderBy("load_date")) == 1
    )
    since = when(col("is_first"), array(lit(None), "load_date")).otherwise(
        array("load_date")
    )
    timeline = (
        get_latest_records(
            loads.filter(isnotnull("customer_id")), ["customer_id", "load_date"]
        )
        .withColumn("is_first", is_first)
        .select(
            "customer_id",
            explode(since).alias("since"),
            *attributes,
            col("load_date").alias("version_date")
        )
    )
    matched = as_of_join(
        orders,
        timeline,
        "customer_id",
        at="order_date",
        since="since",
        skewed_like=skewed_like,
    )
    return matched.withColumn(
        "asof_fallback", coalesce(col("version_date") > col("order_date"), lit(False))
    )


def find_mislinked_facts(star: Star) -> DataFrame:
    """Return the facts that reference a customer version other than the one valid on their order date.

    Facts with no customer, no date or no valid version are ignored.
    """
    periods = build_validity_periods(star.customers, CUSTOMER_CITY_SCD2).select(
        "customer_id", "since", col("customer_key").alias("new_customer_key")
    )
    sales = star.sales("order_id", "customer_id", "order_date", "customer_key")
    joined = as_of_join(sales, periods, "customer_id", at="order_date", since="since")
    mislinked = joined.filter(col("new_customer_key") != col("customer_key"))
    return mislinked.withColumnRenamed("customer_key", "old_customer_key")


def relink_facts(facts: DataFrame, repairs: DataFrame) -> DataFrame:
    """Apply the corrected customer keys from ``find_mislinked_facts``, leaving all other columns unchanged."""
    return (
        facts.join(repairs.select("order_id", "new_customer_key"), "order_id", "left")
        .withColumn("customer_key", coalesce("new_customer_key", "customer_key"))
        .select(*facts.columns)
    )


def _build_max_end_sparse_table(spans: Column) -> Column:
    """Build a sparse table for range-maximum queries over span ends.

    There is one level per power-of-two ``width``, widest first. In each level, ``ends[i]`` is the
    maximum end of the ``width`` spans up to and including index ``i``.
    """

    def add_level(levels: Column, _: Column) -> Column:
        width = levels[0]["width"]
        ends = levels[0]["ends"]
        next_ends = transform(
            ends, lambda end, index: greatest(end, get(ends, index - width))
        )
        return concat(
            array(struct((2 * width).alias("width"), next_ends.alias("ends"))), levels
        )

    base_level = array(struct(lit(1), spans["end"])).cast(
        "array<struct<width: int, ends: array<int>>>"
    )
    return aggregate(
        array_repeat(lit(0), length(F.bin(size(spans))) - 1), base_level, add_level
    )


def _find_last_valid_span(spans: Column, levels: Column, day: Column) -> Column:
    """Return the last of the sorted ``spans`` that contains ``day``, or null, in O(log n) steps.

    One binary search finds the last span that has started. A second skips backward over spans that have ended.
    """

    def step_forward(index: Column, level: Column) -> Column:
        return when(
            get(spans, index + level["width"])["start"] <= day, index + level["width"]
        ).otherwise(index)

    def step_back(index: Column, level: Column) -> Column:
        return when(get(level["ends"], index) <= day, index - level["width"]).otherwise(
            index
        )

    return get(
        spans, aggregate(levels, aggregate(levels, lit(-1), step_forward), step_back)
    )
