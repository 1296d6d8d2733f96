"""Star schema: the sales fact table and its product, customer and date dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit

from tillhouse import schemas
from tillhouse.concurrency import run_concurrently
from tillhouse.modelling import dimensions
from tillhouse.modelling.facts import CUSTOMER_CITY_JOIN_KEYS, build_facts
from tillhouse.operators.joins import Lookup, join_lookups
from tillhouse.sources.inputs import read_inputs
from tillhouse.storage.table import Table

TABLE_NAMES = ("fact_sales", "dim_product", "dim_customer", "dim_date")
MEASURES = ("quantity", "revenue")
# Fact columns with natural keys in place of surrogate keys.
SALE_COLUMNS = ("order_id", "product_id", "customer_id", "order_date", *MEASURES)


@dataclass(frozen=True)
class Star:
    """A star schema. Surrogate keys are unique within each dimension; facts may have orphaned foreign keys."""

    facts: DataFrame
    products: DataFrame
    customers: DataFrame
    dates: DataFrame

    def resolve(self, *columns: str) -> DataFrame:
        """Left join the facts to their dimensions and select ``columns``. Orphaned keys yield nulls.

        The date dimension's ``date`` column is exposed as ``order_date``. If the product dimension is
        too large to broadcast, its most frequently referenced rows are staged; see ``Lookup.favourites``.
        """
        return self._joined(columns, "left", self.customers, self.dates)

    def sales(self, *columns: str) -> DataFrame:
        """Like ``resolve``, but inner join to the dimensions that supply the requested columns.

        Selecting product columns drops facts with an orphaned product key. Selecting customer or date
        columns drops facts without a customer id or a date, respectively.
        """
        known_customers_df = self.customers.filter(isnotnull("customer_id"))
        return self._joined(
            columns, "inner", known_customers_df, self.dates.filter(isnotnull("date"))
        )

    def facts_by_month(self) -> DataFrame:
        """Return all facts with ``year`` and ``month`` partition columns, both null for facts without a date."""
        return self.resolve(*schemas.FACT.names, "year", "month")

    def dangling_keys(self) -> DataFrame:
        """Return each foreign key that is missing from its dimension, with a summary of the affected facts."""

        def find_orphaned_keys(
            dimension_df: DataFrame, dimension_name: str
        ) -> DataFrame:
            key = col(f"{dimension_name}_key").alias("missing_key")
            key_stats_df = self.facts.groupBy(key).agg(
                count("*").alias("fact_rows"),
                F.min("order_id").alias("first_order_id"),
                F.sum("revenue").alias("revenue"),
            )
            orphans_df = key_stats_df.join(
                dimension_df.select(key), "missing_key", "left_anti"
            )
            return orphans_df.select(lit(dimension_name).alias("dimension"), "*")

        orphan_dfs = map(
            find_orphaned_keys,
            (self.products, self.customers, self.dates),
            ("product", "customer", "date"),
        )
        return reduce(DataFrame.unionByName, orphan_dfs)

    def store(self, output_dir: str) -> "Star":
        """Overwrite the four tables under ``output_dir`` and read them back."""
        spark = self.facts.sparkSession
        tables = zip(
            TABLE_NAMES,
            (self.facts, self.products, self.customers, self.dates),
            strict=True,
        )
        return Star(
            *run_concurrently(
                spark,
                *(
                    partial(Table(spark, f"{output_dir}/{name}").store, df)
                    for name, df in tables
                ),
            )
        )

    def _joined(
        self,
        columns: Sequence[str],
        how: str,
        customers_df: DataFrame,
        dates_df: DataFrame,
    ) -> DataFrame:
        dimensions_by_key = {
            "product_key": self.products,
            "customer_key": customers_df,
            "date_key": dates_df.withColumnRenamed("date", "order_date"),
        }
        lookups = []
        for key, dimension_df in dimensions_by_key.items():
            if attributes := [
                name
                for name in columns
                if name in dimension_df.columns and name not in self.facts.columns
            ]:
                lookups.append(
                    Lookup(
                        dimension_df.select(key, *attributes),
                        [key],
                        how,
                        favourites=key == "product_key",
                    )
                )
        required_columns = {*columns, *(lookup.on[0] for lookup in lookups)}
        facts_df = self.facts.select(
            *(name for name in self.facts.columns if name in required_columns)
        )
        return join_lookups(facts_df, lookups).select(*columns)


def build_star(
    clean_df: DataFrame,
    sales_df: DataFrame,
    catalogue: DataFrame,
    customer_join_keys: Sequence[str] = CUSTOMER_CITY_JOIN_KEYS,
) -> Star:
    """Build a star schema from scratch: dimensions from ``clean_df`` and ``catalogue``, facts from ``sales_df``."""
    products_df, customers_df, dates_df = run_concurrently(
        clean_df.sparkSession,
        partial(dimensions.product_dimension, catalogue),
        partial(dimensions.customer_pair_dimension, clean_df),
        partial(dimensions.date_dimension, clean_df),
    )
    facts_df = build_facts(
        sales_df,
        products_df,
        customers_df,
        dates_df,
        customer_join_keys,
        skewed_like=clean_df,
    )
    return Star(facts_df, products_df, customers_df, dates_df)


def read_star(spark: SparkSession, data_dir: str) -> Star:
    """Read the star schema from the ``stored_*`` tables in ``data_dir``."""
    facts_df, products_df, customers_df, stored_dates_df = read_inputs(
        spark,
        data_dir,
        "stored_facts",
        "stored_products",
        "stored_customers",
        "stored_dates",
    )
    dates_df = dimensions.with_calendar_parts(
        stored_dates_df.withColumnRenamed("calendar_date", "date")
    )
    return Star(facts_df, products_df, customers_df, dates_df)
