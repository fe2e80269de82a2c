"""Aggregate purchases into per-customer purchase history.

A *history* has one row per customer and item and is the input to nearly every other step. Partial
aggregation runs before the shuffle and no customer ends up with more rows than there are items,
so even an account with a third of all purchases causes no downstream skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.times import month_start
from basketwise.periods import ALL_TIME, Period
from basketwise.sources.workspace import materialize, materialize_bucketed

BUSY_ACCOUNT_ROWS = 100_000


def bought(purchases: DataFrame, period: Period) -> DataFrame:
    """Return the period's purchases with a non-null ``customer_id`` and ``item_id``."""
    has_ids = F.col("customer_id").isNotNull() & F.col("item_id").isNotNull()
    return period.select(purchases).filter(has_ids)


def materialize_by_customer(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Materialize all purchases as two tables with disjoint customers: regular customers,
    bucketed by customer, and anonymous purchases plus skewed accounts too large for one task.
    """
    row_counts = purchases.groupBy("customer_id").count()
    skewed_keys = materialize(row_counts.filter(F.col("count") > BUSY_ACCOUNT_ROWS))
    flagged = purchases.join(F.broadcast(skewed_keys), "customer_id", "left")
    is_regular = F.isnotnull("customer_id") & F.isnull("count")
    return (
        materialize_bucketed(flagged.filter(is_regular).drop("count"), "customer_id"),
        materialize(flagged.filter(~is_regular).drop("count"), replacing=[skewed_keys]),
    )


def purchase_aggregates() -> list[Column]:
    """Return aggregate expressions for purchases; ``discounted`` counts those with a discount."""
    return [
        F.count("*").alias("purchase_count"),
        F.sum(F.coalesce("quantity", F.lit(0.0))).alias("total_quantity"),
        F.count_if(F.col("discount") > 0).alias("discounted"),
        F.max("created_date").alias("last_date"),
    ]


def aggregate_purchases(
    purchases: DataFrame, period: Period, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Aggregate like :func:`customer_items`, keeping anonymous purchases under a null customer."""
    return (
        period.select(purchases)
        .filter(F.col("item_id").isNotNull())
        .groupBy(*by, "customer_id", "item_id")
        .agg(*purchase_aggregates())
    )


def merge_purchase_aggregates(aggregates: DataFrame) -> DataFrame:
    """Merge the aggregates of several periods into one row per customer and item."""
    sums = [
        F.sum(name).alias(name)
        for name in ("purchase_count", "total_quantity", "discounted")
    ]
    return aggregates.groupBy("customer_id", "item_id").agg(
        *sums, F.max("last_date").alias("last_date")
    )


def customer_items(
    purchases: DataFrame, period: Period, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return the period's history with ``purchase_count``, ``total_quantity`` and ``last_date``."""
    identified = purchases.filter(F.col("customer_id").isNotNull())
    return aggregate_purchases(identified, period, by).drop("discounted")


def monthly_items(purchases: DataFrame) -> DataFrame:
    """Return the distinct customer-item pairs per calendar month, keyed by ``month_start``."""
    month = month_start("created_date").alias("month_start")
    history = customer_items(purchases, ALL_TIME, by=[month])
    return history.select("month_start", "customer_id", "item_id")


def build_baskets(history: DataFrame) -> DataFrame:
    """Return one row per customer, with their items in the unordered array ``bought``."""
    return history.groupBy("customer_id").agg(F.collect_list("item_id").alias("bought"))


def collect_basket_with_counts() -> Column:
    """Aggregate a customer's history into ``basket``: each ``item_id`` and ``purchase_count``."""
    return F.collect_list(F.struct("item_id", "purchase_count")).alias("basket")
