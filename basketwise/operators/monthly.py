"""Monthly metrics over the full purchase history. All months are computed in one query plan.

``monthly`` is always a DataFrame produced by ``history.monthly_items``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.parallel import run_concurrently, spread
from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import total, union_all, with_precision
from basketwise.operators import copurchase
from basketwise.settings import TOP_K
from basketwise.sources.workspace import materialize

_MONTH = ["month_start"]
_CUSTOMER_MONTH = ["month_start", "customer_id"]


def repurchase_by_month(monthly: DataFrame) -> DataFrame:
    """Count, per month, pairs repeated from the previous month and repurchase-only customers."""
    month = F.col("month_start")
    prev_purchase_month = F.lag(month).over(
        Window.partitionBy("customer_id", "item_id").orderBy(month)
    )
    customers = (
        spread(monthly, "customer_id")
        .withColumn("repeated", prev_purchase_month == F.add_months(month, -1))
        .groupBy(*_CUSTOMER_MONTH)
        .agg(F.count("*").alias("pairs"), F.count_if("repeated").alias("repeats"))
        .withColumn("first_month", F.min(month).over(Window.partitionBy("customer_id")))
    )
    return customers.groupBy(month).agg(
        F.count("*").alias("customers"),
        F.count_if(F.col("first_month") == month).alias("new_customers"),
        F.count_if(F.col("repeats") == F.col("pairs")).alias("repurchase_only"),
        F.sum("pairs").alias("pairs"),
        F.sum("repeats").alias("repurchase_pairs"),
        (F.sum("repeats") / F.sum("pairs")).alias("repurchase_share"),
    )


def backtest_links(monthly: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compute precision@k of each month's co-purchase recommendations of unpurchased items, among
    customers who returned the next month. Months with no following month are skipped.
    """
    monthly = materialize(monthly)
    next_month = monthly.withColumn("month_start", F.add_months("month_start", -1))
    months = materialize(monthly.select(*_MONTH).distinct())
    backtest_months = months.select(
        F.add_months("month_start", -1).alias("month_start")
    )
    current = monthly.join(backtest_months, _MONTH, "left_semi")
    links = copurchase.strongest_links(
        copurchase.pair_supports(current, by=_MONTH), by=_MONTH
    )
    outgoing, returning = run_concurrently(
        monthly.sparkSession,
        lambda: copurchase.outgoing_links(links, _MONTH),
        lambda: materialize(monthly.join(next_month, _CUSTOMER_MONTH, "left_semi")),
    )
    candidates = copurchase.bought_together(returning, outgoing, _MONTH)
    unpurchased = candidates.filter(~F.col("already_bought"))
    top_items = top_per_group(
        unpurchased, _CUSTOMER_MONTH, [F.desc("support"), "item_id"], k
    )
    with_hits = top_items.join(
        next_month.withColumn("hits", F.lit(1)), monthly.columns, "left"
    )
    metric_dfs = [
        months.join(backtest_months, _MONTH, "left_semi"),
        outgoing.select(*_MONTH, F.size("links").alias("links")),
        returning.groupBy(*_CUSTOMER_MONTH).agg(F.lit(1).alias("customers")),
        with_hits.select(*_MONTH, F.lit(1).alias("recommended"), "hits"),
    ]
    totals = [
        total(name).alias(name)
        for name in ("links", "customers", "recommended", "hits")
    ]
    return with_precision(union_all(metric_dfs).groupBy(*_MONTH).agg(*totals), k)
