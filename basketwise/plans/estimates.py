"""Jobs that approximate purchase statistics, trading bounded error for lower compute cost."""

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators import estimates
from basketwise.operators.history import customer_items
from basketwise.operators.lookalikes import similar_customers
from basketwise.periods import ALL_TIME, CUTOFFS, Cutoffs, Period
from basketwise.plans.shop import Shop
from basketwise.sources.tables import Data, read_table


def approx_item_popularity(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate the all-time distinct buyer count and popularity score of each catalog item."""
    shop = Shop(spark, data_dir)
    return estimates.estimate_popularity(shop.purchases, shop.catalog)


def approx_monthly_customer_overlap(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Estimate customer overlap for each pair of months, to help choose the split cutoffs."""
    return estimates.estimate_month_overlap(read_table(spark, data_dir, "purchases"))


def approx_frequent_pairs(
    spark: SparkSession, data_dir: Data, min_share: float = 0.005
) -> DataFrame:
    """Find item pairs ever purchased by at least ``min_share`` of customers, pruning rare items."""
    history_df = customer_items(read_table(spark, data_dir, "purchases"), ALL_TIME)
    return estimates.frequent_pairs(history_df, min_share)


def approx_feature_quantiles(
    spark: SparkSession, data_dir: Data, cutoffs: Cutoffs = CUTOFFS
) -> DataFrame:
    """Estimate percentiles of the training features to inspect their long-tailed distributions."""
    return estimates.feature_percentiles(
        Shop(spark, data_dir, cutoffs).examples.with_features()
    )


def approx_similar_customers(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Find up to five approximate nearest neighbors per customer, based on purchased items.

    Customers with fewer than five items are skipped.
    """
    return similar_customers(
        customer_items(read_table(spark, data_dir, "purchases"), period)
    )
