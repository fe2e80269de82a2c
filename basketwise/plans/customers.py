"""Jobs that build customer profiles and features from purchase history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketwise.functions.lists import join_with_spaces
from basketwise.operators import features, strategies
from basketwise.operators.history import build_baskets, bought, customer_items
from basketwise.operators.labels import top_categories
from basketwise.periods import CUTOFFS, Period
from basketwise.plans.shop import Shop
from basketwise.settings import ATTRIBUTES
from basketwise.sources.tables import Data, read_table
from basketwise.sources.versions import publish
from basketwise.sources.workspace import output_folder


def enriched_purchases(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Inner join purchases to the catalog to add brand, age group, category and list price."""
    shop = Shop(spark, data_dir)
    return (
        bought(shop.purchases, period)
        .join(shop.catalog.select("item_id", *ATTRIBUTES, "price"), "item_id")
        .select("customer_id", "item_id", "created_date", *ATTRIBUTES, "price")
    )


def customer_item_history(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.val
) -> DataFrame:
    """Return the count and sorted list of distinct items purchased by each customer."""
    history_df = customer_items(read_table(spark, data_dir, "purchases"), period)
    return build_baskets(history_df).select(
        "customer_id",
        F.size("bought").cast("bigint").alias("item_count"),
        join_with_spaces(F.sort_array("bought")).alias("item_list"),
    )


def frequency_features(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.val
) -> DataFrame:
    """Count each customer's purchases of every purchased item's brand, age group and category."""
    shop = Shop(spark, data_dir)
    return features.purchased_item_features(
        customer_items(shop.purchases, period), shop.catalog
    )


def customer_profiles(
    spark: SparkSession,
    data_dir: Data,
    output_dir: str | None = None,
    period: Period = CUTOFFS.val,
) -> DataFrame:
    """Count each customer's purchases per brand, age group and category.

    Writes the counts to ``profiles`` as rows and to ``profile_maps`` as three map columns for
    lookups by customer.
    """
    shop = Shop(spark, data_dir)
    output = output_folder(spark, output_dir)
    profiles_df = features.build_customer_profiles(
        customer_items(shop.purchases, period), shop.catalog
    )
    published_df = publish(profiles_df, f"{output}/profiles")
    publish(features.profile_maps(published_df), f"{output}/profile_maps")
    return published_df


def customer_top_categories(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.hist
) -> DataFrame:
    """Rank each customer's top three categories by purchase count."""
    shop = Shop(spark, data_dir)
    return top_categories(customer_items(shop.purchases, period), shop.catalog)


def customer_price_bands(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Compute each customer's typical price range from the list prices of their purchases."""
    shop = Shop(spark, data_dir)
    return strategies.price_bands(customer_items(shop.purchases, period), shop.catalog)


def repeat_purchase_items(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Rank up to 30 items that each customer purchased at least twice."""
    return strategies.repeat_items(
        customer_items(read_table(spark, data_dir, "purchases"), period)
    )
