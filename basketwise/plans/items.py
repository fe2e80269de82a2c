"""Jobs that build non-personalized item rankings and groupings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from basketwise.operators import business, popularity
from basketwise.operators.catalog import (
    build_attribute_index,
    rank_items_by_popularity,
    similar_item_rows,
)
from basketwise.operators.history import customer_items, aggregate_purchases
from basketwise.periods import CUTOFFS, Period
from basketwise.plans.shop import Shop
from basketwise.settings import AS_OF, POPULAR_POOL_SIZE
from basketwise.sources.tables import Data, read_table


def best_sellers(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.val
) -> DataFrame:
    """Rank the 200 best sellers for the warm pool; the top 100 are the cold-start fallback."""
    sales = popularity.item_sales(read_table(spark, data_dir, "purchases"), period)
    return popularity.top_sellers(sales)


def item_popularity(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Compute purchase count, quantity, distinct buyers and popularity score per catalog item."""
    shop = Shop(spark, data_dir)
    return popularity.popularity_table(
        customer_items(shop.purchases, period), shop.catalog
    )


def popular_candidates(
    spark: SparkSession,
    data_dir: Data,
    period: Period = CUTOFFS.since_hist,
    limit: int = POPULAR_POOL_SIZE,
    category: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` of the 200 most popular items, optionally within one category."""
    popular_items = popularity.most_popular(item_popularity(spark, data_dir, period))
    return popularity.limit_popular_items(popular_items, limit, category)


def category_trending_items(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.hist
) -> DataFrame:
    """Rank the 50 best sellers per category for use in negative sampling."""
    shop = Shop(spark, data_dir)
    sales = popularity.item_sales(shop.purchases, period)
    return popularity.trending_by_category(sales, shop.catalog)


def similar_items(
    spark: SparkSession, data_dir: Data, period: Period = CUTOFFS.since_hist
) -> DataFrame:
    """Return the 30 most popular other items that share each catalog item's category or brand."""
    shop = Shop(spark, data_dir)
    return similar_item_rows(
        rank_items_by_popularity(customer_items(shop.purchases, period), shop.catalog)
    )


def item_attribute_index(spark: SparkSession, data_dir: Data) -> DataFrame:
    """Build an inverted index from each brand and category to its items."""
    return build_attribute_index(read_table(spark, data_dir, "item_catalog"))


def business_rule_lists(
    spark: SparkSession,
    data_dir: Data,
    period: Period = CUTOFFS.since_hist,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Rank promoted items, new arrivals relative to ``as_of``, and high-margin items."""
    shop = Shop(spark, data_dir)
    discounted_purchases = shop.purchases.filter("discount > 0")
    return business.rule_lists(
        aggregate_purchases(discounted_purchases, period), shop.catalog, as_of
    )


def business_candidates(
    spark: SparkSession,
    data_dir: Data,
    period: Period = CUTOFFS.since_hist,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Interleave the three business rule lists round-robin into 20 non-personalized candidates."""
    return business.interleave_rules(
        business_rule_lists(spark, data_dir, period, as_of)
    )
