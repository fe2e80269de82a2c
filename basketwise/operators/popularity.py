"""Item sales counts and popularity rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.ranking import top_overall, top_per_group
from basketwise.periods import Period
from basketwise.settings import POPULAR_POOL_SIZE, TRENDING_PER_CATEGORY, WARM_POOL_SIZE


def item_sales(
    purchases: DataFrame, period: Period, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each item's ``purchase_count`` in the period, including anonymous purchases."""
    item_purchases = period.select(purchases).filter(F.col("item_id").isNotNull())
    return item_purchases.groupBy(*by, "item_id").agg(
        F.count("*").alias("purchase_count")
    )


def item_sales_from_counts(counts: DataFrame) -> DataFrame:
    """Compute :func:`item_sales` from customer-item counts to avoid rescanning purchases."""
    return counts.groupBy("item_id").agg(
        F.sum("purchase_count").alias("purchase_count")
    )


def top_sellers(sales: DataFrame, limit: int = WARM_POOL_SIZE) -> DataFrame:
    """Return the most purchased items, including those missing from the catalog."""
    ranked = top_overall(sales, [F.desc("purchase_count")], limit)
    return ranked.select("rank", "item_id", "purchase_count")


def trending_by_category(
    sales: DataFrame, catalog: DataFrame, limit: int = TRENDING_PER_CATEGORY
) -> DataFrame:
    """Return the most purchased items within each category."""
    categorised = sales.join(catalog.select("item_id", "category").dropna(), "item_id")
    ranked = top_per_group(
        categorised, ["category"], [F.desc("purchase_count"), "item_id"], limit
    )
    return ranked.select("category", "rank", "item_id", "purchase_count")


def with_popularity_score(items: DataFrame) -> DataFrame:
    """Add the geometric mean of purchases and buyers, which down-weights items with few buyers."""
    product = F.col("purchase_count").cast("double") * F.col("unique_buyers")
    return items.withColumn("popularity_score", F.sqrt(product))


def popularity_table(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return category, purchases, quantity, exact buyer count and score per catalog item sold."""
    measures = {
        "purchase_count": F.sum("purchase_count"),
        "total_quantity": F.sum("total_quantity"),
        "unique_buyers": F.count("*"),
    }
    sales = history.groupBy("item_id").agg(
        *[m.alias(name) for name, m in measures.items()]
    )
    catalog_sales = sales.join(catalog.select("item_id", "category"), "item_id")
    return with_popularity_score(catalog_sales.select("item_id", "category", *measures))


def most_popular(popularity: DataFrame, limit: int = POPULAR_POOL_SIZE) -> DataFrame:
    """Return the top-scoring items, with overall ``rank`` and ``category_rank`` within that set."""
    category_rank = F.row_number().over(Window.partitionBy("category").orderBy("rank"))
    return top_overall(popularity, [F.desc("popularity_score")], limit).select(
        "rank",
        "item_id",
        "category",
        F.when(F.col("category").isNotNull(), category_rank).alias("category_rank"),
        "popularity_score",
    )


def limit_popular_items(
    popular: DataFrame, limit: int, category: str | None = None
) -> DataFrame:
    """Return the top ``limit`` rows of :func:`most_popular`, overall or within one category."""
    if category is None:
        return popular.filter(F.col("rank") <= limit)
    return popular.filter(
        (F.col("category") == category) & (F.col("category_rank") <= limit)
    )
