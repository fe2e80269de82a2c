"""Personalized candidate strategies: collaborative, content-based and reorder.

The first two rank hundreds of items per customer by popularity. To avoid shuffling those as rows,
each customer's candidates are held in one array of item positions (see
``catalog.rank_items_by_popularity``) that is merged, sorted and truncated within its row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwise import settings
from basketwise.functions.lists import optimization_barrier
from basketwise.functions.parallel import spread
from basketwise.functions.ranking import top_per_group
from basketwise.functions.reports import union_all
from basketwise.operators.catalog import explode_attributes

PRICE_TOLERANCE = 1e-6
MAX_ITEMS_PER_BLOCK = 16_384


def related_item_positions(
    successors: DataFrame, similar: DataFrame, items: DataFrame
) -> DataFrame:
    """Return each item's position (``place``) and the positions of its ``related`` items.

    Related items are successors and similar items. ``similar`` holds the latter as arrays in its
    ``places`` column, with any number of rows per item.
    """
    next_items = successors.join(
        items.withColumnRenamed("item_id", "next_item_id"), "next_item_id"
    )
    parts = [
        items.select("item_id", "place"),
        next_items.select("item_id", F.array("place").alias("places")),
        similar,
    ]
    related = F.sort_array(F.array_distinct(F.flatten(F.collect_list("places"))))
    per_item = union_all(parts).groupBy("item_id")
    return per_item.agg(F.max("place").alias("place"), related.alias("related"))


def generate_collaborative_candidates(
    history: DataFrame,
    related: DataFrame,
    limit: int = settings.COLLABORATIVE_CANDIDATES,
    num_seeds: int = settings.SEED_ITEMS,
) -> DataFrame:
    """Return the positions (``places``) of the most popular unpurchased items related to each
    customer's latest items."""
    ranked_history = top_per_group(
        spread(history, "customer_id"),
        ["customer_id"],
        [F.desc("last_date"), "item_id"],
        None,
    )
    candidates = F.flatten(
        F.collect_list(F.when(F.col("rank") <= num_seeds, F.col("related")))
    )
    unpurchased = F.array_except(candidates, F.collect_list("place"))
    return (
        ranked_history.join(related, "item_id")
        .groupBy("customer_id")
        .agg(F.slice(F.sort_array(unpurchased), 1, limit).alias("places"))
    )


def price_bands(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute each customer's price band: mean list price +/- one sample standard deviation."""
    prices = catalog.select("item_id", "price")
    return _aggregate_price_bands(
        spread(history, "customer_id").join(prices, "item_id")
    )


def _aggregate_price_bands(history: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute price bands and ``extra_aggs`` per customer over rows with a non-null ``price``."""
    min_price = F.min("price").over(Window.partitionBy("customer_id"))
    priced = history.filter(F.col("price").isNotNull()).withColumn("lowest", min_price)
    # Subtract the customer's minimum price so sums are numerically stable, and 0 for equal prices.
    delta = F.col("price") - F.col("lowest")
    count = F.sum("purchase_count")
    delta_sum, delta_sq_sum = (
        F.sum(F.col("purchase_count") * term) for term in (delta, delta * delta)
    )
    mean = F.min("price") + delta_sum / count
    variance = F.try_divide(
        F.greatest(delta_sq_sum - delta_sum * delta_sum / count, F.lit(0.0)), count - 1
    )
    stddev = F.coalesce(F.sqrt(variance), settings.SINGLE_PRICE_SPREAD * mean)
    return priced.groupBy("customer_id").agg(
        count.alias("priced_rows"),
        mean.alias("mean_price"),
        stddev.alias("spread"),
        (mean - stddev).alias("price_min"),
        (mean + stddev).alias("price_max"),
        *extra_aggs,
    )


def _count_below(array_col: str, bound: Column) -> Column:
    """Count the elements of a sorted array that are less than ``bound``, which is never null.

    ``F.filter`` would interpret a lambda per element. This expression supports codegen, and
    making the bound non-nullable lets it run on an unboxed array.
    """
    bound = F.coalesce(bound, F.lit(0.0))
    merged = F.sort_array(F.concat(array_col, F.array(bound)))
    return F.array_position(merged, bound).cast("int") - 1


def generate_content_candidates(
    history: DataFrame,
    items: DataFrame,
    limit: int = settings.CONTENT_CANDIDATES,
    places_per_shelf: int = MAX_ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return the positions (``places``) of the most popular unpurchased items in each customer's
    top brands and categories that fall within their price band.

    Items with sales are grouped per brand or category into blocks of at most ``places_per_shelf``
    items, sorted by ascending price, so a price band is one contiguous slice of each block.
    """
    items_by_price = F.sort_array(F.collect_list(F.struct("price", "place")))
    item_blocks = (
        items.filter(F.col("popularity_score") > 0)
        .select("place", "price", explode_attributes())
        .dropna()
        .groupBy("attribute", "attr_value", F.floor(F.col("place") / places_per_shelf))
        .agg(
            F.array_compact(items_by_price["place"]).alias("shelf"),
            F.array_compact(items_by_price["price"]).alias("prices"),
            F.sort_array(F.collect_list(-F.col("price"))).alias("negated_prices"),
        )
    )
    purchased = spread(history, "customer_id").join(
        items.filter("catalogued"), "item_id"
    )
    affinities = (
        purchased.select("customer_id", "purchase_count", explode_attributes())
        .groupBy("customer_id", "attribute", "attr_value")
        .agg(F.sum("purchase_count").alias("liking"), F.count("*").alias("owned"))
    )
    top_affinities = top_per_group(
        affinities,
        ["customer_id", "attribute"],
        [F.desc("liking"), F.asc_nulls_last("attr_value")],
        settings.FAVOURITES,
    )
    out_of_band_counts = {
        "cheaper": _count_below("prices", F.col("price_min") - PRICE_TOLERANCE),
        "dearer": _count_below(
            "negated_prices", -(F.col("price_max") + PRICE_TOLERANCE)
        ),
    }
    in_band_count = F.greatest(
        F.size("shelf") - F.col("cheaper") - F.col("dearer"), F.lit(0)
    )
    in_band_positions = F.sort_array(
        F.slice("shelf", F.col("cheaper") + 1, in_band_count)
    )
    # Each purchased item removes at most one candidate, so it is safe to truncate here.
    candidates = F.slice(in_band_positions, 1, F.col("owned") + limit)
    unpurchased = F.array_except(
        F.flatten(F.collect_list("offered")), F.first("bought")
    )
    bands = _aggregate_price_bands(purchased, F.collect_list("place").alias("bought"))
    return (
        top_affinities.join(bands, "customer_id")
        .join(item_blocks, ["attribute", "attr_value"])
        .withColumns(out_of_band_counts)
        .select(
            "customer_id", "bought", optimization_barrier(candidates).alias("offered")
        )
        .groupBy("customer_id")
        .agg(F.slice(F.sort_array(unpurchased), 1, limit).alias("places"))
    )


def repeat_items(history: DataFrame, limit: int = settings.REPEAT_ITEMS) -> DataFrame:
    """Return the items each customer bought more than once, ranked by purchase count."""
    repeats = history.filter(F.col("purchase_count") >= settings.REPEAT_MIN_PURCHASES)
    ranked = top_per_group(
        repeats, ["customer_id"], [F.desc("purchase_count"), "item_id"], limit
    )
    return ranked.select("customer_id", "rank", "item_id", "purchase_count")


def reorder_items(
    history: DataFrame, limit: int = settings.REORDER_CANDIDATES
) -> DataFrame:
    """Return reorder candidates: each customer's repeat items or, as a ``fallback`` for customers
    who have none, their latest purchases."""
    is_repeat = F.col("purchase_count") >= settings.REPEAT_MIN_PURCHASES
    order_by = [
        F.when(is_repeat, F.col("purchase_count")).desc_nulls_last(),
        F.when(~is_repeat, F.col("last_date")).desc(),
        "item_id",
    ]
    ranked = top_per_group(history, ["customer_id"], order_by, limit)
    is_fallback = ~F.bool_or(is_repeat).over(Window.partitionBy("customer_id"))
    return (
        ranked.withColumn("fallback", is_fallback)
        .filter(
            F.col("fallback") | (is_repeat & (F.col("rank") <= settings.REPEAT_ITEMS))
        )
        .select("customer_id", "rank", "item_id", "fallback")
    )
