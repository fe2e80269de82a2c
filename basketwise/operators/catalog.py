"""Catalog views: brand and category index, popularity ranking, and similar items."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwise.functions.lists import join_with_spaces, unpivot_columns
from basketwise.functions.ranking import top_per_group
from basketwise.operators.popularity import with_popularity_score
from basketwise.settings import ATTRIBUTES, SIMILAR_PER_ITEM
from basketwise.sources.workspace import materialize

GROUPING_ATTRIBUTES = ("brand", "category")


def explode_attributes(attributes: Sequence[str] = GROUPING_ATTRIBUTES) -> Column:
    """Unpivot attribute columns into rows of ``attribute`` and ``attr_value``."""
    return unpivot_columns(
        "attribute", "attr_value", {name: F.col(name) for name in attributes}
    )


def build_attribute_index(catalog: DataFrame) -> DataFrame:
    """Return the item count and sorted item ids for each brand and each category."""
    return (
        catalog.select("item_id", explode_attributes())
        .filter(F.col("attr_value").isNotNull())
        .groupBy("attribute", "attr_value")
        .agg(
            F.count("*").alias("item_count"),
            join_with_spaces(F.sort_array(F.collect_list("item_id"))).alias(
                "item_list"
            ),
        )
    )


def rank_items_by_popularity(
    purchase_counts: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return every catalogued or sold item with its attributes, price, score and ``place``.

    ``place`` is a sort key ordered by descending ``popularity_score``, with ties broken by id, so
    sorting these keys ranks the items. Missing scores default to 0. The keys may have gaps, and
    the result is materialized to keep them stable across uses. ``purchase_counts`` is a purchase
    history that may include anonymous purchases, which do not contribute to the score.
    """
    item_sales = purchase_counts.groupBy("item_id").agg(
        F.sum(F.when(F.isnotnull("customer_id"), F.col("purchase_count"))).alias(
            "purchase_count"
        ),
        F.count("customer_id").alias("unique_buyers"),
    )
    catalog_items = catalog.select(
        "item_id", *ATTRIBUTES, "price", F.lit(True).alias("catalogued")
    )
    score = F.coalesce(
        F.when(F.col("catalogued"), F.col("popularity_score")), F.lit(0.0)
    )
    return materialize(
        catalog_items.join(with_popularity_score(item_sales), "item_id", "full")
        .select(*catalog_items.columns, score.alias("popularity_score"))
        .orderBy(F.desc("popularity_score"), "item_id")
        .withColumn("place", F.monotonically_increasing_id())
    )


def similar_item_positions(
    items: DataFrame, limit: int = SIMILAR_PER_ITEM
) -> DataFrame:
    """For each ranked item, return the ``places`` of the top other items in its category or brand.

    These are always among the ``limit + 1`` most popular items of the category or brand, so each
    item is joined to two short lists rather than to every item in its groups.
    """
    members = items.select("place", explode_attributes()).filter(
        F.col("attr_value").isNotNull()
    )
    top_items = (
        top_per_group(members, ["attribute", "attr_value"], ["place"], limit + 1)
        .groupBy("attribute", "attr_value")
        .agg(F.collect_list("place").alias("leaders"))
    )
    candidates = F.array_except(F.flatten(F.collect_list("leaders")), F.array("place"))
    return (
        items.select("item_id", "place", explode_attributes())
        .join(top_items, ["attribute", "attr_value"])
        .groupBy("item_id", "place")
        .agg(F.slice(F.sort_array(candidates), 1, limit).alias("places"))
        .drop("place")
    )


def explode_ranked_items(
    position_lists: DataFrame, items: DataFrame, *columns: Column | str
) -> DataFrame:
    """Explode ``places`` arrays into rows with a ``rank`` and the given columns from ``items``."""
    keys = position_lists.drop("places").columns
    item_details = items.select("place", *columns)
    return (
        position_lists.select(*keys, F.posexplode("places").alias("position", "place"))
        .join(item_details, "place")
        .select(*keys, (F.col("position") + 1).alias("rank"), *item_details.columns[1:])
    )


def similar_item_rows(items: DataFrame, limit: int = SIMILAR_PER_ITEM) -> DataFrame:
    """Return :func:`similar_item_positions` as ``item_id``, ``rank`` and ``similar_item_id`` rows."""
    similar_id = F.col("item_id").alias("similar_item_id")
    return explode_ranked_items(similar_item_positions(items, limit), items, similar_id)
