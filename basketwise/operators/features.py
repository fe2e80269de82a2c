"""Ranker features: a customer's purchase counts for an item's brand, age group and category."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketwise.functions.parallel import spread
from basketwise.operators.catalog import explode_attributes
from basketwise.settings import ATTRIBUTES, FEATURE_ATTRIBUTES


def _join_item_attributes(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Partition the history by customer and inner-join it to the catalog's item attributes."""
    counts = spread(
        history.select("customer_id", "item_id", "purchase_count"), "customer_id"
    )
    return counts.join(catalog.select("item_id", *ATTRIBUTES), "item_id")


def purchased_item_features(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the three count features for each item a customer purchased. Null attribute values
    form their own group."""
    feature_cols = [
        F.sum("purchase_count")
        .over(Window.partitionBy("customer_id", attribute))
        .cast("double")
        .alias(feature)
        for feature, attribute in FEATURE_ATTRIBUTES.items()
    ]
    return _join_item_attributes(history, catalog).select(
        "customer_id", "item_id", *ATTRIBUTES, *feature_cols
    )


def build_customer_profiles(history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Sum each customer's ``purchase_count`` per ``attribute`` and non-null ``attr_value``."""
    return (
        _join_item_attributes(history, catalog)
        .select("customer_id", explode_attributes(ATTRIBUTES), "purchase_count")
        .filter(F.col("attr_value").isNotNull())
        .groupBy("customer_id", "attribute", "attr_value")
        .agg(F.sum("purchase_count").alias("purchase_count"))
    )


def profile_maps(profiles: DataFrame) -> DataFrame:
    """Pivot profiles to one row per customer, with an ``<attribute>_counts`` map per attribute."""
    entry = F.struct("attr_value", "purchase_count")
    entries = {name: F.when(F.col("attribute") == name, entry) for name in ATTRIBUTES}
    return profiles.groupBy("customer_id").agg(
        *[
            F.map_from_entries(F.collect_list(e)).alias(f"{n}_counts")
            for n, e in entries.items()
        ]
    )


def with_features(
    pairs: DataFrame, history: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the three count features to customer-item pairs, defaulting missing values to 0.

    Profiles are joined as map columns, so one join on the customer covers all three features and
    pairs already partitioned by customer are not reshuffled. Attribute values are hashed, because
    hashes are cheaper to group, collect and look up than strings.
    """
    catalog = catalog.withColumns(
        {a: F.when(F.isnotnull(a), F.xxhash64(a)) for a in ATTRIBUTES}
    )
    feature_cols = [
        F.coalesce(F.try_element_at(f"{attribute}_counts", F.col(attribute)), F.lit(0))
        .cast("double")
        .alias(feature)
        for feature, attribute in FEATURE_ATTRIBUTES.items()
    ]
    return (
        pairs.join(catalog.select("item_id", *ATTRIBUTES), "item_id", "left")
        .join(
            profile_maps(build_customer_profiles(history, catalog)),
            "customer_id",
            "left",
        )
        .select(*pairs.columns, *feature_cols)
    )
